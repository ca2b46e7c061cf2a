"""Where a data folder keeps each table: one parquet dataset per table name."""

from __future__ import annotations

from dataclasses import dataclass

FEED = "feed_actions"
MESSAGES = "message_actions"
EXPERIMENTS = "experiments"


@dataclass(frozen=True)
class LogTables:
    """Paths of the logs and the registry inside one data folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    @property
    def feed(self) -> str:
        return self.path(FEED)

    @property
    def messages(self) -> str:
        return self.path(MESSAGES)

    @property
    def experiments(self) -> str:
        return self.path(EXPERIMENTS)

    def stream_path(self, name: str) -> str:
        """A path a file stream can watch.

        A directory is watched as it is.  A single file is watched through a
        one-file glob, because a file stream needs a pattern or a directory.
        """
        path = self.path(name)
        head, _, last = path.rpartition("/")
        return f"{head}/{last[:-1]}[{last[-1]}]"
