"""A job's view of one data folder and of the output folders it may write."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import checkpoint_root, event_date_column, output_path, output_root
from feedlens.sources.logs import read_experiments, read_feed, read_messages
from feedlens.sources.tables import LogTables


@dataclass
class Workspace:
    """The logs of ``data_dir`` and an output namespace of their own."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def tables(self) -> LogTables:
        return LogTables(self.data_dir)

    @cached_property
    def key(self) -> str:
        """Short stable name of the source folder, so two sources never share outputs."""
        return hashlib.sha1(self.data_dir.rstrip("/").encode()).hexdigest()[:12]

    def out(self, *parts: str) -> str:
        """Path of a published table of this source."""
        return output_path(self.spark, "sources", self.key, *parts)

    def checkpoint(self, *parts: str) -> str:
        """Path in the shared checkpoint folder for stream progress of this source.

        The path is also keyed by the output root, so progress always belongs
        to the sink it was recorded for.
        """
        sink = hashlib.sha1(output_root(self.spark).encode()).hexdigest()[:12]
        return "/".join([checkpoint_root(self.spark), "feedlens", self.key, sink, *parts])

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.tables.feed, event_date_column(self.spark))

    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.tables.messages, event_date_column(self.spark))

    def experiments(self) -> DataFrame:
        return read_experiments(self.spark, self.tables.experiments)
