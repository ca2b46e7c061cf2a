import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from feedlens.session import RECOMMENDED_CONF


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="feedlens-tests-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("feedlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.feedlens.output.dir", os.path.join(scratch, "out"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    return v


def rows_of(df, places: int = 6):
    cols = df.columns
    return sorted([tuple(norm(r[c], places) for c in cols) for r in df.collect()], key=repr)


def duck_rows(data_dir: str, sql: str, places: int = 6):
    con = duckdb.connect()
    for t in ["feed_actions", "message_actions", "experiments"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted([tuple(norm(x, places) for x in r) for r in res.fetchall()], key=repr)
