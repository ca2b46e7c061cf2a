from types import SimpleNamespace

import pytest
from pyspark import SparkConf

from feedlens.session import output_root


def session(master, **settings):
    """Stands in for a session: only its settings matter here."""
    conf = SparkConf(loadDefaults=False)
    for key, value in settings.items():
        conf.set(key.replace("_", "."), value)
    found = {"spark.sql.warehouse.dir": "file:/home/one-machine/spark-warehouse", **dict(conf.getAll())}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: found.get(key, default)), sparkContext=SimpleNamespace(master=master, getConf=lambda: conf))


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.feedlens.output.dir"):
        output_root(session("spark://host:7077"))
    assert output_root(session("local[4]")) == "file:/home/one-machine/spark-warehouse/feedlens"
    assert output_root(session("yarn", spark_feedlens_output_dir="s3a://bucket/out/")) == "s3a://bucket/out"
    assert output_root(session("yarn", spark_sql_warehouse_dir="/shared/warehouse")) == "/shared/warehouse/feedlens"
