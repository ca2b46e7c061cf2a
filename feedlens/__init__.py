"""feedlens: product analytics for feed and messenger event logs on Apache Spark.

Every operator is a function from DataFrames to DataFrames. Nothing collects
events or users to the driver; Spark partitions, shuffles and aggregates the
work, so the same code runs on a laptop and on a cluster.

Subpackages:

* ``sources``   -- declared schemas, validated scans, SQL access, CSV and outbox sinks
* ``functions`` -- column-level building blocks (ratios, slots, hashing, tail probabilities)
* ``operators`` -- metrics, distributions, experiment statistics, resampling, anomaly scores
* ``plans``     -- the jobs a data team schedules: reports, experiment batteries, dashboards
* ``streaming`` -- Structured Streaming slot metrics and live alerting
"""

__version__ = "0.1.0"
