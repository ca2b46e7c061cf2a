"""Experiment analysis jobs: units, transforms, tests, bootstrap, A/A simulation and batteries.

The A/B battery stacks its variants (raw, smoothed and bucketed CTR) into one
long table and runs each test once with ``by=[experiment, variant]``, so one
job serves any number of experiments and variants.
"""

from __future__ import annotations

from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators import distribution as dist
from feedlens.operators import experiments as exp_ops
from feedlens.operators import feed as feed_ops
from feedlens.operators import resampling as rs
from feedlens.operators import significance as sig
from feedlens.operators.experiments import ExperimentSpec
from feedlens.operators.ranks import materialize
from feedlens.plans.config import AA_EXPERIMENT, AB_EXPERIMENT, LINEARIZATION_EXPERIMENTS, SECOND_AA_EXPERIMENT, SEED
from feedlens.plans.workspace import Workspace
from feedlens.sources.sinks import write_partitions

ARM = "exp_group"
KEYS = ["experiment_id", "control_group", "treatment_group"]


def _treatment():
    return F.col("treatment_group")


def _control():
    return F.col("control_group")


def _spec(ws: Workspace, experiment_id: int) -> ExperimentSpec:
    return exp_ops.experiment_spec(ws.experiments(), experiment_id)


def _spec_units(ws: Workspace, spec: ExperimentSpec) -> DataFrame:
    """The experiment's per-user units, materialized once so every branch reads one scan."""
    return materialize(exp_ops.experiment_units(ws.feed(), spec))


def _units(ws: Workspace, experiment_id: int) -> DataFrame:
    return _spec_units(ws, _spec(ws, experiment_id))


def _units_with_posts(ws: Workspace, experiment_id: int) -> DataFrame:
    return exp_ops.experiment_units(ws.feed(), _spec(ws, experiment_id), posts=True)


USER_METRICS_SQL = """
SELECT exp_group, user_id,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count(DISTINCT post_id) AS BIGINT) AS posts,
       count_if(action = 'like')::DOUBLE / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2026-02-09' AND DATE '2026-02-15' AND exp_group IN (1, 2)
GROUP BY exp_group, user_id
"""


def user_metrics(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Per arm and user: likes, views, distinct posts and CTR over the experiment's period."""
    return _units_with_posts(Workspace(spark, data_dir), experiment_id).select(ARM, "user_id", "likes", "views", "posts", "ctr")


POOLED_CTR_SQL = f"""
SELECT exp_group, CAST(count(*) AS BIGINT) AS users, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(views) AS BIGINT) AS views, sum(likes)::DOUBLE / NULLIF(sum(views), 0) AS ctr
FROM ({USER_METRICS_SQL}) u
GROUP BY exp_group
"""


def pooled_ctr(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Per arm: users, total likes, total views and their ratio."""
    units = _units(Workspace(spark, data_dir), experiment_id)
    return feed_ops.pooled_ratio(units, [ARM]).select(ARM, "users", "likes", "views", "ctr")


def hash_buckets(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, buckets: int = 50) -> DataFrame:
    """The hash bucket of every experiment user (unsigned seed-0 xxHash64 of the 32-bit ID)."""
    units = _units(Workspace(spark, data_dir), experiment_id)
    return exp_ops.with_buckets(units, buckets).select(ARM, "user_id", "bucket")


def bucket_ctr(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, buckets: int = 50) -> DataFrame:
    """Users, likes, views and pooled CTR per arm and hash bucket."""
    units = _units(Workspace(spark, data_dir), experiment_id)
    return exp_ops.bucket_ratio(units, [], buckets).select(ARM, "bucket", "users", "likes", "views", "bucket_ctr")


SMOOTHED_CTR_SQL = f"""
WITH u AS ({USER_METRICS_SQL}),
     g AS (SELECT exp_group, sum(likes)::DOUBLE / NULLIF(sum(views), 0) AS g FROM u GROUP BY exp_group)
SELECT u.exp_group, user_id, likes, views, ctr, (likes + 5 * g.g) / (views + 5) AS smoothed_ctr
FROM u JOIN g ON u.exp_group = g.exp_group
"""


def smoothed_ctr(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, alpha: float = 5.0) -> DataFrame:
    """User CTR pulled toward the pooled CTR of the user's own arm: (likes + alpha g) / (views + alpha)."""
    units = _units(Workspace(spark, data_dir), experiment_id)
    return exp_ops.smoothed_ratio(units, [], alpha).select(ARM, "user_id", "likes", "views", "ctr", "smoothed_ctr")


def _pair_units(ws: Workspace, experiment_ids: Sequence[int]) -> DataFrame:
    registry = ws.experiments().where(F.col("experiment_id").isin([int(e) for e in experiment_ids]))
    return materialize(exp_ops.registry_units(ws.feed(), registry))


LINEARIZED_LIKES_SQL = """
WITH e AS (SELECT * FROM experiments WHERE experiment_id IN (4103, 4102)),
a AS (SELECT experiment_id, control_group, start_date, end_date, control_group AS exp_group FROM e
      UNION SELECT experiment_id, control_group, start_date, end_date, treatment_group FROM e),
u AS (
  SELECT a.experiment_id, a.control_group, f.exp_group, f.user_id,
         count_if(f.action = 'like') AS likes, count_if(f.action = 'view') AS views
  FROM feed_actions f JOIN a ON f.exp_group = a.exp_group
  WHERE CAST(f.time AS DATE) BETWEEN a.start_date AND a.end_date
  GROUP BY ALL
), g AS (
  SELECT experiment_id, sum(likes)::DOUBLE / NULLIF(sum(views), 0) AS g FROM u WHERE exp_group = control_group GROUP BY 1
)
SELECT u.experiment_id, u.exp_group, u.user_id, CAST(likes AS BIGINT) AS likes, CAST(views AS BIGINT) AS views,
       likes - g.g * views AS linearized
FROM u LEFT JOIN g ON u.experiment_id = g.experiment_id
"""


def linearized_likes(spark: SparkSession, data_dir: str, experiment_ids: Sequence[int] = LINEARIZATION_EXPERIMENTS) -> DataFrame:
    """likes - g views per user of both arms, g being the control arm's pooled CTR in that experiment."""
    units = _pair_units(Workspace(spark, data_dir), experiment_ids)
    lin = exp_ops.linearize(units, _control(), ["experiment_id"])
    return lin.select("experiment_id", ARM, "user_id", "likes", "views", "linearized")


CTR_DESCRIBE_SQL = f"""
SELECT exp_group, CAST(count(ctr) AS BIGINT) AS n, avg(ctr) AS mean, stddev_samp(ctr) AS std,
       min(ctr) AS min, quantile_cont(ctr, 0.25) AS q25, quantile_cont(ctr, 0.5) AS median,
       quantile_cont(ctr, 0.75) AS q75, max(ctr) AS max
FROM ({USER_METRICS_SQL.strip()}) u
WHERE ctr IS NOT NULL
GROUP BY exp_group
"""


def ctr_describe(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of user CTR per arm."""
    return dist.describe_metric(_units(Workspace(spark, data_dir), experiment_id), "ctr", [ARM])


def ctr_histogram(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, bins: int = 20) -> DataFrame:
    """User CTR histogram per arm on equal-width bins shared by both arms."""
    return dist.histogram(_units(Workspace(spark, data_dir), experiment_id), "ctr", by=[ARM], bins=bins)


def ctr_histogram_auto(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """User CTR histogram per arm with an automatically chosen number of shared bins."""
    return dist.histogram(_units(Workspace(spark, data_dir), experiment_id), "ctr", by=[ARM], bins="auto")


def engagement_profile(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, bins: int = 20) -> DataFrame:
    """Histograms of posts, views and likes per user in each arm."""
    return dist.engagement_profile(materialize(_units_with_posts(Workspace(spark, data_dir), experiment_id)), ARM, bins=bins)


def smoothed_ctr_histogram(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, bins: int = 20, alpha: float = 5.0) -> DataFrame:
    """Histogram of smoothed user CTR per arm on equal-width bins shared by both arms."""
    units = exp_ops.smoothed_ratio(_units(Workspace(spark, data_dir), experiment_id), [], alpha)
    return dist.histogram(units, "smoothed_ctr", by=[ARM], bins=bins)


def bucket_ctr_histogram(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, buckets: int = 50, bins: int = 30) -> DataFrame:
    """Histogram of bucket CTR per arm (30 shared bins by default)."""
    values = exp_ops.bucket_ratio(_units(Workspace(spark, data_dir), experiment_id), [], buckets)
    return dist.histogram(values, "bucket_ctr", by=[ARM], bins=bins)


def linearized_histogram(spark: SparkSession, data_dir: str, experiment_ids: Sequence[int] = LINEARIZATION_EXPERIMENTS, bins: int = 20) -> DataFrame:
    """Histogram of linearized likes per experiment and arm, on bins shared within each experiment."""
    lin = exp_ops.linearize(_pair_units(Workspace(spark, data_dir), experiment_ids), _control(), ["experiment_id"])
    return dist.histogram(lin, "linearized", by=["experiment_id", ARM], edges_by=["experiment_id"], bins=bins)


def bootstrap_histogram(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, replicates: int = 2000, seed: int = SEED, bins: int = 20) -> DataFrame:
    """Histogram of the bootstrap replicate CTRs per arm on bins shared by both arms."""
    reps = rs.poisson_bootstrap(_units(Workspace(spark, data_dir), experiment_id), [], replicates, seed)
    return dist.histogram(reps, "ctr", by=[ARM], bins=bins)


def _welch(values: DataFrame, value: str, spec: ExperimentSpec) -> DataFrame:
    return sig.welch_test(values, value, spec.treatment, spec.control, ARM).select(
        "alternative", "n_treatment", "n_control", "mean_treatment", "mean_control", "t", "df", "p_value"
    )


def welch_ctr(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Welch t-test of user CTR, treatment against control, in three alternatives."""
    ws = Workspace(spark, data_dir)
    spec = _spec(ws, experiment_id)
    return _welch(_spec_units(ws, spec), "ctr", spec)


def welch_smoothed(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, alpha: float = 5.0) -> DataFrame:
    """Welch t-test of smoothed user CTR."""
    ws = Workspace(spark, data_dir)
    spec = _spec(ws, experiment_id)
    return _welch(exp_ops.smoothed_ratio(_spec_units(ws, spec), [], alpha), "smoothed_ctr", spec)


def welch_bucketed(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, buckets: int = 50) -> DataFrame:
    """Welch t-test of bucket CTR (hash buckets per arm)."""
    ws = Workspace(spark, data_dir)
    spec = _spec(ws, experiment_id)
    return _welch(exp_ops.bucket_ratio(_spec_units(ws, spec), [], buckets), "bucket_ctr", spec)


def welch_linearized(spark: SparkSession, data_dir: str, experiment_ids: Sequence[int] = LINEARIZATION_EXPERIMENTS) -> DataFrame:
    """Welch t-test of linearized likes for each experiment's arm pair."""
    units = _pair_units(Workspace(spark, data_dir), experiment_ids)
    lin = exp_ops.linearize(units, _control(), ["experiment_id"])
    return sig.welch_test(lin, "linearized", _treatment(), _control(), ARM, ["experiment_id"]).select(
        "experiment_id", "alternative", "n_treatment", "n_control", "mean_treatment", "mean_control", "t", "df", "p_value"
    )


def _mann_whitney(values: DataFrame, value: str, spec: ExperimentSpec) -> DataFrame:
    return sig.mann_whitney(values, value, spec.treatment, spec.control, ARM).select(
        "alternative", "n_treatment", "n_control", "u1", "p_value"
    )


def mann_whitney_ctr(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT) -> DataFrame:
    """Mann-Whitney rank-sum test of user CTR in three alternatives."""
    ws = Workspace(spark, data_dir)
    spec = _spec(ws, experiment_id)
    return _mann_whitney(_spec_units(ws, spec), "ctr", spec)


def mann_whitney_bucketed(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, buckets: int = 50) -> DataFrame:
    """Mann-Whitney rank-sum test of bucket CTR in three alternatives."""
    ws = Workspace(spark, data_dir)
    spec = _spec(ws, experiment_id)
    return _mann_whitney(exp_ops.bucket_ratio(_spec_units(ws, spec), [], buckets), "bucket_ctr", spec)


def poisson_bootstrap(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, replicates: int = 2000, seed: int = SEED) -> DataFrame:
    """Pooled CTR per arm and bootstrap replicate, users weighted by Poisson(1) draws."""
    units = _units(Workspace(spark, data_dir), experiment_id)
    return rs.poisson_bootstrap(units, [], replicates, seed)


def bootstrap_difference(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, replicates: int = 2000, seed: int = SEED) -> DataFrame:
    """Bootstrap distribution of treatment minus control pooled CTR: mean, 95% interval, share above 0."""
    ws = Workspace(spark, data_dir)
    spec = _spec(ws, experiment_id)
    reps = rs.poisson_bootstrap(_spec_units(ws, spec), [], replicates, seed)
    return rs.bootstrap_difference(reps, spec.treatment, spec.control)


def bootstrap_tests(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, replicates: int = 2000, seed: int = SEED) -> DataFrame:
    """Welch and Mann-Whitney tests over bootstrap replicate CTRs (descriptive only)."""
    ws = Workspace(spark, data_dir)
    spec = _spec(ws, experiment_id)
    reps = materialize(rs.poisson_bootstrap(_spec_units(ws, spec), [], replicates, seed))
    return rs.replicate_tests(reps, spec.treatment, spec.control)


# ---------------------------------------------------------------- A/B battery

BATTERY_COLUMNS = ["experiment_id", "variant", "test", "alternative", "n_treatment", "n_control", "statistic", "p_value", "reject"]


def ab_battery(units: DataFrame, alpha: float = 0.05, alpha_smoothing: float = 5.0, buckets: int = 50, alternatives: Sequence[str] = ("greater", "less")) -> DataFrame:
    """Welch on raw, smoothed and bucket CTR and Mann-Whitney on raw and bucket CTR, per experiment.

    ``units`` are registry-keyed experiment units (``experiment_id``,
    ``control_group``, ``treatment_group``, arm, user, likes, views, ctr).
    """
    raw = units.select(*KEYS, ARM, F.lit("ctr").alias("variant"), F.col("ctr").alias("value"))
    smooth = exp_ops.smoothed_ratio(units, KEYS, alpha_smoothing).select(
        *KEYS, ARM, F.lit("smoothed_ctr").alias("variant"), F.col("smoothed_ctr").alias("value")
    )
    bucketed = exp_ops.bucket_ratio(units, KEYS, buckets).select(
        *KEYS, ARM, F.lit("bucket_ctr").alias("variant"), F.col("bucket_ctr").alias("value")
    )
    stacked = raw.unionByName(smooth).unionByName(bucketed)
    by = ["experiment_id", "variant"]
    welch = sig.welch_test(stacked, "value", _treatment(), _control(), ARM, by, alternatives).select(
        *by, F.lit("welch").alias("test"), "alternative", "n_treatment", "n_control", F.col("t").alias("statistic"), "p_value"
    )
    ranked = stacked.where(F.col("variant") != "smoothed_ctr")
    mw = sig.mann_whitney(ranked, "value", _treatment(), _control(), ARM, by, alternatives).select(
        *by, F.lit("mann_whitney").alias("test"), "alternative", "n_treatment", "n_control", F.col("u1").alias("statistic"), "p_value"
    )
    return sig.decide(welch.unionByName(mw), alpha).select(*BATTERY_COLUMNS)


def _bootstrap_battery(units: DataFrame, replicates: int, seed: int) -> tuple[DataFrame, DataFrame]:
    # Drawn once for both: a row for each arm and replicate.
    reps = materialize(rs.poisson_bootstrap(units, KEYS, replicates, seed))
    diff = rs.bootstrap_difference(reps, _treatment(), _control(), ["experiment_id", "control_group", "treatment_group"])
    tests = rs.replicate_tests(reps, _treatment(), _control(), ["experiment_id", "control_group", "treatment_group"])
    return diff, tests


def run_ab_reports(ws: Workspace, registry: DataFrame, replicates: int = 2000, seed: int = SEED, buckets: int = 50) -> DataFrame:
    """Compute and publish the battery and the bootstrap comparison of every experiment in ``registry``.

    Results go to tables partitioned by experiment; a rerun replaces only the
    experiments it covers.  Per-user units are computed once and shared.
    """
    units = exp_ops.registry_units(ws.feed(), registry).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_partitions(ab_battery(units, buckets=buckets), ws.out("ab_results"), ["experiment_id"])
        diff, tests = _bootstrap_battery(units, replicates, seed)
        write_partitions(diff, ws.out("ab_bootstrap_difference"), ["experiment_id"])
        write_partitions(tests, ws.out("ab_bootstrap_tests"), ["experiment_id"])
    finally:
        units.unpersist()
    ids = registry.select("experiment_id")
    results = ws.spark.read.parquet(ws.out("ab_results"))
    return results.join(F.broadcast(ids), "experiment_id", "left_semi").select(
        F.col("experiment_id").cast("long").alias("experiment_id"), *BATTERY_COLUMNS[1:]
    )


def ab_test_report(spark: SparkSession, data_dir: str, experiment_id: int = AB_EXPERIMENT, replicates: int = 2000, seed: int = SEED) -> DataFrame:
    """The A/B battery of one experiment: 10 test rows, published with its bootstrap comparison."""
    ws = Workspace(spark, data_dir)
    registry = ws.experiments().where(F.col("experiment_id") == F.lit(int(experiment_id)))
    return run_ab_reports(ws, registry, replicates, seed)


def multi_experiment_ab_report(spark: SparkSession, data_dir: str, replicates: int = 2000, seed: int = SEED) -> DataFrame:
    """The A/B battery of every finished A/B experiment in the registry, in one job."""
    ws = Workspace(spark, data_dir)
    registry = ws.experiments().where((F.col("kind") == "ab") & (F.col("status") == "finished"))
    return run_ab_reports(ws, registry, replicates, seed)


def compare_sensitivity(units: DataFrame) -> DataFrame:
    """Two-sided Welch p-values of raw user CTR and of linearized likes, per experiment.

    ``units`` are registry-keyed units of one or more experiments; the
    linearization uses each experiment's control arm.  Arm sizes count every
    user, NULL CTR included.
    """
    lin = exp_ops.linearize(units, _control(), ["experiment_id"])
    both = ("two-sided",)
    p_ctr = sig.welch_test(lin, "ctr", _treatment(), _control(), ARM, KEYS, both).select(*KEYS, F.col("p_value").alias("p_ctr"))
    p_lin = sig.welch_test(lin, "linearized", _treatment(), _control(), ARM, KEYS, both).select(*KEYS, F.col("p_value").alias("p_linearized"))
    users = lin.groupBy(*KEYS).agg(
        F.count_if(F.col(ARM) == _control()).alias("n_control"), F.count_if(F.col(ARM) == _treatment()).alias("n_treatment")
    )
    out = users.join(p_ctr, KEYS, "left").join(p_lin, KEYS, "left")
    return out.select("experiment_id", "control_group", "treatment_group", "n_control", "n_treatment", "p_ctr", "p_linearized")


def linearization_report(spark: SparkSession, data_dir: str, experiment_ids: Sequence[int] = LINEARIZATION_EXPERIMENTS) -> DataFrame:
    """Two-sided Welch p-values of raw user CTR and of linearized likes, per experiment."""
    return compare_sensitivity(_pair_units(Workspace(spark, data_dir), experiment_ids))


# ---------------------------------------------------------------- A/A simulation

def _aa_draws(ws: Workspace, experiment_id: int, size: int, replicates: int, seed: int) -> tuple[ExperimentSpec, DataFrame, DataFrame]:
    spec = _spec(ws, experiment_id)
    units = _spec_units(ws, spec)
    draws = rs.draw_users(units, [spec.control, spec.treatment], size, replicates, seed)
    return spec, units, draws


def aa_resample(spark: SparkSession, data_dir: str, experiment_id: int = AA_EXPERIMENT, size: int = 500, replicates: int = 10000, seed: int = SEED) -> DataFrame:
    """Users drawn with replacement from each A/A arm: ``size`` per arm and replicate."""
    _, _, draws = _aa_draws(Workspace(spark, data_dir), experiment_id, size, replicates, seed)
    return draws.select("replicate", ARM, "draw", "user_id")


def aa_pvalues(spark: SparkSession, data_dir: str, experiment_id: int = AA_EXPERIMENT, size: int = 500, replicates: int = 10000, seed: int = SEED) -> DataFrame:
    """Two-sided Welch p-value of the drawn users' CTR for each A/A replicate."""
    spec, _, draws = _aa_draws(Workspace(spark, data_dir), experiment_id, size, replicates, seed)
    return rs.resampled_pvalues(draws, spec.treatment, spec.control)


def pvalue_histogram(pvalues: DataFrame, bins: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """Counts of non-NULL p-values on ``bins`` equal bins of [0, 1], the last holding 1."""
    return dist.histogram(pvalues, "p_value", by=list(by), edges_by=list(by), bins=bins, lower=0.0, upper=1.0)


def aa_pvalue_histogram(spark: SparkSession, data_dir: str, experiment_id: int = AA_EXPERIMENT, size: int = 500, replicates: int = 10000, seed: int = SEED, bins: int = 50) -> DataFrame:
    """Histogram of the A/A p-values on equal bins of [0, 1]."""
    return pvalue_histogram(aa_pvalues(spark, data_dir, experiment_id, size, replicates, seed), bins).select("bin", "lower", "upper", "count")


AA_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("replicates", T.LongType()),
        T.StructField("draws", T.LongType()),
        T.StructField("users_control", T.LongType()),
        T.StructField("users_treatment", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("false_positive_pct", T.DoubleType()),
    ]
)


def run_aa_report(ws: Workspace, experiment_id: int, size: int = 500, replicates: int = 10000, seed: int = SEED, alpha: float = 0.05) -> DataFrame:
    """Simulate A/A tests for one experiment and publish p-values, their histogram and the summary.

    The p-values are written once and read back, so the histogram and the
    summary never recompute the draws.  Every table is partitioned by
    experiment and replaced on rerun.
    """
    spark = ws.spark
    spec, units, draws = _aa_draws(ws, experiment_id, size, replicates, seed)
    pvals = rs.resampled_pvalues(draws, spec.treatment, spec.control).withColumn("experiment_id", F.lit(spec.experiment_id).cast("long"))
    write_partitions(pvals, ws.out("aa_pvalues"), ["experiment_id"])
    stored = spark.read.parquet(ws.out("aa_pvalues")).where(F.col("experiment_id") == F.lit(spec.experiment_id))
    hist = pvalue_histogram(stored, 50, ["experiment_id"])
    write_partitions(hist, ws.out("aa_pvalue_histogram"), ["experiment_id"])
    rate = rs.false_positive_rate(stored, alpha, ["experiment_id"])
    drawable = units.where(F.col("ctr").isNotNull()).agg(
        F.count_if(F.col(ARM) == spec.control).alias("users_control"),
        F.count_if(F.col(ARM) == spec.treatment).alias("users_treatment"),
    )
    summary = rate.crossJoin(drawable).select(
        F.col("experiment_id").cast("long").alias("experiment_id"),
        F.col("replicates").cast("long").alias("replicates"),
        F.lit(int(size)).cast("long").alias("draws"),
        "users_control",
        "users_treatment",
        F.col("rejected").cast("long").alias("rejected"),
        "false_positive_pct",
    )
    write_partitions(summary, ws.out("aa_summary"), ["experiment_id"])
    out = spark.read.parquet(ws.out("aa_summary")).where(F.col("experiment_id") == F.lit(spec.experiment_id))
    return out.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in AA_SUMMARY_SCHEMA.fields])


def aa_test_report(spark: SparkSession, data_dir: str, experiment_id: int = AA_EXPERIMENT, size: int = 500, replicates: int = 10000, seed: int = SEED) -> DataFrame:
    """A/A check of the traffic split: share of resampled Welch tests that reject at 5%."""
    out = run_aa_report(Workspace(spark, data_dir), experiment_id, size, replicates, seed)
    return out.select("experiment_id", "replicates", "draws", "users_control", "users_treatment", "false_positive_pct")


def aa_false_positive_rate(spark: SparkSession, data_dir: str, experiment_id: int = SECOND_AA_EXPERIMENT, size: int = 500, replicates: int = 10000, seed: int = SEED) -> DataFrame:
    """False-positive rate of an A/A experiment: percentage of resampled tests with p <= 0.05."""
    out = run_aa_report(Workspace(spark, data_dir), experiment_id, size, replicates, seed)
    return out.select("experiment_id", "replicates", "rejected", "false_positive_pct")
