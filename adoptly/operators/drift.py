"""How far two samples of the same features lie apart.

All features are counted by value in one pass, so repeated values (most features
are flags) leave a task once. The two-sample Kolmogorov-Smirnov distance is then
the widest gap between both running shares over the distinct values. Running
sums are taken within ranges of values and shifted by the sums of the ranges
before, so no task sorts a whole feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptly.functions.metrics import bucketed_prefix_sum
from adoptly.operators import features
from adoptly.session import checkpoint, input_path, stored_once

RANGES = 64
DECIMALS = 6


def feature_drift(rows: DataFrame, columns: list[str], is_first: str) -> DataFrame:
    """(feature, first_mean, second_mean, ks) for each of ``columns``, between rows where ``is_first`` is true and false.

    Values count as rounded to ``DECIMALS``; nulls are left out. A mean is null
    if its sample has no value, and ks if either has none; a feature without
    any value has a row of nulls.
    """
    value = F.round("value", DECIMALS).alias("value")
    counts = checkpoint(
        rows.select(is_first, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot([is_first], columns, "feature", "value")
        .where("value IS NOT NULL").groupBy("feature", value)
        .agg(F.count_if(F.col(is_first)).alias("first"), F.count_if(~F.col(is_first)).alias("second")))
    totals = counts.groupBy("feature").agg(
        F.sum("first").alias("n1"), F.sum("second").alias("n2"), F.sum(F.col("value") * F.col("first")).alias("s1"),
        F.sum(F.col("value") * F.col("second")).alias("s2"),
        F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 1000).alias("cuts"))
    # Scaled to whole numbers, the gap between both shares adds up without rounding.
    gaps = (counts.join(F.broadcast(totals), "feature")
            .withColumn("gap", F.col("first").cast("decimal(38,0)") * F.col("n2") - F.col("second").cast("decimal(38,0)") * F.col("n1")))
    before = bucketed_prefix_sum(gaps, ["feature"], "value", "gap", F.size(F.filter("cuts", lambda c: c < F.col("value"))))
    widest = before.groupBy("feature").agg(F.max(F.abs(F.col("_before") + F.col("gap"))).cast("double").alias("widest"))
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(totals, "feature", "left").join(widest, "feature", "left").select(
        "feature", F.try_divide("s1", "n1").alias("first_mean"), F.try_divide("s2", "n2").alias("second_mean"),
        F.try_divide("widest", F.col("n1").cast("double") * F.col("n2")).alias("ks"))


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every base feature of the training listings against the test listings."""
    base = stored_once(features.base_features_from_tables(spark, data_dir), input_path(spark, data_dir, "base_features"))
    columns = [c for c in base.columns if c not in ("PetID", "split")]
    found = feature_drift(base.withColumn("is_train", F.col("split") == "train"), columns, "is_train")
    return found.withColumnsRenamed({"first_mean": "train_mean", "second_mean": "test_mean"})
