"""The contiguous-index rule for per-image attachments.

A listing uses attachments 1, 2, ... up to the first missing index:
{1, 2, 4} keeps 1 and 2, {2, 3} keeps none. The first gap is found with an
anti-join and a grouped minimum, so no window has to sort all attachments of
one listing in one task, however many a listing has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_gaps(keys: DataFrame, group: list[str], idx: str = "idx") -> DataFrame:
    """Smallest positive index missing per group: (group..., first_gap)."""
    present = keys.select(*group, idx).where(F.col(idx) >= 1).distinct()
    candidates = present.select(*group, (F.col(idx) + 1).alias("cand")).unionByName(
        present.select(*group, F.lit(1).alias("cand")))
    missing = candidates.join(
        present.withColumnRenamed(idx, "cand"), on=[*group, "cand"], how="left_anti")
    return missing.groupBy(*group).agg(F.min("cand").alias("first_gap"))


def contiguous_prefix(df: DataFrame, group: list[str], idx: str = "idx") -> DataFrame:
    """Rows of ``df`` whose index lies before the first missing one of their group."""
    gaps = first_gaps(df, group, idx)
    return (df.join(gaps, on=group, how="inner")
            .where((F.col(idx) >= 1) & (F.col(idx) < F.col("first_gap")))
            .drop("first_gap"))
