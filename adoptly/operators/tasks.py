"""Task modes as DataFrame operations: segment filters, class subsets, relabelling.

All six modes are answered from one scan: the listings are joined to a
fixed, broadcast table of (mode, species, kept class, label) rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptly.presets import MODES, Mode
from adoptly.sources import tables

MODE_CLASS_SCHEMA = T.StructType([
    T.StructField("mode", T.StringType(), False),
    T.StructField("species", T.IntegerType(), True),
    T.StructField("AdoptionSpeed", T.IntegerType(), False),
    T.StructField("label", T.IntegerType(), False),
])


def filter_segment(df: DataFrame, col: str, value: int | None) -> DataFrame:
    """Equality filter on a segment column; no-op for ``None``."""
    return df if value is None else df.where(F.col(col) == value)


def filter_classes(df: DataFrame, label: str, classes: Iterable[int]) -> DataFrame:
    return df.where(F.col(label).isin(list(classes)))


def relabel_classes(df: DataFrame, label: str, classes: Iterable[int], out: str = "label") -> DataFrame:
    """Map the sorted kept classes to 0..K-1 (``array_position`` is 1-based)."""
    arr = F.array(*[F.lit(int(c)) for c in sorted(classes)])
    return df.withColumn(out, (F.array_position(arr, F.col(label)) - 1).cast("int"))


def restore_labels(df: DataFrame, col: str, classes: Iterable[int], out: str | None = None) -> DataFrame:
    """Inverse of :func:`relabel_classes`: label i becomes the i-th smallest class."""
    arr = F.array(*[F.lit(int(c)) for c in sorted(classes)])
    return df.withColumn(out or col, F.get(arr, F.col(col)).cast("int"))


def mode_class_table(spark: SparkSession, modes: Iterable[str] | None = None) -> DataFrame:
    """One row per mode and kept class with its relabelled position."""
    rows = []
    for name in modes or MODES:
        m = MODES[name]
        for i, c in enumerate(sorted(m.classes)):
            rows.append((m.name, m.species, c, i))
    return spark.createDataFrame(rows, MODE_CLASS_SCHEMA)


def mode_rows(listings: DataFrame, modes: Iterable[str] | None = None,
              label: str = "AdoptionSpeed", species_col: str = "Type") -> DataFrame:
    """Rows of ``listings`` kept by each mode, with ``mode`` and ``label`` added.

    ``listings`` must be labelled training rows. The mode table is fixed in
    size (at most 5 rows per mode), so it is broadcast.
    """
    spark = listings.sparkSession
    mt = F.broadcast(mode_class_table(spark, modes).withColumnRenamed("AdoptionSpeed", "_speed"))
    cond = (F.col(label) == F.col("_speed")) & (
        F.col("species").isNull() | (F.col(species_col) == F.col("species")))
    return listings.join(mt, cond, "inner").drop("_speed", "species")


def single_mode_rows(listings: DataFrame, mode: Mode, label: str = "AdoptionSpeed") -> DataFrame:
    """Training rows of one mode: species filter, class filter, relabel."""
    df = filter_segment(listings, "Type", mode.species)
    df = filter_classes(df, label, mode.classes)
    return relabel_classes(df, label, mode.classes).withColumn("mode", F.lit(mode.name))


def mode_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the six modes, relabelled to class positions."""
    listings = tables.labelled_train_listings(spark, data_dir)
    return mode_rows(listings).select("mode", "PetID", "AdoptionSpeed", "label")


# Mode rows in DuckDB SQL, for comparison in tests.
MODE_TRAINING_ROWS_SQL = """
WITH t AS (SELECT DISTINCT PetID, Type, AdoptionSpeed FROM listings
           WHERE split = 'train' AND AdoptionSpeed IS NOT NULL),
m AS (SELECT * FROM (VALUES ('all_multiclass', NULL, [0, 1, 2, 3, 4]), ('all_4class', NULL, [1, 2, 3, 4]),
        ('dogs_extreme', 1, [0, 4]), ('dogs_month_vs_100', 1, [2, 4]), ('dogs_adjacent', 1, [2, 3]),
        ('cats_month_vs_100', 2, [2, 4])) AS m(mode, species, classes))
SELECT m.mode, t.PetID, t.AdoptionSpeed, CAST(list_position(m.classes, t.AdoptionSpeed) - 1 AS INTEGER) AS label
FROM t JOIN m ON list_contains(m.classes, t.AdoptionSpeed) AND (m.species IS NULL OR t.Type = m.species)
"""
