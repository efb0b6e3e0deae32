"""Profiling of the listing table: distributions, summaries, histograms and
validation counts.

Every profile is one grouped aggregate (map-side combined, so a hot code
costs nothing extra) followed by arithmetic on the few aggregated rows.
Windows here only run over those aggregated rows, never over listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adoptly.operators import encode, tasks
from adoptly.sources import tables

DISTRIBUTION_COLS = ["AdoptionSpeed", "Type", "Gender", "Health", "Vaccinated"]


def category_distribution(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, code, listings, percent) per non-null code of each column.

    Nulls get no row but count in the denominator.
    """
    long = df.select(*[F.col(c).cast("int").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "code")
    counts = long.groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("column_name"))
    return (counts.withColumn("_total", total).where(F.col("code").isNotNull())
            .select("column_name", "code", "listings",
                    (F.lit(100.0) * F.col("listings") / F.col("_total")).alias("percent")))


def describe_numeric(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max.

    ``percentile`` keeps one counter per distinct value, so memory follows
    the number of distinct values, not rows.
    """
    x = F.col(col).cast("double")
    q = F.percentile(x, [0.25, 0.5, 0.75])
    return (df.where(F.col(col).isNotNull()).agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), q.alias("_q"), F.max(x).alias("max"))
        .select("count", "mean", "std", "min", F.get("_q", 0).alias("p25"),
                F.get("_q", 1).alias("p50"), F.get("_q", 2).alias("p75"), "max"))


def fee_summary(df: DataFrame, col: str = "Fee") -> DataFrame:
    fee = F.col(col)
    agg = df.agg(F.count(F.lit(1)).alias("_n"), F.count_if(fee == 0).alias("free"),
                 F.min(fee).alias("min_fee"), F.max(fee).alias("max_fee"),
                 F.avg(F.when(fee > 0, fee)).alias("mean_paid_fee"))
    return agg.select(
        "free", (F.col("_n") - F.col("free")).alias("paid"),
        F.try_divide(100.0 * F.col("free"), F.col("_n")).alias("free_percent"),
        F.try_divide(100.0 * (F.col("_n") - F.col("free")), F.col("_n")).alias("paid_percent"),
        F.col("min_fee").cast("double"), F.col("max_fee").cast("double"), "mean_paid_fee")


def media_summary(df: DataFrame) -> DataFrame:
    return df.agg(
        F.avg("PhotoAmt").cast("double").alias("mean_photos"),
        F.max("PhotoAmt").cast("double").alias("max_photos"),
        F.avg("VideoAmt").cast("double").alias("mean_videos"),
        F.max("VideoAmt").cast("int").alias("max_videos"),
        F.count_if(F.col("PhotoAmt") == 0).alias("no_photo_listings"))


def crosstab(df: DataFrame, row: str, col: str, values: list[int]) -> DataFrame:
    """(row, col, listings, row_percent) for every row value present and every
    listed column value; empty cells are 0. The grid is built from the
    aggregated row values, not from a join with the listings."""
    counts = df.where(F.col(col).isNotNull()).groupBy(row, col).agg(F.count(F.lit(1)).alias("listings"))
    rows = df.select(row).distinct()
    grid = rows.select(row, F.explode(F.array(*[F.lit(int(v)) for v in values])).alias(col))
    cells = grid.join(counts, on=[row, col], how="left").fillna(0, ["listings"])
    total = F.sum("listings").over(Window.partitionBy(row))
    return cells.select(row, col, "listings",
                        F.try_divide(100.0 * F.col("listings"), total).alias("row_percent"))


def clipped_histogram(df: DataFrame, series: str, col: str, bins: int, upper: float | None = None,
                      where=None) -> DataFrame:
    """Equal-width bins from min to max of the (capped) non-null values.

    Bin b holds low <= x < high, the last bin also its upper edge; empty bins
    are kept; a constant series is widened by 0.5 each way.
    """
    x = F.col(col).cast("double")
    if upper is not None:
        x = F.least(x, F.lit(float(upper)))
    vals = df.where(F.col(col).isNotNull())
    if where is not None:
        vals = vals.where(where)
    vals = vals.select(x.alias("x"))
    # The bounds are one aggregate row; they come back to the driver as literals.
    lo, hi = vals.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        lo, hi = 0.0, 1.0
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    raw = F.floor((F.col("x") - F.lit(lo)) / F.lit(w)).cast("int") + 1
    edge_lo = F.lit(lo) + (raw - 1) * F.lit(w)
    edge_hi = F.lit(lo) + raw * F.lit(w)
    fixed = F.when(F.col("x") < edge_lo, raw - 1).when(F.col("x") >= edge_hi, raw + 1).otherwise(raw)
    counts = (vals.select(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("listings")))
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left").fillna(0, ["listings"])
            .select(F.lit(series).alias("series"), "bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("low"),
                    (F.lit(lo) + F.col("bin") * F.lit(w)).alias("high"), "listings"))


def class_balance(listings: DataFrame, modes: list[str] | None = None) -> DataFrame:
    """(mode, AdoptionSpeed, label, listings, samples, share) per kept class, zeros included."""
    spark = listings.sparkSession
    counts = (tasks.mode_rows(listings, modes).groupBy("mode", "AdoptionSpeed")
              .agg(F.count(F.lit(1)).alias("listings")))
    grid = F.broadcast(tasks.mode_class_table(spark, modes).drop("species"))
    cells = grid.join(counts, ["mode", "AdoptionSpeed"], "left").fillna(0, ["listings"])
    samples = F.sum("listings").over(Window.partitionBy("mode"))
    return cells.select("mode", "AdoptionSpeed", "label", "listings", samples.alias("samples"),
                        F.try_divide(F.col("listings").cast("double"), samples).alias("share"))


def quality_report(listings: DataFrame, domains: dict[str, list[int]],
                   train_only: tuple[str, ...] = ("AdoptionSpeed",)) -> DataFrame:
    """(column_name, rows, nulls, out_of_domain) for each checked column, in one pass."""
    aggs = []
    is_train = F.col("split") == "train"
    for col, domain in domains.items():
        scope = is_train if col in train_only else F.lit(True)
        c = F.col(col)
        aggs += [F.count_if(scope).alias(f"{col}__rows"),
                 F.count_if(scope & c.isNull()).alias(f"{col}__nulls"),
                 F.count_if(scope & c.isNotNull() & ~c.isin(domain)).alias(f"{col}__ood")]
    one = listings.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__rows`, `{c}__nulls`, `{c}__ood`" for c in domains)
    return one.selectExpr(
        f"stack({len(domains)}, {stacked}) as (column_name, rows, nulls, out_of_domain)")


def listing_domains(breed_ids: list[int], color_ids: list[int], state_ids: list[int]) -> dict[str, list[int]]:
    """Valid values of each checked listing column."""
    return {
        "Type": [1, 2],
        "Breed1": [0, *breed_ids], "Breed2": [0, *breed_ids],
        "Gender": [1, 2, 3],
        "Color1": list(color_ids), "Color2": [0, *color_ids], "Color3": [0, *color_ids],
        "MaturitySize": [0, 1, 2, 3, 4], "FurLength": [0, 1, 2, 3],
        "Vaccinated": [1, 2, 3], "Dewormed": [1, 2, 3], "Sterilized": [1, 2, 3],
        "Health": [0, 1, 2, 3],
        "State": list(state_ids),
        "AdoptionSpeed": [0, 1, 2, 3, 4],
    }


def category_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of training listings per code of five profiled columns."""
    return category_distribution(tables.train_listings(spark, data_dir), DISTRIBUTION_COLS)


def describe_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of training-listing age in months."""
    return describe_numeric(tables.train_listings(spark, data_dir), "Age")


def fee_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free and paid listing counts and the paid-fee range."""
    return fee_summary(tables.train_listings(spark, data_dir))


def media_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo and video counts of training listings."""
    return media_summary(tables.train_listings(spark, data_dir))


def species_by_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species against adoption speed with row percentages."""
    return crosstab(tables.train_listings(spark, data_dir), "Type", "AdoptionSpeed", [0, 1, 2, 3, 4])


def clipped_histograms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of capped age, photo counts and capped paid fees."""
    df = tables.train_listings(spark, data_dir).select("Age", "PhotoAmt", "Fee")
    return (clipped_histogram(df, "age", "Age", 30, upper=60)
            .unionByName(clipped_histogram(df, "photos", "PhotoAmt", 20))
            .unionByName(clipped_histogram(df, "fee", "Fee", 30, upper=500, where=F.col("Fee") > 0)))


def class_balance_by_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task mode and kept class: listings, mode total and share."""
    return class_balance(tables.labelled_train_listings(spark, data_dir))


def listing_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and out-of-domain counts per checked listing column."""
    listings = tables.distinct_listings(spark, data_dir)
    domains = listing_domains(
        encode.dictionary_ids(tables.read_table(spark, data_dir, "breed_labels"), "BreedID"),
        encode.dictionary_ids(tables.read_table(spark, data_dir, "color_labels"), "ColorID"),
        encode.dictionary_ids(tables.read_table(spark, data_dir, "state_labels"), "StateID"))
    return quality_report(listings, domains)


_TRAIN = "(SELECT DISTINCT * FROM listings WHERE split = 'train')"

# Profiles in DuckDB SQL over the raw tables, for comparison in tests.
CATEGORY_DISTRIBUTION_SQL = f"""
WITH t AS {_TRAIN},
u AS (SELECT column_name, code FROM (UNPIVOT (SELECT AdoptionSpeed, Type, Gender, Health, Vaccinated FROM t)
      ON AdoptionSpeed, Type, Gender, Health, Vaccinated INTO NAME column_name VALUE code))
SELECT column_name, CAST(code AS INTEGER) AS code, CAST(count(*) AS BIGINT) AS listings,
       100.0 * count(*) / (SELECT count(*) FROM t) AS percent
FROM u GROUP BY column_name, code
"""

DESCRIBE_AGE_SQL = f"""
SELECT CAST(count(Age) AS BIGINT) AS count, avg(Age) AS mean, stddev_samp(Age) AS std,
  CAST(min(Age) AS DOUBLE) AS min, quantile_cont(Age, 0.25) AS p25, quantile_cont(Age, 0.5) AS p50,
  quantile_cont(Age, 0.75) AS p75, CAST(max(Age) AS DOUBLE) AS max
FROM {_TRAIN} WHERE Age IS NOT NULL
"""

FEE_SUMMARY_SQL = f"""
SELECT CAST(count_if(Fee = 0) AS BIGINT) AS free, CAST(count(*) - count_if(Fee = 0) AS BIGINT) AS paid,
  100.0 * count_if(Fee = 0) / count(*) AS free_percent,
  100.0 * (count(*) - count_if(Fee = 0)) / count(*) AS paid_percent,
  min(Fee) AS min_fee, max(Fee) AS max_fee, avg(Fee) FILTER (WHERE Fee > 0) AS mean_paid_fee
FROM {_TRAIN}
"""

MEDIA_SUMMARY_SQL = f"""
SELECT avg(PhotoAmt) AS mean_photos, max(PhotoAmt) AS max_photos, avg(VideoAmt) AS mean_videos,
  CAST(max(VideoAmt) AS INTEGER) AS max_videos, CAST(count_if(PhotoAmt = 0) AS BIGINT) AS no_photo_listings
FROM {_TRAIN}
"""

SPECIES_BY_SPEED_SQL = f"""
WITH t AS {_TRAIN},
g AS (SELECT DISTINCT Type, s AS AdoptionSpeed FROM t, (SELECT unnest([0, 1, 2, 3, 4]) AS s)),
c AS (SELECT Type, AdoptionSpeed, count(*) AS n FROM t WHERE AdoptionSpeed IS NOT NULL GROUP BY ALL)
SELECT g.Type, g.AdoptionSpeed, CAST(coalesce(c.n, 0) AS BIGINT) AS listings,
  100.0 * coalesce(c.n, 0) / nullif(sum(coalesce(c.n, 0)) OVER (PARTITION BY g.Type), 0) AS row_percent
FROM g LEFT JOIN c USING (Type, AdoptionSpeed)
"""


def _histogram_sql(series: str, expr: str, bins: int, where: str) -> str:
    return f"""
SELECT '{series}' AS series, CAST(b.bin AS INTEGER) AS bin,
  r.lo + (b.bin - 1) * (r.hi - r.lo) / {bins} AS low, r.lo + b.bin * (r.hi - r.lo) / {bins} AS high,
  CAST((SELECT count(*) FROM v_{series} v WHERE least({bins}, greatest(1,
     CASE WHEN v.x < r.lo + (floor((v.x - r.lo) / ((r.hi - r.lo) / {bins}))) * (r.hi - r.lo) / {bins}
          THEN floor((v.x - r.lo) / ((r.hi - r.lo) / {bins}))
          WHEN v.x >= r.lo + (floor((v.x - r.lo) / ((r.hi - r.lo) / {bins})) + 1) * (r.hi - r.lo) / {bins}
          THEN floor((v.x - r.lo) / ((r.hi - r.lo) / {bins})) + 2
          ELSE floor((v.x - r.lo) / ((r.hi - r.lo) / {bins})) + 1 END)) = b.bin) AS BIGINT) AS listings
FROM (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v_{series}) r,
     (SELECT unnest(range(1, {bins} + 1)) AS bin) b
"""


CLIPPED_HISTOGRAMS_SQL = f"""
WITH t AS {_TRAIN},
v_age AS (SELECT CAST(least(Age, 60) AS DOUBLE) AS x FROM t WHERE Age IS NOT NULL),
v_photos AS (SELECT CAST(PhotoAmt AS DOUBLE) AS x FROM t WHERE PhotoAmt IS NOT NULL),
v_fee AS (SELECT CAST(least(Fee, 500) AS DOUBLE) AS x FROM t WHERE Fee IS NOT NULL AND Fee > 0)
{_histogram_sql('age', 'x', 30, '')}
UNION ALL {_histogram_sql('photos', 'x', 20, '')}
UNION ALL {_histogram_sql('fee', 'x', 30, '')}
"""

_MODES_SQL = """(VALUES ('all_multiclass', NULL, 0, 0), ('all_multiclass', NULL, 1, 1), ('all_multiclass', NULL, 2, 2),
  ('all_multiclass', NULL, 3, 3), ('all_multiclass', NULL, 4, 4),
  ('all_4class', NULL, 1, 0), ('all_4class', NULL, 2, 1), ('all_4class', NULL, 3, 2), ('all_4class', NULL, 4, 3),
  ('dogs_extreme', 1, 0, 0), ('dogs_extreme', 1, 4, 1),
  ('dogs_month_vs_100', 1, 2, 0), ('dogs_month_vs_100', 1, 4, 1),
  ('dogs_adjacent', 1, 2, 0), ('dogs_adjacent', 1, 3, 1),
  ('cats_month_vs_100', 2, 2, 0), ('cats_month_vs_100', 2, 4, 1)) AS m(mode, species, AdoptionSpeed, label)"""

CLASS_BALANCE_BY_MODE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM listings WHERE split = 'train' AND AdoptionSpeed IS NOT NULL),
c AS (SELECT m.mode, m.AdoptionSpeed, m.label,
        (SELECT count(*) FROM t WHERE t.AdoptionSpeed = m.AdoptionSpeed
           AND (m.species IS NULL OR t.Type = m.species)) AS n
      FROM {_MODES_SQL})
SELECT mode, CAST(AdoptionSpeed AS INTEGER) AS AdoptionSpeed, CAST(label AS INTEGER) AS label,
  CAST(n AS BIGINT) AS listings, CAST(sum(n) OVER (PARTITION BY mode) AS BIGINT) AS samples,
  n / nullif(sum(n) OVER (PARTITION BY mode), 0) AS share
FROM c
"""

LISTING_QUALITY_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM listings),
b AS (SELECT BreedID AS v FROM breed_labels UNION SELECT 0),
c AS (SELECT ColorID AS v FROM color_labels),
c0 AS (SELECT ColorID AS v FROM color_labels UNION SELECT 0),
s AS (SELECT StateID AS v FROM state_labels),
checks AS (
  SELECT 'Type' AS column_name, Type AS x, Type IN (1, 2) AS ok, TRUE AS scope FROM l
  UNION ALL SELECT 'Breed1', Breed1, Breed1 IN (SELECT v FROM b), TRUE FROM l
  UNION ALL SELECT 'Breed2', Breed2, Breed2 IN (SELECT v FROM b), TRUE FROM l
  UNION ALL SELECT 'Gender', Gender, Gender IN (1, 2, 3), TRUE FROM l
  UNION ALL SELECT 'Color1', Color1, Color1 IN (SELECT v FROM c), TRUE FROM l
  UNION ALL SELECT 'Color2', Color2, Color2 IN (SELECT v FROM c0), TRUE FROM l
  UNION ALL SELECT 'Color3', Color3, Color3 IN (SELECT v FROM c0), TRUE FROM l
  UNION ALL SELECT 'MaturitySize', MaturitySize, MaturitySize IN (0, 1, 2, 3, 4), TRUE FROM l
  UNION ALL SELECT 'FurLength', FurLength, FurLength IN (0, 1, 2, 3), TRUE FROM l
  UNION ALL SELECT 'Vaccinated', Vaccinated, Vaccinated IN (1, 2, 3), TRUE FROM l
  UNION ALL SELECT 'Dewormed', Dewormed, Dewormed IN (1, 2, 3), TRUE FROM l
  UNION ALL SELECT 'Sterilized', Sterilized, Sterilized IN (1, 2, 3), TRUE FROM l
  UNION ALL SELECT 'Health', Health, Health IN (0, 1, 2, 3), TRUE FROM l
  UNION ALL SELECT 'State', State, State IN (SELECT v FROM s), TRUE FROM l
  UNION ALL SELECT 'AdoptionSpeed', AdoptionSpeed, AdoptionSpeed IN (0, 1, 2, 3, 4), split = 'train' FROM l)
SELECT column_name, CAST(count_if(scope) AS BIGINT) AS rows,
  CAST(count_if(scope AND x IS NULL) AS BIGINT) AS nulls,
  CAST(count_if(scope AND x IS NOT NULL AND NOT ok) AS BIGINT) AS out_of_domain
FROM checks GROUP BY column_name
"""
