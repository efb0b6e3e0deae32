"""Folds, class weights, same-class neighbours and synthetic oversampling.

Classes are hot groups: one label can hold a third of all rows. Nothing here
sorts a whole class in one task:

* ranks within a class come from windows over (class, hash-prefix bucket)
  plus per-bucket offsets, which gives the exact class-wide rank;
* nearest neighbours come from ``operators/neighbors.py``, which compares only
  cells of a class that can hold one;
* synthetic rows are generated from a distributed ``range`` and joined to
  their base rows, never exploded from one row per class.

Random draws derive from ``xxhash64`` / ``md5`` of the seed and ids, so
results do not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptly.functions.metrics import bucketed_prefix_sum
from adoptly.operators.neighbors import CELL_ROWS, nearest_neighbors
from adoptly.session import checkpoint, input_path, stored_once

RANK_BUCKET_HEX = 3          # 4096 hash-prefix buckets per class for exact ranks


def hash_order(seed: int, *cols: str) -> Column:
    """md5 of 'seed:col1:col2...' as hex text: a seeded, order-free shuffle key."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def rank_within(df: DataFrame, group: list[str], order_key: Column, name: str = "rank") -> DataFrame:
    """Exact 0-based rank of each row within its group by ``order_key`` (unique per group).

    Ranks are computed per (group, first hex digits of the key) and shifted by
    the sizes of earlier buckets, so a hot group spreads over many tasks.
    """
    keyed = df.withColumn("_key", order_key).withColumn("_one", F.lit(1))
    ranked = bucketed_prefix_sum(keyed, group, "_key", "_one", F.substring("_key", 1, RANK_BUCKET_HEX))
    return ranked.withColumnRenamed("_before", name).drop("_key", "_one")


def stratified_folds(rows: DataFrame, id_col: str, label: str, group: Sequence[str] = (),
                     k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..k-1; within each group and label fold sizes differ by at most 1.

    Rows are ranked by md5(seed:id) within their class and dealt out in turn.
    """
    key = F.concat(hash_order(seed, id_col), F.col(id_col).cast("string"))
    ranked = rank_within(rows, [*group, label], key, "_rank")
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank")


def class_counts(rows: DataFrame, label: str, group: Sequence[str] = ()) -> DataFrame:
    return rows.groupBy(*group, label).agg(F.count(F.lit(1)).alias("listings"))


def balanced_weights(rows: DataFrame, label: str, group: Sequence[str] = ()) -> DataFrame:
    """(group..., label, listings, weight) with weight n / (K * n_label) over labels present."""
    c = class_counts(rows, label, group)
    w = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    n, k = F.sum("listings").over(w), F.count(F.lit(1)).over(w)
    return c.select(*group, label, "listings", (n / (k * F.col("listings"))).alias("weight"))


def custom_weights(rows: DataFrame, label: str, w0: float, group: Sequence[str] = ()) -> DataFrame:
    """Weight w0 for relabelled class 0 and 1.0 for the rest."""
    c = class_counts(rows, label, group)
    return c.withColumn("weight", F.when(F.col(label) == 0, F.lit(float(w0))).otherwise(1.0))


def binary_unbalance_weights(rows: DataFrame, label: str, group: Sequence[str] = ()) -> DataFrame:
    """The minority label (label 1 on a tie) gets n_major / n_minor, the other 1.0."""
    c = class_counts(rows, label, group)
    w = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    mx, mn = F.max("listings").over(w), F.min("listings").over(w)
    n_labels = F.count(F.lit(1)).over(w)
    is_minor = (F.col("listings") < mx) | ((mx == mn) & (F.col(label) == 1) & (n_labels == 2))
    return c.withColumn("weight", F.when(is_minor & (n_labels == 2), mx / F.col("listings")).otherwise(1.0))


def attach_weights(rows: DataFrame, weights: DataFrame, label: str, group: Sequence[str] = (),
                   out: str = "weight") -> DataFrame:
    """Join per-class weights onto rows; the class table has one row per class."""
    table = weights.select(*group, label, F.col("weight").alias(out))
    return rows.join(F.broadcast(table), [*group, label], "left").fillna(1.0, [out])


# ---- synthetic minority oversampling ----

def smote_k(sizes: dict, k: int = 5) -> int:
    smallest = min(sizes.values())
    if smallest < 2:
        raise ValueError("a class with one row cannot be oversampled")
    return max(1, min(k, smallest - 1))


def _unit(seed: int, *parts: Column) -> Column:
    """A uniform draw in [0, 1) from a hash of the seed and ``parts``."""
    h = F.xxhash64(F.lit(seed), *parts)
    return F.pmod(h, F.lit(1 << 31)).cast("double") / float(1 << 31)


def smote(rows: DataFrame, id_col: str, vec: str, label: str, seed: int = 42, k: int = 5,
          cell_rows: int = CELL_ROWS) -> DataFrame:
    """Grow every smaller class to the majority size with x + u (y - x).

    x is a real row of the class drawn uniformly, y one of x's k nearest
    same-class rows, u uniform in [0, 1) and shared by all features. Returns
    the real rows and the synthetic ones (``synthetic`` true, id
    '{label}-syn-{j}'). Pass training rows only: held-out rows must never be
    resampled.
    """
    spark = rows.sparkSession
    sizes = {r[0]: r[1] for r in class_counts(rows, label).collect()}
    kk = smote_k(sizes, k)
    major = max(sizes.values())
    deficits = sorted((c, major - n) for c, n in sizes.items() if n < major)
    base = rows.select(F.col(id_col).cast("string").alias(id_col), label, F.col(vec).cast(T.ArrayType(T.DoubleType())).alias(vec))
    real = base.withColumn("synthetic", F.lit(False))
    if not deficits:
        return real
    minority = base.where(F.col(label).isin([c for c, _ in deficits]))
    ranked = rank_within(minority, [label], F.concat(hash_order(seed, id_col), F.col(id_col)), "_idx")
    # Synthetic row j of class c: spread over a distributed range, mapped back by offsets.
    offsets, total = [], 0
    for c, m in deficits:
        offsets.append((c, total, m, sizes[c]))
        total += m
    plan = spark.createDataFrame(offsets, f"{label} long, _start long, _m long, _n long")
    ids = spark.range(total)
    starts = F.array(*[F.lit(o[1]) for o in offsets])
    slot = F.size(F.filter(starts, lambda s: s <= F.col("id"))) - 1
    syn = ids.withColumn("_slot", slot).join(
        F.broadcast(plan.withColumn("_slot", F.row_number().over(Window.orderBy("_start")) - 1)), "_slot")
    syn = syn.select(F.col(label).cast(rows.schema[label].dataType).alias(label),
                     (F.col("id") - F.col("_start")).alias("_j"), "_n")
    syn = syn.withColumn("_idx", F.pmod(F.xxhash64(F.lit(seed), F.lit("base"), F.col(label), F.col("_j")),
                                        F.col("_n")))
    syn = syn.withColumn("_nbr_rank", (F.pmod(F.xxhash64(F.lit(seed), F.lit("nbr"), F.col(label), F.col("_j")),
                                              F.lit(kk)) + 1).cast("int"))
    syn = syn.withColumn("_u", _unit(seed, F.lit("u"), F.col(label), F.col("_j")))
    with_base = syn.join(ranked.select(label, "_idx", F.col(id_col).alias("_x_id"), F.col(vec).alias("_x")),
                         [label, "_idx"])
    nbrs = nearest_neighbors(minority, id_col, vec, [label], kk, cell_rows)
    # A class with fewer than k other rows offers fewer neighbours; draw among those present.
    n_nbrs = nbrs.groupBy(label, id_col).agg(F.max("rank").alias("_have"))
    with_base = with_base.join(n_nbrs.withColumnRenamed(id_col, "_x_id"), [label, "_x_id"]).withColumn(
        "_nbr_rank", ((F.col("_nbr_rank") - 1) % F.col("_have") + 1).cast("int"))
    picked = with_base.join(nbrs.select(label, F.col(id_col).alias("_x_id"), F.col("rank").alias("_nbr_rank"),
                                        F.col("neighbor").alias("_y_id")), [label, "_x_id", "_nbr_rank"])
    vecs = minority.select(F.col(id_col).alias("_y_id"), F.col(vec).alias("_y"))
    joined = picked.join(vecs, "_y_id")
    synthetic = joined.select(
        F.concat(F.col(label).cast("string"), F.lit("-syn-"), F.col("_j").cast("string")).alias(id_col),
        label,
        F.zip_with("_x", "_y", lambda a, b: a + F.col("_u") * (b - a)).alias(vec),
        F.lit(True).alias("synthetic"))
    return real.unionByName(synthetic)


def smote_summary(oversampled: DataFrame, label: str) -> DataFrame:
    """(label, original, synthetic, total) per class."""
    return oversampled.groupBy(label).agg(
        F.count_if(~F.col("synthetic")).alias("original"), F.count_if(F.col("synthetic")).alias("synthetic"),
        F.count(F.lit(1)).alias("total")).select(F.col(label).cast("int").alias("label"), "original",
                                                   "synthetic", "total")



# ---- jobs over the listing tables ----

NEIGHBOR_POINT_COLS = ["Age", "Fee", "Quantity", "PhotoAmt"]


def _mode_rows(spark: SparkSession, data_dir: str, modes: Sequence[str] | None = None) -> DataFrame:
    from adoptly.operators import tasks
    from adoptly.sources import tables

    return tasks.mode_rows(tables.labelled_train_listings(spark, data_dir), modes)


def stratified_folds_job(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Every mode's training rows dealt into k folds, balanced within each class."""
    rows = _mode_rows(spark, data_dir).select("mode", "PetID", "label")
    return stratified_folds(rows, "PetID", "label", ["mode"], k, seed).select("mode", "PetID", "label", "fold")


def balanced_class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_weights(_mode_rows(spark, data_dir), "label", ["mode"]).select(
        "mode", "label", F.col("listings").cast("long"), "weight")


def custom_class_weights_job(spark: SparkSession, data_dir: str, w0: float = 5.0) -> DataFrame:
    """Relabelled class 0 of each multiclass mode weighted w0, the rest 1.0."""
    from adoptly.presets import MULTICLASS_MODES

    rows = _mode_rows(spark, data_dir, MULTICLASS_MODES)
    classes = rows.groupBy("mode", "label").agg(F.min("AdoptionSpeed").alias("AdoptionSpeed"))
    weights = custom_weights(rows, "label", w0, ["mode"]).select("mode", "label", "weight")
    return classes.join(weights, ["mode", "label"]).select("mode", "label", "AdoptionSpeed", "weight")


def binary_unbalance_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from adoptly.presets import BINARY_MODES

    return binary_unbalance_weights(_mode_rows(spark, data_dir, BINARY_MODES), "label", ["mode"]).select(
        "mode", "label", F.col("listings").cast("long"), "weight")


def same_class_neighbors_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k nearest same-class listings of each all_multiclass row over (Age, Fee, Quantity, PhotoAmt)."""
    rows = _mode_rows(spark, data_dir, ["all_multiclass"])
    points = rows.select("PetID", "label", F.array(*[F.col(c).cast("double") for c in NEIGHBOR_POINT_COLS])
                         .alias("point"))
    return nearest_neighbors(points, "PetID", "point", ["label"], k).select("PetID", "rank", "neighbor", "distance")


def oversampled_features(spark: SparkSession, data_dir: str, mode: str = "all_multiclass",
                         seed: int = 42) -> DataFrame:
    """A mode's base feature rows plus SMOTE rows: (PetID, label, features, synthetic)."""
    from adoptly.operators import features

    feats = features.mode_features(spark, data_dir, mode)
    names = [c for c in feats.columns if c not in ("PetID", "label")]
    # SMOTE reads its input several times (class sizes, ranks, both sides of the
    # neighbour search); store the features once instead of re-parsing side files.
    rows = checkpoint(feats.select("PetID", "label", F.array(*[F.col(c) for c in names]).alias("features")))
    return smote(rows, "PetID", "features", "label", seed)


def smote_oversample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class of all_multiclass: original, synthetic and total rows after SMOTE. The rows themselves are stored, synthetic ones marked."""
    rows = stored_once(oversampled_features(spark, data_dir), input_path(spark, data_dir, "oversampled", "all_multiclass"))
    return smote_summary(rows, "label")


_MODE_ROWS_SQL = """(SELECT m.mode, t.PetID, t.AdoptionSpeed, CAST(list_position(m.classes, t.AdoptionSpeed) - 1 AS INTEGER) AS label,
   t.Age, t.Fee, t.Quantity, t.PhotoAmt
 FROM (SELECT DISTINCT * FROM listings WHERE split = 'train' AND AdoptionSpeed IS NOT NULL) t
 JOIN (VALUES ('all_multiclass', NULL, [0, 1, 2, 3, 4]), ('all_4class', NULL, [1, 2, 3, 4]),
        ('dogs_extreme', 1, [0, 4]), ('dogs_month_vs_100', 1, [2, 4]), ('dogs_adjacent', 1, [2, 3]),
        ('cats_month_vs_100', 2, [2, 4])) AS m(mode, species, classes)
   ON list_contains(m.classes, t.AdoptionSpeed) AND (m.species IS NULL OR t.Type = m.species))"""

# Class weights in DuckDB SQL, for comparison in tests.
BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT mode, label, CAST(count(*) AS BIGINT) AS listings FROM {_MODE_ROWS_SQL} GROUP BY mode, label)
SELECT mode, label, listings,
  sum(listings) OVER (PARTITION BY mode) / (count(*) OVER (PARTITION BY mode) * listings) AS weight FROM c
"""

CUSTOM_CLASS_WEIGHTS_SQL = f"""
SELECT mode, label, min(AdoptionSpeed) AS AdoptionSpeed, CASE WHEN label = 0 THEN 5.0 ELSE 1.0 END AS weight
FROM {_MODE_ROWS_SQL} WHERE mode IN ('all_multiclass', 'all_4class') GROUP BY mode, label
"""

BINARY_UNBALANCE_WEIGHTS_SQL = f"""
WITH c AS (SELECT mode, label, CAST(count(*) AS BIGINT) AS listings FROM {_MODE_ROWS_SQL}
           WHERE mode NOT IN ('all_multiclass', 'all_4class') GROUP BY mode, label),
w AS (SELECT *, max(listings) OVER (PARTITION BY mode) AS mx, min(listings) OVER (PARTITION BY mode) AS mn,
        count(*) OVER (PARTITION BY mode) AS k FROM c)
SELECT mode, label, listings,
  CASE WHEN k = 2 AND (listings < mx OR (mx = mn AND label = 1)) THEN mx / listings ELSE 1.0 END AS weight FROM w
"""

# Brute-force neighbours in DuckDB SQL: every same-class pair, ranked.
SAME_CLASS_NEIGHBORS_SQL = f"""
WITH r AS (SELECT PetID, label, CAST(Age AS DOUBLE) AS a, CAST(Fee AS DOUBLE) AS f, CAST(Quantity AS DOUBLE) AS q,
             CAST(PhotoAmt AS DOUBLE) AS p FROM {_MODE_ROWS_SQL} WHERE mode = 'all_multiclass'),
d AS (SELECT x.PetID, y.PetID AS neighbor,
        sqrt((x.a - y.a) * (x.a - y.a) + (x.f - y.f) * (x.f - y.f) + (x.q - y.q) * (x.q - y.q)
             + (x.p - y.p) * (x.p - y.p)) AS distance
      FROM r x JOIN r y ON x.label = y.label AND x.PetID <> y.PetID),
k AS (SELECT *, row_number() OVER (PARTITION BY PetID ORDER BY distance, neighbor) AS rank FROM d)
SELECT PetID, CAST(rank AS INTEGER) AS rank, neighbor, distance FROM k WHERE rank <= 5
"""
