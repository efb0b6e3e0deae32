"""Model features per listing.

``base_features`` is one projection of the listing row (numbers, one-hot
codes, colour flags) plus two left joins on (split, PetID) with the pooled
sentiment and annotation blocks. Both blocks come out of aggregates hashed on
the same keys, so the second join reuses the first one's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptly.operators import documents, encode, tasks
from adoptly.presets import (
    MODES, ANNOTATION_COLS, COLOR_COLS, EMBEDDING_DIM, NUMERIC_COLS, ONE_HOT_DOMAINS, ONE_HOT_DROPPED,
    ONE_HOT_ORDER, SENTIMENT_COLS,
)
from adoptly.sources import tables

COLOR_VOCABULARY = [1, 2, 3, 4, 5, 6, 7]


def one_hot_domains(state_ids: list[int]) -> dict[str, list[int]]:
    domains = dict(ONE_HOT_DOMAINS)
    domains["State"] = sorted(state_ids)
    return {c: domains[c] for c in ONE_HOT_ORDER}


def base_feature_names(state_ids: list[int], colors: list[int] = COLOR_VOCABULARY,
                       single_species: bool = False) -> list[str]:
    names = list(NUMERIC_COLS)
    for col, values in one_hot_domains(state_ids).items():
        if single_species and col == "Type":
            continue
        names += [f"{col}_{v}" for v in values if v != ONE_HOT_DROPPED.get(col)]
    names += [f"Color_{v}" for v in colors if v != 0]
    return names + SENTIMENT_COLS + ANNOTATION_COLS


def row_features(listings: DataFrame, state_ids: list[int],
                 colors: list[int] = COLOR_VOCABULARY) -> DataFrame:
    """Numbers, one-hot codes and colour flags: one fused projection."""
    return listings.select(
        "split", "PetID",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_COLS],
        *encode.one_hot_columns(one_hot_domains(state_ids), ONE_HOT_DROPPED),
        *encode.multi_hot_columns(COLOR_COLS, "Color", colors),
    )


def base_features(listings: DataFrame, sentiment_files: DataFrame, metadata_files: DataFrame,
                  state_ids: list[int], colors: list[int] = COLOR_VOCABULARY) -> DataFrame:
    """The 58 non-PCA features per listing, with split and PetID kept."""
    rows = row_features(listings, state_ids, colors)
    sent = documents.sentiment_row_features(documents.sentiment_documents(sentiment_files))
    ann = documents.pool_annotations(
        documents.annotation_image_sums(documents.annotation_documents(metadata_files)))
    out = documents.attach_features(rows, sent, SENTIMENT_COLS)
    out = documents.attach_features(out, ann, ANNOTATION_COLS)
    return out.select("split", "PetID", *base_feature_names(state_ids, colors))


def state_ids(spark: SparkSession, data_dir: str) -> list[int]:
    return encode.dictionary_ids(tables.read_table(spark, data_dir, "state_labels"), "StateID")


def base_features_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = tables.distinct_listings(spark, data_dir)
    return base_features(
        listings,
        tables.read_table(spark, data_dir, "sentiment_files"),
        tables.read_table(spark, data_dir, "metadata_files"),
        state_ids(spark, data_dir),
    )


def base_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 58 non-PCA features of every distinct listing, both splits."""
    return base_features_from_tables(spark, data_dir).drop("split")


def mode_features(spark: SparkSession, data_dir: str, mode_name: str) -> DataFrame:
    """Base features of one mode's training rows with the relabelled class.

    Single-species modes drop ``Type_1``, which is constant there.
    """
    mode = MODES[mode_name]
    listings = tasks.single_mode_rows(tables.labelled_train_listings(spark, data_dir), mode)
    # Only training rows are used, so the side-file scans get the split filter too; the
    # optimizer cannot carry it across the aggregates that build the side blocks.
    sent, meta = (tables.read_table(spark, data_dir, t).where(F.col("split") == "train")
                  for t in ("sentiment_files", "metadata_files"))
    feats = base_features(listings, sent, meta, state_ids(spark, data_dir))
    labels = listings.select("split", "PetID", "label")
    names = base_feature_names(state_ids(spark, data_dir), single_species=mode.species is not None)
    return feats.join(labels, ["split", "PetID"]).select("PetID", *names, "label")


def dogs_month_vs_100_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready features of dogs adopted within 8-30 days (label 0) or after 100 days (label 1)."""
    return mode_features(spark, data_dir, "dogs_month_vs_100")


def unique_embeddings(embeddings: DataFrame, key: tuple[str, ...] = ("PetID", "split")) -> DataFrame:
    """Stored vectors keyed by (PetID, split); a second vector for a key fails the job.

    The grouping doubles as the join's shuffle of the embedding side.
    """
    return (embeddings.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("_n"), F.first("embedding").alias("embedding"))
            .select(*key, F.when(F.col("_n") > 1, F.raise_error(
                F.concat(F.lit("duplicate stored embedding for "), F.col(key[0]))))
                .otherwise(F.col("embedding")).alias("embedding")))


def align_embeddings(listings: DataFrame, embeddings: DataFrame, dim: int = EMBEDDING_DIM,
                     species: int | None = None) -> DataFrame:
    """Each listing's stored vector, or ``dim`` zeros when it has none."""
    if species is not None:
        listings = listings.where(F.col("Type") == species)
    vecs = unique_embeddings(embeddings.select("PetID", "split", "embedding"))
    joined = listings.select("PetID", "split").join(vecs, on=["PetID", "split"], how="left")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return joined.select(
        "PetID", "split",
        F.col("embedding").isNotNull().alias("has_vector"),
        F.coalesce(F.col("embedding"), zeros).alias("embedding"))


def embeddings_for_backbone(spark: SparkSession, data_dir: str, backbone: str | None = None) -> DataFrame:
    """Stored embeddings of one backbone; without a name the table must hold exactly one."""
    emb = tables.read_table(spark, data_dir, "listing_embeddings")
    if backbone is None:
        names = [r[0] for r in emb.select("backbone").distinct().limit(2).collect()]
        if len(names) > 1:
            raise ValueError("several backbones stored; name one")
        return emb
    return emb.where(F.col("backbone") == backbone)


def align_embeddings_job(spark: SparkSession, data_dir: str, species: int | None = None) -> DataFrame:
    """Every distinct listing with its stored image vector or a zero vector."""
    listings = tables.distinct_listings(spark, data_dir)
    return align_embeddings(listings, embeddings_for_backbone(spark, data_dir), species=species)


def _base_features_sql() -> str:
    from adoptly.operators.documents import ANNOTATION_FEATURES_SQL, SENTIMENT_FEATURES_SQL
    states = [s for s in range(41320, 41335)]
    names = base_feature_names(states)
    exprs = [f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_COLS]
    for col, values in one_hot_domains(states).items():
        for v in values:
            if v != ONE_HOT_DROPPED.get(col):
                exprs.append(f"CASE WHEN {col} = {v} THEN 1.0 ELSE 0.0 END AS {col}_{v}")
    exprs += [f"CASE WHEN {v} IN (Color1, Color2, Color3) THEN 1.0 ELSE 0.0 END AS Color_{v}"
              for v in COLOR_VOCABULARY]
    return (f"WITH l AS (SELECT DISTINCT * FROM listings), r AS (SELECT PetID, {', '.join(exprs)} FROM l), "
            f"s AS ({SENTIMENT_FEATURES_SQL}), a AS ({ANNOTATION_FEATURES_SQL}) "
            f"SELECT PetID, {', '.join(names)} FROM r JOIN s USING (PetID) JOIN a USING (PetID)")


# The 58 base features in DuckDB SQL (state ids 41320-41334), for comparison in tests.
BASE_FEATURES_SQL = _base_features_sql()

ALIGN_EMBEDDINGS_SQL = """
WITH l AS (SELECT DISTINCT PetID, split FROM listings)
SELECT l.PetID, l.split, e.embedding IS NOT NULL AS has_vector,
  coalesce(e.embedding, CAST(list_transform(range(1280), lambda i: 0.0) AS FLOAT[])) AS embedding
FROM l LEFT JOIN listing_embeddings e ON e.PetID = l.PetID AND e.split = l.split
"""
