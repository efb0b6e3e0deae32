"""Steps that turn raw documents into encoded training data, each over all that the step before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptly.llm import decontamination, piece_encoding, secret_scan, simhash_dedup, toxicity
from adoptly.sources.tables import table_path


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, by a model fitted on the labelled ones."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_on_labels(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group, the one with the smallest id; null ids come last.

    Merged sources reuse ids, so a row is known by its id and text together.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = simhash_dedup.near_duplicates(keyed, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id").distinct()
    first = (keyed.select("_row", "doc_id").join(groups, "_row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row"))
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row", "doc_id"]).select(*docs.columns)


def reject_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the values of secrets that look live; all documents stay."""
    named = docs.withColumn("_repository", F.concat_ws("/", "source", "lang"))
    masked = secret_scan.mask_live_secrets(named, "_repository", "source")
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids and best segmentations, with the model in the folder TOKENIZER_DIR."""
    return piece_encoding.encode(docs, piece_encoding.load_pieces(piece_encoding.default_model()))
