"""From raw documents to encoded training data: filter, deduplicate, decontaminate, mask and encode.

Every stage takes (spark, docs, data_dir) and its result is stored before the
next one reads it, so a stage starts from files and not from a long lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from adoptly.llm import corpus_stages
from adoptly.session import storage_path
from adoptly.sources.tables import table_path

STAGES = [
    ("toxicity", corpus_stages.reject_toxic),
    ("near_duplicates", corpus_stages.keep_one_of_each_group),
    ("decontamination", corpus_stages.reject_benchmark_passages),
    ("secrets", corpus_stages.mask_secrets),
    ("encoding", corpus_stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's stored result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = storage_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
