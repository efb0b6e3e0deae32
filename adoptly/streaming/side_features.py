"""Per-listing sentiment and annotation features kept current as side files arrive.

Files of both kinds are parsed row by row in the stream (the same
expressions as the batch features), then grouped by (split, PetID) in
``applyInPandasWithState``. A listing's state holds its sentiment features
and, per annotation index, the image's partial sums (or a marker for an
invalid body). On every update the listing's features are recomputed from
the whole state, so the gap rule holds whatever order the indexes arrive in:
a late index 2 opens up indexes 3, 4, ... that arrived before it. State is
bounded by the files of one listing and checkpointed with the query.

Each micro-batch writes its updated rows to its own folder, replaced as a
whole if the batch is replayed; the current table is the latest row per
listing. Unparsable files are set aside by a second query.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adoptly.operators import documents
from adoptly.presets import ANNOTATION_COLS, SENTIMENT_COLS
from adoptly.sources import side_files as sf
from adoptly.sources import tables
from adoptly.streaming.listings import run_to_end

IMAGE_FIELDS = ["n_labels", "sum_labels", "max_label", "has_color", "red", "green", "blue", "frac", "crop"]
OUT_SCHEMA = "split string, PetID string, features array<double>"
STATE_SCHEMA = T.StructType([T.StructField("state", T.StringType())])


def file_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return (spark.readStream.schema(tables.TEXT_FILE_SCHEMA).options(**{"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})
            .parquet(source_dir))


def sentiment_events(files: DataFrame) -> DataFrame:
    """One event per well-named sentiment file with its five features; invalid bodies are marked."""
    named = sf.with_entity_name(files).where("name_ok")
    docs = named.select("split", "PetID", sf.parse_document(F.col("body"), sf.SENTIMENT_DOC_SCHEMA).alias("doc"))
    valid = F.col("doc").isNotNull()
    sentences = F.coalesce(F.col("doc.sentences"), F.array())
    scored = F.filter(sentences, lambda s: s["sentiment"].isNotNull())

    def mean_of(field):
        total = F.aggregate(scored, F.lit(0.0), lambda acc, s: acc + F.coalesce(s["sentiment"][field], F.lit(0.0)))
        return F.when(F.size(scored) > 0, total / F.size(scored)).otherwise(F.lit(0.0))

    values = {
        "sentiment_score": F.coalesce(F.col("doc.documentSentiment.score"), F.lit(0.0)),
        "sentiment_magnitude": F.coalesce(F.col("doc.documentSentiment.magnitude"), F.lit(0.0)),
        "avg_sentence_score": mean_of("score"),
        "avg_sentence_magnitude": mean_of("magnitude"),
        "num_sentences": F.size(sentences).cast("double"),
    }
    return docs.select("split", "PetID", F.lit("sentiment").alias("kind"), F.lit(None).cast("int").alias("idx"),
                       valid.alias("valid"), *[F.when(valid, values[c]).cast("double").alias(c) for c in SENTIMENT_COLS],
                       *[F.lit(None).cast("double").alias(c) for c in IMAGE_FIELDS])


def annotation_events(files: DataFrame) -> DataFrame:
    """One event per well-named annotation file; an invalid body still counts for the gap rule."""
    named = sf.with_indexed_name(files, sf.INDEXED_JSON_NAME).where("name_ok")
    docs = named.select("split", "PetID", "idx",
                        sf.parse_document(F.col("body"), sf.ANNOTATION_DOC_SCHEMA).alias("doc"))
    sums = documents.image_sum_columns()
    return docs.select("split", "PetID", F.lit("metadata").alias("kind"), "idx",
                       F.col("doc").isNotNull().alias("valid"),
                       *[F.lit(None).cast("double").alias(c) for c in SENTIMENT_COLS],
                       *[sums[c].cast("double").alias(c) for c in IMAGE_FIELDS])


def pooled_features(state: dict) -> list[float]:
    """The 13 features of one listing from its state, as the batch job computes them."""
    sent = state.get("sent")
    out = list(sent) if sent else [0.0] * len(SENTIMENT_COLS)
    images = {int(k): v for k, v in state.get("img", {}).items()}
    kept, i = [], 1
    while i in images:
        if images[i] is not None:
            kept.append(dict(zip(IMAGE_FIELDS, images[i])))
        i += 1
    n = sum(im["n_labels"] for im in kept)
    maxes = [im["max_label"] for im in kept if im["max_label"] is not None]

    def mean(field):
        vals = [im[field] for im in kept if im[field] is not None]
        return sum(vals) / len(vals) if vals else 0.0

    total = sum(im["sum_labels"] for im in kept)
    out += [max(maxes) if maxes else 0.0, total / n if n else 0.0, float(n),
            mean("red"), mean("green"), mean("blue"), mean("frac"), mean("crop")]
    return out


def packed_events(events: DataFrame) -> DataFrame:
    """Events with their features in one array: most groups hold a few rows, and each column costs them more than these rows do."""
    values = F.when(F.col("kind") == "sentiment", F.array(*SENTIMENT_COLS)).otherwise(F.array(*IMAGE_FIELDS))
    return events.select("split", "PetID", "kind", "idx", "valid", values.alias("features"))


def update_listing(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    current = json.loads(state.get[0]) if state.exists else {"sent": None, "img": {}}
    for batch in events:
        for kind, idx, valid, features in zip(batch["kind"], batch["idx"], batch["valid"], batch["features"]):
            if kind == "sentiment":
                if valid and current["sent"] is None:
                    current["sent"] = [float(v) for v in features]
            elif current["img"].get(str(int(idx))) is None:
                current["img"][str(int(idx))] = [None if v is None or math.isnan(v) else float(v) for v in features] if valid else None
    state.update((json.dumps(current),))
    yield pd.DataFrame({"split": [key[0]], "PetID": [key[1]], "features": [pooled_features(current)]})


def maintain_side_features(spark: SparkSession, sentiment_dir: str, metadata_dir: str, target: str,
                           quarantine: str, checkpoints: str) -> None:
    """Run both file streams to their current end, updating ``target`` and setting aside bad files."""
    sent = file_stream(spark, sentiment_dir)
    meta = file_stream(spark, metadata_dir)
    events = sentiment_events(sent).unionByName(annotation_events(meta))
    updates = packed_events(events).groupBy("split", "PetID").applyInPandasWithState(
        update_listing, OUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    updates = updates.select("split", "PetID", *[F.get("features", F.lit(i)).alias(c) for i, c in enumerate(SENTIMENT_COLS + ANNOTATION_COLS)])

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    q1 = (updates.writeStream.foreachBatch(write_batch).outputMode("update")
          .option("checkpointLocation", f"{checkpoints}/features").trigger(availableNow=True).start())
    bad = (sent.withColumn("kind", F.lit("sentiment")).unionByName(meta.withColumn("kind", F.lit("metadata")))
           .where(~sf.is_json_object(F.col("body"))))
    q2 = (bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoints}/quarantine")
          .trigger(availableNow=True).start(quarantine))
    run_to_end(q1)
    run_to_end(q2)


def current_side_features(spark: SparkSession, target: str, listings: DataFrame) -> DataFrame:
    """Latest features per listing, zeros for listings without files."""
    updates = spark.read.parquet(target)
    w = Window.partitionBy("split", "PetID").orderBy(F.desc("batch"))
    latest = updates.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")
    out = documents.attach_features(listings.select("split", "PetID"), latest, SENTIMENT_COLS + ANNOTATION_COLS)
    return out
