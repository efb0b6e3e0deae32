"""Near-duplicate documents by SimHash, found with balls that meet in the middle.

Two fingerprints at most ``2 * half`` bits apart have a common neighbour within
``half`` bits of both. So every distinct fingerprint is sent to all values in
its ball of that radius, and fingerprints that meet at a value are linked. A
value's group holds at most one ball of distinct fingerprints, whatever the
number of documents that share them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adoptly.llm.components import connected_components
from adoptly.session import checkpoint
from adoptly.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_BLOCK = 1 << 16


def _fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits over the XXH64 of all shingles, as a signed 64-bit integer."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    stops = ends[shingle - 1:].tolist() if len(tokens) >= shingle else [len(joined)]
    digest, ones = xxhash.xxh64_digest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(stops), _BLOCK):
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:at + _BLOCK], stops[at:at + _BLOCK])])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(stops)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, bits): the SimHash of each text's lower-cased word shingles as a signed long.

    A text with fewer words than a shingle is one shingle; a null text or one
    without words has fingerprint zero.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [_fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "bits": pa.array(bits, pa.int64())})

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, bits long"))


def _ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed integers."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect all distinct ``bits`` at most ``max_bits`` apart.

    Only links to the least fingerprint that meets at a value are returned;
    for an even distance these connect all others too, since fingerprints that
    share a neighbour within half the distance are all near each other.
    """
    if max_bits % 2:
        raise ValueError("the largest distance must be even")
    masks = F.array(*[F.lit(m).cast("long") for m in _ball(max_bits // 2)])
    balls = (prints.select("bits").distinct()
             .select("bits", F.explode(masks).alias("mask"))
             .select("bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("meeting")))
    met = balls.withColumn("least", F.min("bits").over(Window.partitionBy("meeting")))
    return (met.where("bits <> least").select(F.col("least").alias("src"), F.col("bits").alias("dst")).distinct()
            .where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: doc_id, fingerprint (16 lowercase hex
    digits) and component_id, the smallest doc_id that links reach. Texts
    without words share fingerprint zero and are linked like any other; rows
    that repeat an id get equal results; a null id is never a component's
    smallest; other columns are ignored.
    """
    prints = checkpoint(fingerprints(docs, shingle, id_col, text_col))
    members = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    linked = members.join(connected_components(near_links(members, max_bits)), members.bits == F.col("node"), "left")
    linked = checkpoint(linked.select("bits", "first_id", F.coalesce("component", "bits").alias("component")))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_bits = linked.join(smallest, "component").select("bits", "component_id")
    return prints.join(by_bits, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
