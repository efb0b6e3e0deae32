"""Draw documents whose word runs look like a target's, in proportion to their importance.

Runs of one to three words are hashed into buckets by CRC-32. Each document is
scanned once, its words lower-cased and joined by single spaces, storing the
running CRC; the CRC of every run then follows from two of these prefixes (see
``prefix_crc``). A bucket's gain is the log-odds of meeting it in the target
rather than in the corpus, a document's weight the sum over its runs. Adding a
Gumbel draw made from the document's id and taking the highest scores draws
without replacement, with chances in proportion to the exponential of weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adoptly.llm.prefix_crc import RunningCrc, stretch_crc
from adoptly.llm.words import row_groups, text_buffer
from adoptly.session import checkpoint
from adoptly.sources.tables import table_path

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
_CHUNK_BYTES = 1 << 20
_SPACE = 32
# Letters as they count for a run: capitals in lower case, digits and all bytes beyond ASCII as they are, else a space.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[ord("A"):ord("Z") + 1] += 32
_LETTERS[[b for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha())]] = _SPACE


def run_buckets(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The words of each text, and for each length of run its bucket by the place of its first word (-1: beyond the text)."""
    data, offsets = text_buffer(column)
    # A space after each text keeps its last word apart from the next text.
    letters = np.insert(_LETTERS[data], offsets[1:], _SPACE)
    kept = letters != _SPACE
    kept[1:] |= kept[:-1].copy()
    borders = np.r_[0, np.cumsum(kept)][offsets + np.arange(len(offsets))]
    letters = letters[kept]
    ends = np.flatnonzero(letters == _SPACE)
    starts = np.r_[0, ends[:-1] + 1] if len(ends) else ends
    first = np.searchsorted(starts, borders)
    running = RunningCrc(letters)
    at_start, at_end = running.at(starts), running.at(ends)
    last = np.repeat(first[1:], np.diff(first))
    buckets = []
    for more in range(LONGEST_RUN):
        found = np.full(len(starts), -1, dtype=np.int64)
        whole = np.flatnonzero(np.arange(len(starts)) + more < last)
        to = whole + more
        found[whole] = stretch_crc(at_start[whole], at_end[to], ends[to] - starts[whole]) % BUCKETS
        buckets.append(found)
    return np.diff(first), buckets


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        column = batch.column("text")
        for start, end in row_groups(column, _CHUNK_BYTES):
            for found in run_buckets(column.slice(start, end - start))[1]:
                counts += np.bincount(found + 1, minlength=BUCKETS + 1)[1:]
    met = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(counts[met], pa.int64())], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all ``texts`` (text) fall into each bucket; every task sends one row a bucket at most."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for r in texts.select("text").mapInArrow(_count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-odds of each bucket in the target against the corpus, smoothed by one run a bucket."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())],
                    dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features (runs) and weight (sum of their gains) of every row of ``docs``."""
    padded = np.r_[0, gains]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for start, end in row_groups(column, _CHUNK_BYTES):
                n_words, buckets = run_buckets(column.slice(start, end - start))
                sums = np.r_[0, np.cumsum(sum(padded[found + 1] for found in buckets))]
                upto = np.r_[0, np.cumsum(n_words)]
                runs = sum(np.maximum(n_words - more, 0) for more in range(LONGEST_RUN))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(n_words, pa.int64()), pa.array(runs, pa.int64()),
                     pa.array(np.diff(sums[upto]), pa.int64())], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def gumbel(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel draw that depends on the id and the seed alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / (1 << 32))))


def rank_highest(scored: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """Add ``rank`` to the stored rows ``scored`` (doc_id, n_words, score): 1, 2, ... for those drawn, else null.

    Rows are sorted within ranges of scores and numbered on from the sizes of
    the higher ranges, so no task sorts them all; ranges below the draw are not sorted.
    """
    may = scored.where(F.col("n_words") >= MIN_WORDS)
    groups = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(may.approxQuantile("score", [i / groups for i in range(1, groups)], 1 / (4 * groups))))
    placed = Bucketizer(splits=[-math.inf, *(cuts or [0.0]), math.inf], inputCol="score", outputCol="range").transform(scored)
    sizes = {int(r.range): r["count"] for r in placed.where(F.col("n_words") >= MIN_WORDS).groupBy("range").count().collect()}
    drawn, before, offsets = percent * sum(sizes.values()) // 100, 0, []
    for part in sorted(sizes, reverse=True):
        if before < drawn:
            offsets.append((float(part), before))
        before += sizes[part]
    table = scored.sparkSession.createDataFrame(offsets, "range double, before long")
    high = (F.col("n_words") >= MIN_WORDS) & F.col("range").isin([r for r, _ in offsets])
    place = F.row_number().over(Window.partitionBy("range").orderBy(F.desc("score"), "doc_id"))
    rank = F.col("before") + F.col("place")
    top = (placed.where(high).withColumn("place", place).join(F.broadcast(table), "range")
           .withColumn("rank", F.when(rank <= drawn, rank)))
    rest = placed.where(~high).withColumn("rank", F.lit(None).cast("long"))
    return top.select(*scored.columns, "rank").unionByName(rest.select(*scored.columns, "rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with ``MIN_WORDS`` words or more towards the texts of ``target``.

    Returns doc_id, n_words, n_features, weight, score and rank for every row
    of ``docs`` (doc_id, text). A null or empty text has no runs and weight 0; equal scores go to the smaller id first;
    rows that repeat an id and text share its score and are ranked each; other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = weigh(docs, gains).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
    return rank_highest(checkpoint(scored), percent)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw from all stored documents towards the benchmark's texts."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return resample(docs, spark.read.parquet(table_path(data_dir, "benchmark"))).select(
        "doc_id", "n_features", "weight", "score", "rank")
