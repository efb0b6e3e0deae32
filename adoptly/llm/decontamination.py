"""Benchmark passages in a corpus, by SimHash over item-sized windows.

Every item of the benchmark has one fingerprint. Windows of the item's size
slide over each text; an index on parts of the fingerprint returns every item
within the Hamming radius, since two fingerprints that differ in few bits agree
nearly everywhere in at least one part. Candidates count only if the weighted
Jaccard similarity of their word shingles is high enough. Letter case does not
count: both sides are case-folded first.

Windows without any shingle of the benchmark cannot be similar, so a vectorised
look-up of shingle hashes decides first where windows are worth making.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptly.llm import words
from adoptly.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 23
_PARTS = 8
# The benchmark is a query set; so many items at a time go to all tasks.
ITEMS_PER_PASS = 5_000
_CHUNK_BYTES = 8 << 20
_BITS = np.array([bin(i).count("1") for i in range(1 << 16)], dtype=np.uint8)


def _folded(texts: pa.Array) -> pa.Array:
    """Texts without letter case, in every script; word borders stay. A null text is empty."""
    return pa.array([(t or "").casefold() for t in texts.to_pylist()], pa.large_string())


def _shingles(text_words: np.ndarray, size: int) -> np.ndarray:
    """Shingle hashes of one text; fewer words than a shingle make one."""
    return words.window_hashes(text_words, min(size, max(1, len(text_words))))


def _votes(shingles: np.ndarray) -> np.ndarray:
    """Each shingle's bits as votes of +1 and -1."""
    return np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits between fingerprints given as rows of 8 bytes."""
    return _BITS[np.bitwise_xor(a, b).view(np.uint16)].sum(axis=-1, dtype=np.int32)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    values, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = np.bincount(inverse[:len(a)], minlength=len(values))
    right = np.bincount(inverse[len(a):], minlength=len(values))
    return float(np.minimum(left, right).sum() / max(1, np.maximum(left, right).sum()))


class FingerprintIndex:
    """Item fingerprints by each of their bytes.

    Fingerprints within ``radius`` bits have a byte within ``radius // 8`` bits
    of the other's, so looking up each byte's neighbourhood misses none.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints, self.radius = fingerprints, radius
        near = _BITS[np.bitwise_xor.outer(np.arange(256), np.arange(256))] <= radius // _PARTS
        # by_part[p, value]: which items have, in part p, a byte near that value.
        self.by_part = np.stack([near[:, fingerprints[:, p]] for p in range(_PARTS)])

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query, item) within the radius."""
        candidates = np.zeros((len(queries), len(self.fingerprints)), dtype=bool)
        for p in range(_PARTS):
            candidates |= self.by_part[p, queries[:, p]]
        q, i = np.nonzero(candidates)
        close = _distance(queries[q], self.fingerprints[i]) <= self.radius
        return q[close], i[close]


class _Benchmark:
    """Items with equal shingle counts share a window size."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, least: float, radius: int):
        self.shingle, self.least = shingle, least
        data, offsets = words.text_buffer(_folded(pa.array([t for _, t in items], pa.string())))
        starts, ends, first = words.word_spans(data, offsets)
        hashes = words.word_hashes(data, starts, ends)
        self.ids, self.bags, self.sizes = [], [], []
        for k, (item, _) in enumerate(items):
            own = hashes[first[k]:first[k + 1]]
            if len(own):
                self.ids.append(item)
                self.bags.append(_shingles(own, shingle))
                self.sizes.append(len(own))
        self.by_size: dict[int, tuple[np.ndarray, FingerprintIndex]] = {}
        for size in sorted(set(self.sizes)):
            own = np.flatnonzero(np.array(self.sizes) == size)
            prints = np.stack([np.packbits(_votes(self.bags[k]).sum(axis=0) > 0) for k in own])
            self.by_size[size] = own, FingerprintIndex(prints, radius)
        # Words per shingle (shorter only for items of few words) -> sorted shingle hashes.
        self.known = {n: np.unique(np.concatenate([b for b, s in zip(self.bags, self.sizes) if min(s, shingle) == n]))
                      for n in {min(s, shingle) for s in self.sizes}}

    def search(self, texts: pa.Array) -> list[tuple[int, int, float, int, int]]:
        """(row, item, similarity, start, size) of every item found in a column of texts."""
        rows = []
        for begin, end in words.row_groups(texts, _CHUNK_BYTES):
            data, offsets = words.text_buffer(_folded(texts.slice(begin, end - begin)))
            starts, ends, first = words.word_spans(data, offsets)
            hashes = words.word_hashes(data, starts, ends)
            places = {n: np.flatnonzero(_member(words.window_hashes(hashes, n), known)) for n, known in self.known.items()}
            touched = np.concatenate([*places.values(), np.zeros(0, dtype=np.int64)])
            for k in np.unique(np.searchsorted(first, touched, side="right") - 1).tolist():
                lo, hi = int(first[k]), int(first[k + 1])
                own = {n: p[np.searchsorted(p, lo):np.searchsorted(p, hi - n, side="right")] - lo for n, p in places.items()}
                found = _matches(hashes[lo:hi], own, self, self.shingle, self.least)
                rows += [(begin + k, self.ids[i], *match) for i, match in found.items()]
        return rows


def _member(values: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    at = np.searchsorted(ranked, values)
    return ranked[np.minimum(at, len(ranked) - 1)] == values


def _matches(text_words: np.ndarray, hits: dict[int, np.ndarray], bench: _Benchmark, shingle: int,
             least: float) -> dict[int, tuple[float, int, int]]:
    """Best (similarity, start, size) per item over the windows around the text's hits."""
    found: dict[int, tuple[float, int, int]] = {}
    for size, (own, index) in bench.by_size.items():
        n = min(size, shingle)
        bag = size - n + 1
        if n not in hits or len(text_words) < n or not len(hits[n]):
            continue
        shingles = words.window_hashes(text_words, n)
        take = min(bag, len(shingles))
        # Windows that hold enough of the benchmark's shingles; a text shorter than the item is one window.
        held = np.zeros(len(shingles) + 1, dtype=np.int64)
        held[hits[n] + 1] = 1
        held = np.cumsum(held)
        starts = np.flatnonzero(held[take:] - held[:-take] >= least * bag * 0.999)
        for part in np.array_split(starts, len(starts) // 4096 + 1) if len(starts) else ():
            low, high = int(part[0]), int(part[-1]) + take
            if high - low > 4 * (len(part) + take):
                groups = np.split(part, np.flatnonzero(np.diff(part) > take) + 1)
            else:
                groups = [part]
            for group in groups:
                low = int(group[0])
                votes = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(_votes(shingles[low:int(group[-1]) + take]), axis=0)])
                prints = np.packbits(votes[group - low + take] > votes[group - low], axis=1)
                for q, i in zip(*index.search(prints)):
                    start, item = int(group[q]), int(own[i])
                    alike = similarity(shingles[start:start + take], bench.bags[item])
                    if alike >= least and (alike, -start) > (found.get(item, (0.0, 0))[0], -found.get(item, (0.0, 0))[1]):
                        found[item] = alike, start, take + n - 1
    return found


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in lists of at most ``ITEMS_PER_PASS``; an empty benchmark gives one empty list."""
    rows: list[tuple[int, str]] = []
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").dropDuplicates()
    for row in items.toLocalIterator():
        if len(rows) == ITEMS_PER_PASS:
            yield rows
            rows = []
        rows.append(tuple(row))
    yield rows


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, shingle: int = SHINGLE_WORDS,
                            least: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that repeat an item of ``benchmark`` (item_id, text).

    Returns a row per text and item found: doc_id, item_id, similarity,
    start_word and n_words of the most similar window. Texts and items that are
    null or empty match nothing; an item of fewer words than a shingle is one
    shingle; texts without a passage have no row; rows that repeat an id give
    rows each; other columns are ignored. Benchmarks of any size are searched
    in passes of ``ITEMS_PER_PASS`` items.
    """
    def search(items: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bench = _Benchmark(items, shingle, least, radius)
            for batch in batches:
                if found := bench.search(batch.column("text")):
                    row, *rest = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row)), *(pa.array(c, t) for c, t in zip(
                            rest, (pa.int64(), pa.float64(), pa.int32(), pa.int32())))],
                        names=["doc_id", "item_id", "similarity", "start_word", "n_words"])
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            run, "doc_id long, item_id long, similarity double, start_word int, n_words int")

    return reduce(DataFrame.unionByName, [search(items) for items in _passes(benchmark)])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a passage of ``benchmark``, with all their columns and without a shuffle."""
    def holds(items: list[tuple[int, str]]):
        @F.pandas_udf("boolean")
        def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            bench = _Benchmark(items, SHINGLE_WORDS, SIMILARITY, RADIUS)
            for texts in parts:
                hit = np.zeros(len(texts), dtype=bool)
                hit[[row for row, *_ in bench.search(pa.array(texts, pa.string()))]] = True
                yield pd.Series(hit)
        return run(F.col("text"))

    for items in _passes(benchmark):
        docs = docs.where(~holds(items))
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_benchmark_passages(spark.read.parquet(table_path(data_dir, "documents")),
                                   spark.read.parquet(table_path(data_dir, "benchmark")))
