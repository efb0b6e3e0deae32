"""Removal of word passages that repeat anywhere in a corpus.

Every text is cut into non-overlapping reference blocks of half a window. A
window of ``length`` words always covers exactly one block of its own text
whole, so a window can repeat only where that block's words occur elsewhere.
Two exchanges find the repeats without pairing up texts:

1. anchors: reference blocks ask whether any rolling run of words in the
   corpus equals them;
2. extension: around each block that was hit, every window over it asks
   whether the same words start anywhere else. The windows found cover the
   maximal exact repeats.

Each exchange sends sorted sets of fingerprints, one set per chunk of texts
and bucket. A fingerprint goes out once per chunk however often it occurs, so
a passage shared by a third of the corpus weighs no more than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptly.llm import words
from adoptly.sources.tables import table_path

WINDOW_WORDS = 35
# Texts are hashed in chunks of this many bytes; it bounds a Python worker's memory.
CHUNK_BYTES = 12 << 20
BUCKETS_PER_PARTITION = 4

_SETS = "bucket int, kind int, hashes binary, extra binary, keys binary, counts binary, places binary"


def _pack(ascending: np.ndarray) -> bytes:
    """Ascending 32-bit values as byte planes of their gaps: the high planes are nearly all zero and compress away."""
    gaps = np.diff(ascending, prepend=np.uint32(0))
    return gaps.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


def _emit(buckets: int, hashes: np.ndarray, asks: np.ndarray, key: np.ndarray, place: np.ndarray,
          extra: np.ndarray | None = None) -> pa.RecordBatch:
    """One chunk's fingerprints as rows: kind 0 holds the places that ask, kind 1 the set of all fingerprints.

    Where every place asks, the askers are that set and no second one is sent.

    The upper 32 bits of a fingerprint choose the bucket, the lower 32 identify
    it there; ``extra`` adds 32 more where an exact answer is wanted. The lowest
    bit of a place says whether its words already repeat within the chunk.
    """
    bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    low = hashes.astype(np.uint32)
    rows: dict[str, list] = {n: [] for n in ("bucket", "kind", "hashes", "extra", "keys", "counts", "places")}

    def add(**values) -> None:
        for name, column in rows.items():
            column.append(values.get(name))

    at = np.flatnonzero(asks)
    ranked = np.append(np.sort(hashes), np.uint64(0))
    left = np.searchsorted(ranked[:-1], hashes[at])
    known = (ranked[left + 1] == hashes[at]) & (left + 2 < len(ranked))
    order = np.argsort(bucket[at].astype(np.int32), kind="stable")
    at, known = at[order], known[order]
    bounds = np.searchsorted(bucket[at], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(bounds)):
        own = at[bounds[b]:bounds[b + 1]]
        first = np.flatnonzero(np.r_[True, key[own][1:] != key[own][:-1]])
        add(bucket=int(b), kind=0, hashes=low[own].tobytes(), keys=key[own][first].tobytes(),
            extra=None if extra is None else extra[own].tobytes(),
            counts=np.diff(np.r_[first, len(own)]).astype(np.uint32).tobytes(),
            places=(place[own] << 1 | known[bounds[b]:bounds[b + 1]]).astype(np.uint32).tobytes())
    if not asks.all():
        ranked = np.unique(bucket << np.uint64(32) | low)
        bounds = np.searchsorted(ranked, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
        for b in np.flatnonzero(np.diff(bounds)):
            add(bucket=int(b), kind=1, hashes=_pack(ranked[bounds[b]:bounds[b + 1]].astype(np.uint32)))
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(rows.values(), kinds)], names=list(rows))


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Per chunk of texts: its rows, first word of each text, word fingerprints."""
    for batch in batches:
        for start, end in words.row_groups(batch.column("text"), CHUNK_BYTES):
            part = batch.slice(start, end - start)
            data, offsets = words.text_buffer(part.column("text"))
            starts, ends, first_word = words.word_spans(data, offsets)
            yield part, first_word, words.word_hashes(data, starts, ends)


def _ask_blocks(length: int, buckets: int):
    """Reference blocks ask; every rolling run of a block's length answers."""
    block = (length + 1) // 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, first_word, word in _chunks(batches):
            runs = words.window_hashes(word, block)
            text, place = words.positions(first_word)
            text, place = text[:len(runs)], place[:len(runs)]
            size = np.diff(first_word)[text]
            fits = (place + block <= size) & (size >= length)
            if not fits.any():
                continue
            hashes, place = runs[fits], place[fits]
            key = part.column("row_key").to_numpy()[text[fits]]
            yield _emit(buckets, hashes, place % block == 0, key, place // block)
    return run


def _ask_windows(length: int, buckets: int):
    """Whole windows over a repeated block ask each other."""
    block = (length + 1) // 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, first_word, word in _chunks(batches):
            hit = np.zeros(int(first_word[-1]) + 1, dtype=bool)
            blocks = part.column("places")
            counts = np.diff(blocks.offsets.to_numpy())
            hit[np.repeat(first_word[:-1], counts) + blocks.flatten().to_numpy().astype(np.int64) * block] = True
            runs = words.window_hashes(word, length)
            text, place = words.positions(first_word)
            text, place = text[:len(runs)], place[:len(runs)]
            covered = -(-place // block) * block + first_word[text]
            asks = (place + length <= np.diff(first_word)[text]) & hit[np.minimum(covered, len(hit) - 1)]
            if not asks.any():
                continue
            hashes = runs[asks]
            extra = words.mix(words.window_hashes(word[::-1], length)[::-1][asks]).astype(np.uint32)
            key = part.column("row_key").to_numpy()[text[asks]]
            yield _emit(buckets, hashes, np.ones(len(hashes), bool), key, place[asks], extra)
    return run


def _asked(row: dict) -> np.ndarray:
    """Askers' fingerprints within a bucket, with the extra bits where they were sent."""
    low = np.frombuffer(row["hashes"], dtype=np.uint32)
    if row["extra"] is None:
        return low.astype(np.uint64)
    return low.astype(np.uint64) << np.uint64(32) | np.frombuffer(row["extra"], dtype=np.uint32)


def _answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which asking places have their words elsewhere: those seen in two chunks, or twice in their own.

    Rows arrive sorted by bucket with the askers first, so one bucket's askers
    are held while the sets of all chunks stream past.
    """
    bucket, asked, seen = None, [], None

    def close() -> pa.RecordBatch | None:
        if not asked:
            return None
        hashes, known, key, place = (np.concatenate(c) for c in zip(*asked))
        found, counts = seen or np.unique(np.concatenate([np.unique(a[0]) for a in asked]), return_counts=True)
        known = known | (counts[np.searchsorted(found, hashes)] > 1)
        key, place = key[known], place[known]
        if not len(key):
            return None
        order = np.lexsort((place, key))
        key, place = key[order], place[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        lists = pa.ListArray.from_arrays(pa.array(np.r_[first, len(key)], pa.int32()), pa.array(place, pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array(key[first], pa.int64()), lists], names=["row_key", "places"])

    for batch in batches:
        for row in batch.to_pylist():
            if row["bucket"] != bucket:
                if (out := close()) is not None:
                    yield out
                bucket, asked, seen = row["bucket"], [], None
            if row["kind"] == 0:
                packed = np.frombuffer(row["places"], dtype=np.uint32)
                key = np.repeat(np.frombuffer(row["keys"], np.int64), np.frombuffer(row["counts"], np.uint32))
                asked.append((_asked(row), (packed & 1).astype(bool), key,
                              (packed >> np.uint32(1)).astype(np.int32)))
            elif asked:
                if seen is None:
                    known = np.unique(np.concatenate([a[0] for a in asked]))
                    seen = known, np.zeros(len(known), dtype=np.int64)
                found = _unpack(row["hashes"]).astype(np.uint64)
                at = np.searchsorted(found, seen[0])
                seen[1][found[np.minimum(at, len(found) - 1)] == seen[0]] += 1
    if (out := close()) is not None:
        yield out


def _exchange(sets: DataFrame) -> DataFrame:
    """Bring a bucket's rows together and return (row_key, places) of the places that repeat."""
    found = (sets.repartition("bucket").sortWithinPartitions("bucket", "kind")
             .mapInArrow(_answer, "row_key long, places array<int>"))
    return found.groupBy("row_key").agg(F.flatten(F.collect_list("places")).alias("places"))


def _remove(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {n: [] for n in ("n_words", "n_removed", "kept_sha256", "kept_text")}
            texts, windows = batch.column("text"), batch.column("places")
            for i in range(len(batch)):
                tokens = (texts[i].as_py() or "").encode().split()
                size = len(tokens)
                if windows[i].is_valid:
                    edge = np.zeros(size + 1, dtype=np.int64)
                    starts = windows[i].values.to_numpy()
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + length, -1)
                    tokens = [tokens[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                kept = b" ".join(tokens)
                out["n_words"].append(size)
                out["n_removed"].append(size - len(tokens))
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                out["kept_text"].append(kept.decode())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **out})
    return run


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Take out every word that lies in a run of ``length`` words found anywhere else in ``docs``.

    Returns one row per input row: doc_id (the id, as a long), n_words,
    n_removed, kept_sha256 and kept_text (kept words joined by one space).
    Windows are judged on the input, so all copies of a passage go, its first
    one included. A null or empty text has no words; a text shorter than
    ``length`` words keeps all; rows that repeat an id are copies like any
    other and lose what they share; other columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    buckets = parts * BUCKETS_PER_PARTITION
    blocks = _exchange(texts.mapInArrow(_ask_blocks(length, buckets), _SETS))
    # Both joins below read the same columns, so that Spark shuffles the texts once and reuses them.
    around = texts.join(blocks, "row_key").select("row_key", "doc_id", "text", "places")
    windows = _exchange(around.mapInArrow(_ask_windows(length, buckets), _SETS))
    return (texts.join(windows, "row_key", "left").select("doc_id", "text", "places")
            .mapInArrow(_remove(length), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what each document keeps once repeated passages are gone."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
