"""Vectorised word splitting and fingerprints over Arrow text columns.

A word is a maximal run of bytes other than ASCII white space (0x09-0x0D and
0x20), taken from the UTF-8 form of a text. All functions work on the
contiguous buffer behind an Arrow column, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b"\t\n\x0b\x0c\r "
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False

# Odd multipliers (invertible modulo 2^64) for letters within a word and words within a window.
_LETTER = 0x9E3779B97F4A7C15
_WORD = 0xD6E8FEB86659FD93
_STEP = 1 << 20
_powers: dict[str, np.ndarray] = {}


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_groups(column: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows with about ``most_bytes`` of text each (a longer text stands alone)."""
    _, offsets = text_buffer(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end
        start = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the letter multiplier and of its inverse, at least ``n`` of each."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, _STEP) + 1
        for name, base in (("up", _LETTER), ("down", pow(_LETTER, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and for each text the index of its first word (plus the total)."""
    inside = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each word's bytes."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, base + _STEP, side="right")))
        piece = data[base:int(ends[to - 1])]
        up, down = _power_table(len(piece))
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[:len(piece)], out=sums[1:])
        s, e = starts[at:to] - base, ends[at:to] - base
        out[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(out)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of every run of ``length`` consecutive words, by the run's first word.

    Built by doubling: a run of 2k words is two runs of k. The result has
    ``len(words) - length + 1`` entries and ignores text borders.
    """
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    run, span, out, covered = words, 1, None, 0
    while True:
        step = np.uint64(pow(_WORD, span, 1 << 64))
        if length & span:
            if out is None:
                out = run
            else:
                size = min(len(out), len(run) - covered)
                out = out[:size] * step + run[covered:covered + size]
            covered += span
        if 2 * span > length:
            return mix(out[:len(words) - length + 1])
        run = run[:-span] * step + run[span:]
        span *= 2


def positions(first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word its text's index and its place within that text."""
    counts = np.diff(first_word)
    text = np.repeat(np.arange(len(counts)), counts)
    return text, np.arange(int(first_word[-1])) - np.repeat(first_word[:-1], counts)
