"""SentencePiece encoding with the N best segmentations, and decoding back to the exact text.

A text's piece lattice falls apart where no piece crosses: before spaces, at
line breaks and, in most vocabularies, between letters and marks. Per stretch,
a forward Viterbi pass gives the best score up to every letter. Those scores are exact heuristics for an A* search from the end of the
stretch, which therefore completes segmentations in order of their score. The
N best of a whole text combine those of the few stretches where a change costs least.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptly.llm.words import row_groups
from adoptly.sources.tables import table_path

BEST = 4
_STRETCH = re.compile(r" *[^ \n]+| +|\n")
# Finer, for texts whose letters and digits no piece holds beside a mark.
_FINE_STRETCH = re.compile(r" *(?:\w+|[^\w \n]+)| +|\n")
_LETTER_BY_MARK = re.compile(r"[^\W_][^\w ]|[^\w ][^\W_]")
# Longer stretches are segmented one by one, shorter ones together.
_ALONE = 256
_CACHE_STRETCHES = 500_000
_CACHE_IDS = 8_000_000
# Texts are encoded in chunks of this many bytes.
_CHUNK_BYTES = 2 << 20
# Enough for any code point.
_LETTER_BITS = 21
_CACHE_RANKED = 20_000


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_pieces(model_file: str) -> tuple[dict[str, tuple[int, float]], list[int]]:
    """Pieces (a space for the model's space mark) with id and score, and the ids of the 256 byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, single = {}, [0] * 256
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            single[int(name[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            # On this grid sums of scores are exact in any order, so equal segmentations tie.
            pieces[name.replace("▁", " ")] = (i, round(model.get_score(i) * 2**20) / 2**20)
    return pieces, single


class Lattice(dict):
    """A number for every stretch met so far.

    Arrays hold, by that number, the ids of its best segmentation (from
    ``first[k]`` to ``first[k + 1]`` in ``ids``), the score of it and what the
    second best costs more.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], single: list[int]):
        super().__init__()
        self.pieces, self.single = pieces, single
        self.longest = max(map(len, pieces), default=1)
        self.worst = min((s for _, s in pieces.values()), default=0.0) - 1.0
        # A trie of all pieces: children by node and letter, and the piece that ends at a node.
        children: dict[int, int] = {}
        ends: dict[int, tuple[int, float]] = {}
        for name, piece in pieces.items():
            node = 0
            for letter in name:
                node = children.setdefault(node << _LETTER_BITS | ord(letter), len(children) + 1)
            ends[node] = piece
        self.steps = np.array([*sorted(children), 1 << 62])
        self.children = np.array([*map(children.get, self.steps[:-1].tolist()), 0])
        self.piece, self.gain = np.full(len(children) + 1, -1), np.zeros(len(children) + 1)
        self.piece[list(ends)], self.gain[list(ends)] = [p[0] for p in ends.values()], [p[1] for p in ends.values()]
        # Letters that some piece holds beside a mark; texts with one are cut less finely.
        self.joiners = {"_"} | {c for p in pieces if _LETTER_BY_MARK.search(p) for c in p if c.isalnum()}
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.scores, self.costs = np.zeros(0), np.zeros(0)
        self.ranked: dict[str, list[tuple[float, list[int]]]] = {}

    def learn(self, new: Iterable[str]) -> None:
        """Number new stretches and segment them, those of similar length together."""
        ids, counts, scores, costs = [], [], [self.scores], [self.costs]
        new = sorted(new, key=len)
        short = bisect_right(new, _ALONE, key=len)
        for text in new[short:]:
            (score, own), *more = self.n_best(text, 2)
            self[text] = len(self)
            ids += own
            counts.append(len(own))
            scores.append([score])
            costs.append([score - more[0][0] if more else 1e300])
        for bits, group in groupby(new[:short], lambda s: max(2, (len(s) - 1).bit_length())):
            group = list(group)
            sizes = np.array([len(s) for s in group])
            best, second, came, piece = self.forward(np.array(group, f"U{1 << bits}").view(np.uint32).reshape(len(group), -1), sizes)
            rows = np.arange(len(group))
            scores.append(best[rows, sizes])
            costs.append(best[rows, sizes] - second[rows, sizes])
            for text, starts, pieces in zip(group, came.tolist(), piece.tolist()):
                self[text] = len(self)
                at, own = len(text), []
                while at:
                    # A letter without a piece is spelled in bytes, here from the last to the first.
                    own += (pieces[at],) if pieces[at] >= 0 else [self.single[b] for b in reversed(text[at - 1].encode())]
                    at = starts[at]
                ids += reversed(own)
                counts.append(len(own))
        self.ids = np.concatenate([self.ids, np.array(ids, np.int32)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts, dtype=np.int64)])
        self.scores, self.costs = np.concatenate(scores), np.concatenate(costs)

    def forward(self, letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best and second best score up to each letter, and where the best one's last piece starts and which it is.

        ``letters`` has a row per stretch, of which the first ``sizes`` count.
        From every letter, pieces are read off for as long as any piece goes on.
        """
        shape = len(letters), letters.shape[1] + 1
        best, second = np.full(shape, -1e300), np.full(shape, -1e300)
        came, piece = np.zeros(shape, np.int32), np.zeros(shape, np.int32)
        best[:, 0] = 0.0
        letters = letters.astype(np.int64)
        for start in range(int(sizes.max())):
            row = np.flatnonzero(sizes > start)
            node = np.zeros(len(row), dtype=np.int64)
            for end in range(start + 1, letters.shape[1] + 1):
                step = node << _LETTER_BITS | letters[row, end - 1]
                at = np.searchsorted(self.steps, step)
                known = self.steps[at] == step
                node = np.where(known, self.children[at], 0)
                found, gain = self.piece[node], self.gain[node]
                if end == start + 1:
                    gain = np.where(found < 0, self.worst, gain)
                    to = row
                else:
                    ends = found >= 0
                    to, found, gain = row[ends], found[ends], gain[ends]
                score, other, old = best[to, start] + gain, second[to, start] + gain, best[to, end]
                # Whichever loses the first place may still be second.
                second[to, end] = np.maximum(np.minimum(old, score), np.maximum(second[to, end], other))
                better = score > old
                to = to[better]
                best[to, end], came[to, end], piece[to, end] = score[better], start, found[better]
                row, node = row[known], node[known]
                if not len(row):
                    break
        return best, second, came, piece

    def edges(self, text: str, end: int) -> Iterator[tuple[int, float, list[int]]]:
        """Pieces that end at ``end``: start, score, ids. A letter without a piece is spelled in bytes."""
        for start in range(max(0, end - self.longest), end):
            if (found := self.pieces.get(text[start:end])) is not None:
                yield start, found[1], [found[0]]
        if text[end - 1] not in self.pieces:
            yield end - 1, self.worst, [self.single[b] for b in text[end - 1].encode()]

    def n_best(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations (score, ids), best first, by A* from the end.

        A path from the end completes with exactly the score that the forward
        pass promises, so no more open paths are kept than segmentations are
        missing. Among equal scores the path that has come furthest goes on.
        """
        if len(self.ranked.get(text, ())) >= n:
            return self.ranked[text][:n]
        best = array("d", [0.0])
        for end in range(1, len(text) + 1):
            best.append(max(best[start] + score for start, score, _ in self.edges(text, end)))
        # Promised score (negative), place, a number that tells paths apart, score so far, pieces so far as a chain.
        paths, out, made = [(-best[-1], len(text), 0, 0.0, None)], [], 0
        while paths and len(out) < n:
            _, at, _, done, chained = paths.pop(0)
            if at:
                for start, score, piece in self.edges(text, at):
                    made += 1
                    paths.append((-(best[start] + done + score), start, made, done + score, (piece, chained)))
            else:
                ids: list[int] = []
                while chained:
                    ids += chained[0]
                    chained = chained[1]
                out.append((done, ids))
            paths = heapq.nsmallest(n - len(out), paths)
        if len(text) <= _ALONE:
            if len(self.ranked) > _CACHE_RANKED:
                self.ranked.clear()
            self.ranked[text] = out
        return out


def stretches(text: str, joiners: Iterable[str] = ("",)) -> list[str]:
    """Cut a text where no piece can cross."""
    return (_STRETCH if any(j in text for j in joiners) else _FINE_STRETCH).findall(text)


def encode_texts(texts: list[str], lattice: Lattice, n: int) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
    """Ids of all texts' best segmentations in a row, where each text's begin, and its ``n`` best as score and changed stretches."""
    parts = [stretches(" " + text if text else "", lattice.joiners) for text in texts]
    if new := set(chain.from_iterable(parts)).difference(lattice):
        lattice.learn(new)
    bounds = np.cumsum([0, *map(len, parts)])
    codes = np.fromiter(map(lattice.__getitem__, chain.from_iterable(parts)), np.int64, int(bounds[-1]))
    begin, scores, costs = lattice.first[codes], lattice.scores[codes], lattice.costs[codes]
    ends = np.cumsum(np.r_[0, lattice.first[codes + 1] - begin])
    ids = lattice.ids[np.repeat(begin - ends[:-1], np.diff(ends)) + np.arange(ends[-1])]
    return ids, ends[bounds], [_best_of_text(own, scores[a:b], costs[a:b], lattice, n)
                               for own, a, b in zip(parts, bounds[:-1].tolist(), bounds[1:].tolist())]


def _best_of_text(parts: list[str], scores: np.ndarray, costs: np.ndarray, lattice: Lattice, n: int) -> list[dict]:
    """The ``n`` best segmentations of a text change only the ``n - 1`` stretches where that costs least."""
    ranked: list[tuple[float, tuple]] = [(float(scores.sum()), ())]
    cheapest = np.argpartition(costs, n - 1)[:n - 1] if len(costs) > n - 1 else np.arange(len(costs))
    for at in cheapest[costs[cheapest] < 1e200].tolist():
        choices = lattice.n_best(parts[at], n)
        ranked = heapq.nlargest(n, ((score + alt - choices[0][0], changes + ((at, new),) * (k > 0))
                                    for score, changes in ranked for k, (alt, new) in enumerate(choices)), key=lambda r: r[0])
    return [{"score": s, "changes": [{"stretch": a, "ids": new} for a, new in c]} for s, c in ranked]


_BEST_TYPE = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(
    pa.struct([("stretch", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


def encode(docs: DataFrame, pieces: tuple[dict, list[int]], n: int = BEST) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text).

    Returns doc_id, ids (best segmentation), n_tokens and n_best: up to ``n``
    segmentations, best first, each with its score and the stretches that it
    segments unlike the best. A null or empty text has no ids; rows that repeat
    an id are encoded each; other columns are ignored. The pieces, whose number
    is fixed, are sent to every task.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*pieces)
        for batch in batches:
            for start, end in row_groups(batch.column("text"), _CHUNK_BYTES):
                if len(lattice) > _CACHE_STRETCHES or len(lattice.ids) > _CACHE_IDS:
                    lattice.clear()
                part = batch.slice(start, end - start)
                ids, bounds, best = encode_texts([t or "" for t in part.column("text").to_pylist()], lattice, n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                     pa.array(np.diff(bounds), pa.int64()), pa.array(best, _BEST_TYPE)], names=["doc_id", "ids", "n_tokens", "n_best"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, n_tokens long, "
             "n_best array<struct<score:double,changes:array<struct<stretch:int,ids:array<int>>>>>")


def decode(encoded: DataFrame, pieces: tuple[dict, list[int]]) -> DataFrame:
    """(doc_id, text) from (doc_id, ids): exactly the text that was encoded, a null text as an empty one."""
    names = {i: name.encode() for name, (i, _) in pieces[0].items()} | {i: bytes([b]) for b, i in enumerate(pieces[1])}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(map(names.__getitem__, ids or ()))[1:].decode() for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids and the best segmentations of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return encode(docs, load_pieces(model_file or default_model()))
