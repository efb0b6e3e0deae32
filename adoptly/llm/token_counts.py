"""Token counts by greedy longest-match word pieces, without building the pieces.

The vocabulary becomes a trie with failure links: where no child matches, the
link names the state that the longest-match rule would be in after cutting off
pieces, and the node knows how many pieces that cut takes. Every letter is read
once, so a word costs time linear in its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptly.sources.tables import table_path

WORD_START = "▁"
_CACHE_WORDS = 400_000


class LongestMatch(dict):
    """Number of pieces per word, computed on first use; a word that pieces cannot cover counts as -1.

    ``vocabulary`` marks pieces that begin a word with ``WORD_START``; all
    others continue one. The mark may be a piece of its own, which any
    continuing piece can follow.
    """

    def __init__(self, vocabulary: Iterable[str]):
        super().__init__()
        pieces = {p for p in vocabulary if p}
        children: list[dict[str, int]] = [{}, {}]
        ends = {0: False, 1: False}
        for piece in pieces:
            node, letters = (0, piece[1:]) if piece[0] == WORD_START else (1, piece)
            for letter in letters:
                node = children[node].setdefault(letter, len(children))
                if node == len(children):
                    children.append({})
            ends[node] = True
        # Breadth first, so a parent's link is known before its children need it. -1 is no link.
        fail, popped, queue = [-1] * len(children), [0] * len(children), [0, 1]
        if ends[0]:
            fail[0], popped[0] = 1, 1
        for node in queue:
            for letter, child in children[node].items():
                queue.append(child)
                if ends.get(child):
                    fail[child], popped[child] = 1, 1
                    continue
                link, count = fail[node], popped[node]
                while link >= 0 and letter not in children[link]:
                    count, link = count + popped[link], fail[link]
                if link >= 0:
                    fail[child], popped[child] = children[link][letter], count
        self._children, self._fail, self._popped = children, fail, popped

    def __missing__(self, word: str) -> int:
        children, fail, popped = self._children, self._fail, self._popped
        node = count = 0
        for letter in word:
            while (child := children[node].get(letter, -1)) < 0:
                count += popped[node]
                node = fail[node]
                if node < 0:
                    break
            if node < 0:
                break
            node = child
        while node > 1:  # cut what is left into pieces, back to the root of continuing pieces
            count += popped[node]
            node = fail[node]
        self[word] = count = -1 if node < 0 else count
        return count


def piece_vocabulary(model_file: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def count_tokens(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Words, word pieces and words outside the vocabulary of every text.

    Returns doc_id, n_words, n_tokens and n_unknown per input row; an unknown
    word is one token. A null or empty text counts zero; rows that repeat an id
    are counted each; other columns are ignored. The vocabulary, whose size is
    fixed, is sent to every task.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = LongestMatch(vocabulary)
        for batch in batches:
            n_words, n_tokens, n_unknown = [], [], []
            for text in batch.column("text"):
                if len(pieces) > _CACHE_WORDS:
                    pieces.clear()
                counts = list(map(pieces.__getitem__, (text.as_py() or "").split()))
                unknown = counts.count(-1)
                n_words.append(len(counts))
                n_tokens.append(sum(counts) + 2 * unknown)
                n_unknown.append(unknown)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                                              "n_tokens": pa.array(n_tokens, pa.int64()), "n_unknown": pa.array(n_unknown, pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_tokens long, n_unknown long")


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Word-piece counts of every document, with the pieces of ``model_file`` (see ``default_model``)."""
    from adoptly.llm.piece_encoding import default_model

    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return count_tokens(docs, piece_vocabulary(model_file or default_model()))
