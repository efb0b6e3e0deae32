"""Text quality by a sparse ensemble of rules over simple statistics.

Small trees are grown on statistics of labelled texts. Every path from a root to
a node is a rule: a conjunction of bounds, such as "over a fifth of all words
repeat the one before, and under a tenth are numbers". A logistic regression
with an L1 penalty weighs the rules and drops most. The few that stay are
compiled into one Spark column expression, so scoring runs on the stored
statistics without Python and the model can be read.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptly.llm.words import mix, row_groups, text_buffer, word_hashes, word_spans
from adoptly.session import checkpoint
from adoptly.sources.tables import table_path

# At most this many labelled texts fit the rules, the lowest by a hash of their id.
FIT_TEXTS = 50_000
FIT_PARTITIONS = 4
TREES = 20
DEPTH = 3
PENALTY = 0.0005
THRESHOLD = 0.3
_CHUNK_BYTES = 1 << 20

# Shares of a text's words, but for the last three.
STATISTICS = ["repeating", "distinct", "shouted", "without_letters", "with_symbols", "ending_in_mark", "with_digits",
              "word_bytes", "words_per_line", "log_words"]


def _bytes(letters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(letters.encode())] = True
    return table


_SMALL, _CAPITAL, _DIGIT = _bytes(string.ascii_lowercase), _bytes(string.ascii_uppercase), _bytes(string.digits)
_MARK, _SYMBOL, _BEYOND_ASCII = _bytes(string.punctuation), _bytes("#$%&*+/<=>@\\^_`{|}~"), np.arange(256) > 127


def measure(column: pa.Array) -> np.ndarray:
    """The statistics of every text of an Arrow column, one row each; a text without words has zeros."""
    data, offsets = text_buffer(column)
    starts, ends, first = word_spans(data, offsets)
    words = np.diff(first)
    hashes = word_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(words)), words)

    def holding(table: np.ndarray) -> np.ndarray:
        upto = np.r_[0, np.cumsum(table[data])]
        return upto[ends] > upto[starts]

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(values)][first])

    same = np.zeros(len(starts), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    _, places = np.unique(mix(hashes + text.astype(np.uint64)), return_index=True)
    new = np.zeros(len(starts), dtype=bool)
    new[places] = True
    small, capital = holding(_SMALL), holding(_CAPITAL)
    lines = np.diff(np.r_[0, np.cumsum(data == ord("\n"))][offsets]) + 1
    n = np.maximum(words, 1)
    shares = [same, new, capital & ~small, ~(small | capital | holding(_BEYOND_ASCII)), holding(_SYMBOL), _MARK[data[ends - 1]],
              holding(_DIGIT)]
    return np.column_stack([*(per_text(s) / n for s in shares), per_text(ends - starts) / n, words / lines, np.log1p(words)])


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the ``STATISTICS`` of every row of ``docs``, whole texts; a null text is empty."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for start, end in row_groups(column, _CHUNK_BYTES):
                values = measure(column.slice(start, end - start))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, end - start), *map(pa.array, values.T.copy())],
                                                 names=["doc_id", *STATISTICS])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass(frozen=True)
class Bound:
    """A statistic at most, or over, a limit."""
    statistic: str
    over: bool
    limit: float

    def column(self) -> Column:
        return F.col(self.statistic) > self.limit if self.over else F.col(self.statistic) <= self.limit


Rule = tuple[Bound, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and the log-odds of a text that meets none."""
    rules: dict[Rule, float]
    base: float

    def score(self) -> Column:
        """The chance that a text is good, over the columns of ``STATISTICS``."""
        met = [F.when(rule_column(rule), weight).otherwise(0.0) for rule, weight in self.rules.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, met, F.lit(self.base))))


def rule_column(rule: Rule) -> Column:
    return reduce(Column.__and__, [bound.column() for bound in rule])


def tree_rules(description: str) -> list[Rule]:
    """Every path from a root to a node of the trees that ``toDebugString`` describes, without repeats."""
    found: dict[Rule, None] = {}
    path: list[Bound] = []
    for indent, feature, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        # A node's line stands one blank further in than its parent's; roots stand at four.
        path[len(indent) - 4:] = [Bound(STATISTICS[int(feature)], sign == ">", float(limit))]
        found[tuple(path)] = None
    return list(found)


def fit_rules(labelled: DataFrame) -> RuleEnsemble:
    """Fit on stored rows with ``STATISTICS`` and quality (0 or 1). With one class or no rows, every text gets its share."""
    counts = {r.quality: r["count"] for r in labelled.groupBy("quality").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return RuleEnsemble({}, math.log((good + 0.5) / (bad + 0.5)))
    rows = labelled.select(F.col("quality").cast("double").alias("label"), *STATISTICS)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="sqrt", seed=7).fit(
        rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleEnsemble({}, math.log(good / bad))
    met = F.array(*[rule_column(rule).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False).fit(
        rows.select("label", array_to_vector(met).alias("features")))
    return RuleEnsemble({rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w}, float(lasso.intercept))


def held_out(id_col: str = "doc_id") -> Column:
    """Rows kept for measuring: a fifth of all ids, chosen by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit_on_labels(statistics: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fit on the labelled rows of the stored ``statistics`` that are not held out; ids whose labels disagree are left out."""
    sample = (labels.where(~held_out() & F.col("quality").isin(0, 1)).groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest")).where("quality = highest")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_TEXTS).drop("highest"))
    # The bounded sample lies in few partitions, since each round of a fit is a job over them.
    return fit_rules(checkpoint(statistics.join(F.broadcast(sample), "doc_id").repartition(FIT_PARTITIONS)))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by rules learnt from ``labels`` (doc_id, quality 0 or 1).

    Returns doc_id, score (0 to 1, higher is better) and the statistics behind
    it. Texts are read once; null and empty ones are scored as texts without
    words; rows that repeat an id are scored each; other columns are ignored.
    """
    statistics = checkpoint(text_statistics(docs))
    return statistics.select("doc_id", fit_on_labels(statistics, labels).score().alias("score"), *STATISTICS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every stored document, learnt from the labels that are not held out."""
    scored = score_quality(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
                         *STATISTICS)
