"""What quality filters remove in every order of applying them, and how far they overlap.

Spark counts the documents by the set of filters that they fail. All orders of
the filters walk through one lattice, whose states are the sets of filters
applied so far; an edge applies one more and removes the rows that passed all
before it and fail this one. The number of orders that reach a state, times the
number that lead on from the next, tells how many orders use an edge, so the
sum over all orders (a Shapley value) comes from the edges alone. The steps of
each single order are read from the same edges.
"""

from __future__ import annotations

import string
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptly.session import checkpoint
from adoptly.sources.tables import table_path

# Short text, few distinct words, many capitals, markup letters, copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
_COPY = 1 << FILTERS.index("E")

AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """For every set of ``n`` filters the number of orders that reach it, and that lead on from it to the full set."""
    reaching, leaving = [1] + [0] * ((1 << n) - 1), [0] * ((1 << n) - 1) + [1]
    edges = [(state, state | 1 << f) for state in range(1 << n) for f in range(n) if not state >> f & 1]
    for state, after in edges:
        reaching[after] += reaching[state]
    for state, after in reversed(edges):
        leaving[state] += leaving[after]
    return reaching, leaving


def order_report(failed: np.ndarray, counts: np.ndarray, names: str = FILTERS) -> pd.DataFrame:
    """One row per order of the filters and step.

    ``failed`` holds sets of failed filters as bits, ``counts`` for each the
    documents, the good and the toxic ones among them.
    """
    n = len(names)
    reaching, leaving = path_counts(n)
    alive = np.array([counts[(failed & state) == 0].sum(axis=0) for state in range(1 << n)])
    fails = [int(counts[(failed >> f & 1) == 1, 0].sum()) for f in range(n)]
    alone = [int(counts[failed == 1 << f, 0].sum()) for f in range(n)]
    removed, shapley = {}, [0] * n
    for state in range(1 << n):
        for f in range(n):
            after = state | 1 << f
            if after != state:
                removed[state, f] = lost = [int(x) for x in alive[state] - alive[after]]
                shapley[f] += reaching[state] * leaving[after] * lost[0]
    rows = []
    for order in permutations(range(n)):
        state, name = 0, "".join(names[f] for f in order)
        for step, f in enumerate(order, 1):
            lost, good, toxic = removed[state, f]
            state |= 1 << f
            rows.append((name, step, int(alive[state, 0]), lost, fails[f] - lost, alone[f], good, toxic, shapley[f]))
    return pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                       "good_lost", "toxic_lost", "shapley"])


def failed_by_text(text: Column, words: Column) -> Column:
    """The filters that a text fails on its own, as bits in the order of ``FILTERS``."""
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    checks = [F.size(words) < MIN_WORDS,
              100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
              100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
              text.rlike("[#$%&*|]")]
    return sum((F.when(check, 1 << bit).otherwise(0) for bit, check in enumerate(checks)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by source and set of failed filters: part, failed, n, good, toxic.

    A text is a copy if a smaller id has the same one. Only the first of equal
    texts is looked up, by a grouped minimum, so a text held by a third of all
    rows is no task's group.
    """
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    split = texts.withColumn("words", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    judged = split.select("doc_id", "part", failed_by_text(F.col("text"), F.col("words")).alias("failed"),
                          F.unhex(F.md5("text")).alias("digest"))
    kind = ["part", "failed", "good", "toxic"]
    rows = checkpoint(judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
                      .groupBy("digest", "doc_id", *kind).agg(F.count("*").alias("n")))
    # Rows that repeat an id and its text are all first; rows without an id have no earlier and no later ones.
    per_id = rows.where("doc_id IS NOT NULL").groupBy("digest", "doc_id").agg(F.collect_list(F.struct(*kind, "n")).alias("rows"))
    first = (per_id.groupBy("digest").agg(F.min(F.struct("doc_id", "rows")).alias("first"))
             .select(F.inline("first.rows")).unionByName(rows.where("doc_id IS NULL").select(*kind, "n")))
    as_copy = F.col("failed").bitwiseOR(F.lit(_COPY)).alias("failed")
    others = [c for c in kind if c != "failed"]
    return (rows.select(as_copy, *others, "n")
            .unionByName(first.select(as_copy, *others, (-F.col("n")).alias("n")))
            .unionByName(first)
            .groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                           F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The report of every source of ``docs`` (doc_id, text, source) under ``labels`` (doc_id, quality, toxic).

    Per source, order and step: documents kept after it, removed by it,
    redundant (failing its filter but gone before), failing no other filter,
    good and toxic ones removed, and the filter's removals over all orders. A
    null text is empty, a null source the empty one; documents without a label
    are neither good nor toxic, and of labels that contradict each other 1
    counts; other columns are ignored; no documents give no rows.
    """
    def report(part: pd.DataFrame) -> pd.DataFrame:
        found = order_report(part["failed"].to_numpy(), part[["n", "good", "toxic"]].to_numpy())
        found.insert(0, "part", part["part"].iloc[0])
        return found

    # A group has one row per set of failed filters, 32 at most.
    return count_failures(docs, labels).groupBy("part").applyInPandas(report, AUDIT_SCHEMA)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of the five filters over the stored documents."""
    return audit_filters(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "labels")))
