"""Toxic passages by maximum-scoring segments of token log-odds.

A word's weight is the log-odds of meeting it in toxic rather than clean text.
Rates are smoothed by Dirichlet priors: a word's prior is the rate of its
stem, so unseen forms of an insult inherit what the stem has shown. A linear
scan finds every maximal stretch of words whose weights add up. How large a
sum a clean text reaches by chance follows an extreme-value law: it falls off
exponentially in the sum, with slope one for log-odds, and grows with the
length at a rate fitted on held-back clean texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptly.session import checkpoint
from adoptly.sources.tables import table_path

# At most this many labelled texts fit the model, the lowest by a hash of their id.
FIT_TEXTS = 12_000
STEM_LETTERS = 4
# Log-odds closer than this are the same.
SAME_WEIGHT = 1e-6
PRIOR_COUNT = 5.0
# Taken off every word's weight, so that a passage is dense in telling words.
WORD_COST = 1.0
# The share of clean texts that may show a passage beyond what the fitted law expects.
CHANCE = 0.25
THRESHOLD = 0.3
_CACHE_WORDS = 400_000
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by word and by stem (``stem*``), the extreme-value rate per word, and the prior log-odds."""
    weights: dict[str, float]
    rate: float
    prior: float

    def weight(self, word: str) -> float:
        found = self.weights.get(word)
        return (self.weights.get(word[:STEM_LETTERS] + "*", 0.0) if found is None else found) - WORD_COST


class _Weights(dict):
    """Weights of the words met so far."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        self[word] = value = self.model.weight(word)
        return value


def maximal_passages(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring stretches (start, end exclusive, sum) of a sequence, in one pass.

    A stretch is kept open with the sums before and after it. A new positive
    word joins the nearest earlier stretch that began lower, if it ends higher.
    """
    sums = np.r_[0.0, np.cumsum(weights, dtype=np.float64)]
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(weights > 0).tolist():
        start, low, high = at, sums[at], sums[at + 1]
        near = len(found) - 1
        while True:
            while near >= 0 and found[near][2] >= low:
                near = found[near][4]
            if near < 0 or found[near][3] >= high:
                break
            start, low = found[near][0], found[near][2]
            del found[near:]
            near -= 1
        found.append((start, at + 1, low, high, near))
    return [(s, e, float(high - low)) for s, e, low, high, _ in found]


def _words(text: str | None) -> list[str]:
    return _LETTERS.findall((text or "").lower())


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and stem: occurrences by class, and a 64-bit sketch of the words that came before (of a stem: its forms)."""
    seen: dict[str, list[int]] = {}
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            before = 0
            for word in _words(text.as_py()):
                form = sum(word.encode()) & 63
                for name, near in ((word, before), (word[:STEM_LETTERS] + "*", form)):
                    entry = seen.get(name)
                    if entry is None:
                        entry = seen[name] = [0, 0, 0, 0]
                    entry[toxic] += 1
                    entry[2 + toxic] |= 1 << near
                before = form
    if seen:
        clean, toxic, near_clean, near_toxic = (np.array(c, dtype=np.uint64).view(np.int64) for c in zip(*seen.values()))
        yield pa.RecordBatch.from_pydict({"word": list(seen), "clean": clean, "toxic": toxic,
                                          "near_clean": near_clean, "near_toxic": near_toxic})


def _spread(count: str, near: str) -> F.Column:
    """Occurrences that copies of one text do not inflate: at most the number of contexts or forms, where those are few."""
    kinds = F.bit_count(F.bit_or(near)).cast("double")
    return F.when(kinds < 48, F.least(F.sum(count).cast("double"), -64 * F.log(1 - kinds / 64))).otherwise(F.sum(count))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit weights and calibration on ``labelled`` (doc_id, text, toxic 0 or 1), at most ``FIT_TEXTS`` rows.

    A quarter of the rows is held back to calibrate. Rows without a label are
    ignored; with no toxic or no clean rows every text scores near zero.
    """
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    counts = checkpoint(labelled.where(~held).select("text", F.col("toxic").cast("int").alias("toxic"))
              .mapInArrow(_count_words, "word string, clean long, toxic long, near_clean long, near_toxic long")
              .groupBy("word").agg(F.sum("clean").alias("all_clean"), F.sum("toxic").alias("all_toxic"),
                                   _spread("clean", "near_clean").alias("clean"),
                                   _spread("toxic", "near_toxic").alias("toxic")))
    stem = F.col("word").endswith("*")
    totals = labelled.where(~held).agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    prior = math.log((totals.toxic + 0.5) / (totals.n - totals.toxic + 0.5))
    if not totals.toxic or totals.toxic == totals.n:
        return ToxicityModel({}, 1.0, -10.0)
    size = counts.where(stem).agg(F.sum("all_clean").alias("clean"), F.sum("all_toxic").alias("toxic")).first()
    scale = (size.clean + size.toxic) / max(size.toxic, 1), (size.clean + size.toxic) / max(size.clean, 1)
    rates = counts.select("word", (F.col("toxic") * scale[0]).alias("t"), (F.col("clean") * scale[1]).alias("c"))
    # All words of the bounded sample keep their weights, but for those that their stem gives anyway.
    stems = rates.where(stem).select("word", F.log((F.col("t") + PRIOR_COUNT) / (F.col("c") + PRIOR_COUNT)).alias("weight"))
    prior_odds = F.exp("stem_weight")
    own = (rates.where(~stem).withColumn("stem", F.concat(F.substring("word", 1, STEM_LETTERS), F.lit("*")))
           .join(stems.select(F.col("word").alias("stem"), F.col("weight").alias("stem_weight")), "stem")
           .select("word", F.log((F.col("t") + PRIOR_COUNT * prior_odds) / (F.col("c") + PRIOR_COUNT)).alias("weight"), "stem_weight")
           .where(F.abs(F.col("weight") - F.col("stem_weight")) > SAME_WEIGHT).select("word", "weight"))
    found = stems.unionByName(own).toArrow()
    weights = dict(zip(found.column("word").to_pylist(), found.column("weight").to_pylist()))
    # A clean text of n words holds a passage of sum s or more about rate * n * exp(-s) times.
    draft = ToxicityModel(weights, 0.0, prior)
    clean = [(r.n_words, r.total) for r in toxic_passages(labelled.where(held & (F.col("toxic") == 0)), draft)
             .select("n_words", F.coalesce(F.array_max("passages.score"), F.lit(0.0)).alias("total"))
             .where("n_words > 0").collect()]
    if not clean:
        return draft
    rates = np.array([math.expm1(total) / n for n, total in clean])
    rate = max(1e-4, float(np.quantile(rates, 1 - CHANCE)))
    return ToxicityModel(weights, rate, prior)


def _new_evidence(tokens: list[str], values: np.ndarray) -> np.ndarray:
    """Weights without those of words that a passage repeats, since a word said over and over says nothing new.

    A word counts again in the next passage, and in the same one after other
    words have cost as much as the new ones had brought.
    """
    out = values.copy()
    for start, end, _ in maximal_passages(values):
        met: set[str] = set()
        total, last = 0.0, start
        for at in (np.flatnonzero(values[start:end] > 0) + start).tolist():
            total += float(values[last:at].clip(max=0).sum())
            if total <= 0:
                met.clear()
                total = 0.0
            if tokens[at] in met:
                out[at] = -WORD_COST
            else:
                met.add(tokens[at])
                total += values[at]
            last = at + 1
    return out


def _evidence(sums: np.ndarray, n_words: int, model: ToxicityModel) -> float:
    """What the passages say beyond chance, by the number of them that says most.

    Each of k passages is held against a clean text of a k-th of the length, so
    a text that is toxic all along scores no less for being long. All but the
    best one must outweigh the prior on their own.
    """
    k = np.arange(1, len(sums) + 1)
    return float(np.max(np.cumsum(np.sort(sums)[::-1]) - k * np.log1p(model.rate * n_words / k) + (k - 1) * model.prior))


def _judge(text: str | None, weights: _Weights) -> tuple[int, float, list[dict]]:
    """Words, score and passages of one text."""
    tokens, model = _words(text), weights.model
    if len(weights) > _CACHE_WORDS:
        weights.clear()
    values = np.fromiter(map(weights.__getitem__, tokens), dtype=np.float64, count=len(tokens))
    found = maximal_passages(_new_evidence(tokens, values))
    chance = math.log1p(model.rate * len(tokens))
    evidence = _evidence(np.array([s for _, _, s in found]), len(tokens), model) if found else -chance
    score = 1 / (1 + math.exp(-max(-500.0, min(500.0, evidence + model.prior))))
    return len(tokens), score, [{"start": s, "end": e, "score": w} for s, e, w in found if w > chance]


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns and without a shuffle."""
    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = _Weights(model)
        for texts in parts:
            yield pd.Series([_judge(text, weights)[1] for text in texts], dtype="float64")

    return docs.where(score(F.col("text")) < threshold)


def toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text: doc_id, n_words, score (0 to 1) and passages (start, end, score; in words).

    The score is the chance that the text is toxic: the prior odds times the
    evidence of its best passage beyond what a clean text of its length shows,
    and of all further passages that would outweigh the prior on their own. A
    passage may repeat the words of an earlier one.
    A null or empty text has no passages and a low score; other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(model)
        for batch in batches:
            sizes, scores, passages = zip(*[_judge(text.as_py(), weights) for text in batch.column("text")]) if len(batch) else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(scores, pa.float64()),
                 pa.array(passages, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))],
                names=["doc_id", "n_words", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, score double, passages array<struct<start:int,end:int,score:double>>")


def held_out(id_col: str = "doc_id") -> F.Column:
    """Rows kept for measuring: a quarter of all ids, chosen by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled rows that are not held out; ids whose labels disagree are left out.

    The bounded sample is chosen before texts are read, and its texts are stored once for all steps of the fit.
    """
    sample = (labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id")
              .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("highest")).where("toxic = highest")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_TEXTS).drop("highest"))
    return fit_toxicity(checkpoint(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_on_labels(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return toxic_passages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "n_words", "passages")
