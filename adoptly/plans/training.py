"""Cross-validated tree ensembles over feature tables.

Fits read the persisted fold table; the driver only submits them and keeps
per-fold scores. Out-of-fold rows are one DataFrame, so no prediction passes
through the driver.

* Random forest: a multiclass forest with balanced class weights. All trees of
  all folds are grown in one Spark job (``forests.fit_all``), which also scores
  the held-out rows.
* Boosting: a booster for two classes, or one per class with probabilities
  normalised to sum to 1. All folds and classes are fitted in one Spark job
  (``boosting.fit_all``). A fit stops once ``patience`` rounds pass without a
  lower held-out log loss and keeps the rounds up to the lowest.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import reduce

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptly.functions import metrics
from adoptly.operators import sampling
from adoptly.plans import boosting, forests
from adoptly.presets import MODES
from adoptly.session import checkpoint

MAX_CONCURRENT_FITS = 16
FOLDS = 5
SEED = 42


@dataclass(frozen=True)
class BoostParams:
    """Boosting parameters."""

    learning_rate: float = 0.05
    num_leaves: int = 63
    max_depth: int = -1
    min_child_samples: int = 20
    feature_fraction: float = 0.8
    bagging_fraction: float = 0.8
    bagging_freq: int = 5
    reg_alpha: float | None = None
    reg_lambda: float | None = None
    max_rounds: int = 2000
    patience: int = 100
    class_weight: str = "balanced"      # multiclass: balanced, none or custom
    class_0_weight: float = 5.0          # used when class_weight is custom
    is_unbalance: bool = True            # binary: weight the minority class

    def as_map(self) -> dict[str, str]:
        return {k: json.dumps(v) for k, v in asdict(self).items()}

    @staticmethod
    def from_map(m: dict[str, str]) -> "BoostParams":
        return BoostParams(**{k: json.loads(v) for k, v in m.items()})


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 500
    max_depth: int = 30
    min_rows_per_leaf: int = 4
    feature_subset: str = "sqrt"
    seed: int = SEED

    def columns_per_split(self, n: int) -> int:
        """How many of ``n`` features each split may choose from."""
        if self.feature_subset not in ("sqrt", "all"):
            raise ValueError(f"unknown feature subset {self.feature_subset!r}")
        return math.ceil(math.sqrt(n)) if self.feature_subset == "sqrt" else n


def run_concurrently(fn, items: list, workers: int = MAX_CONCURRENT_FITS) -> list:
    """Apply ``fn`` to each item from a driver thread pool; each call submits Spark jobs."""
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


# ---- inputs ----

def assembled(table: DataFrame, feature_names: list[str]) -> DataFrame:
    """(PetID, [label], features) with the named columns packed into one vector."""
    keep = [c for c in ("PetID", "label") if c in table.columns]
    return VectorAssembler(inputCols=feature_names, outputCol="features", handleInvalid="error").transform(
        table).select(*keep, "features")


def fold_table(train: DataFrame, feature_names: list[str], k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Training rows with their fold and feature vector, checkpointed once for all fits."""
    folds = sampling.stratified_folds(train.select("PetID", "label"), "PetID", "label", (), k, seed)
    table = assembled(train, feature_names).join(folds.select("PetID", "fold"), "PetID")
    return checkpoint(table)


def with_class_weights(rows: DataFrame, scheme: str, classes: int, w0: float = 5.0) -> DataFrame:
    """Adds ``weight`` from the class counts of ``rows`` (the training part of a fold)."""
    if scheme == "none":
        return rows.withColumn("weight", F.lit(1.0))
    if scheme == "balanced":
        table = sampling.balanced_weights(rows, "label")
    elif scheme == "custom":
        table = sampling.custom_weights(rows, "label", w0)
    elif scheme == "unbalance":
        table = sampling.binary_unbalance_weights(rows, "label")
    else:
        raise ValueError(f"unknown class weighting {scheme!r}")
    return sampling.attach_weights(rows, table.select("label", "weight"), "label")


# ---- boosting ----

@dataclass
class FittedFold:
    fold: int
    models: list                       # one per class (one-vs-rest) or a single model
    rounds: list[int] = field(default_factory=list)


def boosted_fold_fits(folds: DataFrame, parts: dict[int, DataFrame], n_classes: int, params: BoostParams,
                      fold_ids: list[int]) -> list[FittedFold]:
    """Fit every (fold, class) booster on ``parts[fold]``, stopping on the held-out fold."""
    binary = n_classes == 2
    scheme = ("unbalance" if params.is_unbalance else "none") if binary else params.class_weight
    classes = [1] if binary else list(range(n_classes))
    fitted = boosting.fit_all(
        {f: (with_class_weights(parts[f], scheme, n_classes, params.class_0_weight), folds.where(F.col("fold") == f))
         for f in fold_ids}, classes, params, SEED)
    # A fold without any rows has no fit of its own; it scores evenly.
    even = boosting.fit_booster(*[np.zeros((0, 1)), np.zeros(0), np.zeros(0), np.zeros((0, 1)), np.zeros(0)], params)
    out = []
    for f in fold_ids:
        models = [fitted.get((f, c), even) for c in classes]
        out.append(FittedFold(f, models, [m.rounds for m in models]))
    return out


def boosted_probabilities(models: list, rows: DataFrame) -> DataFrame:
    """Adds ``probability``: a double for one binary model, a normalised array for one model per class."""
    raw = [m.probability(F.col("features")) for m in models]
    if len(models) == 1:
        return rows.withColumn("probability", raw[0])
    total = F.aggregate("_raw", F.lit(0.0), lambda a, x: a + x)
    return (rows.withColumn("_raw", F.array(*raw))
            .withColumn("probability", F.transform("_raw", lambda x: F.when(total > 0, x / total).otherwise(1.0 / len(models))))
            .drop("_raw"))


# ---- forests ----

def forest_fold_fits(folds: DataFrame, parts: dict[int, DataFrame], params: ForestParams, fold_ids: list[int],
                     n_classes: int) -> tuple[list[FittedFold], DataFrame]:
    """A forest per fold, and (PetID, fold, label, probability) of the rows held out from each."""
    fitted, held = forests.fit_all({f: (with_class_weights(parts[f], "balanced", n_classes), folds.where(F.col("fold") == f))
                                    for f in fold_ids}, n_classes, params)
    scored = folds.select("PetID", "fold", "label").join(held.withColumnRenamed("part", "fold"), ["PetID", "fold"])
    return [FittedFold(f, [fitted[f]]) for f in fold_ids], scored


# ---- cross-validation ----

@dataclass
class CVResult:
    mode: str
    oof: DataFrame                 # PetID, fold, label, probability, prediction
    fold_scores: DataFrame         # fold, score
    summary: DataFrame             # mean, std
    best_fold: int
    best_models: list
    metric: str
    rounds: dict[int, list[int]] = field(default_factory=dict)


def predictions(scored: DataFrame, binary: bool, threshold: float = 0.5) -> DataFrame:
    if binary:
        return scored.withColumn("prediction", metrics.decide_binary(F.col("probability"), threshold))
    return scored.withColumn("prediction", metrics.decide_multiclass(F.col("probability")))


def fold_scores(oof: DataFrame, binary: bool) -> DataFrame:
    if binary:
        return metrics.roc_auc(oof, "label", "probability", ["fold"]).select("fold", F.col("auc").alias("score"))
    return metrics.quadratic_weighted_kappa(oof, "label", "prediction", ["fold"]).select(
        "fold", F.col("qwk").alias("score"))


def cross_validate(folds: DataFrame, mode: str, model: str = "boosted",
                   params: BoostParams | ForestParams | None = None, n_folds: int = FOLDS,
                   resample: bool = False) -> CVResult:
    """Fit one model per fold on the other folds and score the held-out rows.

    With ``resample`` the training part of each fold is grown with SMOTE
    before fitting; held-out rows are never resampled. The best fold's model
    is kept as fitted, with no refit on all rows.
    """
    m = MODES[mode]
    n_classes = len(m.classes)
    binary = n_classes == 2
    fold_ids = list(range(n_folds))
    parts = dict(zip(fold_ids, run_concurrently(lambda f: training_part(folds, f, resample), fold_ids)))
    if model == "forest":
        fitted, oof = forest_fold_fits(folds, parts, params or ForestParams(), fold_ids, n_classes)
        if binary:
            oof = oof.withColumn("probability", F.get(F.col("probability"), 1))
    else:
        fitted = boosted_fold_fits(folds, parts, n_classes, params or BoostParams(), fold_ids)
        oof = reduce(DataFrame.unionByName, [
            boosted_probabilities(ff.models, folds.where(F.col("fold") == ff.fold).select("PetID", "fold", "label", "features")).drop("features")
            for ff in fitted])
    oof = checkpoint(predictions(oof, binary))
    scores = fold_scores(oof, binary)
    best = metrics.select_best(scores, "fold", "score").collect()
    best_fold = int(best[0]["fold"]) if best else 0
    chosen = next(ff for ff in fitted if ff.fold == best_fold)
    return CVResult(mode, oof, scores, metrics.cv_summary(scores), best_fold, chosen.models,
                    "auc" if binary else "qwk", {ff.fold: ff.rounds for ff in fitted})


def training_part(folds: DataFrame, fold: int, resample: bool, seed: int = SEED) -> DataFrame:
    """Rows that train the model holding out ``fold``: the other folds, grown with SMOTE on request.

    Synthetic rows are made from these training rows only, so no held-out
    row is resampled or leaks into its own model. A resampled part is
    checkpointed, as every class model of the fold reads it.
    """
    train = folds.where(F.col("fold") != fold).select("PetID", "label", "features")
    if not resample:
        return train
    arr = train.select("PetID", "label", vector_to_array("features").alias("x"))
    grown = sampling.smote(arr, "PetID", "x", "label", seed)
    return checkpoint(grown.select("PetID", F.col("label").cast("int").alias("label"),
                                   array_to_vector("x").alias("features")))
