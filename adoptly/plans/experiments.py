"""Training jobs: cross-validated models per mode, tuning, saved models,
test predictions and configuration grids.

Results land below the session's shared storage (``spark.checkpoint.dir``):

* ``runs/<config>/``: out-of-fold rows, fold scores, pooled metrics,
  parameters, the best fold's model with its feature names, and the test
  predictions as a headered CSV. The folder name is the whole configuration,
  and a finished run is returned as stored unless ``force`` is set.
* ``params/<mode>/``: tuned boosting parameters reused by later runs.
"""

from __future__ import annotations

import hashlib
import random
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptly.functions import metrics
from adoptly.operators import target_encoding, tasks
from adoptly.plans import feature_tables, pca, training
from adoptly.plans.boosting import Booster
from adoptly.plans.forests import Forest
from adoptly.plans.training import BoostParams, ForestParams
from adoptly.presets import BINARY_MODES, MODES, MULTICLASS_MODES
from adoptly.session import checkpoint, finished, input_path


# ---- saved models ----

@dataclass
class AdoptionModel:
    """A fitted classifier with the feature names and order it was trained on."""

    kind: str                  # "boosted" or "forest"
    mode: str
    feature_names: list[str]
    models: list
    threshold: float = 0.5

    @property
    def n_classes(self) -> int:
        return len(MODES[self.mode].classes)

    def check_width(self, table: DataFrame) -> None:
        cols = [c for c in table.columns if c not in ("PetID", "label")]
        if len(cols) != len(self.feature_names) or set(cols) != set(self.feature_names):
            raise ValueError(f"feature table has {len(cols)} columns; the model expects "
                             f"{len(self.feature_names)} named ones")

    def score(self, table: DataFrame, threshold: float | None = None) -> DataFrame:
        """(PetID, probability, prediction) with predictions as relabelled classes."""
        self.check_width(table)
        rows = training.assembled(table.select("PetID", *self.feature_names), self.feature_names)
        binary = self.n_classes == 2
        if self.kind == "forest":
            scored = rows.withColumn("probability", self.models[0].probability(F.col("features")))
            if binary:
                scored = scored.withColumn("probability", F.get(F.col("probability"), 1))
        else:
            scored = training.boosted_probabilities(self.models, rows)
        cut = self.threshold if threshold is None else threshold
        return training.predictions(scored.drop("features"), binary, cut)

    def predict_speeds(self, table: DataFrame, threshold: float | None = None) -> DataFrame:
        """(PetID, AdoptionSpeed): predicted labels mapped back to the mode's original classes."""
        scored = self.score(table, threshold)
        return tasks.restore_labels(scored, "prediction", MODES[self.mode].classes, "AdoptionSpeed").select(
            "PetID", F.col("AdoptionSpeed").cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        for i, m in enumerate(self.models):
            m.save(spark, f"{path}/model_{i}")
        meta = spark.createDataFrame(
            [(self.kind, self.mode, self.feature_names, len(self.models), float(self.threshold))],
            "kind string, mode string, feature_names array<string>, n_models int, threshold double")
        meta.coalesce(1).write.mode("overwrite").json(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "AdoptionModel":
        meta = spark.read.schema(
            "kind string, mode string, feature_names array<string>, n_models int, threshold double"
        ).json(f"{path}/meta").first()
        paths = [f"{path}/model_{i}" for i in range(meta["n_models"])]
        models = [Booster.load(spark, p) if meta["kind"] == "boosted" else Forest.load(spark, p, len(MODES[meta["mode"]].classes)) for p in paths]
        return AdoptionModel(meta["kind"], meta["mode"], list(meta["feature_names"]), models, meta["threshold"])


# ---- cross-validation jobs ----

def mode_folds(spark: SparkSession, data_dir: str, mode: str, embedding_k: int = 0,
               backbone: str | None = None, base_all: DataFrame | None = None
               ) -> tuple[feature_tables.FeatureTables, DataFrame]:
    ft = feature_tables.build_mode_tables(spark, data_dir, mode, embedding_k, backbone, base_all=base_all)
    return ft, training.fold_table(ft.train, ft.feature_names)


def store_cv(spark: SparkSession, cv: training.CVResult, folder: str) -> None:
    """Out-of-fold rows, fold scores and their mean and population std."""
    cv.oof.write.mode("overwrite").parquet(f"{folder}/oof")
    cv.fold_scores.coalesce(1).write.mode("overwrite").parquet(f"{folder}/fold_scores")
    cv.summary.coalesce(1).write.mode("overwrite").parquet(f"{folder}/summary")


def random_forest_cv_job(spark: SparkSession, data_dir: str, mode: str = "all_multiclass") -> DataFrame:
    """Out-of-fold predictions of a balanced 500-tree forest on a mode's features."""
    ft, folds = mode_folds(spark, data_dir, mode)
    cv = training.cross_validate(folds, mode, "forest", ForestParams())
    folder = input_path(spark, data_dir, "cv", "forest", mode)
    store_cv(spark, cv, folder)
    AdoptionModel("forest", mode, ft.feature_names, cv.best_models).save(spark, f"{folder}/best_model")
    return spark.read.parquet(f"{folder}/oof").select("PetID", "fold", "label", "prediction", "probability")


def boosted_cv(spark: SparkSession, data_dir: str, modes: list[str], params: BoostParams,
               resample: bool = False, embedding_k: int = 0) -> DataFrame:
    """Cross-validate boosting on several modes at once; rows carry their mode.

    The modes share one stored base-feature table, so side files are parsed once.
    """
    base_all = feature_tables.shared_base_features(spark, data_dir) if len(modes) > 1 else None
    if embedding_k > 0:
        feature_tables.shared_vectors(spark, data_dir)

    def run(mode: str) -> str:
        ft, folds = mode_folds(spark, data_dir, mode, embedding_k, base_all=base_all)
        cv = training.cross_validate(folds, mode, "boosted", params, resample=resample)
        folder = input_path(spark, data_dir, "cv", "boosted", mode)
        store_cv(spark, cv, folder)
        AdoptionModel("boosted", mode, ft.feature_names, cv.best_models).save(spark, f"{folder}/best_model")
        return folder

    folders = training.run_concurrently(run, modes, len(modes))
    out = None
    for mode, folder in zip(modes, folders):
        part = spark.read.parquet(f"{folder}/oof").withColumn("mode", F.lit(mode))
        out = part if out is None else out.unionByName(part)
    return out


def boosted_binary_cv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold probabilities of early-stopped boosting on each binary mode."""
    oof = boosted_cv(spark, data_dir, BINARY_MODES, BoostParams())
    return oof.select("mode", "PetID", "fold", "label", "probability", "prediction")


def boosted_multiclass_cv_job(spark: SparkSession, data_dir: str, class_weight: str = "balanced") -> DataFrame:
    """Out-of-fold class probabilities of one-vs-rest boosting on the five- and four-class modes."""
    oof = boosted_cv(spark, data_dir, MULTICLASS_MODES, BoostParams(class_weight=class_weight))
    return oof.select("mode", "PetID", "fold", "label", "probability", "prediction")


# ---- tuning ----

def sample_params(rng: random.Random, mode: str) -> BoostParams:
    """One random draw from the search space (log scale where noted)."""
    def log_uniform(lo, hi):
        import math
        return math.exp(rng.uniform(math.log(lo), math.log(hi)))

    p = BoostParams(
        learning_rate=log_uniform(0.01, 0.15), num_leaves=rng.randint(16, 128), max_depth=rng.randint(3, 12),
        min_child_samples=rng.randint(5, 100), feature_fraction=rng.uniform(0.4, 1.0),
        bagging_fraction=rng.uniform(0.4, 1.0), bagging_freq=rng.randint(1, 10),
        reg_alpha=log_uniform(0.001, 10), reg_lambda=log_uniform(0.001, 10))
    if MODES[mode].binary:
        return replace(p, is_unbalance=rng.choice([True, False]))
    weight = rng.choice(["balanced", "none", "custom"])
    return replace(p, class_weight=weight, class_0_weight=rng.uniform(1.0, 20.0))


TRIAL_SCHEMA = T.StructType([
    T.StructField("trial", T.IntegerType()), T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("score", T.DoubleType()),
])


def tune(spark: SparkSession, folds: DataFrame, mode: str, n_trials: int = 50, seed: int = 42) -> DataFrame:
    """(trial, params, score, best): trial 0 is the defaults, the rest seeded random draws.

    Every trial is scored by its mean fold score on the same fold table.
    """
    rng = random.Random(seed)
    trials = [BoostParams()] + [sample_params(rng, mode) for _ in range(max(0, n_trials - 1))]

    def score(i: int) -> tuple:
        cv = training.cross_validate(folds, mode, "boosted", trials[i])
        mean = cv.summary.first()["mean_score"]
        return (i, trials[i].as_map(), float(mean) if mean is not None else None)

    rows = training.run_concurrently(score, list(range(len(trials))), 4)
    scored = spark.createDataFrame(rows, TRIAL_SCHEMA)
    best = metrics.select_best(scored, "trial", "score").select("trial").first()
    return scored.withColumn("best", F.col("trial") == F.lit(best["trial"] if best else -1))


def params_folder(spark: SparkSession, data_dir: str, mode: str) -> str:
    return input_path(spark, data_dir, "params", mode)


def save_params(spark: SparkSession, data_dir: str, mode: str, params: BoostParams) -> None:
    spark.createDataFrame([(mode, params.as_map())], "mode string, params map<string,string>").coalesce(1) \
        .write.mode("overwrite").json(params_folder(spark, data_dir, mode))


def saved_params(spark: SparkSession, data_dir: str, mode: str) -> BoostParams | None:
    folder = params_folder(spark, data_dir, mode)
    if not finished(spark, folder):
        return None
    row = spark.read.schema("mode string, params map<string,string>").json(folder).first()
    return BoostParams.from_map(dict(row["params"])) if row else None


def tune_boosted_model_job(spark: SparkSession, data_dir: str, mode: str = "dogs_extreme",
                           n_trials: int = 50) -> DataFrame:
    """Seeded random search over boosting parameters for one mode; saves the best ones."""
    _, folds = mode_folds(spark, data_dir, mode)
    trials = tune(spark, folds, mode, n_trials)
    folder = input_path(spark, data_dir, "tuning", mode)
    trials.coalesce(1).write.mode("overwrite").parquet(folder)
    stored = spark.read.parquet(folder)
    best = stored.where("best").first()
    if best is not None:
        save_params(spark, data_dir, mode, BoostParams.from_map(dict(best["params"])))
    return stored.select("trial", "params", "score", "best")


# ---- the whole training job ----

METRIC_SCHEMA = T.StructType([
    T.StructField("mode", T.StringType()), T.StructField("config", T.StringType()),
    T.StructField("accuracy", T.DoubleType()), T.StructField("f1_macro", T.DoubleType()),
    T.StructField("f1_weighted", T.DoubleType()), T.StructField("qwk", T.DoubleType()),
    T.StructField("auc", T.DoubleType()),
])
STRATEGIES = ("none", "weights", "balanced", "custom", "oversampling")


def params_key(params: BoostParams | None) -> str:
    """A short name for a set of parameters."""
    if params is None or params == BoostParams():
        return "default"
    return hashlib.md5(repr(sorted(params.as_map().items())).encode()).hexdigest()[:8]


def config_text(mode: str, embedding_k: int, backbone: str, strategy: str, trials: int, model: str,
                params: BoostParams | None = None) -> str:
    """All that a run depends on. ``params`` are the ones it starts from, if they differ from the defaults."""
    return (f"mode={mode},model={model},k={embedding_k},backbone={backbone},strategy={strategy},trials={trials},"
            f"params={'tuned' if trials else params_key(params)}")


def run_folder(spark: SparkSession, data_dir: str, config: str) -> str:
    return input_path(spark, data_dir, "runs", hashlib.md5(config.encode()).hexdigest()[:16])


def strategy_params(params: BoostParams, strategy: str, binary: bool) -> tuple[BoostParams, bool]:
    """(params, resample) for an imbalance strategy."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown imbalance strategy {strategy!r}")
    if strategy == "oversampling":
        return replace(params, class_weight="none", is_unbalance=False), True
    if strategy == "none":
        return replace(params, class_weight="none", is_unbalance=False), False
    if strategy == "custom" and not binary:
        return replace(params, class_weight="custom"), False
    return replace(params, class_weight="balanced", is_unbalance=True), False


def pooled_metrics(oof: DataFrame, mode: str, config: str) -> DataFrame:
    binary = MODES[mode].binary
    base = metrics.accuracy_f1(oof, "label", "prediction")
    if binary:
        extra = metrics.roc_auc(oof, "label", "probability").select(
            F.lit(None).cast("double").alias("qwk"), F.col("auc"))
    else:
        extra = metrics.quadratic_weighted_kappa(oof, "label", "prediction").select(
            "qwk", F.lit(None).cast("double").alias("auc"))
    return base.crossJoin(extra).select(
        F.lit(mode).alias("mode"), F.lit(config).alias("config"), "accuracy", "f1_macro", "f1_weighted",
        "qwk", "auc")


def train_adoption_model(spark: SparkSession, data_dir: str, mode: str = "all_multiclass", embedding_k: int = 0,
                         tune_trials: int = 0, strategy: str = "weights", model: str = "boosted",
                         force: bool = False, backbone: str | None = None, breeds: str = "components") -> DataFrame:
    """Features, optional tuning, cross-validation, pooled metrics, saved model and test predictions.

    ``breeds`` says what stands for a listing's breeds: their principal
    ``components`` or the ``shares`` of classes among other listings of them.
    Parameters come from tuning when ``tune_trials`` > 0, else from saved
    tuning, else the defaults. A finished run of the same configuration is
    returned as stored unless ``force`` is set.
    """
    if embedding_k > 0 and backbone is None:
        backbone = pca.stored_backbone(spark, data_dir)
    bb = backbone if embedding_k > 0 else "none"
    saved = saved_params(spark, data_dir, mode) if model == "boosted" and not tune_trials else None
    config = config_text(mode, embedding_k, bb, strategy, tune_trials, model, saved)
    if breeds != "components":
        config += f",breeds={breeds}"
    folder = run_folder(spark, data_dir, config)
    if not force and finished(spark, f"{folder}/metrics"):
        return spark.read.schema(METRIC_SCHEMA).json(f"{folder}/metrics")

    feature_tables.write_feature_tables(spark, data_dir, [mode], embedding_k, backbone, force)
    train = feature_tables.read_feature_table(spark, data_dir, mode, "train", bb, embedding_k)
    test = feature_tables.read_feature_table(spark, data_dir, mode, "test", bb, embedding_k)
    if breeds == "shares":
        shares = checkpoint(target_encoding.breed_shares(spark, data_dir, mode).drop("fold"))
        train, test = (t.select(*[c for c in t.columns if not c.startswith("Breed_PCA_")]).join(shares, "PetID") for t in (train, test))
    names = [c for c in train.columns if c not in ("PetID", "label")]
    folds = training.fold_table(train, names)
    binary = MODES[mode].binary

    if model == "forest":
        params, resample = ForestParams(), strategy == "oversampling"
        cv = training.cross_validate(folds, mode, "forest", params, resample=resample)
        param_map = {k: str(v) for k, v in params.__dict__.items()}
    else:
        base = saved or BoostParams()
        if tune_trials > 0:
            trials = tune(spark, folds, mode, tune_trials)
            trials.coalesce(1).write.mode("overwrite").parquet(f"{folder}/trials")
            best = spark.read.parquet(f"{folder}/trials").where("best").first()
            base = BoostParams.from_map(dict(best["params"]))
            save_params(spark, data_dir, mode, base)
        params, resample = strategy_params(base, strategy, binary)
        cv = training.cross_validate(folds, mode, "boosted", params, resample=resample)
        param_map = params.as_map()

    store_cv(spark, cv, folder)
    spark.createDataFrame([(config, param_map)], "config string, params map<string,string>").coalesce(1) \
        .write.mode("overwrite").json(f"{folder}/params")
    fitted = AdoptionModel(model, mode, names, cv.best_models)
    fitted.save(spark, f"{folder}/model")
    fitted.predict_speeds(test).write.mode("overwrite").option("header", True).csv(f"{folder}/predictions")
    oof = spark.read.parquet(f"{folder}/oof")
    pooled_metrics(oof, mode, config).coalesce(1).write.mode("overwrite").json(f"{folder}/metrics")
    return spark.read.schema(METRIC_SCHEMA).json(f"{folder}/metrics")


def train_adoption_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-class job with balanced class weights and default (or saved) parameters."""
    return train_adoption_model(spark, data_dir, "all_multiclass")


def trained_model(spark: SparkSession, data_dir: str, mode: str, **kw) -> tuple[AdoptionModel, str]:
    """The saved model of a training run (run first when missing) and its run folder."""
    metrics_row = train_adoption_model(spark, data_dir, mode, **kw).first()
    folder = run_folder(spark, data_dir, metrics_row["config"])
    return AdoptionModel.load(spark, f"{folder}/model"), folder


def predict_test_adoption(spark: SparkSession, data_dir: str, mode: str = "dogs_month_vs_100",
                          threshold: float | None = None, out: str | None = None) -> DataFrame:
    """Test listings of the mode's species scored by its saved model, in original speeds."""
    model, folder = trained_model(spark, data_dir, mode)
    test = feature_tables.read_feature_table(spark, data_dir, mode, "test")
    preds = model.predict_speeds(test, threshold)
    target = out or f"{folder}/scored_test"
    preds.write.mode("overwrite").option("header", True).csv(target)
    return spark.read.schema("PetID string, AdoptionSpeed int").option("header", True).csv(target)


def predict_test_adoption_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_test_adoption(spark, data_dir)


# ---- configuration grids ----

DEFAULT_GRID = [(0, "weights"), (16, "weights"), (32, "weights"), (64, "weights"),
                (64, "none"), (64, "custom"), (64, "oversampling")]


def experiment_grid(spark: SparkSession, data_dir: str, configs: list[tuple[int, str]] = DEFAULT_GRID,
                    mode: str = "all_multiclass") -> DataFrame:
    """Run the training job per (embedding k, strategy) and rank by QWK (ties by configuration).

    The tables of each k are written first, all from the same stored base
    features, so runs that share a k read them and none writes them.
    """
    for k in sorted({k for k, _ in configs}):
        feature_tables.write_feature_tables(spark, data_dir, [mode], k)
    results = training.run_concurrently(
        lambda c: train_adoption_model(spark, data_dir, mode, c[0], strategy=c[1]).first(), configs, 2)
    rows = [(r["config"], r["qwk"], r["accuracy"], r["f1_macro"]) for r in results]
    df = spark.createDataFrame(rows, "config string, qwk double, accuracy double, f1_macro double")
    from pyspark.sql import Window
    w = Window.orderBy(F.desc_nulls_last("qwk"), "config")
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def experiment_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_grid(spark, data_dir)


# ---- save and reload ----

def model_roundtrip(spark: SparkSession, data_dir: str, mode: str = "all_multiclass") -> DataFrame:
    """Score test rows, save the PCA fits and the model, reload them all and score again."""
    model, folder = trained_model(spark, data_dir, mode)
    ft = feature_tables.build_mode_tables(spark, data_dir, mode)
    before = model.score(ft.test).select("PetID", F.col("prediction").alias("prediction_before"))
    target = input_path(spark, data_dir, "roundtrip", mode)
    ft.breed_model.write().overwrite().save(f"{target}/breed_pca")
    model.save(spark, f"{target}/model")
    breed = PipelineModel.load(f"{target}/breed_pca")
    reloaded = AdoptionModel.load(spark, f"{target}/model")
    if reloaded.feature_names != model.feature_names:
        raise ValueError("feature names changed on reload")
    ft2 = feature_tables.build_mode_tables(spark, data_dir, mode, breed_model=breed)
    after = reloaded.score(ft2.test).select("PetID", F.col("prediction").alias("prediction_after"))
    return before.join(after, "PetID", "full").select(
        "PetID", F.col("prediction_before").cast("int"), F.col("prediction_after").cast("int"))


def model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_roundtrip(spark, data_dir)

