"""Evaluation on rescuers that the model has never seen.

Listings of one rescuer resemble each other, so folds that split them flatter a
model. Here whole rescuers are held out before anything is fitted: reductions,
folds, early stopping and the choice of the best model see only the others.
"""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptly.functions import metrics
from adoptly.operators import tasks
from adoptly.plans import feature_tables, pca, training
from adoptly.plans.experiments import AdoptionModel, params_key
from adoptly.presets import BREED_PCA_K, MODES
from adoptly.session import checkpoint, finished, input_path
from adoptly.sources import tables

SEED = 42
LEAST, MOST = 0.15, 0.25
# Groups are chosen by buckets of their hash, so what reaches the driver is bounded however many there are.
BUCKETS = 100_000


def choose_buckets(sizes: dict[int, int], seed: int = SEED, least: float = LEAST, most: float = MOST) -> set[int]:
    """Buckets that together hold a share of all rows between ``least`` and ``most``, or as near to it as whole buckets allow."""
    total = sum(sizes.values())
    # Fewer than total / (most - least) buckets are too large to be added at will; all their combinations are tried.
    large = sorted(b for b, n in sizes.items() if n > (most - least) * total)
    small = sorted(set(sizes) - set(large))
    rng = random.Random(seed)
    rng.shuffle(small)
    choices = [set(c) for n in range(len(large) + 1) for c in combinations(large, n)]
    rng.shuffle(choices)
    best, nearest = set(), float("inf")
    for chosen in choices:
        held = sum(sizes[b] for b in chosen)
        for b in small:
            if held >= (least + most) / 2 * total:
                break
            if held + sizes[b] <= most * total:
                chosen.add(b)
                held += sizes[b]
        off = max(least * total - held, held - most * total, 0)
        if off < nearest:
            best, nearest = chosen, off
    return best


def hold_out_groups(rows: DataFrame, group: str, seed: int = SEED) -> DataFrame:
    """Add ``held_out``: true for all rows of the groups chosen by ``seed``, whatever the order of rows. A null group is one group."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col(group), F.lit(""))), F.lit(BUCKETS)).cast("int")
    rows = rows.withColumn("_bucket", bucket)
    chosen = choose_buckets({r[0]: r[1] for r in rows.groupBy("_bucket").count().collect()}, seed)
    table = rows.sparkSession.createDataFrame([(b, True) for b in sorted(chosen)], "_bucket int, held_out boolean")
    return (rows.join(F.broadcast(table), "_bucket", "left").drop("_bucket")
            .withColumn("held_out", F.coalesce("held_out", F.lit(False))))


def evaluate_on_unseen(spark: SparkSession, data_dir: str, mode: str = "all_multiclass", group: str = "RescuerID",
                       seed: int = SEED, params: training.BoostParams | None = None) -> str:
    """Train without the held-out groups, score every row, and return the folder with the results.

    ``{folder}/rows`` holds PetID, the group, part, fold, label and prediction,
    ``{folder}/metrics`` kappa, accuracy and F1 per part, ``{folder}/model`` and
    ``{folder}/breed_pca`` what scored the held-out rows.
    """
    params = params or training.BoostParams()
    folder = input_path(spark, data_dir, "unseen_groups", mode, group, f"seed={seed}", f"params={params_key(params)}")
    if finished(spark, f"{folder}/metrics"):
        return folder
    labelled = tasks.single_mode_rows(tables.labelled_train_listings(spark, data_dir), MODES[mode])
    parts = checkpoint(hold_out_groups(labelled.select("PetID", group), group, seed))
    seen = parts.where(~F.col("held_out")).select("PetID")
    vocabulary = feature_tables.segment_vocabulary(tables.read_table(spark, data_dir, "breed_labels"), MODES[mode].species)
    breeds = pca.fit_pca(pca.breed_flags(labelled.join(seen, "PetID", "left_semi"), vocabulary), "breeds", BREED_PCA_K)
    table = feature_tables.build_mode_tables(spark, data_dir, mode, breed_model=breeds,
                                             base_all=feature_tables.shared_base_features(spark, data_dir))
    rows = checkpoint(table.train.join(parts.select("PetID", "held_out"), "PetID"))
    folds = training.fold_table(rows.where(~F.col("held_out")).drop("held_out"), table.feature_names, seed=seed)
    cv = training.cross_validate(folds, mode, "boosted", params)
    model = AdoptionModel("boosted", mode, table.feature_names, cv.best_models)
    unseen = rows.where("held_out").drop("held_out")
    scored = model.score(unseen.drop("label")).select("PetID", "prediction").join(unseen.select("PetID", "label"), "PetID")
    columns = ["PetID", "part", "fold", "label", "prediction"]
    both = (cv.oof.withColumn("part", F.lit("cross_validated")).select(*columns)
            .unionByName(scored.select("*", F.lit("held_out").alias("part"), F.lit(None).cast("int").alias("fold")).select(*columns)))
    both.join(parts.select("PetID", group), "PetID").select(
        "PetID", group, "part", F.col("fold").cast("int"), F.col("label").cast("int"), F.col("prediction").cast("int")
    ).write.mode("overwrite").parquet(f"{folder}/rows")
    breeds.write().overwrite().save(f"{folder}/breed_pca")
    model.save(spark, f"{folder}/model")
    stored = spark.read.parquet(f"{folder}/rows")
    (metrics.accuracy_f1(stored, "label", "prediction", ["part"])
     .join(metrics.quadratic_weighted_kappa(stored, "label", "prediction", ["part"]).select("part", "qwk"), "part")
     .write.mode("overwrite").parquet(f"{folder}/metrics"))
    return folder


def rescuer_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled listing with its part and prediction, a fifth of them from rescuers that the model never saw."""
    return spark.read.parquet(evaluate_on_unseen(spark, data_dir) + "/rows")
