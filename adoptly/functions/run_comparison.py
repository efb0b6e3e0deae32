"""Whether one run's kappa beats another's by more than chance.

Listings of one rescuer resemble each other, so rescuers are redrawn, not
listings. In each redraw a rescuer counts a Poisson number of times, which for
many rescuers equals drawing as many as there are with replacement, and needs
no list of them: the number follows from a hash of the rescuer and the seed.
Tasks send only the redrawn confusion counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REDRAWS = 1000
SEED = 42


def kappas(counts: np.ndarray, classes: int) -> np.ndarray:
    """Quadratic weighted kappa of each classes x classes table of ``counts`` (n x classes x classes); NaN if undefined."""
    place = np.arange(classes)
    weight = (place[:, None] - place[None]) ** 2.0
    total = counts.sum(axis=(1, 2))
    expected = np.einsum("ni,nj,ij->n", counts.sum(axis=2), counts.sum(axis=1), weight)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(expected > 0, 1 - np.einsum("nij,ij->n", counts, weight) * total / expected, np.nan)


def compare_runs(one: DataFrame, other: DataFrame, group: str, cluster: str, classes: int = 5,
                 redraws: int = REDRAWS, seed: int = SEED) -> DataFrame:
    """(group, qwk_a, qwk_b, difference, low, high) for two runs over the same listings.

    ``one`` has PetID, label, prediction, the group and the cluster (such as the
    rescuer), ``other`` PetID and prediction; a listing missing from either is
    left out. ``low`` and ``high`` hold 95 percent of the redrawn differences.
    Kappas are null where undefined. A null cluster is one cluster.
    """
    rows = (one.select("PetID", F.col("label").alias("y"), F.col("prediction").alias("a"), F.col(group).alias("g"),
                       F.xxhash64(F.lit(seed), F.coalesce(F.col(cluster).cast("string"), F.lit(""))).alias("who"))
            .join(other.select("PetID", F.col("prediction").alias("b")), "PetID"))
    cell = ((F.col("y") * classes + F.col("a")) * classes + F.col("b")).cast("int").alias("cell")
    counts = rows.groupBy("g", "who", cell).agg(F.count("*").alias("n"))
    cells = classes ** 3

    def redraw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            table = batch.to_pandas()
            names, who = np.unique(table["who"].to_numpy(), return_inverse=True)
            # The first column is the runs as they are.
            times = np.array([np.r_[1, np.random.default_rng(int(w) & (1 << 63) - 1).poisson(1.0, redraws)] for w in names], dtype=np.float64)
            table["who"] = who
            for (g, c), part in table.groupby(["g", "cell"]):
                held = sums.setdefault(g, np.zeros((redraws + 1, cells)))
                held[:, c] += part["n"].to_numpy(dtype=np.float64) @ times[part["who"].to_numpy()]
        for g, held in sums.items():
            yield pa.RecordBatch.from_pydict({"g": pa.array([g] * (redraws + 1)), "draw": pa.array(np.arange(redraws + 1, dtype=np.int32)),
                                              "counts": pa.array(list(held), pa.list_(pa.float64()))})

    g_type = rows.schema["g"].dataType.simpleString()
    drawn = (counts.mapInArrow(redraw, f"g {g_type}, draw int, counts array<double>").groupBy("g", "draw")
             .agg(vector_to_array(Summarizer.sum(array_to_vector("counts"))).alias("counts")))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                table = np.stack(batch["counts"].to_numpy()).reshape(-1, classes, classes, classes)
                yield pd.DataFrame({"g": batch["g"], "draw": batch["draw"], "a": kappas(table.sum(axis=3), classes), "b": kappas(table.sum(axis=2), classes)})

    scored = drawn.mapInPandas(score, f"g {g_type}, draw int, a double, b double").select(
        "g", "draw", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("a", "b")]).withColumn("difference", F.col("b") - F.col("a"))
    whole = F.col("draw") == 0
    return scored.groupBy(F.col("g").alias(group)).agg(
        F.max(F.when(whole, F.col("a"))).alias("qwk_a"), F.max(F.when(whole, F.col("b"))).alias("qwk_b"),
        F.max(F.when(whole, F.col("difference"))).alias("difference"),
        F.percentile(F.when(~whole, F.col("difference")), F.lit(0.025)).alias("low"),
        F.percentile(F.when(~whole, F.col("difference")), F.lit(0.975)).alias("high"))
