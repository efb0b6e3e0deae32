"""PCA of wide vectors from thin sketches, and a comparison of image models by it.

For 4,096 values the covariance is a matrix of 134 MB, which every task would
have to build and send. Here a task sends only what the covariance does to a few
dozen directions. Repeating this turns the directions towards the strongest
components; what the last pass gives within them is decomposed on the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptly.plans.pca import Projection, component_signs, explained_variance, project, save_model
from adoptly.session import written

EXTRA_DIRECTIONS = 16
PASSES = 6


def _apply_covariance(rows: DataFrame, directions: np.ndarray) -> tuple[int, np.ndarray, float, np.ndarray]:
    """Row count, mean, total variance and covariance times ``directions``, from one pass over ``rows`` (x: array)."""
    def partial(batches):
        n, total, sums, spread = 0, 0.0, None, None
        for batch in batches:
            column = batch.column(0)
            if column.null_count or (len(column) and set(np.diff(column.offsets.to_numpy())) != {len(directions)}):
                raise ValueError(f"PCA input vectors must be non-null and have {len(directions)} values")
            x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(directions))
            n, total = n + len(x), total + float(np.einsum("ij,ij->", x, x))
            part, along = x.sum(axis=0), (x @ directions).T @ x
            sums, spread = (part, along) if sums is None else (sums + part, spread + along)
        if n:
            table = np.vstack([sums, spread])
            yield pa.RecordBatch.from_pydict({"i": pa.array(np.arange(len(table), dtype=np.int32)), "v": pa.array(list(table), pa.list_(pa.float64())),
                                              "n": pa.array(np.full(len(table), n)), "total": pa.array(np.full(len(table), total))})

    found = (rows.mapInArrow(partial, "i int, v array<double>, n long, total double").groupBy("i")
             .agg(vector_to_array(Summarizer.sum(array_to_vector("v"))).alias("v"), F.sum("n").alias("n"), F.sum("total").alias("total"))
             .orderBy("i").collect())
    if not found:
        raise ValueError("no training rows to fit a PCA")
    n = found[0].n
    mean, spread = np.array(found[0].v) / n, np.array([r.v for r in found[1:]]).T
    return n, mean, (found[0].total - n * float(mean @ mean)) / max(n - 1, 1), (spread - n * np.outer(mean, mean @ directions)) / max(n - 1, 1)


def fit_wide_pca(train: DataFrame, vec: str, k: int, out: str = "scores", seed: int = 42) -> PipelineModel:
    """The PCA of ``fit_pca`` for vectors too wide for it: the ``k`` strongest components, centred and unscaled, to within a small error."""
    return _fit_arrays(written(train.select(vector_to_array(vec).alias("x"))), vec, k, out, seed)


def _fit_arrays(rows: DataFrame, vec: str, k: int, out: str = "scores", seed: int = 42) -> PipelineModel:
    """``fit_wide_pca`` on stored rows (x: array), which are read once per pass."""
    first = rows.first()
    if first is None:
        raise ValueError("no training rows to fit a PCA")
    width = len(first.x)
    directions = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, min(width, k + EXTRA_DIRECTIONS))))[0]
    for step in range(PASSES):
        n, mean, total, turned = _apply_covariance(rows, directions)
        if step < PASSES - 1:
            directions = np.linalg.qr(turned)[0]
    within = directions.T @ turned
    values, vectors = np.linalg.eigh((within + within.T) / 2)
    strongest = np.argsort(-values, kind="stable")[:max(1, min(k, width, n))]
    components = directions @ vectors[:, strongest]
    components = components * component_signs(components)[None, :]
    shares = np.clip(values[strongest], 0, None) / total if total > 1e-12 else np.zeros(len(strongest))
    return PipelineModel(stages=[Projection(inputCol=vec, outputCol=out, mean=mean.tolist(), components=components.tolist(),
                                            explainedVariance=[float(v) for v in shares])])


def compare_image_models(vectors: dict[str, DataFrame], path: str, sizes: tuple[int, ...] = (16, 64)) -> DataFrame:
    """(backbone, components, dims, kept): the share of variance that the strongest components of each model's vectors hold.

    ``vectors`` has per model PetID, split, fit (whether the row takes part in
    the fit) and embedding. Each fit is saved in ``{path}/models`` and the scores
    of all rows on ``max(sizes)`` components in ``{path}/scores``, by model and split.
    """
    rows = []
    for backbone, table in vectors.items():
        # Stored once, for the fit and the scores: the vectors take far more room than all else here.
        table = written(table.select("PetID", "split", "fit", vector_to_array("embedding").alias("x")))
        model = _fit_arrays(table.where("fit").select("x"), "embedding", max(sizes))
        save_model(model, f"{path}/models/{backbone}")
        (project(model, table.select("PetID", "split", array_to_vector("x").alias("embedding")), "embedding").select("PetID", "split", vector_to_array("scores").alias("scores"))
         .write.mode("overwrite").partitionBy("split").parquet(f"{path}/scores/backbone={backbone}"))
        shares = explained_variance(model)
        rows += [(backbone, size, model.stages[0].numInputs(), float(shares[:size].sum())) for size in sizes]
        spark = table.sparkSession
    return spark.createDataFrame(rows, "backbone string, components int, dims int, kept double")
