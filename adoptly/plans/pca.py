"""Principal components of breed flags and image embeddings, as MLlib pipelines.

A fitted reduction is a one-stage ``PipelineModel`` (:class:`Projection`)
that centres by the training mean and projects onto the components. One pass
over the training rows sums per-partition Gram matrices, column sums and
counts across executors; only the d x d matrix reaches the driver,
where a symmetric eigensolver gives the components in well under a second
for d = 1280 (MLlib's ``PCA`` runs a full SVD of the same matrix on the
driver's JVM, which took longer than the data pass). Each component's sign
is fixed so that its largest-magnitude loading is positive. The fitted model
saves and loads with MLlib's writers, so test rows never influence a fit and
later jobs score with the same transform.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptly.operators import encode, features
from adoptly.presets import BREED_PCA_K, EMBEDDING_DIM, EMBEDDING_PCA_K
from adoptly.session import bounded_broadcast, input_path
from adoptly.sources import tables


class Projection(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Scores a vector column onto fixed components: ``(x - mean) . components``.

    The training mean, the d x k loadings and each component's variance share
    are params, so the stage saves inside a ``PipelineModel``. Scoring is one
    matrix product per Arrow batch; mean and loadings travel with the task and
    are sized by the vector width, not by the data.
    """

    mean = Param(Params._dummy(), "mean", "training mean of each input dimension",
                 typeConverter=TypeConverters.toListFloat)
    components = Param(Params._dummy(), "components", "d x k loadings, one list per input dimension",
                       typeConverter=TypeConverters.toListListFloat)
    explainedVariance = Param(Params._dummy(), "explainedVariance", "variance share of each component",
                              typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, mean=None, components=None, explainedVariance=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def loadings(self) -> np.ndarray:
        return np.array(self.getOrDefault(self.components), dtype=np.float64)

    def getK(self) -> int:
        return len(self.getOrDefault(self.components)[0])

    def numInputs(self) -> int:
        return len(self.getOrDefault(self.components))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pc = self.loadings()
        mu = np.array(self.getOrDefault(self.mean), dtype=np.float64)

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def scores(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return pd.Series([], dtype=object)
            return pd.Series(list((np.vstack(x.to_numpy()) - mu) @ pc))

        return dataset.withColumn(self.getOutputCol(),
                                  array_to_vector(scores(vector_to_array(self.getInputCol()))))


def component_signs(pc: np.ndarray) -> np.ndarray:
    """+1 or -1 per column so that each column's largest-magnitude entry is positive."""
    idx = np.argmax(np.abs(pc), axis=0)
    return np.where(pc[idx, np.arange(pc.shape[1])] < 0, -1.0, 1.0)


def moments(df: DataFrame, vec: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, column sums and ``sum(x x^T)`` of a vector column, in one pass.

    Each task folds its rows into one d x d partial with a BLAS product and
    emits it as d rows (row i of the partial, the i-th column sum and the
    task's row count); Spark sums the partials per row index, so the driver
    receives d rows whatever the row count. Partitions are first merged down
    to the cluster's parallelism, as every partial costs d x d values of
    shuffle.
    """
    arr = df.select(vector_to_array(vec).alias("x"))
    slots = df.sparkSession.sparkContext.defaultParallelism
    if arr.rdd.getNumPartitions() > slots:
        arr = arr.coalesce(slots)

    def partial(batches):
        g = s = None
        n = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            col = batch.column(0)
            widths = np.diff(col.offsets.to_numpy())
            if col.null_count or widths.min() != widths.max():
                raise ValueError("PCA input vectors must be non-null and of one width")
            x = col.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, int(widths[0]))
            if g is None:
                g, s = x.T @ x, x.sum(axis=0)
            else:
                g, s = g + x.T @ x, s + x.sum(axis=0)
            n += batch.num_rows
        if g is not None:
            d = len(s)
            yield pa.RecordBatch.from_pydict({
                "i": pa.array(np.arange(d, dtype=np.int32)), "g": pa.array(list(g), type=pa.list_(pa.float64())),
                "s": pa.array(s), "n": pa.array(np.full(d, n, dtype=np.int64))})

    parts = arr.mapInArrow(partial, "i int, g array<double>, s double, n long")
    rows = (parts.groupBy("i").agg(vector_to_array(Summarizer.sum(array_to_vector("g"))).alias("g"),
                                   F.sum("s").alias("s"), F.sum("n").alias("n"))
            .orderBy("i").collect())
    if not rows:
        return 0, np.zeros(0), np.zeros((0, 0))
    if any(len(r["g"]) != len(rows) for r in rows):
        raise ValueError("PCA input vectors must be of one width")
    return int(rows[0]["n"]), np.array([r["s"] for r in rows]), np.array([r["g"] for r in rows])


def fit_pca(train: DataFrame, vec: str, k: int, out: str = "scores") -> PipelineModel:
    """Centred, unscaled PCA of ``vec`` with k clamped to min(k, dims, rows).

    Components are the top-k eigenvectors of the sample covariance of the
    training rows; variance shares divide each eigenvalue by their total.
    """
    rows, sums, gram = moments(train, vec)
    if rows == 0:
        raise ValueError("no training rows to fit a PCA")
    dims = len(sums)
    k = max(1, min(k, dims, rows))
    mean = sums / rows
    cov = (gram - rows * np.outer(mean, mean)) / max(rows - 1, 1)
    values, vectors = np.linalg.eigh((cov + cov.T) / 2)
    order = np.argsort(-values, kind="stable")
    values, vectors = np.abs(values[order]), vectors[:, order]
    pc = vectors[:, :k]
    pc = pc * component_signs(pc)[None, :]
    total = values.sum()
    shares = values[:k] / total if total > 0 else np.zeros(k)
    proj = Projection(inputCol=vec, outputCol=out, mean=mean.tolist(), components=pc.tolist(),
                      explainedVariance=[float(v) for v in shares])
    return PipelineModel(stages=[proj])


def components(model: PipelineModel) -> np.ndarray:
    """Sign-fixed loadings, d x k."""
    return model.stages[0].loadings()


def explained_variance(model: PipelineModel) -> np.ndarray:
    """Each kept component's eigenvalue over the trace of the covariance."""
    return np.array(model.stages[0].getOrDefault("explainedVariance"))


def project(model: PipelineModel, df: DataFrame, vec: str, out: str = "scores") -> DataFrame:
    """Scores (x - train mean) . components; a width mismatch is an error."""
    dims = model.stages[0].numInputs()
    width = df.select(vec).first()
    if width is not None and width[0].size != dims:
        raise ValueError(f"vectors have {width[0].size} values but the PCA expects {dims}")
    scored = model.transform(df)
    return scored


def project_stream(model: PipelineModel, df: DataFrame, vec: str) -> DataFrame:
    """:func:`project` for streaming input, whose width is fixed by the vocabulary that built it."""
    return model.transform(df)


def long_scores(df: DataFrame, id_col: str, scores: str, first: int) -> DataFrame:
    """(id, component, score) with components numbered from ``first``."""
    return df.select(id_col, F.posexplode(vector_to_array(scores)).alias("_pos", "score")).select(
        id_col, (F.col("_pos") + first).cast("int").alias("component"), "score")


def spectrum_table(spark: SparkSession, model: PipelineModel, block: str) -> DataFrame:
    """(block, component, share) from a fitted model; component numbered from 1."""
    shares = explained_variance(model)
    return spark.createDataFrame([(block, i + 1, float(s)) for i, s in enumerate(shares)],
                                 "block string, component int, share double")


# ---- breed flags ----

def breed_ids(spark: SparkSession, data_dir: str) -> list[int]:
    return encode.dictionary_ids(tables.read_table(spark, data_dir, "breed_labels"), "BreedID")


def breed_flags(listings: DataFrame, vocabulary: list[int]) -> DataFrame:
    """A sparse 0/1 vector over all breed ids per listing (Breed1 or Breed2)."""
    return encode.flag_vector(listings, ["Breed1", "Breed2"], vocabulary, out="breeds")


def fit_breed_pca(spark: SparkSession, data_dir: str, k: int = BREED_PCA_K) -> tuple[PipelineModel, list[int]]:
    vocab = breed_ids(spark, data_dir)
    train = breed_flags(tables.labelled_train_listings(spark, data_dir), vocab)
    return fit_pca(train, "breeds", k), vocab


def loadings_table(spark: SparkSession, model: PipelineModel, ids: list[int]) -> DataFrame:
    """(component, breed_id, loading): one row per component (from 1) and input; d x k rows."""
    pc = components(model)
    rows = [(j + 1, int(ids[i]), float(pc[i, j])) for j in range(pc.shape[1]) for i in range(pc.shape[0])]
    return spark.createDataFrame(rows, "component int, breed_id int, loading double")


def ranked_loadings(loadings: DataFrame, breeds: DataFrame) -> DataFrame:
    """Rank by signed loading within each component (ties by id), then round to 6 places."""
    from pyspark.sql import Window

    names = breeds.select(F.col("BreedID").alias("breed_id"), F.col("BreedName").alias("breed_name"),
                          F.coalesce(F.try_element_at(F.create_map(F.lit(1), F.lit("Dog"), F.lit(2), F.lit("Cat")),
                                                      F.col("Type")), F.col("Type").cast("string")).alias("type"))
    w = Window.partitionBy("component").orderBy(F.desc("loading"), "breed_id")
    return (loadings.join(bounded_broadcast(names), "breed_id", "left")
            .select("component", F.row_number().over(w).alias("rank"), "breed_id", "breed_name", "type",
                    F.round("loading", 6).alias("loading")))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def write_loadings(ranked: DataFrame, path: str) -> None:
    """One headered CSV folder per component: rank, breed_id, breed_name, type, loading."""
    (ranked.repartition("component").write.mode("overwrite").partitionBy("component")
     .option("header", True).csv(path))


def breed_pca_loadings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the breed PCA on labelled training listings; save it and publish ranked loadings."""
    model, vocab = fit_breed_pca(spark, data_dir)
    save_model(model, input_path(spark, data_dir, "models", "breed_pca"))
    ranked = ranked_loadings(loadings_table(spark, model, vocab),
                             tables.read_table(spark, data_dir, "breed_labels"))
    path = input_path(spark, data_dir, "reports", "breed_loadings")
    write_loadings(ranked, path)
    return ranked


def breed_pca_by_species_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breed components of dogs and of cats, each fitted and saved on its own, with the variance that they keep."""
    breeds = tables.read_table(spark, data_dir, "breed_labels")
    rows = []
    for code, species in ((1, "Dog"), (2, "Cat")):
        names = {r.BreedID: r.BreedName for r in breeds.where(F.col("Type") == code).collect()}
        train = tables.labelled_train_listings(spark, data_dir).where(F.col("Type") == code)
        if not names or train.isEmpty():
            continue
        ids = sorted(names)
        model = fit_pca(breed_flags(train, ids), "breeds", BREED_PCA_K)
        save_model(model, input_path(spark, data_dir, "models", f"breed_pca_{species.lower()}"))
        shares, loadings = explained_variance(model), components(model)
        rows += [(species, c + 1, ids[i], names[ids[i]], float(loadings[i, c]), float(shares[c]), float(shares.sum()))
                 for c in range(len(shares)) for i in range(len(ids))]
    return spark.createDataFrame(rows, "species string, component int, breed_id int, breed_name string, loading double, share double, kept double")


def breed_scores(spark: SparkSession, data_dir: str, model: PipelineModel | None = None,
                 vocab: list[int] | None = None, split: str | None = None) -> DataFrame:
    """Listings with a ``scores`` vector of breed components."""
    if model is None:
        model, vocab = fit_breed_pca(spark, data_dir)
    listings = tables.distinct_listings(spark, data_dir, split)
    return project(model, breed_flags(listings, vocab), "breeds")


def breed_pca_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's breed flags projected onto the 15 training components (from 1)."""
    return long_scores(breed_scores(spark, data_dir), "PetID", "scores", 1)


# ---- image embeddings ----

def embedding_vectors(spark: SparkSession, data_dir: str, backbone: str | None = None,
                      dim: int = EMBEDDING_DIM) -> DataFrame:
    """Every distinct listing with its stored vector (zeros when missing) as an ML vector."""
    listings = tables.distinct_listings(spark, data_dir).select("PetID", "split", "AdoptionSpeed")
    aligned = features.align_embeddings(listings, features.embeddings_for_backbone(spark, data_dir, backbone), dim)
    return aligned.join(listings, ["PetID", "split"]).select(
        "PetID", "split", "AdoptionSpeed", array_to_vector("embedding").alias("embedding"))


def fit_embedding_pca(vectors: DataFrame, k: int = EMBEDDING_PCA_K) -> PipelineModel:
    """Fit on labelled training listings; zero vectors of listings without photos take part."""
    train = vectors.where((F.col("split") == "train") & F.col("AdoptionSpeed").isNotNull())
    return fit_pca(train, "embedding", k)


def record_variance(spark: SparkSession, model: PipelineModel, backbone: str, k: int, path: str) -> DataFrame:
    """Store explained variance per backbone and requested k as a one-row JSON record."""
    shares = [float(x) for x in explained_variance(model)]
    row = [(backbone, k, len(shares), model.stages[0].numInputs(), float(sum(shares)), shares)]
    rec = spark.createDataFrame(row, T.StructType([
        T.StructField("backbone", T.StringType()), T.StructField("n_components_requested", T.IntegerType()),
        T.StructField("n_components_actual", T.IntegerType()), T.StructField("embedding_size", T.IntegerType()),
        T.StructField("explained_variance_ratio", T.DoubleType()),
        T.StructField("per_component_variance", T.ArrayType(T.DoubleType()))]))
    rec.coalesce(1).write.mode("overwrite").json(path)
    return rec


def stored_backbone(spark: SparkSession, data_dir: str) -> str:
    rows = tables.read_table(spark, data_dir, "listing_embeddings").select("backbone").distinct().limit(2).collect()
    if len(rows) != 1:
        raise ValueError("expected exactly one stored backbone")
    return rows[0][0]


def embedding_pca_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored embeddings reduced to 64 training components, numbered from 0."""
    backbone = stored_backbone(spark, data_dir)
    vectors = embedding_vectors(spark, data_dir, backbone)
    model = fit_embedding_pca(vectors)
    save_model(model, input_path(spark, data_dir, "models", f"embedding_pca_{backbone}_{EMBEDDING_PCA_K}"))
    record_variance(spark, model, backbone, EMBEDDING_PCA_K,
                    input_path(spark, data_dir, "records", f"pca_variance_{backbone}_{EMBEDDING_PCA_K}"))
    return long_scores(project(model, vectors, "embedding"), "PetID", "scores", 0)


def pca_explained_variance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-component, cumulative and total variance shares of the breed and embedding PCAs."""
    from pyspark.sql import Window

    breed_model, _ = fit_breed_pca(spark, data_dir)
    emb_model = fit_embedding_pca(embedding_vectors(spark, data_dir, stored_backbone(spark, data_dir)))
    spec = spectrum_table(spark, breed_model, "breed").unionByName(spectrum_table(spark, emb_model, "embedding"))
    w = Window.partitionBy("block").orderBy("component")
    return spec.select("block", "component", "share",
                       F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative"),
                       F.sum("share").over(Window.partitionBy("block")).alias("total"))
