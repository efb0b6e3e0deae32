import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from adoptly.plans import pca
from adoptly.session import storage_path


def numpy_pca(x, k):
    centred = x - x.mean(axis=0)
    cov = centred.T @ centred / (len(x) - 1)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(-values)
    pc = vectors[:, order[:k]]
    idx = np.argmax(np.abs(pc), axis=0)
    pc = pc * np.where(pc[idx, np.arange(k)] < 0, -1.0, 1.0)
    return pc, values[order[:k]] / values.sum(), centred @ pc


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(11)
    # Correlated columns with a clear spectrum, plus a repeated row and an all-zero row.
    x = rng.normal(size=(120, 9)) @ np.diag([5, 4, 3, 2, 1.5, 1, 0.5, 0.2, 0.1]) @ rng.normal(size=(9, 9))
    x[7] = x[3]
    x[8] = 0.0
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("v", VectorUDT())])
    df = spark.createDataFrame([(i, Vectors.dense(x[i])) for i in range(len(x))], schema).repartition(5)
    return df, x


@pytest.mark.parametrize("partitions", [1, 5, 200])
def test_fit_matches_numpy(spark, rows, partitions):
    df, x = rows
    # 200 partitions for 120 rows: many are empty, and the fit merges them down to the session parallelism.
    df = df.repartition(partitions)
    model = pca.fit_pca(df, "v", 4)
    pc, shares, scores = numpy_pca(x, 4)
    np.testing.assert_allclose(pca.components(model), pc, atol=1e-8)
    np.testing.assert_allclose(pca.explained_variance(model), shares, atol=1e-10)
    got = pca.project(model, df, "v").select("id", vector_to_array("scores").alias("s")).collect()
    got = np.array([r["s"] for r in sorted(got, key=lambda r: r["id"])])
    np.testing.assert_allclose(got, scores, atol=1e-8)


def test_k_is_clamped_and_width_checked(spark, rows):
    df, x = rows
    model = pca.fit_pca(df.limit(3), "v", 8)
    assert model.stages[0].getK() == 3
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("v", VectorUDT())])
    narrow = spark.createDataFrame([(0, Vectors.dense([1.0, 2.0]))], schema)
    with pytest.raises(ValueError):
        pca.project(model, narrow, "v")


def test_saved_model_scores_the_same(spark, rows):
    df, _ = rows
    model = pca.fit_pca(df, "v", 3)
    path = storage_path(spark, "test-models", "pca")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    np.testing.assert_allclose(pca.components(loaded), pca.components(model))
    a = pca.project(model, df, "v").select("id", vector_to_array("scores").alias("s")).orderBy("id").collect()
    b = pca.project(loaded, df, "v").select("id", vector_to_array("scores").alias("s")).orderBy("id").collect()
    np.testing.assert_allclose([r["s"] for r in a], [r["s"] for r in b])


def test_mixed_widths_are_an_error(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("v", VectorUDT())])
    # Made-up vectors: one row is a value short, the kind of row a broken upstream join could leave.
    rows = [(i, Vectors.dense([float(i), 1.0, 2.0])) for i in range(5)] + [(9, Vectors.dense([1.0, 2.0]))]
    with pytest.raises(Exception, match="one width"):
        pca.fit_pca(spark.createDataFrame(rows, schema).coalesce(1), "v", 2)
