import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from adoptly.plans import pca, wide_pca


def table(spark, x):
    df = spark.createDataFrame([(f"p{i}", "train", i % 5 > 0, v) for i, v in enumerate(x.tolist())], "PetID string, split string, fit boolean, v array<double>")
    return df.repartition(3).select("PetID", "split", "fit", array_to_vector("v").alias("embedding"))


def test_sketches_find_the_components_of_the_exact_fit(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 40)) * 0.9 ** np.arange(40) * 5 @ rng.normal(size=(40, 400)) + rng.normal(size=(300, 400)) * 0.3 + 7
    df = table(spark, x)
    exact, found = pca.fit_pca(df, "embedding", 10), wide_pca.fit_wide_pca(df, "embedding", 10)
    np.testing.assert_allclose(pca.explained_variance(found), pca.explained_variance(exact), rtol=1e-3)
    overlap = np.linalg.svd(pca.components(exact).T @ pca.components(found), compute_uv=False)
    assert overlap.min() > 0.99
    np.testing.assert_allclose(pca.components(found).T @ pca.components(found), np.eye(10), atol=1e-9)


def test_stored_embeddings_keep_the_same_variance(spark, sf001):
    vectors = pca.embedding_vectors(spark, sf001, pca.stored_backbone(spark, sf001))
    exact = pca.explained_variance(pca.fit_embedding_pca(vectors))
    train = vectors.where((F.col("split") == "train") & F.col("AdoptionSpeed").isNotNull())
    found = pca.explained_variance(wide_pca.fit_wide_pca(train, "embedding", 64))
    for size in (16, 64):
        assert abs(found[:size].sum() / exact[:size].sum() - 1) < 0.01


def test_comparison_saves_fits_and_scores(spark, tmp_path):
    rng = np.random.default_rng(7)
    got = wide_pca.compare_image_models({"a": table(spark, rng.normal(size=(60, 30))), "same": table(spark, np.ones((60, 5)))}, str(tmp_path), (2, 40)).collect()
    kept = {(r.backbone, r.components): (r.dims, round(r.kept, 6)) for r in got}
    assert kept["a", 40] == (30, 1.0) and 0 < kept["a", 2][1] < 1 and kept["same", 2] == kept["same", 40] == (5, 0.0)
    assert spark.read.parquet(f"{tmp_path}/scores").groupBy("backbone").count().where("count = 60").count() == 2


def test_vectors_of_a_model_are_stored_once(spark, tmp_path, monkeypatch):
    stored, written = [], wide_pca.written
    monkeypatch.setattr(wide_pca, "written", lambda df: stored.append(df) or written(df))
    wide_pca.compare_image_models({"a": table(spark, np.random.default_rng(8).normal(size=(40, 12)))}, str(tmp_path), (2,))
    assert len(stored) == 1
