import os

from adoptly.plans import feature_tables


def test_modes_read_aligned_vectors_and_do_not_join_them_again(spark, data_root):
    tables = feature_tables.build_mode_tables(spark, os.path.join(data_root, "sf0.001"), "dogs_extreme", 4)
    files = tables.train.inputFiles() + tables.test.inputFiles()
    assert any("/vectors/" in f for f in files) and not any("listing_embeddings" in f for f in files)
    assert {f"embed_pca_{i}" for i in range(4)} < set(tables.train.columns) and tables.train.count() > 0
