import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from adoptly.operators import sampling


def test_fold_sizes_balanced_and_stable(spark):
    rows = [(f"id{i:04d}", "m" if i % 3 else "n", i % 4) for i in range(997)]
    df = spark.createDataFrame(rows, "PetID string, mode string, label int")
    a = sampling.stratified_folds(df, "PetID", "label", ["mode"], 5, 42)
    sizes = a.groupBy("mode", "label", "fold").count().groupBy("mode", "label").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.countDistinct("fold").alias("folds")).collect()
    assert all(r.spread <= 1 and r.folds == 5 for r in sizes)
    b = sampling.stratified_folds(df.repartition(7).orderBy(F.rand(3)), "PetID", "label", ["mode"], 5, 42)
    assert sorted(a.collect()) == sorted(b.collect())
    c = sampling.stratified_folds(df, "PetID", "label", ["mode"], 5, 7)
    assert sorted(a.collect()) != sorted(c.collect())
    assert a.count() == 997 and a.select("PetID", "mode").distinct().count() == 997


def test_weight_examples(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "label int")
    bal = {r.label: r.weight for r in sampling.balanced_weights(df, "label").collect()}
    assert bal[0] == pytest.approx(2 / 3) and bal[1] == pytest.approx(2.0)
    unb = {r.label: r.weight for r in sampling.binary_unbalance_weights(df, "label").collect()}
    assert unb == {0: 1.0, 1: 3.0}
    tie = spark.createDataFrame([(0,), (1,)], "label int")
    assert {r.label: r.weight for r in sampling.binary_unbalance_weights(tie, "label").collect()} == {0: 1.0, 1: 1.0}
    cus = {r.label: r.weight for r in sampling.custom_weights(df, "label", 5.0).collect()}
    assert cus == {0: 5.0, 1: 1.0}


def test_smote_grows_every_smaller_class(spark):
    rng = np.random.default_rng(1)
    rows = []
    for label, n in [(0, 3), (1, 6), (2, 10)]:
        for i in range(n):
            rows.append((f"{label}-{i}", label, [float(v) for v in rng.normal(label * 10, 1, 4)]))
    df = spark.createDataFrame(rows, "PetID string, label int, x array<double>")
    out = sampling.smote(df, "PetID", "x", "label", seed=42)
    summary = {r.label: (r.original, r.synthetic, r.total) for r in sampling.smote_summary(out, "label").collect()}
    assert summary == {0: (3, 7, 10), 1: (6, 4, 10), 2: (10, 0, 10)}
    real = {r[0]: (r[1], np.array(r[2])) for r in rows}
    k = sampling.smote_k({0: 3, 1: 6, 2: 10})
    assert k == 2
    for r in out.where("synthetic").collect():
        x = np.array(r.x)
        same = [v for lab, v in real.values() if lab == r.label]
        # Each synthetic point lies on a segment between two real points of its class.
        assert any(_on_segment(x, a, b) for a, b in itertools.permutations(same, 2))


def _on_segment(x, a, b):
    d = b - a
    u = float(np.dot(x - a, d) / np.dot(d, d)) if np.dot(d, d) else 0.0
    return -1e-9 <= u <= 1 + 1e-9 and np.allclose(a + u * d, x, atol=1e-9)


def test_smote_rejects_one_row_class(spark):
    df = spark.createDataFrame([("a", 0, [0.0]), ("b", 1, [1.0]), ("c", 1, [2.0])],
                               "PetID string, label int, x array<double>")
    with pytest.raises(ValueError):
        sampling.smote(df, "PetID", "x", "label")
