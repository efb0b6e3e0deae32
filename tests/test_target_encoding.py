import pytest
from pyspark.sql import functions as F
from adoptly.plans import pca


def by_hand(rows, folds, known, w=20.0, classes=5):
    out = {}
    for pet, *named in rows:
        fold = folds.get(pet, (None, None))[1]
        others = [(r[1:], folds[r[0]][0]) for r in rows if r[0] in folds and (fold is None or folds[r[0]][1] != fold)]
        share = [sum(label == c for _, label in others) / len(others) for c in range(classes)] if others else None
        values = []
        for breed in dict.fromkeys(b for b in named if b in known):
            labels = [label for n, label in others if breed in n]
            values.append([(labels.count(c) + w * share[c]) / (len(labels) + w) for c in range(classes)] if others else [None] * 5)
        out[pet] = (fold, *([sum(v[c] for v in values) / len(values) for c in range(classes)] if values and others else share or [None] * 5))
    return out


def test_species_have_components_of_their_own(spark, sf001):
    got = pca.breed_pca_by_species_job(spark, sf001)
    one = got.groupBy("species", "component").agg(F.sum(F.col("loading") ** 2).alias("length"), F.max("kept").alias("kept"), F.max("share").alias("share"))
    assert all(r.length == pytest.approx(1) and r.share <= r.kept <= 1.000001 for r in one.collect())
    assert {r.species: r.n for r in one.groupBy("species").agg(F.count("*").alias("n")).collect()} == {"Dog": 15, "Cat": 15}
