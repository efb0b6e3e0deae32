import numpy as np
import pytest

from adoptly.operators.drift import feature_drift, feature_drift_job


def ks_by_hand(a, b):
    return max(abs(np.mean(a <= x) - np.mean(b <= x)) for x in np.r_[a, b])


def test_worked_example_and_swap(spark):
    rows = [(True, v, 1.0) for v in (0.0, 0.0, 1.0, 5.0)] + [(False, v, 1.0) for v in (0.0, 5.0, 5.0, 5.0)]
    df = spark.createDataFrame(rows, "train boolean, x double, same double")
    got = {r.feature: tuple(r)[1:] for r in feature_drift(df, ["x", "same"], "train").collect()}
    assert got == {"x": (1.5, 3.75, 0.5), "same": (1.0, 1.0, 0.0)}
    turned = {r.feature: tuple(r)[1:] for r in feature_drift(df.selectExpr("not train as train", "x"), ["x"], "train").collect()}
    assert turned == {"x": (3.75, 1.5, 0.5)}
    one = feature_drift(df.where("train"), ["x"], "train").first()
    assert (one.first_mean, one.second_mean, one.ks) == (1.5, None, None)
    assert feature_drift(df.limit(0), ["x"], "train").first().ks is None


def test_many_distinct_values_match_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    a, b = rng.normal(0, 1, 3000).round(6), np.r_[rng.normal(0.2, 1.3, 1500), np.zeros(900)].round(6)
    df = spark.createDataFrame([(True, float(v)) for v in a] + [(False, float(v)) for v in b], "train boolean, x double").repartition(6)
    assert feature_drift(df, ["x"], "train").first().ks == pytest.approx(ks_by_hand(a, b), abs=1e-12)


def test_listing_features(spark, sf001):
    got = feature_drift_job(spark, sf001).collect()
    assert len(got) == 58 and all(0 <= r.ks <= 1 for r in got)
    flag = next(r for r in got if r.feature == "Type_1")
    assert flag.ks == pytest.approx(abs(flag.train_mean - flag.test_mean))
