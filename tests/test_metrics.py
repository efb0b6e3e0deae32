"""Scores of small label lists that can be worked out by hand."""

import pytest

from adoptly.functions import metrics

TEN = [0, 0, 1, 1, 2, 2, 3, 3, 4, 4], [0, 1, 1, 2, 2, 2, 3, 4, 4, 2]
GAPS = [0, 1, 4, 4], [1, 1, 4, 0]      # no class 2 or 3
SCORED = [0, 0, 1, 0, 1, 1], [.105, .405, .405, .305, .705, .905]


def table(spark, lists, types="y int, p int"):
    return spark.createDataFrame(list(zip(*lists)), types)


@pytest.mark.parametrize("lists, kappa", [(TEN, 0.8), (GAPS, 0.0), (([3, 3], [3, 3]), None)])
def test_quadratic_weighted_kappa(spark, lists, kappa):
    got = metrics.quadratic_weighted_kappa(table(spark, lists), "y", "p").first()["qwk"]
    assert got is None if kappa is None else got == pytest.approx(kappa, abs=1e-9)


@pytest.mark.parametrize("lists, accuracy, macro, weighted", [(TEN, 0.6, 0.6, 0.6), (GAPS, 0.5, 4 / 9, 0.5)])
def test_accuracy_and_f1(spark, lists, accuracy, macro, weighted):
    got = metrics.accuracy_f1(table(spark, lists), "y", "p").first()
    assert (got["accuracy"], got["f1_macro"], got["f1_weighted"]) == pytest.approx((accuracy, macro, weighted))


def test_auc_counts_ties_half_and_needs_both_classes(spark):
    assert metrics.roc_auc(table(spark, SCORED, "y int, s double"), "y", "s").first()["auc"] == pytest.approx(8.5 / 9)
    assert metrics.roc_auc(table(spark, ([1, 1], [.2, .3]), "y int, s double"), "y", "s").first()["auc"] is None


def test_threshold_search_takes_the_lowest_best_cut(spark):
    got = metrics.threshold_search(table(spark, SCORED, "y int, s double"), "y", "s").first()
    assert got["best_threshold"] == pytest.approx(0.31) and got["f1_macro"] == pytest.approx(0.828571, abs=1e-6)


def test_fold_summary_divides_by_the_number_of_folds(spark):
    got = metrics.cv_summary(spark.createDataFrame([(.3,), (.4,), (.5,)], "score double")).first()
    assert got["mean_score"] == pytest.approx(0.4) and got["std_score"] == pytest.approx(0.0816497, abs=1e-6)
