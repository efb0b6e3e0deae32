import pytest
from pyspark.sql import functions as F

from adoptly.plans import holdout, training


@pytest.mark.parametrize("sizes, low, high", [
    ([1] * 1000, 0.15, 0.25), ([100] + [1] * 900, 0.15, 0.25), ([14, 12, 12, 62], 0.24, 0.24), ([1, 1, 1], 1 / 3, 1 / 3),
    ([310, 310, 310] + [1] * 70, 0.31, 0.31), ([5], 0, 0), ([], 0, 0), ([30, 30, 10, 10, 20], 0.2, 0.2)])
def test_share_is_as_near_as_whole_groups_allow(sizes, low, high):
    table = dict(enumerate(sizes))
    for seed in range(5):
        held = sum(table[b] for b in holdout.choose_buckets(table, seed))
        assert low * sum(sizes) <= held <= high * sum(sizes)


def test_whole_groups_whatever_the_row_order(spark):
    rows = [(i, "big" if i % 10 == 0 else f"r{i % 57}" if i % 3 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "PetID long, RescuerID string")
    got = holdout.hold_out_groups(df, "RescuerID", 1)
    kept = got.groupBy("RescuerID").agg(F.count_distinct("held_out").alias("parts"))
    assert kept.where("parts > 1").count() == 0 and got.count() == 2000
    turned = holdout.hold_out_groups(df.orderBy(F.desc("PetID")).repartition(7), "RescuerID", 1)
    assert set(got.where("held_out").collect()) == set(turned.where("held_out").collect())


def test_evaluation_on_unseen_rescuers(spark, sf001):
    params = training.BoostParams(max_rounds=12, patience=4)
    folder = holdout.evaluate_on_unseen(spark, sf001, seed=5, params=params)
    rows = spark.read.parquet(f"{folder}/rows")
    assert rows.count() == rows.select("PetID").distinct().count()
    assert rows.groupBy("RescuerID").agg(F.count_distinct("part").alias("n")).where("n > 1").count() == 0
    assert rows.where("(part = 'held_out') = (fold is null)").count() == rows.count()
    share = rows.where("part = 'held_out'").count() / rows.count()
    assert 0.15 <= share <= 0.25
    assert {r.part for r in spark.read.parquet(f"{folder}/metrics").collect()} == {"held_out", "cross_validated"}
