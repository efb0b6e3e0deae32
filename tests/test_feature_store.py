import os

import pytest

from adoptly.streaming import feature_store as fs


def table(spark, rows):
    return spark.createDataFrame(rows, "PetID string, Age double, Name string")


def content(spark, store):
    return sorted(tuple(r) for r in fs.read_store(spark, store).collect())


def test_merge_replaces_inserts_and_touches_only_changed_buckets(spark, tmp_path):
    store = str(tmp_path)
    first = [(f"p{i}", float(i), None) for i in range(200)]
    fs.create_store(table(spark, first + first[:5]), store)
    before = fs.current_manifest(spark, store)
    assert content(spark, store) == sorted(first)
    opened = fs.read_store(spark, store)
    assert fs.merge_into_store(table(spark, [("p3", 99.0, None), ("new", 1.0, "x"), ("p4", 4.0, None)]), store) == before.version + 1
    after = fs.current_manifest(spark, store)
    assert 1 <= sum(after.folders[b] != before.folders.get(b) for b in after.folders) <= 2
    want = sorted([r for r in first if r[0] != "p3"] + [("p3", 99.0, None), ("new", 1.0, "x")])
    assert content(spark, store) == want
    assert sorted(tuple(r) for r in opened.collect()) == sorted(first)
    # The same merge again changes nothing.
    assert fs.merge_into_store(table(spark, [("p3", 99.0, None), ("new", 1.0, "x")]), store) == after.version
    assert len(os.listdir(tmp_path / "data")) == 2


def test_interrupted_merge_is_not_seen_and_can_be_repeated(spark, tmp_path):
    store = str(tmp_path)
    fs.create_store(table(spark, [("a", 1.0, "old"), ("b", 1.0, "old")]), store)
    updates = table(spark, [("a", 2.0, "new"), ("c", 2.0, "")])
    stopped = fs.prepare_merge(updates, store)
    assert content(spark, store) == [("a", 1.0, "old"), ("b", 1.0, "old")]
    fs.merge_into_store(updates, store)
    assert content(spark, store) == [("a", 2.0, "new"), ("b", 1.0, "old"), ("c", 2.0, "")]
    with pytest.raises(RuntimeError):
        fs.commit(spark, store, stopped)


def test_store_that_starts_empty(spark, tmp_path):
    fs.create_store(table(spark, []), str(tmp_path))
    assert content(spark, str(tmp_path)) == []
    fs.merge_into_store(table(spark, [("a", None, None)]), str(tmp_path))
    assert content(spark, str(tmp_path)) == [("a", None, None)]
    with pytest.raises(FileExistsError):
        fs.create_store(table(spark, []), str(tmp_path))
