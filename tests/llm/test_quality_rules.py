import random

import numpy as np
import pyarrow as pa
import pytest

from adoptly.llm import quality_rules
from adoptly.llm.quality_rules import Bound


def test_statistics_of_odd_texts():
    texts = ["Two two two 3 words.\nHI | é!", None, "", " \n ", "x" * 3_000_000, "two"]
    got = quality_rules.measure(pa.array(texts))
    want = {"repeating": 1 / 8, "distinct": 7 / 8, "shouted": 1 / 8, "without_letters": 2 / 8, "with_symbols": 1 / 8,
            "ending_in_mark": 3 / 8, "with_digits": 1 / 8, "word_bytes": 22 / 8, "words_per_line": 4.0, "log_words": np.log(9)}
    assert dict(zip(quality_rules.STATISTICS, got[0])) == pytest.approx(want)
    assert not got[1:4].any()
    assert got[4, quality_rules.STATISTICS.index("word_bytes")] == 3_000_000
    assert got[5, quality_rules.STATISTICS.index("distinct")] == 1


def test_rules_are_all_paths_of_the_trees():
    described = ("RandomForestClassificationModel: uid=x, numTrees=2, numClasses=2, numFeatures=10\n  Tree 0 (weight 1.0):\n"
                 "    If (feature 0 <= 0.25)\n     If (feature 2 <= 1.0E-4)\n      Predict: 1.0\n     Else (feature 2 > 1.0E-4)\n"
                 "      Predict: 0.0\n    Else (feature 0 > 0.25)\n     Predict: 0.0\n  Tree 1 (weight 1.0):\n    Predict: 1.0\n")
    low = Bound("repeating", False, 0.25)
    assert quality_rules.tree_rules(described) == [
        (low,), (low, Bound("shouted", False, 1e-4)), (low, Bound("shouted", True, 1e-4)), (Bound("repeating", True, 0.25),)]


def made_up_texts(n):
    """Plain sentences, and texts spoilt for the test by repeats, capitals or symbols."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 90))]
        spoilt = rng.choice(["", "", "", "repeats", "capitals", "symbols"])
        if spoilt == "repeats":
            words = [w for w in words[:12] for _ in range(6)]
        elif spoilt:
            words = [w.upper() if spoilt == "capitals" else w + "&&" for w in words]
        rows.append((i, " ".join(words), int(not spoilt)))
    return rows


def test_held_out_accuracy_and_few_rules(spark):
    rows = made_up_texts(1200)
    docs = spark.createDataFrame([(*r[:2], "x") for r in rows] + [(5000, None, "x"), (5000, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(3, None), (None, 1), (2, 0), (2, 1)], "doc_id long, quality int")
    got = quality_rules.score_quality(docs, labels).where(quality_rules.held_out()).collect()
    truth = {r[0]: r[2] for r in rows}
    judged = [(r.score >= quality_rules.THRESHOLD) == truth[r.doc_id] for r in got if r.doc_id in truth]
    assert len(judged) > 180 and sum(judged) >= 0.98 * len(judged)
    model = quality_rules.fit_on_labels(quality_rules.text_statistics(docs), labels)
    assert 0 < len(model.rules) < 100


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "some words"), (None, "x")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality_rules.score_quality(docs, none).collect()] == [0.5] * 3
    assert quality_rules.score_quality(docs.limit(0), none).count() == 0
    one = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert all(0.5 <= r.score < 1 for r in quality_rules.score_quality(docs, one).collect())
