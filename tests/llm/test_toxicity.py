import random

import numpy as np

from adoptly.llm import toxicity


def best_by_hand(w):
    """Recursive definition: the best stretch first, then both sides of it."""
    if not len(w) or max(w) <= 0:
        return []
    sums = np.r_[0, np.cumsum(w)]
    s, e = max(((s, e) for s in range(len(w)) for e in range(s + 1, len(w) + 1)),
               key=lambda p: (sums[p[1]] - sums[p[0]], p[0] - p[1]))
    return best_by_hand(w[:s]) + [(s, e)] + [(a + e, b + e) for a, b in best_by_hand(w[e:])]


def test_maximal_passages_match_the_recursive_definition():
    rng = np.random.default_rng(2)
    for size in list(range(12)) * 12:
        w = rng.normal(-0.3, 1.0, size)
        assert [(s, e) for s, e, _ in toxicity.maximal_passages(w)] == best_by_hand(w)


def made_up_corpus(n, seed):
    """Texts of neutral words; insults (made up for the test) go into a sixth of them."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        tokens = [f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(rng.randint(5, 80))]
        toxic = int(i % 6 == 0)
        for _ in range(rng.randint(2, 5) * toxic):
            tokens.insert(rng.randrange(len(tokens)), "zogg" + rng.choice(["", "er", "ish", "y."]))
        rows.append((i, " ".join(tokens), toxic))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up_corpus(900, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(3, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(docs, labels)
    unseen = docs.where(toxicity.held_out())
    got = {r.doc_id: r.score >= toxicity.THRESHOLD for r in toxicity.toxic_passages(unseen, model).collect()}
    truth = {r[0]: bool(r[2]) for r in rows}
    assert len(got) > 150
    assert sum(got[i] == truth[i] for i in got) >= 0.98 * len(got)


def test_passages_that_share_their_insults_are_all_found():
    # Insults are made up for the test.
    model = toxicity.ToxicityModel({"zogg": 4.0, "zogger": 4.0, "zoggish": 4.0}, 0.05, -2.0)
    weights = toxicity._Weights(model)
    abuse, clean = "zogg you zogger and zoggish", "plain words " * 30
    _, score, found = toxicity._judge((abuse + " " + clean) * 5, weights)
    assert [(p["start"], p["end"]) for p in found] == [(65 * i, 65 * i + 5) for i in range(5)] and score > 0.99
    # A long first passage does not hide a short one behind it.
    rich = toxicity.ToxicityModel(model.weights | {f"zogg{c}": 4.0 for c in "abcdefghijklmnopqrst"}, 0.05, -2.0)
    text = " ".join(f"zogg{c}" for c in "abcdefghijklmnopqrst") + " plain" * 30 + " zogga zoggb zoggc"
    assert len(toxicity._judge(text, toxicity._Weights(rich))[2]) == 2
    # Toxic all along: the score does not fall with the length.
    scores = [toxicity._judge("zogg you zogger and so on it goes " * n, weights)[1] for n in (1, 100, 10_000)]
    assert scores == sorted(scores) and scores[-1] > 0.9
    assert toxicity._judge("zogg " * 5000, weights)[1] < toxicity.THRESHOLD


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "zogg " * 5000, 1), (3, "zogg " * 5000, 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    got = toxicity.toxic_passages(docs, toxicity.fit_on_labels(docs, labels)).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 3, 3]
    assert all(0 <= r.score < toxicity.THRESHOLD for r in got)
