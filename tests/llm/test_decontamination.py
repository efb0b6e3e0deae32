import random

import numpy as np

from adoptly.llm import decontamination as dc


def bag(tokens, n=5):
    n = min(n, len(tokens))
    out = {}
    for i in range(len(tokens) - n + 1):
        key = tuple(tokens[i:i + n])
        out[key] = out.get(key, 0) + 1
    return out


def alike(a, b):
    keys = a.keys() | b.keys()
    return sum(min(a.get(k, 0), b.get(k, 0)) for k in keys) / max(1, sum(max(a.get(k, 0), b.get(k, 0)) for k in keys))


def test_matches_brute_force(spark):
    rng = random.Random(6)
    word = lambda: rng.choice("abcdefgh") + str(rng.randint(0, 60))
    items = [[word() for _ in range(rng.choice([3, 12, 30, 31, 50]))] for _ in range(14)]
    docs = []
    for i in range(150):
        tokens = [word() for _ in range(rng.randint(0, 60))]
        if i % 3:
            passage = list(rng.choice(items))
            for _ in range(rng.choice([0, 0, 1, 2])):
                passage[rng.choice([0, 1, -1, len(passage) // 2])] = "edited"
            tokens[len(tokens) // 2:len(tokens) // 2] = passage[:rng.choice([len(passage), len(passage), 25])]
        docs.append((i, tokens))
    want = set()
    for i, tokens in docs:
        for k, item in enumerate(items):
            size = min(len(item), len(tokens))
            if size and any(alike(bag(tokens[s:s + size]), bag(item)) >= 0.8 for s in range(len(tokens) - size + 1)) \
                    and min(5, size) == min(5, len(item)):
                want.add((i, k))
    d = spark.createDataFrame([(i, " ".join(t), 1) for i, t in docs] + [(900, None, 1), (901, "", 1)], "doc_id long, text string, item_id int")
    b = spark.createDataFrame([(k, "\n".join(t)) for k, t in enumerate(items)] + [(99, None), (98, " ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in dc.find_benchmark_passages(d, b).collect()}
    assert len(want) > 40 and got == want
    assert dc.find_benchmark_passages(d, b.limit(0)).count() == 0


def test_letter_case_does_not_hide_a_passage(spark):
    item = "Die Straße nach Évora führt über Ärmel und Öfen an ΛΌΓΟΣ vorbei bis zum alten Tor"
    docs = spark.createDataFrame([(1, f"Before {item.upper()} after"), (2, f"before {item.lower()} after"), (3, "Nothing of it")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted((r.doc_id, r.similarity, r.start_word) for r in dc.find_benchmark_passages(docs, benchmark).collect()) == [(1, 1.0, 1), (2, 1.0, 1)]
    assert [r.doc_id for r in dc.drop_contaminated(docs, benchmark).collect()] == [3]


def test_index_returns_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 256, (80, 8)).astype(np.uint8)
    queries = np.vstack([items ^ np.packbits(rng.random((80, 64)) < p, axis=1) for p in (0.05, 0.2, 0.35)])
    got = set(zip(*(x.tolist() for x in dc.FingerprintIndex(items, 23).search(queries))))
    bits = np.unpackbits(queries, axis=1)[:, None] != np.unpackbits(items, axis=1)[None]
    assert got == set(zip(*(x.tolist() for x in np.nonzero(bits.sum(axis=2) <= 23))))
