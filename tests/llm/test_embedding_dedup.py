import numpy as np

from adoptly.llm import embedding_dedup as ed


def brute_force(ids, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    label = np.array(ids)
    while True:
        new = np.array([min([label[i], *label[near[i]]]) for i in range(len(ids))])
        if (new == label).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), label)}
        label = new


def test_finds_planted_groups(spark, monkeypatch):
    monkeypatch.setattr(ed, "LEAF_VECTORS", 40)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((500, 24))
    near = base[:60].repeat(4, axis=0) + 0.12 * rng.standard_normal((240, 24))
    dense = base[499] + 0.02 * rng.standard_normal((150, 24))
    vectors = np.vstack([base, near, dense, base[:20], base[:20]]).astype(np.float32)
    ids = (rng.permutation(len(vectors)) + 5).tolist()
    rows = [(i, v.tolist(), 0) for i, v in zip(ids, vectors)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 24), (2003, [float("nan")] * 24), (2004, [None] + [1.0] * 23), (2005, [1.0, 2.0]), (2006, [1.0, 2.0])]
    df = spark.createDataFrame(rows + [(*o, 0) for o in odd], "vec_id long, embedding array<float>, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in ed.near_duplicate_vectors(df).collect()}
    want = brute_force(ids, vectors.astype(float))
    assert len(got) == len(df.collect())
    assert sum(got[i][0] for i in ids) >= 0.97 * sum(n for n, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in ids)
    assert np.mean([got[i] == want[i] for i in ids]) > 0.95
    assert [got[i] for i in range(2000, 2005)] == [(0, i) for i in range(2000, 2005)]
    assert got[2005] == (1, 2005) and got[2006] == (1, 2005)


def test_near_pairs_in_large_leaves_meet(spark, monkeypatch):
    monkeypatch.setattr(ed, "LEAF_VECTORS", 40)
    rng = np.random.default_rng(4)
    first = rng.standard_normal((900, 24))
    both = np.vstack([first, first + 0.1 * rng.standard_normal(first.shape)])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(both)], "id long, vector array<double>")
    unit = both / np.linalg.norm(both, axis=1, keepdims=True)
    pairs = {(i, i + 900) for i in range(900)}
    # One split leaves about a thousand vectors to a leaf.
    found = {tuple(r) for r in ed._forest_links(df, unit, 1, 0.9, 12).collect()}
    assert found <= pairs and len(found) > 0.97 * len(pairs)
    monkeypatch.setattr(ed, "_split_large_leaves", lambda placed, *_: placed)
    assert len(ed._forest_links(df, np.zeros((1, 24)), 1, 0.9, 1).collect()) > 0.75 * len(pairs)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert ed.near_duplicate_vectors(df).count() == 0


def test_repeated_ids_give_one_row_each_and_join_nothing(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (1, [0.0, 1.0, 0.0]), (2, [1.0, 0.01, 0.0]), (3, [0.0, 1.0, 0.01]), (3, [0.0, 0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in ed.near_duplicate_vectors(df).collect())
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (3, 1, 1, False)]
