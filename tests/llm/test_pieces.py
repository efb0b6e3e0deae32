import random

import pytest

from adoptly.llm import piece_encoding as pe
from adoptly.llm import token_counts as tc


def greedy(word, vocab):
    count, at = 0, 0
    while at < len(word):
        for end in range(len(word), at, -1):
            if (tc.WORD_START if at == 0 else "") + word[at:end] in vocab:
                break
        else:
            return -1
        at, count = end, count + 1
    return count


def test_linear_counts_match_greedy_search():
    rng = random.Random(4)
    for _ in range(60):
        vocab = {("▁" if rng.random() < .5 else "") + "".join(rng.choices("ab", k=rng.randint(1, 5))) for _ in range(9)}
        pieces = tc.LongestMatch(vocab)
        for _ in range(120):
            word = "".join(rng.choices("ab", k=rng.randint(1, 11)))
            assert pieces[word] == greedy(word, vocab), (word, vocab)


def test_bare_word_start_counts_as_a_piece(spark):
    rng = random.Random(5)
    for _ in range(60):
        vocab = {("▁" if rng.random() < .4 else "") + "".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(9)} | {"▁"}
        pieces = tc.LongestMatch(vocab)
        for _ in range(120):
            word = "".join(rng.choices("abc", k=rng.randint(1, 11)))
            at, want = 0, 0
            while 0 <= at <= len(word):
                at = next((end for end in range(len(word) + 1, at, -1) if ("▁" + word)[at:end] in vocab), -1)
                want = want + 1 if at > 0 else -1
            assert pieces[word] == want, (word, vocab)
    docs = spark.createDataFrame([(1, "日本語 本")], "doc_id long, text string")
    assert [tuple(r) for r in tc.count_tokens(docs, ["▁", "▁本", "日本", "語"]).collect()] == [(1, 2, 4, 0)]


def test_token_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "ab abb\n xy a", 1), (3, "a " * 9000, 1)], "doc_id long, text string, n_words int")
    got = sorted(tuple(r) for r in tc.count_tokens(docs, ["▁a", "▁ab", "b"]).collect())
    assert got == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 4, 5, 1), (3, 9000, 9000, 0)]


def all_segmentations(text, lattice):
    if not text:
        return [(0.0, [])]
    out = []
    for end in range(1, len(text) + 1):
        for start, score, ids in lattice.edges(text[:end], end) if end <= len(text) else ():
            if start == 0:
                out += [(score + s, ids + i) for s, i in all_segmentations(text[end:], lattice)]
    return out


def test_n_best_matches_enumeration():
    rng = random.Random(8)
    names = ["a", "b", "ab", "ba", "aab", "bb", " a", " ab", " ", " b"]
    lattice = pe.Lattice({n: (i, -rng.random() * 9) for i, n in enumerate(names)}, list(range(100, 356)))
    for _ in range(40):
        text = "".join(rng.choices("abé ", weights=[4, 4, 1, 2], k=rng.randint(1, 8))).strip(" ")
        ids, bounds, (_, ranked) = pe.encode_texts(["", text], lattice, 4)
        assert bounds.tolist() == [0, 0, len(ids)]
        want = [(0.0, [])]
        for part in pe.stretches(" " + text if text else ""):
            want = sorted(((s + t, i + j) for s, i in want for t, j in all_segmentations(part, lattice)), reverse=True, key=lambda p: p[0])
        assert [r["score"] for r in ranked] == pytest.approx([s for s, _ in want[:4]])
        assert ids.tolist() == want[0][1]


def test_long_stretches_are_segmented_whole():
    rng = random.Random(3)
    names = ["a", "b", "ab", "ba", "aab", "bb", "abba", " a", " "]
    lattice = pe.Lattice({n: (i, -1 - rng.random() * 9) for i, n in enumerate(names)}, list(range(100, 356)))
    for size in (255, 256, 257, 700, 3000):
        text = "".join(rng.choices("abé", weights=[9, 9, 1], k=size))
        best = [0.0]
        for end in range(1, size + 2):
            best.append(max(best[start] + score for start, score, _ in lattice.edges(" " + text, end)))
        ids, _, ((first, *more),) = pe.encode_texts([text], lattice, 4)
        assert first["score"] == pytest.approx(best[-1]) and len(more) == 3
        score = {i: s for i, s in lattice.pieces.values()}
        assert sum(score.get(i, lattice.worst / 2) for i in ids.tolist()) == pytest.approx(best[-1])  # é is two bytes
    for text in ("".join(rng.choices("abé", k=40)), "".join(rng.choices("abé", k=900)), "ab" * 450):
        ranked = [[0.0]]
        for end in range(1, len(text) + 1):
            ranked.append(sorted((before + score for start, score, _ in lattice.edges(text, end) for before in ranked[start]), reverse=True)[:6])
        assert [s for s, _ in lattice.n_best(text, 6)] == pytest.approx(ranked[-1])


def test_long_stretch_with_very_many_equal_segmentations():
    lattice = pe.Lattice({"a": (0, -1.0), "aa": (1, -2.0), "aaa": (2, -3.0)}, list(range(100, 356)))
    found = lattice.n_best("a" * 60_000, 4)
    assert [s for s, _ in found] == [-60_000.0] * 4 and len({tuple(ids) for _, ids in found}) == 4


def test_round_trip(spark):
    texts = [None, "", " ", "Hello  world\n\n tab\there ▁ mark", "日本語 ça 👍", "x" * 1000, "a b " * 3000, "\n", "end "]
    pieces = {c: (i, -1.0 - i) for i, c in enumerate([" ", "a", "b", " a", "He", "llo", "  ", "o", "x", "xx"])}, list(range(100, 356))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoded = pe.encode(docs, pieces)
    assert {r.doc_id: r.text for r in pe.decode(encoded, pieces).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert pe.encode(docs.limit(0), pieces).count() == 0
