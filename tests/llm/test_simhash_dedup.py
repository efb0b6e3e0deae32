import random
import re

import xxhash

from adoptly.llm import simhash_dedup
from adoptly.llm.components import connected_components


def simhash(text, k=3):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not w:
        return 0
    shingles = [" ".join(w[i:i + k]) for i in range(len(w) - k + 1)] or [" ".join(w)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_matches_brute_force(spark):
    rng = random.Random(5)
    vocab = ["Aa", "bb", "Éc", "d", "ee", "ff.", "Gg", "hh"]
    rows = []
    for i in range(60):
        base = [rng.choice(vocab) + str(rng.randint(0, 9)) for _ in range(rng.choice([1, 2, 3, 40, 300]))]
        rows.append((i * 3 + 7, " ".join(base)))
        for j in range(3):
            edited = list(base)
            if j:
                edited[rng.randrange(len(edited))] = "new"
            rows.append((1000 + i * 10 + j, "\n".join(edited)))
    rows += [(1, None), (2, " \t"), (3, ""), (4, "WORD"), (5, "word")]
    got = simhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = {i: simhash(t) for i, t in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == want
    ids = sorted(want)
    near = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:] if bin(want[a] ^ want[b]).count("1") <= 2]
    assert {r.doc_id: r.component_id for r in got} == groups(near, ids)


def test_links_join_all_fingerprints_within_the_distance(spark):
    rng = random.Random(1)
    values = [0, 1, 3, 7, 1 << 63, (1 << 63) | 1] + [rng.getrandbits(64) for _ in range(20)]
    values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values]
    signed = [v - (1 << 64) if v >> 63 else v for v in set(values)]
    df = spark.createDataFrame([(v,) for v in signed], "bits long")
    got = [(r.src, r.dst) for r in simhash_dedup.near_links(df, 2).collect()]
    near = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 2]
    assert groups(got, signed) == groups(near, signed)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, k) for k in range(200, 260)] + [(7, 7), (9, 8), (8, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {n: c for n, c in groups(edges, {x for e in edges for x in e}).items() if n != c}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(3, "a b c d", 1), (3, "a b c d", 1), (2, "A b C d", 2)], "doc_id long, text string, bits int")
    got = simhash_dedup.near_duplicates(df).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(2, 2), (3, 2), (3, 2)]
    assert simhash_dedup.near_duplicates(df.limit(0)).count() == 0
