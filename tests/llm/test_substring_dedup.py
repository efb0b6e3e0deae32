import hashlib
import random
import re
from collections import Counter

from adoptly.llm import substring_dedup


def brute_force(rows, length):
    """Direct count of every window over rows with distinct ids."""
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen = Counter(tuple(t[k:k + length]) for t in tokens.values() for k in range(len(t) - length + 1))
    out = {}
    for i, t in tokens.items():
        gone = {w for k in range(len(t) - length + 1) if seen[tuple(t[k:k + length])] > 1 for w in range(k, k + length)}
        kept = " ".join(w for k, w in enumerate(t) if k not in gone)
        out[i] = (len(t), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def run(spark, rows, length):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = substring_dedup.remove_repeated_passages(df, length).collect()
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got}


def test_matches_brute_force_on_shared_passages(spark):
    rng = random.Random(3)
    letters = ["a", "b", "é", "c.", "dd", " x"]
    passages = [[rng.choice(letters) for _ in range(n)] for n in (9, 14, 30, 7)]
    rows = []
    for i in range(120):
        parts = []
        for _ in range(rng.randint(0, 5)):
            parts += rng.choice(passages)[rng.randint(0, 4):] if rng.random() < .5 else \
                [rng.choice(letters) + str(rng.randint(0, 40)) for _ in range(rng.randint(1, 12))]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(500, None), (501, ""), (502, "   \n"), (503, "x " * 400), (504, rows[5][1]), (505, rows[5][1])]
    for length in (2, 8, 9):
        assert run(spark, rows, length) == brute_force(rows, length)


def test_repeat_within_one_text_and_exact_length(spark):
    base = [f"w{k}" for k in range(60)]
    rows = [(1, " ".join(base[:35] + ["cut"] + base[:35])), (2, " ".join(base[20:54])), (3, "other " + " ".join(base[25:60]))]
    assert run(spark, rows, 35) == brute_force(rows, 35)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"v{k}" for k in range(50))
    df = spark.createDataFrame([(1, text, 9), (1, text, 9)], "doc_id long, text string, places int")
    got = substring_dedup.remove_repeated_passages(df).collect()
    assert [(r.n_words, r.n_removed) for r in got] == [(50, 50), (50, 50)]
    assert substring_dedup.remove_repeated_passages(df.limit(0)).count() == 0
