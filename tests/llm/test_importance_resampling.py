import math
import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np

from adoptly.llm import importance_resampling as resampling
from adoptly.llm import prefix_crc


def test_every_stretch_has_its_own_crc():
    rng = np.random.default_rng(5)
    for size in (0, 1, 255, 256, 257, 5000, 200_000):
        data = rng.integers(0, 256, size, dtype=np.uint8)
        running = prefix_crc.RunningCrc(data)
        starts = np.r_[0, size, rng.integers(0, size + 1, 200)]
        ends = np.r_[size, size, rng.integers(starts[2:], size + 1)]
        got = prefix_crc.stretch_crc(running.at(starts), running.at(ends), ends - starts)
        assert got.tolist() == [crc32(data[s:e].tobytes()) for s, e in zip(starts, ends)]


def by_hand(docs, target):
    def runs(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        return len(words), [crc32(b" ".join(words[i:i + n])) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    s, t = [0] * 10000, [0] * 10000
    for counts, texts in ((s, [d for _, d in docs]), (t, target)):
        for text in texts:
            for b in runs(text)[1]:
                counts[b] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10000) / ((s[b] + 1) * (sum(t) + 10000)))) for b in range(10000)]
    out = {}
    for doc_id, text in docs:
        n_words, found = runs(text)
        h = int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        out[doc_id] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((d for d in out if out[d][0] >= 20), key=lambda d: (-out[d][3], d))
    for place, doc_id in enumerate(long[:5 * len(long) // 100], 1):
        out[doc_id][4] = place
    return out


def made_up_documents():
    rng = random.Random(8)
    words = ["The", "café", "10", "naïve", "x", "Ünder", "tree", "日本", "of", "a1b2", "long" * 90]
    glue = [" ", "  ", "\n", ", ", "-", "\x00", "\x7f", "_"]
    docs = [(i, "".join(rng.choice(words) + rng.choice(glue) for _ in range(rng.randint(0, 60)))) for i in range(400)]
    same = " ".join(["tree of a1b2"] * 10)
    return docs + [(400, None), (401, ""), (402, " ,. "), (403, "tree " * 50_000), *[(i, same) for i in range(500, 700)]]


def test_weights_scores_and_ranks_match_a_plain_count(spark):
    docs, target = made_up_documents(), ["tree of the café", None, "", "Tree OF a1b2!"]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, range int").repartition(5)
    got = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in got} == by_hand(docs, target)
    assert len(got) == len(docs)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "word " * 30), (None, "a")], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    assert [r["rank"] for r in resampling.resample(some, none).collect()] == [None, None]
