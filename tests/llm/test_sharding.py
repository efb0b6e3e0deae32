import random
import zlib
from collections import defaultdict

from adoptly.llm import sharding


def check(rows, got, shards):
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == \
        sorted((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    slots, size = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        size[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(shards))
    return [size[s] for s in range(shards)]


def test_shards_have_near_equal_bytes_despite_a_hot_value(spark):
    rng = random.Random(2)
    rows = [(i, "é" * rng.randint(0, 300) if i % 3 else "same text " * 9, "hot" if i % 2 else f"s{i % 9}", rng.choice(["en", "de"]))
            for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    for shards in (16, 5):
        sizes = check(rows, sharding.shard_documents(docs, shards).collect(), shards)
        assert max(sizes) - min(sizes) < 0.02 * max(sizes)


def test_few_null_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (2, "", "a", "b")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, lang string, shard int")
    check(rows, sharding.shard_documents(docs).collect(), 16)
    assert sharding.shard_documents(docs.limit(0)).count() == 0
