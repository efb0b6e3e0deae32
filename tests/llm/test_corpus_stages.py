"""Insults, keys and passages here are made up for the test."""

import os
import random

from adoptly.llm import corpus_stages as cs
from adoptly.llm import secret_scan


def test_stages_act_on_what_they_find_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("bcdfgaeiou", k=5))
    passage = " ".join(word() for _ in range(30))
    key = "AKIA" + "B7" * 8
    clean = {i: " ".join(word() for _ in range(60)) for i in range(300)}
    texts = dict(clean)
    for i in range(0, 300, 5):
        texts[i] += " zogger zoggish zogg you zoggy"
    texts[1001], texts[1002] = clean[1], clean[2] + f" {passage} end"
    texts[1003] = f"{clean[3][::-1]} {key}"
    docs = spark.createDataFrame([(i, t, "en", "src1", len(t)) for i, t in texts.items()] + [(2000, None, None, None, None), (2001, "", "en", "s", 0)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    folder = str(tmp_path)
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = cs.reject_toxic(spark, docs, folder)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert kept.columns == docs.columns and ids == {i for i in [*texts, 2000, 2001] if i % 5 or i >= 300}
    kept = cs.keep_one_of_each_group(spark, kept, folder)
    ids -= {1001, 2001}
    assert kept.columns == docs.columns and {r.doc_id for r in kept.select("doc_id").collect()} == ids
    kept = cs.reject_benchmark_passages(spark, kept, folder)
    assert {r.doc_id for r in kept.select("doc_id").collect()} == ids - {1002}
    masked = {r.doc_id: r for r in cs.mask_secrets(spark, kept, folder).collect()}
    assert masked[1003].text == f"{clean[3][::-1]} {secret_scan.MASK}" and masked[1003].n_chars == len(masked[1003].text)
    assert masked[1].text == clean[1] and len(masked) == len(ids) - 1
    if "TOKENIZER_DIR" in os.environ:
        assert cs.encode_pieces(spark, kept, folder).where("n_tokens > 0").count() == len(ids) - 2


def test_rows_that_share_an_id_or_have_none_are_kept_by_their_text(spark):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("bcdfgaeiou", k=5)) for _ in range(40)) for _ in range(6)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[4]), (7, texts[4]), (9, texts[5]), (8, texts[5])]
    kept = cs.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[i] for i in (0, 1, 3, 4, 6, 8)], key=str)
