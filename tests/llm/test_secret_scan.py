"""All credentials here are made up for the test."""

from pyspark.sql import functions as F

from adoptly.llm import secret_scan as ss

KEY = "AKIA" + "Q" * 16
OTHER = "AKIA" + "Z7" * 8


def test_matches_consume_text_from_the_left():
    text = f'Token: token: abcdef12 api_key="a.b-c/9" ſecret=abcdefgh {KEY} x{"0f" * 12} password=abc'
    got = [(ss.KINDS[k], text[s:e], text[v:e]) for k, s, e, v in ss.find_secrets(text)]
    assert got == [("assign", 'api_key="a.b-c/9', "a.b-c/9"), ("access", KEY, KEY), ("hex", "0f" * 12, "0f" * 12)]


def test_ownership_separates_copies_from_live_values(spark):
    rows = [(i, f"é {KEY} end", f"r{i}", f"o{i}") for i in range(5)] + [
        (10, f"mine {OTHER}", "r1", "o1"), (11, f"again {OTHER}", "r2", "o1"), (12, None, None, None), (13, "", "r", "o"),
        (14, f"one token={'q1' * 9}", "r3", "o1"), (15, f"one token={'q1' * 9}", "r3", "o1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repository string, owner string")
    got = {r.doc_id: r for r in ss.scan_secrets(docs).collect()}
    assert got[0].spans == "access:2:22,copied:2:22" and got[0].base == "access:2:22"
    assert got[10].spans == "access:5:25,reused:5:25" and got[10].n_access == 1
    assert got[12].spans == got[13].spans == "" and got[12].n_hex == 0
    assert got[14].spans == got[15].spans == "assign:4:28,live:10:28"
    masked = {r.doc_id: r.text for r in ss.mask_live_secrets(docs, "repository", "owner").collect()}
    assert masked[10] == f"mine {ss.MASK}" and masked[0] == rows[0][1] and masked[12] is None
    assert ss.scan_secrets(docs.limit(0)).count() == 0


def test_repeated_rows_keep_one_result_each(spark):
    docs = spark.createDataFrame([(1, f"token={'ab1' * 9}", "r", "o")] * 2, "doc_id long, text string, repository string, owner string")
    assert [r.n_assign for r in ss.scan_secrets(docs).collect()] == [1, 1]
    assert ss.mask_live_secrets(docs, "repository", "owner").select(F.collect_set("text")).first()[0] == [f"token={ss.MASK}"]
