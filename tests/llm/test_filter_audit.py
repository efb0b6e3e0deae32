import re
from itertools import permutations
from math import factorial

from adoptly.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(250))
ROWS = [(1, LONG, "a"), (2, LONG, "a"), (3, LONG, "b"), (4, LONG + " #", "a"), (5, LONG.upper(), "a"), (6, None, "a"), (7, "", None),
        (8, "one\x0btwo three", ""), (9, "x " * 300, "b"), (10, "x " * 300 + "AB|" * 20, "b"), (11, "É" * 50 + " A", "c"),
        (12, LONG, None), (13, LONG + " ", "a"), (13, LONG + " ", "a"), (None, LONG, "a"), (14, "\r\n" + LONG, "b")]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (5, 1, 0), (9, 0, 1), (10, None, 1), (99, 1, 1)]


def by_hand(rows, labels):
    """Apply every order of the filters to the rows, one after another."""
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    fails = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                      "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                      "E": any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, _ in rows)})
    out, sums = {}, {}
    for part in {s or "" for *_, s in rows}:
        for order in permutations("ABCDE"):
            left = [n for n, r in enumerate(rows) if (r[2] or "") == part]
            every = list(left)
            for step, name in enumerate(order, 1):
                gone = [n for n in left if fails[n][name]]
                left = [n for n in left if not fails[n][name]]
                sums[part, name] = sums.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(fails[n][name] for n in every) - len(gone),
                    sum(fails[n][name] and sum(fails[n].values()) == 1 for n in every),
                    sum(rows[n][0] in good for n in gone), sum(rows[n][0] in toxic for n in gone)]
    return {k: (*v, sums[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_matches_filtering_by_hand(spark):
    docs = spark.createDataFrame([(*r, 0, 0) for r in ROWS], "doc_id long, text string, source string, failed int, good int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, labels).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in got} == by_hand(ROWS, LABELS)
    assert len(got) == 4 * 120 * 5


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_orders_through_each_state():
    reaching, leaving = filter_audit.path_counts(4)
    assert all(reaching[s] == factorial(s.bit_count()) and leaving[s] == factorial(4 - s.bit_count()) for s in range(16))
