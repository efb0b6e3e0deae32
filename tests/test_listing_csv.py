import csv
import io

import duckdb
from pyspark.sql import functions as F

from adoptly.sources import listing_csv
from adoptly.sources.tables import LISTING_COLUMNS, LISTING_SCHEMA

NUMBERS = {f.name: float if f.dataType.typeName() == "double" else int for f in LISTING_SCHEMA.fields if f.dataType.typeName() != "string"}
HEADER = [c for c in LISTING_COLUMNS if c != "split"]


def record(pet, age="3", description="text", **other):
    values = {c: "1" for c in NUMBERS} | {"PetID": pet, "Name": "Rex", "RescuerID": "r", "Description": description, "Age": age} | other
    return [values[c] for c in HEADER]


def body(records, header=HEADER, end="\n"):
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows([header, *([dict(zip(HEADER, r))[c] for c in header] if len(r) == len(HEADER) else r for r in records)])
    return out.getvalue()


def load(spark, tmp_path, files):
    df = spark.createDataFrame(files, listing_csv.CSV_FILE_SCHEMA)
    return {r.PetID: r for r in listing_csv.load_listing_csv(df, str(tmp_path)).collect()}


def test_quotes_line_breaks_and_reordered_headers(spark, tmp_path):
    text = ' He said "sit",\r\nthen\n\n left, '
    turned = HEADER[::-1]
    got = load(spark, tmp_path, [(1, "train", "train-1.csv", "﻿" + body([record("00012", description=text), record("a", Fee="2.5", Name="")], end="\r\n")),
                                 (2, "test", "test-2.csv", body([record("b", description=text)], [c for c in turned if c != "AdoptionSpeed"]))])
    assert got["00012"].Description == got["b"].Description == text
    assert (got["a"].Fee, got["a"].Name, got["a"].split, got["a"].AdoptionSpeed) == (2.5, None, "train", 1)
    assert (got["b"].split, got["b"].AdoptionSpeed) == ("test", None)


def test_last_good_record_of_the_newest_file_counts(spark, tmp_path):
    old = (1, "train", "train-1.csv", body([record("a", "1"), record("b", "1"), record("a", "2")]))
    new = (7, "train", "train-7.csv", body([record("b", "5"), record("b", "6"), record("b", "young"), record("a")[:-2], record("c", "99999999999")]))
    got = load(spark, tmp_path, [new, old, new])
    assert {k: r.Age for k, r in got.items()} == {"a": 2, "b": 6}
    bad = spark.read.parquet(f"{tmp_path}/bad_records").orderBy("record").collect()
    assert [(r.file_name, r.record, r.reason) for r in bad] == [("train-7.csv", 3, "number"), ("train-7.csv", 4, "fields"), ("train-7.csv", 5, "number")]
    assert spark.read.parquet(f"{tmp_path}/listings").count() == 2


def test_delivery_folder_and_table_form_give_the_same(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "train-3.csv").write_bytes(body([record("é1", description="a\r\nb")], end="\r\n").encode())
    (tmp_path / "in" / "notes.txt").write_text("x")
    got = [tuple(r) for r in listing_csv.delivered_files(spark, str(tmp_path / "in")).collect()]
    assert got == [(3, "train", "train-3.csv", body([record("é1", description="a\r\nb")], end="\r\n"))]


def test_stored_deliveries_match_a_plain_reading(spark, sf001):
    files = duckdb.connect().execute(f"SELECT DISTINCT * FROM '{sf001}/listing_csv_files.parquet' ORDER BY delivery_id").fetchall()
    want = {}
    for _, split, _, text in files:
        header, *records = csv.reader(io.StringIO(text, newline=""))
        for fields in records:
            row = dict(zip(header, fields)) | {"split": split}
            try:
                assert len(fields) == len(header)
                want[row["PetID"]] = tuple(NUMBERS.get(c, str)(row[c]) if row.get(c) else None for c in LISTING_COLUMNS)
            except (AssertionError, ValueError):
                pass
    got = listing_csv.load_listing_csv_job(spark, sf001)
    assert got.schema.simpleString() == LISTING_SCHEMA.simpleString()
    assert {r.PetID: tuple(r) for r in got.collect()} == want
    assert got.agg(F.count("*")).first()[0] == len(want)
