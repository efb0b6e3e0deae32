"""Listing CSV deliveries: free text over several lines, columns by header name, bad records set aside.

A delivery is one row with its file's whole body. Files are split into records
in the tasks that hold them, a bounded number of records at a time; names,
types and the choice of each profile's current record are Spark expressions
over those records. Nothing is inferred: a record whose numbers do not fit the
declared listing schema is bad, however many others fit.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptly.session import finished, input_path
from adoptly.sources.tables import LISTING_COLUMNS, LISTING_SCHEMA, table_path

CSV_FILE_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])
RECORD_SCHEMA = "delivery_id long, split string, file_name string, record long, header array<string>, fields array<string>"
DELIVERED_NAME = r"^(train|test)-([0-9]+)\.csv$"
_BATCH_RECORDS = 5_000
_NUMBER = {T.IntegerType: r"^\s*[+-]?[0-9]+\s*$", T.DoubleType: r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"}


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files named ``{split}-{delivery_id}.csv`` below ``folder``, as rows of ``CSV_FILE_SCHEMA``."""
    files = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    name = F.col("_metadata.file_name")
    return files.where(name.rlike(DELIVERED_NAME)).select(
        F.regexp_extract(name, DELIVERED_NAME, 2).cast("long").alias("delivery_id"),
        F.regexp_extract(name, DELIVERED_NAME, 1).alias("split"), name.alias("file_name"), F.col("value").alias("body"))


def split_records(body: str) -> Iterator[list[str]]:
    """Fields of each record. Quoted fields may hold commas, doubled quotes and line breaks, which stay as they are."""
    csv.field_size_limit(max(len(body) + 1, csv.field_size_limit()))
    return csv.reader(io.StringIO(body.removeprefix("﻿"), newline=""))


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for file in batch.itertuples(index=False):
            found: list[tuple] = []
            header: list[str] | None = None
            for place, fields in enumerate(split_records(file.body or "")):
                if header is None:
                    header = fields
                elif fields:
                    found.append((file.delivery_id, file.split, file.file_name, place, header, fields))
                if len(found) == _BATCH_RECORDS:
                    yield pd.DataFrame(found, columns=["delivery_id", "split", "file_name", "record", "header", "fields"])
                    found = []
            if found:
                yield pd.DataFrame(found, columns=["delivery_id", "split", "file_name", "record", "header", "fields"])


def _value(name: str) -> Column:
    """The field under the header ``name``; null if the file has no such column or the field is empty."""
    place = F.array_position("header", name).cast("int")
    return F.nullif(F.when(place > 0, F.get("fields", place - 1)), F.lit(""))


def parse_records(files: DataFrame) -> DataFrame:
    """Every record of ``files`` (delivery_id, split, file_name, body) with the listing columns and what is wrong with it.

    ``reason`` is null for a good record, else ``fields`` (their number is not
    the header's), ``id`` (no PetID) or ``number`` (a numeric column holds other
    text). ``fields`` keeps the record as it came. Blank lines are no records.
    """
    typed = [f for f in LISTING_SCHEMA.fields if f.name != "split"]
    numeric = [f for f in typed if type(f.dataType) in _NUMBER]
    raw = files.select("delivery_id", "split", "file_name", "body").mapInPandas(_records, RECORD_SCHEMA)
    named = raw.select("*", *[_value(f.name).alias(f"_{f.name}") for f in typed])
    # A number beyond its column's range is other text as well.
    wrong = [F.col(f"_{f.name}").isNotNull() & (~F.col(f"_{f.name}").rlike(_NUMBER[type(f.dataType)])
                                                | F.col(f"_{f.name}").try_cast(f.dataType).isNull()) for f in numeric]
    reason = (F.when(F.size("fields") != F.size("header"), "fields").when(F.col("_PetID").isNull(), "id")
              .when(F.array_contains(F.array(*wrong), True), "number"))
    values = {f.name: F.col(f"_{f.name}").try_cast(f.dataType).alias(f.name) for f in typed}
    return named.select("delivery_id", "file_name", "record", "fields", reason.alias("reason"),
                        *[values.get(c, F.col(c)) for c in LISTING_COLUMNS])


def current_listings(records: DataFrame) -> DataFrame:
    """One row per PetID: its last good record in the newest delivery that has one. Repeated deliveries change nothing."""
    good = records.where("reason IS NULL")
    newest = F.max_by(F.struct(*LISTING_COLUMNS), F.struct("delivery_id", "record")).alias("listing")
    return good.groupBy(F.col("PetID").alias("_id")).agg(newest).select("listing.*")


def load_listing_csv(files: DataFrame, path: str) -> DataFrame:
    """Write ``{path}/listings`` (current profiles, by split) and ``{path}/bad_records``, and return the stored profiles."""
    spark = files.sparkSession
    records = parse_records(files)
    records.write.mode("overwrite").parquet(f"{path}/records")
    records = spark.read.parquet(f"{path}/records")
    (records.where("reason IS NOT NULL").select("file_name", "delivery_id", "record", "reason", "fields")
     .dropDuplicates(["delivery_id", "file_name", "record"]).write.mode("overwrite").parquet(f"{path}/bad_records"))
    current_listings(records).write.mode("overwrite").partitionBy("split").parquet(f"{path}/listings")
    return stored_listings(spark, path)


def stored_listings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LISTING_SCHEMA).parquet(f"{path}/listings").select(*LISTING_COLUMNS)


def load_listing_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current profile of every listing in the delivered CSV files."""
    files = spark.read.schema(CSV_FILE_SCHEMA).parquet(table_path(data_dir, "listing_csv_files"))
    path = input_path(spark, data_dir, "listing_csv")
    if finished(spark, f"{path}/listings"):
        return stored_listings(spark, path)
    return load_listing_csv(files, path)
