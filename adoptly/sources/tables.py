"""Declared schemas and readers for the listing table, side files and dictionaries.

Every read states its schema; nothing is inferred. Tables live in one folder
as ``{name}.parquet``; ``listing_csv`` reads listings delivered as CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptly.session import input_path, stored_once

LISTING_SCHEMA = T.StructType([
    T.StructField("PetID", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("Type", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("Breed1", T.IntegerType()),
    T.StructField("Breed2", T.IntegerType()),
    T.StructField("Gender", T.IntegerType()),
    T.StructField("Color1", T.IntegerType()),
    T.StructField("Color2", T.IntegerType()),
    T.StructField("Color3", T.IntegerType()),
    T.StructField("MaturitySize", T.IntegerType()),
    T.StructField("FurLength", T.IntegerType()),
    T.StructField("Vaccinated", T.IntegerType()),
    T.StructField("Dewormed", T.IntegerType()),
    T.StructField("Sterilized", T.IntegerType()),
    T.StructField("Health", T.IntegerType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("Fee", T.DoubleType()),
    T.StructField("State", T.IntegerType()),
    T.StructField("RescuerID", T.StringType()),
    T.StructField("VideoAmt", T.IntegerType()),
    T.StructField("Description", T.StringType()),
    T.StructField("PhotoAmt", T.DoubleType()),
    T.StructField("AdoptionSpeed", T.IntegerType()),
])
LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]

TEXT_FILE_SCHEMA = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.BinaryType()),
])
EMBEDDING_SCHEMA = T.StructType([
    T.StructField("PetID", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("backbone", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])
BREED_SCHEMA = T.StructType([
    T.StructField("BreedID", T.IntegerType()),
    T.StructField("Type", T.IntegerType()),
    T.StructField("BreedName", T.StringType()),
])
COLOR_SCHEMA = T.StructType([
    T.StructField("ColorID", T.IntegerType()),
    T.StructField("ColorName", T.StringType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("StateID", T.IntegerType()),
    T.StructField("StateName", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTING_SCHEMA,
    "sentiment_files": TEXT_FILE_SCHEMA,
    "metadata_files": TEXT_FILE_SCHEMA,
    "photo_files": BINARY_FILE_SCHEMA,
    "listing_embeddings": EMBEDDING_SCHEMA,
    "breed_labels": BREED_SCHEMA,
    "color_labels": COLOR_SCHEMA,
    "state_labels": STATE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_dictionary_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the breed, colour or state dictionary from a headered CSV."""
    return spark.read.option("header", True).schema(SCHEMAS[name]).csv(path)


def dedupe_listings(listings: DataFrame) -> DataFrame:
    """One row per PetID. Rows sharing a PetID are exact copies, so any one stands.

    The split is part of the key (copies share it), so a later filter on the
    split is pushed below the de-duplicating shuffle and into the scan.
    """
    return listings.dropDuplicates(["split", "PetID"])


def distinct_listings(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "listings")
    if split is not None:
        df = df.where(F.col("split") == split)
    return dedupe_listings(df)


def train_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training listings."""
    return distinct_listings(spark, data_dir, "train")


def labelled_train_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_listings(spark, data_dir).where(F.col("AdoptionSpeed").isNotNull())


def distinct_files(files: DataFrame) -> DataFrame:
    """Side-file rows that share split and name are copies; keep one."""
    return files.dropDuplicates(["split", "file_name"])


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per profile under the declared schema, published as a table partitioned by split."""
    return stored_once(distinct_listings(spark, data_dir).select(*LISTING_COLUMNS),
                       input_path(spark, data_dir, "clean_listings"), ("split",))


# The clean listing table in DuckDB SQL, for comparison in tests.
LOAD_LISTINGS_SQL = "SELECT DISTINCT " + ", ".join(LISTING_COLUMNS) + " FROM listings"
