"""Categorical encoders: one-hot with a named dropped level, multi-hot over
several columns, and discovery of the codes in use.

Wide encoders emit one projected column per value, so the whole encoding is
a single fused ``select``. Long forms explode a small literal array per row
instead of joining the listings to a vocabulary table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptly.presets import COLOR_COLS, ONE_HOT_DOMAINS, ONE_HOT_DROPPED
from adoptly.session import BROADCAST_ROW_LIMIT, bounded_broadcast
from adoptly.sources import tables


def one_hot_columns(domains: dict[str, list[int]], dropped: dict[str, int]) -> list[Column]:
    """``{col}_{v}`` as 1.0/0.0 for every domain value but the dropped one.

    Null and out-of-domain codes give all zeros, like the dropped level.
    """
    out = []
    for col, values in domains.items():
        for v in values:
            if v == dropped.get(col):
                continue
            out.append(F.when(F.col(col) == v, 1.0).otherwise(0.0).alias(f"{col}_{v}"))
    return out


def one_hot(df: DataFrame, domains: dict[str, list[int]], dropped: dict[str, int]) -> DataFrame:
    return df.select("*", *one_hot_columns(domains, dropped))


def one_hot_long(df: DataFrame, domains: dict[str, list[int]], dropped: dict[str, int],
                 id_col: str = "PetID") -> DataFrame:
    """(id, column_name, indicator): the indicator a row sets per coded column, or null."""
    indicators = []
    for col, values in domains.items():
        kept = [v for v in values if v != dropped.get(col)]
        ind = F.when(F.col(col).isin(kept), F.concat(F.lit(f"{col}_"), F.col(col).cast("string")))
        indicators.append(ind.alias(col))
    wide = df.select(id_col, *indicators)
    return wide.unpivot([id_col], list(domains), "column_name", "indicator")


def codes_array(cols: Iterable[str]) -> Column:
    """The non-null codes of several columns as one array."""
    return F.array_compact(F.array(*[F.col(c) for c in cols]))


def multi_hot_columns(cols: list[str], prefix: str, values: Iterable[int]) -> list[Column]:
    """``{prefix}_{v}`` is 1.0 if any of ``cols`` equals v; repeats do not add."""
    arr = codes_array(cols)
    return [F.array_contains(arr, F.lit(int(v))).cast("double").alias(f"{prefix}_{v}")
            for v in sorted(values) if v != 0]


def multi_hot_long(df: DataFrame, cols: list[str], values: Iterable[int], value_name: str,
                   id_col: str = "PetID") -> DataFrame:
    """(id, value, present) for every vocabulary value: a literal explode, no join."""
    vocab = F.array(*[F.lit(int(v)) for v in sorted(values)])
    return (df.select(id_col, codes_array(cols).alias("_codes"), F.explode(vocab).alias(value_name))
            .select(id_col, value_name,
                    F.array_contains("_codes", F.col(value_name)).cast("double").alias("present")))


def named_codes(df: DataFrame, cols: list[str], vocabulary: DataFrame, vocab_col: str,
                id_col: str = "PetID") -> DataFrame:
    """(id, code) for each distinct vocabulary code a row names in ``cols``.

    The vocabulary is a dictionary; it is semi-joined after a size check.
    """
    codes = df.select(id_col, F.explode(F.array_distinct(codes_array(cols))).alias(vocab_col))
    vocab = bounded_broadcast(vocabulary.select(vocab_col).distinct())
    return codes.join(vocab, on=vocab_col, how="left_semi").select(id_col, vocab_col)


def discover_codes(df: DataFrame, groups: dict[str, list[str]], skip_zero: bool = True,
                   id_col: str = "PetID") -> DataFrame:
    """(code_group, code, listings): distinct non-null codes per column group.

    ``listings`` counts distinct rows using the code; ``df`` has one row per id.
    """
    parts = []
    for name, cols in groups.items():
        codes = df.select(F.lit(name).alias("code_group"),
                          F.explode(F.array_distinct(codes_array(cols))).alias("code"))
        parts.append(codes)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if skip_zero:
        out = out.where(F.col("code") != 0)
    return out.groupBy("code_group", "code").agg(F.count(F.lit(1)).alias("listings"))


def dictionary_ids(df: DataFrame, id_col: str, limit: int = BROADCAST_ROW_LIMIT) -> list[int]:
    """Ids of a dictionary table, sorted; refuses tables beyond ``limit`` rows."""
    rows = df.select(id_col).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"dictionary {id_col} has more than {limit} ids")
    return sorted(int(r[0]) for r in rows if r[0] is not None)


def flag_vector(df: DataFrame, cols: list[str], vocabulary: list[int], out: str = "flags") -> DataFrame:
    """A sparse 0/1 vector over ``vocabulary`` (in the given order) of the codes in ``cols``."""
    tokens = F.transform(F.array_distinct(codes_array(cols)), lambda x: x.cast("string"))
    model = CountVectorizerModel.from_vocabulary(
        [str(v) for v in vocabulary], inputCol="_tokens", outputCol=out, binary=True)
    return model.transform(df.withColumn("_tokens", tokens)).drop("_tokens")


def one_hot_codes_job(spark, data_dir: str) -> DataFrame:
    """Long one-hot encoding of the eight coded listing columns."""
    listings = tables.distinct_listings(spark, data_dir)
    return one_hot_long(listings, ONE_HOT_DOMAINS, ONE_HOT_DROPPED)


def color_multi_hot_job(spark, data_dir: str) -> DataFrame:
    """Per listing and dictionary colour: whether any colour column names it."""
    listings = tables.distinct_listings(spark, data_dir)
    colors = dictionary_ids(tables.read_table(spark, data_dir, "color_labels"), "ColorID")
    return multi_hot_long(listings, COLOR_COLS, colors, "ColorID").select(
        "PetID", F.col("ColorID").cast("int"), "present")


def breed_multi_hot(listings: DataFrame, breeds: DataFrame, segment: int | None) -> DataFrame:
    """(PetID, BreedID) for each vocabulary breed a listing names.

    The vocabulary is the breeds of ``segment`` (1 dogs, 2 cats) or all of
    them; listings are filtered to the segment when one is given.
    """
    if segment is not None:
        listings = listings.where(F.col("Type") == segment)
        breeds = breeds.where(F.col("Type") == segment)
    return named_codes(listings, ["Breed1", "Breed2"], breeds, "BreedID")


def breed_multi_hot_job(spark, data_dir: str, segment: int | None = None) -> DataFrame:
    """Breeds named by each distinct training listing, over the whole breed vocabulary."""
    listings = tables.train_listings(spark, data_dir)
    breeds = tables.read_table(spark, data_dir, "breed_labels")
    return breed_multi_hot(listings, breeds, segment)


def discover_codes_job(spark, data_dir: str) -> DataFrame:
    """Distinct non-zero colour and breed codes in use, with listing counts."""
    listings = tables.distinct_listings(spark, data_dir)
    return discover_codes(listings, {"color": COLOR_COLS, "breed": ["Breed1", "Breed2"]}).select(
        "code_group", F.col("code").cast("int"), "listings")


# Encoders in DuckDB SQL over the raw tables, for comparison in tests.
ONE_HOT_CODES_SQL = """
WITH l AS (SELECT DISTINCT * FROM listings),
u AS (SELECT PetID, column_name, v FROM (UNPIVOT (SELECT PetID, Type, Gender, Vaccinated, Dewormed, Sterilized,
        Health, MaturitySize, FurLength FROM l)
      ON Type, Gender, Vaccinated, Dewormed, Sterilized, Health, MaturitySize, FurLength
      INTO NAME column_name VALUE v))
SELECT l.PetID, c.column_name,
  CASE WHEN (c.column_name = 'Type' AND l.Type = 1)
         OR (c.column_name IN ('Gender', 'Vaccinated', 'Dewormed', 'Sterilized') AND u.v IN (1, 2))
         OR (c.column_name = 'Health' AND u.v IN (0, 2, 3))
         OR (c.column_name = 'MaturitySize' AND u.v IN (0, 1, 2, 3))
         OR (c.column_name = 'FurLength' AND u.v IN (0, 1, 2))
       THEN c.column_name || '_' || CAST(u.v AS VARCHAR) END AS indicator
FROM l CROSS JOIN (SELECT unnest(['Type', 'Gender', 'Vaccinated', 'Dewormed', 'Sterilized', 'Health',
                                  'MaturitySize', 'FurLength']) AS column_name) c
LEFT JOIN u ON u.PetID = l.PetID AND u.column_name = c.column_name
"""

COLOR_MULTI_HOT_SQL = """
WITH l AS (SELECT DISTINCT PetID, Color1, Color2, Color3 FROM listings)
SELECT l.PetID, c.ColorID,
  CASE WHEN c.ColorID IN (l.Color1, l.Color2, l.Color3) THEN 1.0 ELSE 0.0 END AS present
FROM l CROSS JOIN color_labels c
"""

BREED_MULTI_HOT_SQL = """
WITH l AS (SELECT DISTINCT PetID, Breed1, Breed2 FROM listings WHERE split = 'train')
SELECT DISTINCT l.PetID, b.BreedID FROM l JOIN breed_labels b ON b.BreedID = l.Breed1 OR b.BreedID = l.Breed2
"""

DISCOVER_CODES_SQL = """
WITH l AS (SELECT DISTINCT * FROM listings),
u AS (SELECT DISTINCT 'color' AS code_group, PetID, v AS code FROM
        (SELECT PetID, unnest([Color1, Color2, Color3]) AS v FROM l)
      UNION ALL
      SELECT DISTINCT 'breed', PetID, v FROM (SELECT PetID, unnest([Breed1, Breed2]) AS v FROM l))
SELECT code_group, CAST(code AS INTEGER) AS code, CAST(count(*) AS BIGINT) AS listings
FROM u WHERE code IS NOT NULL AND code <> 0 GROUP BY code_group, code
"""
