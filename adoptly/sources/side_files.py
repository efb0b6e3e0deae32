"""Side files of a listing: sentiment JSON, image-annotation JSON and photos.

Files arrive as rows of (split, file_name, body). Names carry the listing id
and, for per-image files, a 1-based index. Bodies are parsed with
``try_parse_json`` and cast to a declared schema, so an invalid body yields a
null document instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Only the fields the features read.
SENTIMENT_DOC_SCHEMA = T.StructType([
    T.StructField("documentSentiment", T.StructType([
        T.StructField("score", T.DoubleType()),
        T.StructField("magnitude", T.DoubleType()),
    ])),
    T.StructField("sentences", T.ArrayType(T.StructType([
        T.StructField("sentiment", T.StructType([
            T.StructField("score", T.DoubleType()),
            T.StructField("magnitude", T.DoubleType()),
        ])),
    ]))),
])

ANNOTATION_DOC_SCHEMA = T.StructType([
    T.StructField("labelAnnotations", T.ArrayType(T.StructType([
        T.StructField("score", T.DoubleType()),
    ]))),
    T.StructField("imagePropertiesAnnotation", T.StructType([
        T.StructField("dominantColors", T.StructType([
            T.StructField("colors", T.ArrayType(T.StructType([
                T.StructField("color", T.StructType([
                    T.StructField("red", T.DoubleType()),
                    T.StructField("green", T.DoubleType()),
                    T.StructField("blue", T.DoubleType()),
                ])),
                T.StructField("pixelFraction", T.DoubleType()),
            ]))),
        ])),
    ])),
    T.StructField("cropHintsAnnotation", T.StructType([
        T.StructField("cropHints", T.ArrayType(T.StructType([
            T.StructField("confidence", T.DoubleType()),
        ]))),
    ])),
])

# File-name patterns: '{PetID}.json' and '{PetID}-{n}.json' / '{PetID}-{n}.jpg';
# the greedy id group makes the split fall on the last hyphen.
ENTITY_NAME = r"^(.+)\.json$"
INDEXED_JSON_NAME = r"^(.+)-([0-9]+)\.json$"
INDEXED_PHOTO_NAME = r"^(.+)-([0-9]+)\.jpg$"


def entity_name(file_name: Column | None = None) -> tuple[Column, Column]:
    """(PetID, name_ok) of a '{PetID}.json' file."""
    file_name = F.col("file_name") if file_name is None else file_name
    ok = file_name.rlike(ENTITY_NAME)
    pet = F.when(ok, F.regexp_extract(file_name, ENTITY_NAME, 1))
    return pet, ok


def indexed_name(pattern: str, file_name: Column | None = None) -> tuple[Column, Column, Column]:
    """(PetID, idx, name_ok) of a '{PetID}-{n}.ext' file; n must be a positive integer."""
    file_name = F.col("file_name") if file_name is None else file_name
    matched = file_name.rlike(pattern)
    idx = F.regexp_extract(file_name, pattern, 2).try_cast("int")
    ok = matched & idx.isNotNull() & (idx > 0)
    pet = F.when(ok, F.regexp_extract(file_name, pattern, 1))
    return pet, F.when(ok, idx), ok


def with_entity_name(files: DataFrame) -> DataFrame:
    pet, ok = entity_name()
    return files.withColumn("PetID", pet).withColumn("name_ok", ok)


def with_indexed_name(files: DataFrame, pattern: str) -> DataFrame:
    pet, idx, ok = indexed_name(pattern)
    return files.withColumn("PetID", pet).withColumn("idx", idx).withColumn("name_ok", ok)


def parse_document(body: Column, schema: T.StructType) -> Column:
    """The body cast to ``schema``; null unless the body is a valid JSON object.

    Missing fields become null and unknown fields are ignored, so a valid
    object always yields a (possibly empty) struct.
    """
    return F.try_variant_get(F.try_parse_json(body), "$", schema.simpleString())


def is_json_object(body: Column) -> Column:
    """True when ``body`` parses as JSON and its top level is an object."""
    return F.try_variant_get(F.try_parse_json(body), "$", "struct<>").isNotNull()
