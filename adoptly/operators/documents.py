"""Per-listing features from the text-analysis and image-annotation documents.

Sentiment: one document per listing, reduced with array expressions and no
shuffle. Annotations: one document per image; each image is reduced to a few
partial sums, then pooled per listing with one grouped aggregate. Missing
documents give zeros, never nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptly.operators.attachments import contiguous_prefix
from adoptly.operators.side_file_checks import set_aside
from adoptly.presets import ANNOTATION_COLS, SENTIMENT_COLS
from adoptly.sources import side_files as sf
from adoptly.sources import tables


def _zero(c):
    return F.coalesce(c, F.lit(0.0)).cast("double")


def sentiment_documents(files: DataFrame) -> DataFrame:
    """(split, PetID, doc) for each distinct sentiment file; doc null when invalid."""
    files = sf.with_entity_name(tables.distinct_files(files)).where("name_ok")
    return files.select("split", "PetID", sf.parse_document(F.col("body"), sf.SENTIMENT_DOC_SCHEMA).alias("doc"))


def sentiment_row_features(docs: DataFrame) -> DataFrame:
    """Five sentiment features per valid document, computed inside the row."""
    sentences = F.coalesce(F.col("doc.sentences"), F.array())
    scored = F.filter(sentences, lambda s: s["sentiment"].isNotNull())
    n_scored = F.size(scored)

    def mean_of(field):
        total = F.aggregate(scored, F.lit(0.0), lambda acc, s: acc + F.coalesce(s["sentiment"][field], F.lit(0.0)))
        return F.when(n_scored > 0, total / n_scored).otherwise(F.lit(0.0))

    return docs.where(F.col("doc").isNotNull()).select(
        "split", "PetID",
        _zero(F.col("doc.documentSentiment.score")).alias("sentiment_score"),
        _zero(F.col("doc.documentSentiment.magnitude")).alias("sentiment_magnitude"),
        mean_of("score").alias("avg_sentence_score"),
        mean_of("magnitude").alias("avg_sentence_magnitude"),
        F.size(sentences).cast("double").alias("num_sentences"),
    )


def annotation_documents(files: DataFrame) -> DataFrame:
    """(split, PetID, idx, doc) of usable annotation files.

    The gap rule looks at names only; invalid bodies are dropped after it.
    """
    files = sf.with_indexed_name(tables.distinct_files(files), sf.INDEXED_JSON_NAME).where("name_ok")
    kept = contiguous_prefix(files.select("split", "PetID", "idx", "body"), ["split", "PetID"])
    docs = kept.select("split", "PetID", "idx",
                       sf.parse_document(F.col("body"), sf.ANNOTATION_DOC_SCHEMA).alias("doc"))
    return docs.where(F.col("doc").isNotNull())


def image_sum_columns(doc: str = "doc") -> dict:
    """Per-image partial sums of an annotation document column, by name."""
    labels = F.filter(F.coalesce(F.col(f"{doc}.labelAnnotations"), F.array()), lambda x: x["score"].isNotNull())
    colors = F.col(f"{doc}.imagePropertiesAnnotation.dominantColors.colors")
    hints = F.col(f"{doc}.cropHintsAnnotation.cropHints")
    has_color = F.coalesce(F.size(colors) > 0, F.lit(False))
    has_hint = F.coalesce(F.size(hints) > 0, F.lit(False))
    first = F.get(colors, 0)
    return {
        "n_labels": F.size(labels),
        "sum_labels": F.aggregate(labels, F.lit(0.0), lambda acc, x: acc + x["score"]),
        "max_label": F.array_max(F.transform(labels, lambda x: x["score"])),
        "has_color": has_color,
        "red": F.when(has_color, F.coalesce(first["color"]["red"], F.lit(0.0))),
        "green": F.when(has_color, F.coalesce(first["color"]["green"], F.lit(0.0))),
        "blue": F.when(has_color, F.coalesce(first["color"]["blue"], F.lit(0.0))),
        "frac": F.when(has_color, F.coalesce(first["pixelFraction"], F.lit(0.0))),
        "crop": F.when(has_hint, F.coalesce(F.get(hints, 0)["confidence"], F.lit(0.0))),
    }


def annotation_image_sums(docs: DataFrame) -> DataFrame:
    """Per image: label-score count, sum and max, first colour and first crop hint."""
    return docs.select("split", "PetID", *[c.alias(name) for name, c in image_sum_columns().items()])


def pool_annotations(images: DataFrame) -> DataFrame:
    """Pool image sums per listing: label scores over all images, colours and crops per image."""
    n = F.sum("n_labels")
    return images.groupBy("split", "PetID").agg(
        _zero(F.max("max_label")).alias("meta_top_label_score"),
        _zero(F.try_divide(F.sum("sum_labels"), n)).alias("meta_mean_label_score"),
        _zero(n).alias("meta_num_labels"),
        _zero(F.avg("red")).alias("meta_dom_color_R"),
        _zero(F.avg("green")).alias("meta_dom_color_G"),
        _zero(F.avg("blue")).alias("meta_dom_color_B"),
        _zero(F.avg("frac")).alias("meta_dom_color_frac"),
        _zero(F.avg("crop")).alias("meta_crop_confidence"),
    )


def attach_features(listings: DataFrame, block: DataFrame, cols: list[str],
                    keys: tuple[str, ...] = ("split", "PetID")) -> DataFrame:
    """Left-join a feature block on ``keys``; an absent block row gives zeros."""
    joined = listings.join(block, on=list(keys), how="left")
    return joined.select(*[c for c in listings.columns],
                         *[_zero(F.col(c)).alias(c) for c in cols])


def sentiment_features(listings: DataFrame, sentiment_files: DataFrame) -> DataFrame:
    feats = sentiment_row_features(sentiment_documents(sentiment_files))
    return attach_features(listings, feats, SENTIMENT_COLS)


def annotation_features(listings: DataFrame, metadata_files: DataFrame) -> DataFrame:
    pooled = pool_annotations(annotation_image_sums(annotation_documents(metadata_files)))
    return attach_features(listings, pooled, ANNOTATION_COLS)


def sentiment_features_job(spark, data_dir: str) -> DataFrame:
    """Five sentiment features per distinct listing, zero without a usable file. Unusable files are set aside."""
    set_aside(spark, data_dir, "sentiment")
    listings = tables.distinct_listings(spark, data_dir).select("split", "PetID")
    files = tables.read_table(spark, data_dir, "sentiment_files")
    return sentiment_features(listings, files).select("PetID", *SENTIMENT_COLS)


def annotation_features_job(spark, data_dir: str) -> DataFrame:
    """Eight pooled annotation features per distinct listing, zero without files. Unusable files are set aside."""
    set_aside(spark, data_dir, "metadata")
    listings = tables.distinct_listings(spark, data_dir).select("split", "PetID")
    files = tables.read_table(spark, data_dir, "metadata_files")
    return annotation_features(listings, files).select("PetID", *ANNOTATION_COLS)


def annotation_images_job(spark, data_dir: str) -> DataFrame:
    """Annotation files a listing may use: indexes 1, 2, ... up to the first gap."""
    files = tables.read_table(spark, data_dir, "metadata_files").select("split", "file_name")
    files = sf.with_indexed_name(files.distinct(), sf.INDEXED_JSON_NAME).where("name_ok")
    keys = files.select("split", "PetID", "idx").distinct()
    return contiguous_prefix(keys, ["split", "PetID"]).select("split", "PetID", F.col("idx").cast("int"))


# Sentiment features in DuckDB SQL over the raw tables, for comparison in tests.
SENTIMENT_FEATURES_SQL = r"""
WITH l AS (SELECT DISTINCT split, PetID FROM listings),
f AS (SELECT DISTINCT split, file_name, body FROM sentiment_files
      WHERE regexp_full_match(file_name, '^(.+)\.json$')),
d AS (SELECT split, regexp_extract(file_name, '^(.+)\.json$', 1) AS PetID, body FROM f
      WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
s AS (SELECT split, PetID,
        coalesce(CAST(json_extract(body, '$.documentSentiment.score') AS DOUBLE), 0) AS sentiment_score,
        coalesce(CAST(json_extract(body, '$.documentSentiment.magnitude') AS DOUBLE), 0) AS sentiment_magnitude,
        coalesce(json_array_length(json_extract(body, '$.sentences')), 0) AS num_sentences,
        list_filter(coalesce(CAST(json_extract(body, '$.sentences') AS JSON[]), []),
                    lambda x: json_type(json_extract(x, '$.sentiment')) = 'OBJECT') AS scored
      FROM d)
SELECT l.PetID,
  coalesce(s.sentiment_score, 0) AS sentiment_score,
  coalesce(s.sentiment_magnitude, 0) AS sentiment_magnitude,
  coalesce(list_avg(list_transform(s.scored, lambda x: coalesce(CAST(json_extract(x, '$.sentiment.score') AS DOUBLE), 0))), 0) AS avg_sentence_score,
  coalesce(list_avg(list_transform(s.scored, lambda x: coalesce(CAST(json_extract(x, '$.sentiment.magnitude') AS DOUBLE), 0))), 0) AS avg_sentence_magnitude,
  CAST(coalesce(s.num_sentences, 0) AS DOUBLE) AS num_sentences
FROM l LEFT JOIN s USING (split, PetID)
"""

# Usable annotation files: indexes 1..n with no gap, by name only.
ANNOTATION_IMAGES_SQL = r"""
WITH n AS (SELECT DISTINCT split, regexp_extract(file_name, '^(.+)-([0-9]+)\.json$', 1) AS PetID,
             TRY_CAST(regexp_extract(file_name, '^(.+)-([0-9]+)\.json$', 2) AS INTEGER) AS idx
           FROM metadata_files WHERE regexp_full_match(file_name, '^(.+)-([0-9]+)\.json$')),
r AS (SELECT *, row_number() OVER (PARTITION BY split, PetID ORDER BY idx) AS rn FROM n WHERE idx >= 1)
SELECT split, PetID, idx FROM r WHERE idx = rn
"""

# Pooled annotation features in DuckDB SQL.
ANNOTATION_FEATURES_SQL = r"""
WITH l AS (SELECT DISTINCT split, PetID FROM listings),
f AS (SELECT DISTINCT split, file_name, body FROM metadata_files
      WHERE regexp_full_match(file_name, '^(.+)-([0-9]+)\.json$')),
n AS (SELECT split, regexp_extract(file_name, '^(.+)-([0-9]+)\.json$', 1) AS PetID,
             TRY_CAST(regexp_extract(file_name, '^(.+)-([0-9]+)\.json$', 2) AS INTEGER) AS idx, body FROM f),
r AS (SELECT split, PetID, idx, row_number() OVER (PARTITION BY split, PetID ORDER BY idx) AS rn
      FROM (SELECT DISTINCT split, PetID, idx FROM n WHERE idx >= 1)),
docs AS (SELECT n.split, n.PetID, n.body FROM n JOIN r USING (split, PetID, idx)
         WHERE r.idx = r.rn AND json_valid(n.body) AND json_type(n.body) = 'OBJECT'),
img AS (SELECT split, PetID,
   list_filter(list_transform(coalesce(CAST(json_extract(body, '$.labelAnnotations') AS JSON[]), []),
               lambda x: CAST(json_extract(x, '$.score') AS DOUBLE)), lambda x: x IS NOT NULL) AS scores,
   coalesce(json_array_length(json_extract(body, '$.imagePropertiesAnnotation.dominantColors.colors')), 0) > 0 AS has_color,
   coalesce(CAST(json_extract(body, '$.imagePropertiesAnnotation.dominantColors.colors[0].color.red') AS DOUBLE), 0) AS red,
   coalesce(CAST(json_extract(body, '$.imagePropertiesAnnotation.dominantColors.colors[0].color.green') AS DOUBLE), 0) AS green,
   coalesce(CAST(json_extract(body, '$.imagePropertiesAnnotation.dominantColors.colors[0].color.blue') AS DOUBLE), 0) AS blue,
   coalesce(CAST(json_extract(body, '$.imagePropertiesAnnotation.dominantColors.colors[0].pixelFraction') AS DOUBLE), 0) AS frac,
   coalesce(json_array_length(json_extract(body, '$.cropHintsAnnotation.cropHints')), 0) > 0 AS has_hint,
   coalesce(CAST(json_extract(body, '$.cropHintsAnnotation.cropHints[0].confidence') AS DOUBLE), 0) AS crop
 FROM docs),
p AS (SELECT split, PetID,
   max(list_max(scores)) AS top, sum(list_sum(scores)) AS total, sum(len(scores)) AS cnt,
   avg(red) FILTER (WHERE has_color) AS r, avg(green) FILTER (WHERE has_color) AS g,
   avg(blue) FILTER (WHERE has_color) AS b, avg(frac) FILTER (WHERE has_color) AS fr,
   avg(crop) FILTER (WHERE has_hint) AS cc
 FROM img GROUP BY split, PetID)
SELECT l.PetID,
  coalesce(p.top, 0) AS meta_top_label_score,
  coalesce(CASE WHEN p.cnt > 0 THEN p.total / p.cnt END, 0) AS meta_mean_label_score,
  CAST(coalesce(p.cnt, 0) AS DOUBLE) AS meta_num_labels,
  coalesce(p.r, 0) AS meta_dom_color_R, coalesce(p.g, 0) AS meta_dom_color_G,
  coalesce(p.b, 0) AS meta_dom_color_B, coalesce(p.fr, 0) AS meta_dom_color_frac,
  coalesce(p.cc, 0) AS meta_crop_confidence
FROM l LEFT JOIN p USING (split, PetID)
"""
