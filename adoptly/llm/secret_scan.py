"""Secrets in texts, told apart by how many owners hold them.

A scan finds assigned values, access keys and long hex strings. Whether a
value looks live is a question to the whole corpus: the same key in the
collections of many owners is an example that people copied, while one that a
single owner holds is probably theirs. If that owner keeps it in several
repositories, it is in use and has to be replaced in all of them. Only hashes of
values leave a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptly.session import checkpoint
from adoptly.sources.tables import table_path

# A value held by this many owners counts as a copied example.
COPIED_OWNERS = 3
MASK = "[secret]"

KINDS = ("assign", "access", "hex")
# What the corpus says of a value: in one repository, in several of the same few owners, or with many owners.
VERDICTS = ("live", "reused", "copied")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_NAMES = re.compile(r"passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32()),
                   ("value", pa.int64())])


def find_secrets(text: str) -> list[tuple[int, int, int, int]]:
    """Matches as (kind, start, end, start of the value), by start and kind; a match ends with its value."""
    found = []
    if _NAMES.search(text):
        # Values of any length consume their text; short ones are then no secrets.
        found += [(0, m.start(), m.end(), m.start(1)) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), m.start()) for m in _ACCESS.finditer(text)]
    found += [(2, m.start(), m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[1], f[0]))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            spans.append([{"kind": k, "start": s, "end": e, "value_start": v,
                           "value": xxhash.xxh64_intdigest(text[v:e]) - (1 << 63)} for k, s, e, v in find_secrets(text)])
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "text_key", "repository", "owner")),
                                          pa.array(spans, pa.list_(_SPAN))],
                                         names=["doc_id", "text_key", "repository", "owner", "found"])


def _joined(spans: str, kinds: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")


def scan_secrets(docs: DataFrame, repository: str = "repository", owner: str = "owner",
                 copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text and the columns that name its repository and owner).

    Returns doc_id, text_key (a hash of id and text), n_assign, n_access,
    n_hex, base (the matches as kind:start:end), spans (also ``live``, ``reused``
    or ``copied`` for the range of each value) and live (start, end of each
    value that is not copied). Offsets count code points, ends are exclusive. A null text is
    empty; a null owner counts as one owner; rows that repeat an id are
    scanned each; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("text_key"), "text",
                       F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                       F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"))
    found = checkpoint(rows.mapInArrow(
        _scan, "doc_id long, text_key long, repository string, owner string, "
               "found array<struct<kind:int,start:int,end:int,value_start:int,value:long>>"))
    held = (found.select("text_key", "repository", "owner", F.explode("found").alias("s"))
            .select("text_key", "repository", "owner", "s.value", "s.value_start", "s.end"))
    spread = (held.select("value", "repository", "owner").distinct().groupBy("value")
              .agg(F.count_distinct("owner").alias("owners"), F.count("*").alias("repositories")))
    judged = (held.select("text_key", "value", "value_start", "end").distinct().join(spread, "value")
              .groupBy("text_key").agg(F.collect_list(F.struct(
                  (len(KINDS) + F.when(F.col("owners") >= copied_owners, 2).when(F.col("repositories") > 1, 1).otherwise(0)).alias("kind"),
                  F.col("value_start").alias("start"), "end")).alias("judged")))
    base = F.transform("found", lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end")))
    added = F.transform(F.coalesce("judged", F.array().cast("array<struct<kind:int,start:int,end:int>>")),
                        lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end")))
    kinds = F.array(*[F.lit(k) for k in KINDS + VERDICTS])
    found_kinds = F.col("found.kind")
    counts = [F.size(F.array_remove(F.transform(found_kinds, lambda k: k == F.lit(n)), False)).cast("long").alias(f"n_{name}")
              for n, name in enumerate(KINDS)]
    return (found.join(judged, "text_key", "left")
            .withColumn("base", base).withColumn("all", F.array_sort(F.concat(base, added)))
            .select("doc_id", "text_key", *counts, _joined("base", kinds).alias("base"), _joined("all", kinds).alias("spans"),
                    F.transform(F.filter("all", lambda s: s.kind.isin(len(KINDS), len(KINDS) + 1)),
                                lambda s: F.struct(s.start.alias("start"), s.end.alias("end"))).alias("live")))


def mask_live_secrets(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """``docs`` with the value of every live secret replaced by ``MASK``; rows and columns stay."""
    live = (scan_secrets(docs, repository, owner).where(F.size("live") > 0)
            .select(F.col("text_key").alias("_text_key"), F.col("live").alias("_live")).dropDuplicates(["_text_key"]))
    rest = F.aggregate("_live", F.struct(F.lit("").alias("done"), F.lit(1).alias("at")), lambda a, s: F.struct(
        F.concat(a["done"], F.substring(F.col("text"), a["at"], F.greatest(s.start + 1 - a["at"], F.lit(0))),
                 F.when(s.start + 1 >= a["at"], F.lit(MASK)).otherwise("")).alias("done"),
        F.greatest(a["at"], s.end + 1).alias("at")),
        lambda a: F.concat(a["done"], F.substring(F.col("text"), a["at"], F.length("text"))))
    return (docs.withColumn("_text_key", F.xxhash64("doc_id", "text")).join(live, "_text_key", "left")
            .withColumn("text", F.when(F.col("_live").isNull(), F.col("text")).otherwise(rest)).select(*docs.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document; a source is an owner and its texts in one language are a repository."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    docs = docs.select("doc_id", "text", F.concat_ws("/", "source", "lang").alias("repository"), F.col("source").alias("owner"))
    return scan_secrets(docs).select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"),
                                     "spans")
