"""Shards of near equal size by a k-d tree over document metadata.

A node splits at the weighted median of its widest dimension, found with
distributed histograms that narrow in on the cut, until every leaf is one
shard. Only sums per histogram bin reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adoptly.session import checkpoint
from adoptly.sources.tables import table_path

SHARDS = 16
_SCALE = (1 << 30) - 1
_KEY_BITS, _BIN_BITS = 62, 11
# A cut is fine enough once its bin holds this share of a shard.
_TOLERANCE = 1e-4


def _cuts(rows: DataFrame, nodes: dict[int, tuple[int, int]], total: int) -> dict[int, int]:
    """For each node (dimension, bytes wanted on its left) the least key of its right side."""
    spark, bits = rows.sparkSession, _KEY_BITS
    low = {n: 0 for n in nodes}
    left = {n: want for n, (_, want) in nodes.items()}
    cuts: dict[int, int] = {}
    while low:
        step = max(0, bits - _BIN_BITS)
        wanted = spark.createDataFrame([(n, nodes[n][0], lo) for n, lo in low.items()], "node int, dim int, low long")
        key = F.get("keys", F.col("dim"))
        sums: dict[int, list] = {n: [] for n in low}
        for r in (rows.join(F.broadcast(wanted), "node").where((key >= F.col("low")) & (key - F.col("low") < F.lit(1 << bits)))
                  .groupBy("node", F.shiftright(key - F.col("low"), step).alias("bin")).agg(F.sum("size").alias("size")).collect()):
            sums[r.node].append((r.bin, r["size"]))
        for n in list(low):
            for b, size in sorted(sums[n]):
                if size > left[n]:
                    low[n] += b << step
                    break
                left[n] -= size
            else:
                b, size = 1 << (bits - step), 0
                low[n] += b << step
            if step == 0 or size <= _TOLERANCE * total:
                # The whole bin goes to the side that it leaves more even.
                cuts[n] = low.pop(n) + ((1 << step) if 2 * left[n] > size else 0)
        bits = step
    return cuts


def split_by_metadata(rows: DataFrame, dims: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` to ``rows`` (doc_id, size, text_crc32 and numeric ``dims``).

    Each node halves its shards and its bytes with them. Rows with equal values
    are ordered by text and then id, so a value held by a third of all rows can
    be cut too, and equal texts stay together but at a cut. Null values come first.
    """
    spans = rows.agg(*[F.min(F.col(d).cast("double")).alias(f"lo{i}") for i, d in enumerate(dims)],
                     *[F.max(F.col(d).cast("double")).alias(f"hi{i}") for i, d in enumerate(dims)],
                     F.coalesce(F.sum("size"), F.lit(0)).alias("total")).first()
    tie = F.shiftleft(F.shiftright(F.col("text_crc32"), 16), 16) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 16))
    keys = []
    for i, d in enumerate(dims):
        lo, hi = spans[f"lo{i}"] or 0.0, spans[f"hi{i}"] or 0.0
        scaled = F.coalesce(((F.col(d).cast("double") - lo) * (_SCALE / max(hi - lo, 1e-9))).cast("long"), F.lit(0))
        keys.append(F.shiftleft(F.least(scaled, F.lit(_SCALE)), 32) + tie)
    placed = checkpoint(rows.select("doc_id", "size", "text_crc32", F.array(*keys).alias("keys"), F.lit(0).alias("node")))
    held = {0: (0, shards)}
    while any(n > 1 for _, n in held.values()):
        open_nodes = {k: v for k, v in held.items() if v[1] > 1}
        widths = placed.where(F.col("node").isin(*open_nodes)).groupBy("node").agg(
            F.sum("size").alias("size"), *[(F.max(F.get("keys", F.lit(i))) - F.min(F.get("keys", F.lit(i)))).alias(f"w{i}")
                                           for i in range(len(dims))]).collect()
        nodes = {r.node: (max(range(len(dims)), key=lambda i: r[f"w{i}"]), r["size"] * (held[r.node][1] // 2) // held[r.node][1])
                 for r in widths}
        cuts = _cuts(placed, nodes, max(1, spans.total // shards)) if nodes else {}
        table, following = [], {}
        for n, (first, count) in held.items():
            half = count // 2
            dim, cut = (nodes[n][0], cuts[n]) if n in cuts else (0, 1 << 62)
            following[2 * n + 1] = (first, half or count)
            if half:
                following[2 * n + 2] = (first + half, count - half)
            table.append((n, dim, cut if half else 1 << 62))
        moves = placed.sparkSession.createDataFrame(table, "node int, dim int, cut long")
        placed = placed.join(F.broadcast(moves), "node").select(
            "doc_id", "size", "text_crc32", "keys",
            (2 * F.col("node") + 1 + (F.get("keys", F.col("dim")) >= F.col("cut")).cast("int")).alias("node"))
        held = following
    shard = placed.sparkSession.createDataFrame([(n, first) for n, (first, _) in held.items()], "node int, shard int")
    return placed.join(F.broadcast(shard), "node").select("doc_id", "size", "text_crc32", "shard")


def number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``, counting every shard's rows from 0 without gaps.

    Rows are numbered within small groups of a shard and shifted by the sizes
    of the groups before, so no task sorts a whole shard.
    """
    groups = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = checkpoint(rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(groups)).cast("int")))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("place", place).join(offsets, ["shard", "part"])
            .withColumn("slot", (F.col("offset") + F.col("place") - 1).cast("long")).drop("part", "place", "offset"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal ``docs`` (doc_id, text, source, lang) into ``shards`` of near equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    and slot. A null text has no bytes; rows that repeat an id are placed each;
    other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.log2(F.octet_length(text) + 1).alias("log_size"),
                       F.crc32(F.coalesce("source", F.lit(""))).alias("source_code"),
                       F.crc32(F.coalesce("lang", F.lit(""))).alias("lang_code"))
    return number_slots(split_by_metadata(rows, ["source_code", "lang_code", "log_size"], shards))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near equal bytes over all documents."""
    return shard_documents(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
