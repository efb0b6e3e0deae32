"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors recursively along random directions at medians,
and vectors close to a split go to both sides. Leaves that stay large, as in a dense
region, are split on at their own medians. All vectors of a leaf are compared;
what any tree finds is united. Leaves only return the links that hold
their groups together. Afterwards the members of each component are compared in
blocks to count every direct link, so no list of pairs is ever written.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptly.llm.components import connected_components
from adoptly.session import checkpoint
from adoptly.sources.tables import table_path

COSINE = 0.9
TREES = 16
LEAF_VECTORS = 500
# Splits are fitted on at most this many vectors, the lowest by a hash of their id.
FIT_VECTORS = 8_000
# The share of vectors near a split that go to both sides, at most this often on a way down.
SPILL, MOST_SPILLS = 0.15, 2
_FITTED_LEVELS = 8


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of a list column as double-precision vectors of length one."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class ProjectionTree:
    """Splits of one tree: a random direction per level, a threshold per node.

    Nodes below ``_FITTED_LEVELS`` share their level's median.
    """

    def __init__(self, sample: np.ndarray, depth: int, seed: int):
        self.directions = np.random.default_rng(seed).standard_normal((sample.shape[1], depth))
        projected = sample @ self.directions
        self.thresholds, self.bands = [], []
        node = np.zeros(len(sample), dtype=np.int64)
        for level in range(depth):
            values = projected[:, level]
            middle = float(np.median(values)) if len(values) else 0.0
            cuts = np.full(1 << min(level, _FITTED_LEVELS), middle)
            if level <= _FITTED_LEVELS:
                for n in np.unique(node):
                    own = values[node == n]
                    cuts[n] = np.median(own) if len(own) >= 20 else middle
            margin = np.abs(values - cuts[node % len(cuts)])
            self.thresholds.append(cuts)
            self.bands.append(float(np.quantile(margin, SPILL)) if len(margin) else 0.0)
            node = 2 * node + (values > cuts[node % len(cuts)])

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every leaf that a vector reaches."""
        projected = vectors @ self.directions
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        spills = np.zeros(len(vectors), dtype=np.int64)
        for level, (cuts, band) in enumerate(zip(self.thresholds, self.bands)):
            margin = projected[row, level] - cuts[node % len(cuts)]
            both = np.flatnonzero((np.abs(margin) <= band) & (spills < MOST_SPILLS))
            right = margin > 0
            node = np.concatenate([2 * node + right, 2 * node[both] + ~right[both]])
            row, spills = np.concatenate([row, row[both]]), np.concatenate([spills, spills[both] + 1])
        return row, node


def _groups(batches: Iterable[pa.RecordBatch], work: Callable) -> Iterator[pa.RecordBatch]:
    """Call ``work`` on each run of rows with equal ``grp``; rows arrive sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("grp").to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and len(keys) and held[-1].column("grp")[-1].as_py() != keys[0]:
            yield from work(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
            held = []
        edges = [0, *cuts.tolist(), len(keys)]
        for a, b in zip(edges[:-1], edges[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(keys):
                yield from work(pa.Table.from_batches(held).combine_chunks().to_batches()[0] if len(held) > 1 else held[0])
                held = []
    if held:
        yield from work(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def _stars(cosine: float):
    """Within a group, link every vector to the least id that links reach."""
    def work(group: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if len(group) < 2:
            return
        ids, vectors = group.column("id").to_numpy(), _unit(group.column("vector"))
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        a, b = np.nonzero(np.triu(vectors @ vectors.T >= cosine, 1))
        if not len(a):
            return
        label = np.arange(len(ids))
        while True:
            new = label.copy()
            np.minimum.at(new, a, label[b])
            np.minimum.at(new, b, label[a])
            new = new[new]
            if (new == label).all():
                break
            label = new
        moved = np.flatnonzero(label != np.arange(len(ids)))
        yield pa.RecordBatch.from_pydict({"src": ids[label[moved]], "dst": ids[moved]})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _groups(batches, work)
    return run


def _count_links(cosine: float):
    """Between two blocks of a component, count each vector's links to the other block's vectors with their copies."""
    def work(group: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, left = group.column("id").to_numpy(), group.column("asks").to_numpy(zero_copy_only=False)
        copies, vectors = group.column("copies").to_numpy(), _unit(group.column("vector"))
        right = group.column("answers").to_numpy(zero_copy_only=False)
        near = vectors[left] @ vectors[right].T >= cosine
        near &= ids[left][:, None] != ids[right][None]
        yield pa.RecordBatch.from_pydict({"id": ids[left], "links": near @ copies[right]})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _groups(batches, work)
    return run


def near_duplicate_vectors(table: DataFrame, cosine: float = COSINE, trees: int = TREES, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``cosine``.

    Returns one row per input row: vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id that links reach, itself included)
    and kept (whether the row is that one). Null, empty and zero vectors and
    those with null or non-finite components link with nothing; vectors of
    different width never link; equal vectors count each as a link. Rows that
    repeat an id with other vectors are looked at each on its own. The trees'
    depth follows the number of distinct vectors. Other columns are ignored.
    """
    value = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), value.alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("key", F.when(usable, F.xxhash64("vector"))).withColumn("more", F.when(usable, F.hash("vector")))
    # Vectors are known by their hash, since ids may repeat; ``least`` is the smallest id of a vector's copies.
    distinct = checkpoint(rows.where("key is not null").groupBy("key", "more").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")).withColumn("id", F.col("key")))
    edges = None
    for width, n in distinct.groupBy(F.size("vector")).count().collect():
        own = distinct.where(F.size("vector") == width)
        sample = own.orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS).select("vector").toArrow().column("vector")
        depth = max(1, math.ceil(math.log2(max(2, n / LEAF_VECTORS))))
        found = _forest_links(own, _unit(sample.combine_chunks()), depth, cosine, trees)
        edges = found if edges is None else edges.unionByName(found)
    if edges is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    members = connected_components(edges)
    members = members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
    joined = checkpoint(distinct.join(members, distinct.id == members.node).select("id", "least", "copies", "vector", "component"))
    blocks = joined.groupBy("component").count().select(
        "component", F.ceil(F.col("count") / (2 * LEAF_VECTORS)).cast("int").alias("blocks"))
    dealt = joined.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    # A row asks once in every block of its component and answers to every block.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    asks = dealt.select("*", other).select("component", F.col("block").alias("from"), F.col("other").alias("to"), "id", "copies", "vector",
                                           F.lit(True).alias("asks"), (F.col("block") == F.col("other")).alias("answers"))
    answers = dealt.select("*", other).where("block <> other").select(
        "component", F.col("other").alias("from"), F.col("block").alias("to"), "id", "copies", "vector",
        F.lit(False).alias("asks"), F.lit(True).alias("answers"))
    pairs = asks.unionByName(answers).select(F.xxhash64("component", "from", "to").alias("grp"), "id", "copies", "vector", "asks", "answers")
    counted = (pairs.repartition("grp").sortWithinPartitions("grp").mapInArrow(_count_links(cosine), "id long, links long")
               .groupBy("id").agg(F.sum("links").alias("links")))
    smallest = joined.groupBy("component").agg(F.min("least").alias("smallest"))
    result = (distinct.select("key", "more", "id", "least", "copies").join(joined.select("id", "component").join(smallest, "component"), "id", "left")
              .join(counted, "id", "left").select("key", "more", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                                                  F.coalesce("smallest", "least").alias("component")))
    return rows.drop("vector").join(result, ["key", "more"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))


def _split_large_leaves(placed: DataFrame, vectors: DataFrame, width: int, trees: int) -> DataFrame:
    """``placed`` (leaf, id) with leaves of more than three times ``LEAF_VECTORS`` split on, each at its own medians."""
    most = 3 * LEAF_VECTORS
    large = placed.groupBy("leaf").count().where(F.col("count") > most)
    largest = large.agg(F.max("count")).first()[0]
    if largest is None:
        return placed
    # One level more than halving takes, for the vectors that go to both sides.
    levels = math.ceil(math.log2(largest / most)) + 1

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.stack([np.random.default_rng([tree, 1]).standard_normal((width, levels)) for tree in range(trees)])
        for batch in batches:
            tree = batch.column("leaf").to_numpy() % trees
            unit, spots = _unit(batch.column("vector")), np.empty((len(batch), levels))
            for t in np.unique(tree):
                spots[tree == t] = unit[tree == t] @ directions[t]
            yield pa.RecordBatch.from_arrays([batch.column("leaf"), batch.column("id"), pa.array(list(spots), pa.list_(pa.float64()))],
                                             names=["leaf", "id", "spots"])

    rows = (placed.join(large.select("leaf"), "leaf", "left_semi").join(vectors.select("id", "vector"), "id").select("leaf", "id", "vector")
            .mapInArrow(project, "leaf long, id long, spots array<double>").withColumn("spills", F.lit(0)))
    rows = checkpoint(rows)
    for level in range(levels):
        spot = F.col("spots")[level]
        cuts = rows.groupBy("leaf").agg(F.count("*").alias("n"), F.percentile_approx(
            spot, [0.5 - SPILL / 2, 0.5, 0.5 + SPILL / 2], 1000).alias("cuts")).where(F.col("n") > most).drop("n")
        near = spot.between(F.col("cuts")[0], F.col("cuts")[2]) & (F.col("spills") < MOST_SPILLS)
        sides = (F.when(F.col("cuts").isNull(), F.array(F.lit(-1))).when(near, F.array(F.lit(0), F.lit(1)))
                 .otherwise(F.array((spot > F.col("cuts")[1]).cast("int"))))
        rows = checkpoint(rows.join(cuts, "leaf", "left").withColumn("sides", sides).select("*", F.explode("sides").alias("side")).select(
            F.when(F.col("side") < 0, F.col("leaf")).otherwise(F.xxhash64("leaf", "side")).alias("leaf"), "id", "spots",
            (F.col("spills") + F.size("sides") - 1).alias("spills")))
    return checkpoint(placed.join(large.select("leaf"), "leaf", "left_anti").unionByName(rows.select("leaf", "id")))


def _forest_links(vectors: DataFrame, sample: np.ndarray, depth: int, cosine: float, trees: int) -> DataFrame:
    """Links (src, dst) that hold together the near vectors of every leaf of every tree."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = [ProjectionTree(sample, depth, seed) for seed in range(trees)]
        for batch in batches:
            unit = _unit(batch.column("vector"))
            for t, tree in enumerate(forest):
                row, leaf = tree.leaves(unit)
                yield pa.RecordBatch.from_arrays([pa.array(leaf * trees + t), batch.column("id").take(pa.array(row))], names=["leaf", "id"])

    placed = checkpoint(vectors.select("id", "vector").mapInArrow(run, "leaf long, id long"))
    placed = _split_large_leaves(placed, vectors, sample.shape[1], trees)
    # A leaf that splits cannot thin out is dealt into blocks, and every two blocks are compared.
    blocks = F.when(F.col("count") > 3 * LEAF_VECTORS, F.ceil(F.col("count") / (1.5 * LEAF_VECTORS))).otherwise(1).cast("int")
    sizes = placed.groupBy("leaf").count().select("leaf", blocks.alias("blocks"))
    dealt = placed.join(sizes, "leaf").withColumn("block", F.pmod(F.xxhash64("id", "leaf"), "blocks").cast("int"))
    grouped = (dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).where("blocks = 1 or block <> other")
               .select("id", F.xxhash64("leaf", F.least("block", "other"), F.greatest("block", "other")).alias("grp"))
               .join(vectors.select("id", "vector"), "id"))
    return (grouped.select("grp", "id", "vector").repartition("grp").sortWithinPartitions("grp")
            .mapInArrow(_stars(cosine), "src long, dst long").distinct())


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
