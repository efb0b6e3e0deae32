"""Exact nearest neighbours within groups, comparing only cells that can hold one.

Rows with equal vectors become one point that lists its lowest ids, so a
value shared by a third of all rows costs no more than any other. A group with
many points is cut into cells by median splits learnt from a sample. Each cell
is searched on its own; a point then visits another cell only if that cell's
box is no farther away than the neighbours it already has. The sample decides
how well the cells fit, never which neighbours are found.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptly.session import BROADCAST_ROW_LIMIT, written

CELL_ROWS = 2048             # points that a cell should hold
VISITS_PER_PART = 16_384     # points of other cells that one task compares with a cell
SAMPLE_PER_CELL = 32         # sampled points from which each cell's borders are learnt
SAMPLE_VALUES = 4_000_000    # numbers in all samples together; groups beyond it get larger cells
_MATRIX_VALUES = 1 << 22


def exact_block_distances(qx: np.ndarray, cx: np.ndarray, k: int) -> np.ndarray:
    """q x c Euclidean distances, exact wherever they can reach a row's top k.

    The norm expansion |q|^2 + |c|^2 - 2 q.c needs one q x c matrix, but its
    rounding could reorder tied distances. Every pair within rounding reach
    of a row's k-th smallest value is therefore recomputed from the
    differences; the rest are left at the expansion.
    """
    qn, cn = (qx * qx).sum(axis=1), (cx * cx).sum(axis=1)
    sq = np.maximum(qn[:, None] + cn[None, :] - 2.0 * (qx @ cx.T), 0.0)
    kk = min(k, sq.shape[1]) - 1
    kth = np.partition(sq, kk, axis=1)[:, kk]
    tol = 1e-9 * (qn[:, None] + cn[None, :]) + 1e-12
    rows, cols = np.nonzero(sq <= kth[:, None] + 2 * tol)
    for start in range(0, len(rows), 65536):
        r, c = rows[start:start + 65536], cols[start:start + 65536]
        d = qx[r] - cx[c]
        sq[r, c] = (d * d).sum(axis=1)
    return np.sqrt(sq)


def closest(qx: np.ndarray, cx: np.ndarray, ids: Sequence, keep: int) -> tuple[list, list]:
    """Per query row the ``keep`` nearest ids, ties by id, and their distances; a point may list several ids."""
    near, far = [], []
    step = max(1, _MATRIX_VALUES // len(cx))
    for start in range(0, len(qx), step):
        distance = exact_block_distances(qx[start:start + step], cx, keep)
        last = np.partition(distance, min(keep, len(cx)) - 1, axis=1)[:, min(keep, len(cx)) - 1]
        rows, columns = np.nonzero(distance <= last[:, None])
        for row, within in zip(distance, np.split(columns, np.searchsorted(rows, np.arange(1, len(distance))))):
            best = sorted((row[c], i) for c in within for i in ids[c])[:keep]
            far.append([float(d) for d, _ in best])
            near.append([i for _, i in best])
    return near, far


@dataclass
class Splits:
    """Median splits of a group: node ``i`` cuts ``axis[i]`` at ``cut[i]``; a leaf has axis -1 and names its cell in ``below``."""
    axis: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    above: np.ndarray

    @staticmethod
    def learn(sample: np.ndarray, cells: int) -> "Splits":
        nodes, leaves = [], iter(range(cells))

        def grow(part: np.ndarray, cells: int) -> int:
            at, spread = len(nodes), np.ptp(part, axis=0)
            nodes.append((-1, 0.0, 0, 0))
            if cells < 2 or not spread.any():
                nodes[at] = (-1, 0.0, next(leaves), 0)
                return at
            axis = int(spread.argmax())
            values = np.sort(part[:, axis])
            cut = min(values[(len(values) - 1) // 2], values[np.searchsorted(values, values[-1]) - 1])
            low = part[:, axis] <= cut
            share = min(max(1, round(cells * low.mean())), cells - 1)
            nodes[at] = (axis, cut, grow(part[low], share), grow(part[~low], cells - share))
            return at

        grow(sample, cells)
        return Splits(*map(np.array, zip(*nodes)))

    def cells(self, x: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        while (inner := self.axis[node] >= 0).any():
            down = np.where(x[rows, self.axis[node]] <= self.cut[node], self.below[node], self.above[node])
            node = np.where(inner, down, node)
        return self.below[node]


def cells_in_reach(x: np.ndarray, reach: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
    """Per row the boxes (``low`` to ``high``) whose nearest corner, edge or side is within ``reach``."""
    def gap(lowest: np.ndarray, highest: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.sqrt((np.maximum(np.maximum(low - highest, lowest - high), 0.0) ** 2).sum(axis=-1)) * (1 - 1e-9)

    some = np.flatnonzero(gap(x.min(axis=0), x.max(axis=0), low, high) <= reach.max())
    step, out = max(1, _MATRIX_VALUES // max(1, len(some) * x.shape[1])), []
    for start in range(0, len(x), step):
        part = x[start:start + step, None]
        out += [some[near] for near in gap(part, part, low[some], high[some]) <= reach[start:start + step, None]]
    return out


def _points(df: DataFrame, group: list[str], keep: int) -> DataFrame:
    """One row per distinct vector of a group with its ``keep`` lowest ids, stored."""
    lowest = Window.partitionBy(*group, "_x").orderBy("_id")
    return written(df.withColumn("_rank", F.dense_rank().over(lowest)).where(F.col("_rank") <= keep)
                      .groupBy(*group, "_x").agg(F.sort_array(F.collect_set("_id")).alias("_ids"))
                      .withColumn("_point", F.monotonically_increasing_id()))


def _with_cells(points: DataFrame, group: list[str], cell_rows: int) -> tuple[DataFrame, dict]:
    """Adds ``_group`` (null for groups of one cell) and ``_cell``; also returns each large group's boxes."""
    large = (points.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.max(F.size("_x")).alias("_width"))
             .where(F.col("_n") > cell_rows).limit(BROADCAST_ROW_LIMIT + 1).collect())
    if len(large) > BROADCAST_ROW_LIMIT:
        raise ValueError("too many large groups to plan cells")
    if not large:
        return points.withColumn("_group", F.lit(None).cast("int")).withColumn("_cell", F.lit(0)), {}
    width = max(r["_width"] for r in large)
    wanted = {i: -(-r["_n"] // cell_rows) for i, r in enumerate(large)}
    scale = min(1.0, SAMPLE_VALUES / (width * SAMPLE_PER_CELL * sum(wanted.values())))
    wanted = {i: max(1, int(n * scale)) for i, n in wanted.items()}
    plan = points.sparkSession.createDataFrame(
        [(*[r[g] for g in group], i, min(1.0, wanted[i] * SAMPLE_PER_CELL / r["_n"])) for i, r in enumerate(large)],
        T.StructType([*[points.schema[g] for g in group], T.StructField("_group", T.IntegerType()),
                      T.StructField("_share", T.DoubleType())]))
    known = points.join(F.broadcast(plan), group, "left")
    draw = F.pmod(F.xxhash64("_x"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(draw < F.col("_share")).select("_group", "_x").toPandas()
    splits = {int(i): Splits.learn(np.stack(own.to_numpy()), wanted[i]) for i, own in sample.groupby("_group")["_x"]}

    @F.pandas_udf("int")
    def cell(number: pd.Series, x: pd.Series) -> pd.Series:
        out = pd.Series(0, index=x.index, dtype="int32")
        for i, own in x.groupby(number):
            if i in splits:
                out[own.index] = splits[i].cells(np.stack(own.to_numpy())).astype("int32")
        return out

    placed = written(known.drop("_share").withColumn("_cell", cell("_group", "_x")))
    ends = [F.array(*[end(F.get("_x", F.lit(i))) for i in range(width)]).alias(name)
            for name, end in (("low", F.min), ("high", F.max))]
    boxes = placed.where("_group IS NOT NULL").groupBy("_group", "_cell").agg(*ends).toPandas()
    return placed, {int(i): (own["_cell"].to_numpy(), np.stack(own["low"].to_numpy()), np.stack(own["high"].to_numpy()))
                    for i, own in boxes.groupby("_group")}


def _search_cells(placed: DataFrame, boxes: dict, group: list[str], keep: int) -> DataFrame:
    """Each point's nearest ids within its own cell, and the other cells that may hold nearer ones (``_visits``)."""
    shared = placed.sparkSession.sparkContext.broadcast(boxes)
    schema = T.StructType([*[placed.schema[c] for c in (*group, "_group", "_cell", "_point", "_x")],
                           *T.StructType.fromDDL("_near array<string>, _far array<double>, _visits array<int>")])

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(cell["_x"].to_numpy())
        near, far = closest(x, x, cell["_ids"].to_list(), keep)
        out = cell.drop(columns="_ids").assign(_near=near, _far=far)
        visits = [[]] * len(cell)
        if pd.notna(number := cell["_group"].iloc[0]):
            cells, low, high = shared.value[int(number)]
            others = cells != cell["_cell"].iloc[0]
            reach = np.array([d[-1] if len(d) == keep else np.inf for d in far])
            visits = [cells[others][v].tolist() for v in cells_in_reach(x, reach, low[others], high[others])]
        return out.assign(_visits=visits)[schema.names]

    return _spread(placed, *group, "_cell").applyInPandas(search, schema)


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` by key over all shuffle partitions: comparing takes long on few bytes, so small partitions must not be merged."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys).groupBy(*keys)


def _rows(df: DataFrame, id_col: str, vec: str, group: list[str]) -> DataFrame:
    usable = ~F.exists("_x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (df.select(*group, F.col(id_col).cast("string").alias("_id"), F.col(vec).cast("array<double>").alias("_x"))
            .dropna().where(usable & (F.size("_x") > 0)))


def nearest_neighbors(df: DataFrame, id_col: str, vec: str, group: Sequence[str], k: int,
                      cell_rows: int = CELL_ROWS) -> DataFrame:
    """(group..., id, rank, neighbor, distance): the k nearest other rows of the same group.

    Euclidean distance over the array column ``vec``, all of one length; ties
    by neighbour id. A row is never its own neighbour; a duplicate point at
    distance 0 is. Rows without id, group or a finite vector have none.
    """
    group, keep = list(group), k + 1
    rows = _rows(df, id_col, vec, group)
    placed, boxes = _with_cells(_points(rows, group, keep), group, cell_rows)
    own = _search_cells(placed, boxes, group, keep)
    pairs = F.arrays_zip(F.col("_far").alias("distance"), F.col("_near").alias("neighbor"))
    if boxes:
        own = written(own)
        asks = own.select("_group", F.explode("_visits").alias("_to"), "_point", "_x")
        # A cell that many points visit answers them in several parts.
        parts = F.broadcast(asks.groupBy("_group", "_to").agg(F.ceil(F.count(F.lit(1)) / VISITS_PER_PART).cast("int").alias("_parts")))
        asks = asks.join(parts, ["_group", "_to"]).withColumn("_part", F.pmod(F.xxhash64("_point"), F.col("_parts")).cast("int"))
        # The cogroup needs key columns of its own on each side.
        held = placed.withColumnRenamed("_cell", "_to").join(parts, ["_group", "_to"]).select(
            F.col("_group").alias("_cgroup"), F.col("_to").alias("_cto"),
            F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_cpart"), F.col("_x").alias("_cx"), "_ids")

        def visit(asking: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
            if asking.empty:
                return pd.DataFrame({"_point": pd.Series([], dtype="int64"), "_near": [], "_far": []})
            near, far = closest(np.stack(asking["_x"].to_numpy()), np.stack(cell["_cx"].to_numpy()), cell["_ids"].to_list(), keep)
            return pd.DataFrame({"_point": asking["_point"].to_numpy(), "_near": near, "_far": far})

        visited = (_spread(asks, "_group", "_to", "_part").cogroup(_spread(held, "_cgroup", "_cto", "_cpart"))
                   .applyInPandas(visit, "_point long, _near array<string>, _far array<double>")
                   .groupBy("_point").agg(F.flatten(F.collect_list(pairs)).alias("_others")))
        found = own.join(visited, "_point", "left").withColumn(
            "_found", F.slice(F.sort_array(F.concat(pairs, F.coalesce("_others", F.array()))), 1, keep))
    else:
        found = own.withColumn("_found", pairs)
    others = F.slice(F.filter("_found", lambda n: n["neighbor"] != F.col("_id")), 1, k)
    return (rows.join(found.select(*group, "_x", "_found"), [*group, "_x"])
            .select(*group, F.col("_id").alias(id_col), F.posexplode(others).alias("_at", "_n"))
            .select(*group, id_col, (F.col("_at") + 1).cast("int").alias("rank"), "_n.neighbor", "_n.distance"))


def compared_pairs(df: DataFrame, id_col: str, vec: str, group: Sequence[str], k: int,
                   cell_rows: int = CELL_ROWS) -> DataFrame:
    """(group..., points, pairs): distinct vectors, and the distances that ``nearest_neighbors`` works out for them."""
    group = list(group)
    placed, boxes = _with_cells(_points(_rows(df, id_col, vec, group), group, k + 1), group, cell_rows)
    sizes = placed.groupBy(*group, F.col("_cell").alias("_to")).agg(F.count(F.lit(1)).alias("_size"))
    looks = _search_cells(placed, boxes, group, k + 1).select(
        *group, F.explode(F.concat("_visits", F.array("_cell"))).alias("_to")).groupBy(*group, "_to").count()
    return looks.join(sizes, [*group, "_to"]).groupBy(*group).agg(
        F.sum("_size").alias("points"), F.sum(F.col("count") * F.col("_size")).alias("pairs"))
