"""A feature table keyed by PetID that newly arrived listings are merged into.

Rows lie in buckets by a hash of their key, each bucket in a folder that is
never changed once written. A manifest names the folder of every bucket, and the
newest manifest is the store. A merge writes new folders for the buckets in
which something changes, and then one manifest, by renaming a finished file. If
it stops before that, readers see the store as it was and a rerun starts over.
Merging the same rows again writes nothing. What a reader has opened stays as
it is, since its folders do.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptly.session import checkpoint

BUCKETS = 64


@dataclass(frozen=True)
class Manifest:
    """One version of the store: its schema and the folder of each bucket that has rows."""
    version: int
    key: str
    n_buckets: int
    schema: str
    folders: dict[str, str]

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.n_buckets)).cast("int")


def _hadoop(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def current_manifest(spark: SparkSession, store: str) -> Manifest | None:
    """The newest committed version, or None."""
    files, folder = _hadoop(spark, f"{store}/manifests")
    if not files.exists(folder):
        return None
    names = sorted(n for n in (s.getPath().getName() for s in files.listStatus(folder)) if n.endswith(".json"))
    if not names:
        return None
    return Manifest(**json.loads(spark.read.text(f"{store}/manifests/{names[-1]}", wholetext=True).first()[0]))


def _read(spark: SparkSession, store: str, manifest: Manifest, buckets: list[int] | None = None) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(manifest.schema))
    wanted = manifest.folders if buckets is None else {b: f for b, f in manifest.folders.items() if int(b) in set(buckets)}
    paths = [f"{store}/data/{folder}/bucket={b}" for b, folder in wanted.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    manifest = current_manifest(spark, store)
    if manifest is None:
        raise FileNotFoundError(f"no committed version in {store}")
    return _read(spark, store, manifest)


def _write_buckets(rows: DataFrame, store: str, before: Manifest, touched: list[int]) -> Manifest:
    """Write ``rows`` as the whole content of the ``touched`` buckets."""
    folder = uuid.uuid4().hex
    (rows.withColumn("bucket", before.bucket()).repartition("bucket").write.partitionBy("bucket").parquet(f"{store}/data/{folder}"))
    return Manifest(before.version + 1, before.key, before.n_buckets, before.schema,
                    before.folders | {str(b): folder for b in touched})


def prepare_merge(updates: DataFrame, store: str) -> Manifest | None:
    """Write the data of a merge and return its manifest for ``commit``; None if the merge changes nothing.

    ``updates`` has one row per key, or several that are copies.
    """
    spark = updates.sparkSession
    before = current_manifest(spark, store)
    if before is None:
        raise FileNotFoundError(f"no committed version in {store}")
    columns = T.StructType.fromJson(json.loads(before.schema)).names
    new = checkpoint(updates.select(*columns).dropDuplicates([before.key]))
    stored = _read(spark, store, before).withColumn("_stored", F.lit(True))
    same = reduce(Column.__and__, [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in columns], F.col("s._stored").isNotNull())
    changed = new.alias("n").join(stored.alias("s"), F.col(f"n.{before.key}") == F.col(f"s.{before.key}"), "left").where(~same)
    touched = [r[0] for r in changed.select(F.pmod(F.xxhash64(F.col(f"n.{before.key}")), F.lit(before.n_buckets)).cast("int")).distinct().collect()]
    if not touched:
        return None
    kept = _read(spark, store, before, touched).join(new.select(before.key), before.key, "left_anti")
    return _write_buckets(kept.select(*columns).unionByName(new.where(before.bucket().isin(touched))), store, before, touched)


def commit(spark: SparkSession, store: str, manifest: Manifest) -> None:
    """Make ``manifest`` the store, in one step. Fails if another merge was committed since its data were written."""
    files, target = _hadoop(spark, f"{store}/manifests/{manifest.version:012d}.json")
    _, draft = _hadoop(spark, f"{store}/drafts/{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(json.dumps(manifest.__dict__).encode())
    stream.close()
    files.mkdirs(target.getParent())
    if files.exists(target) or not files.rename(draft, target):
        raise RuntimeError(f"{store} has changed since this merge was prepared")


def create_store(rows: DataFrame, store: str, key: str = "PetID", n_buckets: int = BUCKETS) -> None:
    """Start a store from ``rows`` (one per key) as its first version."""
    spark = rows.sparkSession
    if current_manifest(spark, store) is not None:
        raise FileExistsError(f"{store} already holds a committed version")
    rows = checkpoint(rows.dropDuplicates([key]))
    empty = Manifest(0, key, n_buckets, rows.schema.json(), {})
    filled = [r[0] for r in rows.select(empty.bucket()).distinct().collect()]
    commit(spark, store, _write_buckets(rows, store, empty, filled))


def merge_into_store(updates: DataFrame, store: str) -> int:
    """Replace stored rows whose key is in ``updates``, insert new keys; returns the version that readers now see."""
    spark = updates.sparkSession
    manifest = prepare_merge(updates, store)
    if manifest is None:
        return current_manifest(spark, store).version
    commit(spark, store, manifest)
    return manifest.version
