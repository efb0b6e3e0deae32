"""Session helpers: building a session and finding shared storage."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dictionaries and vocabularies are broadcast only below this many rows.
BROADCAST_ROW_LIMIT = 100_000


def build_session(master: str = "local[*]", app: str = "adoptly",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Streaming state (one entry per listing) lives in RocksDB rather than in
    executor heap, with changelog checkpoints so a micro-batch uploads only the
    keys it changed.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` itself: the context's own checkpoint
    folder is a new one below it in every session, and what jobs store must be
    found again by later sessions.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that store results need a shared folder")
    return root.rstrip("/")


def storage_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([storage_root(spark), "adoptly", *parts])


def input_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where results made from the files in ``data_dir`` are kept.

    The folder is named by those files' paths, sizes and times of change, so
    other or changed input never finds results that it did not make.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    seen = []
    while files.hasNext():
        file = files.next()
        seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return storage_path(spark, "input=" + hashlib.md5("\n".join(sorted(seen)).encode()).hexdigest()[:16], *parts)


def stored_once(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """What is stored at ``path``, written from ``df`` unless a finished table lies there.

    For paths from ``input_path``: the same input gives the same table, and a
    result that is still being read is never overwritten.
    """
    if not finished(df.sparkSession, path):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at ``spark.checkpoint.dir``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(storage_path(spark, "checkpoints"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` read back from a new table in the shared folder: lineage is cut and, unlike in a checkpoint, each row is worked out once."""
    path = storage_path(df.sparkSession, "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the storage the session writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def finished(spark: SparkSession, path: str) -> bool:
    """A table folder counts as finished once its ``_SUCCESS`` marker exists."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")
