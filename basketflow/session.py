"""Session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming dedup, window and join state lives in RocksDB off the JVM heap,
    # with changelog checkpoints so each commit uploads only what changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "basketflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with UTC times, adaptive execution and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``SparkContext.getCheckpointDir()`` or ``spark.checkpoint.dir``;
    jobs that keep state or write intermediate tables need one of them set.
    """
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    root = context.getCheckpointDir() if context is not None else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root and context is not None:
            context.setCheckpointDir(root)
    if not root and context is not None and context.master.startswith("local"):
        # A local session runs on one machine, so a private folder is shared
        # by every task; clusters must name a shared folder instead.
        root = tempfile.mkdtemp(prefix="basketflow-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir with a folder every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/basketflow/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def staged(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """``rows`` computed once into a fresh work folder, which is removed at the end of the block.

    Unlike cached rows, which stay in the tasks' parts they were computed in, they
    are read back in splits of bounded size, and only the columns asked for.
    """
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, name)
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
