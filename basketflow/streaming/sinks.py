"""Exactly-once sinks for micro-batches.

Spark may run a micro-batch again after a failure, with the same batch id.

* ``lake_writer``: appends to a lake divided by event date; the lake remembers
  the last batch of each stream, so a retried batch adds nothing and a stream
  with a new checkpoint leaves earlier rows alone.
* ``keyed_writer``: merges a batch into a lake that holds one row per key.
* ``batch_writer``: a changelog with one ``batch_id=N`` folder per batch, which a
  retried batch replaces. ``read_keyed_table`` folds it to the current rows.
* ``jdbc_append``: the same batch-id rule against a JDBC database.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.time import hour_number, utc_date
from basketflow.sources.lake import append_lake, merge_lake
from basketflow.sources.manifest import remove_superseded

BATCH_COLUMN = "batch_id"
STREAM_COLUMN = "stream_id"
LAKE_PARTITION = "event_date"
LAKE_HOUR = "event_hour"
KEY_BUCKET = "bucket"
#: Replaced buckets of a keyed table that stay on disk for readers that are still on them.
KEPT_BUCKETS = 100


def stream_id(batch: DataFrame) -> str:
    """The id of the stream that delivers ``batch``; it is kept in the checkpoint and survives restarts."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def lake_writer(path: str, time_col: str, hourly: bool = False):
    """A ``foreachBatch`` callback that appends each batch once to the lake at ``path``.

    The lake is divided by UTC date of ``time_col``, or by hour for tables that are
    asked about minutes.
    """
    partition, value = (LAKE_HOUR, hour_number(time_col)) if hourly else (LAKE_PARTITION, utc_date(time_col))

    def write(df: DataFrame, batch_id: int) -> None:
        append_lake(df.withColumn(partition, value), path, partition, stream_id(df), batch_id)

    return write


def keyed_writer(path: str, keys: list[str], bucket: Column):
    """A ``foreachBatch`` callback for batches with the new row of each changed key.

    ``bucket`` follows from the keys. Readers find one row per key at all times.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        changes = df.withColumn(KEY_BUCKET, bucket).persist()
        try:
            merge_lake(changes, path, keys, KEY_BUCKET, stream_id(df), batch_id)
        finally:
            changes.unpersist()
        remove_superseded(df.sparkSession, path, keep=KEPT_BUCKETS)

    return write


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch to ``path/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` callback that writes each batch with :func:`write_batch`."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(transform(df) if transform else df, batch_id, path)

    return write


def read_append_table(spark: SparkSession, path: str, with_batch: bool = False) -> DataFrame:
    """Rows of all committed batches; the batch id column is dropped unless asked for."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return df if with_batch else df.drop(BATCH_COLUMN)


SNAPSHOTS = "_snapshots"


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """(folder, last batch id folded in) of the newest snapshot, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{SNAPSHOTS}")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            upto = int(name.split("=", 1)[1])
            if best is None or upto > best[1]:
                best = (status.getPath().toString(), upto)
    return best


def _fold_latest(df: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max(F.struct(F.col(BATCH_COLUMN), F.struct(*values).alias("row")))
    return df.groupBy(*keys).agg(latest.alias("_l")).select(
        *keys, F.col(f"_l.{BATCH_COLUMN}").alias(BATCH_COLUMN), *[F.col(f"_l.row.{c}").alias(c) for c in values]
    )


def read_keyed_table(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current row per key: the one written by the key's latest batch.

    A max over (batch id, row) per key, aggregated partially per task. When a
    snapshot exists, only it and the batches after it are read.
    """
    batches = spark.read.parquet(path)
    snap = _latest_snapshot(spark, path)
    if snap is not None:
        folder, upto = snap
        batches = batches.where(F.col(BATCH_COLUMN) > upto).unionByName(spark.read.parquet(folder))
    return _fold_latest(batches, keys).drop(BATCH_COLUMN)


def _last_complete_batch(spark: SparkSession, path: str) -> int | None:
    """The last batch id up to which every batch folder is completely written."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    last = None
    folders = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith(f"{BATCH_COLUMN}=")]
    for folder in sorted(folders, key=lambda f: int(f.getName().split("=", 1)[1])):
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
            break
        last = int(folder.getName().split("=", 1)[1])
    return last


def snapshot_keyed_table(spark: SparkSession, path: str, keys: list[str]) -> int | None:
    """Fold the changelog into a new snapshot and return the last batch id it covers.

    Readers switch to the snapshot once it is complete; batch folders are kept,
    so a reader never sees a half-written state, and a batch still being written is
    left for the next snapshot. Run it periodically to keep
    reads proportional to the live keys instead of the whole history.
    """
    batches = spark.read.parquet(path)
    upto = _last_complete_batch(spark, path)
    if upto is None:
        return None
    snap = _latest_snapshot(spark, path)
    if snap is not None and snap[1] >= upto:
        return snap[1]
    if snap is not None:
        batches = batches.where(F.col(BATCH_COLUMN) > snap[1]).unionByName(spark.read.parquet(snap[0]))
    current = _fold_latest(batches.where(F.col(BATCH_COLUMN) <= upto), keys)
    current.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{SNAPSHOTS}/upto={upto}")
    return upto


def _run_jdbc(spark: SparkSession, url: str, props: dict[str, str], statement: str, batch_id: int, stream: str) -> None:
    """Run a statement for one batch of one stream on the Spark driver's JDBC connection."""
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.prepareStatement(statement)
        stmt.setLong(1, batch_id)
        stmt.setString(2, stream)
        stmt.executeUpdate()
        stmt.close()
    finally:
        conn.close()


def _table_exists(spark: SparkSession, url: str, props: dict[str, str], table: str) -> bool:
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        meta = conn.getMetaData()
        for name in (table, table.upper(), table.lower()):
            if meta.getTables(None, None, name, None).next():
                return True
        return False
    finally:
        conn.close()


def jdbc_append(
    df: DataFrame,
    batch_id: int,
    url: str,
    table: str,
    stream: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    connections: int = 4,
    column_types: str | None = None,
) -> None:
    """Append a micro-batch to a JDBC table that carries ``batch_id`` and ``stream_id`` columns.

    Rows of the same batch of the same stream are deleted first, so a retried
    batch adds no rows and a new stream leaves older ones alone. Inserts go in ``batch_size`` round trips over at most
    ``connections`` connections; ``column_types`` sets column types when the
    table is created on the first write.
    """
    props = dict(properties or {})
    spark = df.sparkSession
    if _table_exists(spark, url, props, table):
        dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        batch, writer = (dialect.quoteIdentifier(c) for c in (BATCH_COLUMN, STREAM_COLUMN))
        _run_jdbc(spark, url, props, f"DELETE FROM {table} WHERE {batch} = ? AND {writer} = ?", batch_id, stream)
    writer = (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .withColumn(STREAM_COLUMN, F.lit(stream))
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("numPartitions", connections)
        .options(**props)
        .mode("append")
    )
    # A key of fixed length: some databases cannot compare long texts.
    types = ", ".join(filter(None, [column_types, f"{STREAM_COLUMN} VARCHAR(64)"]))
    writer.option("createTableColumnTypes", types).save()


def jdbc_writer(
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    column_types: str | None = None,
):
    """A ``foreachBatch`` callback appending each batch to a JDBC table exactly once."""

    def write(df: DataFrame, batch_id: int) -> None:
        jdbc_append(df, batch_id, url, table, stream_id(df), properties, column_types=column_types)

    return write
