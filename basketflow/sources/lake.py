"""Parquet lakes: append, merged scans, backfills, keyed merges, compaction and erasure.

A lake is a folder whose live files a manifest names (see ``manifest``). Streams and
batch jobs write to it side by side, and readers see whole writes only. Fields added
later read as null in older files. A plain folder of Parquet files, written by other
tools, reads the same way, with the schemas of all its files merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.session import checkpoint_root
from basketflow.sources.manifest import (
    Manifest, change_manifest, data_fields, partition_field, read_manifest, remove_superseded, scan, write_part,
)

#: Planned size of a compacted file. Rewritten files come out smaller than the sum
#: of the small ones they replace, so the plan leaves room above 128 MB.
FILE_BYTES = 512 << 20
#: Files that a rewriting task keeps open at once; it rarely serves more partition values.
OPEN_FILES = 32


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _added(
    now: Manifest, rows: DataFrame, partition: str | None, folders: tuple[str, ...], gone: set[str] = frozenset(), old: set[str] | None = None
) -> Manifest:
    """``now`` with new ``folders`` in place of ``gone``; ``old`` names the replaced files where it is not all of ``gone``."""
    kept = tuple(p for p in now.paths if p not in gone)
    if len(kept) + len(gone) != len(now.paths):
        raise RuntimeError("the files to replace were rewritten by another job meanwhile; run this one again")
    fields = now.with_fields(data_fields(rows, partition))
    superseded = now.superseded + tuple(sorted(gone if old is None else old))
    return replace(fields, partition=now.partition or partition_field(rows, partition), paths=kept + folders, superseded=superseded)


def _batch_done(now: Manifest | None, writer: str | None, batch: int | None) -> bool:
    return writer is not None and now is not None and now.batches.get(writer, -1) >= batch


def append_lake(rows: DataFrame, path: str, partition_by: str | None = None, writer: str | None = None, batch: int | None = None) -> bool:
    """Append ``rows`` in one step; all writes of a lake divide it by the same column.

    A stream names itself as ``writer`` and numbers its batches; a batch that the lake
    already holds is skipped, and the answer is False.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    if _batch_done(read_manifest(spark, path), writer, batch):
        return False
    folders = write_part(rows, path, partition_by)

    def add(now: Manifest) -> Manifest:
        if _batch_done(now, writer, batch):
            return now
        new = _added(now, rows, partition_by, folders)
        return replace(new, batches=now.batches | {writer: batch}) if writer is not None else new

    change_manifest(spark, path, add)
    return True


def lake_merged_scan(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the lake with all its fields; a field that a file lacks reads as null."""
    path = path.rstrip("/")
    manifest = read_manifest(spark, path)
    return scan(spark, path, manifest) if manifest else spark.read.option("mergeSchema", "true").parquet(path)


def partition_values(spark: SparkSession, path: str) -> list[str]:
    """The lake's partition values as text, from the manifest alone; null is left out."""
    manifest = read_manifest(spark, path.rstrip("/")) or Manifest()
    found = {part.split("=", 1)[1] for p in manifest.paths for part in p.split("/")[1:2]}
    return sorted(found - {"__HIVE_DEFAULT_PARTITION__"})


def _one_of(column: str, values: list) -> Column:
    """``column`` equals one of ``values``, null included."""
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def missing_rows(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """The ``rows`` whose key tuple the lake lacks, nulls being equal; staged in the checkpoint folder.

    Only the key columns are read, and only in the partitions that ``rows`` belong to.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    checkpoint_root(spark)
    lake, manifest = lake_merged_scan(spark, path), read_manifest(spark, path)
    column = manifest.partition.split()[0] if manifest and manifest.partition else None
    if column in rows.columns:
        rows = rows.checkpoint()
        lake = lake.where(_one_of(column, [r[0] for r in rows.select(column).distinct().collect()]))
    held = lake.select(*[F.col(k).alias(f"_old_{k}") for k in keys])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys])
    return rows.join(held, same, "left_anti").checkpoint()


def backfill_lake(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> int:
    """Append to the lake only rows whose key tuple is not there yet; returns rows added.

    A rerun adds nothing; rows repeated within ``rows`` are added once.
    """
    missing = missing_rows(rows.dropDuplicates(keys), path, keys)
    added = missing.count()
    if added:
        manifest = read_manifest(spark, path.rstrip("/"))
        append_lake(missing, path, manifest.partition.split()[0] if manifest and manifest.partition else None)
    return added


def merge_lake(changes: DataFrame, path: str, keys: list[str], bucket: str, writer: str | None = None, batch: int | None = None) -> bool:
    """Replace or add the row of each key in ``changes``, in one step; the lake holds one row per key.

    ``bucket`` is a column of ``changes`` that follows from the keys. Only buckets that
    ``changes`` touch are read and written again. ``changes`` hold a key once.
    """
    spark, path = changes.sparkSession, path.rstrip("/")
    now = read_manifest(spark, path) or Manifest()
    if _batch_done(now, writer, batch):
        return False
    touched = [r[0] for r in changes.select(bucket).distinct().collect()]
    rows = changes.withColumn("_new", F.lit(True))
    if now.paths:
        held = scan(spark, path, now).where(_one_of(bucket, touched)).withColumn("_new", F.lit(False))
        rows = rows.unionByName(held, allowMissingColumns=True)
    columns = [c for c in changes.columns if c not in keys]
    latest = F.max_by(F.struct(*columns), "_new").alias("row")
    current = rows.groupBy(*keys).agg(latest).select(*keys, "row.*").select(*changes.columns)
    folders = write_part(current.repartition(bucket), path, bucket)
    # Folders of the same bucket are replaced; the manifest names them by value.
    values = {f.split("/")[1] for f in folders}
    gone = {p for p in now.paths if p.split("/")[1] in values}

    def swap(newest: Manifest) -> Manifest:
        if newest.version != now.version:
            raise RuntimeError("another job changed this keyed table meanwhile; run the batch again")
        new = _added(newest, current, bucket, folders, gone)
        return replace(new, batches=newest.batches | {writer: batch}) if writer is not None else new

    change_manifest(spark, path, swap)
    return True


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Write each row straight to the open file of its partition value.

    Otherwise a task first sorts all its rows by that value, in memory that follows the
    size of the file. Beyond ``OPEN_FILES`` values the rest is still sorted.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _totals(rows: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """(by, rows, digest) to tell whether two sets of rows are the same."""
    digest = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return rows.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest"), F.count_distinct("file").alias("files"))


def compact_lake(spark: SparkSession, path: str, partition: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the lake into few files per value of ``partition``; (partition, rows, files_before, files_after).

    A value gets one file, or as many as its present size holds ``file_bytes``. The
    new files replace the old ones only when both hold the same rows.
    """
    path = path.rstrip("/")
    manifest = read_manifest(spark, path)
    column = manifest.partition.split()[0] if manifest.partition else None
    if column != partition:
        raise ValueError(f"{path} is divided by {column}, not by {partition}")
    columns = [partition, *manifest.fields.fieldNames()]
    old = scan(spark, path, manifest, with_file=True)
    sizes = (
        spark.read.schema(f"{manifest.partition}, part string").option("basePath", path).parquet(*[f"{path}/{p}" for p in manifest.paths])
        .select(partition, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).distinct()
        .groupBy(partition).agg(F.greatest(F.lit(1), F.floor(F.sum("size") / file_bytes)).cast("int").alias("slots"))
    )
    sizes = sizes.checkpoint()
    total = sizes.agg(F.sum("slots").alias("slots")).first().slots or 1
    # One row per partition value; rows find their file by where they were before.
    slots = F.broadcast(sizes.select(F.col(partition).alias("_value"), "slots"))
    slot = F.pmod(F.xxhash64("file", "row_index"), "slots")
    dealt = old.join(slots, F.col(partition).eqNullSafe(F.col("_value"))).withColumn("_slot", slot).repartition(total, partition, "_slot").select(*columns)
    with _unsorted_writes(spark):
        folders = write_part(dealt, path, partition)
    new = scan(spark, path, replace(manifest, paths=folders), with_file=True)
    before, after = (_totals(rows, partition, columns).checkpoint() for rows in (old, new))
    both = before.alias("b").join(after.alias("a"), F.col(f"b.{partition}").eqNullSafe(F.col(f"a.{partition}")), "full")
    equal = F.col("b.rows").eqNullSafe(F.col("a.rows")) & F.col("b.digest").eqNullSafe(F.col("a.digest"))
    if not both.where(~equal).isEmpty():
        raise RuntimeError(f"compaction of {path} changed rows; the old files stay")
    change_manifest(spark, path, lambda now: _added(now, dealt, partition, folders, set(manifest.paths)))
    return both.select(f"b.{partition}", "b.rows", F.col("b.files").alias("files_before"), F.col("a.files").alias("files_after"))


def _relative(file: str) -> str:
    return file[file.rindex("/part=") + 1 :]


def erase_rows(spark: SparkSession, path: str, column: str, values: DataFrame) -> DataFrame:
    """Remove every row whose ``column`` equals a row of ``values`` (of that one column); (column, rows_removed).

    Only files that hold such rows are written again; the swap is one step. Old
    files go as ``manifest.remove_superseded`` describes. Null never matches.
    """
    path = path.rstrip("/")
    checkpoint_root(spark)
    manifest = read_manifest(spark, path)
    values = values.select(column).where(F.col(column).isNotNull()).distinct()
    partition = manifest.partition.split()[0] if manifest.partition else None
    found = scan(spark, path, manifest, with_file=True).select(column, "file").join(values, column, "left_semi")
    hits = found.groupBy(column, "file").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    files = {_relative(r.file) for r in hits.select("file").distinct().collect()}
    if files:
        touched = replace(manifest, paths=tuple(sorted(files)))
        before = scan(spark, path, touched, with_file=True)
        # A file belongs to one partition value, so rows rewritten where they are read fill no more files than before.
        rest = before.join(values, column, "left_anti").drop("file", "row_index")
        with _unsorted_writes(spark):
            folders = write_part(rest, path, partition)
        kept = scan(spark, path, replace(manifest, paths=folders))
        removed = hits.agg(F.sum("n").alias("n")).first().n
        if before.select(F.count(F.lit(1)) - removed).first()[0] != kept.count() or not kept.join(values, column, "left_semi").isEmpty():
            raise RuntimeError(f"erasure in {path} lost or kept rows it should not have; the old files stay")
        folders_hit = {f.rsplit("/", 1)[0] for f in files}
        gone = {p for p in manifest.paths if p in files or p in folders_hit}
        whole = scan(spark, path, replace(manifest, paths=tuple(sorted(gone - files))), with_file=True)
        beside = {_relative(r.file) for r in whole.select("file").distinct().collect()} - files if gone - files else set()
        change_manifest(spark, path, lambda now: _added(now, rest, partition, folders + tuple(sorted(beside)), gone, files))
    remove_superseded(spark, path)
    return hits.groupBy(column).agg(F.sum("n").alias("rows_removed"))


def erase_everywhere(spark: SparkSession, stores: dict[str, str], column: str, values: DataFrame) -> DataFrame:
    """Erase the rows of ``values`` from several lakes; (store, column, rows_removed) for each value and store, 0 included.

    ``stores`` names each lake's folder.
    """
    values = values.select(column).where(F.col(column).isNotNull()).distinct().checkpoint()
    removed = [erase_rows(spark, path, column, values).withColumn("store", F.lit(name)) for name, path in stores.items()]
    asked = values.withColumn("store", F.explode(F.array(*map(F.lit, stores))))
    return asked.join(reduce(DataFrame.unionByName, removed), ["store", column], "left").fillna(0, ["rows_removed"])
