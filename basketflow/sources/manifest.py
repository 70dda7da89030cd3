"""Lake folders that streams and batch jobs write together: a manifest names the live files.

Every write puts its rows into a new folder ``part=<id>``, divided by one partition
column, and then publishes the next version of the manifest, a small JSON file.
Readers follow the newest version, so they see whole writes only; a rewrite swaps
old folders for new ones in one step, and a reader that began before it finishes on
the old files.

The manifest also holds the lake's merged schema, so that reading a lake opens no
file footers, and the last batch of every stream that writes to it, so that a retried
batch adds nothing and a new stream never touches what an older one wrote.

Its size follows the number of live folders, one per write and partition value;
``lake.compact_lake`` brings that down to one per partition value.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"
PART = "part"

#: Part folders that this process has written; no others are ever removed.
_written: set[str] = set()


@dataclass(frozen=True)
class Manifest:
    """One version of a lake: its live folders or files, and replaced ones that still exist, oldest first."""

    version: int = 0
    fields: T.StructType = field(default_factory=T.StructType)
    partition: str | None = None
    paths: tuple[str, ...] = ()
    batches: dict[str, int] = field(default_factory=dict)
    superseded: tuple[str, ...] = ()

    def to_json(self) -> str:
        held = {name: getattr(self, name) for name in ("partition", "paths", "batches", "superseded")}
        return json.dumps(held | {"fields": self.fields.jsonValue()}, ensure_ascii=False)

    @staticmethod
    def from_json(version: int, text: str) -> Manifest:
        held = json.loads(text)
        return Manifest(version, T.StructType.fromJson(held["fields"]), held["partition"], tuple(held["paths"]), held["batches"], tuple(held["superseded"]))

    def with_fields(self, fields: T.StructType) -> Manifest:
        """Fields new to the lake are added; a known field must keep its type."""
        known = {f.name: f for f in self.fields}
        for f in fields:
            if f.name in known and known[f.name].dataType != f.dataType:
                raise ValueError(f"field {f.name} is {known[f.name].dataType.simpleString()} in this lake, not {f.dataType.simpleString()}")
        return replace(self, fields=T.StructType([*self.fields, *(T.StructField(f.name, f.dataType) for f in fields if f.name not in known)]))


def _place(spark: SparkSession, path: str):
    """(Hadoop file system, Hadoop path) of ``path``."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _names(spark: SparkSession, folder: str) -> list[str]:
    files, place = _place(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(place)] if files.exists(place) else []


def read_manifest(spark: SparkSession, path: str) -> Manifest | None:
    """The newest version of the lake's manifest; None for a folder that has none."""
    versions = [int(name[:-5]) for name in _names(spark, f"{path}/{MANIFEST}") if name.endswith(".json") and name[:-5].isdigit()]
    if not versions:
        return None
    files, place = _place(spark, f"{path}/{MANIFEST}/{max(versions):012d}.json")
    stream = files.open(place)
    try:
        return Manifest.from_json(max(versions), bytes(stream.readAllBytes()).decode())
    finally:
        stream.close()


def _publish(spark: SparkSession, path: str, manifest: Manifest) -> bool:
    """Write a version whole, then give it its name; False if another writer was faster."""
    jvm = spark._jvm
    files, target = _place(spark, f"{path}/{MANIFEST}/{manifest.version:012d}.json")
    _, draft = _place(spark, f"{path}/{MANIFEST}/{uuid.uuid4().hex}.draft")
    stream = files.create(draft, False)
    stream.write(bytearray(manifest.to_json().encode()))
    stream.close()
    never_replace = spark._sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    try:
        context.rename(files.makeQualified(draft), files.makeQualified(target), never_replace)
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
        files.delete(draft, False)
        return False


def change_manifest(spark: SparkSession, path: str, change: Callable[[Manifest], Manifest]) -> Manifest:
    """Publish ``change(newest version)`` as the next one, again from the start if another writer came first."""
    while True:
        now = read_manifest(spark, path) or Manifest()
        new = change(now)
        if new is now or _publish(spark, path, new := replace(new, version=now.version + 1)):
            return new


def write_part(rows: DataFrame, path: str, partition: str | None) -> tuple[str, ...]:
    """Write ``rows`` to a new part that no reader sees yet; returns its folders for the manifest."""
    spark, part = rows.sparkSession, f"{PART}={uuid.uuid4().hex}"
    _written.add(f"{path}/{part}")
    writer = rows.write.partitionBy(partition) if partition else rows.write
    writer.parquet(f"{path}/{part}")
    if not partition:
        return (part,)
    return tuple(f"{part}/{name}" for name in _names(spark, f"{path}/{part}") if name.startswith(f"{partition}="))


def data_fields(rows: DataFrame, partition: str | None) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema if f.name != partition])


def partition_field(rows: DataFrame, partition: str | None) -> str | None:
    return f"{partition} {rows.schema[partition].dataType.simpleString()}" if partition else None


def scan(spark: SparkSession, path: str, manifest: Manifest, with_file: bool = False) -> DataFrame:
    """The rows of one version of a lake, optionally with the ``file`` and ``row_index`` they come from."""
    kinds = T.StructType.fromDDL(manifest.partition) if manifest.partition else T.StructType()
    schema = T.StructType([*manifest.fields, *kinds])
    if not manifest.paths:
        rows = spark.createDataFrame([], schema)
        return rows.select("*", F.lit("").alias("file"), F.lit(0).alias("row_index")) if with_file else rows
    reader = spark.read.schema(schema.add(PART, "string")).option("basePath", path)
    rows = reader.parquet(*[f"{path}/{p}" for p in manifest.paths])
    if with_file:
        rows = rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row_index"))
    return rows.drop(PART)


def remove_superseded(spark: SparkSession, path: str, keep: int = 0) -> list[str]:
    """Remove replaced files that this process wrote, but for the ``keep`` newest, which readers may still be on.

    Returns the replaced files of other processes, for the storage's own clean-up.
    """
    old = (read_manifest(spark, path) or Manifest()).superseded
    old = old[: len(old) - keep]
    own = {p for p in old if f"{path}/{p.split('/')[0]}" in _written}
    for name in own:
        files, place = _place(spark, f"{path}/{name}")
        files.delete(place, True)
    if own:
        change_manifest(spark, path, lambda now: replace(now, superseded=tuple(p for p in now.superseded if p not in own)))
    return [f"{path}/{p}" for p in old if p not in own]
