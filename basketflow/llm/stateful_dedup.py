"""Exact deduplication as a stream over disk-backed keyed state.

Documents arrive as a stream of (digest, identifier, content locator). The state
store keeps one entry per digest for ever -- the winning identifier, the locator
of its text and how many copies arrived -- in RocksDB, so it spills to disk and
survives restarts. A digest seen twice is a hit, and hits count as copies only
after their full texts compare equal; texts that merely share a digest stay apart.

Rows of one hot text collapse in the map-side half of the streaming aggregate,
so no task receives all copies of a text.

Defined results: a null text counts as empty; a null identifier loses against any
other; fully repeated rows are copies of each other, and exactly one is kept; an
empty input gives an empty result. Any further columns travel inside one struct,
so their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.session import work_dir

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each store would otherwise reserve several megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _stage(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column], path: str) -> DataFrame:
    """Write the arriving rows once; ``row`` then locates a text for good."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        digest(text).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).dropFields(text_col).alias("rest")
        if len(docs.columns) > 1
        else F.lit(None).cast("int").alias("rest"),
    ).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _retained(spark: SparkSession, staged: DataFrame, folder: str, bytes_per_trigger: int) -> DataFrame:
    """Stream the staged rows through the keyed state; one (digest, held, copies) row per digest."""
    arrivals = (
        spark.readStream.schema(staged.schema)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(f"{folder}/arrivals")
    )
    state = arrivals.groupBy("digest").agg(
        F.max(F.struct("id", "row")).alias("held"), F.count(F.lit(1)).alias("copies")
    )

    def write(updates: DataFrame, batch: int) -> None:
        updates.write.mode("overwrite").parquet(f"{folder}/retained/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (
            state.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .foreachBatch(write)
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    schema = "digest binary, held struct<id:{},row:bigint>, copies bigint, batch int".format(
        staged.schema["id"].dataType.simpleString()
    )
    # Both values only grow from one micro-batch to the next, so their maximum is the current state.
    return (
        spark.read.schema(schema)
        .parquet(f"{folder}/retained")
        .groupBy("digest")
        .agg(F.max("held").alias("held"), F.max("copies").alias("copies"))
    )


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256_digest,
    bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """One row per input row: ``id``, ``digest``, ``held`` (winner's id and row), ``copies``, ``kept``, ``rest``.

    The copy with the largest identifier wins. ``rest`` holds the input's columns
    except the text, and ``row`` finds the text again in the staged table.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "exact-dedup")
    staged = _stage(docs, id_col, text_col, digest, f"{folder}/arrivals")
    if staged.isEmpty():
        held = F.struct("id", "row")
        return staged.select("id", "row", "digest", held.alias("held"), F.lit(1).cast("long").alias("copies"), F.lit(True).alias("kept"), "text", "rest")
    retained = _retained(spark, staged, folder, bytes_per_trigger)
    # The full-byte check: texts of one digest are equal when the smallest is the largest.
    texts = staged.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    clashing = texts.where(F.col("low") != F.col("high")).select("digest").checkpoint()
    if clashing.isEmpty():
        found = staged.join(retained, "digest")
    else:
        apart = (
            staged.join(clashing, "digest", "left_semi")
            .groupBy("digest", "text")
            .agg(F.max(F.struct("id", "row")).alias("held"), F.count(F.lit(1)).alias("copies"))
        )
        columns = ["digest", "id", "text", "row", "rest", "held", "copies"]
        found = (
            staged.join(clashing, "digest", "left_anti").join(retained, "digest").select(columns)
            .unionByName(staged.join(apart, ["digest", "text"]).select(columns))
        )
    return found.select("id", "row", "digest", "held", "copies", (F.col("row") == F.col("held.row")).alias("kept"), "text", "rest")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, columns unchanged (a null text comes back empty)."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept")
    return kept.select(*[F.col("text").alias(c) if c == text_col else F.col("rest").getField(c).alias(c) for c in docs.columns])
