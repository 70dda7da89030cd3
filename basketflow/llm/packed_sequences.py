"""Training sequences of fixed length packed from tokenized documents.

Every document becomes its token ids and an end mark. Only documents longer than
a sequence are cut; the pieces are then placed by the best-fit search of
``packing``, which sees nothing but the number of pieces of each length. Every
piece keeps its ids, so the ids of a sequence are those of its pieces by offset.

Defined results: a null or blank text is one piece that holds the end mark alone;
repeated rows are packed like any other; an empty table packs nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.packing import Places, plan_bins
from basketflow.llm.token_ids import WordIds
from basketflow.session import work_dir

RANK_BUCKETS = 1024


def token_pieces(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", size: int = 4096, end_id: int = 1) -> DataFrame:
    """(id, piece, start, length, ids) of every document's pieces; ``start`` counts the ids before it.

    ``ids`` holds the token ids as little-endian 32-bit numbers.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(spec.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = words.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc, piece, at // 4, len(part) // 4, part))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids binary")


def place_pieces(pieces: DataFrame, size: int = 4096, budget: int = 20_000) -> DataFrame:
    """``pieces`` (id, piece, start, length, ids) with their ``sequence_id`` and ``offset``.

    Pieces of one length are numbered in buckets, so a length that very many
    share is never sorted in one task. They are written as Parquet first, so that
    counting the lengths does not read the ids.
    """
    spark = pieces.sparkSession
    folder = work_dir(spark, "packing")
    pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "piece"), F.lit(RANK_BUCKETS))).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    sizes = pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``size`` rows
        counts[row.length] = row.n
    places = Places(plan_bins(counts, size, budget))

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("length", "bucket").orderBy("id", "piece", "start", "ids")
    first = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return (
        pieces.join(first, ["length", "bucket"])
        .withColumn("place", place("length", F.col("first") + F.row_number().over(inside) - 1))
        .select("id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
    )
