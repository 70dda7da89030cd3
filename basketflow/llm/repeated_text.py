"""Removal of long strings that already occurred earlier in the corpus.

Each byte covered by a ``length``-byte string that also starts earlier -- in a
document with a smaller identifier, or before in the same one -- is removed.

Every string of that length is filed under an anchor, the smallest hash among its
32-byte grams, so equal strings meet under equal anchors wherever they occur.
Neighbouring strings mostly share their anchor and travel as one stretch, of which
only digests cross the network. Of equal stretches the earliest stays and the others
are covered. Where different stretches share an anchor, as at the edges of a passage
that many documents hold, the earliest of each kind is split into steps of eight
strings, and steps that still differ into single strings. Steps are filed under the
bytes that all their strings have in common, so a passage in very many documents
spreads over tasks, and the work grows with the text, not with pairs of documents.

Defined results: a null text counts as empty; texts shorter than ``length`` keep
all bytes unless they lie in no such string; rows that share an identifier are one
document's rows and keep strings that start at the same place; rows without an
identifier keep their whole text and cover nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.session import checkpoint_root

GRAM = 32
CHUNK = 1 << 20
STEP = 8
#: A unit is a run of neighbouring strings: ``size`` bytes from ``start``. ``at`` is the
#: place of its anchor from there. Bytes already known to be covered have no digest.
UNIT = "key long, digest long, id long, start long, size long, at int"


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def stretches(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, start, size, at) of the stretches that together hold every ``length``-byte string once."""
    found = [(np.empty(0, np.int64),) * 4]
    for base in range(0, max(0, len(data) - length + 1), CHUNK):
        grams = np.frombuffer(data[base : base + CHUNK + length - 1], np.uint8).astype(np.uint64) + np.uint64(1)
        factor = 0x9E3779B97F4A7C15
        for i in range(5):
            grams = grams[: -(1 << i)] * np.uint64(factor) + grams[1 << i :]
            factor = factor * factor % (1 << 64)
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        # Hash in the upper bits, place in the lower ones: the leftmost of equal hashes is the anchor.
        packed = (grams & np.uint64(0xFFFFFFFFFFE00000)) | np.arange(len(grams), dtype=np.uint64)
        anchor = _window_min(packed, length - GRAM + 1)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        size = np.diff(np.r_[first, len(anchor)]) + length - 1
        place = (anchor[first] & np.uint64(0x1FFFFF)).astype(np.int64)
        found.append(((anchor[first] >> np.uint64(21)).astype(np.int64), base + first, size, place - first))
    return tuple(np.concatenate(x) for x in zip(*found))


def _steps(part: bytes, at: int, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(key, digest, start, size) of a stretch in steps of eight strings, counted from its anchor."""
    last = len(part) - length
    for right in range(at % STEP, last + STEP, STEP):
        low, high = max(0, right - STEP + 1), min(last, right)
        common = part[right : right - STEP + 1 + length]
        yield xxhash.xxh3_64_intdigest(common, right - at & 0xFFFF), xxhash.xxh3_64_intdigest(part[low : high + length]), low, high + length - low


def _strings(part: bytes, at: int, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(key, digest, start, size) of every single string."""
    for low in range(len(part) - length + 1):
        string = part[low : low + length]
        yield xxhash.xxh3_64_intdigest(string), xxhash.xxh3_64_intdigest(string, 1), low, length


def _units(key: np.ndarray, digest: np.ndarray, doc: np.ndarray, start: np.ndarray, size: np.ndarray, at: np.ndarray, covered: np.ndarray) -> pa.RecordBatch:
    """The units of one batch: of equal ones the earliest; all covered bytes as maximal runs."""
    order = np.lexsort((start, doc, digest, key, covered))
    key, digest, doc, start, size, at, covered = (x[order] for x in (key, digest, doc, start, size, at, covered))
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (digest[1:] != digest[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    covered |= (doc != doc[first]) | (start != start[first])
    runs = np.flatnonzero(covered)
    runs = runs[np.lexsort((start[runs], doc[runs]))]
    ids, low, high = doc[runs], start[runs], start[runs] + size[runs]
    if len(runs):
        # Ends only grow within a document once each is raised to those before it.
        group = np.cumsum(np.r_[0, ids[1:] != ids[:-1]])
        shift = group * (int(high.max()) + 1)
        reach = np.maximum.accumulate(high + shift) - shift
        begin = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (low[1:] > reach[:-1])])
        ids, low, high = ids[begin], low[begin], reach[np.r_[begin[1:] - 1, len(reach) - 1]]
    own = ~covered
    none = np.zeros(len(ids), np.int64)
    columns = {
        "key": np.r_[key[own], ids], "digest": pa.array(np.r_[digest[own], none], mask=np.r_[np.zeros(own.sum(), bool), np.ones(len(ids), bool)]),
        "id": np.r_[doc[own], ids], "start": np.r_[start[own], low], "size": np.r_[size[own], high - low], "at": np.r_[at[own], none].astype(np.int32),
    }
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _file(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The stretches of (id, data) rows, filed under their anchors."""
    for batch in batches:
        found, digests = [], []
        for data in batch["data"]:
            data = data.as_py()
            found.append(stretches(data, length))
            view = memoryview(data)
            digests.extend(xxhash.xxh3_64_intdigest(view[a : a + n]) for a, n in zip(found[-1][1].tolist(), found[-1][2].tolist()))
        if found:
            anchor, start, size, at = (np.concatenate(x) for x in zip(*found))
            doc = np.repeat(batch["id"].to_numpy(), [len(f[0]) for f in found])
            yield _units(anchor, np.array(digests, np.uint64).view(np.int64), doc, start, size, at, np.zeros(len(doc), bool))


def _split(batches: Iterator[pa.RecordBatch], length: int, pieces: Callable[[bytes, int, int], Iterator[tuple]]) -> Iterator[pa.RecordBatch]:
    """Open units, which come with their bytes as ``part``, in smaller ``pieces``; covered bytes pass through."""
    for batch in batches:
        key, digest, doc, start, size, covered = [], [], [], [], [], []
        for i, begin, n, at, part in zip(*(batch[c].to_pylist() for c in ("id", "start", "size", "at", "part"))):
            for k, d, low, bytes_long in pieces(part, at, length) if part is not None else ((0, 0, 0, n),):
                key.append(k), digest.append(d), doc.append(i), start.append(begin + low), size.append(bytes_long), covered.append(part is None)
        hashes = (np.array(x, np.uint64).view(np.int64) for x in (key, digest))
        yield _units(*hashes, *(np.array(x, np.int64) for x in (doc, start, size)), np.zeros(len(doc), np.int64), np.array(covered, bool))


def _settle(units: DataFrame) -> DataFrame:
    """Units that an earlier equal one covers, and ``open`` ones: the earliest of each kind where kinds share a key."""
    alike = Window.partitionBy("key", "digest").orderBy("id", "start")
    key = Window.partitionBy("key")
    seen = units.repartition("key").withColumn("first", F.first(F.struct("id", "start")).over(alike))
    mixed = seen.withColumn("mixed", F.min("digest").over(key) != F.max("digest").over(key))
    covered = F.col("digest").isNull() | (F.struct("id", "start") != F.col("first"))
    return mixed.where(covered | F.col("mixed")).select("id", "start", "size", "at", (~covered).alias("open"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) per document; ``kept`` is the text that stays, as bytes.

    Identifiers are whole numbers; ``length`` is at least 64.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    everything = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    # Filtered before the shuffle, so that every join on the identifier reads the same one.
    texts = everything.where(F.col("id").isNotNull())
    # A text that an earlier document repeats whole is covered whole; only its first copy is searched.
    digests = texts.where(F.length("data") >= length).select("id", F.sha2("data", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = digests.join(firsts, "digest").where("id > first").select("id").distinct().checkpoint()
    by_id = texts.repartition(parts, "id")
    # An anti join would move below the shuffle of the texts and make a second one.
    flagged = by_id.join(copies.withColumn("copy", F.lit(True)), "id", "left").withColumn("copy", F.coalesce("copy", F.lit(False)))
    single = flagged.where(~F.col("copy")).select("id", "data")

    covered = _settle(single.mapInArrow(lambda batches: _file(batches, length), UNIT))
    for pieces in (_steps, _strings):
        part = F.when(F.col("open"), F.expr("substring(data, CAST(start AS INT) + 1, CAST(size AS INT))"))
        with_bytes = covered.join(by_id, "id").select("id", "start", "size", "at", part.alias("part"))
        covered = _settle(with_bytes.mapInArrow(lambda batches, pieces=pieces: _split(batches, length, pieces), UNIT))
    runs = covered.where(~F.col("open")).groupBy("id").agg(F.collect_set(F.struct(F.col("start").alias("low"), (F.col("start") + F.col("size")).alias("high"))).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, data, copy, found in zip(batch["id"], batch["data"], batch["copy"], batch["runs"]):
                if copy:
                    rows.append((doc, len(data), len(data), 1, b""))
                    continue
                kept, at, removed, spans = [], 0, 0, 0
                for low, high in sorted((r["low"], r["high"]) for r in found) if found is not None else ():
                    if low > at or not spans:
                        kept.append(data[at:low])
                        spans += 1
                        at = low
                    removed += max(0, high - at)
                    at = max(at, high)
                rows.append((doc, len(data), removed, spans, b"".join([*kept, data[at:]])))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"id": "Int64"})

    marked = flagged.join(runs, "id", "left")
    unnamed = everything.where(F.col("id").isNull()).withColumn("copy", F.lit(False))
    return marked.unionByName(unnamed, allowMissingColumns=True).mapInPandas(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
