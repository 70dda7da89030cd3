"""SimHash near-duplicates found through deletion-variant signatures.

A 64-bit fingerprint is cut into two halves. Fingerprints that differ in at most
three bits have one half that differs in at most one, so both own an equal
variant of that half: the half with the same one bit position blanked out.
Variants are indexed, equal ones meet in an equality join, and each meeting is
verified on the full fingerprints.

Only distinct fingerprints are indexed, so copies cost nothing. A variant shared
by very many fingerprints is cut into blocks, and each pair of blocks is verified
in a task of its own; tasks emit one link per member (to the smallest member it
is connected with), never all pairs.

Defined results: a null or blank text has no word and gets fingerprint zero, which
links like any other; repeated rows share a fingerprint; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components
from basketflow.session import checkpoint_root

BLOCK = 2000


def fingerprint_text(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The unsigned SimHash of the text's word shingles, A-Z lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams: Iterator[bytes] = iter([b" ".join(words)])
        total = 1
    else:
        grams = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
        total = len(words) - shingle + 1
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, 65536):
        size = min(65536, total - start)
        hashes = np.fromiter((digest(next(grams), seed) for _ in range(size)), np.uint64, size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with a ``simhash`` column, the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_text(t, shingle, seed) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("simhash", simhash(F.col(text_col)))


def _small_groups(group: np.ndarray, prints: np.ndarray, longest: int, distance: int) -> np.ndarray:
    """Smallest connected row of each row, for many short groups at once."""
    left, right = [], []
    for gap in range(1, longest):
        near = (group[gap:] == group[:-gap]) & (np.bitwise_count(prints[gap:] ^ prints[:-gap]) <= distance)
        at = np.flatnonzero(near)
        left.append(at)
        right.append(at + gap)
    a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (left, right))
    label = np.arange(len(prints))
    while len(a):
        low = np.minimum(label[a], label[b])
        if np.array_equal(low, label[a]) and np.array_equal(low, label[b]):
            break
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
    return label


def _large_group(prints: np.ndarray, distance: int) -> np.ndarray:
    """The same for one long group: each row is compared once with all rows not yet reached."""
    label = np.full(len(prints), -1)
    rest = np.arange(len(prints))
    while len(rest):
        root, waiting, rest = rest[0], [rest[0]], rest[1:]
        label[root] = root
        while waiting and len(rest):
            near = np.bitwise_count(prints[rest] ^ prints[waiting.pop()]) <= distance
            label[rest[near]] = root
            waiting.extend(rest[near])
            rest = rest[~near]
    return label


def _verified(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links between members of equal (variant, block) groups; rows arrive sorted by group."""

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(keys)])
        group = np.repeat(np.arange(len(starts)), sizes)
        label = np.arange(len(prints))
        short = (sizes <= 64)[group]
        if short.any():
            rows = np.flatnonzero(short)
            label[rows] = rows[_small_groups(group[rows], prints[rows], int(sizes[sizes <= 64].max()), distance)]
        for g in np.flatnonzero(sizes > 64):
            rows = slice(starts[g], starts[g] + sizes[g])
            label[rows] = starts[g] + _large_group(prints[rows], distance)
        found = np.flatnonzero(label != np.arange(len(label)))
        pairs = np.unique(np.stack([prints[found].view(np.int64), prints[label[found]].view(np.int64)], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    held_keys, held_prints = np.empty((0, 2), np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.stack([batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)], axis=1)
        keys = np.concatenate([held_keys, keys])
        prints = np.concatenate([held_prints, batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)])
        if not len(keys):
            continue
        # The last group may go on in the next batch.
        cut = len(keys) - int(np.argmin((keys[::-1] == keys[-1]).all(axis=1))) if (keys != keys[-1]).any() else 0
        held_keys, held_prints = keys[cut:], prints[cut:]
        if cut:
            yield links(keys[:cut], prints[:cut])
    if len(held_keys):
        yield links(held_keys, held_prints)


def fingerprint_links(prints: DataFrame, distance: int = 3, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct ``simhash`` values within ``distance`` bits.

    Two halves leave one with at most one differing bit only up to three bits
    in all, so ``distance`` may not exceed 3.
    """
    if not 0 <= distance <= 3:
        raise ValueError("two segments serve distances from 0 to 3")
    # Segment i div 32 with its bit i mod 32 blanked, tagged with i.
    variant = F.expr(
        "(CAST(i AS BIGINT) << 32) | (IF(i < 32, simhash, simhash >>> 32) & 4294967295L & ~(1L << (i % 32)))"
    )
    variants = (
        prints.select("simhash").distinct()
        .select("simhash", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("i"))
        .select("simhash", variant.alias("variant"))
    )
    shared = variants.groupBy("variant").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / F.lit(block)).cast("long")
    own = F.pmod(F.xxhash64("simhash"), F.col("blocks"))
    # Spark plans with the size of the fingerprints, not of their 64 variants each, and
    # would send all variants through the driver as one broadcast; a merge join never does.
    met = (
        variants.join(shared.hint("merge"), "variant")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("variant", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("pair"), "simhash")
    )
    return (
        met.repartition("variant", "pair")
        .sortWithinPartitions("variant", "pair")
        .mapInArrow(lambda batches: _verified(batches, distance), "a long, b long")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3, seed: int = 42
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the smallest id, which names the component.

    Rows without an id are judged by nothing and stay.
    """
    dropped = (
        near_duplicates(docs, id_col, text_col, shingle, distance, seed)
        .where("id <> component").select(F.col("id").alias(id_col)).distinct()
    )
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3, seed: int = 42
) -> DataFrame:
    """(id, simhash, component) per input row; the component is the smallest id it is linked with.

    Fingerprints are computed once and checkpointed. A component whose ids are
    all null has a null component.
    """
    checkpoint_root(docs.sparkSession)
    prints = add_fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", shingle, seed).drop("text").checkpoint()
    distinct = prints.groupBy("simhash").agg(F.min("id").alias("low"))
    nodes = connected_components(fingerprint_links(distinct, distance))
    labelled = (
        distinct.join(nodes, distinct.simhash == nodes.node, "left")
        .select("simhash", "low", F.coalesce("component", "simhash").alias("root"))
        .checkpoint()
    )
    smallest = labelled.groupBy("root").agg(F.min("low").alias("component"))
    return prints.join(labelled.select("simhash", "root").join(smallest, "root").drop("root"), "simhash").select("id", "simhash", "component")
