"""Document fingerprints by winnowing, in DataFrame expressions alone.

Every run of ``GRAM`` bytes is hashed; of each window of ``WINDOW`` neighbouring
hashes the smallest is kept, the rightmost of equal ones, together with its place.
Two texts that share ``GRAM + WINDOW - 1`` bytes therefore share a fingerprint.

A hash and its place are packed into one number whose order is that of the hash,
then of the place from the right, so the minimum over a window follows from a few
minima over windows half as long.

Defined results: a null text counts as empty; a text shorter than a gram is one
gram; equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


GRAM = 16
DOUBLINGS = 5
WINDOW = 2**DOUBLINGS
REACH = GRAM + 2 * (WINDOW - 1)


def _prints(data: str) -> str:
    """SQL of the packed hashes kept for the bytes that ``data`` gives."""
    steps = ", ".join(str(2**i) for i in range(DOUBLINGS))
    return f"""
        transform(array({data}), data ->
          array_distinct(slice(
            aggregate(
              array({steps}),
              transform(
                sequence(1, greatest(length(data) - {GRAM - 1}, 1)),
                i -> ((xxhash64(substring(data, i, {GRAM})) & 2147483647L) << 32) | (4294967295L - i)),
              (hashes, step) -> zip_with(hashes, slice(hashes, step + 1, size(hashes)), (a, b) -> least(a, b))),
            1, greatest(length(data) - {GRAM - 1} - {WINDOW - 1}, 1))))[0]
    """


def fingerprint(text: str) -> Column:
    """array<long> of the packed hashes kept for windows of ``WINDOW`` grams, in text order."""
    return F.expr(_prints(f"CAST(coalesce({text}, '') AS BINARY)"))


def joined_fingerprint(joined: str, cut: str, head_prints: str, tail_prints: str) -> Column:
    """Fingerprint of ``joined``, whose first ``cut`` bytes begin one text and whose others begin another.

    The prints of both texts hold wherever all windows over a gram lie in the
    shared bytes; only the grams around the seam and at the end are hashed anew.
    """
    data, place = f"CAST({joined} AS BINARY)", "(4294967294L - (p & 4294967295L))"
    rest = f"(octet_length({joined}) - {cut})"
    seam, end = f"({cut} - {REACH - 1})", f"(octet_length({joined}) - {REACH - 1})"
    span, low = GRAM + WINDOW - 1, WINDOW - 1
    return F.expr(f"""
        CASE WHEN {cut} < {2 * REACH} OR {rest} < {2 * REACH} THEN {_prints(data)}
        ELSE concat(
          filter({head_prints}, p -> {place} <= {cut} - {span}),
          transform(
            filter({_prints(f"substring({data}, {seam} + 1, {2 * (REACH - 1)})")}, p -> {place} BETWEEN {low} AND {low + REACH - 2}),
            p -> p - {seam}),
          transform(filter({tail_prints}, p -> {place} BETWEEN {low} AND {rest} - {span}), p -> p - {cut}),
          transform(filter({_prints(f"substring({data}, {end} + 1, {REACH - 1})")}, p -> {place} >= {low}), p -> p - {end}))
        END
    """)


def as_text(prints: Column) -> Column:
    """``hash@place`` of each kept gram, places from 0 in bytes."""
    return F.array_join(
        F.transform(prints, lambda p: F.concat(F.lower(F.hex(F.shiftright(p, 32))), F.lit("@"), (F.lit(4294967294) - p.bitwiseAND(F.lit(4294967295))).cast("string"))), " "
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct hashes of both texts that both have."""
    left, right = (F.array_distinct(F.transform(x, lambda p: F.shiftright(p, 32))) for x in (a, b))
    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(left, right))


def with_next(docs: DataFrame) -> DataFrame:
    """(id, text) with ``next``, the text of the next smaller id, and the fingerprints of both.

    The smallest id gets the text of the largest.

    Ids are dealt into families of neighbours. A family's smallest id finds its
    successor among the families' largest ids, themselves dealt into larger
    families, so the one window without a key sees a row per 131,072 ids.
    """
    place = F.coalesce(F.col("id"), F.lit(-(2**63)))
    docs = docs.withColumn("family", F.shiftright(place, 7))
    heads = docs.groupBy("family").agg(F.max_by("text", place).alias("top")).withColumn("clan", F.shiftright("family", 10))
    clans = heads.groupBy("clan").agg(F.max_by("top", "family").alias("top"))
    below = F.lag(F.struct("top")).over(Window.orderBy("clan"))
    first = F.last(F.struct("top")).over(Window.orderBy("clan").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    clans = clans.select("clan", F.coalesce(below, first).alias("outside"))
    inside = F.lag(F.struct("top")).over(Window.partitionBy("clan").orderBy("family"))
    heads = heads.select("family", "clan", inside.alias("inside")).join(clans, "clan").select("family", F.coalesce("inside", "outside")["top"].alias("outer"))
    near = F.lag(F.struct("text", "prints")).over(Window.partitionBy("family").orderBy("id", "text"))
    return (
        docs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "family")
        .withColumn("prints", fingerprint("text"))
        .withColumn("near", near)
        .join(heads, "family")
        .select(
            "id", "text", "prints",
            F.when(F.col("near").isNull(), F.col("outer")).otherwise(F.col("near.text")).alias("next"),
            F.when(F.col("near").isNull(), fingerprint("outer")).otherwise(F.col("near.prints")).alias("next_prints"),
        )
    )
