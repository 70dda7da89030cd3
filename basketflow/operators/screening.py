"""Screens over time-ordered events that no single task has to hold: queue backlogs and store hops.

Both cut time into slices, work inside each slice, and carry a small summary of a
slice to the next, so one busy topic or account spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.time import floor_time, seconds_between
from basketflow.operators.audit import fold_name

INTERVALS_PER_SLICE = 4096


def stream_capacity(messages: DataFrame, outputs: DataFrame) -> DataFrame:
    """Whether each streaming output keeps up with its topic: largest load of a trigger, and what stays behind.

    ``messages`` have a topic and a timestamp; ``outputs`` are (output, topic,
    trigger_seconds, cap). At the end of every interval, as long as the trigger, its
    messages join the backlog and up to ``cap`` leave it.

    The backlog after an interval is the running sum of messages less caps, minus the
    lowest value that sum ever had; both are prefix aggregates, taken per slice and
    then over slices.
    """
    seconds = messages.groupBy("topic", F.floor(F.unix_micros("timestamp") / 1_000_000).alias("second")).agg(F.count(F.lit(1)).alias("n"))
    interval = F.floor(F.col("second") / F.col("trigger_seconds")).alias("interval")
    loads = (
        seconds.join(F.broadcast(outputs), "topic").groupBy("output", "cap", interval).agg(F.sum("n").alias("n"))
        .withColumn("slice", F.floor(F.col("interval") / INTERVALS_PER_SLICE))
    )
    inside = Window.partitionBy("output", "slice").orderBy("interval")
    # Levels are running sums less caps: before an interval's messages arrive, and after its cap has left.
    levels = loads.withColumn("sum", F.sum("n").over(inside)).withColumn("before", F.col("sum") - F.col("n") - F.col("cap") * F.col("interval"))
    levels = levels.withColumn("low", F.min("before").over(inside))
    earlier = Window.partitionBy("output").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = levels.groupBy("output", "slice").agg(F.sum("n").alias("total"), F.min("before").alias("slice_low"))
    slices = slices.withColumn("start", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    slices = slices.withColumn("lowest", F.min(F.col("start") + F.col("slice_low")).over(earlier)).drop("total", "slice_low")
    level = F.col("start") + F.col("sum") - F.col("cap") * (F.col("interval") + 1)
    backlog = F.greatest(F.lit(0), level - F.least("lowest", F.col("start") + F.col("low")))
    found = levels.join(slices, ["output", "slice"]).withColumn("backlog", backlog).groupBy("output").agg(
        F.sum("n").alias("messages"), F.max("n").alias("peak_messages"), F.max("backlog").alias("max_backlog"),
        F.max_by("backlog", "interval").alias("final_backlog"),
    )
    counts = ["messages", "peak_messages", "max_backlog", "final_backlog"]
    return outputs.join(found, "output", "left").fillna(0, counts).select("output", "topic", "trigger_seconds", "cap", *counts)


def store_hops(carts: DataFrame, minutes: int = 10) -> DataFrame:
    """Customers whose next cart came from another store within ``minutes``: a sign of a shared or stolen account.

    One row per customer with such a hop. Store names are compared without case and
    outer spaces; carts without customer, time or store are left out.
    """
    slice_seconds = max(3600, 60 * minutes)
    order = F.struct("timestamp", F.col("cart_id").isNotNull().alias("named"), "cart_id", "store")
    known = carts.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("location").isNotNull())
    rows = known.select("user_id", "cart_id", "timestamp", fold_name(F.col("location")).alias("store")).select(
        "user_id", floor_time("timestamp", slice_seconds).alias("slice"), order.alias("cart"), F.lit(True).alias("own")
    )
    # The last cart of a slice stands before the next slice's first; earlier slices are too long ago.
    last = rows.groupBy("user_id", "slice").agg(F.max("cart").alias("cart"))
    carried = last.withColumn("slice", F.col("slice") + F.make_dt_interval(secs=F.lit(slice_seconds))).withColumn("own", F.lit(False))
    before = F.lag("cart").over(Window.partitionBy("user_id", "slice").orderBy("cart"))
    seconds = seconds_between("before.timestamp", "cart.timestamp")
    hop = (F.col("before.store") != F.col("cart.store")) & (seconds <= 60 * minutes)
    steps = rows.unionByName(carried).withColumn("before", before).where("own").select(
        "user_id", "cart.store", F.when(hop, seconds).alias("seconds"), F.when(hop, F.col("cart.timestamp")).alias("hopped")
    )
    stores = steps.groupBy("user_id", "store").agg(
        F.count(F.lit(1)).alias("carts"), F.count("seconds").alias("hops"), F.min("seconds").alias("seconds"), F.min("hopped").alias("hopped")
    )
    return stores.groupBy("user_id").agg(
        F.sum("carts").alias("carts"), F.count(F.lit(1)).alias("stores"), F.sum("hops").alias("hops"),
        F.min("seconds").alias("fastest_seconds"), F.min("hopped").alias("first_hop"),
    ).where("hops > 0")
