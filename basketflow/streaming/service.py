"""The commerce stream service: seven outputs, each with its own trigger and checkpoint.

live_orders (every 5 s), revenue_minute_windows and revenue_category_windows
(30 s, update mode), raw_deliveries (2 min), raw_carts (5 min), and the
orders and deliveries lakes (5 min). Each output reads its topic with its own
cap and trigger, so a slow output never starves the others, and each resumes
from its own checkpoint after a restart.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketflow.functions.time import hour_number
from basketflow.sources.lake import compact_lake, lake_merged_scan
from basketflow.streaming import jobs
from basketflow.streaming.jobs import Trigger
from basketflow.streaming.sinks import KEY_BUCKET, LAKE_PARTITION, keyed_writer, lake_writer

DEFAULT_TRIGGERS = {
    "live_orders": "5 seconds",
    "revenue_minute_windows": "30 seconds",
    "revenue_category_windows": "30 seconds",
    "raw_deliveries": "2 minutes",
    "raw_carts": "5 minutes",
    "lake_orders": "5 minutes",
    "lake_deliveries": "5 minutes",
}

# Topic of each output and the most records it takes per trigger: at least twice what a
# topic with 625 carts, 188 orders and 188 deliveries a second offers in that time.
OUTPUT_TOPICS = {
    "live_orders": ("orders", 15_000),
    "revenue_minute_windows": ("orders", 15_000),
    "revenue_category_windows": ("orders", 15_000),
    "raw_deliveries": ("deliveries", 60_000),
    "raw_carts": ("carts", 500_000),
    "lake_orders": ("orders", 150_000),
    "lake_deliveries": ("deliveries", 150_000),
}

# Append-only tables by the time that divides them, and keyed tables by their keys.
TABLE_TIMES = {"live_orders": "order_timestamp", "raw_carts": "timestamp", "raw_deliveries": "delivery_timestamp"}
TABLE_KEYS = {"revenue_minute_windows": ["window_start", "location"], "revenue_category_windows": ["window_start", "category"]}


def table_writer(name: str, path: str):
    """The sink of a serving table in the folder ``path``; keyed tables rewrite the hours that a batch touches."""
    if name in TABLE_TIMES:
        return lake_writer(path, TABLE_TIMES[name])
    return keyed_writer(path, TABLE_KEYS[name], hour_number("window_start"))


def read_serving_table(spark: SparkSession, path: str) -> DataFrame:
    return lake_merged_scan(spark, path).drop(LAKE_PARTITION, KEY_BUCKET)


# The sales table behind the live dashboard, an output on top of the seven.
SALES = "live_conversions"


def output_sources(open_topic: Callable[[str, int], DataFrame], caps: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """One stream per output, opened by ``open_topic(topic, cap)``; ``caps`` replaces single caps."""
    return {name: open_topic(topic, (caps or {}).get(name, cap)) for name, (topic, cap) in OUTPUT_TOPICS.items()}


@dataclass
class ServiceOutputs:
    root: str
    queries: list[StreamingQuery] = field(default_factory=list)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {name: read_serving_table(spark, self.path(name)) for name in OUTPUT_TOPICS}

    def await_any(self, spark: SparkSession, timeout: int | None = None) -> None:
        """Block until any output ends (or fails); the service is then restarted as a whole."""
        if timeout is None:
            spark.streams.awaitAnyTermination()
        else:
            spark.streams.awaitAnyTermination(timeout)

    def stop(self) -> None:
        """Stop every output; each resumes from its checkpoint on the next start."""
        for q in self.queries:
            q.stop()

    def compact(self, spark: SparkSession) -> None:
        """Merge the small files of every append-only table and lake into few per date; run it daily."""
        for name in (*TABLE_TIMES, "lake_orders", "lake_deliveries"):
            compact_lake(spark, self.path(name), LAKE_PARTITION)

    def summary(self, spark: SparkSession) -> DataFrame:
        """(output, rows) for each of the seven outputs."""
        counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows") for name, df in self.tables(spark).items()]
        return reduce(DataFrame.unionByName, counts)


def run_service(
    sources: dict[str, DataFrame],
    root: str,
    triggers: dict[str, str] | None = None,
    available_now: bool = False,
    delivery_lateness: str = "8 days",
    targets: dict | None = None,
    sales: bool = False,
) -> ServiceOutputs:
    """Start the seven outputs from raw topic streams.

    ``sources`` holds a stream per output (see ``output_sources``), each with a cap of
    its own, or one per topic (carts, orders, deliveries) that its outputs share.

    With ``available_now`` every output processes what is available and stops;
    otherwise each runs on its own processing-time trigger until stopped.
    ``targets`` may send any of the five serving outputs elsewhere, for
    example ``{"live_orders": sinks.jdbc_writer(url, "live_orders")}``;
    the others are lakes under ``root``. Deliveries are dated up to 7 days ahead,
    hence their own lateness. With ``sales`` the dashboard's sales table runs too.
    """
    every = dict(DEFAULT_TRIGGERS, **(triggers or {}))

    def trig(name):
        return Trigger() if available_now else Trigger(every[name])

    out = ServiceOutputs(root)
    chosen = dict(targets or {})

    def ck(name):
        return f"{root}/_checkpoints/{name}"

    def to(name):
        return chosen.get(name) or table_writer(name, out.path(name))

    def source(name):
        return sources[name] if name in sources else sources[OUTPUT_TOPICS[name][0]]

    out.queries = [
        jobs.live_orders(source("live_orders"), to("live_orders"), ck("live_orders"), trig("live_orders")),
        jobs.location_minutes(source("revenue_minute_windows"), to("revenue_minute_windows"), ck("revenue_minute_windows"), trig("revenue_minute_windows")),
        jobs.category_minutes(source("revenue_category_windows"), to("revenue_category_windows"), ck("revenue_category_windows"), trig("revenue_category_windows")),
        jobs.raw_deliveries(source("raw_deliveries"), to("raw_deliveries"), ck("raw_deliveries"), trig("raw_deliveries"), delivery_lateness),
        jobs.raw_carts(source("raw_carts"), to("raw_carts"), ck("raw_carts"), trig("raw_carts")),
        jobs.archive_lake(source("lake_orders"), "orders", out.path("lake_orders"), ck("lake_orders"), trig("lake_orders")),
        jobs.archive_lake(source("lake_deliveries"), "deliveries", out.path("lake_deliveries"), ck("lake_deliveries"), trig("lake_deliveries"), delivery_lateness),
    ]
    if sales:
        trigger = trig("live_orders")
        out.queries.append(jobs.live_sales(source("live_orders"), out.path(SALES), ck(SALES), trigger))
    return out
