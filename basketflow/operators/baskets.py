"""Market-basket analytics: item pairs and frequent item sets.

A basket is the set of distinct non-null item names of one order. Pairs are
generated inside each basket with array functions (no self-join), and counted
with a partial aggregate; frequent sets of any size use Spark's parallel
FP-growth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_baskets(first_orders: DataFrame) -> DataFrame:
    """(basket) per order row: sorted distinct non-null item names, possibly empty."""
    names = F.transform(F.coalesce(F.col("items"), F.array()), lambda l: l["item_name"])
    cleaned = F.array_sort(F.array_distinct(F.filter(names, lambda x: x.isNotNull())))
    return first_orders.select(cleaned.alias("basket"))


def item_pair_affinity(baskets: DataFrame, min_orders: int = 5) -> DataFrame:
    """Unordered item pairs bought together in at least ``min_orders`` orders.

    support = together / n, confidence = together / orders with item_a,
    lift = together * n / (orders with a * orders with b).
    """
    pairs = F.flatten(
        F.transform(
            "basket",
            lambda a, i: F.transform(
                F.slice("basket", i + 2, F.greatest(F.size("basket") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("item_a"), b.alias("item_b")),
            ),
        )
    )
    counted = (
        baskets.select(F.explode(pairs).alias("_p"))
        .groupBy("_p.item_a", "_p.item_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= min_orders)
    )
    singles = baskets.select(F.explode("basket").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n_item"))
    n = baskets.select(F.count(F.lit(1))).scalar()
    a = singles.select(F.col("item").alias("item_a"), F.col("n_item").alias("n_a"))
    b = singles.select(F.col("item").alias("item_b"), F.col("n_item").alias("n_b"))
    joined = counted.join(a, "item_a").join(b, "item_b")
    return joined.select(
        "item_a",
        "item_b",
        "together",
        (F.col("together") / n).alias("support"),
        (F.col("together") / F.col("n_a")).alias("confidence_ab"),
        (F.col("together") * n / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Item sets contained in at least ceil(min_support x n) baskets, any size."""
    from pyspark.ml.fpm import FPGrowth

    model = FPGrowth(itemsCol="basket", minSupport=min_support, minConfidence=1.0).fit(baskets)
    n = baskets.select(F.count(F.lit(1))).scalar()
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("orders"),
        (F.col("freq") / n).alias("support"),
    )
