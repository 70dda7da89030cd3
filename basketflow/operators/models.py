"""Learned models over the commerce flow, trained and scored on Spark.

Splits are repeatable: a row is held out when ``h('split', key) mod 10 = 0``.
Training uses Spark ML estimators or grouped sketches, so nothing is pulled to
the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketflow.functions.hashing import keyed_bucket
from basketflow.session import checkpoint_root
from basketflow.functions.time import minutes_between, utc_date, utc_hour_of_day, utc_midnight


def held_out(key: str, salt: str = "split") -> F.Column:
    return keyed_bucket(salt, F.col(key), 10) == 0


def delivery_minutes_model(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Predict promised delivery minutes of held-out orders from their delivery speed.

    Delivery delays are drawn per speed, so the model is the training median
    per order speed (the point that minimises absolute error), falling back to
    the overall training median for speeds not seen in training.
    """
    rows = pairs.where(F.col("order_timestamp").isNotNull() & F.col("delivery_timestamp").isNotNull()).withColumn(
        "label", minutes_between("order_timestamp", "delivery_timestamp")
    )
    test = rows.where(held_out("order_id"))
    train = rows.where(~held_out("order_id"))
    per_speed = train.groupBy("order_speed").agg(F.percentile_approx("label", 0.5, accuracy).alias("_m"))
    overall = train.select(F.percentile_approx("label", 0.5, accuracy)).scalar()
    scored = test.join(per_speed, test["order_speed"].eqNullSafe(per_speed["order_speed"]), "left")
    return scored.select(
        test["order_id"],
        test["order_timestamp"],
        test["delivery_timestamp"],
        F.coalesce(F.col("_m"), overall).cast("double").alias("predicted_minutes"),
    )


def conversion_inputs(features: DataFrame) -> DataFrame:
    """Model inputs from ``history.conversion_features``: amounts on a log scale, and nothing missing or NaN."""

    def size(column: str) -> F.Column:
        known = F.when(~F.isnan(F.col(column).cast("double")), F.col(column).cast("double"))
        return F.log1p(F.greatest(F.coalesce(known, F.lit(0.0)), F.lit(0.0)))

    hour = 2 * math.pi * utc_hour_of_day("cart_time") / 24
    return features.select(
        "cart_id",
        F.coalesce("location", F.lit("unknown")).alias("location"),
        F.col("discount_code").isNotNull().cast("double").alias("discounted"),
        F.col("user_id").isNotNull().cast("double").alias("named"),
        F.col("lines").cast("double").alias("lines"),
        F.sin(hour).alias("hour_sin"), F.cos(hour).alias("hour_cos"),
        *[size(c).alias(c) for c in ("cart_total", "past_carts", "past_orders", "past_revenue", "minutes_since_cart")],
        F.col("minutes_since_cart").isNull().cast("double").alias("first_cart"),
        # A customer's own rate, drawn towards three in ten while little is known.
        ((F.col("past_orders") + 1.2) / (F.col("past_carts") + 4)).alias("past_rate"),
        F.col("converted").cast("double").alias("label"),
    )


def cart_conversion_model(features: DataFrame) -> DataFrame:
    """Logistic regression of cart conversion; scores for held-out carts with the label."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Several estimators pass over the features; cut the decode-and-join lineage once.
    checkpoint_root(features.sparkSession)
    data = conversion_inputs(features).checkpoint(eager=True)
    train = data.where(~held_out("cart_id"))
    test = data.where(held_out("cart_id"))
    numbers = [c for c in data.columns if c not in ("cart_id", "location", "label")]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="location", outputCol="_loc_i", handleInvalid="keep"),
            OneHotEncoder(inputCol="_loc_i", outputCol="_loc_v", handleInvalid="keep"),
            VectorAssembler(inputCols=["_loc_v", *numbers], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        "cart_id",
        F.col("label").cast("boolean").alias("converted"),
        vector_to_array("probability")[1].alias("score"),
        F.col("prediction").cast("boolean").alias("predicted"),
    )


def dense_index(values: DataFrame, column: str, out: str) -> DataFrame:
    """Distinct ``column`` values numbered 0..n-1 without gathering them anywhere.

    The distinct values are checkpointed so their partitioning is stable,
    numbered inside each partition, and shifted by the row counts of the
    partitions before it (a table with one row per partition).
    """
    checkpoint_root(values.sparkSession)
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct().checkpoint(eager=True)
    part = F.spark_partition_id()
    numbered = distinct.withColumn("_p", part).withColumn(
        "_r", F.row_number().over(Window.partitionBy("_p").orderBy(column)) - 1
    )
    sizes = numbered.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_p", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_o")
    )
    return numbered.join(offsets, "_p").select(column, (F.col("_o") + F.col("_r")).cast("int").alias(out))


def item_recommendations(lines: DataFrame, k: int = 5, rank: int = 8) -> DataFrame:
    """Top ``k`` items per customer from implicit-feedback ALS on units bought."""
    from pyspark.ml.recommendation import ALS

    checkpoint_root(lines.sparkSession)
    bought = (
        lines.where(F.col("user_id").isNotNull() & F.col("item_name").isNotNull())
        .groupBy("user_id", "item_name")
        .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(1))).cast("float").alias("units"))
        .checkpoint(eager=True)
    )
    users = dense_index(bought, "user_id", "_u")
    items = dense_index(bought, "item_name", "_i")
    indexed = bought.join(users, "user_id").join(items, "item_name")
    als = ALS(
        userCol="_u", itemCol="_i", ratingCol="units", implicitPrefs=True, rank=rank,
        maxIter=10, regParam=0.05, coldStartStrategy="drop", seed=7,
    )
    model = als.fit(indexed.select("_u", "_i", "units"))
    recs = model.recommendForAllUsers(k).select("_u", F.posexplode("recommendations").alias("_pos", "_r"))
    return (
        recs.select(
            "_u",
            (F.col("_pos") + 1).cast("int").alias("rank"),
            F.col("_r._i").alias("_i"),
            F.col("_r.rating").cast("double").alias("score"),
        )
        .join(users, "_u")
        .join(items, "_i")
        .select("user_id", "rank", "item_name", "score")
    )


def customer_segments(journeys: DataFrame, first_orders: DataFrame, k: int = 4) -> DataFrame:
    """K-means segments of customers by spend, frequency, recency and basket mix."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    checkpoint_root(first_orders.sparkSession)
    end = first_orders.select(F.max("order_timestamp")).scalar()
    orders = first_orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("frequency"),
        F.coalesce(F.sum("cart_total"), F.lit(0.0)).alias("spend"),
        (minutes_between(F.max("order_timestamp"), end) / F.lit(60.0 * 24)).alias("recency_days"),
        F.avg(F.size(F.coalesce(F.col("items"), F.array()))).alias("lines_per_order"),
    )
    carts = journeys.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("carts"), F.avg(F.col("converted").cast("double")).alias("conversion")
    )
    # Without an order, the last one is at least as long ago as the data reach back.
    reach = first_orders.select(minutes_between(F.min("order_timestamp"), F.max("order_timestamp")) / F.lit(60.0 * 24)).scalar()
    feats = carts.join(orders, "user_id", "full").withColumn("recency_days", F.coalesce("recency_days", reach, F.lit(0.0)))
    feats = feats.na.fill(0.0).checkpoint(eager=True)
    cols = ["carts", "conversion", "frequency", "spend", "recency_days", "lines_per_order"]
    assembled = VectorAssembler(inputCols=cols, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=11, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select("user_id", F.col("segment").cast("int"), *cols)


def store_demand_forecast(first_orders: DataFrame) -> DataFrame:
    """Hourly orders per store for the day after the data: the mean of that hour over all past days.

    Every store gets all 24 hours; hours without orders count as zero.
    """
    timed = first_orders.where(F.col("order_timestamp").isNotNull())
    hourly = timed.groupBy("location", utc_hour_of_day("order_timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("orders"))
    days = timed.select(F.datediff(F.max(utc_date("order_timestamp")), F.min(utc_date("order_timestamp"))) + 1).scalar()
    next_day = utc_midnight(F.date_add(timed.select(F.max(utc_date("order_timestamp"))).scalar(), 1))
    quiet = hourly.select("location").distinct().select("location", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), F.lit(0).alias("orders"))
    return hourly.unionByName(quiet).groupBy("location", "hour").agg((F.sum("orders") / days).alias("forecast_orders")).select(
        "location", F.timestamp_add("HOUR", F.col("hour"), next_day).alias("hour_start"), "forecast_orders"
    )
