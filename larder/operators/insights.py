"""Business insights over the sales history: ABC classes, product pairs and revenue anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.money import SUM_MONEY
from larder.operators.sales import day_totals
from larder.operators.scans import attach_totals, global_prefix


def abc_classification(items: DataFrame, parts: int | None = None) -> DataFrame:
    """Class A, B or C for every sold product by cumulative share of revenue: A for the top product
    and up to 80 %, B up to 95 %, C for the rest. The cumulative sum runs over range slices of the
    revenue ranking, so no single task holds the whole product list."""
    spark = items.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rev = items.groupBy("product_id").agg(F.sum("line_total").cast(SUM_MONEY).alias("revenue"))
    total = rev.agg(F.sum("revenue").alias("total"))
    ranked = global_prefix(rev, [F.desc("revenue"), F.asc("product_id")], {"cum": F.col("revenue")}, parts)
    share = F.when(F.col("total") != 0, F.col("cum").cast("double") / F.col("total").cast("double"))
    klass = (F.when((F.col("_rank") == 1) | (F.col("cum_share") <= 0.8), "A")
             .when(F.col("cum_share") <= 0.95, "B").otherwise("C"))
    return (ranked.transform(lambda d: attach_totals(d, total))
            .withColumn("cum_share", share)
            .select("product_id", "revenue", F.col("_rank").alias("rank"), "cum_share", klass.alias("class")))


def frequent_product_pairs(items: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, with support and confidence.

    Exact, with a-priori pruning: a pair can only reach ``min_orders`` if each of its products
    does, so pairs are formed inside an order only among products that are frequent on their own.
    The self-join is on ``order_id``, never on the skewed products; should one order be very large,
    adaptive execution splits its side of the join across tasks, and pair counts are combined
    map-side before the shuffle on the pair."""
    basket = items.select("order_id", "product_id").distinct()
    per_product = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    frequent = per_product.where(F.col("product_orders") >= min_orders)
    kept = basket.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_orders))
    n_orders = items.agg(F.count_distinct("order_id").alias("n_orders"))
    return (pairs.join(frequent.select(F.col("product_id").alias("product_a"), "product_orders"), "product_a")
            .transform(lambda d: attach_totals(d, n_orders))
            .select("product_a", "product_b", "orders",
                    (F.col("orders") / F.col("n_orders")).alias("support"),
                    (F.col("orders") / F.col("product_orders")).alias("confidence")))


def revenue_anomaly_days(orders: DataFrame, items: DataFrame, lookback: int = 28,
                         threshold: float = 3.0) -> DataFrame:
    """Days whose line revenue lies more than ``threshold`` population standard deviations from
    the mean of the previous ``lookback`` days; days without sales count as 0. The series has one
    row per calendar day, so its ordered window is bounded by the calendar, not by the data."""
    days = day_totals(orders, items)
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    series = (calendar.join(days, "day", "left")
              .select("day", F.coalesce(F.col("day_revenue").cast("double"), F.lit(0.0)).alias("revenue")))
    w = Window.orderBy("day").rowsBetween(-lookback, -1)
    stats = series.select("day", "revenue",
                          F.count(F.lit(1)).over(w).alias("n"),
                          F.avg("revenue").over(w).alias("mean"),
                          F.stddev_pop("revenue").over(w).alias("sd"))
    return (stats.where((F.col("n") == lookback) & (F.col("sd") > 0))
            .withColumn("z", (F.col("revenue") - F.col("mean")) / F.col("sd"))
            .where(F.abs(F.col("z")) > threshold)
            .select("day", "revenue", "mean", "sd", "z"))
