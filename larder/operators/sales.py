"""Sales reporting: summaries, breakdowns by product, day, month and hour, and detail lines.

Lines are joined to their order headers on ``order_id``. Whenever the result is per product, per
day or per order, lines are aggregated before any join, so the skewed products (one product can sit
on a tenth of all lines) are reduced by map-side partial aggregation before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import as_date, timestamp_in_days, utc_day
from larder.functions.money import SUM_MONEY, mean_as_double
from larder.functions.text import category_key
from larder.operators.periods import within_months
from larder.operators.scans import prior_max, top_k_per_group


def orders_in_period(orders: DataFrame, start, end) -> DataFrame:
    """Orders whose UTC day of ``order_date`` lies in ``[start, end]``; the bound reaches the scan."""
    return within_months(orders, start, end).where(timestamp_in_days(F.col("order_date"), start, end))


def lines_in_period(orders: DataFrame, items: DataFrame, start, end) -> DataFrame:
    """Sale lines of orders in the period, with the order's date and recorded total attached.
    The filtered headers are usually far smaller than the lines, so adaptive execution turns this
    into a broadcast join. Lines stored by month are read only for the months of the period."""
    heads = orders_in_period(orders, start, end).select("order_id", "order_date",
                                                        F.col("total_amount").alias("order_total"))
    return within_months(items, start, end).join(heads, "order_id")


def sales_summary(orders: DataFrame, items: DataFrame, start, end) -> DataFrame:
    """Totals over a period with each order counted once. Orders without lines are not counted;
    the recorded header total is used even where it differs from its lines."""
    per_order = (lines_in_period(orders, items, start, end)
                 .groupBy("order_id")
                 .agg(F.first("order_total").alias("order_total"),
                      F.count(F.lit(1)).alias("lines"),
                      F.sum("quantity").alias("quantity")))
    return per_order.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("total_items_sold"),
        F.sum("quantity").cast(SUM_MONEY).alias("total_quantity"),
        F.sum("order_total").cast(SUM_MONEY).alias("total_revenue"),
        mean_as_double(F.col("order_total")).alias("avg_order_value"),
    )


def sales_summary_compat(orders: DataFrame, items: DataFrame, start, end) -> DataFrame:
    """The summary with the header total repeated once per line: the join fans out before summing,
    so an order with n lines adds its total n times. Kept to reproduce historical figures."""
    joined = lines_in_period(orders, items, start, end)
    return joined.agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items_sold"),
        F.sum("quantity").cast(SUM_MONEY).alias("total_quantity"),
        F.sum("order_total").cast(SUM_MONEY).alias("total_revenue"),
        mean_as_double(F.col("order_total")).alias("avg_order_value"),
    )


def product_sales(orders: DataFrame, items: DataFrame, start, end) -> DataFrame:
    """Per ``product_id``: quantity, line count, non-NULL price sum and count, and revenue over a
    period. Partial aggregation runs before the shuffle on ``product_id``."""
    return (lines_in_period(orders, items, start, end)
            .groupBy("product_id")
            .agg(F.sum("quantity").alias("total_quantity_sold"),
                 F.sum("unit_price").alias("price_sum"),
                 F.count("unit_price").alias("price_count"),
                 F.sum("line_total").alias("total_revenue")))


def sales_by_product(orders: DataFrame, items: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """Quantity, plain mean unit price and revenue per product over a period, best first. Products
    with equal names stay separate; names are the catalog's current ones."""
    agg = product_sales(orders, items, start, end)
    cat = products.select("product_id", F.col("name").alias("product_name"), "category", "unit")
    return (agg.join(cat, "product_id")
            .select("product_id", "product_name", "category", "unit",
                    F.col("total_quantity_sold").cast(SUM_MONEY).alias("total_quantity_sold"),
                    (F.col("price_sum").cast("double") / F.col("price_count")).alias("avg_unit_price"),
                    F.col("total_revenue").cast(SUM_MONEY).alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), F.asc("product_id")))


def top_products(orders: DataFrame, items: DataFrame, products: DataFrame, start, end,
                 n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue in a period, ties by lower id, ranked from 1."""
    agg = product_sales(orders, items, start, end)
    cat = products.select("product_id", F.col("name").alias("product_name"))
    top = (agg.join(cat, "product_id")
           .orderBy(F.desc("total_revenue"), F.asc("product_id"))
           .limit(n))
    # The window below sees at most n rows: the limit is applied first.
    rank = F.row_number().over(Window.orderBy(F.desc("total_revenue"), F.asc("product_id")))
    return top.select(rank.cast("int").alias("rank"), "product_id", "product_name",
                      F.col("total_quantity_sold").cast(SUM_MONEY).alias("total_quantity_sold"),
                      F.col("total_revenue").cast(SUM_MONEY).alias("total_revenue"))


def sales_by_day(orders: DataFrame, start, end) -> DataFrame:
    """Orders and recorded revenue per UTC day from headers alone, newest day first."""
    return (orders_in_period(orders, start, end)
            .groupBy(utc_day(F.col("order_date")).alias("sale_date"))
            .agg(F.count_distinct("order_id").alias("orders_count"),
                 F.sum("total_amount").cast(SUM_MONEY).alias("day_revenue"))
            .orderBy(F.desc("sale_date")))


def sales_detail(orders: DataFrame, items: DataFrame, products: DataFrame, day) -> DataFrame:
    """Every line of one UTC day with its order and the product's current details, newest first."""
    d = as_date(day)
    lines = lines_in_period(orders, items, d, d)
    cat = products.select("product_id", "name", "category", "unit")
    return (lines.join(cat, "product_id")
            .select("order_item_id", "order_id", "order_date",
                    F.col("order_total").alias("total_amount"),
                    "quantity", "unit_price", "line_total", "name", "category", "unit")
            .orderBy(F.desc("order_date"), F.desc("order_id"), F.asc("order_item_id")))


def per_order_lines(items: DataFrame) -> DataFrame:
    """One row per ``order_id`` with its line revenue, quantity and line count."""
    return items.groupBy("order_id").agg(
        F.sum("line_total").alias("revenue"),
        F.sum("quantity").alias("items"),
        F.count(F.lit(1)).alias("lines"))


def order_lines_with_day(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per-order line totals joined to the order's timestamp; orders without lines drop out and
    lines without a header are ignored. The join reuses the aggregation's partitioning on
    ``order_id``, so only the headers are shuffled for it."""
    heads = orders.select("order_id", "order_date")
    return per_order_lines(items).join(heads, "order_id")


def daily_kpis(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, distinct orders, items and lines per UTC day over the whole history."""
    return (order_lines_with_day(orders, items)
            .groupBy(utc_day(F.col("order_date")).alias("day"))
            .agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
                 F.count(F.lit(1)).alias("orders"),
                 F.sum("items").cast(SUM_MONEY).alias("items"),
                 F.sum("lines").cast("bigint").alias("lines"))
            .withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders")))


def day_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Line revenue per UTC day of the order, for days that have lines."""
    return (order_lines_with_day(orders, items)
            .groupBy(utc_day(F.col("order_date")).alias("day"))
            .agg(F.sum("revenue").alias("day_revenue")))


def month_to_date_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Daily line revenue with the running total within each calendar month. The window is
    partitioned by month, so no partition holds more than 31 rows."""
    days = day_totals(orders, items)
    w = (Window.partitionBy(F.trunc("day", "month")).orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select("day", F.col("day_revenue").cast(SUM_MONEY).alias("day_revenue"),
                       F.sum("day_revenue").over(w).cast(SUM_MONEY).alias("mtd_revenue"))


def monthly_category_sales(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, quantity, orders and products per calendar month and normalised category.
    Lines are sorted by order, and one line of each category in an order is marked to count the order, so that no task
    keeps a table of the orders it has seen. What is left is one row per month and product."""
    first_head = F.row_number().over(Window.partitionBy("order_id", "month").orderBy("month")) == 1
    heads = (orders.select("order_id", F.trunc(F.col("order_date").cast("date"), "month").alias("month"))
             .repartition("order_id").withColumn("first_head", first_head))
    cats = products.select("product_id", category_key(F.col("category")).alias("category_key"))
    first_line = F.row_number().over(Window.partitionBy("order_id", "category_key").orderBy("product_id")) == 1
    lines = (items.select("order_id", "product_id", "line_total", "quantity").join(cats, "product_id")
             .repartition("order_id").withColumn("first_line", first_line))
    per_product = (lines.join(heads, "order_id").groupBy("month", "category_key", "product_id")
                   .agg(F.sum("line_total").alias("revenue"), F.sum("quantity").alias("quantity"),
                        F.count_if(F.col("first_line") & F.col("first_head")).alias("orders")))
    return (per_product.groupBy("month", "category_key")
            .agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
                 F.sum("quantity").cast(SUM_MONEY).alias("quantity"),
                 F.sum("orders").alias("orders"),
                 F.count(F.lit(1)).alias("products")))


def hourly_sales_profile(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, revenue and items by ISO weekday (1 = Monday) and UTC hour over the whole history."""
    per = order_lines_with_day(orders, items)
    return (per.groupBy(((F.dayofweek("order_date") + 5) % 7 + 1).alias("weekday"),
                        F.hour("order_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
                 F.sum("items").cast(SUM_MONEY).alias("items"))
            .select(F.col("weekday").cast("int"), F.col("hour").cast("int"), "orders", "revenue", "items"))


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose recorded total differs from the sum of their line totals (0 without lines)."""
    per = per_order_lines(items).select("order_id", "revenue", "lines")
    j = orders.select("order_id", "total_amount").join(per, "order_id", "left")
    lines_total = F.coalesce(F.col("revenue"), F.lit(0)).cast(SUM_MONEY)
    return (j.select("order_id", "total_amount", lines_total.alias("lines_total"),
                     F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("line_count"))
            .where(F.col("total_amount") != F.col("lines_total"))
            .select("order_id", "total_amount", "lines_total",
                    (F.col("total_amount") - F.col("lines_total")).cast(SUM_MONEY).alias("difference"),
                    "line_count"))


def top_products_per_category(items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue products within each normalised category over the whole history.
    Revenue is aggregated per product before the join; ranking is salted so a category with
    millions of products is spread over many tasks."""
    rev = items.groupBy("product_id").agg(F.sum("line_total").alias("revenue"))
    cat = products.select("product_id", "name", category_key(F.col("category")).alias("category_key"))
    ranked = top_k_per_group(rev.join(cat, "product_id"), ["category_key"],
                             [F.desc("revenue"), F.asc("product_id")], k, salt_col="product_id")
    return (ranked
            .select("category_key", "rank", "product_id", "name",
                    F.col("revenue").cast(SUM_MONEY).alias("revenue")))


def late_posted_orders(orders: DataFrame, min_lag_seconds: int = 3600) -> DataFrame:
    """Orders dated more than ``min_lag_seconds`` before the latest date of any order posted
    earlier (posting order is ``order_id``). The running maximum is computed in chunks of ids."""
    with_prior = prior_max(orders.select("order_id", "order_date"), "order_id", "order_date", "prior_max")
    lag = F.timestamp_diff("SECOND", F.col("order_date"), F.col("prior_max"))
    exact = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("prior_max"))
    return (with_prior.withColumn("lag_seconds", lag.cast("bigint"))
            .where(exact > min_lag_seconds * 1_000_000)
            .select("order_id", "order_date", "prior_max", "lag_seconds"))


def restated_daily_reports(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Days whose sales report became wrong after it was sent: figures as sent, and of orders posted later.

    Orders are posted in the order of their ids, each on the latest UTC day that any order up to it is dated. A day's
    report was sent at its end, so orders of that day posted on a later day are missing from it."""
    dated = orders.select("order_id", utc_day(F.col("order_date")).alias("day"))
    posted = (prior_max(dated, "order_id", "day", "earlier")
              .select("order_id", "day", F.greatest("day", "earlier").alias("posted")))
    late = F.col("posted") > F.col("day")

    def figures(which, prefix):
        return (F.count_if(which).alias(f"{prefix}_orders"),
                F.coalesce(F.sum(F.when(which, F.col("revenue"))), F.lit(0)).cast(SUM_MONEY).alias(f"{prefix}_revenue"))

    return (per_order_lines(items).select("order_id", "revenue").join(posted, "order_id").groupBy("day")
            .agg(*figures(~late, "sent"), *figures(late, "late"), F.max(F.when(late, F.col("posted"))).alias("last_posted"))
            .where(F.col("late_orders") > 0))
