"""Purchase (stock receipt) reporting, reconciliation and supplier spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import date_in_days
from larder.functions.money import SUM_MONEY, mean_as_double
from larder.operators.periods import within_months


def purchases_in_period(purchases: DataFrame, start, end) -> DataFrame:
    """Receipts whose ``purchase_date`` lies in ``[start, end]`` (pushed to the scan)."""
    return within_months(purchases, start, end).where(date_in_days(F.col("purchase_date"), start, end))


def per_purchase_lines(lines: DataFrame) -> DataFrame:
    """One row per ``purchase_id`` with its line count, quantity and line value."""
    return lines.groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_price").alias("lines_total"))


def purchase_summary(purchases: DataFrame, lines: DataFrame, start, end) -> DataFrame:
    """Totals over a period with each receipt counted once, receipts without lines included."""
    heads = purchases_in_period(purchases, start, end).select("purchase_id", "total_amount")
    in_range_lines = within_months(lines, start, end).join(heads.select("purchase_id"), "purchase_id", "left_semi")
    j = heads.join(per_purchase_lines(in_range_lines), "purchase_id", "left")
    return j.agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("total_items"),
        F.sum("quantity").cast(SUM_MONEY).alias("total_quantity"),
        F.sum("total_amount").cast(SUM_MONEY).alias("total_amount"),
        mean_as_double(F.col("total_amount")).alias("avg_purchase_amount"))


def purchase_summary_compat(purchases: DataFrame, lines: DataFrame, start, end) -> DataFrame:
    """The summary with each receipt total repeated once per line (a left join that fans out)."""
    heads = purchases_in_period(purchases, start, end).select("purchase_id", "total_amount")
    in_range_lines = within_months(lines, start, end).select("purchase_id", "purchase_item_id", "quantity")
    j = heads.join(in_range_lines, "purchase_id", "left")
    return j.agg(
        F.count_distinct("purchase_id").alias("total_purchases"),
        F.count("purchase_item_id").alias("total_items"),
        F.sum("quantity").cast(SUM_MONEY).alias("total_quantity"),
        F.sum("total_amount").cast(SUM_MONEY).alias("total_amount"),
        mean_as_double(F.col("total_amount")).alias("avg_purchase_amount"))


def purchases_by_day_type(purchases: DataFrame, start, end) -> DataFrame:
    """Receipt count and value per day and purchase type, newest day first."""
    return (purchases_in_period(purchases, start, end)
            .groupBy("purchase_date", "purchase_type")
            .agg(F.count_distinct("purchase_id").alias("purchases_count"),
                 F.sum("total_amount").cast(SUM_MONEY).alias("day_total"))
            .orderBy(F.desc("purchase_date"), F.asc("purchase_type")))


def lines_in_period(purchases: DataFrame, lines: DataFrame, start, end) -> DataFrame:
    """Receipt lines whose receipt lies in the period, with the receipt header attached."""
    heads = purchases_in_period(purchases, start, end).select(
        "purchase_id", "purchase_date", F.col("total_amount").alias("purchase_total"),
        "purchase_type", "notes")
    return within_months(lines, start, end).join(heads, "purchase_id")


def purchases_by_product(purchases: DataFrame, lines: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """Quantity bought, plain mean unit price and spend per product over a period, largest first."""
    agg = (lines_in_period(purchases, lines, start, end).groupBy("product_id")
           .agg(F.sum("quantity").alias("q"), mean_as_double(F.col("unit_price")).alias("avg_unit_price"),
                F.sum("total_price").alias("spent")))
    cat = products.select("product_id", F.col("name").alias("product_name"), "category", "unit")
    return (agg.join(cat, "product_id")
            .select("product_id", "product_name", "category", "unit",
                    F.col("q").cast(SUM_MONEY).alias("total_quantity_purchased"), "avg_unit_price",
                    F.col("spent").cast(SUM_MONEY).alias("total_spent"))
            .orderBy(F.desc("total_spent"), F.asc("product_id")))


def purchase_detail(purchases: DataFrame, lines: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """Every receipt line in a period with header and current product details, newest first."""
    cat = products.select("product_id", F.col("name").alias("product_name"), "category", "unit")
    return (lines_in_period(purchases, lines, start, end).join(cat, "product_id")
            .select("purchase_item_id", "purchase_id", "purchase_date",
                    F.col("purchase_total").alias("total_amount"), "purchase_type", "notes",
                    "product_name", "category", "unit", "quantity", "unit_price", "total_price")
            .orderBy(F.desc("purchase_date"), F.desc("purchase_id"), F.asc("purchase_item_id")))


def reconcile_purchase_totals(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipts whose recorded total differs from their line value, or that have no lines."""
    j = (purchases.select("purchase_id", "purchase_type", "total_amount")
         .join(per_purchase_lines(lines), "purchase_id", "left"))
    return (j.select("purchase_id", "purchase_type", "total_amount",
                     F.coalesce(F.col("lines_total"), F.lit(0)).cast(SUM_MONEY).alias("lines_total"),
                     F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("line_count"))
            .where((F.col("total_amount") != F.col("lines_total")) | (F.col("line_count") == 0)))


def supplier_spend(purchases: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Spend, quantity, receipts and products per current supplier (NULL is one group) and month.
    Lines are reduced to one row per (receipt, product) before meeting the catalog."""
    heads = purchases.select("purchase_id", F.trunc("purchase_date", "month").alias("month"))
    per = (lines.groupBy("purchase_id", "product_id")
           .agg(F.sum("total_price").alias("spend"), F.sum("quantity").alias("quantity")))
    sup = products.select("product_id", "supplier_id")
    return (per.join(heads, "purchase_id").join(sup, "product_id")
            .groupBy("supplier_id", "month")
            .agg(F.sum("spend").cast(SUM_MONEY).alias("spend"),
                 F.sum("quantity").cast(SUM_MONEY).alias("quantity"),
                 F.count_distinct("purchase_id").alias("purchases"),
                 F.count_distinct("product_id").alias("products")))


def latest_unit_cost(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product, the unit price of its latest priced receipt line (latest ``purchase_date``,
    ties by higher ``purchase_item_id``). ``max_by`` over a struct is a plain aggregate, so the
    hot products are combined map-side instead of sorted in one window partition."""
    dated = lines.where(F.col("unit_price") > 0).join(
        purchases.select("purchase_id", "purchase_date"), "purchase_id")
    return dated.groupBy("product_id").agg(
        F.max_by("unit_price", F.struct("purchase_date", "purchase_item_id")).alias("unit_cost"))


def stock_valuation(products: DataFrame, purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Stock on hand valued at each product's latest purchase cost."""
    cost = latest_unit_cost(purchases, lines)
    return (products.where(F.col("quantity") > 0).select("product_id", "quantity")
            .join(cost, "product_id", "left")
            .select("product_id", "quantity", "unit_cost",
                    F.round(F.col("quantity") * F.col("unit_cost"), 2).cast(SUM_MONEY).alias("stock_value")))


def stock_movement_by_product(orders: DataFrame, items: DataFrame, purchases: DataFrame,
                              lines: DataFrame, start, end) -> DataFrame:
    """Quantity received and sold per product in a period, and the net change. Both sides are
    aggregated per product before the full outer join of two one-row-per-product tables."""
    from larder.operators.sales import lines_in_period as sale_lines_in_period
    bought = (lines_in_period(purchases, lines, start, end).groupBy("product_id")
              .agg(F.sum("quantity").alias("purchased")))
    sold = (sale_lines_in_period(orders, items, start, end).groupBy("product_id")
            .agg(F.sum("quantity").alias("sold")))
    j = bought.join(sold, "product_id", "full")
    p = F.coalesce(F.col("purchased"), F.lit(0)).cast(SUM_MONEY)
    s = F.coalesce(F.col("sold"), F.lit(0)).cast(SUM_MONEY)
    return j.select("product_id", p.alias("purchased"), s.alias("sold"), (p - s).cast(SUM_MONEY).alias("net"))


def stock_ledger(products: DataFrame, orders: DataFrame, items: DataFrame, purchases: DataFrame,
                 lines: DataFrame) -> DataFrame:
    """Daily stock movements per product: quantity received (by purchase date) and sold (by UTC
    day of the order) on every day with a movement, the net change, and the closing stock of that
    day, reconstructed backwards from the current stock (closing = current stock minus the net of
    all later days). Movements are aggregated per (product, day) before the scan, and the
    backward running total is a chunked per-product scan, so a hot product is never one task."""
    from larder.functions.dates import utc_day
    from larder.operators.scans import prefix_totals

    received = (lines.join(purchases.select("purchase_id", F.col("purchase_date").alias("day")), "purchase_id")
                .groupBy("product_id", "day").agg(F.sum("quantity").alias("received")))
    sold = (items.join(orders.select("order_id", utc_day(F.col("order_date")).alias("day")), "order_id")
            .groupBy("product_id", "day").agg(F.sum("quantity").alias("sold")))
    moves = (received.join(sold, ["product_id", "day"], "full")
             .join(products.select("product_id", F.col("quantity").alias("current")), "product_id")
             .select("product_id", "day",
                     F.coalesce("received", F.lit(0)).cast(SUM_MONEY).alias("received"),
                     F.coalesce("sold", F.lit(0)).cast(SUM_MONEY).alias("sold"), "current"))
    moves = moves.withColumn("net", (F.col("received") - F.col("sold")).cast(SUM_MONEY))
    # Later days first: the net of the days after each day is an exclusive prefix in that order.
    later = prefix_totals(moves.withColumn("_rev", -F.datediff("day", F.lit("1970-01-01"))),
                          ["product_id"], "_rev", {"net_after": F.col("net")})
    return later.select("product_id", "day", "received", "sold", "net",
                        (F.col("current") - F.col("net_after")).cast(SUM_MONEY).alias("closing_stock"))


def supplier_price_trend(products: DataFrame, purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly purchase cost per current supplier (NULL is one group) and product: the
    quantity-weighted unit cost of its priced lines, and the relative change against the previous
    month in which it was bought. Lines are reduced to one row per (product, month) first, so the
    ordered window covers at most one row per calendar month of a product."""
    from pyspark.sql import Window

    priced = lines.where(F.col("unit_price") > 0).join(
        purchases.select("purchase_id", F.trunc("purchase_date", "month").alias("month")), "purchase_id")
    monthly = (priced.groupBy("product_id", "month")
               .agg(F.sum("total_price").alias("spent"), F.sum("quantity").alias("quantity"),
                    F.count(F.lit(1)).alias("lines"))
               .join(products.select("product_id", "supplier_id"), "product_id"))
    cost = F.try_divide("spent", "quantity").cast("double")
    w = Window.partitionBy("product_id").orderBy("month")
    with_cost = monthly.withColumn("unit_cost", cost)
    prev = F.lag("unit_cost").over(w)
    return with_cost.select("supplier_id", "product_id", "month", "lines",
                            F.col("quantity").cast(SUM_MONEY).alias("quantity"), "unit_cost",
                            prev.alias("previous_unit_cost"),
                            F.when(prev > 0, (F.col("unit_cost") - prev) / prev).alias("change"))
