"""What sold goods and stock on hand have cost, first in, first out.

Receipts of a product are laid end to end in the order in which they arrived, so that each covers a range of the units
ever received. Sales of one month cover a range of the same units, because months follow each other as sales do. Costs
are overlaps of ranges: no sale line is ever matched with a receipt line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import month_start
from larder.functions.money import MONEY, SUM_MONEY
from larder.operators.scans import prefix_totals


def receipts_in_order(purchases: DataFrame, purchase_items: DataFrame) -> DataFrame:
    """Purchase lines with a positive quantity whose purchase exists, with the units received ``before`` each and up to
    its end (``upto``), per product by date, then line id. Lines are added up per day, then within the day, so no task
    orders all receipts of a product."""
    lines = (purchase_items.where(F.col("quantity") > 0)
             .select("purchase_id", "purchase_item_id", "product_id", "quantity", "unit_price")
             .join(purchases.select("purchase_id", "purchase_date"), "purchase_id").drop("purchase_id"))
    days = lines.groupBy("product_id", "purchase_date").agg(F.sum("quantity").cast(SUM_MONEY).alias("day_quantity"))
    earlier = Window.partitionBy("product_id").orderBy("purchase_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("product_id", "purchase_date",
                       F.coalesce(F.sum("day_quantity").over(earlier), F.lit(0)).cast(SUM_MONEY).alias("earlier_days"))
    placed = prefix_totals(lines, ["product_id", "purchase_date"], "purchase_item_id",
                           {"same_day": F.col("quantity").cast(SUM_MONEY)})
    before = (F.col("earlier_days") + F.col("same_day")).cast(SUM_MONEY)
    return (placed.join(days, ["product_id", "purchase_date"]).withColumn("before", before)
            .withColumn("upto", (F.col("before") + F.col("quantity")).cast(SUM_MONEY))
            .drop("earlier_days", "same_day"))


def monthly_issues(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units sold and revenue per product and month, with the units sold in earlier months (``sold_before``)."""
    months = (items.where(F.col("quantity") > 0).select("order_id", "product_id", "quantity", "line_total")
              .join(orders.select("order_id", month_start(F.col("order_date")).alias("month")), "order_id")
              .groupBy("product_id", "month")
              .agg(F.sum("quantity").cast(SUM_MONEY).alias("quantity"),
                   F.coalesce(F.sum("line_total"), F.lit(0)).cast(SUM_MONEY).alias("revenue")))
    earlier = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return months.withColumn("sold_before",
                             F.coalesce(F.sum("quantity").over(earlier), F.lit(0)).cast(SUM_MONEY))


def food_cost_margin(orders: DataFrame, items: DataFrame, purchases: DataFrame, purchase_items: DataFrame) -> DataFrame:
    """Cost of goods sold and gross margin per product and month. The first unit sold uses up the first unit received,
    whatever the dates; units sold beyond all receipts have no cost, and their month no margin."""
    issues = monthly_issues(orders, items)
    # One short list per product: as many entries as there are months with sales.
    ranges = issues.groupBy("product_id").agg(F.collect_list(F.struct(
        "month", F.col("sold_before").alias("first"),
        (F.col("sold_before") + F.col("quantity")).cast(SUM_MONEY).alias("last"))).alias("months"))
    used = (receipts_in_order(purchases, purchase_items).join(ranges, "product_id")
            .select("product_id", "unit_price", "before", "upto", F.explode(F.filter(
                "months", lambda m: (m["first"] < F.col("upto")) & (m["last"] > F.col("before")))).alias("m"))
            .withColumn("units", (F.least("upto", "m.last") - F.greatest("before", "m.first")).cast(MONEY)))
    costs = used.groupBy("product_id", F.col("m.month").alias("month")).agg(
        F.sum("units").cast(SUM_MONEY).alias("costed_quantity"),
        F.round(F.sum(F.col("units") * F.coalesce("unit_price", F.lit(0).cast("decimal(10,2)"))), 2)
        .cast(SUM_MONEY).alias("food_cost"))
    nothing = F.lit(0).cast(SUM_MONEY)
    return (issues.join(costs, ["product_id", "month"], "left")
            .select("product_id", "month", "quantity", "revenue",
                    F.coalesce("costed_quantity", nothing).alias("costed_quantity"),
                    F.coalesce("food_cost", nothing).alias("food_cost"),
                    F.when(F.col("costed_quantity") == F.col("quantity"), F.col("revenue") - F.col("food_cost"))
                    .cast(SUM_MONEY).alias("margin")))


def stock_by_receipt(products: DataFrame, purchases: DataFrame, purchase_items: DataFrame) -> DataFrame:
    """The receipts that stock on hand still comes from. What arrived first was used first, so stock is what arrived
    last. Stock that no receipt covers makes one row without a receipt."""
    stock = products.where(F.col("quantity") > 0).select("product_id", F.col("quantity").alias("stock"))
    receipts = receipts_in_order(purchases, purchase_items)
    received = purchases.select("purchase_id").join(
        purchase_items.where(F.col("quantity") > 0).select("purchase_id", "product_id", "quantity"), "purchase_id"
    ).groupBy("product_id").agg(F.sum("quantity").cast(SUM_MONEY).alias("received"))
    held = stock.join(received, "product_id", "left").withColumn(
        "used_up", (F.coalesce("received", F.lit(0).cast(SUM_MONEY)) - F.col("stock")).cast(SUM_MONEY))
    remaining = (F.col("upto") - F.greatest("before", "used_up")).cast(MONEY)
    rows = (receipts.join(held.select("product_id", "used_up"), "product_id").where(F.col("upto") > F.col("used_up"))
            .withColumn("remaining", remaining)
            .select("product_id", "purchase_item_id", "purchase_date", "remaining", "unit_price",
                    F.round(F.col("remaining") * F.col("unit_price"), 2).cast(SUM_MONEY).alias("value")))
    uncovered = held.where(F.col("used_up") < 0).select("product_id", (-F.col("used_up")).cast(MONEY).alias("remaining"))
    return rows.unionByName(uncovered, allowMissingColumns=True)
