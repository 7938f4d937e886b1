"""Report sections and mail digests: daily and period digests, and an outbox of messages.

Digests are one-row DataFrames built from aggregates. The only collected lists are bounded by
construction: the top-ten products of a period and the ten newest products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import as_date, period_label, resolve_period
from larder.functions.money import MONEY, SUM_MONEY, cents
from larder.operators import catalog, sales
from larder.operators.pairing import fan_out
from larder.operators.scans import attach_totals

DATE_LABEL = "EEEE, d MMMM yyyy"
REPORT_TYPES = ("daily", "weekly", "monthly", "custom")


def daily_kpis_for(orders: DataFrame, items: DataFrame, day) -> DataFrame:
    """One row for ``day``: line revenue, distinct orders with lines, items sold (sum of
    quantity) and line count; zeros when the day has no sales."""
    d = as_date(day)
    lines = sales.lines_in_period(orders, items, d, d)
    return lines.agg(F.coalesce(F.sum("line_total"), F.lit(0)).cast(MONEY).alias("total_revenue"),
                     F.count_distinct("order_id").alias("total_orders"),
                     F.coalesce(F.sum("quantity"), F.lit(0)).cast(MONEY).alias("total_items"),
                     F.count(F.lit(1)).alias("line_count"))


def daily_sales_totals(lines: DataFrame, day) -> DataFrame:
    """One row of totals over the detail lines of ``day``: ``total_items`` is the number of lines and
    ``total_revenue`` the sum of line totals (0 when there are none)."""
    return lines.agg(F.lit(as_date(day)).alias("sale_date"), F.count(F.lit(1)).alias("total_items"),
                     F.coalesce(F.sum("line_total"), F.lit(0)).cast(SUM_MONEY).alias("total_revenue"))


def daily_digest(orders: DataFrame, items: DataFrame, products: DataFrame, day, compat: bool = False):
    """The daily digest for one UTC day, with its side sections.
    Returns ``(digest, day_lines, newest_products)``."""
    d = as_date(day)
    kpis = daily_kpis_for(orders, items, d)
    low = catalog.low_stock_count(products, compat=compat)
    digest = attach_totals(kpis, low).select(
        F.lit(d).alias("report_day"), F.date_format(F.lit(d), DATE_LABEL).alias("date_label"),
        "total_revenue", "total_orders", "total_items", "line_count",
        F.col("low_stock_count").cast("bigint").alias("low_stock_count"))
    return digest, sales.sales_detail(orders, items, products, d), catalog.stock_snapshot(products, 10)


def period_digest_for(orders: DataFrame, items: DataFrame, products: DataFrame, kind: str, day=None,
                      start=None, end=None, month=None, n: int = 10) -> DataFrame:
    """A weekly, monthly or custom digest with its heading: the period is resolved from a day, a
    month or a range (see ``resolve_period``) and the digest gets a ``period_label`` column."""
    lo, hi = resolve_period(day=day, start=start, end=end, month=month)
    return (period_digest(orders, items, products, lo, hi, n)
            .withColumn("report_type", F.lit(kind))
            .withColumn("period_label", F.lit(period_label(kind, lo, hi))))


def period_digest(orders: DataFrame, items: DataFrame, products: DataFrame, start, end, n: int = 10) -> DataFrame:
    """Weekly, monthly or custom digest: recorded revenue and count of orders with lines, average
    order value (0 when none), and the ``n`` top-earning products as an ordered array."""
    summary = sales.sales_summary(orders, items, start, end).select(
        F.coalesce(F.col("total_revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.col("total_orders"))
    summary = summary.withColumn(
        "avg_order_value",
        F.when(F.col("total_orders") > 0, cents(F.col("total_revenue") / F.col("total_orders"))).otherwise(
            F.lit(0).cast(MONEY)))
    top = sales.top_products(orders, items, products, start, end, n)
    # At most n rows are collected into one array.
    top_list = top.agg(F.sort_array(F.collect_list(F.struct(
        "rank", "product_id", F.col("product_name").alias("name"),
        F.col("total_quantity_sold").cast(MONEY).alias("total_quantity"),
        F.col("total_revenue").cast(MONEY).alias("total_revenue")))).alias("top"))
    return attach_totals(summary, top_list).select(
        F.lit(as_date(start)).alias("start_date"), F.lit(as_date(end)).alias("end_date"),
        "total_revenue", "total_orders", "avg_order_value",
        F.transform("top", lambda s: s.dropFields("rank")).alias("top_products"))


def report_outbox(digest: DataFrame, recipients: DataFrame, report_type: str = "daily") -> DataFrame:
    """One message per enabled recipient for a one-row digest: subject and a JSON payload."""
    to = recipients.where(F.coalesce(F.col("enabled"), F.lit(False))).select("recipient_id", "email")
    payload = F.to_json(F.struct(*(F.col(c) for c in digest.columns)))
    msg = digest.select(
        F.lit(report_type).alias("report_type"), F.col("report_day"),
        F.format_string("%s Sales Report - %s", F.initcap(F.lit(report_type)),
                        F.col("report_day").cast("string")).alias("subject"),
        payload.alias("payload"))
    return fan_out(to, msg).select("recipient_id", "email", "report_type", "report_day", "subject", "payload")


def correction_outbox(restated: DataFrame, recipients: DataFrame) -> DataFrame:
    """One message per enabled recipient for each day whose sales report has to be corrected, with the figures as sent
    and as they are now."""
    to = recipients.where(F.coalesce(F.col("enabled"), F.lit(False))).select("recipient_id", "email")
    now = restated.withColumn("total_orders", F.col("sent_orders") + F.col("late_orders")).withColumn(
        "total_revenue", (F.col("sent_revenue") + F.col("late_revenue")).cast(SUM_MONEY))
    messages = now.select(
        F.lit("correction").alias("report_type"), F.col("day").alias("report_day"),
        F.format_string("Corrected Sales Report - %s", F.col("day").cast("string")).alias("subject"),
        F.to_json(F.struct(*now.columns)).alias("payload"))
    return fan_out(messages, to).select("recipient_id", "email", "report_type", "report_day", "subject", "payload")


def manual_report_outbox(orders: DataFrame, items: DataFrame, products: DataFrame, chosen: DataFrame,
                         report_type: str, start=None, end=None) -> DataFrame:
    """One message for each of the ``chosen`` recipients (``recipient_id, email``) with a daily, weekly,
    monthly or custom sales report. A daily report needs one date, the others both."""
    if report_type not in REPORT_TYPES:
        raise ValueError(f"unknown report type: {report_type}")
    if start is None or (end is None and report_type != "daily"):
        raise ValueError("a report needs its start and end dates")
    first, last = as_date(start), as_date(start if end is None else end)
    subject = f"\U0001F4CA {report_type.capitalize()} Sales Report"
    if report_type == "daily":
        digest = daily_digest(orders, items, products, first)[0]
        subject += f" - {first.day}/{first.month}/{first.year}"
    else:
        digest = period_digest(orders, items, products, first, last)
    message = digest.select(
        F.lit(report_type).alias("report_type"), F.lit(first).alias("start_date"), F.lit(last).alias("end_date"),
        F.lit(subject).alias("subject"), "total_revenue", "total_orders", F.to_json(F.struct(*digest.columns)).alias("payload"))
    return fan_out(chosen, message).select("recipient_id", "email", *message.columns)


def as_sections(sections: dict[str, DataFrame]) -> DataFrame:
    """Several report sections as one DataFrame of ``section, row`` (each row as JSON text)."""
    out = None
    for name, df in sections.items():
        part = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def low_stock_outbox(digest: DataFrame, recipients: DataFrame, as_of) -> DataFrame:
    """One low-stock message per enabled recipient when the digest is not empty. The message
    carries the digest's date and size; its product rows stay in the digest table (keyed by
    ``as_of``) for the mailer to read, so no message row embeds an unbounded product list."""
    size = digest.agg(F.count(F.lit(1)).alias("low_products"),
                      F.count_if(F.col("status") == "OUT OF STOCK").alias("out_of_stock"))
    msg = (size.where(F.col("low_products") > 0)
           .select(F.lit("low_stock").alias("report_type"), F.lit(as_date(as_of)).alias("report_day"),
                   F.format_string("Low Stock Alert - %d products need attention",
                                   F.col("low_products")).alias("subject"),
                   F.to_json(F.struct("low_products", "out_of_stock",
                                      F.lit(as_date(as_of)).cast("string").alias("digest_day"))).alias("payload")))
    to = recipients.where(F.coalesce(F.col("enabled"), F.lit(False))).select("recipient_id", "email")
    return fan_out(to, msg).select("recipient_id", "email", "report_type", "report_day", "subject", "payload")
