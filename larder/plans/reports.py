"""Report and notification jobs: range reports written as JSON sections, digests, the outbox,
recipient selection and the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import alerts, digests, purchases, sales
from larder.plans import defaults as D
from larder.session import materialize
from larder.sources.sinks import export_report, publish_batch, write_by_month
from larder.sources.tables import Tables, table_path


def sales_report_sections(t: Tables, start, end) -> dict[str, DataFrame]:
    return {"summary": sales.sales_summary(t.sales_orders, t.sales_items, start, end),
            "by_product": sales.sales_by_product(t.sales_orders, t.sales_items, t.products, start, end),
            "by_day": sales.sales_by_day(t.sales_orders, start, end)}


def purchase_report_sections(t: Tables, start, end) -> dict[str, DataFrame]:
    po, pi = t.stock_purchases, t.stock_purchase_items
    return {"summary": purchases.purchase_summary(po, pi, start, end),
            "by_day_type": purchases.purchases_by_day_type(po, start, end),
            "by_product": purchases.purchases_by_product(po, pi, t.products, start, end),
            "details": purchases.purchase_detail(po, pi, t.products, start, end)}


def sales_report(spark: SparkSession, location: str, start=D.PERIOD_START, end=D.PERIOD_END,
                 out: str | None = None) -> DataFrame:
    """Sales report sections (summary, per product, per day) as ``section, row`` JSON rows;
    with ``out`` each section is also written as JSON files."""
    sections = sales_report_sections(Tables(spark, location), start, end)
    if out:
        export_report(sections, out)
    return digests.as_sections(sections)


def purchase_report(spark: SparkSession, location: str, start=D.PERIOD_START, end=D.PERIOD_END,
                    out: str | None = None) -> DataFrame:
    """Purchase report sections (summary, per day and type, per product, details)."""
    sections = purchase_report_sections(Tables(spark, location), start, end)
    if out:
        export_report(sections, out)
    return digests.as_sections(sections)


def daily_digest(spark: SparkSession, location: str, day=D.REPORT_DAY) -> DataFrame:
    """The daily sales digest for one UTC day."""
    t = Tables(spark, location)
    return digests.daily_digest(t.sales_orders, t.sales_items, t.products, day)[0]


def period_digest(spark: SparkSession, location: str, start=D.PERIOD_START, end=D.PERIOD_END) -> DataFrame:
    """The sales digest of a period with its top ten products."""
    t = Tables(spark, location)
    return digests.period_digest(t.sales_orders, t.sales_items, t.products, start, end)


def report_outbox(spark: SparkSession, location: str, day=D.REPORT_DAY) -> DataFrame:
    """One daily-digest message per enabled recipient."""
    t = Tables(spark, location)
    digest = digests.daily_kpis_for(t.sales_orders, t.sales_items, day).select(
        F.lit(day).cast("date").alias("report_day"), "total_revenue", "total_orders", "total_items")
    return digests.report_outbox(digest, t.alert_recipients)


def list_recipients(spark: SparkSession, location: str, active: bool = True) -> DataFrame:
    """The mail list: enabled recipients, or all of them."""
    return alerts.list_recipients(Tables(spark, location).alert_recipients, active)


def select_recipients(spark: SparkSession, location: str, ids=None) -> DataFrame:
    """Recipients named for a manual report. Without ``ids``, those addressed by the latest manual
    report run in the delivery log."""
    t = Tables(spark, location)
    return alerts.select_recipients(t.alert_recipients,
                                    alerts.latest_manual_recipients(t.deliveries) if ids is None else ids)


def manual_report_outbox(spark: SparkSession, location: str, report_type: str = "custom", start=D.PERIOD_START,
                         end=D.PERIOD_END, ids=None) -> DataFrame:
    """A sales report addressed to recipients chosen by hand (see ``select_recipients``), disabled ones
    included."""
    t = Tables(spark, location)
    return digests.manual_report_outbox(t.sales_orders, t.sales_items, t.products,
                                        select_recipients(spark, location, ids), report_type, start, end)


def log_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Alert-log rows for every successful delivery."""
    t = Tables(spark, location)
    return alerts.log_deliveries(t.deliveries, alerts.low_stock_summaries(t.products))


def daily_sales_totals(spark: SparkSession, location: str, day=D.REPORT_DAY) -> DataFrame:
    """Number of sale lines and revenue of one day."""
    t = Tables(spark, location)
    return digests.daily_sales_totals(sales.sales_detail(t.sales_orders, t.sales_items, t.products, day), day)


def restated_daily_reports(spark: SparkSession, location: str) -> DataFrame:
    """Daily sales reports that sales posted later made wrong, with the figures as sent and those that came late."""
    t = Tables(spark, location)
    return sales.restated_daily_reports(t.sales_orders, t.sales_items)


def publish_corrections(spark: SparkSession, location: str, out_root: str, batch_id: str) -> None:
    """Publish the restated days with one correction message per day and enabled recipient as one batch (a replay of
    the same batch id writes nothing)."""
    restated = materialize(restated_daily_reports(spark, location), "restated-days")
    publish_batch(spark, out_root, batch_id, {
        "restated_days": restated,
        "outbox": digests.correction_outbox(restated, Tables(spark, location).alert_recipients)})


def publish_sales_sheet(spark: SparkSession, location: str, out_root: str, batch_id: str, day=D.REPORT_DAY) -> None:
    """Publish a day's totals beside its sale lines as one batch under ``out_root`` (a replay of the same batch id
    writes nothing)."""
    t = Tables(spark, location)
    publish_batch(spark, out_root, batch_id, {
        "totals": daily_sales_totals(spark, location, day),
        "lines": sales.sales_detail(t.sales_orders, t.sales_items, t.products, day)})


def store_by_month(spark: SparkSession, location: str, out: str) -> None:
    """Store the tables that period reports read under the new folder ``out``, orders and receipts with their lines by
    month. Every report job runs on that folder as on ``location``, but reads only the months it covers."""
    t = Tables(spark, location)
    write_by_month(t.sales_orders, t.sales_items, "order_id", "order_date",
                   table_path(out, "sales_orders"), table_path(out, "sales_items"))
    write_by_month(t.stock_purchases, t.stock_purchase_items, "purchase_id", "purchase_date",
                   table_path(out, "stock_purchases"), table_path(out, "stock_purchase_items"))
    for name in ("products", "alert_recipients"):
        getattr(t, name).write.parquet(table_path(out, name))


def publish_daily_digest(spark: SparkSession, location: str, out_root: str, batch_id: str, day=D.REPORT_DAY) -> None:
    """Publish a day's digest with the day's sale lines and the newest products as one batch under
    ``out_root`` (a replay of the same batch id writes nothing)."""
    t = Tables(spark, location)
    digest, lines, newest = digests.daily_digest(t.sales_orders, t.sales_items, t.products, day)
    publish_batch(spark, out_root, batch_id, {"daily_digest": digest, "day_lines": lines, "newest_products": newest})


def publish_alert_log(spark: SparkSession, location: str, out_root: str, batch_id: str) -> None:
    """Publish the alert-log rows of all successful deliveries as one batch."""
    publish_batch(spark, out_root, batch_id, {"alert_logs": log_deliveries(spark, location)})


def publish_recipient_settings(spark: SparkSession, location: str, out_root: str, batch_id: str) -> None:
    """Publish the mail list after all requested changes of settings as one batch."""
    t = Tables(spark, location)
    changed = alerts.update_recipient_settings(t.alert_recipients, t.recipient_updates)
    publish_batch(spark, out_root, batch_id, {"alert_recipients": changed})
