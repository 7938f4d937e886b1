"""Reporting and maintenance jobs over a folder of tables.

Every function takes ``(spark, location, ...)``: ``location`` is the folder that holds the tables
(``<location>/<table>.parquet``) and the keyword arguments are the job's parameters, with the
defaults of ``larder.plans.defaults``. Each returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import alerts, catalog, costing, forecast, insights, purchases, sales, sketches
from larder.plans import defaults as D
from larder.sources.tables import Tables

# Sales reports


def sales_summary(spark: SparkSession, location: str, start=D.PERIOD_START, end=D.PERIOD_END) -> DataFrame:
    """Sales totals over a period, each order counted once."""
    t = Tables(spark, location)
    return sales.sales_summary(t.sales_orders, t.sales_items, start, end)


def sales_summary_compat(spark: SparkSession, location: str, start=D.PERIOD_START,
                         end=D.PERIOD_END) -> DataFrame:
    """Sales totals over a period with header totals repeated once per line."""
    t = Tables(spark, location)
    return sales.sales_summary_compat(t.sales_orders, t.sales_items, start, end)


def sales_by_product(spark: SparkSession, location: str, start=D.PERIOD_START, end=D.PERIOD_END) -> DataFrame:
    """Per-product quantity, mean unit price and revenue over a period."""
    t = Tables(spark, location)
    return sales.sales_by_product(t.sales_orders, t.sales_items, t.products, start, end)


def sales_by_day(spark: SparkSession, location: str, start=D.PERIOD_START, end=D.PERIOD_END) -> DataFrame:
    """Orders and recorded revenue per UTC day over a period."""
    t = Tables(spark, location)
    return sales.sales_by_day(t.sales_orders, start, end)


def sales_detail(spark: SparkSession, location: str, day=D.REPORT_DAY) -> DataFrame:
    """Every sale line of one UTC day with order and product details."""
    t = Tables(spark, location)
    return sales.sales_detail(t.sales_orders, t.sales_items, t.products, day)


def top_products(spark: SparkSession, location: str, start=D.PERIOD_START, end=D.PERIOD_END,
                 n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue products over a period."""
    t = Tables(spark, location)
    return sales.top_products(t.sales_orders, t.sales_items, t.products, start, end, n)


def daily_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Per-day revenue, orders, items and lines over the whole history."""
    t = Tables(spark, location)
    return sales.daily_kpis(t.sales_orders, t.sales_items)


def month_to_date_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Daily revenue with the running month-to-date total."""
    t = Tables(spark, location)
    return sales.month_to_date_revenue(t.sales_orders, t.sales_items)


def monthly_category_sales(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, quantity, orders and products per month and category."""
    t = Tables(spark, location)
    return sales.monthly_category_sales(t.sales_orders, t.sales_items, t.products)


def hourly_sales_profile(spark: SparkSession, location: str) -> DataFrame:
    """Orders, revenue and items by weekday and hour."""
    t = Tables(spark, location)
    return sales.hourly_sales_profile(t.sales_orders, t.sales_items)


def reconcile_order_totals(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose recorded total differs from their lines."""
    t = Tables(spark, location)
    return sales.reconcile_order_totals(t.sales_orders, t.sales_items)


def late_posted_orders(spark: SparkSession, location: str) -> DataFrame:
    """Orders back-dated by more than an hour against earlier postings."""
    t = Tables(spark, location)
    return sales.late_posted_orders(t.sales_orders)


def top_products_per_category(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    """The best-selling products of each category over the whole history."""
    t = Tables(spark, location)
    return sales.top_products_per_category(t.sales_items, t.products, k)


# Purchase reports


def purchase_summary(spark: SparkSession, location: str, start=D.PERIOD_START, end=D.PERIOD_END) -> DataFrame:
    """Purchase totals over a period, each receipt counted once."""
    t = Tables(spark, location)
    return purchases.purchase_summary(t.stock_purchases, t.stock_purchase_items, start, end)


def purchase_summary_compat(spark: SparkSession, location: str, start=D.PERIOD_START,
                            end=D.PERIOD_END) -> DataFrame:
    """Purchase totals with receipt totals repeated once per line."""
    t = Tables(spark, location)
    return purchases.purchase_summary_compat(t.stock_purchases, t.stock_purchase_items, start, end)


def purchases_by_day_type(spark: SparkSession, location: str, start=D.PERIOD_START,
                          end=D.PERIOD_END) -> DataFrame:
    """Receipts and value per day and purchase type."""
    t = Tables(spark, location)
    return purchases.purchases_by_day_type(t.stock_purchases, start, end)


def purchases_by_product(spark: SparkSession, location: str, start=D.PERIOD_START,
                         end=D.PERIOD_END) -> DataFrame:
    """Quantity, mean unit price and spend per product over a period."""
    t = Tables(spark, location)
    return purchases.purchases_by_product(t.stock_purchases, t.stock_purchase_items, t.products, start, end)


def purchase_detail(spark: SparkSession, location: str, start=D.PERIOD_START, end=D.PERIOD_END) -> DataFrame:
    """Every receipt line of a period with details."""
    t = Tables(spark, location)
    return purchases.purchase_detail(t.stock_purchases, t.stock_purchase_items, t.products, start, end)


def reconcile_purchase_totals(spark: SparkSession, location: str) -> DataFrame:
    """Receipts whose recorded total differs from their lines, or without lines."""
    t = Tables(spark, location)
    return purchases.reconcile_purchase_totals(t.stock_purchases, t.stock_purchase_items)


def supplier_spend(spark: SparkSession, location: str) -> DataFrame:
    """Spend per supplier and month."""
    t = Tables(spark, location)
    return purchases.supplier_spend(t.stock_purchases, t.stock_purchase_items, t.products)


def stock_valuation(spark: SparkSession, location: str) -> DataFrame:
    """Stock on hand at the latest purchase cost."""
    t = Tables(spark, location)
    return purchases.stock_valuation(t.products, t.stock_purchases, t.stock_purchase_items)


def stock_movement_by_product(spark: SparkSession, location: str, start=D.PERIOD_START,
                              end=D.PERIOD_END) -> DataFrame:
    """Quantity received and sold per product over a period."""
    t = Tables(spark, location)
    return purchases.stock_movement_by_product(t.sales_orders, t.sales_items, t.stock_purchases,
                                               t.stock_purchase_items, start, end)


# Catalog


def products_by_id(spark: SparkSession, location: str, ids=None) -> DataFrame:
    """Catalog rows of the given products; without ``ids``, of those that stored patches name."""
    t = Tables(spark, location)
    return catalog.products_by_id(t.products, t.product_patches if ids is None else ids)


def products_by_name(spark: SparkSession, location: str, names=None) -> DataFrame:
    """The product that each name refers to; without ``names``, for the names that stored patches ask for."""
    t = Tables(spark, location)
    if names is None:
        wanted = t.product_patches.select(F.get_json_object("body", "$.name").alias("name"))
    else:
        wanted = spark.createDataFrame([(name,) for name in names], "name string")
    return catalog.products_by_name(t.products, wanted)


def product_name_index(spark: SparkSession, location: str) -> DataFrame:
    """Each case-blind name with the product a lookup returns."""
    return catalog.product_name_index(Tables(spark, location).products)


def duplicate_product_names(spark: SparkSession, location: str) -> DataFrame:
    """Name keys that several products share."""
    return catalog.duplicate_product_names(Tables(spark, location).products)


def search_products(spark: SparkSession, location: str, search=D.SEARCH_TERM, category=D.SEARCH_CATEGORY,
                    page=1, limit=20) -> DataFrame:
    """One page of a catalog search, newest first."""
    return catalog.search_products(Tables(spark, location).products, search, category, page, limit)


def stock_snapshot(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    """The newest products with a Low/Good status."""
    return catalog.stock_snapshot(Tables(spark, location).products, n)


def low_stock_digest(spark: SparkSession, location: str, as_of=D.AS_OF) -> DataFrame:
    """Dated low-stock list with severity."""
    return catalog.low_stock_digest(Tables(spark, location).products, as_of)


def expiring_stock(spark: SparkSession, location: str, as_of=D.AS_OF, days=D.EXPIRY_HORIZON_DAYS) -> DataFrame:
    """Products in stock that expired or expire soon."""
    return catalog.expiring_stock(Tables(spark, location).products, as_of, days)


def stock_cover_days(spark: SparkSession, location: str, as_of=D.AS_OF) -> DataFrame:
    """Days of stock left at recent average sales."""
    t = Tables(spark, location)
    return catalog.stock_cover_days(t.products, t.sales_orders, t.sales_items, as_of)


# Recipients and alerts


def recipients_by_channel(spark: SparkSession, location: str, channel: str = "auto") -> DataFrame:
    """Enabled recipients of one channel."""
    return alerts.recipients_by_channel(Tables(spark, location).alert_recipients, channel)


def recipient_settings(spark: SparkSession, location: str) -> DataFrame:
    """All recipients with their flags, by address."""
    return alerts.recipient_settings(Tables(spark, location).alert_recipients)


def update_recipient_settings(spark: SparkSession, location: str) -> DataFrame:
    """Recipients after applying every settings change."""
    t = Tables(spark, location)
    return alerts.update_recipient_settings(t.alert_recipients, t.recipient_updates)


def recipient_email_issues(spark: SparkSession, location: str) -> DataFrame:
    """Recipient addresses unusable as stored."""
    return alerts.recipient_email_issues(Tables(spark, location).alert_recipients)


def delivery_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per send run: reached and failed addresses."""
    return alerts.delivery_summary(Tables(spark, location).deliveries)


def low_stock_alerts(spark: SparkSession, location: str) -> DataFrame:
    """One alert per enabled recipient and low product."""
    t = Tables(spark, location)
    return alerts.low_stock_alerts(t.products, t.alert_recipients)


# Insights and estimates


def abc_classification(spark: SparkSession, location: str) -> DataFrame:
    """ABC class of every sold product by cumulative revenue share."""
    return insights.abc_classification(Tables(spark, location).sales_items)


def frequent_product_pairs(spark: SparkSession, location: str, min_orders: int = D.MIN_PAIR_ORDERS) -> DataFrame:
    """Product pairs sold together in at least ``min_orders`` orders."""
    return insights.frequent_product_pairs(Tables(spark, location).sales_items, min_orders)


def revenue_anomaly_days(spark: SparkSession, location: str) -> DataFrame:
    """Days with revenue far from the previous four weeks."""
    t = Tables(spark, location)
    return insights.revenue_anomaly_days(t.sales_orders, t.sales_items)


def approx_distinct_products_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct products sold per day."""
    t = Tables(spark, location)
    return sketches.approx_distinct_products_by_day(t.sales_orders, t.sales_items)


def order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate order-value percentiles per month."""
    return sketches.order_value_quantiles(Tables(spark, location).sales_orders)


def approx_top_products(spark: SparkSession, location: str) -> DataFrame:
    """Products on at least 1 % of sale lines."""
    return sketches.approx_top_products(Tables(spark, location).sales_items)


def demand_forecast(spark: SparkSession, location: str, as_of=D.AS_OF, horizon: int = 14) -> DataFrame:
    """Daily quantity forecast per product for the days after ``as_of``."""
    t = Tables(spark, location)
    return forecast.demand_forecast(t.sales_orders, t.sales_items, t.products, as_of, horizon)


def forecast_backtest(spark: SparkSession, location: str, test_days: int = 14) -> DataFrame:
    """Forecasts for the last days of sales, made without them, beside what was sold."""
    t = Tables(spark, location)
    return forecast.forecast_backtest(t.sales_orders, t.sales_items, test_days)


def reorder_suggestions(spark: SparkSession, location: str, as_of=D.AS_OF, horizon: int = 14) -> DataFrame:
    """Products to reorder and how much."""
    t = Tables(spark, location)
    return forecast.reorder_suggestions(t.sales_orders, t.sales_items, t.products, t.stock_purchase_items,
                                        as_of, horizon)


def add_recipients(spark: SparkSession, location: str, new: DataFrame) -> DataFrame:
    """Recipients after appending the addresses in ``new`` (``seq, email``)."""
    return alerts.add_recipients(Tables(spark, location).alert_recipients, new)[0]


def stock_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Daily received, sold, net and closing stock per product."""
    t = Tables(spark, location)
    return purchases.stock_ledger(t.products, t.sales_orders, t.sales_items, t.stock_purchases,
                                  t.stock_purchase_items)


def supplier_price_trend(spark: SparkSession, location: str) -> DataFrame:
    """Monthly purchase cost per supplier and product with its change."""
    t = Tables(spark, location)
    return purchases.supplier_price_trend(t.products, t.stock_purchases, t.stock_purchase_items)


def food_cost_margin(spark: SparkSession, location: str) -> DataFrame:
    """Cost of goods sold and margin per product and month, first in, first out."""
    t = Tables(spark, location)
    return costing.food_cost_margin(t.sales_orders, t.sales_items, t.stock_purchases, t.stock_purchase_items)


def stock_by_receipt(spark: SparkSession, location: str) -> DataFrame:
    """The receipts that stock on hand still comes from, at the price paid."""
    t = Tables(spark, location)
    return costing.stock_by_receipt(t.products, t.stock_purchases, t.stock_purchase_items)
