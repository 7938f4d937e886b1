"""Product catalog: lookups, search and paging, name keys, stock status, expiry and cover."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import as_date, timestamp_in_days
from larder.functions.text import name_key, trim_ws

PRODUCT_COLUMNS = ["product_id", "name", "category", "unit", "quantity", "price",
                   "expiry_date", "reorder_level", "supplier_id"]


def products_by_id(products: DataFrame, ids) -> DataFrame:
    """Products whose id is in ``ids``: a Python list (an IN filter pushed to the scan) or a
    DataFrame with a ``product_id`` column (a semi join)."""
    if isinstance(ids, DataFrame):
        return products.join(ids.select("product_id"), "product_id", "left_semi")
    return products.where(F.col("product_id").isin(list(ids)))


def product_name_index(products: DataFrame) -> DataFrame:
    """Each case-blind name key with the product a name lookup returns (the lowest id) and how
    many products share the key."""
    return (products.groupBy(name_key(F.col("name")).alias("name_key"))
            .agg(F.min("product_id").alias("product_id"), F.count(F.lit(1)).alias("product_count")))


def products_by_name(products: DataFrame, names: DataFrame, name_col: str = "name") -> DataFrame:
    """The product that each distinct name in ``names`` refers to: ``name_key`` and the product's columns.
    Names match case-blind without trailing white space; of several holders the lowest id counts.
    Unknown and NULL names give no row."""
    wanted = names.select(name_key(F.col(name_col)).alias("name_key")).distinct()
    held = products.withColumn("name_key", name_key(F.col("name"))).join(wanted, "name_key", "left_semi")
    return (held.groupBy("name_key").agg(F.min_by(F.struct(*PRODUCT_COLUMNS), "product_id").alias("p"))
            .select("name_key", "p.*"))


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Name keys held by two or more products, with their ids and normalised units."""
    return (products.groupBy(name_key(F.col("name")).alias("name_key"))
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.sort_array(F.collect_list("product_id")).alias("product_ids"),
                 F.sort_array(F.collect_set(F.lower(trim_ws(F.col("unit"))))).alias("units"))
            .where(F.col("product_count") >= 2))


def _escape_like(term: str) -> str:
    """Keep ``%`` and ``_`` as wildcards; make the escape character itself literal."""
    return term.replace("\\", "\\\\")


def _positive_int(value, default: int) -> int:
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return default
    return n if n > 0 else default


def search_products(products: DataFrame, search: str | None = None, category: str | None = None,
                    page=1, limit=20) -> DataFrame:
    """One page of the catalog, newest first. An empty ``search`` or ``category`` is skipped; a
    page or limit that is 0 or not a number takes its default. The page is a distributed top-k
    with an offset, so only ``page * limit`` rows per task reach the final merge."""
    page = _positive_int(page, 1)
    limit = _positive_int(limit, 20)
    cond = F.lit(True)
    if search:
        cond = cond & F.col("name").ilike(f"%{_escape_like(search)}%")
    if category:
        cond = cond & (name_key(F.col("category")) == name_key(F.lit(category)))
    offset = (page - 1) * limit
    ordered = products.where(cond).orderBy(F.desc("product_id"))
    page_rows = ordered.offset(offset).limit(limit) if offset else ordered.limit(limit)
    # At most ``limit`` rows remain here.
    pos = F.row_number().over(Window.orderBy(F.desc("product_id"))) + F.lit(offset)
    return page_rows.select(pos.cast("bigint").alias("position"), *PRODUCT_COLUMNS)


def stock_snapshot(products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest products (highest ids) with stock and a Low/Good status."""
    status = F.when(F.col("quantity") <= F.col("reorder_level"), "Low").otherwise("Good")
    return (products.orderBy(F.desc("product_id")).limit(n)
            .select("product_id", "name", "quantity", "unit", status.alias("status")))


def is_low(quantity="quantity", reorder_level="reorder_level"):
    """Stock at or below its reorder level; a NULL on either side is not low."""
    return F.coalesce(F.col(quantity) <= F.col(reorder_level), F.lit(False))


def low_stock(products: DataFrame) -> DataFrame:
    """Products at or below their reorder level."""
    return products.where(is_low()).select("product_id", "name", "category", "unit", "quantity",
                                           "reorder_level")


def low_stock_severity(products: DataFrame, compat: bool = False) -> DataFrame:
    """Low products with ``status``: OUT OF STOCK at or below zero, else LOW STOCK. With
    ``compat`` only exactly zero counts as out of stock (the legacy labelling)."""
    out = (F.col("quantity") == 0) if compat else (F.col("quantity") <= 0)
    return low_stock(products).withColumn("status", F.when(out, "OUT OF STOCK").otherwise("LOW STOCK"))


def low_stock_digest(products: DataFrame, as_of, compat: bool = False) -> DataFrame:
    """Dated list of low products with severity. The result is empty (no digest) when nothing
    is low."""
    return low_stock_severity(products, compat).select(
        F.lit(as_date(as_of)).alias("as_of"), "product_id", "name", "category", "unit", "quantity",
        "reorder_level", "status")


def low_stock_count(products: DataFrame, compat: bool = False, newest: int = 20) -> DataFrame:
    """Number of low products. ``compat`` counts only among the ``newest`` products, the legacy daily
    mail figure that reused the first catalog page."""
    src = products.orderBy(F.desc("product_id")).limit(newest) if compat else products
    return src.agg(F.count_if(is_low()).alias("low_stock_count"))


def expiring_stock(products: DataFrame, as_of, days: int) -> DataFrame:
    """Products in stock whose expiry date has passed or falls within ``days`` of ``as_of``."""
    d = as_date(as_of)
    limit = d + _dt.timedelta(days=int(days))
    days_left = F.datediff(F.col("expiry_date"), F.lit(d))
    return (products.where((F.col("quantity") > 0) & (F.col("expiry_date") <= F.lit(limit)))
            .select("product_id", "name", "unit", "quantity", "expiry_date",
                    days_left.cast("int").alias("days_left"),
                    F.when(F.col("expiry_date") < F.lit(d), "expired").otherwise("expiring").alias("status")))


def stock_cover_days(products: DataFrame, orders: DataFrame, items: DataFrame, as_of,
                     window_days: int = 28) -> DataFrame:
    """Days the current stock lasts at the average daily quantity sold over the ``window_days``
    days ending on ``as_of``."""
    d = as_date(as_of)
    start = d - _dt.timedelta(days=window_days - 1)
    heads = orders.where(timestamp_in_days(F.col("order_date"), start, d)).select("order_id")
    sold = (items.join(heads, "order_id").groupBy("product_id")
            .agg((F.sum("quantity").cast("double") / window_days).alias("avg_daily_sold")))
    avg = F.coalesce(F.col("avg_daily_sold"), F.lit(0.0))
    return (products.select("product_id", "quantity").join(sold, "product_id", "left")
            .select("product_id", "quantity", avg.alias("avg_daily_sold"),
                    F.when(avg != 0, F.col("quantity").cast("double") / avg).alias("cover_days")))
