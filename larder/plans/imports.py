"""Workbook imports and catalog maintenance jobs.

Product import: screen files, normalise header-keyed records, validate, apply defaults, merge into
the catalog in upload order, record one bulk purchase per file, and count per file.
Sales import: screen files, read fields through header aliases, parse, validate each row against the
stock as given, group rows into orders, admit orders in upload order against stock, and count per
file. Patches: validate and apply product updates in arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.money import AMOUNT, MONEY, wide_amount
from larder.operators import maintenance, posting, sheets
from larder.operators.purchasing import record_bulk_purchases
from larder.operators.scans import assign_ids, global_prefix, max_or_zero, prefix_totals
from larder.session import materialize
from larder.plans import defaults as D
from larder.sources.sinks import publish_batch
from larder.sources.tables import Tables

# Columns of the files that tell in which order they came.
UPLOAD_ORDER = ("uploaded_at", "file")

# Product import chain


@dataclass
class ProductImport:
    screened_out: DataFrame  # files refused before import, with their code
    records: DataFrame      # normalised records with their validation code
    typed: DataFrame        # valid records with defaults applied (and upload order)
    upsert: maintenance.UpsertResult
    purchases: DataFrame    # new stock_purchases rows
    purchase_items: DataFrame
    rejects: DataFrame      # file, sheet_row, stage, code
    summary: DataFrame      # per file counts


def product_records(files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    return sheets.validate_products(sheets.normalize_product_rows(files, sheet_rows))


def import_product_workbooks(files: DataFrame, sheet_rows: DataFrame, products: DataFrame,
                             purchases: DataFrame | None = None, purchase_items: DataFrame | None = None,
                             screen: bool = True, compat: bool = False, order=UPLOAD_ORDER,
                             date_systems: DataFrame | None = None) -> ProductImport:
    """Run the product import over every product workbook (only screened ``ok`` files when
    ``screen``), in ``order`` (columns of ``files``). ``date_systems`` is described at ``apply_product_defaults``."""
    pfiles = files.where(F.col("kind") == "products")
    screened = sheets.screen_files(pfiles, sheet_rows)
    screened_out = screened.where(F.col("status") != "ok").select("file", F.col("status").alias("code"))
    if screen:
        pfiles = pfiles.join(screened.where(F.col("status") == "ok").select("file"), "file", "left_semi")
    # Records feed the merge, the rejects and the counts: write them once.
    records = materialize(product_records(pfiles, sheet_rows), "product-records")
    typed = (sheets.apply_product_defaults(records.where(F.col("code").isNull()), date_systems)
             .join(pfiles.select(*{"file", *order}), "file"))
    up = maintenance.upsert_products(products, typed, (*order, "sheet_row"))
    p_base = max_or_zero(purchases, "purchase_id") if purchases is not None else 0
    i_base = max_or_zero(purchase_items, "purchase_item_id") if purchase_items is not None else 0
    heads, lines = record_bulk_purchases(up.applied, pfiles, p_base, i_base, compat)
    rejects = (records.where(F.col("code").isNotNull())
               .select("file", "sheet_row", F.lit("validation").alias("stage"), "code")
               .unionByName(up.errors.select("file", "sheet_row", F.lit("write").alias("stage"), "code")))
    per_record = records.groupBy("file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("code").isNull()).alias("valid_rows"),
        F.count_if(F.col("code").isNotNull()).alias("invalid_rows"))
    inserted = up.applied.groupBy("file").agg(F.count(F.lit(1)).alias("inserted"))
    failed = up.errors.groupBy("file").agg(F.count(F.lit(1)).alias("failed"))
    summary = (pfiles.select("file").join(per_record, "file", "left").join(inserted, "file", "left")
               .join(failed, "file", "left")
               .select("file", *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ["total_rows", "valid_rows", "invalid_rows", "inserted", "failed"]))
               .withColumn("success", F.col("inserted") > 0))
    return ProductImport(screened_out, records, typed, up, heads, lines, rejects, summary)


def screen_files(spark: SparkSession, location: str) -> DataFrame:
    """Accept or reject every uploaded file before import."""
    t = Tables(spark, location)
    return sheets.screen_files(t.workbook_files, t.sheet_rows)


def normalize_product_rows(spark: SparkSession, location: str) -> DataFrame:
    """Header-keyed records of every product workbook row."""
    t = Tables(spark, location)
    return sheets.normalize_product_rows(t.workbook_files, t.sheet_rows)


def validate_products(spark: SparkSession, location: str) -> DataFrame:
    """First failed product rule of every record."""
    t = Tables(spark, location)
    return product_records(t.workbook_files, t.sheet_rows).select("file", "sheet_row", "code")


def apply_product_defaults(spark: SparkSession, location: str) -> DataFrame:
    """Valid product records typed, with catalog defaults."""
    t = Tables(spark, location)
    recs = product_records(t.workbook_files, t.sheet_rows)
    typed = sheets.apply_product_defaults(recs.where(F.col("code").isNull()))
    return (typed.withColumn("price", F.col("price").try_cast(AMOUNT))
            .withColumn("quantity", F.col("quantity").try_cast(MONEY)))


def upsert_products(spark: SparkSession, location: str) -> DataFrame:
    """The catalog after merging every valid product row in upload order."""
    t = Tables(spark, location)
    res = import_product_workbooks(t.workbook_files, t.sheet_rows, t.products, screen=False)
    return res.upsert.products


def product_import_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per screened product workbook: rows read, valid, invalid, merged and failed."""
    t = Tables(spark, location)
    return import_product_workbooks(t.workbook_files, t.sheet_rows, t.products).summary


def import_products(spark: SparkSession, location: str) -> DataFrame:
    """Per product workbook: its counts and the bulk purchase recorded for it."""
    t = Tables(spark, location)
    res = import_product_workbooks(t.workbook_files, t.sheet_rows, t.products,
                                   t.stock_purchases, t.stock_purchase_items)
    per_purchase = res.purchase_items.groupBy("purchase_id").agg(F.count(F.lit(1)).alias("purchase_lines"))
    heads = res.purchases.join(per_purchase, "purchase_id").select(
        "file", "purchase_id", "notes", F.col("total_amount").alias("purchase_total"), "purchase_lines")
    return (res.summary.join(heads, "file", "left")
            .join(t.workbook_files.select("file", "uploaded_at"), "file").orderBy("uploaded_at", "file")
            .select("file", "total_rows", "valid_rows", "invalid_rows", "inserted", "failed", "success",
                    "purchase_id", "purchase_lines", "purchase_total", "notes"))


# Sales import chain


@dataclass
class SalesImport:
    rows: DataFrame         # aliased, parsed rows with product and code
    orders: DataFrame       # one row per formed order: file, sale_day, order_key, seq, status, totals
    lines: DataFrame        # priced lines of the formed orders
    summary: DataFrame      # per file counts
    rejects: DataFrame      # file, sheet_row, stage, code: invalid rows and refused orders
    screened_out: DataFrame  # files refused before import, with their code


def import_sales_workbooks(files: DataFrame, sheet_rows: DataFrame, products: DataFrame,
                           screen: bool = True, order=UPLOAD_ORDER,
                           date_systems: DataFrame | None = None) -> SalesImport:
    """Run the sales import: rows are checked alone against the stock as given, valid rows form
    orders, and orders are admitted file by file in ``order``, then by first row, against that stock, a
    refused order consuming nothing. An order's notes are those of its first valid row, else
    'Excel upload on <upload day>'."""
    sfiles = files.where(F.col("kind") == "sales")
    screened = sheets.screen_files(sfiles, sheet_rows)
    screened_out = screened.where(F.col("status") != "ok").select("file", F.col("status").alias("code"))
    if screen:
        sfiles = sfiles.join(screened.where(F.col("status") == "ok").select("file"), "file", "left_semi")
    aliased = sheets.resolve_sale_aliases(sfiles, sheet_rows)
    # Checked rows feed the orders, the admission, the counts and the rejects: write them once.
    checked = materialize(sheets.validate_sale_rows(
        sheets.parse_sale_fields(aliased, date_systems), products), "sales-rows")
    grouped = sheets.group_sale_rows(checked).join(
        sfiles.select(*{"file", "uploaded_at", *order}), "file")
    heads = (grouped.groupBy(*{"file", "uploaded_at", *order}, "sale_day", "order_key")
             .agg(F.min("sheet_row").alias("first_row"),
                  F.count(F.lit(1)).alias("line_count"), F.sum("qty").alias("total_quantity"),
                  F.min_by("notes", F.col("sheet_row")).alias("row_notes"))
             .withColumn("notes", F.coalesce(F.col("row_notes"), F.concat(
                 F.lit("Excel upload on "), F.date_format("uploaded_at", "yyyy-MM-dd"))))
             .drop("row_notes"))
    slices = int(heads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heads = materialize(global_prefix(heads, [*(F.asc(c) for c in order), F.asc("first_row"), F.asc("order_key")],
                                      {}, slices).withColumnRenamed("_rank", "seq"), "sales-orders")
    lines = (grouped.join(heads.select("file", "sale_day", "order_key", "seq"), ["file", "sale_day", "order_key"])
             .select("seq", F.col("sheet_row").alias("item_no"), "product_id",
                     wide_amount(sheets.leading_number_decimal(F.col("quantity"))).alias("quantity"),
                     "file"))
    admitted = posting.admit_requests(lines.select("seq", "product_id", "quantity"), products)
    priced = posting.price_order_lines(lines, products)
    totals = priced.groupBy("seq").agg(F.sum("line_total").try_cast(MONEY).alias("total_amount"))
    orders = (heads.join(admitted, "seq", "left").join(totals, "seq", "left")
              .select("file", "sale_day", "order_key", "seq", "first_row", "line_count", "total_quantity",
                      "status", F.when(F.col("status") == "accepted", F.col("total_amount")).alias("total_amount"),
                      "notes"))
    per_row = checked.groupBy("file").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_if(F.col("code").isNotNull()).alias("rejected_rows"))
    per_order = orders.groupBy("file").agg(
        F.count(F.lit(1)).alias("orders_attempted"),
        F.count_if(F.col("status") == "accepted").alias("orders_accepted"),
        F.count_if(F.col("status") == "rejected").alias("orders_refused"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("accepted_revenue"))
    summary = (sfiles.select("file").join(per_row, "file", "left").join(per_order, "file", "left")
               .select("file", *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ["rows", "rejected_rows", "orders_attempted", "orders_accepted",
                                           "orders_refused"]),
                       F.coalesce(F.col("accepted_revenue"), F.lit(0)).cast(MONEY).alias("accepted_revenue"))
               .withColumn("success", F.col("orders_accepted") > 0))
    rejects = (checked.where(F.col("code").isNotNull())
               .select("file", "sheet_row", F.lit("validation").alias("stage"), "code")
               .unionByName(orders.where(F.col("status") == "rejected")
                            .select("file", F.col("first_row").alias("sheet_row"), F.lit("admission").alias("stage"),
                                    F.lit("insufficient_stock").alias("code"))))
    return SalesImport(checked, orders, priced, summary, rejects, screened_out)


def resolve_sale_aliases(spark: SparkSession, location: str) -> DataFrame:
    """Sales sheet rows read through the header aliases."""
    t = Tables(spark, location)
    return sheets.resolve_sale_aliases(t.workbook_files, t.sheet_rows)


def parse_sale_fields(spark: SparkSession, location: str) -> DataFrame:
    """Sale day and leading quantity of every aliased sales row."""
    t = Tables(spark, location)
    return (sheets.parse_sale_fields(sheets.resolve_sale_aliases(t.workbook_files, t.sheet_rows))
            .select("file", "sheet_row", "sale_day", "qty"))


def validate_sale_rows(spark: SparkSession, location: str) -> DataFrame:
    """First failure of every sales row."""
    t = Tables(spark, location)
    parsed = sheets.parse_sale_fields(sheets.resolve_sale_aliases(t.workbook_files, t.sheet_rows))
    return sheets.validate_sale_rows(parsed, t.products).select("file", "sheet_row", "product_id", "code")


def group_sale_rows(spark: SparkSession, location: str) -> DataFrame:
    """Orders formed from valid sales rows."""
    t = Tables(spark, location)
    parsed = sheets.parse_sale_fields(sheets.resolve_sale_aliases(t.workbook_files, t.sheet_rows))
    grouped = sheets.group_sale_rows(sheets.validate_sale_rows(parsed, t.products))
    return sheets.sale_orders_from_rows(grouped)


def import_sales(spark: SparkSession, location: str) -> DataFrame:
    """Every order formed from the screened sales workbooks with its admission status."""
    t = Tables(spark, location)
    return import_sales_workbooks(t.workbook_files, t.sheet_rows, t.products).orders


def sales_import_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per screened sales workbook: rows, rejected rows, orders and accepted revenue."""
    t = Tables(spark, location)
    return import_sales_workbooks(t.workbook_files, t.sheet_rows, t.products).summary


# Patches


def patch_products(spark: SparkSession, location: str) -> DataFrame:
    """The catalog after applying every valid product patch in order."""
    t = Tables(spark, location)
    return maintenance.patch_products(t.products, t.product_patches).products


def rename_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Patches that would rename a product to another product's name."""
    t = Tables(spark, location)
    return maintenance.rename_conflicts(t.product_patches, t.products)


def add_products(spark: SparkSession, location: str, entries: DataFrame, as_of=None) -> DataFrame:
    """Products added by hand (``entries``: ``seq`` plus product columns): the added products with
    the id of the manual purchase recorded for each, and refused entries with their reason."""
    from larder.operators.maintenance import add_products as add
    t = Tables(spark, location)
    res = add(t.products, entries, as_of or D.AS_OF, max_or_zero(t.stock_purchases, "purchase_id"),
              max_or_zero(t.stock_purchase_items, "purchase_item_id"))
    with_purchase = res.added.join(res.purchase_items.select("product_id", "purchase_id"), "product_id")
    return (with_purchase.select("product_id", "name", "category", "unit", "quantity", "purchase_id",
                                 F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("reason"))
            .unionByName(res.rejects.select(F.lit(None).cast("bigint").alias("product_id"), "name",
                                            F.lit(None).cast("string").alias("category"),
                                            F.lit(None).cast("string").alias("unit"),
                                            F.lit(None).cast("decimal(18,2)").alias("quantity"),
                                            F.lit(None).cast("bigint").alias("purchase_id"), "seq", "reason")))


def import_products_batch(spark: SparkSession, location: str, out_root: str, batch_id: str) -> ProductImport:
    """Run the product import and publish the new catalog, the bulk purchases and their lines,
    the refused files, the rejects and the per-file counts as one batch, so catalog and purchases appear together."""
    t = Tables(spark, location)
    res = import_product_workbooks(t.workbook_files, t.sheet_rows, t.products, t.stock_purchases,
                                   t.stock_purchase_items)
    publish_batch(spark, out_root, batch_id, {
        "products": res.upsert.products, "stock_purchases": res.purchases.drop("file"),
        "stock_purchase_items": res.purchase_items, "refused_files": res.screened_out, "rejects": res.rejects,
        "summary": res.summary})
    return res


@dataclass
class PostedSales:
    orders: DataFrame    # new sales_orders rows
    lines: DataFrame     # new sales_items rows
    products: DataFrame  # the catalog with the sold stock taken out


def posted_sales(imported: SalesImport, products: DataFrame, order_base: int, item_base: int) -> PostedSales:
    """The accepted orders of a sales import as stored rows: ids above the given ones in admission order, dated at
    midnight of their sale day."""
    accepted = imported.orders.where(F.col("status") == "accepted")
    numbered = assign_ids(accepted, "seq", order_base, "order_id")
    numbered = prefix_totals(numbered, [], "seq", {"lines_before": F.col("line_count").cast("bigint")})
    orders = numbered.select("order_id", F.col("sale_day").cast("timestamp_ntz").alias("order_date"),
                             F.col("total_amount").cast(MONEY).alias("total_amount"))
    lines = (imported.lines.join(numbered.select("seq", "order_id", "lines_before"), "seq")
             .withColumn("line_no", F.row_number().over(Window.partitionBy("seq").orderBy("item_no")))
             .select((F.lit(item_base) + F.col("lines_before") + F.col("line_no")).cast("bigint").alias("order_item_id"),
                     "order_id", F.col("line_no").cast("int").alias("line_no"), "product_id",
                     F.col("quantity").try_cast(AMOUNT).alias("quantity"), "unit_price", "line_total"))
    sold = lines.groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    return PostedSales(orders, lines, posting.stock_after(products, sold))


def import_sales_batch(spark: SparkSession, location: str, out_root: str, batch_id: str) -> SalesImport:
    """Run the sales import and publish, as one batch, the accepted orders and their lines, the catalog with the sold
    stock taken out, refused files, refused rows and orders, and the per-file counts."""
    t = Tables(spark, location)
    res = import_sales_workbooks(t.workbook_files, t.sheet_rows, t.products)
    posted = posted_sales(res, t.products, max_or_zero(t.sales_orders, "order_id"),
                          max_or_zero(t.sales_items, "order_item_id"))
    publish_batch(spark, out_root, batch_id, {
        "sales_orders": posted.orders, "sales_items": posted.lines, "products": posted.products,
        "refused_files": res.screened_out, "rejects": res.rejects, "summary": res.summary})
    return res
