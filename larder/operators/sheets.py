"""Uploaded workbook rows: screening, header normalisation, alias resolution, field parsing and
row validation for product and sales sheets.

Sheet rows arrive as ``file, sheet_row, cells`` where ``cells`` is a positional array of
``struct<kind, text>`` (NULL for an empty cell). Row 1 is the header. Header rows are joined back
to their data rows on ``file``; one file can be very large, and adaptive execution splits such a
skewed partition (the header side is one row per file). Ordered per-file positions are computed
with the chunked ``prefix_totals`` rather than a window over the whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import iso_utc_day, serial_to_date
from larder.functions.json_rules import NUMERIC_TEXT
from larder.functions.money import wide_amount
from larder.functions.text import WHITE, trim_ws
from larder.operators.catalog import product_name_index
from larder.operators.scans import prefix_totals

PRODUCT_FILE_LIMIT = 5 * 1024 * 1024
SALE_ALIASES = {
    # Header names each sales field is read from, in order of preference.
    "sale_date": ["sale_date", "saleDate", "date"],
    "product_name": ["product_name", "productName", "product", "name"],
    "quantity": ["quantity", "qty", "amount"],
    "order_ref": ["order_ref", "orderRef", "order"],
    "notes": ["notes", "note", "description"],
}


def distinct_rows(sheet_rows: DataFrame) -> DataFrame:
    """Sheet rows with repeated deliveries of the same (file, row) removed."""
    return sheet_rows.dropDuplicates(["file", "sheet_row"])


def has_value(cells: Column) -> Column:
    """Whether any cell of a row is filled."""
    return F.exists(cells, lambda c: c.isNotNull())


def screen_files(files: DataFrame, sheet_rows: DataFrame, max_bytes: int = PRODUCT_FILE_LIMIT) -> DataFrame:
    """Accept or reject each uploaded file: ``wrong_type`` (not .xlsx/.xls), ``too_large`` (product
    files above ``max_bytes``; sales files have no cap), ``unreadable`` (no decoded rows),
    ``no_data`` (no data row with a value), else ``ok``; with its number of data rows."""
    # Repeated copies of a row are identical, so counting distinct row numbers ignores them
    # without moving the cell arrays through a de-duplication.
    per_file = sheet_rows.groupBy("file").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.when((F.col("sheet_row") > 1) & has_value(F.col("cells")),
                                F.col("sheet_row"))).alias("data_rows"))
    j = files.join(per_file, "file", "left")
    status = (F.when(~F.lower(F.col("file")).rlike(r"\.xlsx?$"), "wrong_type")
              .when((F.col("kind") == "products") & (F.col("size_bytes") > max_bytes), "too_large")
              .when(F.col("_rows").isNull(), "unreadable")
              .when(F.coalesce(F.col("data_rows"), F.lit(0)) == 0, "no_data")
              .otherwise("ok"))
    return j.select("file", "kind", status.alias("status"),
                    F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"))


def _rows_of_kind(files: DataFrame, sheet_rows: DataFrame, kind: str) -> DataFrame:
    """Distinct rows of the files uploaded through route ``kind``; the route filter runs before
    the de-duplication so only those rows are shuffled."""
    chosen = sheet_rows.join(files.where(F.col("kind") == kind).select("file"), "file", "left_semi")
    return distinct_rows(chosen)


def _with_header(rows: DataFrame, header_cols=None) -> DataFrame:
    """Data rows (``sheet_row > 1``) with columns derived once per file from its header row
    (``header_cols`` maps names to expressions over ``cells``; default: the raw ``header``)."""
    header_cols = header_cols or {"header": F.col("cells")}
    header = rows.where(F.col("sheet_row") == 1).select(
        "file", *(expr.alias(name) for name, expr in header_cols.items()))
    return rows.where(F.col("sheet_row") > 1).join(header, "file")


def normalise_header(text: Column) -> Column:
    """Trim, lower-case and join white-space runs with '_': ' Reorder  Level ' -> reorder_level."""
    return F.regexp_replace(F.lower(trim_ws(text)), f"{WHITE}+", "_")


def normalize_product_rows(files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Product sheet rows as header-keyed records: ``file, sheet_row, fields`` where ``fields``
    maps each normalised header to the cell in its column. Blank headers are dropped without
    shifting other columns, empty cells are left out, rows without any field are dropped, and
    when two headers normalise alike the rightmost non-empty cell wins."""
    keys = F.transform(F.col("cells"), lambda h: normalise_header(h["text"]))
    rows = _with_header(_rows_of_kind(files, sheet_rows, "products"), {"keys": keys})
    entries = F.filter(
        F.transform(F.col("cells"), lambda c, i: F.struct(F.try_element_at(F.col("keys"), i + 1).alias("key"),
                                                          c.alias("value"))),
        lambda e: e["value"].isNotNull() & e["key"].isNotNull() & (e["key"] != ""))
    staged = rows.select("file", "sheet_row", entries.alias("_e")).where(F.size("_e") > 0)
    staged = staged.withColumn("_rk", F.reverse(F.transform("_e", lambda e: e["key"])))
    # Keep an entry only where its key occurs last: the rightmost cell wins.
    last_wins = F.filter("_e", lambda e, i: F.size("_e") - F.array_position(F.col("_rk"), e["key"]) == i)
    return staged.select("file", "sheet_row", F.map_from_entries(last_wins).alias("fields"))


def _is_number(cell: Column) -> Column:
    """A number cell, or a string cell whose text is a decimal number."""
    return F.coalesce((cell["kind"] == "number")
                      | ((cell["kind"] == "string") & F.trim(cell["text"]).rlike(NUMERIC_TEXT)), F.lit(False))


def _number(cell: Column) -> Column:
    return F.when(_is_number(cell), F.trim(cell["text"]).try_cast("decimal(38,10)"))


def _is_string_of(cell: Column, lo: int, hi: int) -> Column:
    return F.coalesce((cell["kind"] == "string") & F.length(cell["text"]).between(lo, hi), F.lit(False))


def validate_products(records: DataFrame) -> DataFrame:
    """Records with ``code``: the first failed product rule (NULL when valid). Rules, in order:
    name a string of 2-255 characters; category a string of at most 100; unit a string of at
    most 50; quantity a number >= 0; then, when present, price a number >= 0, expiry_date a
    number or an ISO date, reorder_level a number >= 0, supplier_id a number."""
    f = F.col("fields")

    def cell(k):
        return F.element_at(f, F.lit(k))

    def present(k):
        return cell(k).isNotNull()

    def non_negative(k):
        return F.coalesce(_number(cell(k)) >= 0, F.lit(False))

    expiry_ok = _is_number(cell("expiry_date")) | (
        (cell("expiry_date")["kind"] == "string") & iso_utc_day(cell("expiry_date")["text"]).isNotNull())
    code = (F.when(~_is_string_of(cell("name"), 2, 255), "name")
            .when(~_is_string_of(cell("category"), 0, 100), "category")
            .when(~_is_string_of(cell("unit"), 0, 50), "unit")
            .when(~non_negative("quantity"), "quantity")
            .when(present("price") & ~non_negative("price"), "price")
            .when(present("expiry_date") & ~F.coalesce(expiry_ok, F.lit(False)), "expiry_date")
            .when(present("reorder_level") & ~non_negative("reorder_level"), "reorder_level")
            .when(present("supplier_id") & ~_is_number(cell("supplier_id")), "supplier_id"))
    return records.withColumn("code", code)


def apply_product_defaults(valid: DataFrame, date_systems: DataFrame | None = None) -> DataFrame:
    """Typed product rows from valid records: amounts rounded half-up to cents; a missing or zero
    price or supplier becomes NULL and a missing or zero reorder level becomes 10; levels and ids
    are truncated toward zero; expiry from a serial day number (1904 system for the files flagged
    in ``date_systems``) or an ISO date."""
    flag = None
    if date_systems is not None:
        valid = valid.join(date_systems.select("file", F.col("date1904").alias("_d1904")), "file", "left")
        flag = F.col("_d1904")
    f = F.col("fields")

    def cell(k):
        return F.element_at(f, F.lit(k))

    def num(k):
        return _number(cell(k))

    expiry = F.when(_is_number(cell("expiry_date")), serial_to_date(num("expiry_date"), flag)) \
        .otherwise(iso_utc_day(cell("expiry_date")["text"]))
    price = wide_amount(num("price"))
    reorder = num("reorder_level").try_cast("int")
    supplier = num("supplier_id").try_cast("bigint")
    return valid.select(
        "file", "sheet_row",
        cell("name")["text"].alias("name"), cell("category")["text"].alias("category"),
        cell("unit")["text"].alias("unit"),
        wide_amount(num("quantity")).alias("quantity"),
        F.when(price != 0, price).alias("price"),
        expiry.alias("expiry_date"),
        F.when(F.coalesce(reorder, F.lit(0)) == 0, F.lit(10)).otherwise(reorder).cast("int").alias("reorder_level"),
        F.when(supplier != 0, supplier).alias("supplier_id"))


def _truthy(cell: Column) -> Column:
    """Whether a cell counts as a value: not empty, not '', not the number 0, not false."""
    kind, text = cell["kind"], cell["text"]
    return F.coalesce(
        cell.isNotNull()
        & ~((kind == "string") & (text == ""))
        & ~((kind == "number") & (text.try_cast("double") == 0))
        & ~((kind == "boolean") & (F.lower(text) == "false")), F.lit(False))


def resolve_sale_aliases(files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Sales sheet data rows read through the header alias lists (exact header text): each field
    is the first truthy cell among its aliases. ``date_kind`` is the kind of the chosen date cell.
    Rows without any value are dropped."""
    header_text = F.transform(F.col("cells"), lambda h: h["text"])
    # Column positions of every alias, found once per file on its header row.
    positions = {f"_p_{a}": F.array_position(header_text, a).cast("int")
                 for aliases in SALE_ALIASES.values() for a in aliases}
    rows = _with_header(_rows_of_kind(files, sheet_rows, "sales"), positions).where(has_value(F.col("cells")))
    chosen = {}
    for fld, aliases in SALE_ALIASES.items():
        candidates = [F.when(F.col(f"_p_{a}") > 0, F.try_element_at(F.col("cells"), F.col(f"_p_{a}")))
                      for a in aliases]
        pick = None
        for c in reversed(candidates):
            pick = F.when(_truthy(c), c) if pick is None else F.when(_truthy(c), c).otherwise(pick)
        chosen[fld] = pick
    out = rows.select("file", "sheet_row", *(chosen[k].alias(f"_{k}") for k in SALE_ALIASES))
    return out.select("file", "sheet_row",
                      F.col("_sale_date.text").alias("sale_date"), F.col("_sale_date.kind").alias("date_kind"),
                      F.col("_product_name.text").alias("product_name"),
                      F.col("_quantity.text").alias("quantity"), F.col("_order_ref.text").alias("order_ref"),
                      F.col("_notes.text").alias("notes"))


def leading_number(text: Column) -> Column:
    """The leading decimal number of ``text`` after leading white space ('2.5kg' -> 2.5,
    '1,200' -> 1, 'abc' -> NULL)."""
    m = F.regexp_extract(text, r"^\s*([+-]?(\d+(\.\d*)?|\.\d+))", 1)
    return F.when(m != "", m.try_cast("double"))


def parse_sale_fields(rows: DataFrame, date_systems: DataFrame | None = None) -> DataFrame:
    """Adds ``sale_day`` (serial day number or ISO date/date-time text, UTC) and ``qty`` (the
    leading number of the quantity text) to aliased sales rows. ``date_systems`` (``file,
    date1904``, from decoded workbooks) makes serial numbers of 1904-system files count from
    1904-01-01; without it every file uses the 1900 system."""
    flag = None
    if date_systems is not None:
        rows = rows.join(date_systems.select("file", F.col("date1904").alias("_d1904")), "file", "left")
        flag = F.col("_d1904")
    day = F.when(F.col("date_kind") == "number", serial_to_date(F.col("sale_date").try_cast("double"), flag)) \
        .when(F.col("date_kind") == "string", iso_utc_day(F.col("sale_date")))
    out = rows.withColumn("sale_day", day).withColumn("qty", leading_number(F.col("quantity")))
    return out.drop("_d1904") if date_systems is not None else out


def validate_sale_rows(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``product_id`` (case-blind name lookup, lowest id wins) and ``code``, the first of:
    missing, bad_date, unknown_product, bad_quantity, insufficient_stock. Each row is compared
    alone with the stock as given."""
    index = product_name_index(products).select("name_key", "product_id")
    stock = products.select(F.col("product_id").alias("_pid"), F.col("quantity").alias("_stock"))
    # What a row fails by itself and the name to look up are settled before the joins. They then carry short columns in
    # place of the texts, and the sort before a join doesn't work the name out again whenever it compares two rows.
    failed = (F.when(F.col("sale_date").isNull() | F.col("product_name").isNull() | F.col("quantity").isNull(), "missing")
              .when(F.col("sale_day").isNull(), "bad_date"))
    rows = parsed.withColumns({"_lookup": F.lower(trim_ws(F.col("product_name"))), "_failed": failed})
    j = (rows.join(index, F.col("_lookup") == F.col("name_key"), "left").drop("_lookup", "name_key")
         .join(stock, F.col("product_id") == F.col("_pid"), "left"))
    code = (F.when(F.col("_failed").isNotNull(), F.col("_failed"))
            .when(F.col("product_id").isNull(), "unknown_product")
            .when(F.coalesce(F.col("qty") <= 0, F.lit(True)), "bad_quantity")
            .when(F.col("qty") > F.col("_stock").cast("double"), "insufficient_stock"))
    return j.withColumn("code", code).drop("_failed", "_pid", "_stock")


def group_sale_rows(checked: DataFrame) -> DataFrame:
    """Valid sales rows grouped into orders by file, day and order reference. A row without a
    reference joins the block ``auto_<day>_<i // 5>``, where ``i`` is its 0-based position among
    its file's rows, invalid rows included. Returns one row per order with its line count, first
    row and total quantity; ``lines`` keeps each row (repeated products stay separate lines)."""
    positioned = prefix_totals(checked, ["file"], "sheet_row", {"i": F.lit(1).cast("bigint")})
    key = F.coalesce(F.col("order_ref"),
                     F.concat(F.lit("auto_"), F.date_format("sale_day", "yyyy-MM-dd"), F.lit("_"),
                              F.floor(F.col("i") / 5).cast("string")))
    return positioned.where(F.col("code").isNull()).withColumn("order_key", key)


def sale_orders_from_rows(grouped: DataFrame) -> DataFrame:
    """One row per (file, sale_day, order_key) with line count, first row and total quantity."""
    return (grouped.groupBy("file", "sale_day", "order_key")
            .agg(F.count(F.lit(1)).alias("line_count"), F.min("sheet_row").alias("first_row"),
                 F.sum("qty").alias("total_quantity")))


def leading_number_decimal(text: Column) -> Column:
    """The leading decimal number of ``text`` as an exact decimal (for amounts)."""
    m = F.regexp_extract(text, r"^\s*([+-]?(\d+(\.\d*)?|\.\d+))", 1)
    return F.when(m != "", m.try_cast("decimal(38,10)"))
