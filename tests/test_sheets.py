"""Workbook row handling on small sheets built here, including odd rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from larder.operators import sheets
from larder.sources.tables import SCHEMAS


def files_df(spark, rows):
    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(f, k, f, "application/x", n, ts) for f, k, n in rows], SCHEMAS["workbook_files"])


def rows_df(spark, rows):
    def cell(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return ("boolean", "true" if v else "false")
        if isinstance(v, (int, float)):
            return ("number", repr(v))
        return ("string", v)
    return spark.createDataFrame([(f, r, [cell(c) for c in cells]) for f, r, cells in rows], SCHEMAS["sheet_rows"])


def test_screen_files(spark):
    files = files_df(spark, [("a.xlsx", "products", 10), ("b.csv", "sales", 10), ("c.XLSX", "products", 6_000_000),
                             ("d.xlsx", "sales", 10), ("e.xlsx", "sales", 10), ("f.xls", "sales", 9_000_000)])
    rows = rows_df(spark, [("a.xlsx", 1, ["Name"]), ("a.xlsx", 2, ["Tea"]), ("a.xlsx", 2, ["Tea"]),
                           ("e.xlsx", 1, ["name"]), ("e.xlsx", 2, [None, None]),
                           ("f.xls", 1, ["name"]), ("f.xls", 2, ["x"])])
    got = {r.file: (r.status, r.data_rows) for r in sheets.screen_files(files, rows).collect()}
    assert got == {"a.xlsx": ("ok", 1), "b.csv": ("wrong_type", 0), "c.XLSX": ("too_large", 0),
                   "d.xlsx": ("unreadable", 0), "e.xlsx": ("no_data", 0), "f.xls": ("ok", 1)}


def test_normalize_keeps_positions_and_rightmost_wins(spark):
    files = files_df(spark, [("p.xlsx", "products", 1)])
    rows = rows_df(spark, [
        ("p.xlsx", 1, [" Name ", None, " Reorder  Level ", "", "name"]),
        ("p.xlsx", 2, ["Tea", "x", 3, "ignored", None]),
        ("p.xlsx", 3, ["Rice", None, None, None, "Basmati"]),
        ("p.xlsx", 4, [None, "only under a blank header"]),
        ("p.xlsx", 5, []),
    ])
    got = {r.sheet_row: {k: v.text for k, v in r.fields.items()}
           for r in sheets.normalize_product_rows(files, rows).collect()}
    assert got == {2: {"name": "Tea", "reorder_level": "3"}, 3: {"name": "Basmati"}}


def test_validate_and_defaults(spark):
    files = files_df(spark, [("p.xlsx", "products", 1)])
    header = ["name", "category", "unit", "quantity", "price", "expiry_date", "reorder_level", "supplier_id"]
    rows = rows_df(spark, [
        ("p.xlsx", 1, header),
        ("p.xlsx", 2, ["Tea", "drink", "box", 2.345, 0, 45000, 0, 7.9]),
        ("p.xlsx", 3, ["T", "drink", "box", 1]),
        ("p.xlsx", 4, ["Tea", "drink", "box", -1]),
        ("p.xlsx", 5, ["Tea", "drink", "box", "12", "1.5", "2024-02-29", "4", None]),
        ("p.xlsx", 6, ["Tea", 5, "box", 1]),
        ("p.xlsx", 7, ["Tea", "drink", "box", 1, None, "soon"]),
        ("p.xlsx", 8, ["Tea", "drink", "box", 1, None, None, None, "abc"]),
    ])
    recs = sheets.validate_products(sheets.normalize_product_rows(files, rows))
    codes = {r.sheet_row: r.code for r in recs.collect()}
    assert codes == {2: None, 3: "name", 4: "quantity", 5: None, 6: "category", 7: "expiry_date", 8: "supplier_id"}
    typed = {r.sheet_row: r for r in sheets.apply_product_defaults(recs.where(F.col("code").isNull())).collect()}
    assert str(typed[2].quantity) == "2.35" and typed[2].price is None and typed[2].reorder_level == 10
    assert typed[2].supplier_id == 7 and typed[2].expiry_date == dt.date(1899, 12, 30) + dt.timedelta(days=45000)
    assert str(typed[5].price) == "1.50" and typed[5].expiry_date == dt.date(2024, 2, 29)


def test_aliases_parse_validate_group(spark, sf0001):
    files = files_df(spark, [("s.xlsx", "sales", 1)])
    products = spark.createDataFrame([(1, "Rice ", "grain", "kg", D(10), None, None, 5, None),
                                      (2, "rice", "grain", "bag", D(1), None, None, 5, None)],
                                     "product_id long, name string, category string, unit string, quantity decimal(18,2),"
                                     " price decimal(10,2), expiry_date date, reorder_level int, supplier_id long")
    rows = rows_df(spark, [
        ("s.xlsx", 1, ["date", "saleDate", "name", "qty", "amount", "orderRef"]),
        ("s.xlsx", 2, ["2024-01-05", None, " RICE ", "2.5kg", None, None]),
        ("s.xlsx", 3, [45296, None, "rice", "abc", None, None]),
        ("s.xlsx", 4, ["", "2024-01-05", "Rice", 0, "0", None]),
        ("s.xlsx", 5, ["2024-01-05", None, "rice", "11", None, None]),
        ("s.xlsx", 6, ["not a date", None, "rice", "1", None, None]),
        ("s.xlsx", 7, ["2024-01-05", None, "nothing", "1", None, None]),
        ("s.xlsx", 8, ["2024-01-05", None, "rice", None, None, None]),
        ("s.xlsx", 9, ["2024-01-05", None, "rice", "1,200", None, "R1"]),
        ("s.xlsx", 10, [None, None, None]),
    ])
    aliased = sheets.resolve_sale_aliases(files, rows)
    a = {r.sheet_row: r for r in aliased.collect()}
    assert 10 not in a
    assert a[4].sale_date == "2024-01-05" and a[4].quantity == "0"   # '' and 0 fall through; text '0' does not
    parsed = {r.sheet_row: r for r in sheets.parse_sale_fields(aliased).collect()}
    assert parsed[2].qty == 2.5 and parsed[9].qty == 1.0 and parsed[3].qty is None
    assert parsed[3].sale_day == dt.date(1899, 12, 30) + dt.timedelta(days=45296)
    checked = sheets.validate_sale_rows(sheets.parse_sale_fields(aliased), products)
    codes = {r.sheet_row: (r.product_id, r.code) for r in checked.collect()}
    assert codes == {2: (1, None), 3: (1, "bad_quantity"), 4: (1, "bad_quantity"), 5: (1, "insufficient_stock"),
                     6: (1, "bad_date"), 7: (None, "unknown_product"), 8: (1, "missing"), 9: (1, None)}
    orders = {(r.order_key, r.line_count, r.first_row) for r in
              sheets.sale_orders_from_rows(sheets.group_sale_rows(checked)).collect()}
    assert orders == {("auto_2024-01-05_0", 1, 2), ("R1", 1, 9)}


def test_sale_rows_look_up_a_name_worked_out_before_the_join(spark):
    day = dt.date(2024, 3, 1)
    parsed = spark.createDataFrame(
        [("a", 2, "x", " MILK ", "1", day, 1.0), ("a", 2, "x", " MILK ", "1", day, 1.0), ("a", 3, "x", None, "1", day, 1.0),
         ("a", 4, "x", "milk", "1", None, 1.0), ("a", 5, "x", "tea", "0", day, 0.0), (None, None, "x", "Egg", "9", day, 9.0),
         ("a", 6, "x", "egg", "-", day, None), ("a", 7, None, "tea", None, None, None), ("a", 8, "x", "nameless", "1", day, 1.0)],
        "file string, sheet_row int, sale_date string, product_name string, quantity string, sale_day date, qty double")
    # Product 2 is stored twice, and its name belongs to product 3 too.
    products = spark.createDataFrame([(1, "Milk "), (2, "egg"), (2, "egg"), (3, "EGG"), (4, None), (None, "nameless")],
                                     "product_id long, name string").withColumn("quantity", F.lit(5).cast("decimal(18,2)"))
    checked = sheets.validate_sale_rows(parsed, products)
    assert checked.columns == [*parsed.columns, "product_id", "code"]
    found = Counter((r.file, r.sheet_row, r.product_id, r.code) for r in checked.collect())
    assert found == Counter({
        ("a", 2, 1, None): 2, ("a", 3, None, "missing"): 1, ("a", 4, 1, "bad_date"): 1, ("a", 5, None, "unknown_product"): 1,
        (None, None, 2, "insufficient_stock"): 2, ("a", 6, 2, "bad_quantity"): 2, ("a", 7, None, "missing"): 1,
        ("a", 8, None, "unknown_product"): 1})
    joins = [line for line in checked._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert len(joins) == 2 and not any("regexp_replace" in line for line in joins)


def test_group_blocks_count_rejected_rows(spark):
    files = files_df(spark, [("s.xlsx", "sales", 1)])
    products = spark.createDataFrame([(1, "Tea", "t", "box", D(100))], "product_id long, name string, category string,"
                                     " unit string, quantity decimal(18,2)")
    rows = rows_df(spark, [("s.xlsx", 1, ["date", "name", "qty"])]
                   + [("s.xlsx", i + 2, ["2024-01-05", "Tea" if i != 2 else "Nope", 1]) for i in range(7)])
    checked = sheets.validate_sale_rows(sheets.parse_sale_fields(sheets.resolve_sale_aliases(files, rows)), products)
    got = sorted((r.order_key, r.line_count) for r in
                 sheets.sale_orders_from_rows(sheets.group_sale_rows(checked)).collect())
    assert got == [("auto_2024-01-05_0", 4), ("auto_2024-01-05_1", 2)]


def workbook(sheet: str, strings: str = "", **others: bytes) -> bytes:
    """A made-up workbook with the given rows and shared strings."""
    import io
    import zipfile

    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="a" sheetId="1" r:id="x"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="x" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData>{sheet}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst {main}>{strings}</sst>")
        for name, data in others.items():
            z.writestr(f"xl/{name}", data)
    return buf.getvalue()
