"""Workbook chains equal plain Python statements of the rules on the test tables."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from larder.operators import sheets
from larder.sources.tables import Tables
from tests import rule_models as R

EPOCH = dt.date(1899, 12, 30)
ALIASES = {"sale_date": ["sale_date", "saleDate", "date"],
           "product_name": ["product_name", "productName", "product", "name"],
           "quantity": ["quantity", "qty", "amount"], "order_ref": ["order_ref", "orderRef", "order"],
           "notes": ["notes", "note", "description"]}


def load(t, kind):
    kinds = {r.file: r.kind for r in t.workbook_files.collect()}
    rows = {}
    for r in t.sheet_rows.collect():
        if kinds.get(r.file) == kind:
            rows[(r.file, r.sheet_row)] = [None if c is None else (c.kind, c.text) for c in r.cells]
    return rows


def is_number(c):
    return c is not None and (c[0] == "number" or (c[0] == "string" and R.NUMERIC_TEXT.match(c[1].strip())))


def test_product_chain(spark, sf001):
    t = Tables(spark, sf001)
    rows = load(t, "products")
    expected = {}
    for (f, n), cells in rows.items():
        if n == 1 or (f, 1) not in rows:
            continue
        header = [None if h is None else re.sub(r"\s+", "_", h[1].strip().lower()) for h in rows[(f, 1)]]
        fields = {}
        for i, c in enumerate(cells):
            if c is not None and i < len(header) and header[i]:
                fields[header[i]] = c
        if fields:
            expected[(f, n)] = fields
    recs = sheets.validate_products(sheets.normalize_product_rows(t.workbook_files, t.sheet_rows))
    got = {(r.file, r.sheet_row): r for r in recs.collect()}
    assert set(got) == set(expected)
    for k, fields in expected.items():
        assert {a: (b.kind, b.text) for a, b in got[k].fields.items()} == fields

        def s(name, lo, hi):
            c = fields.get(name)
            return c is not None and c[0] == "string" and lo <= len(c[1]) <= hi

        def nn(name):
            c = fields.get(name)
            return is_number(c) and Decimal(c[1].strip()) >= 0

        code = None
        for rule, ok in [("name", s("name", 2, 255)), ("category", s("category", 0, 100)),
                         ("unit", s("unit", 0, 50)), ("quantity", nn("quantity")),
                         ("price", "price" not in fields or nn("price")),
                         ("expiry_date", "expiry_date" not in fields or is_number(fields["expiry_date"])
                          or (fields["expiry_date"][0] == "string" and R.iso_day(fields["expiry_date"][1]))),
                         ("reorder_level", "reorder_level" not in fields or nn("reorder_level")),
                         ("supplier_id", "supplier_id" not in fields or is_number(fields["supplier_id"]))]:
            if not ok:
                code = rule
                break
        assert got[k].code == code, (k, fields)
    typed = {(r.file, r.sheet_row): r for r in
             sheets.apply_product_defaults(recs.where(F.col("code").isNull())).collect()}
    for k, r in typed.items():
        fields = expected[k]
        assert r.quantity == R.cents(Decimal(fields["quantity"][1].strip()))
        price = R.cents(Decimal(fields["price"][1].strip())) if "price" in fields else None
        assert r.price == (price if price else None)
        level = int(Decimal(fields["reorder_level"][1].strip())) if "reorder_level" in fields else 0
        assert r.reorder_level == (level or 10)
        if "expiry_date" in fields:
            c = fields["expiry_date"]
            want = (EPOCH + dt.timedelta(days=int(Decimal(c[1].strip()) // 1))) if is_number(c) else R.iso_day(c[1])
            assert r.expiry_date == want


def truthy(c):
    if c is None:
        return False
    kind, text = c
    if kind == "string" and text == "":
        return False
    if kind == "number" and float(text) == 0:
        return False
    return not (kind == "boolean" and text.lower() == "false")


def test_sales_chain(spark, sf001):
    t = Tables(spark, sf001)
    rows = load(t, "sales")
    products = t.products.collect()
    index = {}
    for p in sorted(products, key=lambda p: p.product_id):
        index.setdefault(re.sub(r"\s+$", "", p.name).lower(), p)
    expected = {}
    for (f, n), cells in rows.items():
        if n == 1 or (f, 1) not in rows or all(c is None for c in cells):
            continue
        header = [None if h is None else h[1] for h in rows[(f, 1)]]
        out = {}
        for field, names in ALIASES.items():
            pick = None
            for a in names:
                if a in header:
                    i = header.index(a)
                    c = cells[i] if i < len(cells) else None
                    if truthy(c):
                        pick = c
                        break
            out[field] = pick
        expected[(f, n)] = out
    aliased = sheets.resolve_sale_aliases(t.workbook_files, t.sheet_rows)
    checked = sheets.validate_sale_rows(sheets.parse_sale_fields(aliased), t.products)
    got = {(r.file, r.sheet_row): r for r in checked.collect()}
    assert set(got) == set(expected)
    valid = []
    for k, out in sorted(expected.items()):
        r = got[k]
        text = {f: (None if c is None else c[1]) for f, c in out.items()}
        assert (r.sale_date, r.product_name, r.quantity, r.order_ref, r.notes) == (
            text["sale_date"], text["product_name"], text["quantity"], text["order_ref"], text["notes"])
        d = out["sale_date"]
        day = None
        if d is not None:
            day = EPOCH + dt.timedelta(days=int(float(d[1]) // 1)) if d[0] == "number" else R.iso_day(d[1]) \
                if d[0] == "string" else None
        m = re.match(r"^\s*([+-]?(\d+(\.\d*)?|\.\d+))", text["quantity"] or "")
        qty = float(m.group(1)) if m else None
        assert r.sale_day == day and r.qty == qty
        name = text["product_name"]
        p = index.get(name.strip().lower()) if name is not None else None
        assert r.product_id == (p.product_id if p else None)
        code = ("missing" if None in (text["sale_date"], name, text["quantity"]) else "bad_date" if day is None
                else "unknown_product" if p is None else "bad_quantity" if qty is None or qty <= 0
                else "insufficient_stock" if qty > float(p.quantity) else None)
        assert r.code == code, (k, text)
        valid.append((k, r))
    # Orders: position counts every aliased row of the file, valid or not.
    position = {}
    for (f, n) in sorted(expected):
        position[(f, n)] = sum(1 for (g, m) in expected if g == f and m < n)
    orders = {}
    for (f, n), r in valid:
        if r.code is not None:
            continue
        key = r.order_ref if r.order_ref is not None else f"auto_{r.sale_day.isoformat()}_{position[(f, n)] // 5}"
        o = orders.setdefault((f, r.sale_day, key), [0, n, 0.0])
        o[0] += 1
        o[1] = min(o[1], n)
        o[2] += r.qty
    got_orders = {(r.file, r.sale_day, r.order_key): [r.line_count, r.first_row, r.total_quantity]
                  for r in sheets.sale_orders_from_rows(sheets.group_sale_rows(checked)).collect()}
    assert set(got_orders) == set(orders)
    for k, v in orders.items():
        assert got_orders[k][:2] == v[:2] and abs(got_orders[k][2] - v[2]) < 1e-9
