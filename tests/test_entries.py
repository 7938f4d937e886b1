"""Entries made by hand equal a plain model that applies them one by one."""

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from pyspark.sql import types as T

from larder.operators.entries import save_entries
from larder.sources.tables import SCHEMAS, Tables
from tests.sequential_models import key

CENT = Decimal("0.01")
LIMIT = Decimal("99999999.99")


def number(value):
    if isinstance(value, bool) or not isinstance(value, (int, float, str, Decimal)):
        return None
    try:
        return Decimal(str(value).strip())
    except InvalidOperation:
        return None


def valid_product(body):
    if not isinstance(body, dict):
        return False
    for field, least, most in (("name", 2, 255), ("category", 0, 100), ("unit", 0, 50)):
        if not isinstance(body.get(field), str) or not least <= len(body[field]) <= most:
            return False
    for field in ("quantity", "price", "reorder_level"):
        if (field == "quantity" or field in body) and (number(body.get(field)) is None or number(body[field]) < 0):
            return False
    if "expiry_date" in body:
        day = body["expiry_date"]
        if not isinstance(day, str) or not re.match(r"\d{4}-\d\d-\d\d", day):
            return False
        try:
            dt.date.fromisoformat(day[:10])
        except ValueError:
            return False
    return "supplier_id" not in body or number(body["supplier_id"]) is not None


def model(entries, products, recipients):
    names = {key(p.name) for p in products}
    ids = {"products": max(p.product_id for p in products), "recipients": max(r.recipient_id for r in recipients)}
    out = {}
    for e in sorted(entries, key=lambda e: e.seq):
        try:
            body = json.loads(e.body, parse_float=Decimal)
        except ValueError:
            body = None
        code = amount = None
        if e.route == "products":
            if not valid_product(body):
                code = "invalid"
            elif key(body["name"]) in names:
                code = "exists"
            else:
                quantity, price = (min(number(body.get(f, 0)), 2 * LIMIT).quantize(CENT, ROUND_HALF_UP) for f in ("quantity", "price"))
                if max(quantity, price) > LIMIT:
                    code = "too_large"
                else:
                    names.add(key(body["name"]))
                    amount = (quantity * price).quantize(CENT, ROUND_HALF_UP)
        elif not isinstance(body, dict) or not isinstance(body.get("email"), str) or not body["email"]:
            code = "invalid"
        if code is None:
            ids[e.route] += 1
        out[e.seq] = (code, None if code else ids[e.route], amount)
    return out


def check(entries, products, recipients):
    saved = save_entries(entries, products, recipients)
    got = saved.decisions.collect()
    expected = model(entries.collect(), products.collect(), recipients.collect())
    assert len(got) == len(expected)
    assert {r.seq: tuple(r)[1:] for r in got} == expected
    return saved, expected


def test_stored_entries(spark, sf001):
    t = Tables(spark, sf001)
    _, expected = check(t.manual_entries, t.products, t.alert_recipients)
    assert {code for code, _, _ in expected.values()} == {None, "invalid", "exists", "too_large"}


def test_odd_entries(spark):
    """Made-up bodies that bend each rule."""
    whole = {"name": "Leek", "category": "", "unit": "kg", "quantity": 1}
    changes = [{}, {"name": "LEEK \t"}, {"name": "Chard", "quantity": 1e30}, {"name": "chard", "quantity": "2.005", "price": 3},
               {"name": "Chard", "price": 10**9}, {"name": "Kale", "price": None}, {"name": "Kale", "price": True},
               {"name": "Kale", "expiry_date": 45000}, {"name": "Kale", "expiry_date": "45000"}, {"name": "Kale", "supplier_id": []},
               {"name": "Kale", "expiry_date": "2024-02-30"}, {"name": "Kale", "expiry_date": "2024-02-29", "price": 0, "more": {}},
               {"name": "Cress", "quantity": 99999999.99}, {"name": "Dill", "quantity": -1}, {"name": "D"}, {"name": " leek"}]
    bodies = [("products", json.dumps({**whole, **c})) for c in changes]
    bodies += [("products", b) for b in ("", "[]", "null", "{}", json.dumps(whole)[:-1], json.dumps(whole) + "x")]
    bodies += [("recipients", b) for b in ('{"email":"a"}', '{"email":"a","more":1}', '{"email":" "}', '{"email":""}',
                                           '{"email":5}', '{"email":null}', '["email"]', "{}", '{"email":"b"')]
    at = dt.datetime(2024, 5, 6, 23, 59)
    entries = spark.createDataFrame([(i * 3, at, *b) for i, b in enumerate(bodies)], SCHEMAS["manual_entries"])
    products = spark.createDataFrame([(7, "Onion", "", "kg", Decimal(1), None, None, 10, None)], SCHEMAS["products"])
    recipients = spark.createDataFrame([(4, "a", None, None, None)], SCHEMAS["alert_recipients"])
    saved, expected = check(entries, products, recipients)
    assert [code for code, _, _ in expected.values()].count(None) == 8
    kale = saved.products.where("name = 'Kale'").first()
    assert (kale.price, kale.expiry_date, kale.reorder_level) == (None, dt.date(2024, 2, 29), 10)
    assert {r.purchase_date for r in saved.purchases.collect()} == {dt.date(2024, 5, 6)}
    assert [(r.recipient_id, r.email, r.enabled) for r in saved.recipients.orderBy("recipient_id").collect()] == [
        (4, "a", None), (5, "a", True), (6, "a", True), (7, " ", True)]
