"""Plain Python statements of the validation rules, used as brute-force references."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

NUMERIC_TEXT = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})([T ](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$")
SALE_KEYS = {"sale_date", "notes", "items"}
PATCH_FIELDS = ["name", "category", "unit", "quantity", "price", "expiry_date", "reorder_level", "supplier_id"]


def iso_day(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text.strip())
    if not m:
        return None
    try:
        day = dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None
    if m.group(4) is None:
        return day
    hh, mm = int(m.group(5)), int(m.group(6))
    ss = int(m.group(8) or 0)
    if hh > 23 or mm > 59 or ss > 59:
        return None
    moment = dt.datetime.combine(day, dt.time(hh, mm, ss))
    zone = m.group(10)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        offset = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
        moment -= sign * offset
    return moment.date()


def number(v):
    """A JSON number or numeric text as a Decimal, else None (booleans are not numbers)."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return Decimal(str(v))
    if isinstance(v, str) and NUMERIC_TEXT.match(v.strip()):
        try:
            return Decimal(v.strip())
        except InvalidOperation:
            return None
    return None


def integer(v):
    n = number(v)
    return int(n) if n is not None and n == n.to_integral_value() else None


def sale_request_code(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    if set(obj) - SALE_KEYS:
        return "unknown_key"
    if "sale_date" in obj and iso_day(obj["sale_date"]) is None:
        return "bad_date"
    if "notes" in obj and not (isinstance(obj["notes"], str) and len(obj["notes"]) <= 500):
        return "notes_too_long"
    items = obj.get("items")
    if not isinstance(items, list) or not items:
        return "no_items"
    if any(not isinstance(i, dict) or integer(i.get("product_id")) is None for i in items):
        return "bad_product"
    if any(number(i.get("quantity")) is None or number(i.get("quantity")) <= 0 for i in items):
        return "bad_quantity"
    return None


def patch_code(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    if not obj:
        return "no_fields"
    if set(obj) - set(PATCH_FIELDS):
        return "unknown_key"

    def text_ok(v, lo, hi):
        return isinstance(v, str) and lo <= len(v) <= hi

    def non_negative(v):
        n = number(v)
        return n is not None and n >= 0

    checks = {
        "name": lambda v: text_ok(v, 2, 255),
        "category": lambda v: text_ok(v, 0, 100),
        "unit": lambda v: text_ok(v, 0, 50),
        "quantity": non_negative,
        "price": non_negative,
        "expiry_date": lambda v: v is None or iso_day(v) is not None,
        "reorder_level": non_negative,
        "supplier_id": lambda v: v is None or integer(v) is not None,
    }
    for f in PATCH_FIELDS:
        if f in obj and not checks[f](obj[f]):
            return "bad_" + f
    return None


def cents(v):
    return Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
