"""Plain sequential Python versions of the ordered operators, used as brute-force references."""

from __future__ import annotations

import decimal
import re

CENT = decimal.Decimal("0.01")
MAX_AMOUNT = decimal.Decimal("99999999.99")


def key(s):
    return None if s is None else re.sub(r"\s+$", "", s).lower()


def admit(requests, stock):
    """requests: list of (seq, [(product_id, quantity), ...]) in any order; stock: {id: qty}.
    Returns {seq: accepted?} and the final stock."""
    stock = dict(stock)
    out = {}
    for seq, items in sorted(requests):
        need = {}
        for p, q in items:
            need[p] = need.get(p, 0) + q
        ok = all(p in stock and q <= stock[p] for p, q in need.items())
        if ok:
            for p, q in need.items():
                stock[p] -= q
        out[seq] = ok
    return out, stock


def upsert(products, rows):
    """products: list of dicts; rows: dicts in application order. Returns {product_id: dict}."""
    cat = {p["product_id"]: dict(p) for p in products}
    for r in rows:
        if r["quantity"] > MAX_AMOUNT or (r["price"] is not None and r["price"] > MAX_AMOUNT):
            continue
        k = (key(r["name"]), key(r["category"]), key(r["unit"]))
        hits = [pid for pid, p in cat.items() if (key(p["name"]), key(p["category"]), key(p["unit"])) == k]
        if hits:
            p = cat[min(hits)]
            p["quantity"] = p["quantity"] + r["quantity"]
            for a in ("price", "expiry_date", "reorder_level", "supplier_id"):
                p[a] = r[a]
        else:
            pid = max(cat) + 1 if cat else 1
            cat[pid] = {"product_id": pid, **{c: r[c] for c in ("name", "category", "unit", "quantity", "price",
                                                                  "expiry_date", "reorder_level", "supplier_id")}}
    return cat


FIELDS = ["name", "category", "unit", "quantity", "price", "expiry_date", "reorder_level", "supplier_id"]


def patch(products, patches):
    """patches: dicts with seq, product_id, code, has_<f>, new_<f>. Returns {product_id: dict}."""
    cat = {p["product_id"]: dict(p) for p in products}
    for pt in sorted(patches, key=lambda x: x["seq"]):
        if pt["code"] is not None or pt["product_id"] not in cat:
            continue
        if pt["has_name"]:
            k = key(pt["new_name"])
            if any(key(p["name"]) == k for pid, p in cat.items() if pid != pt["product_id"]):
                continue
        for f in FIELDS:
            if pt[f"has_{f}"]:
                cat[pt["product_id"]][f] = pt[f"new_{f}"]
    return cat
