"""Costs of sold goods and of stock, first in, first out, and corrections of reports already sent."""

import datetime as dt
import os
import random
from decimal import ROUND_HALF_UP, Decimal

from larder.operators.costing import food_cost_margin, stock_by_receipt
from larder.operators.sales import restated_daily_reports
from larder.sources.tables import SCHEMAS

CENT = Decimal("0.01")


def purchases(spark, lines):
    """Receipts of one line each from ``(day, product, quantity, price)``."""
    heads = [(i, day, Decimal(0), "manual_add", "", "user") for i, (day, *_) in enumerate(lines)]
    rows = [(i, i, 1, product, Decimal(quantity), Decimal(price), Decimal(0))
            for i, (_, product, quantity, price) in enumerate(lines)]
    return spark.createDataFrame(heads, SCHEMAS["stock_purchases"]), spark.createDataFrame(rows, SCHEMAS["stock_purchase_items"])


def sales(spark, lines):
    """Orders of one line each from ``(time, product, quantity, total)``."""
    heads = [(i, at, Decimal(0)) for i, (at, *_) in enumerate(lines)]
    rows = [(i, i, 1, product, Decimal(quantity), None, Decimal(total)) for i, (_, product, quantity, total) in enumerate(lines)]
    return spark.createDataFrame(heads, SCHEMAS["sales_orders"]), spark.createDataFrame(rows, SCHEMAS["sales_items"])


def test_units_are_used_up_one_by_one(spark):
    """Made-up lines, many on one day, in quarters of a unit, against a queue of single quarters."""
    rng = random.Random(5)

    def quantity():
        return Decimal(rng.randrange(0, 30)) / 4

    bought = [(dt.date(2024, 1, rng.randrange(1, 5)), rng.choice([1, 1, 1, 2, 3]), quantity(), Decimal(rng.randrange(500)) / 100)
              for _ in range(60)]
    sold = [(dt.datetime(2024, rng.randrange(1, 7), rng.randrange(1, 28), 12), rng.choice([1, 1, 1, 2, 4]), quantity(), 7)
            for _ in range(60)]
    queues = {}
    for i, (_, product, units, price) in sorted(enumerate(bought), key=lambda e: (e[1][0], e[0])):
        queues.setdefault(product, []).extend([price] * int(units * 4))
    expected = {}
    for _, (at, product, units, total) in sorted(enumerate(sold), key=lambda e: (e[1][0], e[0])):
        if units:
            row = expected.setdefault((product, at.date().replace(day=1)), [0, 0, 0, Decimal(0)])
            queue = queues.get(product, [])
            taken = [queue.pop(0) for _ in range(min(len(queue), int(units * 4)))]
            row[0] += units
            row[1] += total
            row[2] += Decimal(len(taken)) / 4
            row[3] += sum(taken, Decimal(0)) / 4
    got = food_cost_margin(*sales(spark, sold), *purchases(spark, bought)).collect()
    assert len(got) == len(expected)
    for r in got:
        units, revenue, covered, cost = expected[r.product_id, r.month]
        cost = cost.quantize(CENT, ROUND_HALF_UP)
        assert (r.quantity, r.revenue, r.costed_quantity, r.food_cost) == (units, revenue, covered, cost)
        assert r.margin == (revenue - cost if covered == units else None)


def test_stock_is_what_arrived_last(spark):
    stock = [(1, "7.5"), (2, "3"), (3, "0"), (4, "2")]
    products = spark.createDataFrame([(i, f"Product {i}", "", "kg", Decimal(q), None, None, 10, None) for i, q in stock],
                                     SCHEMAS["products"])
    day = dt.date(2024, 1, 1)
    receipts = purchases(spark, [(day, 1, 5, "1.00"), (day, 1, 5, "2.01"), (day - dt.timedelta(1), 1, 9, "3.00"),
                                 (day, 2, 1, "4.00"), (day, 3, 1, "4.00")])
    got = {(r.product_id, r.purchase_item_id, r.remaining, r.value) for r in stock_by_receipt(products, *receipts).collect()}
    assert got == {(1, 1, Decimal(5), Decimal("10.05")), (1, 0, Decimal("2.5"), Decimal("2.5")),
                   (2, 3, Decimal(1), Decimal(4)), (2, None, Decimal(2), None), (4, None, Decimal(2), None)}


def test_late_sales_restate_a_day(spark):
    at = [dt.datetime(2024, 1, d, 9) for d in (1, 2, 1, 2, 4, 2, 4)]
    got = restated_daily_reports(*sales(spark, [(t, 1, 1, 10 + i) for i, t in enumerate(at)])).collect()
    assert {tuple(r) for r in got} == {
        (dt.date(2024, 1, 1), 1, Decimal(10), 1, Decimal(12), dt.date(2024, 1, 2)),
        (dt.date(2024, 1, 2), 2, Decimal(24), 1, Decimal(15), dt.date(2024, 1, 4))}
