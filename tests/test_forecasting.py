"""Forecasts on sales made up for the test."""

import datetime as dt
import os
import random

import pytest

from shopframe.plans.forecasting import forecast_stock
from shopframe.sources.tables import Shop
from tests.builders import T0, make_shop


def shop_with_sales(spark, folder, products, sales):
    """``sales``: (product, week, units); weeks are counted from the first forecast one."""
    orders = [{"id": i, "created_at": T0 + dt.timedelta(days=7 * week + i % 7, hours=i % 24)} for i, (_, week, _) in enumerate(sales, 1)]
    lines = [{"id": i, "order_id": i, "product_id": p, "quantity": n} for i, (p, _, n) in enumerate(sales, 1)]
    lines += [{"id": 0, "order_id": 10**6, "product_id": 1, "quantity": 1000}]  # its order is gone
    return make_shop(spark, folder, products=products, order_headers=orders, order_lines=lines)


def test_follows_a_change_that_lasts(spark, tmp_path):
    """Half of the products sell ten times as much from half a year before on, so recent weeks tell more than the mean."""
    level = lambda p, week: 20 if p % 2 and week >= -30 else 2
    sales = [(p, week, level(p, week)) for p in range(1, 21) for week in range(-78, 0)]
    products = [{"id": p, "stock": 100 if p < 20 else None} for p in range(1, 22)]
    found = forecast_stock(shop_with_sales(spark, str(tmp_path), products, sales + [(1, 0, 500)]))
    rows = {(r["product_id"], r["week_start"]): r for r in found.weeks.collect()}
    assert set(rows) == {(p, T0 + dt.timedelta(days=7 * w)) for p in range(1, 22) for w in range(8)}
    for (p, start), r in rows.items():
        assert r["units"] == pytest.approx(0 if p == 21 else level(p, -1), abs=1.5)
        weeks = (start - T0).days // 7 + 1
        assert r["stock_left"] == pytest.approx((100 if p < 20 else 0) - weeks * r["units"])
    out = {r["product_id"]: r["week_start"] for r in found.runs_out.collect()}
    assert {*range(1, 20, 2), 20} <= set(out) and not {*range(2, 20, 2)} & set(out) and out[20] == T0
    error = found.error.first()
    assert error["error"] < 0.1 * error["error_of_mean"]


def test_noise_is_no_worse_than_the_mean(spark, tmp_path):
    rng = random.Random(4)
    sales = [(p, rng.randrange(-78, 0), rng.randint(-1, 5)) for p in range(1, 31) for _ in range(40)]
    error = forecast_stock(shop_with_sales(spark, str(tmp_path), [{"id": p} for p in range(1, 31)], sales)).error.first()
    assert error["error"] <= 1.1 * error["error_of_mean"]


def test_error_on_sample_sales_by_plain_counting(spark, sf001):
    """The reported error of the mean equals a count over the collected rows, and the forecast stays within a tenth of it."""
    shop = Shop(spark, sf001)
    error = forecast_stock(shop).error.first()
    week = {r["id"]: (r["created_at"] - T0).days // 7 for r in shop.order_headers.collect()}
    sold = {(r["id"], w): 0 for r in shop.products.collect() for w in range(-78, 0)}
    for r in shop.order_lines.collect():
        if (r["product_id"], week.get(r["order_id"])) in sold:
            sold[r["product_id"], week[r["order_id"]]] += r["quantity"]
    ids = {p for p, _ in sold}
    mean = {p: sum(sold[p, w] for w in range(-78, -8)) / 70 for p in ids}
    plain = sum((sold[p, w] - mean[p]) ** 2 for p in ids for w in range(-8, 0)) / (8 * len(ids))
    assert error["error_of_mean"] == pytest.approx(plain) and error["error"] <= 1.1 * plain


def test_shop_without_orders(spark, tmp_path):
    found = forecast_stock(make_shop(spark, str(tmp_path), products=[{"id": 4, "stock": 3}]))
    assert {(r["units"], r["stock_left"]) for r in found.weeks.collect()} == {(0.0, 3.0)} and found.runs_out.count() == 0
    assert forecast_stock(make_shop(spark, str(tmp_path / "none"))).weeks.count() == 0
