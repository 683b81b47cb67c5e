"""Approximate reports against exact answers computed with DuckDB."""

import os

import pytest

from shopframe.plans import orders
from shopframe.sources.tables import Shop
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_buyers_per_product_error_bounds(spark, folder):
    got = {r["product_id"]: r["buyers"] for r in orders.approx_buyers_per_product(Shop(spark, folder)).collect()}
    exact = dict(duck(folder).execute("""
        SELECT l.product_id, count(DISTINCT o.user_id) FROM order_lines l JOIN order_headers o ON o.id = l.order_id
        WHERE l.product_id IS NOT NULL GROUP BY l.product_id""").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[p] - n) / n for p, n in exact.items()]
    assert all(got[p] == n for p, n in exact.items() if n <= 100)
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_order_total_quantiles_exact_for_small_groups(spark, folder):
    got = {(r["payment_method"], r["status"], r["level"]): (r["orders"], r["total_at_level"])
           for r in orders.approx_order_total_quantiles(Shop(spark, folder)).collect()}
    con = duck(folder)
    groups = con.execute("SELECT payment_method, status, list(total ORDER BY total) FROM order_headers "
                         "GROUP BY payment_method, status").fetchall()
    assert len(got) == 3 * len(groups)
    for method, status, totals in groups:
        n = len(totals)
        for level in (0.5, 0.9, 0.99):
            count, value = got[(method, status, level)]
            assert count == n
            if n <= 1000:
                # Smallest total whose rank reaches level * n.
                rank = next(i + 1 for i in range(n) if i + 1 >= level * n)
                assert value == totals[rank - 1]
            else:
                ranks = [i + 1 for i, t in enumerate(totals) if t == value]
                assert min(abs(r - level * n) for r in ranks) <= 0.01 * n
