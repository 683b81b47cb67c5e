"""Recommendations on a small shop made up for the test: half of the accounts like even products, half odd ones."""

import random
from decimal import Decimal

import numpy as np
import pyarrow as pa

from shopframe.plans import recommending
from tests.builders import make_shop


def test_recommendations(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(recommending, "ACCOUNTS", 16)
    monkeypatch.setattr(recommending, "PRODUCTS", 8)
    rng = random.Random(2)
    pairs = [(user, product) for user in range(1, 61) for product in rng.sample(range(1, 41), 15)]
    pairs += [(61, product) for product in range(1, 41) if product not in (3, 4)]  # only two are left for this account
    rows = [{"user_id": u, "product_id": p, "rating": Decimal(5 if (u + p) % 2 else 1)} for u, p in pairs]
    unrated = [{"user_id": 1, "product_id": 41, "rating": None}, {"user_id": None, "product_id": 1, "rating": Decimal(5)}, {"user_id": 70, "product_id": 99, "rating": Decimal(5)}]
    bought = [(2, p) for p in (5, 7, 9)]
    shop = make_shop(spark, str(tmp_path), products=[{"id": p} for p in range(1, 43) if p != 8],
                     reviews=[{"id": i, **r} for i, r in enumerate(rows + unrated)],
                     order_headers=[{"id": i, "user_id": u} for i, (u, _) in enumerate(bought)],
                     order_lines=[{"id": i, "order_id": i, "product_id": p} for i, (_, p) in enumerate(bought)])
    found, error = recommending.recommend_products(shop)
    lists = {}
    for r in found.orderBy("user_id", "rank").collect():
        lists.setdefault(r["user_id"], []).append((r["rank"], r["product_id"], r["predicted_rating"]))
    known = set(pairs) | set(bought)
    assert set(lists) == {*range(1, 62), 70}
    for user, offers in lists.items():
        able = {p for p in range(1, 41) if p != 8 and (user, p) not in known}
        assert [o[0] for o in offers] == list(range(1, min(10, len(able)) + 1)) and {o[1] for o in offers} <= able
        assert [o[2] for o in offers] == sorted((o[2] for o in offers), reverse=True)
    fitting = [(u + offers[0][1]) % 2 for u, offers in lists.items() if u <= 60]
    assert sum(fitting) > 55
    measured = error.first()
    assert measured["error"] < 0.6 * measured["error_of_mean"]
    assert recommending.recommend_products(make_shop(spark, str(tmp_path / "none")))[0].count() == 0


def test_groups_of_similar_products_hide_none_of_the_best(monkeypatch):
    """Few products are looked at, yet the best are those of a full comparison, with ties by id and without known ones."""
    monkeypatch.setattr(recommending, "SIMILAR", 8)
    monkeypatch.setattr(recommending, "TOGETHER", 50)
    rng = np.random.default_rng(3)
    wish, taste, bias = (rng.normal(scale=8, size=size).round() / 8 for size in ((120, 3), (900, 3), 900))  # added without rounding
    wish[:5] = 0  # only biases count for these, so many products tie
    ids, place = rng.permutation(5000)[:900], rng.permutation(900) + 1
    known = [rng.choice(1000, 30, replace=False) + 1 if user % 7 else None for user in range(120)]
    compared = []
    largest = np.argsort
    monkeypatch.setattr(np, "argsort", lambda a, *args, **kind: compared.append(a.size if a.ndim == 2 else 0) or largest(a, *args, **kind))
    found = recommending._best(
        pa.table({"user_id": np.arange(120), "bias": np.zeros(120), "taste": pa.array(wish.tolist()), "known": pa.array(known, pa.list_(pa.int64()))}),
        pa.table({"product_id": ids, "place": place, "bias": bias, "taste": pa.array(taste.tolist())}), 10).to_pylist()
    assert sum(compared) < 120 * 900 / 3
    for user in range(120):
        score = wish[user] @ taste.T + bias
        wanted = sorted((-s, i) for s, i, p in zip(score, ids, place) if known[user] is None or p not in known[user])[:10]
        assert [(-r["score"], r["product_id"]) for r in found if r["user_id"] == user] == wanted
