"""Edge cases of the reads and change jobs on small snapshots built here."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from shopframe.plans import accounts, engagement, ordering, orders, quality
from tests.builders import T0, make_shop, request


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_order_with_deleted_product(spark, folder):
    shop = make_shop(spark, folder, accounts=[{"id": 1, "name": "x", "email": "e", "phone": "p", "gender": "Male"}],
                     order_headers=[{"id": 7, "user_id": 1, "status": "delivered", "total": Decimal("1"),
                                     "payment_method": "cod", "created_at": T0}],
                     order_lines=[{"id": 1, "order_id": 7, "product_id": None, "quantity": 1, "price": Decimal("1")}])
    assert orders.order_detail(shop).first()["items"] == []
    assert orders.order_search(shop).count() == 0
    assert orders.order_search_total(shop).first()["total"] == 1


def test_order_status_sequence(spark, folder):
    reqs = [request("PUT /orders/status/:order_id", "/orders/status/7", {"status": s}, seconds=i)
            for i, s in enumerate(["return", "shipped", "initiated", "delivered", "return", "Shipped"])]
    shop = make_shop(spark, folder, order_headers=[{"id": 7, "status": "initiated", "total": Decimal("1"),
                                                    "payment_method": "cod"}], api_requests=reqs)
    changes = ordering.replay_order_status(shop)
    got = [(r["from_status"], r["accepted"], r["reason"]) for r in changes.report.orderBy("seq").collect()]
    assert got == [("initiated", False, "illegal_move"), ("initiated", True, None),
                   ("shipped", False, "illegal_move"), ("shipped", True, None), ("delivered", True, None),
                   ("return", False, "bad_target")]
    assert changes.tables["order_headers"].first()["status"] == "return"


def test_cart_sequence(spark, folder):
    body = {"user_id": 1, "product_id": 9}
    reqs = [request("POST /cart/items", "/cart/items", {**body, "quantity": 5}, 1),
            request("POST /cart/items", "/cart/items", {**body, "quantity": 5}, 2),
            request("PUT /cart/items", "/cart/items", {**body, "quantity": 0}, 3),
            request("PUT /cart/items", "/cart/items", {**body, "quantity": 3}, 4),
            request("POST /cart/items", "/cart/items", {**body, "quantity": 0}, 5)]
    shop = make_shop(spark, folder, accounts=[{"id": 1, "email": "e", "phone": "p", "gender": "Male"}],
                     carts=[{"id": 50, "user_id": 1}], products=[{"id": 9, "name": "p"}], api_requests=reqs)
    got = [(r["accepted"], r["reason"], r["quantity"]) for r in engagement.replay_cart(shop).report.orderBy("seq").collect()]
    assert got == [(True, None, 5), (True, None, 6), (True, None, None), (False, "not_found", None), (True, None, 1)]


def test_like_toggle_and_counter(spark, folder):
    reqs = [request("POST /likes/:id", "/likes/3", {"target_type": "blog"}, i, actor_id=4) for i in range(2)]
    reqs += [request("PATCH /blogs/blogslike/:id", "/blogs/blogslike/3", None, 5)]
    shop = make_shop(spark, folder, api_requests=reqs)
    likes = engagement.replay_likes(shop).report.first()
    assert (likes["toggles"], likes["liked"]) == (2, False)
    counter = engagement.like_counters(shop).report.first()
    assert (counter["likes"], counter["bumps"]) == (1, 1)


def test_counter_floor(spark, folder):
    # Unlikes below zero are floored: +1 (u1), +1 (u2), -1 (u1), -1 (u2), +1 (u1) ends at 1.
    seq = [(1, 0), (2, 1), (1, 2), (2, 3), (1, 4)]
    reqs = [request("POST /likes/:id", "/likes/5", {"target_type": "comment"}, t, actor_id=u) for u, t in seq]
    shop = make_shop(spark, folder, api_requests=reqs)
    assert engagement.like_counters(shop).report.first()["likes"] == 1


def test_otp_sequence(spark, folder):
    email = "a@x"
    reqs = [request("POST /login/request-otp", "/login/request-otp", {"email": email, "otp": "111111"}, 0),
            request("POST /login/verify-otp", "/login/verify-otp", {"email": email, "otp": "222222"}, 10),
            request("POST /login/verify-otp", "/login/verify-otp", {"email": email, "otp": "111111"}, 300),
            request("POST /login/verify-otp", "/login/verify-otp", {"email": email, "otp": "111111"}, 300.5),
            request("POST /login/verify-otp", "/login/verify-otp", {"email": "A@x", "otp": "111111"}, 301)]
    shop = make_shop(spark, folder, accounts=[{"id": 1, "email": email, "phone": "p", "gender": "Male"}],
                     api_requests=reqs)
    got = [r["result"] for r in accounts.audit_otp(shop).report.orderBy("seq").collect()]
    assert got == ["issued", "invalid", "success", "expired", "unknown_user"]


def test_bursts_flag_the_eleventh(spark, folder):
    reqs = [request("GET /product/products", "/product/products", None, i * 5, ip="1.2.3.4") for i in range(11)]
    reqs += [request("GET /product/products", "/product/products", None, 200 + i, ip="1.2.3.4") for i in range(3)]
    shop = make_shop(spark, folder, api_requests=reqs)
    out = engagement.flag_bursts(shop).collect()
    assert [(r["rank"], r["window_start"]) for r in out] == [(11, T0)]


def test_review_ratings(spark, folder):
    base = {"user_id": 1, "order_id": 7, "product_id": 9, "comment": "ok"}
    reqs = [request("POST /review", "/review", {**base, "rating": r}, i) for i, r in enumerate([4.25, 0, 5.04, None])]
    reqs.append(request("POST /review", "/review", {**base, "order_id": 8, "rating": 3}, 10))
    shop = make_shop(spark, folder,
                     order_headers=[{"id": 7, "user_id": 1, "status": "delivered", "total": Decimal(1), "payment_method": "cod"},
                                    {"id": 8, "user_id": 1, "status": "return", "total": Decimal(1), "payment_method": "cod"}],
                     order_lines=[{"id": 1, "order_id": 7, "product_id": 9, "quantity": 1, "price": Decimal(1)},
                                  {"id": 2, "order_id": 8, "product_id": 9, "quantity": 1, "price": Decimal(1)}],
                     api_requests=reqs)
    changes = ordering.submit_reviews(shop)
    got = [(r["reason"], r["rating"]) for r in changes.report.orderBy("seq").collect()]
    assert got == [(None, Decimal("4.3")), (None, Decimal("0.0")), ("invalid_rating", None), (None, None),
                   ("not_eligible", None)]
    final = changes.tables["reviews"].collect()
    assert len(final) == 1 and final[0]["rating"] is None


def test_signups_with_two_unique_keys(spark, folder):
    reqs = [request("POST /login/signup", "/login/signup", {"email": e, "phone": p, "gender": "Male"}, i)
            for i, (e, p) in enumerate([("a", "1"), ("a", "2"), ("b", "2")])]
    shop = make_shop(spark, folder, api_requests=reqs)
    changes = accounts.register_users(shop)
    assert [r["accepted"] for r in changes.report.orderBy("seq").collect()] == [True, False, True]
    assert changes.tables["carts"].count() == 2


def test_default_address_rules(spark, folder):
    addrs = [{"id": i, "user_id": 1, "is_default": i == 1} for i in (1, 2, 3)] + [{"id": 9, "user_id": 2, "is_default": True}]
    reqs = [request("PUT /address/default/:id", "/address/default/9", {"user_id": 1}, 0)]
    shop = make_shop(spark, folder, addresses=addrs, api_requests=reqs)
    changes = accounts.set_default_address(shop)
    assert changes.report.first()["reason"] == "not_owner"
    assert _rows(changes.tables["addresses"], "id", "is_default") == [(1, True), (2, False), (3, False), (9, True)]
    shop = make_shop(spark, folder, addresses=addrs, api_requests=[
        request("DELETE /address/delete/:id", "/address/delete/1", None, 0)],
        order_headers=[{"id": 5, "user_id": 1, "address_id": 1, "total": Decimal(1), "payment_method": "cod"}])
    changes = accounts.delete_addresses(shop)
    assert _rows(changes.tables["addresses"], "id", "is_default") == [(2, True), (3, False), (9, True)]
    assert changes.tables["order_headers"].first()["address_id"] is None


def test_user_delete_blocked_by_review(spark, folder):
    shop = make_shop(spark, folder, accounts=[{"id": 1, "email": "e", "phone": "p", "gender": "Male"}],
                     reviews=[{"id": 1, "user_id": 1, "product_id": 2}],
                     api_requests=[request("DELETE /login/users/:id", "/login/users/1", None, 0)])
    changes = engagement.delete_users_cascade(shop)
    assert changes.report.first()["reason"] == "blocked"
    assert changes.tables["accounts"].count() == 1


def test_validate_tables_finds_each_rule(spark, folder):
    # Rows made up for the test, each breaking one declared rule.
    shop = make_shop(spark, folder,
                     accounts=[{"id": 1, "email": "e", "phone": "p", "gender": "male"},
                               {"id": 2, "email": "e", "phone": "q", "gender": "Male", "name": "x" * 101}],
                     categories=[{"id": 3, "name": "c", "parent_id": 3}],
                     products=[{"id": 4, "price": Decimal("-1"), "category_id": 99}],
                     order_headers=[{"id": 5, "user_id": 1, "status": "lost", "total": None, "payment_method": "cod"}])
    got = set(_rows(quality.validate_tables(shop), "table_name", "row_id", "rule"))
    assert got == {("accounts", 1, "check:gender"), ("accounts", 1, "unique:email"), ("accounts", 2, "unique:email"),
                   ("accounts", 2, "length:name"), ("categories", 3, "check:id,parent_id"),
                   ("products", 4, "check:price"), ("products", 4, "fk:category_id"),
                   ("order_headers", 5, "check:status"), ("order_headers", 5, "not_null:total")}


def test_checkout_all_or_nothing(spark, folder):
    good = {"user_id": 1, "address_id": None, "items": [{"product_id": 9, "quantity": 2, "price": 3.5},
                                                      {"product_id": 9, "quantity": 1, "price": 3.5}],
            "total": 10.5, "payment_method": "phonepe"}
    reqs = [request("POST /orders/checkout", "/orders/checkout", good, 0),
            request("POST /orders/checkout", "/orders/checkout", {**good, "items": [{"product_id": 77, "quantity": 1, "price": 1}]}, 1),
            request("POST /orders/checkout", "/orders/checkout", {**good, "payment_method": "upi"}, 2),
            request("POST /orders/checkout", "/orders/checkout", None, 3, raw_body='{"user_id": 1,')]
    shop = make_shop(spark, folder, accounts=[{"id": 1, "email": "e", "phone": "p", "gender": "Male"}],
                     products=[{"id": 9}], api_requests=reqs)
    changes = ordering.checkout_orders(shop)
    got = [(r["reason"], r["line_count"], r["payment_status"]) for r in changes.report.orderBy("seq").collect()]
    assert got == [(None, 2, "initiated"), ("unknown_ref", 0, None), ("invalid", 0, None), ("malformed", 0, None)]
    assert changes.tables["order_lines"].count() == 2
    order = changes.tables["order_headers"].first()
    pay = changes.tables["payments"].first()
    assert order["phonepe_order_id"].startswith("TXN_") and pay["transaction_id"] == order["phonepe_order_id"]


def test_cart_lines_without_a_product_can_be_removed(spark, folder):
    """As can a line that repeats a cart's product; the first such line is the one that add and set mean."""
    drop = lambda i: request("DELETE /cart/items", f"/cart/items?id={i}")
    body = {"user_id": 1, "product_id": 9}
    shop = make_shop(spark, folder, accounts=[{"id": 1}], carts=[{"id": 50, "user_id": 1}], products=[{"id": 9}],
                     cart_items=[{"id": 7, "cart_id": 50, "product_id": None, "quantity": 1},
                                 {"id": 8, "cart_id": 50, "product_id": 9, "quantity": 2},
                                 {"id": 10, "cart_id": 50, "product_id": 9, "quantity": 4}],
                     api_requests=[drop(7), drop(7), drop(10), request("POST /cart/items", "/cart/items", body), drop(8), drop(8),
                                   request("PUT /cart/items", "/cart/items", {"user_id": 1, "quantity": 3}),
                                   request("POST /cart/items", "/cart/items", {**body, "quantity": 6}), drop(8),
                                   request("PUT /cart/items", "/cart/items", body), request("POST /cart/items", "/cart/items", body)])
    changes = engagement.replay_cart(shop)
    assert [(r["reason"], r["quantity"]) for r in changes.report.orderBy("seq").collect()] == [
        (None, None), ("not_found", None), (None, None), (None, 3), (None, None), ("not_found", None), ("not_found", None),
        (None, 6), ("not_found", None), (None, None), (None, None)]
    assert [(r["cart_id"], r["product_id"], r["quantity"], r["id"] > 10) for r in changes.tables["cart_items"].collect()] == [(50, 9, None, True)]


def test_objects_may_repeat_a_key(spark, folder):
    shop = make_shop(spark, folder, accounts=[{"id": 2}],
                     api_requests=[request("POST /cart", "/cart", raw_body='{"user_id": 1, "user_id": 2}')])
    assert [(r["user_id"], r["accepted"]) for r in accounts.create_carts(shop).report.collect()] == [(2, True)]


def test_items_without_a_product_are_of_an_unknown_one(spark, folder):
    order = lambda item: {"user_id": 1, "total": 5, "payment_method": "cod", "items": [{"quantity": 1, "price": 5, **item}]}
    shop = make_shop(spark, folder, accounts=[{"id": 1}], products=[{"id": 9}], order_headers=[{"id": 3, "user_id": 1}], api_requests=[
        request("POST /orders/checkout", "/orders/checkout", order(item)) for item in ({}, {"product_id": None}, {"product_id": 9})])
    changes = ordering.checkout_orders(shop)
    assert [r["reason"] for r in changes.report.orderBy("seq").collect()] == ["unknown_ref", "unknown_ref", None]
    changes.write(f"{folder}/next")
    assert spark.read.parquet(f"{folder}/next/added/order_headers").count() == 1
    after = shop.after(f"{folder}/next")
    assert sorted(r["id"] for r in after.order_headers.collect()) == [3, 4]
    assert [r["order_id"] for r in after.order_lines.collect()] == [4] and after.accounts.count() == 1


def test_bursts_of_a_client_that_never_pauses(spark, folder, monkeypatch):
    """Windows go on from one part of the traffic to the next, whatever the parts; other clients don't matter."""
    rng = random.Random(1)
    at, rows = 0.0, []
    for i in range(1500):
        at += rng.choice([0, 0.4, 3, 59.9]) if i % 400 else 200
        rows.append((i, at))
    shop = make_shop(spark, folder, api_requests=[request("GET /product/products", "/", seconds=t, seq=i, ip=f"10.0.0.{i % 7 == 0:d}") for i, t in rows])
    expected, windows = set(), {}
    for i, t in rows:
        start, n = windows.get(i % 7 == 0, (None, 0))
        start, n = (t, 1) if start is None or round(t - start, 6) >= 60 else (start, n + 1)
        windows[i % 7 == 0] = start, n
        if n > 10:
            expected.add((i, T0 + dt.timedelta(seconds=start), n))
    for size in (60_000_000, 3_600_000_000):
        monkeypatch.setattr(engagement, "BURST_PART", size)
        assert {(r["seq"], r["window_start"], r["rank"]) for r in engagement.flag_bursts(shop).collect()} == expected
