"""Taking over rows of another shop. All people and products are made up for the test."""

from decimal import Decimal

from shopframe import schemas
from shopframe.plans.staging import load_staged_rows
from tests.builders import make_shop

ACCOUNT = {"gender": "Male", "role": "customer"}
ORDER = {"status": "shipped", "total": Decimal(5), "payment_method": "cod"}
LINE = {"quantity": 1, "price": Decimal(5)}


def test_takeover(spark, tmp_path):
    shop = make_shop(spark, str(tmp_path / "shop"), categories=[{"id": 1, "name": "c"}],
                     accounts=[{"id": 40, "email": "held@x", "phone": "1", **ACCOUNT}], products=[{"id": 7, "name": "cup", "category_id": 1}],
                     order_headers=[{"id": 90, **ORDER}])
    staged = {
        "accounts": [{"id": 1, "email": "a@x", "phone": "2", **ACCOUNT}, {"id": 2, "email": "held@x", "phone": None, "gender": "none"},
                     {"id": 3, "email": "b@x", "phone": "3", **ACCOUNT}, {"id": 4, "email": "c@x", "phone": "3", **ACCOUNT},
                     {"id": 5, "email": "e" * 101, "phone": "5", **ACCOUNT}, {"id": 6, "email": "d@x", "phone": "6", **ACCOUNT}],
        "products": [{"id": 1, "name": "cup", "category_id": 1}, {"id": 2, "name": "cup", "category_id": None}, {"id": 3, "name": "cup", "category_id": 2, "price": Decimal(-1)},
                     {"id": 4, "name": None, "category_id": 1}, {"id": 5, "name": None, "category_id": 1}],
        "order_headers": [{"id": 1, "user_id": 6, "address_id": 8, "phonepe_order_id": "TXN_1", **ORDER}, {"id": 2, "user_id": 2, **ORDER},
                          {"id": 3, "user_id": None, **ORDER, "status": None}, {"id": 4, "user_id": 99, **ORDER, "total": None, "payment_method": "card"}],
        "order_lines": [{"id": 1, "order_id": 1, "product_id": 4, **LINE}, {"id": 2, "order_id": 2, "product_id": 2, **LINE},
                        {"id": 3, "order_id": 3, "product_id": 1, **LINE}, {"id": 4, "order_id": None, "product_id": None, "quantity": None}],
    }
    other = make_shop(spark, str(tmp_path / "other"), **staged)
    changes = load_staged_rows(shop, {name: other.table(name) for name in staged})
    report = {(r["table_name"], r["row_id"]): r for r in changes.report.collect()}
    broken = {key: r["broken"] for key, r in report.items() if r["broken"]}
    assert all(r["accepted"] == (not r["broken"]) for r in report.values()) and len(report) == sum(map(len, staged.values()))
    assert broken == {
        ("accounts", 2): ["missing", "not_allowed", "taken"], ("accounts", 3): ["taken"], ("accounts", 4): ["taken"], ("accounts", 5): ["too_long"],
        ("products", 1): ["taken"], ("products", 3): ["not_allowed", "unknown_parent"],
        ("order_headers", 2): ["unknown_parent"], ("order_headers", 4): ["missing", "not_allowed", "unknown_parent"],
        ("order_lines", 2): ["unknown_parent"], ("order_lines", 3): ["unknown_parent"], ("order_lines", 4): ["missing"]}
    changes.write(str(tmp_path / "out"))
    after = shop.after(str(tmp_path / "out"))
    rows = lambda name, *columns: {tuple(r) for r in after.table(name).select(*columns).collect()}
    assert rows("accounts", "id", "email") == {(40, "held@x"), (41, "a@x"), (42, "d@x")}
    assert rows("products", "id", "name", "category_id") == {(7, "cup", 1), (8, "cup", None), (9, None, 1), (10, None, 1)}
    assert rows("order_headers", "id", "user_id", "address_id", "phonepe_order_id") == {(90, None, None, None), (91, 42, None, None), (92, None, None, None)}
    assert rows("order_lines", "id", "order_id", "product_id") == {(1, 91, 9)}
    aside = spark.read.parquet(str(tmp_path / "out" / "quarantine_accounts"))
    assert {(r["id"], r["email"]) for r in aside.collect()} >= {(2, "held@x")} and aside.columns == [*schemas.ACCOUNTS.names, "broken"]
    counts = {(r["table_name"], r["rule"]): r["rows"] for r in changes.extra["rule_counts"].collect()}
    assert counts["accounts", None] == 2 and counts["accounts", "taken"] == 3 and counts["order_lines", "unknown_parent"] == 2


def test_nothing_staged(spark, tmp_path):
    shop = make_shop(spark, str(tmp_path))
    assert load_staged_rows(shop, {t: shop.table(t) for t in ("accounts", "products", "order_headers", "order_lines")}).report.count() == 0
