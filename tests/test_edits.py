"""Back-office edits, creations and deletions on small snapshots built here
(made-up names, emails and phones)."""

from decimal import Decimal

import pytest

from shopframe.plans import accounts
from tests import models
from tests.builders import make_shop, request
from tests.oracle import norm


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def _report(changes, *cols):
    return [tuple(r[c] for c in cols) for r in changes.report.orderBy("seq").collect()]


def test_user_updates(spark, folder):
    users = [{"id": 1, "email": "a@x", "phone": "1", "gender": "Male"},
             {"id": 2, "email": "b@x", "phone": "2", "gender": "Female"}]
    body = lambda e, p, g="Male": {"name": "n", "email": e, "phone": p, "gender": g, "role": "customer"}
    reqs = [request("PUT /login/users/:id", "/login/users/2", body("a@x", "9"), 0),
            request("PUT /login/users/:id", "/login/users/1", body("c@x", "1"), 1),
            request("PUT /login/users/:id", "/login/users/2", body("a@x", "9"), 2),
            request("PUT /login/users/:id", "/login/users/5", body("q@x", "5"), 3),
            request("PUT /login/users/:id", "/login/users/1", body("d@x", "7", "male"), 4)]
    shop = make_shop(spark, folder, accounts=users, api_requests=reqs)
    changes = accounts.update_users(shop)
    assert _report(changes, "reason") == [("taken",), (None,), (None,), ("not_found",), ("invalid",)]
    assert sorted(norm(r) for r in changes.report.collect()) == sorted(norm(r) for r in models.update_users(folder))
    assert sorted((r["id"], r["email"]) for r in changes.tables["accounts"].collect()) == [(1, "c@x"), (2, "a@x")]


def test_address_edits(spark, folder):
    fields = {"full_name": "A", "phone_no": "1", "address_line": "l", "city": "c", "state": "s", "country": "IN",
              "postal_code": "9"}
    shop = make_shop(spark, folder, accounts=[{"id": 1, "email": "e", "phone": "p", "gender": "Male"}],
                     addresses=[{"id": 10, "user_id": 1, **fields}, {"id": 11, "user_id": 1, **fields, "city": "d"}],
                     api_requests=[
                         request("PUT /address/edit/:id", "/address/edit/11", {"user_id": 1, **fields}, 0),
                         request("PUT /address/edit/:id", "/address/edit/11", {"user_id": 2, **fields}, 1),
                         request("PUT /address/edit/:id", "/address/edit/12", {"user_id": 1, **fields}, 2),
                         request("PUT /address/edit/:id", "/address/edit/11", {"user_id": 1, **fields, "city": "e"}, 3)])
    changes = accounts.update_addresses(shop)
    assert _report(changes, "reason") == [("exists",), ("unknown_user",), ("not_found",), (None,)]
    assert sorted((r["id"], r["city"]) for r in changes.tables["addresses"].collect()) == [(10, "c"), (11, "e")]
