"""People behind accounts and sign-ups, compared with a union-find over the same rows. All names and numbers are made up."""

import json
import os
import random
import re
from collections import defaultdict

import pytest

from shopframe.operators.components import connected
from shopframe.plans.accounts import ADD_USER, SIGNUP
from shopframe.plans.linking import UPDATE_USER, link_accounts
from shopframe.sources.tables import Shop
from tests.builders import make_shop, request


def people(edges):
    """Root of every node by union-find, the lowest node of each group."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def expected(shop):
    contacts = defaultdict(set)

    def note(entry, email, phone):
        email, digits = (email or "").strip(" ").lower(), re.sub("[^0-9]", "", phone or "")
        contacts[entry] |= {("email", email)} if email else set()
        contacts[entry] |= {("phone", digits[-10:])} if len(digits) >= 10 else set()

    def bodies(log, routes):
        for r in log.where(log.route.isin(routes)).collect():
            try:
                body = json.loads(r["body"] or "")
            except ValueError:
                continue
            if isinstance(body, dict):
                yield r, *(None if body.get(c) is None else str(body[c]) for c in ("email", "phone"))

    accounts = {r["id"]: r for r in shop.accounts.collect()}
    for r in accounts.values():
        note(("account", r["id"]), r["email"], r["phone"])
    for r, email, phone in bodies(shop.api_requests, [SIGNUP, ADD_USER]):
        note(("signup", r["seq"]), email, phone)
    for r, email, phone in bodies(shop.site_requests, [UPDATE_USER]):
        last = r["path"].split("?")[0].rsplit("/", 1)[-1]
        if last.isdigit() and int(last) in accounts:
            note(("account", int(last)), email, phone)
    holders = defaultdict(list)
    for entry, known in contacts.items():
        for contact in known:
            holders[contact].append(entry)
    found = people((entries[0], e) for entries in holders.values() for e in entries)
    members = defaultdict(list)
    for entry, root in found.items():
        members[root].append(entry)
    return {(*e, *root, len(group)) for root, group in members.items() if len(group) > 1 for e in group}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_tables(spark, data_root, folder):
    shop = Shop(spark, os.path.join(data_root, folder))
    rows = [tuple(r) for r in link_accounts(shop).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(shop)


def test_chains_shared_numbers_and_odd_bodies(spark, tmp_path):
    accounts = [{"id": 5, "email": " A@x ", "phone": "1"}, {"id": 3, "email": "b@x", "phone": "+91 98765-43210"},
                {"id": 9, "email": "c@x", "phone": "12345"}, {"id": 10, "email": " ", "phone": "12345"}, {"id": 11, "email": "", "phone": None}]
    again = request(SIGNUP, "/login/signup", {"email": "a@X", "phone": 9876543210}, seq=70)
    log = [again, again, request(ADD_USER, "/login/add_user", {"email": "z@x", "phone": "5550001111"}, seq=71),
           request(SIGNUP, "/login/signup", {"email": None, "phone": "00 555 000 1111"}, seq=60),
           request(SIGNUP, "/login/signup", raw_body='{"email":"c@x"', seq=61), request(SIGNUP, "/login/signup", raw_body='["c@x"]', seq=62)]
    site = [request(UPDATE_USER, "/login/users/9", {"email": "new@x"}), request(UPDATE_USER, "/login/users/404", {"email": "c@x"}),
            request(UPDATE_USER, "/login/users/11", {"email": "NEW@x"})]
    shop = make_shop(spark, str(tmp_path), accounts=accounts, api_requests=log, site_requests=site)
    assert {tuple(r) for r in link_accounts(shop).collect()} == expected(shop) == {
        ("account", 3, "account", 3, 3), ("account", 5, "account", 3, 3), ("signup", 70, "account", 3, 3),
        ("signup", 60, "signup", 60, 2), ("signup", 71, "signup", 60, 2), ("account", 9, "account", 9, 2), ("account", 11, "account", 9, 2)}
    assert link_accounts(make_shop(spark, str(tmp_path / "none"))).count() == 0


def test_components_of_random_links_a_path_and_a_hub(spark):
    rng = random.Random(5)
    path = list(range(1000, 1060))
    rng.shuffle(path)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + list(zip(path, path[1:])) + [(2000, x) for x in range(2001, 2100)] + [(7000, 7000)]
    found = connected(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    linked = {x for a, b in edges if a != b for x in (a, b)}
    assert len(found) == len(linked) and dict(map(tuple, found)) == {x: r for x, r in people(edges).items() if x in linked}
