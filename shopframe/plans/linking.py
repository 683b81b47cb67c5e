"""Accounts and sign-ups that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions import body as jb
from shopframe.operators.changes import settle
from shopframe.operators.components import connected
from shopframe.plans.accounts import ADD_USER, SIGNUP
from shopframe.sources.requests import distinct_requests
from shopframe.sources.tables import Shop

UPDATE_USER = "PUT /login/users/:id"
#: So many last digits of a phone number are the same with and without a country code.
PHONE_DIGITS = 10


def _entry(kind: str, number: str) -> Column:
    """Accounts compare as lower than sign-ups, so a person's lowest entry is an account if there is one."""
    return F.struct(F.lit(kind).alias("kind"), F.col(number).alias("id")).alias("entry")


def _contacts(email: Column, phone: Column) -> Column:
    """The ways to reach someone that tell two people apart, written alike however they were typed in."""
    email, digits = F.lower(F.trim(email)), F.regexp_replace(phone, "[^0-9]", "")
    return F.array_compact(F.array(F.when(email != "", F.concat(F.lit("email "), email)),
                                   F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone "), F.right(digits, F.lit(PHONE_DIGITS))))))


def link_accounts(shop: Shop) -> DataFrame:
    """One row per account or sign-up request whose person has more than one of them, with the person's first.

    Two entries belong together if they share an email or a phone number, directly or through others. An account
    also counts with the emails and phones that requests to change it gave, whether they were accepted or not.
    Sign-ups and changes whose body is not one JSON object don't count.
    """
    requests = lambda log, *routes: distinct_requests(log, routes, ("seq", "route", "path", "body"), materialize=False).where("body is not null and not malformed")
    given = _contacts(jb.get(F.col("v"), "email", "string"), jb.get(F.col("v"), "phone", "string")).alias("contacts")
    accounts = shop.accounts.select(_entry("account", "id"), _contacts(F.col("email"), F.col("phone")).alias("contacts"))
    changes = (requests(shop.site_requests, UPDATE_USER).select(_entry("account", "path_id"), given)
               .join(accounts.select("entry"), "entry", "left_semi"))
    signups = requests(shop.api_requests, SIGNUP, ADD_USER).select(_entry("signup", "seq"), given)
    known = settle(accounts.unionByName(changes).unionByName(signups).select("entry", F.explode("contacts").alias("contact")).distinct())
    # Everyone with a contact is linked to its first entry only, so a shared number makes no pairs.
    first = known.groupBy("contact").agg(F.min("entry").alias("b"))
    people = connected(known.join(first, "contact").select(F.col("entry").alias("a"), "b"))
    sizes = people.groupBy("root").agg(F.count("*").alias("entries"))
    return people.join(sizes, "root").select(
        "node.kind", "node.id", F.col("root.kind").alias("first_kind"), F.col("root.id").alias("first_id"), "entries")
