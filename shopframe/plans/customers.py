"""Customer reads: carts, reviews, address books, account search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions import body as jb
from shopframe.operators import nesting, ordering
from shopframe.plans.catalog import like_pattern
from shopframe.plans.orders import lead_images
from shopframe.sources.requests import distinct_requests
from shopframe.sources.tables import Shop

CART_ITEM = ("struct<id:bigint,product_id:bigint,quantity:int,product_name:string,"
             "discount_price:decimal(10,2),category_name:string,image_url:string>")


def user_cart(shop: Shop) -> DataFrame:
    """Every account with its cart, or NULLs and has_cart false."""
    users = shop.accounts.select(F.col("id").alias("user_id"))
    carts = shop.carts.select("user_id", F.col("id").alias("cart_id"), F.col("created_at").alias("cart_created_at"))
    out = users.join(carts, "user_id", "left")
    return out.select("user_id", "cart_id", "cart_created_at", F.col("cart_id").isNotNull().alias("has_cart"))


def cart_view(shop: Shop) -> DataFrame:
    """Every cart with its unit count and enriched lines of existing products."""
    # Products meet their categories and images first, so the cart lines are joined only once.
    cats = shop.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    prods = shop.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "discount_price", "category_id")
    prods = prods.join(cats, "category_id", "left").join(lead_images(shop), F.col("product_id") == F.col("_img_pid"), "left")
    lines = shop.cart_items.select("id", "cart_id", "product_id", "quantity").join(prods, "product_id")
    nested = nesting.nest(lines, "cart_id", "id", ["id", "product_id", "quantity", "product_name", "discount_price", "category_name",
                                                   F.col("_lead_image").alias("image_url")], "items")
    carts = shop.carts.select(F.col("id").alias("cart_id"), "user_id")
    units = F.aggregate("items", F.lit(0).cast("bigint"), lambda total, item: total + F.coalesce(item["quantity"], F.lit(0)))
    return nesting.attach(carts, nested, "cart_id", "cart_id", "items", CART_ITEM).select(
        "cart_id", "user_id", units.alias("total_products"), "items")


def review_feed(shop: Shop) -> DataFrame:
    """Reviews of existing users with the reviewer's name."""
    users = shop.accounts.select(F.col("id").alias("_uid"), F.col("name").alias("user_name"))
    r = shop.reviews
    return r.join(users, r["user_id"] == users["_uid"]).select(
        "id", "user_id", "product_id", "rating", "comment", "created_at", "user_name")


def address_book(shop: Shop) -> DataFrame:
    """Addresses with a user, each with the number of that user's addresses."""
    a = shop.addresses.where(F.col("user_id").isNotNull())
    counts = a.groupBy("user_id").agg(F.count(F.lit(1)).alias("address_count"))
    out = a.join(counts, "user_id")
    return out.select("id", "user_id", "full_name", "phone_no", "address_line", "city", "state", "country",
                      "postal_code", "is_default", F.col("address_count").cast("bigint").alias("address_count"))


def user_search(shop: Shop, term: str | None = "an", role: str | None = None) -> DataFrame:
    """Accounts whose name contains ``term`` (ignoring case), newest first,
    with the total; one-time-code columns are not returned."""
    users = shop.accounts.drop("otp_code", "otp_expires_at")
    if term not in (None, ""):
        users = users.where(F.lower("name").like(like_pattern(term)))
    if role not in (None, ""):
        users = users.where(F.lower("role").like(like_pattern(role)))
    total = users.select(F.count(F.lit(1))).scalar()
    ranked = ordering.global_position(users, [F.col("created_at").desc_nulls_first(), F.col("id").desc()])
    return ranked.select(F.col("position").cast("int").alias("position"), "id", "name", "gender", "email", "phone", "role", "created_at",
                         total.cast("bigint").alias("total"))


def registered_emails(shop: Shop) -> DataFrame:
    """Each distinct email sent to the mail-verify route, how often, and
    whether an account has exactly that email."""
    reqs = distinct_requests(shop.api_requests, ["POST /login/mail-verify"])
    reqs = reqs.where(~F.col("malformed")).select(jb.get(F.col("v"), "email", "string").alias("email"))
    reqs = reqs.where(F.col("email").isNotNull())
    checks = reqs.groupBy("email").agg(F.count(F.lit(1)).cast("bigint").alias("checks"))
    acc = shop.accounts.select(F.col("email").alias("_e")).where(F.col("_e").isNotNull()).distinct()
    out = checks.join(acc, checks["email"] == acc["_e"], "left")
    return out.select("email", "checks", F.col("_e").isNotNull().alias("registered"))


# Reference SQL (DuckDB dialect) for the reads above.

USER_CART_SQL = r"""
SELECT u.id AS user_id, c.id AS cart_id, c.created_at AS cart_created_at, c.id IS NOT NULL AS has_cart
FROM accounts u LEFT JOIN carts c ON c.user_id = u.id
"""

CART_VIEW_SQL = r"""
WITH li AS (
  SELECT i.cart_id, i.id AS line_id, i.quantity, struct_pack(id := i.id, product_id := i.product_id,
         quantity := i.quantity, product_name := p.name, discount_price := p.discount_price,
         category_name := c.name, image_url := im.image_url) AS item
  FROM cart_items i JOIN products p ON p.id = i.product_id LEFT JOIN categories c ON c.id = p.category_id
  LEFT JOIN (SELECT product_id, image_url FROM (SELECT product_id, image_url,
               row_number() OVER (PARTITION BY product_id ORDER BY id) AS rn FROM product_images
               WHERE product_id IS NOT NULL) WHERE rn = 1) im ON im.product_id = i.product_id),
it AS (SELECT cart_id, list(item ORDER BY line_id) AS items, sum(quantity) AS units FROM li GROUP BY cart_id)
SELECT c.id AS cart_id, c.user_id, CAST(coalesce(it.units, 0) AS BIGINT) AS total_products,
       coalesce(it.items, []) AS items
FROM carts c LEFT JOIN it ON it.cart_id = c.id
"""

REVIEW_FEED_SQL = r"""
SELECT r.*, u.name AS user_name FROM reviews r JOIN accounts u ON u.id = r.user_id
"""

ADDRESS_BOOK_SQL = r"""
SELECT *, CAST(count(*) OVER (PARTITION BY user_id) AS BIGINT) AS address_count
FROM addresses WHERE user_id IS NOT NULL
"""

USER_SEARCH_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER) AS position,
       id, name, gender, email, phone, role, created_at, CAST(count(*) OVER () AS BIGINT) AS total
FROM accounts WHERE lower(name) LIKE '%an%' ESCAPE '\'
"""

REGISTERED_EMAILS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (seq) seq, body FROM api_requests WHERE route = 'POST /login/mail-verify'),
e AS (SELECT json_extract_string(body, '$.email') AS email FROM r
      WHERE json_valid(body) AND json_type(body) = 'OBJECT')
SELECT email, CAST(count(*) AS BIGINT) AS checks, email IN (SELECT email FROM accounts WHERE email IS NOT NULL) AS registered
FROM e WHERE email IS NOT NULL GROUP BY email
"""
