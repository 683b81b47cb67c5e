"""Order reads: history, detail, search, payments, exports and sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.operators import nesting, ordering, scan
from shopframe.operators.changes import settle
from shopframe.sources.tables import Shop

HISTORY_ITEM = ("struct<product_id:bigint,name:string,discount_price:decimal(10,2),quantity:int,"
                "price:decimal(10,2),stock:int,image:string,rating:decimal(2,1)>")
DETAIL_ITEM = ("struct<product_id:bigint,name:string,discount_price:decimal(10,2),quantity:int,"
               "price:decimal(10,2),stock:int,image_url:string,rating:decimal(2,1)>")
SEARCH_ITEM = ("struct<product_id:bigint,name:string,discount_price:decimal(10,2),quantity:int,"
               "price:decimal(10,2),stock:int,image:string>")
ADDRESS_FIELDS = ("full_name", "phone_no", "address_line", "city", "state", "country", "postal_code")


def lead_images(shop: Shop) -> DataFrame:
    """product_id -> URL of its lowest-id image (NULL URL kept)."""
    first = ordering.first_per_key(shop.product_images, "product_id", "id", ["image_url"])
    return first.select(F.col("product_id").alias("_img_pid"), F.col("image_url").alias("_lead_image"))


def enriched_lines(shop: Shop, headers: DataFrame, with_rating: bool) -> DataFrame:
    """Order lines whose product exists, joined with the product, its lead
    image and (optionally) the order owner's own review rating.

    ``headers`` must carry ``order_id`` and ``user_id``; only its orders'
    lines are kept.
    """
    lines = shop.order_lines.where(F.col("product_id").isNotNull()).select(
        F.col("id").alias("line_id"), "order_id", "product_id", "quantity", F.col("price").alias("line_price"))
    lines = lines.join(headers.select("order_id", "user_id"), "order_id")
    # Products meet their images first, so the lines, many of which may name the same product, are joined only once.
    prods = shop.products.select(F.col("id").alias("product_id"), "name", "discount_price", "stock")
    prods = prods.join(lead_images(shop), F.col("product_id") == F.col("_img_pid"), "left").drop("_img_pid")
    out = lines.join(prods, "product_id")
    if with_rating:
        revs = shop.reviews.select(F.col("user_id").alias("_ru"), F.col("product_id").alias("_rp"),
                                   F.col("rating").alias("_rating"))
        out = out.join(revs, (out["user_id"] == revs["_ru"]) & (out["product_id"] == revs["_rp"]), "left")
        out = out.drop("_ru", "_rp")
    return out


def _nest_items(lines: DataFrame, image_name: str, with_rating: bool) -> DataFrame:
    fields = [F.col("product_id"), F.col("name"), F.col("discount_price"), F.col("quantity"),
              F.col("line_price").alias("price"), F.col("stock"), F.col("_lead_image").alias(image_name)]
    if with_rating:
        fields.append(F.col("_rating").alias("rating"))
    return nesting.nest(lines, "order_id", "line_id", fields, "items")


def _listed_newest_first(shop: Shop, orders: DataFrame) -> DataFrame:
    """The orders that have a line whose product exists, with their ``items`` and ``position``, newest first.

    Only ids and times are sorted over all tasks; the items join the positions by order."""
    known = shop.order_lines.join(shop.products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    listed = orders.select("order_id", "created_at").join(known.select("order_id"), "order_id", "left_semi")
    place = ordering.global_position(listed, [F.col("created_at").desc_nulls_first(), F.col("order_id").desc()]).drop("created_at")
    items = _nest_items(enriched_lines(shop, orders, False), "image", False)
    return orders.join(place, "order_id").join(items, "order_id")


def order_history(shop: Shop) -> DataFrame:
    """Each user's orders (with at least one listed line), newest first, with
    enriched items and the buyer's own rating."""
    headers = shop.order_headers.select(F.col("id").alias("order_id"), "user_id", "status", "total",
                                        "payment_method", "created_at")
    items = _nest_items(enriched_lines(shop, headers, True), "image", True)
    out = headers.join(items, "order_id")
    out = ordering.position_within(out, ["user_id"], [F.col("created_at").desc_nulls_first(),
                                                      F.col("order_id").desc()],
                                   chunk=scan.day_chunk_desc("created_at"))
    return out.select("order_id", "user_id", "status", "total", "payment_method", "created_at",
                      F.col("position").cast("int").alias("position"), "items")


def order_detail(shop: Shop) -> DataFrame:
    """Every order with its address record and enriched items ([] if none)."""
    headers = shop.order_headers
    addr = shop.addresses.select(F.col("id").alias("_aid"), *ADDRESS_FIELDS)
    out = headers.join(addr, headers["address_id"] == addr["_aid"], "left")
    out = out.withColumn("address", F.struct(*[F.col(c) for c in ADDRESS_FIELDS])).drop("_aid", *ADDRESS_FIELDS)
    lines = enriched_lines(shop, headers.select(F.col("id").alias("order_id"), "user_id"), True)
    items = _nest_items(lines, "image_url", True)
    out = nesting.attach(out, items, "order_id", "id", "items", DETAIL_ITEM)
    return out.select("id", "user_id", "address_id", "status", "total", "payment_method", "phonepe_order_id",
                      "created_at", "address", "items")


def _status_matches(status: str):
    return F.lower(F.col("status")) == status.lower()


def order_search(shop: Shop, status: str | None = "delivered") -> DataFrame:
    """Orders of a status (ignoring case) whose user exists and that have a
    line with an existing product; newest first with positions."""
    headers = shop.order_headers
    if status not in (None, ""):
        headers = headers.where(_status_matches(status))
    users = shop.accounts.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    headers = headers.select(F.col("id").alias("order_id"), "user_id", "status", "total", "payment_method",
                             "created_at").join(users, "user_id")
    return _listed_newest_first(shop, settle(headers)).select(
        F.col("position").cast("int").alias("position"), "order_id", "user_name", "status", "total", "payment_method",
                         "created_at", "items")


def order_search_total(shop: Shop, status: str | None = "delivered") -> DataFrame:
    """Distinct matching orders with a user and any line (product or not)."""
    headers = shop.order_headers
    if status not in (None, ""):
        headers = headers.where(_status_matches(status))
    ids = headers.select(F.col("id").alias("order_id"), "user_id")
    ids = ids.join(shop.accounts.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    ids = ids.join(shop.order_lines.select("order_id"), "order_id", "left_semi")
    return ids.agg(F.count(F.lit(1)).cast("bigint").alias("total"))


def order_payment(shop: Shop) -> DataFrame:
    """The lowest-id payment of each order."""
    pay = shop.payments
    cols = [c for c in pay.columns if c != "order_id"]
    first = ordering.first_per_key(pay, "order_id", "id", cols)
    return first.select(*pay.columns)


def export_order_documents(shop: Shop, path: str | None = None) -> DataFrame:
    """Each order and its lines as one JSON document with null fields kept.

    When ``path`` is given the documents are also written there as JSON lines.
    """
    headers = shop.order_headers
    lines = shop.order_lines.select("id", "order_id", "product_id", "quantity", "price")
    items = nesting.nest(lines, "order_id", "id", ["id", "product_id", "quantity", "price"], "items")
    out = nesting.attach(headers, items, "order_id", "id", "items",
                         "struct<id:bigint,product_id:bigint,quantity:int,price:decimal(10,2)>")
    doc = F.to_json(F.struct("id", "user_id", "address_id", "status", "total", "payment_method",
                             "phonepe_order_id", "created_at", "items"),
                    {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"})
    docs = out.select(F.col("id").alias("order_id"), doc.alias("doc"))
    if path is not None:
        docs.select("doc").write.mode("overwrite").text(path)
    return docs


def top_products_by_units(shop: Shop, k: int = 10) -> DataFrame:
    """The ``k`` products with most units sold (ties by product id)."""
    per = (shop.order_lines.where(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).cast("bigint").alias("lines")))
    top = ordering.top_k(per, k, [F.col("units").desc(), F.col("product_id").asc()])
    names = shop.products.select(F.col("id").alias("product_id"), "name")
    out = top.join(names, "product_id", "left")
    # At most k rows remain, so this window covers k rows.
    ranked = out.withColumn("rank", F.row_number().over(Window.orderBy(F.col("units").desc(),
                                                                       F.col("product_id").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "product_id", "name", "units", "lines")


def approx_buyers_per_product(shop: Shop, lg_k: int = 15) -> DataFrame:
    """Estimated distinct buyers per product.

    Each product keeps a theta sketch of at most 2^lg_k buyers, merged before
    the shuffle, so a best seller doesn't gather its buyers in one task. The
    sketch counts exactly until it is full.
    """
    lines = shop.order_lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    heads = shop.order_headers.where(F.col("user_id").isNotNull()).select(F.col("id").alias("order_id"), "user_id")
    return (lines.join(heads, "order_id").groupBy("product_id")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_k)).cast("bigint").alias("buyers")))



def approx_order_total_quantiles(shop: Shop, levels=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate order-total quantiles per payment method and status.

    ``percentile_approx`` keeps a bounded summary per group, merged map-side.
    With accuracy 10000 the rank error is at most 1/10000 of the group size,
    and a group of up to 10000 rows is summarised exactly, which yields the
    exact lower quantile for small groups.
    """
    heads = shop.order_headers
    lv = list(levels)
    agg = heads.groupBy("payment_method", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.percentile_approx("total", lv, accuracy).alias("_q"))
    exploded = agg.select("payment_method", "status", "orders",
                          F.posexplode("_q").alias("_i", "total_at_level"))
    level_arr = F.array(*[F.lit(float(x)) for x in lv])
    return exploded.select("payment_method", "status", F.element_at(level_arr, F.col("_i") + 1).alias("level"),
                           "orders", F.col("total_at_level").cast("decimal(10,2)").alias("total_at_level"))


def order_desk_search(shop: Shop, name: str = "an", payment_method: str = "PhonePe", start: str = "2025-01-01 00:00:00",
                      end: str = "2025-06-30 00:00:00", page_size: int = 10) -> DataFrame:
    """Orders by part of the customer's name and by payment method (both ignoring case) and by time, newest first.

    Listed are orders with a line whose product exists. ``total_orders`` counts all matching orders with a line, so
    it may exceed the rows; ``orders_left`` is what remains of it after the row's page.
    """
    users = shop.accounts.select(F.col("id").alias("user_id"), F.col("name").alias("user_name")).where(
        F.contains(F.lower("user_name"), F.lit(name.lower())))
    headers = shop.order_headers.where(
        (F.lower("payment_method") == payment_method.lower())
        & F.col("created_at").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))
    headers = headers.select(F.col("id").alias("order_id"), "user_id", "status", "total", "payment_method", "created_at")
    found = headers.join(users, "user_id").join(shop.order_lines.select("order_id"), "order_id", "left_semi").checkpoint()
    total = found.agg(F.count("*").alias("total_orders")).scalar()
    left = F.col("total_orders") - page_size * F.ceil(F.col("position") / page_size)
    return _listed_newest_first(shop, found).withColumn("total_orders", total).select(
        "position", "order_id", "user_name", "status", "total", "payment_method", "created_at", "total_orders",
        F.greatest(left, F.lit(0)).cast("bigint").alias("orders_left"), "items")


def reconcile_payments(shop: Shop) -> DataFrame:
    """Orders whose payments need attention, one row per order and issue: no payment, paid twice, another gateway
    reference, sent out unpaid, or a refund due. Payments of unknown orders are listed by the order id they name."""
    paid = F.col("payment_status") == "success"
    sums = shop.payments.groupBy("order_id").agg(
        F.count("*").alias("payments"), F.count_if(paid).alias("_paid"),
        F.count_if(paid & ~F.col("refund_status").eqNullSafe("refunded")).alias("_kept"),
        F.count("transaction_id").alias("_named"), F.min("transaction_id").alias("_low"), F.max("transaction_id").alias("_high"))
    heads = shop.order_headers.select("id", "status", "payment_method", "phonepe_order_id")
    both = heads.join(sums, F.col("id") == F.col("order_id"), "full").withColumns(
        {c: F.coalesce(c, F.lit(0)) for c in ("payments", "_paid", "_kept")})
    reference = F.col("phonepe_order_id")
    same = F.when(reference.isNull(), F.col("_named") == 0).otherwise(
        (F.col("_named") == F.col("payments")) & (F.col("_low") == reference) & (F.col("_high") == reference))
    issues = {"no_payment": F.col("payments") == 0, "paid_twice": F.col("_paid") >= 2,
              "reference_differs": (F.col("payments") > 0) & ~F.coalesce(same, F.lit(False)),
              "unpaid_delivery": (F.col("payment_method") == "phonepe") & F.col("status").isin("shipped", "delivered") & (F.col("_paid") == 0),
              "refund_due": F.col("status").isin("canceled", "return") & (F.col("_kept") > 0)}
    found = F.when(F.col("id").isNull(), F.array(F.lit("unknown_order"))).otherwise(
        F.array_compact(F.array(*(F.when(holds, issue) for issue, holds in issues.items()))))
    return both.select(F.coalesce("id", "order_id").alias("order_id"), F.explode(found).alias("issue"), "payments")


def bought_together(shop: Shop) -> DataFrame:
    """Pairs of products that share an order, with ``lift``: how much more often than by chance."""
    baskets = shop.order_lines.select("order_id", "product_id").dropna().distinct()
    each = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    other = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (baskets.withColumnRenamed("product_id", "product_a").join(other, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_together")))
    for side in "ab":
        pairs = pairs.join(each.toDF(f"product_{side}", f"baskets_{side}"), f"product_{side}")
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("baskets_together").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift"))


# Reference SQL (DuckDB dialect) for the reads above.

_LEAD_IMAGE_SQL = r"""
(SELECT product_id, image_url FROM (SELECT product_id, image_url,
   row_number() OVER (PARTITION BY product_id ORDER BY id) AS rn FROM product_images
   WHERE product_id IS NOT NULL) WHERE rn = 1)
"""

ORDER_HISTORY_SQL = rf"""
WITH li AS (
  SELECT l.order_id, l.id AS line_id, struct_pack(product_id := l.product_id, name := p.name,
         discount_price := p.discount_price, quantity := l.quantity, price := l.price, stock := p.stock,
         image := im.image_url, rating := r.rating) AS item
  FROM order_lines l JOIN order_headers o ON o.id = l.order_id JOIN products p ON p.id = l.product_id
  LEFT JOIN {_LEAD_IMAGE_SQL} im ON im.product_id = l.product_id
  LEFT JOIN reviews r ON r.user_id = o.user_id AND r.product_id = l.product_id),
it AS (SELECT order_id, list(item ORDER BY line_id) AS items FROM li GROUP BY order_id)
SELECT o.id AS order_id, o.user_id, o.status, o.total, o.payment_method, o.created_at,
       CAST(row_number() OVER (PARTITION BY o.user_id ORDER BY o.created_at DESC NULLS FIRST, o.id DESC)
            AS INTEGER) AS position, it.items
FROM order_headers o JOIN it ON it.order_id = o.id
"""

ORDER_DETAIL_SQL = rf"""
WITH li AS (
  SELECT l.order_id, l.id AS line_id, struct_pack(product_id := l.product_id, name := p.name,
         discount_price := p.discount_price, quantity := l.quantity, price := l.price, stock := p.stock,
         image_url := im.image_url, rating := r.rating) AS item
  FROM order_lines l JOIN order_headers o ON o.id = l.order_id JOIN products p ON p.id = l.product_id
  LEFT JOIN {_LEAD_IMAGE_SQL} im ON im.product_id = l.product_id
  LEFT JOIN reviews r ON r.user_id = o.user_id AND r.product_id = l.product_id),
it AS (SELECT order_id, list(item ORDER BY line_id) AS items FROM li GROUP BY order_id)
SELECT o.*, struct_pack(full_name := a.full_name, phone_no := a.phone_no, address_line := a.address_line,
       city := a.city, state := a.state, country := a.country, postal_code := a.postal_code) AS address,
       coalesce(it.items, []) AS items
FROM order_headers o LEFT JOIN addresses a ON a.id = o.address_id LEFT JOIN it ON it.order_id = o.id
"""

ORDER_SEARCH_SQL = rf"""
WITH li AS (
  SELECT l.order_id, l.id AS line_id, struct_pack(product_id := l.product_id, name := p.name,
         discount_price := p.discount_price, quantity := l.quantity, price := l.price, stock := p.stock,
         image := im.image_url) AS item
  FROM order_lines l JOIN products p ON p.id = l.product_id
  LEFT JOIN {_LEAD_IMAGE_SQL} im ON im.product_id = l.product_id),
it AS (SELECT order_id, list(item ORDER BY line_id) AS items FROM li GROUP BY order_id)
SELECT CAST(row_number() OVER (ORDER BY o.created_at DESC NULLS FIRST, o.id DESC) AS INTEGER) AS position,
       o.id AS order_id, u.name AS user_name, o.status, o.total, o.payment_method, o.created_at, it.items
FROM order_headers o JOIN accounts u ON u.id = o.user_id JOIN it ON it.order_id = o.id
WHERE lower(o.status) = 'delivered'
"""

ORDER_SEARCH_TOTAL_SQL = r"""
SELECT CAST(count(DISTINCT o.id) AS BIGINT) AS total
FROM order_headers o JOIN accounts u ON u.id = o.user_id JOIN order_lines l ON l.order_id = o.id
WHERE lower(o.status) = 'delivered'
"""

ORDER_PAYMENT_SQL = r"""
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY id) AS rn
                            FROM payments WHERE order_id IS NOT NULL) WHERE rn = 1
"""

TOP_PRODUCTS_BY_UNITS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank, product_id, name, units, lines
FROM (SELECT l.product_id, p.name, CAST(sum(l.quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS lines
      FROM order_lines l LEFT JOIN products p ON p.id = l.product_id WHERE l.product_id IS NOT NULL
      GROUP BY l.product_id, p.name)
ORDER BY units DESC, product_id LIMIT 10
"""

ORDER_DESK_SEARCH_SQL = f"""
WITH found AS (
  SELECT o.*, u.name AS user_name FROM order_headers o JOIN accounts u ON u.id = o.user_id
  WHERE contains(lower(u.name), 'an') AND lower(o.payment_method) = 'phonepe'
    AND o.created_at BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-06-30' AND o.id IN (SELECT order_id FROM order_lines)),
items AS (
  SELECT l.order_id, list(struct_pack(product_id := l.product_id, name := p.name, discount_price := p.discount_price,
         quantity := l.quantity, price := l.price, stock := p.stock, image := im.image_url) ORDER BY l.id) AS items
  FROM order_lines l JOIN products p ON p.id = l.product_id LEFT JOIN {_LEAD_IMAGE_SQL} im ON im.product_id = l.product_id
  GROUP BY l.order_id),
listed AS (SELECT row_number() OVER (ORDER BY created_at DESC, id DESC) AS position, f.*, items.items
           FROM found f JOIN items ON items.order_id = f.id)
SELECT position, id AS order_id, user_name, status, total, payment_method, created_at, n AS total_orders,
       greatest(n - 10 * CAST(ceil(position / 10) AS BIGINT), 0) AS orders_left, items
FROM listed, (SELECT count(*) AS n FROM found)
"""

RECONCILE_PAYMENTS_SQL = """
WITH n AS (SELECT order_id, count(*) AS payments FROM payments GROUP BY order_id),
p AS (SELECT p.* EXCLUDE (id), o.id, o.status, o.phonepe_order_id AS ref FROM payments p LEFT JOIN order_headers o ON o.id = p.order_id),
issues AS (
  SELECT id AS order_id, 'no_payment' AS issue FROM order_headers WHERE id NOT IN (SELECT order_id FROM payments WHERE order_id IS NOT NULL)
  UNION SELECT order_id, 'paid_twice' FROM p WHERE id IS NOT NULL AND payment_status = 'success' GROUP BY order_id HAVING count(*) > 1
  UNION SELECT order_id, 'reference_differs' FROM p WHERE id IS NOT NULL AND transaction_id IS DISTINCT FROM ref
  UNION SELECT id, 'unpaid_delivery' FROM order_headers WHERE payment_method = 'phonepe' AND status IN ('shipped', 'delivered')
        AND id NOT IN (SELECT order_id FROM payments WHERE payment_status = 'success' AND order_id IS NOT NULL)
  UNION SELECT order_id, 'refund_due' FROM p WHERE status IN ('canceled', 'return') AND payment_status = 'success'
        AND refund_status IS DISTINCT FROM 'refunded'
  UNION SELECT order_id, 'unknown_order' FROM p WHERE id IS NULL)
SELECT i.order_id, i.issue, coalesce(n.payments, 0) AS payments FROM issues i LEFT JOIN n ON n.order_id IS NOT DISTINCT FROM i.order_id
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
t AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n FROM b x JOIN b y USING (order_id) WHERE x.product_id < y.product_id GROUP BY ALL)
SELECT t.a AS product_a, t.b AS product_b, t.n AS baskets_together, na.n AS baskets_a, nb.n AS baskets_b,
       CAST(t.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM t JOIN n na ON na.product_id = t.a JOIN n nb ON nb.product_id = t.b
"""


def buyer_cohorts(shop: Shop) -> DataFrame:
    """For the buyers of each first month, how many order again in later months, how often, and what they spend.

    An order counts if it has a buyer and a date. Every month up to the latest order has a row, also without orders.
    Orders are first added up per buyer and month, so a buyer's whole history is a few rows.
    """
    month = F.trunc("created_at", "month")
    counted = (shop.order_headers.where("user_id is not null and created_at is not null").groupBy("user_id", month.alias("month"))
               .agg(F.count("*").alias("orders"), F.sum("total").alias("revenue")))
    counted = counted.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    months = counted.groupBy("cohort", "month").agg(F.count("*").alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    last = shop.order_headers.where("user_id is not null").select(F.trunc(F.max("created_at"), "month")).scalar()
    every = months.where("cohort = month").select("cohort", F.col("buyers").alias("cohort_size"), F.posexplode(
        F.sequence("cohort", last, F.expr("interval 1 month"))).alias("months_later", "month"))
    none = lambda column, kind: F.coalesce(column, F.lit(0)).cast(kind).alias(column)
    return every.join(months, ["cohort", "month"], "left").select(
        "cohort", "months_later", "cohort_size", none("buyers", "bigint"), none("orders", "bigint"), none("revenue", "decimal(20,2)"))


BUYER_COHORTS_SQL = """
WITH counted AS (SELECT user_id, date_trunc('month', created_at)::DATE AS month, total FROM order_headers
                 WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
first AS (SELECT user_id, min(month) AS cohort FROM counted GROUP BY user_id),
cohorts AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort),
months AS (SELECT unnest(generate_series((SELECT min(month) FROM counted), (SELECT max(month) FROM counted), INTERVAL 1 MONTH))::DATE AS month)
SELECT cohort, date_diff('month', cohort, months.month)::INT AS months_later, cohort_size, count(DISTINCT counted.user_id) AS buyers,
       count(counted.user_id) AS orders, coalesce(sum(total), 0)::DECIMAL(20,2) AS revenue
FROM cohorts JOIN months ON months.month >= cohort
LEFT JOIN (counted JOIN first USING (user_id)) AS counted USING (cohort, month)
GROUP BY ALL
"""
