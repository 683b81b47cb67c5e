"""Order jobs: status replay, checkout, payment verification, gateway
updates, reviews of delivered purchases, order deletes and notifications."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe import schemas
from shopframe.functions import body as jb
from shopframe.functions import paths
from shopframe.operators import acceptance
from shopframe.operators.changes import ChangeSet, first_reason, new_ids, settle
from shopframe.sources.requests import distinct_requests
from shopframe.sources.tables import Shop

STATUS_ROUTE = "PUT /orders/status/:order_id"
CHECKOUT_ROUTE = "POST /orders/checkout"
ITEM_TYPE = "struct<product_id:bigint,quantity:int,price:decimal(10,2)>"


def _legal_move(state: Column, target: Column) -> Column:
    legal = F.lit(False)
    for src, targets in schemas.ORDER_TRANSITIONS.items():
        legal = legal | ((state == src) & target.isin(*targets))
    return F.coalesce(legal, F.lit(False))


def status_commands(shop: Shop) -> DataFrame:
    reqs = distinct_requests(shop.api_requests, [STATUS_ROUTE])
    return reqs.select("seq", "ts", "malformed", F.col("path_id").alias("order_id"),
                       jb.get(F.col("v"), "status", "string").alias("to_status"))


def replay_order_status(shop: Shop, commands: DataFrame | None = None) -> ChangeSet:
    """Replay status commands through the order state machine.

    The machine only moves forward (initiated -> shipped -> delivered ->
    return, or to canceled), so an order accepts at most three commands. The
    replay runs in rounds: in each round every order accepts its earliest
    later command that is legal from its current status (a min per order,
    combined map-side). Three rounds settle every order, however many
    commands it has; each command's from_status is then looked up among its
    order's (at most three) accepted commands.
    """
    cmds = commands if commands is not None else status_commands(shop)
    orders = shop.order_headers.select(F.col("id").alias("order_id"), F.col("status").alias("_initial"))
    orders = orders.dropDuplicates(["order_id"])
    orders = orders.withColumn("_exists", F.lit(True))
    cmds = cmds.join(orders, "order_id", "left")
    valid = cmds.where(~F.col("malformed") & F.col("to_status").isin(*schemas.ORDER_TARGETS)
                       & F.col("_exists").isNotNull()).select("order_id", "seq", "to_status")
    # Only orders that received a valid command take part in the rounds.
    valid = valid.checkpoint(eager=True)
    state = (orders.join(valid.select("order_id").distinct(), "order_id", "left_semi")
             .select("order_id", F.col("_initial").alias("_state"), F.lit(-1).cast("bigint").alias("_at")))
    accepted = None
    for _ in range(len(schemas.ORDER_TRANSITIONS) + 1):
        cand = (valid.join(state, "order_id")
                .where((F.col("seq") > F.col("_at")) & _legal_move(F.col("_state"), F.col("to_status"))))
        step = cand.groupBy("order_id").agg(F.min_by("to_status", "seq").alias("_to"), F.min("seq").alias("_seq"))
        step = step.checkpoint(eager=True)
        if step.isEmpty():
            break
        accepted = step if accepted is None else accepted.unionByName(step)
        state = (state.join(step, "order_id", "left")
                 .select("order_id", F.coalesce("_to", "_state").alias("_state"),
                         F.coalesce("_seq", "_at").alias("_at")))
    if accepted is None:
        accepted = valid.select("order_id", F.col("to_status").alias("_to"), F.col("seq").alias("_seq")).where(F.lit(False))
    history = accepted.groupBy("order_id").agg(F.collect_list(F.struct(F.col("_seq").alias("s"), F.col("_to").alias("t"))).alias("_hist"))
    out = cmds.join(history, "order_id", "left")
    earlier = F.filter(F.coalesce(F.col("_hist"), F.array()), lambda h: h["s"] < F.col("seq"))
    last_before = F.aggregate(earlier, F.struct(F.lit(-2).cast("bigint").alias("s"), F.lit(None).cast("string").alias("t")),
                              lambda acc, h: F.when(h["s"] > acc["s"], h).otherwise(acc))
    from_status = F.when(F.col("_exists").isNotNull(),
                         F.when(F.size(earlier) > 0, last_before["t"]).otherwise(F.col("_initial")))
    was_accepted = F.exists(F.coalesce(F.col("_hist"), F.array()), lambda h: h["s"] == F.col("seq"))
    reason = first_reason(
        (F.col("malformed"), "malformed"),
        (~F.coalesce(F.col("to_status").isin(*schemas.ORDER_TARGETS), F.lit(False)), "bad_target"),
        (F.col("_exists").isNull(), "not_found"),
        (~was_accepted, "illegal_move"))
    report = out.select("seq", "order_id", from_status.alias("from_status"), "to_status",
                        reason.isNull().alias("accepted"), reason.alias("reason"))
    final = accepted.groupBy("order_id").agg(F.max_by("_to", "_seq").alias("_final"))
    heads = shop.order_headers
    new_heads = (heads.join(final, heads["id"] == final["order_id"], "left")
                 .withColumn("status", F.coalesce("_final", "status")).select(*heads.columns))
    return ChangeSet(report, {"order_headers": new_heads})


def checkout_requests(shop: Shop) -> DataFrame:
    reqs = distinct_requests(shop.api_requests, [CHECKOUT_ROUTE])
    v = F.col("v")
    items_raw = F.try_variant_get(v, "$.items", "array<variant>")
    return reqs.select(
        "seq", "ts", "malformed",
        jb.get(v, "user_id", "bigint").alias("user_id"),
        jb.get(v, "address_id", "bigint").alias("address_id"),
        jb.get(v, "total", "decimal(10,2)").alias("total"),
        jb.get(v, "payment_method", "string").alias("payment_method"),
        F.coalesce(jb.field_kind(v, "items").startswith("ARRAY"), F.lit(False)).alias("has_items"),
        items_raw.alias("_items"))


def checkout_items(shop: Shop) -> DataFrame:
    """Every item of every well-formed checkout, with its position."""
    reqs = checkout_requests(shop).where(~F.col("malformed") & F.col("has_items"))
    exploded = reqs.select("seq", F.posexplode("_items").alias("position", "_it"))
    return exploded.select(
        "seq", F.col("position").cast("int").alias("position"),
        F.try_variant_get("_it", "$.product_id", "bigint").alias("product_id"),
        F.try_variant_get("_it", "$.quantity", "int").alias("quantity"),
        F.try_variant_get("_it", "$.price", "decimal(10,2)").alias("price"))


def checkout_orders(shop: Shop) -> ChangeSet:
    """All-or-nothing checkouts: an initiated order, its lines and a payment.

    Items are exploded and checked against the products table, reduced to one
    verdict per checkout, and the three appended tables are derived from the
    same accepted set. An item without a product is one of an unknown product.
    """
    reqs = checkout_requests(shop)
    items = (reqs.where(F.col("has_items")).select("seq", F.posexplode("_items").alias("position", "_it"))
             .select("seq", "position",
                     F.try_variant_get("_it", "$.product_id", "bigint").alias("product_id"),
                     F.try_variant_get("_it", "$.quantity", "int").alias("quantity"),
                     F.try_variant_get("_it", "$.price", "decimal(10,2)").alias("price")))
    prods = shop.products.select(F.col("id").alias("_pid")).distinct()
    item_flags = (items.join(prods, items["product_id"] == prods["_pid"], "left")
                  .groupBy("seq").agg(
                      F.count(F.lit(1)).alias("_n"),
                      F.max(F.when(F.col("quantity").isNull() | F.col("price").isNull(), 1).otherwise(0)).alias("_lacks"),
                      F.max(F.when(F.col("_pid").isNull(), 1).otherwise(0)).alias("_unknown")))
    users = shop.accounts.select(F.col("id").alias("_uid")).distinct()
    addrs = shop.addresses.select(F.col("id").alias("_aid")).distinct()
    out = (reqs.join(item_flags, "seq", "left")
           .join(users, reqs["user_id"] == users["_uid"], "left")
           .join(addrs, reqs["address_id"] == addrs["_aid"], "left"))
    invalid = (F.col("total").isNull() | ~F.coalesce(F.col("payment_method").isin(*schemas.ORDER_PAYMENT_METHODS), F.lit(False))
               | ~F.col("has_items") | (F.coalesce(F.col("_lacks"), F.lit(0)) == 1))
    unknown = (F.col("_uid").isNull() | (F.col("address_id").isNotNull() & F.col("_aid").isNull())
               | (F.coalesce(F.col("_unknown"), F.lit(0)) == 1))
    reason = first_reason((F.col("malformed"), "malformed"), (invalid, "invalid"), (unknown, "unknown_ref"))
    ok = reason.isNull()
    pay_status = F.when(F.col("payment_method") == "phonepe", "initiated").otherwise("pending")
    report = out.select("seq", "user_id", ok.alias("accepted"), reason.alias("reason"),
                        F.when(ok, F.coalesce(F.col("_n"), F.lit(0))).otherwise(0).cast("int").alias("line_count"),
                        F.when(ok, pay_status).alias("payment_status"),
                        "ts", "address_id", "total", "payment_method")
    report = settle(report)
    accepted = report.where("accepted")
    new_orders = new_ids(accepted.select("seq", "ts", "user_id", "address_id", "total", "payment_method",
                                         "payment_status"), shop.order_headers)
    reference = F.when(F.col("payment_method") == "phonepe", F.concat(F.lit("TXN_"), F.col("seq").cast("string")))
    orders = new_orders.select("id", "user_id", "address_id", F.lit("initiated").alias("status"), "total",
                               "payment_method", reference.alias("phonepe_order_id"), F.col("ts").alias("created_at"))
    line_src = items.join(new_orders.select("seq", F.col("id").alias("order_id")), "seq")
    lines = new_ids(line_src, shop.order_lines, order=("seq", "position")).select(
        "id", "order_id", "product_id", "quantity", "price")
    pay_src = new_orders.select("seq", F.col("id").alias("order_id"), "user_id", "payment_status",
                                F.col("ts").alias("payment_date"), reference.alias("transaction_id"))
    payments = new_ids(pay_src, shop.payments).select(
        "id", "order_id", "user_id", F.lit("phonepe").alias("payment_method"),
        F.lit(None).cast("string").alias("phonepe_payment_id"), F.lit(None).cast("string").alias("phonepe_signature"),
        "payment_status", "payment_date", "transaction_id", F.lit("not_refunded").alias("refund_status"),
        F.lit(None).cast("string").alias("payment_details"), F.lit("upi").alias("payment_mode"),
        F.lit(None).cast("string").alias("payment_response"))
    report = report.select("seq", "user_id", "accepted", "reason", "line_count", "payment_status")
    return ChangeSet(report, extra={"new_orders": new_orders.select("seq", "id", "user_id")},
                     added={"order_headers": (shop.order_headers, orders), "order_lines": (shop.order_lines, lines),
                            "payments": (shop.payments, payments)})


def hmac_sha256_hex(message: Column, key: str) -> Column:
    """Lower-case hex HMAC-SHA256 of ``message`` under ``key``.

    HMAC(K, m) = H((K ^ opad) || H((K ^ ipad) || m)) with the key zero-padded
    to the 64-byte block (hashed first when longer). Built from ``sha2`` over
    binary concatenation, so it runs inside the JVM. The key becomes a literal
    in the query plan and event log; pass it as an argument, never hard-code
    a production key.
    """
    k = key.encode("utf-8")
    if len(k) > 64:
        k = hashlib.sha256(k).digest()
    k = k.ljust(64, b"\0")
    ipad = bytes(b ^ 0x36 for b in k)
    opad = bytes(b ^ 0x5C for b in k)
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(opad), inner), 256)


def verify_payments(shop: Shop, key: str = "demo-shop-gateway-key") -> ChangeSet:
    """Check gateway callbacks by signature and record a successful payment
    for each valid callback of an existing order. ``key`` is the gateway
    secret (it appears in the query plan)."""
    reqs = distinct_requests(shop.api_requests, ["POST /api/payments/verify"])
    v = F.col("v")
    reqs = reqs.select("seq", "ts", "malformed",
                       jb.get(v, "order_id", "bigint").alias("order_id"),
                       jb.get(v, "razorpay_order_id", "string").alias("gw_order"),
                       jb.get(v, "razorpay_payment_id", "string").alias("gw_payment"),
                       jb.get(v, "razorpay_signature", "string").alias("signature"))
    expected = hmac_sha256_hex(F.concat_ws("|", "gw_order", "gw_payment"), key)
    complete = F.col("gw_order").isNotNull() & F.col("gw_payment").isNotNull() & F.col("signature").isNotNull()
    valid = F.coalesce(complete & (F.col("signature") == expected), F.lit(False))
    heads = shop.order_headers.select(F.col("id").alias("_oid"), F.col("user_id").alias("_ouser")).dropDuplicates(["_oid"])
    out = reqs.withColumn("valid", valid).join(heads, F.col("order_id") == heads["_oid"], "left")
    reason = first_reason((F.col("malformed"), "malformed"), (~F.col("valid"), "invalid_signature"),
                          (F.col("_oid").isNull(), "unknown_order"))
    ok = reason.isNull()
    report = out.select("seq", "order_id", "valid", ok.alias("accepted"), reason.alias("reason"),
                        ok.alias("is_paid"), "ts", "_ouser", "gw_payment", "signature")
    report = settle(report)
    acc = report.where("accepted")
    pays = new_ids(acc, shop.payments).select(
        "id", "order_id", F.col("_ouser").alias("user_id"), F.lit("razorpay").alias("payment_method"),
        F.col("gw_payment").alias("phonepe_payment_id"), F.col("signature").alias("phonepe_signature"),
        F.lit("success").alias("payment_status"), F.col("ts").alias("payment_date"),
        F.lit(None).cast("string").alias("transaction_id"), F.lit("not_refunded").alias("refund_status"),
        F.lit(None).cast("string").alias("payment_details"), F.lit("upi").alias("payment_mode"),
        F.lit(None).cast("string").alias("payment_response"))
    report = report.select("seq", "order_id", "valid", "accepted", "reason", "is_paid")
    return ChangeSet(report, added={"payments": (shop.payments, pays)})


GATEWAY_ROUTES = ["POST /orders/phonepe/webhook", "POST /api/status/:txnId"]


def gateway_updates(shop: Shop) -> DataFrame:
    reqs = distinct_requests(shop.api_requests, GATEWAY_ROUTES)
    v = F.col("v")
    webhook = F.col("route") == "POST /orders/phonepe/webhook"
    return reqs.select(
        "seq", "ts", "malformed", F.when(webhook, "webhook").otherwise("poll").alias("origin"),
        F.when(webhook, jb.get(v, "orderId", "string")).otherwise(paths.segment_after("path", "/api/status/"))
        .alias("reference"),
        F.lower(jb.get(v, "status", "string")).alias("status"))


def apply_gateway_status(shop: Shop, updates: DataFrame | None = None) -> ChangeSet:
    """Latest legal lower-cased gateway status per order and payment.

    Webhooks and polls set orders by gateway reference; polls also set
    payments by transaction id. Values not allowed in a table leave it
    unchanged; the state machine is bypassed. ``max_by`` per entity is
    combined map-side. Malformed requests are the side output ``rejected_updates``.
    """
    both = updates if updates is not None else gateway_updates(shop)
    rejected = both.where("malformed").select("seq", F.lit("malformed").alias("reason"))
    upd = both.where("not malformed")
    heads = shop.order_headers.where(F.col("phonepe_order_id").isNotNull()).select(
        F.col("id"), F.col("phonepe_order_id").alias("reference"))
    pays = shop.payments.where(F.col("transaction_id").isNotNull()).select(
        F.col("id"), F.col("transaction_id").alias("reference"))
    to_orders = (upd.where(F.col("status").isin(*schemas.ORDER_STATUSES)).join(heads, "reference")
                 .groupBy("id").agg(F.max_by("status", "seq").alias("status"), F.max("seq").alias("last_seq"))
                 .withColumn("entity", F.lit("order")))
    to_pays = (upd.where((F.col("origin") == "poll") & F.col("status").isin(*schemas.PAYMENT_STATUSES))
               .join(pays, "reference")
               .groupBy("id").agg(F.max_by("status", "seq").alias("status"), F.max("seq").alias("last_seq"))
               .withColumn("entity", F.lit("payment")))
    result = settle(to_orders.unionByName(to_pays))
    report = result.select("entity", "id", "status", "last_seq")
    o = result.where("entity = 'order'").select(F.col("id").alias("_oid"), F.col("status").alias("_new"))
    new_heads = (shop.order_headers.join(o, F.col("id") == o["_oid"], "left")
                 .withColumn("status", F.coalesce("_new", "status")).select(*shop.order_headers.columns))
    p = result.where("entity = 'payment'").select(F.col("id").alias("_pid"), F.col("status").alias("_new"))
    new_pays = (shop.payments.join(p, F.col("id") == p["_pid"], "left")
                .withColumn("payment_status", F.coalesce("_new", "payment_status")).select(*shop.payments.columns))
    return ChangeSet(report, {"order_headers": new_heads, "payments": new_pays}, {"rejected_updates": rejected})


def submit_reviews(shop: Shop) -> ChangeSet:
    """Reviews of delivered purchases, upserted per (user, product)."""
    reqs = distinct_requests(shop.api_requests, ["POST /review"])
    v = F.col("v")
    reqs = reqs.select(
        "seq", "ts", "malformed",
        jb.get(v, "user_id", "bigint").alias("user_id"), jb.get(v, "order_id", "bigint").alias("order_id"),
        jb.get(v, "product_id", "bigint").alias("product_id"),
        jb.get(v, "rating", "decimal(38,20)").alias("_rating"), jb.has(v, "rating").alias("_has_rating"),
        jb.is_null(v, "rating").alias("_null_rating"),
        jb.get(v, "comment", "string").alias("comment"),
        (jb.falsy(v, "user_id") | jb.falsy(v, "order_id") | jb.falsy(v, "product_id")).alias("_missing_id"))
    delivered = (shop.order_headers.where(F.col("status") == "delivered")
                 .select(F.col("id").alias("order_id"), "user_id"))
    bought = shop.order_lines.select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct()
    eligible = delivered.join(bought, "order_id").withColumn("_eligible", F.lit(True)).distinct()
    out = reqs.join(eligible, ["order_id", "user_id", "product_id"], "left")
    missing = F.coalesce(F.col("_missing_id") | ~F.col("_has_rating"), F.lit(True))
    bad_rating = ~F.col("_null_rating") & (F.col("_rating").isNull() | (F.col("_rating") < 0) | (F.col("_rating") > 5))
    reason = first_reason((F.col("malformed"), "malformed"), (missing, "missing_field"),
                          (bad_rating, "invalid_rating"), (F.col("_eligible").isNull(), "not_eligible"))
    ok = reason.isNull()
    rounded = F.when(ok, F.col("_rating").cast("decimal(2,1)"))
    report = out.select("seq", "user_id", "product_id", ok.alias("accepted"), reason.alias("reason"),
                        rounded.alias("rating"), "ts", "comment")
    report = settle(report)
    latest = (report.where("accepted").groupBy("user_id", "product_id")
              .agg(F.max_by(F.struct("rating", "comment", "ts", "seq"), "seq").alias("_l")))
    revs = shop.reviews
    existing = revs.select(F.col("id").alias("_rid"), F.col("user_id").alias("_ru"), F.col("product_id").alias("_rp"))
    matched = latest.join(existing, (latest["user_id"] == existing["_ru"]) & (latest["product_id"] == existing["_rp"]), "left")
    updated = matched.where(F.col("_rid").isNotNull()).select(
        F.col("_rid").alias("id"), "user_id", "product_id", F.col("_l.rating").alias("rating"),
        F.col("_l.comment").alias("comment"), F.col("_l.ts").alias("created_at"))
    inserted = new_ids(matched.where(F.col("_rid").isNull()).select("user_id", "product_id", "_l",
                                                                    F.col("_l.seq").alias("seq")), revs).select(
        "id", "user_id", "product_id", F.col("_l.rating").alias("rating"), F.col("_l.comment").alias("comment"),
        F.col("_l.ts").alias("created_at"))
    kept = revs.join(updated.select("id"), "id", "left_anti")
    reviews = kept.unionByName(updated).unionByName(inserted)
    report = report.select("seq", "user_id", "product_id", "accepted", "reason", "rating")
    return ChangeSet(report, {"reviews": reviews})


def delete_orders_cascade(shop: Shop) -> ChangeSet:
    """Order deletions with their lines and payments."""
    reqs = distinct_requests(shop.api_requests, ["DELETE /orders/:id"]).select(
        "seq", "malformed", F.col("path_id").alias("order_id"))
    exists = shop.order_headers.select(F.col("id").alias("order_id")).distinct().withColumn("_exists", F.lit(True))
    reqs = reqs.join(exists, "order_id", "left")
    winners = acceptance.first_per_key(reqs.where(~F.col("malformed") & F.col("_exists").isNotNull())
                                       .select("seq", "order_id"), ["order_id"]).select("seq", F.lit(True).alias("_won"))
    out = reqs.join(winners, "seq", "left")
    reason = first_reason((F.col("malformed"), "malformed"), (F.col("_won").isNull(), "not_found"))
    ok = reason.isNull()
    lines_n = shop.order_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_ln"))
    pays_n = shop.payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_pn"))
    out = out.join(lines_n, "order_id", "left").join(pays_n, "order_id", "left")
    report = out.select("seq", "order_id", ok.alias("accepted"), reason.alias("reason"),
                        F.when(ok, F.coalesce("_ln", F.lit(0))).otherwise(0).cast("int").alias("lines_removed"),
                        F.when(ok, F.coalesce("_pn", F.lit(0))).otherwise(0).cast("int").alias("payments_removed"))
    report = settle(report)
    gone = report.where("accepted").select("order_id").distinct()
    heads = shop.order_headers.join(gone.select(F.col("order_id").alias("id")), "id", "left_anti")
    return ChangeSet(report, {"order_headers": heads,
                              "order_lines": shop.order_lines.join(gone, "order_id", "left_anti"),
                              "payments": shop.payments.join(gone, "order_id", "left_anti")})


def order_notifications(shop: Shop) -> DataFrame:
    """One message row per accepted checkout or status change whose buyer
    has an email."""
    checkout = checkout_orders(shop).extra["new_orders"].select(
        "seq", "user_id", F.col("id").alias("order_id"), F.lit("checkout").alias("kind"),
        F.lit("initiated").alias("status"))
    status = replay_order_status(shop).report.where("accepted")
    owners = shop.order_headers.select(F.col("id").alias("order_id"), "user_id").dropDuplicates(["order_id"])
    status = status.join(owners, "order_id").select("seq", "user_id", "order_id", F.lit("status").alias("kind"),
                                                    F.col("to_status").alias("status"))
    events = checkout.unionByName(status)
    emails = shop.accounts.where(F.col("email").isNotNull()).select(F.col("id").alias("user_id"), "email") \
        .dropDuplicates(["user_id"])
    return events.join(emails, "user_id").select("seq", "email", "order_id", "kind", "status")
