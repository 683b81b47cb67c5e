"""Replay specifications of the streaming jobs: how each splits the log into
independent keys and which batch job recomputes a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions import body as jb
from shopframe.functions import paths
from shopframe.operators.changes import ChangeSet
from shopframe.plans import accounts, engagement, ordering
from shopframe.sources.requests import ingest_requests, quarantine
from shopframe.sources.tables import Shop
from shopframe.streaming.replay import KEY, ReplaySpec, by_columns, by_seq, fallback_key, joined_key, keyed


def _body(log: DataFrame):
    return jb.parse(F.col("body"))


def _order_key(shop: Shop, log: DataFrame) -> DataFrame:
    return log.withColumn(KEY, fallback_key(F.concat(F.lit("order:"), paths.path_id("path").cast("string"))))


def _cart_key(shop: Shop, log: DataFrame) -> DataFrame:
    v = _body(log)
    carts = shop.carts.select(F.col("user_id").alias("_u"), F.col("id").alias("_c")).dropDuplicates(["_u"])
    lines = shop.cart_items.select(F.col("id").alias("_i"), F.col("cart_id").alias("_lc"))
    keyed = (log.withColumn("_u_body", jb.get(v, "user_id", "bigint"))
             .withColumn("_item", paths.query_id("path"))
             .join(carts, F.col("_u_body") == F.col("_u"), "left")
             .join(lines, F.col("_item") == F.col("_i"), "left"))
    cart = F.when(F.col("route") == "DELETE /cart/items", F.col("_lc")).otherwise(F.col("_c"))
    return keyed.withColumn(KEY, fallback_key(F.concat(F.lit("cart:"), cart.cast("string")))) \
        .drop("_u_body", "_item", "_u", "_c", "_i", "_lc")


def _like_key(shop: Shop, log: DataFrame) -> DataFrame:
    t = jb.get(_body(log), "target_type", "string")
    return log.withColumn(KEY, joined_key(F.col("actor_id"), t, paths.path_id("path")))


def _target_key(shop: Shop, log: DataFrame) -> DataFrame:
    t = F.when(F.col("route") == engagement.BUMP_ROUTE, F.lit("blog")).otherwise(
        jb.get(_body(log), "target_type", "string"))
    return log.withColumn(KEY, joined_key(t, paths.path_id("path")))


def _reference_key(shop: Shop, log: DataFrame) -> DataFrame:
    ref = F.when(F.col("route") == "POST /orders/phonepe/webhook", jb.get(_body(log), "orderId", "string")) \
        .otherwise(paths.segment_after("path", "/api/status/"))
    return log.withColumn(KEY, fallback_key(F.concat(F.lit("ref:"), ref)))


def _email_key(shop: Shop, log: DataFrame) -> DataFrame:
    return log.withColumn(KEY, fallback_key(F.concat(F.lit("email:"), jb.get(_body(log), "email", "string"))))


def _burst_key(shop: Shop, log: DataFrame) -> DataFrame:
    return log.withColumn(KEY, engagement.client_key())


def _bursts(shop: Shop) -> ChangeSet:
    """Bursts of a whole log, or of a stored one, whose key says who sent a request."""
    log = shop.api_requests
    return ChangeSet(engagement.flag_bursts(shop, log.select("seq", "ts", F.col(KEY).alias("key")) if KEY in log.columns else None))


def _seq_key(shop: Shop, log: DataFrame) -> DataFrame:
    return log.withColumn(KEY, F.col("seq").cast("string"))


def _routes(*routes: str):
    def keep(shop: Shop, log: DataFrame) -> DataFrame:
        return log.where(F.col("route").isin(*routes))
    return keep


def _only(routes, key_fn):
    keep = _routes(*routes)
    return lambda shop, log: key_fn(shop, keep(shop, log))


def _gateway_by_reference(shop: Shop) -> ChangeSet:
    """Gateway changes whose report is keyed by the reference that drives them."""
    changes = ordering.apply_gateway_status(shop)
    refs = (shop.order_headers.select(F.lit("order").alias("entity"), "id", F.col("phonepe_order_id").alias("_r"))
            .unionByName(shop.payments.select(F.lit("payment").alias("entity"), "id",
                                              F.col("transaction_id").alias("_r"))))
    report = changes.report.join(refs, ["entity", "id"]).withColumn(KEY, F.concat(F.lit("ref:"), F.col("_r"))).drop("_r")
    return ChangeSet(report, changes.tables, changes.extra)


SPECS = {
    "stream_order_status": ReplaySpec(
        "stream_order_status", _only([ordering.STATUS_ROUTE], _order_key),
        lambda shop: ordering.replay_order_status(shop), by_seq,
        tables={"order_headers": keyed("order:", "id")}),
    "stream_cart": ReplaySpec(
        "stream_cart", _only(list(engagement.CART_ROUTES), _cart_key),
        lambda shop: engagement.replay_cart(shop), by_seq,
        tables={"cart_items": keyed("cart:", "cart_id")}),
    "stream_likes": ReplaySpec(
        "stream_likes", _only([engagement.LIKE_ROUTE], _like_key),
        lambda shop: engagement.replay_likes(shop), by_columns("user_id", "target_type", "target_id"),
        tables={"likes": by_columns("user_id", "target_type", "target_id")}),
    "stream_like_counters": ReplaySpec(
        "stream_like_counters", _only([engagement.LIKE_ROUTE, engagement.BUMP_ROUTE], _target_key),
        lambda shop: engagement.like_counters(shop), by_columns("target_type", "target_id"),
        tables={"like_counters": by_columns("target_type", "target_id")}),
    "stream_gateway_status": ReplaySpec(
        "stream_gateway_status", _only(["POST /orders/phonepe/webhook", "POST /api/status/:txnId"], _reference_key),
        _gateway_by_reference, lambda result, log: result,
        tables={"order_headers": keyed("ref:", "phonepe_order_id"), "payments": keyed("ref:", "transaction_id")}),
    "stream_otp_audit": ReplaySpec(
        "stream_otp_audit", _only(["POST /login/request-otp", "POST /login/verify-otp"], _email_key),
        lambda shop: accounts.audit_otp(shop), by_seq,
        tables={"accounts": keyed("email:", "email")}),
    "stream_bursts": ReplaySpec(
        "stream_bursts", _burst_key, _bursts,
        lambda result, log: result.withColumn(KEY, F.col("key")), columns=("seq", "ts")),
    "stream_ingest_requests": ReplaySpec(
        "stream_ingest_requests", _seq_key,
        lambda shop: ChangeSet(ingest_requests(shop.api_requests)), by_seq, alone=True,
        side=lambda shop: {"quarantine": quarantine(shop.api_requests)}),
}
