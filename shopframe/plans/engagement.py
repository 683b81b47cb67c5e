"""Replays of per-key request sequences: account deletions, cart lines,
like toggles and counters, and request bursts per client."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe import schemas
from shopframe.functions import body as jb
from shopframe.functions import paths
from shopframe.operators import acceptance, scan
from shopframe.operators.changes import ChangeSet, first_reason, settle
from shopframe.sources.requests import distinct_requests
from shopframe.sources.tables import Shop, max_id

LIKE_ROUTE = "POST /likes/:id"
BUMP_ROUTE = "PATCH /blogs/blogslike/:id"
CART_ROUTES = {"POST /cart/items": "add", "PUT /cart/items": "set", "DELETE /cart/items": "remove"}


def delete_users_cascade(shop: Shop) -> ChangeSet:
    """Account deletions under the foreign-key rules: blocked while the user
    has a review; otherwise the account, its addresses, cart and cart lines,
    orders with their lines and payments, and payments under its id go, and
    other orders lose a removed address."""
    reqs = distinct_requests(shop.api_requests, ["DELETE /login/users/:id"]).select(
        "seq", "malformed", F.col("path_id").alias("user_id"))
    exists = shop.accounts.select(F.col("id").alias("user_id")).distinct().withColumn("_exists", F.lit(True))
    reviewers = shop.reviews.select("user_id").where(F.col("user_id").isNotNull()).distinct() \
        .withColumn("_blocked", F.lit(True))
    reqs = reqs.join(exists, "user_id", "left").join(reviewers, "user_id", "left")
    eligible = reqs.where(~F.col("malformed") & F.col("_exists").isNotNull() & F.col("_blocked").isNull())
    winners = acceptance.first_per_key(eligible.select("seq", "user_id"), ["user_id"]).select(
        "seq", F.lit(True).alias("_won"))
    orders_per_user = shop.order_headers.groupBy("user_id").agg(F.count(F.lit(1)).alias("_orders"))
    out = reqs.join(winners, "seq", "left").join(orders_per_user, "user_id", "left")
    gone_before = F.col("_exists").isNotNull() & F.col("_blocked").isNull() & F.col("_won").isNull()
    reason = first_reason((F.col("malformed"), "malformed"), (F.col("_exists").isNull() | gone_before, "not_found"),
                          (F.col("_blocked").isNotNull(), "blocked"))
    ok = reason.isNull()
    report = out.select("seq", "user_id", ok.alias("accepted"), reason.alias("reason"),
                        F.when(ok, F.coalesce("_orders", F.lit(0))).otherwise(0).cast("int").alias("orders_removed"))
    report = settle(report)
    users = report.where("accepted").select("user_id").distinct()
    addresses = shop.addresses.join(users, "user_id", "left_anti")
    removed_addr = shop.addresses.join(users, "user_id", "left_semi").select(F.col("id").alias("_gone_addr"))
    carts_gone = shop.carts.join(users, "user_id", "left_semi").select(F.col("id").alias("cart_id"))
    orders_gone = shop.order_headers.join(users, "user_id", "left_semi").select(F.col("id").alias("order_id"))
    heads = shop.order_headers.join(users, "user_id", "left_anti")
    heads = (heads.join(removed_addr, heads["address_id"] == removed_addr["_gone_addr"], "left")
             .withColumn("address_id", F.when(F.col("_gone_addr").isNull(), F.col("address_id")))
             .drop("_gone_addr").select(*shop.order_headers.columns))
    payments = (shop.payments.join(orders_gone, "order_id", "left_anti").join(users, "user_id", "left_anti"))
    return ChangeSet(report, {
        "accounts": shop.accounts.join(users.select(F.col("user_id").alias("id")), "id", "left_anti"),
        "addresses": addresses,
        "carts": shop.carts.join(users, "user_id", "left_anti"),
        "cart_items": shop.cart_items.join(carts_gone, "cart_id", "left_anti"),
        "order_headers": heads,
        "order_lines": shop.order_lines.join(orders_gone, "order_id", "left_anti"),
        "payments": payments,
    })


def cart_commands(shop: Shop) -> DataFrame:
    reqs = distinct_requests(shop.api_requests, list(CART_ROUTES), columns=("seq", "ts", "route", "path", "body"))
    v = F.col("v")
    op = F.when(F.col("route") == "POST /cart/items", "add").when(F.col("route") == "PUT /cart/items", "set") \
        .otherwise("remove")
    return reqs.select("seq", "ts", "malformed", op.alias("op"),
                       jb.get(v, "user_id", "bigint").alias("user_id"),
                       jb.get(v, "product_id", "bigint").alias("body_product_id"),
                       jb.get(v, "quantity", "int").alias("body_quantity"),
                       paths.query_id("path").alias("item_id"))


def replay_cart(shop: Shop, commands: DataFrame | None = None) -> ChangeSet:
    """Replay add, set and remove commands over the cart lines.

    Commands are first resolved to a line: add and set through the user's cart and the product, remove through the id
    of a stored line. A line without a product, or one that repeats a cart's product, can only be removed. Then each
    line's commands are numbered through by running aggregates in seq order: whether the line exists depends on the
    last command that creates or deletes it, its quantity on the last one that sets it and the additions since. So no
    line's history is ever held as a whole, and all of it takes one shuffle.

    New lines have ids after the stored ones, in the order of the requests that created them.
    """
    cmds = commands if commands is not None else cart_commands(shop)
    users = shop.accounts.select(F.col("id").alias("user_id")).distinct().withColumn("_user", F.lit(True))
    carts = shop.carts.select("user_id", F.col("id").alias("_cart")).dropDuplicates(["user_id"])
    stored = F.struct("id", "quantity").alias("_stored")
    leads = (shop.cart_items.where("product_id is not null").groupBy("cart_id", "product_id")
             .agg(F.min_by(stored, "id").alias("_lead")))
    lines = (shop.cart_items.join(leads, ["cart_id", "product_id"], "left")
             .select(F.col("id").alias("item_id"), F.col("cart_id").alias("_icart"), F.col("product_id").alias("_iprod"),
                     F.when(F.col("_lead.id").eqNullSafe(F.col("id")), None).otherwise(stored).alias("_single")))
    cmds = cmds.join(users, "user_id", "left").join(carts, "user_id", "left").join(lines, "item_id", "left")
    add, put, remove = (F.col("op") == op for op in ("add", "set", "remove"))
    cmds = cmds.withColumns({"cart_id": F.when(remove, F.col("_icart")).otherwise(F.col("_cart")),
                             "product_id": F.when(remove, F.col("_iprod")).otherwise(F.col("body_product_id")),
                             "_single": F.when(remove, F.col("_single"))})
    cmds = settle(cmds.withColumn("reason", first_reason(
        (F.col("malformed"), "malformed"), (~remove & F.col("_user").isNull(), "unknown_user"),
        (~remove & F.col("_cart").isNull(), "no_cart"), (remove & F.col("_icart").isNull(), "not_found"),
        (add & F.col("product_id").isNull(), "unknown_product"), (put & F.col("product_id").isNull(), "not_found"))))
    products = shop.products.select(F.col("id").alias("product_id")).distinct().withColumn("_known", F.lit(True))
    live = (cmds.where("reason is null").join(products, "product_id", "left").join(leads, ["cart_id", "product_id"], "left")
            .select("seq", "op", "cart_id", "product_id", F.col("_single.id").alias("_own"), F.col("body_quantity").alias("_q"),
                    F.coalesce("_known", F.lit(False)).alias("_known"), F.coalesce("_single", "_lead").alias("_first")))

    order = Window.partitionBy("cart_id", "product_id", "_own").orderBy("seq")
    so_far, before = (order.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    stored = F.col("_first").isNotNull()
    empties = put & F.coalesce(F.col("_q") == 0, F.lit(False))
    live = live.withColumn("_intact", stored & ~F.coalesce(F.bool_or(remove | empties).over(before), F.lit(False)))
    live = live.withColumn("_leaves", F.when(add & F.col("_known"), True).when(empties | (remove & F.col("_intact")), False))
    live = live.withColumn("_there", F.coalesce(F.last("_leaves", True).over(before), stored))
    creates = add & F.col("_known") & ~F.col("_there")
    live = live.withColumn("_added", F.sum((add & F.col("_there")).cast("int")).over(so_far))
    sets = (F.when(creates, F.struct(F.when(F.col("_q") != 0, F.col("_q")).otherwise(1).alias("q"), "_added"))
            .when(put & F.col("_there") & ~empties, F.struct(F.col("_q").alias("q"), "_added")))
    live = live.withColumns({
        "_set": F.coalesce(F.last(sets, True).over(so_far), F.struct(F.col("_first.quantity").alias("q"), F.lit(0).cast("bigint").alias("_added"))),
        "_made": F.last(F.when(creates, F.col("seq")), True).over(so_far),
        "_remains": F.coalesce(F.last("_leaves", True).over(so_far), stored)})
    accepted = F.when(add, F.col("_there") | F.col("_known")).when(put, F.col("_there")).otherwise(F.col("_intact"))
    quantity = F.when(F.col("_remains"), F.col("_set.q") + F.col("_added") - F.col("_set._added")).cast("int")
    live = settle(live.select("seq", "op", "cart_id", "product_id", "_own", "_first", accepted.alias("accepted"),
                              F.when(~accepted, F.when(add, "unknown_product").otherwise("not_found")).alias("reason"),
                              F.when(accepted, quantity).alias("quantity"), F.struct("_remains", quantity.alias("quantity"), "_made").alias("_after")))
    columns = ["seq", "op", "cart_id", "product_id", "accepted", "reason", "quantity"]
    report = live.select(*columns).unionByName(cmds.where("reason is not null").select(
        *columns[:4], F.lit(False).alias("accepted"), "reason", F.lit(None).cast("int").alias("quantity")))
    last = live.groupBy("cart_id", "product_id", "_own").agg(F.max_by("_after", "seq").alias("_after"), F.first("_first").alias("_first"))
    touched = last.where("_first is not null").select(F.col("_first.id").alias("id"))
    kept = last.where("_after._remains").select(
        F.coalesce(max_id(shop.cart_items) + F.col("_after._made"), F.col("_first.id")).alias("id"), "cart_id", "product_id",
        F.col("_after.quantity").alias("quantity"))
    return ChangeSet(report, {"cart_items": shop.cart_items.join(touched, "id", "left_anti").unionByName(kept)})


def like_toggles(shop: Shop, reqs: DataFrame | None = None) -> DataFrame:
    """Like requests with their decision (malformed, unauthenticated, invalid)."""
    if reqs is None:
        reqs = distinct_requests(shop.api_requests, [LIKE_ROUTE])
    reqs = reqs.where(F.col("route") == LIKE_ROUTE)
    t = jb.get(F.col("v"), "target_type", "string")
    reqs = reqs.select("seq", "ts", "malformed", F.col("actor_id").alias("user_id"), t.alias("target_type"),
                       F.col("path_id").alias("target_id"))
    reason = first_reason((F.col("malformed"), "malformed"), (F.col("user_id").isNull(), "unauthenticated"),
                          (~F.coalesce(F.col("target_type").isin(*schemas.LIKE_TARGET_TYPES), F.lit(False)), "invalid"))
    return reqs.withColumn("reason", reason).withColumn("accepted", reason.isNull())


def replay_likes(shop: Shop) -> ChangeSet:
    """Final liked state per (user, target type, target): each accepted
    toggle flips it, so the state is the parity of the toggle count."""
    toggles = like_toggles(shop)
    acc = toggles.where("accepted")
    likes = acc.groupBy("user_id", "target_type", "target_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("toggles"), F.max("seq").alias("last_seq"),
        F.max("ts").alias("liked_at"))
    likes = likes.withColumn("liked", (F.col("toggles") % 2) == 1)
    report = likes.select("user_id", "target_type", "target_id", "toggles", "liked", "last_seq")
    return ChangeSet(report.withColumn("accepted", F.lit(True)).drop("accepted"),
                     {"likes": likes.where("liked").select("user_id", "target_type", "target_id", "liked_at")},
                     {"rejected_toggles": toggles.where(~F.col("accepted")).select("seq", "reason")})


def like_counters(shop: Shop) -> ChangeSet:
    """Stored like counters of blogs and comments.

    A toggle adds 1 when it likes and subtracts 1 when it unlikes; the
    counter never drops below 0, and anonymous bumps add 1 to a blog. With
    running sums S_k of the deltas, a counter that starts at 0 ends at
    S_n + max(0, -min_k S_k). The toggle parity and the running sums are
    prefix aggregates per key, computed without a single-task window. Malformed
    bumps are the side output ``rejected_bumps``; ``replay_likes`` has the rejected toggles.
    """
    both = distinct_requests(shop.api_requests, [LIKE_ROUTE, BUMP_ROUTE])
    toggles = like_toggles(shop, both).where("accepted")
    parity = scan.running(toggles, ["user_id", "target_type", "target_id"], ["seq"], scan.hour_chunk("ts"),
                          [scan.Running("_nth", "sum", F.lit(1))])
    deltas = parity.select("seq", "ts", "target_type", "target_id",
                           F.when(F.col("_nth") % 2 == 1, 1).otherwise(-1).alias("delta"), F.lit(0).alias("bump"))
    bumps = both.where((F.col("route") == BUMP_ROUTE) & ~F.col("malformed")).select(
        "seq", "ts", F.lit("blog").alias("target_type"), F.col("path_id").alias("target_id"),
        F.lit(1).alias("delta"), F.lit(1).alias("bump"))
    events = deltas.unionByName(bumps)
    sums = scan.running(events, ["target_type", "target_id"], ["seq"], scan.hour_chunk("ts"),
                        [scan.Running("_s", "sum", F.col("delta"))])
    per = sums.groupBy("target_type", "target_id").agg(
        F.max_by("_s", "seq").alias("_last"), F.min("_s").alias("_min"),
        F.sum("bump").cast("bigint").alias("bumps"), F.max("ts").alias("changed_at"))
    likes = (F.col("_last") + F.greatest(F.lit(0), -F.col("_min"))).cast("bigint")
    counters = per.select("target_type", "target_id", likes.alias("likes"), "bumps", "changed_at")
    return ChangeSet(counters.select("target_type", "target_id", "likes", "bumps"), {"like_counters": counters},
                     {"rejected_bumps": both.where((F.col("route") == BUMP_ROUTE) & F.col("malformed")).select(
                         "seq", F.lit("malformed").alias("reason"))})


#: Microseconds of a client's unbroken traffic that one task counts.
BURST_PART = 3_600_000_000


def client_key() -> Column:
    """Who sent a request of the log: the email of a JSON object body if it is a non-empty string, else the ip."""
    v = jb.whole_document("body")
    email = jb.get(v, "email", "string")
    usable = jb.is_object(v) & F.coalesce(jb.field_kind(v, "email") == "STRING", F.lit(False)) & (email != "")
    return F.when(usable, email).otherwise(F.col("ip"))


def _windows(ts: np.ndarray, first: int, window: int) -> np.ndarray:
    """Where windows start among sorted times, if one starts at ``first``."""
    starts = []
    while first < len(ts):
        starts.append(first)
        first = int(np.searchsorted(ts, ts[first] + window))
    return np.array(starts, np.int64)


def _last_windows(part: pa.Table, window: int) -> pa.Table:
    """For a part of a client's traffic: each request at which the first window of the part may start, by its time, with
    the start of the window that is then open at the end and its requests so far."""
    ts = np.sort(part["ts_us"].to_numpy())
    at = np.flatnonzero(ts < ts[0] + window)
    last, after = at, np.searchsorted(ts, ts[at] + window)
    while (after < len(ts)).any():  # all possible windows move on together
        last = np.where(after < len(ts), np.minimum(after, len(ts) - 1), last)
        after = np.searchsorted(ts, ts[last] + window)
    return pa.table({**{c: part[c].slice(0, 1) for c in ("key", "segment", "part")}, "n": pa.array([len(ts)]), "first": pa.array([ts[at]]),
                     "start": pa.array([ts[last]]), "counted": pa.array([len(ts) - last])})


def _open_windows(parts: pa.Table, window: int) -> pa.Table:
    """Follow the open window from part to part: its start, and its requests before the part."""
    parts = parts.sort_by("part")
    open_at, counted, found = None, 0, []
    for n, first, starts, counts in zip(*(parts[c].to_pylist() for c in ("n", "first", "start", "counted"))):
        found.append((open_at, counted))
        i = 0 if open_at is None else int(np.searchsorted(first, open_at + window))
        if i < len(first):
            open_at, counted = starts[i], counts[i]
        else:
            counted += n
    return pa.table({**{c: parts[c] for c in ("key", "segment", "part")},
                     "start": pa.array([f[0] for f in found], pa.int64()), "counted": pa.array([f[1] for f in found], pa.int64())})


def _flagged(part: pa.Table, window: int, limit: int) -> pa.Table:
    """The requests of a part beyond the limit, given the window that is open when it begins."""
    part = part.sort_by([("ts_us", "ascending"), ("seq", "ascending")])
    ts, (open_at, counted) = part["ts_us"].to_numpy(), (part[c][0].as_py() for c in ("start", "counted"))
    goes_on = 0 if open_at is None else int(np.searchsorted(ts, open_at + window))
    starts = _windows(ts, goes_on, window)
    lengths = np.diff(np.append(starts, len(ts)))
    rank = np.concatenate([(counted or 0) + np.arange(1, goes_on + 1), np.arange(goes_on, len(ts)) - np.repeat(starts, lengths) + 1])
    start = np.concatenate([np.full(goes_on, open_at or 0), np.repeat(ts[starts], lengths)])
    over = np.flatnonzero(rank > limit)
    rows = part.take(pa.array(over))
    return pa.table({"seq": rows["seq"], "key": rows["key"], "window_start": pa.array(start[over].astype(np.int64)).cast(pa.timestamp("us")),
                     "rank": pa.array(rank[over], pa.int32())})


def _busy_clients(reqs: DataFrame, window: int, limit: int) -> DataFrame:
    """Clients with more than ``limit`` requests in two neighbouring spans of a window's length. A window touches no
    more than two, so no other client can exceed the limit."""
    span = F.floor(F.col("ts_us") / window)
    spans = reqs.select("key", F.explode(F.array(span, span + 1)).alias("span")).groupBy("key", "span").count()
    return spans.where(F.col("count") > limit).select("key").distinct()


def flag_bursts(shop: Shop, requests: DataFrame | None = None, limit: int = 10, window_seconds: int = 60) -> DataFrame:
    """Requests beyond ``limit`` in a client's window of ``window_seconds``.

    A window opens at a client's first request and at the first request at
    or after the previous window's end. A gap of at least one window between
    two consecutive requests always starts a new window, so each client's log
    is cut at such gaps (the previous request time is a parallel running max). Clients that are never busy enough are
    left out first.

    Traffic without such gaps is cut by the hour. Which window is open when an hour begins depends on the hours before,
    but only through its start. So each hour first lists, for every start that its first window may have, which window
    is open at its end; these short lists are followed from hour to hour; then all hours are counted side by side.

    ``requests`` has ``seq``, ``ts`` and ``key`` of each request, where the clients are known already.
    """
    window = window_seconds * 1_000_000
    if requests is None:
        requests = shop.api_requests.select("seq", "ts", client_key().alias("key"))
    reqs = settle(requests.distinct().withColumn("ts_us", F.unix_micros(F.col("ts").cast("timestamp"))))
    reqs = settle(reqs.join(_busy_clients(reqs, window, limit), "key", "left_semi"))
    prev = scan.running(reqs, ["key"], ["ts_us", "seq"], scan.hour_chunk("ts"),
                        [scan.Running("_prev", "max", F.col("ts_us"), inclusive=False)])
    opens = F.when(F.col("_prev").isNull() | (F.col("ts_us") >= F.col("_prev") + window), F.col("ts_us"))
    seg = scan.running(prev.withColumn("_opens", opens), ["key"], ["ts_us", "seq"], scan.hour_chunk("ts"),
                       [scan.Running("segment", "max", F.col("_opens"))])
    seg = seg.select("seq", "key", "ts_us", "segment", F.floor(F.col("ts_us") / max(window, BURST_PART)).alias("part"))
    # A segment of at most ``limit`` requests cannot hold a flagged request.
    sizes = seg.groupBy("key", "segment").agg(F.count("*").alias("_n"), (F.min("part") < F.max("part")).alias("_long"))
    seg = settle(seg.join(sizes.where(F.col("_n") > limit), ["key", "segment"]))
    names = "key string, segment bigint, part bigint"
    lists = seg.where("_long").groupBy("key", "segment", "part").applyInArrow(
        lambda part: _last_windows(part, window), f"{names}, n bigint, first array<bigint>, start array<bigint>, counted array<bigint>")
    known = lists.groupBy("key", "segment").applyInArrow(lambda parts: _open_windows(parts, window), f"{names}, start bigint, counted bigint")
    return (seg.select("seq", "key", "ts_us", "segment", "part").join(known, ["key", "segment", "part"], "left").groupBy("key", "segment", "part")
            .applyInArrow(lambda part: _flagged(part, window, limit), "seq bigint, key string, window_start timestamp_ntz, rank int"))


def client_visits(shop: Shop, pause_minutes: int = 30) -> DataFrame:
    """Visits per client (ip) and how far each got. A visit goes on while each request comes at most
    ``pause_minutes`` after the one before. A busy client's log is spread over many tasks, by the hour."""
    log = shop.api_requests.select("seq", "ts", "ip", "route").distinct()
    log = scan.running(log, ["ip"], ["ts", "seq"], scan.hour_chunk("ts"),
                       [scan.Running("_before", "max", F.col("ts"), inclusive=False)])
    goes_on = F.col("ts") <= F.col("_before") + F.make_dt_interval(mins=F.lit(pause_minutes))
    log = log.withColumn("_start", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("ts")))
    log = scan.running(log, ["ip"], ["ts", "seq"], scan.hour_chunk("ts"), [scan.Running("visit_start", "max", F.col("_start"))])
    return log.groupBy("ip", "visit_start").agg(
        F.max("ts").alias("visit_end"), F.count("*").alias("requests"),
        *(F.count_if(F.col("route") == route).alias(name) for name, route in VISIT_STEPS.items()))


VISIT_STEPS = {"searches": "GET /product/products", "product_views": "GET /product/products/:id",
               "cart_adds": "POST /cart/items", "checkouts": "POST /orders/checkout"}

CLIENT_VISITS_SQL = """
WITH log AS (SELECT DISTINCT seq, ts, ip, route FROM api_requests),
gaps AS (SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS starts FROM log WINDOW w AS (PARTITION BY ip ORDER BY ts, seq)),
visits AS (SELECT *, count_if(starts) OVER (PARTITION BY ip ORDER BY ts, seq) AS visit FROM gaps)
SELECT ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS requests,
       count_if(route = 'GET /product/products') AS searches, count_if(route = 'GET /product/products/:id') AS product_views,
       count_if(route = 'POST /cart/items') AS cart_adds, count_if(route = 'POST /orders/checkout') AS checkouts
FROM visits GROUP BY ip, visit
"""
