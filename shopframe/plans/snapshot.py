"""Applying every change job of the request log to a snapshot in turn."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopframe import schemas
from shopframe.operators.changes import ChangeSet
from shopframe.plans import accounts, content, engagement, merchandising, ordering
from shopframe.sources.requests import LOG_COLUMNS
from shopframe.sources.tables import Shop, table_path

# The order in which the change jobs are applied: accounts and their carts and
# addresses first, then the catalog, then orders and what hangs off them, and
# account deletions last so earlier requests of a deleted user still apply.
STEPS: list[tuple[str, Callable[[Shop], ChangeSet]]] = [
    ("register_users", accounts.register_users),
    ("create_carts", accounts.create_carts),
    ("create_addresses", accounts.create_addresses),
    ("update_users", accounts.update_users),
    ("update_addresses", accounts.update_addresses),
    ("set_default_address", accounts.set_default_address),
    ("create_categories", merchandising.create_categories),
    ("rename_categories", merchandising.rename_categories),
    ("category_media_upload", merchandising.category_media_upload),
    ("create_products", merchandising.create_products),
    ("update_products", merchandising.update_products),
    ("register_media", merchandising.register_media),
    ("delete_product_images", merchandising.delete_product_images),
    ("checkout_orders", ordering.checkout_orders),
    ("replay_order_status", ordering.replay_order_status),
    ("apply_gateway_status", ordering.apply_gateway_status),
    ("verify_payments", ordering.verify_payments),
    ("submit_reviews", ordering.submit_reviews),
    ("replay_cart", engagement.replay_cart),
    ("replay_likes", engagement.replay_likes),
    ("like_counters", engagement.like_counters),
    ("delete_orders_cascade", ordering.delete_orders_cascade),
    ("delete_products_cascade", merchandising.delete_products_cascade),
    ("delete_category_tree", merchandising.delete_category_tree),
    ("delete_addresses", accounts.delete_addresses),
    ("delete_users_cascade", engagement.delete_users_cascade),
    ("audit_otp", accounts.audit_otp),
]

# The same for the blog, wishlist and job pages: what a request may refer to is created before it is changed or deleted.
SITE_STEPS: list[tuple[str, Callable[[Shop], ChangeSet]]] = [
    ("create_blog_posts", content.create_blog_posts),
    ("patch_blogs", content.patch_blogs),
    ("blog_media_upload", content.blog_media_upload),
    ("create_comments", content.create_comments),
    ("moderate_comments", content.moderate_comments),
    ("delete_blogs_cascade", content.delete_blogs_cascade),
    ("create_wishlist_entries", content.create_wishlist_entries),
    ("delete_wishlist_entries", content.delete_wishlist_entries),
    ("create_job_listings", content.create_job_listings),
]
SITE_TABLES = {name: schemas.ALL_TABLES[name] for name in ("blogs", "blog_comments", "wishlists", "job_listings")}


def refresh_snapshot_from_log(shop: Shop, target: str) -> DataFrame:
    """The next snapshot of the shop tables and all rejections, see :func:`apply_steps`."""
    return apply_steps(shop, target, STEPS, schemas.SNAPSHOT_TABLES)


def refresh_site_from_log(shop: Shop, target: str) -> DataFrame:
    """The next snapshot of the blog, wishlist and job tables and all rejections, see :func:`apply_steps`."""
    return apply_steps(shop, target, SITE_STEPS, SITE_TABLES)


def _log_by_route(shop: Shop, path: str) -> DataFrame:
    """The request log, stored so that a filter on ``route`` reads only these requests."""
    log = shop.api_requests.select(*LOG_COLUMNS)
    # Rows of a route go together, but a frequent route is split over several tasks and files.
    log.hint("rebalance", "route").write.partitionBy("route").parquet(path)
    return shop.spark.read.schema(log.schema).parquet(path).select(*LOG_COLUMNS)


def apply_steps(shop: Shop, target: str, steps: list[tuple[str, Callable[[Shop], ChangeSet]]],
                tables: dict[str, StructType]) -> DataFrame:
    """Apply each change job of ``steps`` to the snapshot left by the
    previous one. Every step's changed tables are written under
    ``target/steps/<job>/`` and read back, so the next step starts from a
    short lineage; the next snapshot goes to ``target/snapshot``, where ``Shop`` can open it.
    The log is first dealt into a folder per route, ``target/log``, as each job reads only its own routes.

    Returns all rejections: job, seq and reason (for the one-time-code audit,
    every result other than issued or success). Jobs that report the rows they
    changed instead of each request give theirs as side outputs named ``rejected_*``.
    """
    spark = shop.spark
    current = shop.with_tables(api_requests=_log_by_route(shop, os.path.join(target, "log")))
    rejections = []
    for name, job in steps:
        changes = job(current)
        step_dir = os.path.join(target, "steps", name)
        replaced = {}
        for table, df in changes.tables.items():
            path = os.path.join(step_dir, table)
            schema = tables.get(table, df.schema)
            old, written = changes.added.get(table, (None, df))
            written.select(*schema.fieldNames()).write.mode("overwrite").parquet(path)
            read = spark.read.schema(schema).parquet(path)
            replaced[table] = read if old is None else old.unionByName(read)
        report = changes.report
        if "accepted" in report.columns:
            rejected = report.where(~F.col("accepted")).select("seq", "reason")
        elif "result" in report.columns:
            rejected = report.where(~F.col("result").isin("issued", "success")).select(
                "seq", F.col("result").alias("reason"))
        else:
            rejected = spark.createDataFrame([], "seq bigint, reason string")
        for output, df in changes.extra.items():
            if output.startswith("rejected_"):
                rejected = rejected.unionByName(df.select("seq", "reason"))
        path = os.path.join(step_dir, "rejected")
        rejected.write.mode("overwrite").parquet(path)
        rejections.append(spark.read.parquet(path).select(F.lit(name).alias("job"), "seq", "reason"))
        current = current.with_tables(**replaced)
    for table in tables:
        current.table(table).write.mode("overwrite").parquet(table_path(os.path.join(target, "snapshot"), table))
    return reduce(DataFrame.unionByName, rejections)
