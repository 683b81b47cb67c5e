"""Entry points: each job takes a SparkSession and the folder of the shop
tables and returns its result as a DataFrame (nothing is collected)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators.changes import ChangeSet
from shopframe.plans import (accounts, catalog, content, customers, engagement, forecasting, linking, merchandising, ordering,
                             orders, quality, recommending, snapshot, staging)
from shopframe.session import scratch_path
from shopframe.sources import requests
from shopframe.sources.tables import Shop, empty_table

#: The account whose likes the blog pages show.
VIEWER = 1


def _shop(spark: SparkSession, root: str) -> Shop:
    return Shop(spark, root)


def _site(spark: SparkSession, root: str) -> Shop:
    """The same tables with the log of the blog, wishlist, job and back-office routes. Likes and job listings have
    no stored tables: likes are replayed from the shop's log, listings start from none."""
    shop = _shop(spark, root)
    return shop.with_tables(api_requests=shop.site_requests, job_listings=empty_table(spark, "job_listings"))


def _with_likes(spark: SparkSession, root: str) -> Shop:
    shop = _shop(spark, root)
    return shop.with_tables(likes=engagement.replay_likes(shop).tables["likes"])


def output_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return scratch_path(spark, "outputs", name, uuid.uuid4().hex)


def _apply(spark: SparkSession, name: str, changes: ChangeSet, table: str | None = None) -> DataFrame:
    """Write the job's tables, side outputs, rejected requests and report,
    then return the report, or the changed ``table``, as read back, so it is computed once."""
    target = output_folder(spark, name)
    changes.write(target)
    report_path = os.path.join(target, "report")
    changes.report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(os.path.join(target, "tables", table) if table else report_path)


def _materialize(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    path = os.path.join(output_folder(spark, name), "result")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Catalog reads
def product_search(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_search(_shop(spark, root), term="bottle", min_price="100.00")


def product_search_summary(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_search_summary(_shop(spark, root), term="bottle", min_price="100.00", page=3, limit=10)


def product_detail(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_detail(_shop(spark, root))


def product_gallery(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_gallery(_shop(spark, root))


def product_ratings(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_ratings(_shop(spark, root))


def first_image_per_product(spark: SparkSession, root: str) -> DataFrame:
    return catalog.first_image_per_product(_shop(spark, root))


def category_list(spark: SparkSession, root: str) -> DataFrame:
    return catalog.category_list(_shop(spark, root))


def category_tree(spark: SparkSession, root: str) -> DataFrame:
    return catalog.category_tree(_shop(spark, root))


def category_descendants(spark: SparkSession, root: str) -> DataFrame:
    return catalog.category_descendants(_shop(spark, root))


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    return catalog.category_sales(_shop(spark, root))


def specification_check(spark: SparkSession, root: str) -> DataFrame:
    return catalog.specification_check(_shop(spark, root))


def media_urls(spark: SparkSession, root: str) -> DataFrame:
    return catalog.media_urls(_shop(spark, root))


# Order reads and reports
def order_history(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_history(_shop(spark, root))


def order_detail(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_detail(_shop(spark, root))


def order_search(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_search(_shop(spark, root), status="delivered")


def order_search_total(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_search_total(_shop(spark, root), status="delivered")


def order_payment(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_payment(_shop(spark, root))


def export_order_documents(spark: SparkSession, root: str) -> DataFrame:
    target = output_folder(spark, "export_order_documents")
    orders.export_order_documents(_shop(spark, root), os.path.join(target, "json"))
    return spark.read.text(os.path.join(target, "json")).select(
        F.get_json_object("value", "$.id").cast("bigint").alias("order_id"), F.col("value").alias("doc"))


def top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    return orders.top_products_by_units(_shop(spark, root), k=10)


def approx_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    return orders.approx_buyers_per_product(_shop(spark, root))


def approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return orders.approx_order_total_quantiles(_shop(spark, root))


# Customer reads
def user_cart(spark: SparkSession, root: str) -> DataFrame:
    return customers.user_cart(_shop(spark, root))


def cart_view(spark: SparkSession, root: str) -> DataFrame:
    return customers.cart_view(_shop(spark, root))


def review_feed(spark: SparkSession, root: str) -> DataFrame:
    return customers.review_feed(_shop(spark, root))


def address_book(spark: SparkSession, root: str) -> DataFrame:
    return customers.address_book(_shop(spark, root))


def user_search(spark: SparkSession, root: str) -> DataFrame:
    return customers.user_search(_shop(spark, root), term="an")


def registered_emails(spark: SparkSession, root: str) -> DataFrame:
    return customers.registered_emails(_shop(spark, root))


def buyer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return orders.buyer_cohorts(_shop(spark, root))


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    found, error = recommending.recommend_products(_shop(spark, root))
    error.write.parquet(os.path.join(output_folder(spark, "recommend_products"), "held_out_error"))
    return _materialize(spark, "recommend_products", found)


# Account change jobs
def register_users(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "register_users", accounts.register_users(_shop(spark, root)))


def create_carts(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "create_carts", accounts.create_carts(_shop(spark, root)))


def create_addresses(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "create_addresses", accounts.create_addresses(_shop(spark, root)))


def set_default_address(spark: SparkSession, root: str) -> DataFrame:
    changes = accounts.set_default_address(_shop(spark, root))
    return _apply(spark, "set_default_address", changes, "addresses").select("id", "user_id", "is_default")


def delete_addresses(spark: SparkSession, root: str) -> DataFrame:
    changes = accounts.delete_addresses(_shop(spark, root))
    return _apply(spark, "delete_addresses", changes, "addresses").select("id", "user_id", "is_default")


def audit_otp(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "audit_otp", accounts.audit_otp(_shop(spark, root)))


# Order change jobs
def replay_order_status(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "replay_order_status", ordering.replay_order_status(_shop(spark, root)))


def checkout_items(spark: SparkSession, root: str) -> DataFrame:
    return ordering.checkout_items(_shop(spark, root))


def checkout_orders(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "checkout_orders", ordering.checkout_orders(_shop(spark, root)))


def verify_payments(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "verify_payments", ordering.verify_payments(_shop(spark, root), key="demo-shop-gateway-key"))


def apply_gateway_status(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "apply_gateway_status", ordering.apply_gateway_status(_shop(spark, root)))


def submit_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "submit_reviews", ordering.submit_reviews(_shop(spark, root)))


def delete_orders_cascade(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "delete_orders_cascade", ordering.delete_orders_cascade(_shop(spark, root)))


def order_notifications(spark: SparkSession, root: str) -> DataFrame:
    return _materialize(spark, "order_notifications", ordering.order_notifications(_shop(spark, root)))


# Catalog change jobs
def create_categories(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "create_categories", merchandising.create_categories(_shop(spark, root)))


def update_products(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "update_products", merchandising.update_products(_shop(spark, root)))


def upload_file_check(spark: SparkSession, root: str) -> DataFrame:
    return merchandising.upload_file_check(_shop(spark, root))


def register_media(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "register_media", merchandising.register_media(_shop(spark, root)))


def delete_products_cascade(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "delete_products_cascade", merchandising.delete_products_cascade(_shop(spark, root)))


def stale_media(spark: SparkSession, root: str) -> DataFrame:
    return merchandising.stale_media(_shop(spark, root))


def delete_category_tree(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "delete_category_tree", merchandising.delete_category_tree(_shop(spark, root)))


# Replays of per-key sequences
def delete_users_cascade(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "delete_users_cascade", engagement.delete_users_cascade(_shop(spark, root)))


def replay_cart(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "replay_cart", engagement.replay_cart(_shop(spark, root)))


def replay_likes(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "replay_likes", engagement.replay_likes(_shop(spark, root)))


def like_counters(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "like_counters", engagement.like_counters(_shop(spark, root)))


def flag_bursts(spark: SparkSession, root: str) -> DataFrame:
    return _materialize(spark, "flag_bursts", engagement.flag_bursts(_shop(spark, root), limit=10, window_seconds=60))


# Quality, loading and the change log
def validate_tables(spark: SparkSession, root: str) -> DataFrame:
    shop = _shop(spark, root)
    violations = _materialize(spark, "validate_tables", quality.validate_tables(shop))
    quality.violation_counts(violations).write.mode("overwrite").parquet(
        os.path.join(output_folder(spark, "validate_tables"), "counts"))
    return violations


def load_shop_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return quality.load_shop_snapshot(spark, root, output_folder(spark, "load_shop_snapshot"))


def ingest_requests(spark: SparkSession, root: str) -> DataFrame:
    target = output_folder(spark, "ingest_requests")
    log = _shop(spark, root).api_requests
    requests.write_ingested(log, os.path.join(target, "changes"), os.path.join(target, "quarantine"))
    return spark.read.parquet(os.path.join(target, "changes"))


def refresh_snapshot_from_log(spark: SparkSession, root: str) -> DataFrame:
    target = output_folder(spark, "refresh_snapshot_from_log")
    return snapshot.refresh_snapshot_from_log(_shop(spark, root), target)


# Back-office edits
def update_users(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "update_users", accounts.update_users(_site(spark, root)))


def update_addresses(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "update_addresses", accounts.update_addresses(_site(spark, root)))


def rename_categories(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "rename_categories", merchandising.rename_categories(_site(spark, root)))


def create_products(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "create_products", merchandising.create_products(_site(spark, root)))


def delete_product_images(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "delete_product_images", merchandising.delete_product_images(_site(spark, root)))


def category_media_upload(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "category_media_upload", merchandising.category_media_upload(_site(spark, root)))


# Blog and wishlist reads
def blog_categories(spark: SparkSession, root: str) -> DataFrame:
    return content.blog_categories(_shop(spark, root))


def wishlist_view(spark: SparkSession, root: str) -> DataFrame:
    return content.wishlist_view(_shop(spark, root))


def blog_feed(spark: SparkSession, root: str) -> DataFrame:
    return content.blog_feed(_shop(spark, root))


def blog_detail(spark: SparkSession, root: str) -> DataFrame:
    return content.blog_detail(_with_likes(spark, root), viewer=VIEWER)


def comment_thread(spark: SparkSession, root: str) -> DataFrame:
    return content.comment_thread(_with_likes(spark, root), viewer=VIEWER)


def job_board(spark: SparkSession, root: str) -> DataFrame:
    site = _site(spark, root)
    return content.job_board(site.with_tables(**content.create_job_listings(site).tables))


# Blog, comment, wishlist and job-listing changes
def create_blog_posts(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "create_blog_posts", content.create_blog_posts(_site(spark, root)))


def patch_blogs(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "patch_blogs", content.patch_blogs(_site(spark, root)))


def blog_media_upload(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "blog_media_upload", content.blog_media_upload(_site(spark, root)))


def delete_blogs_cascade(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "delete_blogs_cascade", content.delete_blogs_cascade(_site(spark, root)))


def create_comments(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "create_comments", content.create_comments(_site(spark, root)))


def moderate_comments(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "moderate_comments", content.moderate_comments(_site(spark, root)))


def create_wishlist_entries(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "create_wishlist_entries", content.create_wishlist_entries(_site(spark, root)))


def delete_wishlist_entries(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "delete_wishlist_entries", content.delete_wishlist_entries(_site(spark, root)))


def create_job_listings(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "create_job_listings", content.create_job_listings(_site(spark, root)))


def refresh_site_from_log(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.refresh_site_from_log(_site(spark, root), output_folder(spark, "refresh_site_from_log"))


def update_product_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, "update_product_descriptions", merchandising.update_product_descriptions(_shop(spark, root)))


# Lookups and reports
def category_lookup(spark: SparkSession, root: str) -> DataFrame:
    return catalog.category_lookup(_shop(spark, root))


def order_desk_search(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_desk_search(_shop(spark, root))


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    """The issues; their number per kind is written beside them."""
    issues = _materialize(spark, "reconcile_payments", orders.reconcile_payments(_shop(spark, root)))
    issues.groupBy("issue").count().write.parquet(os.path.join(output_folder(spark, "reconcile_payments"), "counts"))
    return issues


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    return orders.bought_together(_shop(spark, root))


def client_visits(spark: SparkSession, root: str) -> DataFrame:
    return engagement.client_visits(_shop(spark, root))


def link_accounts(spark: SparkSession, root: str) -> DataFrame:
    return linking.link_accounts(_shop(spark, root))


def forecast_stock(spark: SparkSession, root: str) -> DataFrame:
    """The forecast; the products that run out and the error on held-out weeks are written beside it."""
    found = forecasting.forecast_stock(_shop(spark, root))
    target = output_folder(spark, "forecast_stock")
    found.runs_out.write.parquet(os.path.join(target, "runs_out"))
    found.error.write.parquet(os.path.join(target, "error"))
    return found.weeks


def load_staged_rows(spark: SparkSession, root: str, staged: dict[str, DataFrame]) -> DataFrame:
    """Take over another shop's rows; returns which were accepted, and the rules that the others break."""
    return _apply(spark, "load_staged_rows", staging.load_staged_rows(_shop(spark, root), staged))
