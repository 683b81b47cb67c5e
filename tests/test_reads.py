"""Reads compared with their reference SQL on the sample and odd tables."""

import importlib
import os

import pytest

from shopframe.sources.tables import Shop
from tests.oracle import assert_same, duck

READS = [
    "catalog.product_search", "catalog.product_search_summary", "catalog.product_detail",
    "catalog.product_gallery", "catalog.product_ratings", "catalog.first_image_per_product",
    "catalog.category_list", "catalog.category_tree", "catalog.category_descendants",
    "catalog.category_sales", "catalog.specification_check", "catalog.media_urls",
    "orders.order_history", "orders.order_detail", "orders.order_search", "orders.order_search_total",
    "orders.order_payment", "orders.top_products_by_units",
    "customers.user_cart", "customers.cart_view", "customers.review_feed", "customers.address_book",
    "customers.user_search", "customers.registered_emails",
    "content.blog_feed", "catalog.category_lookup", "orders.order_desk_search", "orders.reconcile_payments",
    "orders.bought_together", "orders.buyer_cohorts", "engagement.client_visits",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", READS)
def test_read_matches_reference_sql(spark, folder, name):
    module, fn = name.split(".")
    mod = importlib.import_module(f"shopframe.plans.{module}")
    df = getattr(mod, fn)(Shop(spark, folder))
    assert_same(df, duck(folder), getattr(mod, fn.upper() + "_SQL"))
