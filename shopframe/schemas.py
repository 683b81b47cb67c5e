"""Declared schemas of the shop tables and of the raw request log.

Types follow the source database: keys are BIGINT, money DECIMAL(10,2), ratings
DECIMAL(2,1), timestamps are wall-clock values without a zone, and JSON
documents are kept as their text.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(2, 1)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCOUNTS = _struct(("id", L), ("name", S), ("gender", S), ("email", S), ("phone", S), ("role", S),
                   ("otp_code", S), ("otp_expires_at", TS), ("created_at", TS))
ADDRESSES = _struct(("id", L), ("user_id", L), ("full_name", S), ("phone_no", S), ("address_line", S),
                    ("city", S), ("state", S), ("country", S), ("postal_code", S), ("is_default", B))
CATEGORIES = _struct(("id", L), ("name", S), ("parent_id", L), ("created_at", TS), ("updated_at", TS),
                     ("image_url", S))
PRODUCTS = _struct(("id", L), ("name", S), ("short_description", S), ("main_description", S),
                   ("price", MONEY), ("discount_price", MONEY), ("stock", I), ("specifications", S),
                   ("category_id", L), ("created_at", TS))
PRODUCT_IMAGES = _struct(("id", L), ("product_id", L), ("image_url", S))
ORDER_HEADERS = _struct(("id", L), ("user_id", L), ("address_id", L), ("status", S), ("total", MONEY),
                        ("payment_method", S), ("phonepe_order_id", S), ("created_at", TS))
ORDER_LINES = _struct(("id", L), ("order_id", L), ("product_id", L), ("quantity", I), ("price", MONEY))
PAYMENTS = _struct(("id", L), ("order_id", L), ("user_id", L), ("payment_method", S),
                   ("phonepe_payment_id", S), ("phonepe_signature", S), ("payment_status", S),
                   ("payment_date", TS), ("transaction_id", S), ("refund_status", S),
                   ("payment_details", S), ("payment_mode", S), ("payment_response", S))
REVIEWS = _struct(("id", L), ("user_id", L), ("product_id", L), ("rating", RATING), ("comment", S),
                  ("created_at", TS))
CARTS = _struct(("id", L), ("user_id", L), ("created_at", TS))
CART_ITEMS = _struct(("id", L), ("cart_id", L), ("product_id", L), ("quantity", I))
API_REQUESTS = _struct(("seq", L), ("request_id", S), ("ts", TS), ("received_at", TS), ("method", S),
                       ("route", S), ("path", S), ("actor_id", L), ("actor_role", S), ("ip", S),
                       ("user_agent", S), ("body", S))

D = T.DateType()
COUPONS = _struct(("id", L), ("code", S), ("discount_percent", I), ("valid_from", D), ("valid_to", D),
                  ("is_active", B))
SHIPPING = _struct(("id", L), ("order_id", L), ("shipping_status", S), ("estimated_delivery", D),
                   ("tracking_number", S))
JOB_LISTINGS = _struct(("id", L), ("title", S), ("location", S), ("job_type", S), ("skills", S), ("experience", S))
BLOGS = _struct(("id", L), ("title", S), ("url_reference", S), ("summary", S), ("content", S), ("category", S),
                ("author", S), ("image_url", S), ("created_at", TS), ("updated_at", TS),
                ("estimated_read_time", S), ("likes", I))
BLOG_COMMENTS = _struct(("id", L), ("blog_id", L), ("user_id", L), ("comment", S), ("likes", I), ("posted_at", TS))
LIKES = _struct(("id", L), ("user_id", L), ("target_type", S), ("target_id", L), ("liked_at", TS))
WISHLISTS = _struct(("id", L), ("user_id", L), ("product_id", L))

# Tables of the shop schema that the snapshots do not carry.
CONTENT_TABLES: dict[str, T.StructType] = {
    "coupons": COUPONS,
    "shipping": SHIPPING,
    "job_listings": JOB_LISTINGS,
    "blogs": BLOGS,
    "blog_comments": BLOG_COMMENTS,
    "likes": LIKES,
    "wishlists": WISHLISTS,
}

# The eleven snapshot tables, by table name.
SNAPSHOT_TABLES: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "addresses": ADDRESSES,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "product_images": PRODUCT_IMAGES,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
    "carts": CARTS,
    "cart_items": CART_ITEMS,
}

ALL_TABLES: dict[str, T.StructType] = {**SNAPSHOT_TABLES, "api_requests": API_REQUESTS,
                                      "site_requests": API_REQUESTS, **CONTENT_TABLES}

# Allowed values of the CHECK-constrained text columns (case-sensitive).
GENDERS = ("Male", "Female", "Others")
ORDER_STATUSES = ("initiated", "processed", "shipped", "delivered", "canceled", "return")
ORDER_PAYMENT_METHODS = ("phonepe", "cod")
PAYMENT_METHODS = ("phonepe", "credit_card", "paypal", "wallet", "debit_card", "razorpay")
PAYMENT_STATUSES = ("pending", "success", "failed", "initiated", "refunded")
PAYMENT_MODES = ("upi", "debit_card", "credit_card", "wallet", "net_banking")
LIKE_TARGET_TYPES = ("blog", "comment")

# Legal order status moves: from-status -> allowed targets. Statuses absent as
# keys (canceled, return, processed) have no way out.
ORDER_TRANSITIONS = {
    "initiated": ("shipped", "delivered", "canceled"),
    "shipped": ("delivered", "canceled"),
    "delivered": ("return",),
}
ORDER_TARGETS = ("initiated", "shipped", "delivered", "canceled", "return")

# Text length limits of the account and catalog columns.
LENGTH_LIMITS = {
    "accounts": {"name": 100, "email": 100, "phone": 20, "role": 20, "otp_code": 6},
    "categories": {"name": 100},
    "products": {"name": 255},
    "order_headers": {"status": 20},
}
