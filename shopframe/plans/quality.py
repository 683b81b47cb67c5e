"""Data-quality and loading jobs: constraint checks, typed snapshot loads."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe import schemas
from shopframe.sources.tables import Shop, empty_table, read_if_present, table_path

NOT_NULL = {
    "accounts": ("gender", "email", "phone"),
    "categories": ("name",),
    "order_headers": ("total", "payment_method"),
    "order_lines": ("quantity", "price"),
}


def _check_constraints(table: str) -> list[tuple[str, Column]]:
    """CHECK constraints as (columns, condition that must hold)."""
    c = F.col
    return {
        "accounts": [("gender", c("gender").isin(*schemas.GENDERS))],
        "categories": [("id,parent_id", ~c("id").eqNullSafe(c("parent_id")))],
        "products": [("price", c("price") >= 0), ("discount_price", c("discount_price") >= 0)],
        "order_headers": [("status", c("status").isin(*schemas.ORDER_STATUSES)),
                          ("payment_method", c("payment_method").isin(*schemas.ORDER_PAYMENT_METHODS))],
        "payments": [("payment_method", c("payment_method").isin(*schemas.PAYMENT_METHODS)),
                     ("payment_status", c("payment_status").isin(*schemas.PAYMENT_STATUSES)),
                     ("payment_mode", c("payment_mode").isin(*schemas.PAYMENT_MODES))],
        "reviews": [("rating", (c("rating") >= 0) & (c("rating") <= 5))],
    }.get(table, [])


UNIQUE = {
    "accounts": [("email",), ("phone",)],
    "categories": [("name",)],
    "products": [("name", "category_id")],
    "carts": [("user_id",)],
    "cart_items": [("cart_id", "product_id")],
    "reviews": [("user_id", "product_id")],
    "order_headers": [("phonepe_order_id",)],
}
# Foreign keys: (table, column) -> referenced table (by id).
FOREIGN_KEYS = {
    ("addresses", "user_id"): "accounts",
    ("categories", "parent_id"): "categories",
    ("products", "category_id"): "categories",
    ("product_images", "product_id"): "products",
    ("carts", "user_id"): "accounts",
    ("cart_items", "cart_id"): "carts",
    ("cart_items", "product_id"): "products",
    ("order_headers", "user_id"): "accounts",
    ("order_headers", "address_id"): "addresses",
    ("order_lines", "order_id"): "order_headers",
    ("order_lines", "product_id"): "products",
    ("payments", "order_id"): "order_headers",
    ("payments", "user_id"): "accounts",
    ("reviews", "user_id"): "accounts",
    ("reviews", "product_id"): "products",
}


def _row_rules(table: str) -> list[tuple[str, Column]]:
    """(rule, violated) pairs evaluated on each row; NULL passes all but not_null."""
    rules: list[tuple[str, Column]] = []
    for c in NOT_NULL.get(table, ()):
        rules.append((f"not_null:{c}", F.col(c).isNull()))
    for c, n in schemas.LENGTH_LIMITS.get(table, {}).items():
        rules.append((f"length:{c}", F.coalesce(F.length(c) > n, F.lit(False))))
    for cols, ok in _check_constraints(table):
        rules.append((f"check:{cols}", F.coalesce(~ok, F.lit(False))))
    return rules


def _claims(table: str) -> list[Column]:
    """What a row says about keys that several rows share: that a unique value is its own, that an id exists, or that it
    needs one. ``shared`` names the set of keys; ``rule`` is what the row breaks if its claim fails."""
    claim = lambda shared, key, rule, kind: F.struct(F.lit(shared).alias("shared"), key.cast("string").alias("key"),
                                                     F.lit(rule).cast("string").alias("rule"), F.lit(kind).alias("kind"))
    claims = [claim(table, F.col("id"), None, "exists")] if table in FOREIGN_KEYS.values() else []
    for cols in UNIQUE.get(table, ()):
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        key = F.col(cols[0]) if len(cols) == 1 else F.to_json(F.array(*[F.col(c).cast("string") for c in cols]))
        rule = "unique:" + ",".join(cols)
        claims.append(claim(f"{table} {rule}", F.when(complete, key), rule, "own"))
    return claims + [claim(parent, F.col(col), f"fk:{col}", "needed") for (child, col), parent in FOREIGN_KEYS.items() if child == table]


def validate_tables(shop: Shop) -> DataFrame:
    """One row per violation: table_name, row_id, rule ('kind:columns').

    All unique and foreign-key rules share one table of keys, counted in one aggregation that is combined before the
    shuffle, so a popular key is cheap. Only the keys that break a rule go back to the rows, which are read a second time
    and judged by their own values in the same pass.
    """
    claims, rows = [], []
    for table in schemas.SNAPSHOT_TABLES:
        df, shared = shop.table(table), F.array(*_claims(table))
        broken = [F.struct(F.lit(None).cast("string").alias("shared"), F.lit(None).cast("string").alias("key"), F.lit(rule).alias("rule"),
                           F.when(bad, "broken").otherwise("exists").alias("kind")) for rule, bad in _row_rules(table)]
        claims.append(df.select(F.explode(shared).alias("c")).select("c.*"))
        rows.append(df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.explode(F.filter(
            F.concat(shared, F.array(*broken)) if broken else shared, lambda c: c["kind"] != "exists")).alias("c")).select(
            "table_name", "row_id", "c.*"))
    count = lambda kind: F.count_if(F.col("kind") == kind)
    failed = (reduce(DataFrame.unionByName, claims).where("key is not null").groupBy("shared", "key")
              .agg(count("own").alias("own"), count("needed").alias("needed"), count("exists").alias("exists"))
              .where("own > 1 or (needed > 0 and exists = 0)").select("shared", "key", F.lit(True).alias("failed")))
    return (reduce(DataFrame.unionByName, rows).join(failed, ["shared", "key"], "left")
            .where((F.col("kind") == "broken") | F.col("failed")).select("table_name", "row_id", "rule"))


def violation_counts(violations: DataFrame) -> DataFrame:
    """Violations per table and rule."""
    return violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).cast("bigint").alias("violations"))


def load_shop_snapshot(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read the eleven snapshot tables with their declared schemas and write
    them as typed Parquet tables under ``target``; a table missing at the
    source is written empty. Returns rows per table, read back from what was
    written. Rerunning overwrites the same tables."""
    counts = []
    for name, schema in schemas.SNAPSHOT_TABLES.items():
        df = read_if_present(spark, table_path(source, name), schema)
        if df is None:
            df = empty_table(spark, name)
        dst = table_path(target, name)
        df.write.mode("overwrite").parquet(dst)
        counts.append(spark.read.schema(schema).parquet(dst)
                      .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)
