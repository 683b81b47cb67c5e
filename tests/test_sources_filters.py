"""Table creation, change-log loading and the request predicates."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from shopframe import schemas
from shopframe.operators import filters
from shopframe.sources.requests import read_changes
from shopframe.sources.tables import create_tables, read_table


def test_create_tables_only_adds_missing(spark, tmp_path):
    root = str(tmp_path)
    first = create_tables(spark, root)
    assert set(first) == set(schemas.ALL_TABLES) - {"api_requests", "site_requests"}
    assert create_tables(spark, root) == []
    assert read_table(spark, root, "blogs").schema == schemas.BLOGS


def test_read_changes_sets_broken_lines_aside(spark, tmp_path):
    path = tmp_path / "changes.jsonl"
    # Made-up change rows, one of them cut off.
    path.write_text(json.dumps({"seq": 1, "order_id": 5, "status": "shipped"}) + "\n"
                    + '{"seq": 2, "order_id": \n'
                    + json.dumps({"seq": 3, "order_id": None, "status": None}) + "\n")
    schema = "seq bigint, order_id bigint, status string"
    from pyspark.sql.types import _parse_datatype_string
    good, bad = read_changes(spark, str(path), _parse_datatype_string(schema))
    assert sorted(r["seq"] for r in good.collect()) == [1, 3]
    assert bad.count() == 1


def test_filters(spark):
    rows = [(1, "Red Cup", 5, dt.datetime(2026, 1, 2, 10)), (2, "blue cup", 0, dt.datetime(2026, 1, 3)),
            (3, None, 7, dt.datetime(2026, 1, 3, 0, 0, 1)), (4, "Plate", None, None)]
    df = spark.createDataFrame(rows, "id bigint, name string, stock int, at timestamp_ntz")
    ids = lambda d: sorted(r["id"] for r in d.collect())
    assert ids(filters.contains_term(df, "name", "CUP")) == [1, 2]
    assert ids(filters.equals(df, stock=0)) == [2]
    assert ids(filters.equals_ignoring_case(df, "name", "PLATE")) == [4]
    assert ids(filters.in_range(df, "at", None, dt.date(2026, 1, 3))) == [1, 2]
    assert ids(filters.optional(df, [("", F.col("stock") > 100), ("0", F.col("stock") == 0)])) == [2]
    assert ids(df.where(filters.missing_any(["name", "stock"]))) == [2, 3, 4]


def test_conflicts_skip_the_row_itself(spark):
    rows = spark.createDataFrame([(1, "a", "1"), (2, "b", "2")], "id bigint, email string, phone string")
    changes = spark.createDataFrame([(10, 1, "a", "2"), (11, 2, "b", "2"), (12, 3, None, "9")],
                                    "seq bigint, id bigint, email string, phone string")
    got = sorted((r["seq"], r["key"]) for r in filters.conflicts(rows, changes, ["email", "phone"]).collect())
    assert got == [(10, "phone")]
