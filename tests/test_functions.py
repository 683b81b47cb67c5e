"""Column functions on small rows built in the test."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from shopframe.functions import body as jb
from shopframe.functions import paths
from shopframe.plans.ordering import hmac_sha256_hex


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"x {type_}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_hmac_matches_python(spark):
    # Made-up key and gateway ids for the test.
    got = _one(spark, lambda c: hmac_sha256_hex(c, "test-key"), "order_1|pay_1")
    assert got == "e2d330127ae0604e4128a7f4fffb89581c09f056c59420c52261c80c8fb8c070"
    long_key = "k" * 100
    want = hmac.new(long_key.encode(), "a|b".encode(), hashlib.sha256).hexdigest()
    assert _one(spark, lambda c: hmac_sha256_hex(c, long_key), "a|b") == want


@pytest.mark.parametrize("path,pid,qid", [
    ("/orders/status/401", 401, None),
    ("/cart/items?id=600000000906", None, 600000000906),
    ("/product/products/12?x=1", 12, None),
    ("/api/status/TXN_0_1_2", None, None),
    ("/cart/items?x=1&id=7", None, 7),
])
def test_path_and_query_ids(spark, path, pid, qid):
    row = spark.createDataFrame([(path,)], "p string").select(
        paths.path_id("p").alias("a"), paths.query_id("p").alias("b")).first()
    assert (row["a"], row["b"]) == (pid, qid)


@pytest.mark.parametrize("text,kind", [
    ('{"a": 1}', "object"), (' {"a": 1} ', "object"), ("[1, 2]", "array"), ("null", "scalar"),
    ("3.5", "scalar"), ('"x"', "scalar"), (None, "missing"), ('{"a":', "invalid"),
    ('{"a": 1} junk', "invalid"), ("a=1&b=2", "invalid"),
])
def test_document_kind(spark, text, kind):
    assert _one(spark, jb.document_kind, text) == kind


@pytest.mark.parametrize("body,ok", [
    (None, True), ('{"a": 1}', True), ("[1]", False), ('{"status":', False), ("a=b", False), ("null", False),
])
def test_body_ok(spark, body, ok):
    assert _one(spark, jb.body_ok, body) is ok


def test_falsy_follows_javascript(spark):
    # Made-up request body for the test.
    body = '{"a": 0, "b": "", "c": null, "d": "0", "e": 5, "f": false, "g": "x"}'
    df = spark.createDataFrame([(body,)], "b string").select(jb.parse("b").alias("v"))
    row = df.select(*[jb.falsy(F.col("v"), k).alias(k) for k in "abcdefgz"]).first()
    assert row.asDict() == {"a": True, "b": True, "c": True, "d": False, "e": False, "f": True, "g": False,
                            "z": True}


def test_exactly_one_document(spark):
    """White space and long strings are fine, anything after the document isn't. The texts are made up."""
    from shopframe.functions import body

    texts = {'{"a":1}\n': "object", ' [1] ': "array", '{"a":1}{"b":2}': "invalid", '{"a":1} x}': "invalid", "1,2": "invalid",
             '"' + "x" * 20000 + '"': "scalar", "null": "scalar", "": "invalid", "1],[2": "invalid", '{"a":{"b":[1,{}]}}': "object"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", body.document_kind("t"), body.body_ok("t")).collect()
    assert {r[0]: r[1] for r in rows} == texts
    assert {r[0] for r in rows if r[2]} == {t for t, k in texts.items() if k == "object"}
