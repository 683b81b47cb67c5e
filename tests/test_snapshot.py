"""Rejections of jobs that report changed rows instead of requests."""

import os

from shopframe import schemas
from shopframe.plans import engagement, ordering, snapshot
from tests.builders import make_shop, request


def test_refresh_lists_rejected_likes_and_gateway_updates(spark, tmp_path):
    log = [request("POST /likes/:id", "/likes/3", {"target_type": "blog"}, actor_id=7, seq=1),
           request("POST /likes/:id", "/likes/3", {"target_type": "blog"}, seq=2),
           request("POST /likes/:id", "/likes/3", {"target_type": "page"}, actor_id=7, seq=3),
           request("POST /orders/phonepe/webhook", "/orders/phonepe/webhook", raw_body="{oops", seq=4),
           request("POST /api/status/:txnId", "/api/status/T1", {"status": "success"}, seq=5),
           request("PATCH /blogs/blogslike/:id", "/blogs/blogslike/3", raw_body="{oops", seq=6)]
    shop = make_shop(spark, str(tmp_path / "shop"), api_requests=log)
    steps = [("apply_gateway_status", ordering.apply_gateway_status), ("replay_likes", engagement.replay_likes),
             ("like_counters", engagement.like_counters)]
    found = snapshot.apply_steps(shop, str(tmp_path / "next"), steps, schemas.SNAPSHOT_TABLES)
    assert sorted((r["job"], r["seq"], r["reason"]) for r in found.collect()) == [
        ("apply_gateway_status", 4, "malformed"), ("like_counters", 6, "malformed"),
        ("replay_likes", 2, "unauthenticated"), ("replay_likes", 3, "invalid")]


def test_jobs_read_only_their_routes(spark, tmp_path):
    """One request has a broken file in place of its rows; only a job of another route can still run."""
    shop = make_shop(spark, str(tmp_path / "shop"), api_requests=[
        request("POST /likes/:id", "/likes/3", {"target_type": "blog"}, seq=1), request("GET /product/products", "/product/products", seq=2)])
    seen = []

    def likes(shop):
        for folder, _, files in os.walk(tmp_path / "next" / "log"):
            if "GET" in folder:
                for name in files:
                    (tmp_path / "next" / "log" / folder / name).write_bytes(b"not a table")  # damaged for the test
                    seen.append(name)
        return engagement.replay_likes(shop)

    found = snapshot.apply_steps(shop, str(tmp_path / "next"), [("replay_likes", likes)], {})
    assert seen and [(r["seq"], r["reason"]) for r in found.collect()] == [(1, "unauthenticated")]
