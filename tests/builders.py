"""Building small shop snapshots from rows written in a test."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os

from shopframe import schemas
from shopframe.sources.tables import Shop

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)
_seq = itertools.count(1000)


def make_shop(spark, folder: str, **tables: list[dict]) -> Shop:
    """Write each table's rows (missing columns are NULL; missing tables are
    empty) as Parquet under ``folder`` and return a Shop over it."""
    for name, schema in schemas.ALL_TABLES.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return Shop(spark, folder)


def request(route: str, path: str, body=None, seconds: float = 0, actor_id=None, ip="10.0.0.1", seq=None,
            raw_body: str | None = None) -> dict:
    """One request-log row; ``body`` is serialised to JSON unless ``raw_body`` is given."""
    text = raw_body if raw_body is not None else (None if body is None else json.dumps(body))
    ts = T0 + dt.timedelta(seconds=seconds)
    return {"seq": seq if seq is not None else next(_seq), "request_id": "0" * 32, "ts": ts, "received_at": ts,
            "method": route.split(" ")[0], "route": route, "path": path, "actor_id": actor_id,
            "actor_role": None, "ip": ip, "user_agent": "test", "body": text}
