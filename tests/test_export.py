"""Order documents parse back to exactly the stored header and line values."""

import json
import os
from decimal import Decimal

from shopframe.plans import orders
from shopframe.sources.tables import Shop
from tests.models import table


def test_documents_round_trip(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    out = str(tmp_path / "docs")
    docs = {r["order_id"]: json.loads(r["doc"], parse_float=Decimal)
            for r in orders.export_order_documents(Shop(spark, root), out).collect()}
    heads = table(root, "order_headers")
    lines = {}
    for line in sorted(table(root, "order_lines"), key=lambda r: r["id"]):
        lines.setdefault(line["order_id"], []).append(line)
    assert set(docs) == {h["id"] for h in heads}
    for h in heads:
        d = docs[h["id"]]
        assert set(d) == {"id", "user_id", "address_id", "status", "total", "payment_method", "phonepe_order_id",
                          "created_at", "items"}
        for k in ("id", "user_id", "address_id", "status", "payment_method", "phonepe_order_id"):
            assert d[k] == h[k]
        assert (d["total"] is None and h["total"] is None) or Decimal(str(d["total"])) == h["total"]
        assert (d["created_at"] is None and h["created_at"] is None) or d["created_at"] == h["created_at"].isoformat()
        want = [(x["id"], x["product_id"], x["quantity"], x["price"]) for x in lines.get(h["id"], [])]
        got = [(i["id"], i["product_id"], i["quantity"], Decimal(str(i["price"]))) for i in d["items"]]
        assert got == want
    written = [json.loads(x) for f in os.listdir(out) if f.startswith("part-") for x in open(os.path.join(out, f))]
    assert len(written) == len(heads)
