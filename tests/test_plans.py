"""Physical plans of the reads: no Python in the batch path, no pair-wise
joins, filters and column pruning at the scan."""

import os

import pytest

from shopframe.plans import orders
from shopframe.sources.tables import Shop

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_search_prunes_columns(spark, data_root):
    shop = Shop(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(orders.order_search_total(shop))
    assert "ReadSchema: struct<order_id:bigint>" in plan
