"""Running (prefix) aggregates per key that stay parallel on a hot key.

A window ``PARTITION BY key ORDER BY seq`` puts every row of a key in one
task, so one key holding a third of the log would run on one core. Here the
rows of a key are first cut into time chunks: the running value inside a chunk
is a window over (key, chunk); the value carried into a chunk is the total of
all earlier chunks of the key, a window over one row per (key, chunk). The two
are joined on (key, chunk) and combined. The result equals the plain window
for associative aggregates (sum, max, min), including on structs, so
``max(struct(seq, value))`` gives the latest value (an as-of lookup).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_scan_chunk"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``func`` in sum, max, min over ``expr``.

    ``inclusive`` includes the current row; otherwise only earlier rows.
    """

    name: str
    func: str
    expr: Column
    inclusive: bool = True


def _agg(func: str, c: Column) -> Column:
    return {"sum": F.sum, "max": F.max, "min": F.min}[func](c)


def _combine(func: str, carried: Column, inner: Column) -> Column:
    if func == "sum":
        return F.when(carried.isNull(), inner).when(inner.isNull(), carried).otherwise(carried + inner)
    if func == "max":
        return F.greatest(carried, inner)
    return F.least(carried, inner)


def running(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], chunk: Column,
            specs: Sequence[Running]) -> DataFrame:
    """Add each running aggregate of ``specs`` per ``keys`` in ``order``.

    ``chunk`` must be non-decreasing along ``order`` within a key (for a log
    ordered by seq, an hour of ``ts`` is such a column).
    """
    keys = list(keys)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    base = df
    for s in specs:
        base = base.withColumn("_v_" + s.name, s.expr)
    base = base.withColumn(_CHUNK, chunk)
    w_inner = Window.partitionBy(*keys, _CHUNK).orderBy(*order)
    out = base
    for s in specs:
        frame = w_inner.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        out = out.withColumn("_in_" + s.name, _agg(s.func, F.col("_v_" + s.name)).over(frame))
    # Aggregated from the windowed rows, which are already partitioned by
    # (key, chunk), so the totals need no second shuffle of the data.
    totals = out.groupBy(*keys, _CHUNK).agg(*[_agg(s.func, F.col("_v_" + s.name)).alias("_t_" + s.name)
                                              for s in specs])
    w_chunks = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, _CHUNK, *[_agg(s.func, F.col("_t_" + s.name)).over(w_chunks).alias("_c_" + s.name)
                                             for s in specs])
    # NULL is a key like any other here, so the join is null-safe.
    renamed = carried.select(*[F.col(k).alias("_ck_" + k) for k in keys], F.col(_CHUNK).alias("_ck_chunk"),
                             *[F.col("_c_" + s.name) for s in specs])
    cond = F.col(_CHUNK) == F.col("_ck_chunk")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col("_ck_" + k))
    out = out.join(renamed, cond, "left").drop(*["_ck_" + k for k in keys], "_ck_chunk")
    for s in specs:
        out = out.withColumn(s.name, _combine(s.func, F.col("_c_" + s.name), F.col("_in_" + s.name)))
    drop = [_CHUNK] + [p + s.name for s in specs for p in ("_v_", "_in_", "_c_")]
    return out.drop(*drop)


def hour_chunk(ts: str = "ts") -> Column:
    """Hours since the epoch: a chunk column for logs ordered by time."""
    return F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / F.lit(3_600_000_000)).cast("bigint")


def day_chunk_desc(ts: str) -> Column:
    """Days since the epoch, negated, with NULL first: a chunk column for an
    order of ``ts`` descending with NULLs first."""
    days = F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / F.lit(86_400_000_000)).cast("bigint")
    return F.coalesce(-days, F.lit(-(1 << 62)))
