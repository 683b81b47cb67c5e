"""Positions, top-k and first-row-per-key without single-task windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID, _MID, _OFF = "_pos_pid", "_pos_mid", "_pos_offset"


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` without funnelling them into one task.

    A window with no PARTITION BY moves every row to a single task. Instead the
    rows are range-partitioned on the sort key and sorted within partitions;
    each row's position is its partition's offset (a running sum over the
    per-partition counts, one row per partition) plus its index inside the
    partition. The partitioned rows are checkpointed so that the counts and the
    numbering see the same partition assignment. ``order`` must be a total
    order (end it with a unique column).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn(_PID, F.spark_partition_id())
                .withColumn(_MID, F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PID,
        (F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias(_OFF),
    )
    # One row per partition: a broadcast bounded by the partition count.
    numbered = ranged.join(F.broadcast(offsets), _PID, "left")
    pos = (F.coalesce(F.col(_OFF), F.lit(0)) + F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33) + 1)
    return numbered.withColumn(name, pos).drop(_PID, _MID, _OFF)


def position_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    name: str = "position", chunk: Column | None = None) -> DataFrame:
    """Number rows 1..n inside each key group in ``order``.

    Without ``chunk`` this is a window partitioned by the keys. With a
    ``chunk`` column that is non-decreasing along ``order`` (such as the day
    of a timestamp), the position is a running count computed per (key,
    chunk) plus the rows of the key's earlier chunks, so one key with a huge
    share of the rows is still numbered by many tasks.
    """
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w))
    from shopframe.operators import scan
    out = scan.running(df, keys, order, chunk, [scan.Running(name, "sum", F.lit(1))])
    return out.withColumn(name, F.col(name).cast("int"))


def first_per_key(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """The row with the lowest ``order`` value per ``key`` as one aggregate.

    ``min_by`` is combined map-side, so a hot key is reduced before the
    shuffle. Columns of that row are kept even when they are NULL.
    """
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_first")
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(picked).select(key, "_first.*")


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (TakeOrderedAndProject: per-task top-k
    then a merge of k rows per task)."""
    return df.orderBy(*order).limit(k)


def page(df: DataFrame, page_no: int, limit: int, position: str = "position") -> DataFrame:
    """Rows of page ``page_no`` (1-based) of size ``limit``."""
    lo = (page_no - 1) * limit
    return df.where((F.col(position) > lo) & (F.col(position) <= lo + limit))
