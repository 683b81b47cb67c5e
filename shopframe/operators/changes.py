"""The result of a change job and helpers shared by the change jobs."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.operators.ordering import global_position


@dataclass
class ChangeSet:
    """What a change job produces.

    ``report`` has one row per request (accepted or with a ``reason``);
    ``tables`` holds the tables after the job, by name; ``extra`` holds side
    outputs such as removed files or counters. ``added`` holds, for tables that
    only gain rows, the old table and the new rows; they count as ``tables`` too.
    """

    report: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    extra: dict[str, DataFrame] = field(default_factory=dict)
    added: dict[str, tuple[DataFrame, DataFrame]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.tables = self.tables | {name: old.unionByName(new) for name, (old, new) in self.added.items()}

    @property
    def rejected(self) -> DataFrame:
        if "accepted" not in self.report.columns:
            return self.report.where(F.lit(False))
        return self.report.where(~F.col("accepted"))

    def write(self, target: str) -> None:
        """Write changed tables, new rows, side outputs and the rejected requests under ``target``.

        Of a table that only gains rows, just the new rows are written. ``Shop.after(target)`` opens the next snapshot.
        """
        for name, df in self.tables.items():
            if name not in self.added:
                df.write.mode("overwrite").parquet(os.path.join(target, "tables", name))
        for name, (_, new) in self.added.items():
            new.write.mode("overwrite").parquet(os.path.join(target, "added", name))
        for name, df in self.extra.items():
            df.write.mode("overwrite").parquet(os.path.join(target, name))
        self.rejected.write.mode("overwrite").parquet(os.path.join(target, "rejected"))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, in the order given; NULL when
    every check passes."""
    expr = None
    for cond, reason in checks:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(reason)) if expr is None else expr.when(c, F.lit(reason))
    return expr


def new_ids(rows: DataFrame, existing: DataFrame, order: Sequence[str] = ("seq",), name: str = "id",
            id_col: str = "id") -> DataFrame:
    """Number ``rows`` after the largest id of ``existing``, in ``order``.

    Ids are dense and repeatable for the same input: the base is a scalar
    subquery and the numbering a range-partitioned position, not a global
    window.
    """
    base = existing.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
    numbered = global_position(rows, [F.col(c) for c in order], name="_new_pos")
    return numbered.withColumn(name, base + F.col("_new_pos")).drop("_new_pos")


def settle(df: DataFrame) -> DataFrame:
    """Materialise a job's per-request decisions once (a reliable checkpoint
    in the shared folder); the report and the appended rows both read it."""
    return df.checkpoint(eager=True)


def anti(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return df.join(keys, on, "left_anti")
