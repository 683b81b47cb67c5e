"""Attaching child rows to parents as ordered arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest(children: DataFrame, key: str, order: str, fields: Sequence[Column | str], name: str) -> DataFrame:
    """One row per ``key`` with the children as an array of structs in
    ``order``. The sort key is carried as the first struct field so that
    ``array_sort`` orders the list, then dropped."""
    cols = [F.col(c) if isinstance(c, str) else c for c in fields]
    packed = F.struct(F.col(order).alias("_o"), F.struct(*cols).alias("_v"))
    return (children.groupBy(key)
            .agg(F.array_sort(F.collect_list(packed)).alias("_l"))
            .select(key, F.transform("_l", lambda x: x["_v"]).alias(name)))


def attach(parents: DataFrame, nested: DataFrame, key: str, parent_key: str, name: str,
           element_type: str) -> DataFrame:
    """Left join nested children; parents without children get ``[]``."""
    joined = parents.join(nested.withColumnRenamed(key, "_nk"), F.col(parent_key) == F.col("_nk"), "left").drop("_nk")
    return joined.withColumn(name, F.coalesce(F.col(name), F.array().cast(f"array<{element_type}>")))
