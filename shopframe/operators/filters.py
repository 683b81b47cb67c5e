"""Predicates of the read and change requests, as DataFrame operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def contains_term(df: DataFrame, column: str, term: str) -> DataFrame:
    """Rows whose column contains ``term`` ignoring case; '%' and '_' in the
    term stay wildcards. NULL never matches."""
    from shopframe.plans.catalog import like_pattern

    return df.where(F.lower(column).like(like_pattern(term)))


def equals(df: DataFrame, **values) -> DataFrame:
    """Exact match on each given column (NULL never matches)."""
    for column, value in values.items():
        df = df.where(F.col(column) == F.lit(value))
    return df


def equals_ignoring_case(df: DataFrame, column: str, value: str) -> DataFrame:
    return df.where(F.lower(column) == value.lower())


def in_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Inclusive bounds; a date-only upper bound means the midnight that
    starts that day. ``None`` and '' skip a bound."""
    if low not in (None, ""):
        df = df.where(F.col(column) >= F.lit(low))
    if high not in (None, ""):
        if isinstance(high, dt.date) and not isinstance(high, dt.datetime):
            high = dt.datetime(high.year, high.month, high.day)
        df = df.where(F.col(column) <= F.lit(high))
    return df


def optional(df: DataFrame, predicates: Iterable[tuple[object, Column]]) -> DataFrame:
    """AND the predicates whose parameter was supplied: ``None`` and '' skip
    one, while 0 and '0' apply."""
    for value, predicate in predicates:
        if value is not None and value != "":
            df = df.where(predicate)
    return df


def missing_any(columns: Sequence[str]) -> Column:
    """True when any column is NULL, the empty string or numeric 0 (the
    required-field rule of the request handlers)."""
    out = F.lit(False)
    for c in columns:
        v = F.col(c)
        out = out | v.isNull() | (v.cast("string") == "") | F.coalesce(v.try_cast("double") == 0, F.lit(False))
    return out


def conflicts(rows: DataFrame, changes: DataFrame, keys: Sequence[str], id_col: str = "id") -> DataFrame:
    """Changes that share any unique key value with a row other than the one
    they change: one equi-join per key with an id residual (an OR join
    would pair every row with every change). Returns the conflicting
    changes' ``seq`` and the key that clashed."""
    parts = []
    for k in keys:
        taken = rows.where(F.col(k).isNotNull()).select(F.col(k).alias("_v"), F.col(id_col).alias("_holder"))
        hit = (changes.where(F.col(k).isNotNull()).join(taken, F.col(k) == F.col("_v"))
               .where(F.col("_holder") != F.col(id_col)).select("seq", F.lit(k).alias("key")))
        parts.append(hit)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
