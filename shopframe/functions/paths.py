"""Ids carried in request paths and query strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digits_to_long(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))


def path_id(path: Column | str) -> Column:
    """The integer after the last '/' of the path, ignoring any query string."""
    p = F.col(path) if isinstance(path, str) else path
    seg = F.regexp_extract(F.regexp_replace(p, r"\?.*$", ""), r"([^/]*)$", 1)
    return _digits_to_long(seg)


def query_id(path: Column | str, name: str = "id") -> Column:
    """The integer value of a query-string parameter, else NULL."""
    p = F.col(path) if isinstance(path, str) else path
    value = F.regexp_extract(p, r"[?&]" + name + r"=([^&#]*)", 1)
    return F.when(p.contains("?"), _digits_to_long(value))


def segment_after(path: Column | str, prefix: str) -> Column:
    """The path text after ``prefix`` up to any query string (NULL if absent)."""
    p = F.col(path) if isinstance(path, str) else path
    bare = F.regexp_replace(p, r"\?.*$", "")
    return F.when(bare.startswith(prefix), F.substr(bare, F.lit(len(prefix) + 1)))
