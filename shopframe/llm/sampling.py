"""Bounded samples of labelled rows for fitting a model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.storage import settled


def labelled_sample(rows: DataFrame, key: str, label: str, each: int) -> DataFrame:
    """About ``each`` rows of every label value (all, where a label has fewer), picked by a hash of ``key``.

    Labels are few, such as languages. The sample doesn't depend on how the rows are partitioned.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30))
    picked = [(F.col(label) == F.lit(r[label])) & (place < int(min(1.0, each / r["count"]) * (1 << 30))) for r in counts]
    return settled(rows.where(reduce(lambda a, b: a | b, picked, F.lit(False))))
