"""Adding columns that Python computes from one text column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Bytes of a batch that are converted at once, about.
PIECE = 4 << 20


def add_columns(df: DataFrame, source: str, kind: str, added: str, convert: Callable[[list], Iterable[tuple]]) -> DataFrame:
    """Add the columns of the DDL string ``added``. ``convert`` gets a list of values of ``source``, cast to
    ``kind``, and gives a tuple for each. All other columns stay; those with an added name are replaced."""
    new = StructType.fromDDL(added)
    types = [to_arrow_type(f.dataType) for f in new]
    kept = [c for c in df.columns if c not in new.names]
    names = [f"c{i}" for i in range(len(kept))]

    def apply(batches):
        for whole in batches:
            step = max(1, whole.num_rows * PIECE // max(1, whole.nbytes))
            for low in range(0, max(1, whole.num_rows), step):
                batch = whole.slice(low, step)
                columns = list(zip(*convert(batch.column(0).to_pylist()))) or [()] * len(types)
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *(pa.array(c, t) for c, t in zip(columns, types))],
                                                 [*names, *new.names])

    ddl = StructType()
    for name, column in zip(names, kept):
        ddl.add(name, df.schema[column].dataType)
    for field in new:
        ddl.add(field.name, field.dataType)
    return df.select(F.col(f"`{source}`").cast(kind).alias("source"),
                     *(F.col(f"`{c}`").alias(n) for c, n in zip(kept, names))).mapInArrow(apply, ddl).toDF(*kept, *new.names)
