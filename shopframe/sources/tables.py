"""Typed reads and writes of the shop tables."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema (no inference)."""
    schema = schemas.ALL_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Shop:
    """Lazy accessor for the tables of one snapshot folder.

    ``Shop(spark, root).products`` reads ``root/products.parquet`` with its
    declared schema. Reads are cheap plan nodes; nothing is scanned until an
    action runs, and Catalyst prunes columns and pushes filters to the scan.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        from shopframe.session import accept_repeated_keys, ensure_checkpoint_dir

        # Jobs checkpoint intermediate results in the session's shared folder.
        ensure_checkpoint_dir(spark)
        accept_repeated_keys(spark)
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def with_tables(self, **tables: DataFrame) -> "Shop":
        """A copy in which some tables are replaced, e.g. by a job's output."""
        merged = dict(self._cache)
        merged.update(tables)
        return Shop(self.spark, self.root, merged)

    def after(self, target: str) -> "Shop":
        """The snapshot that a change job's written result leads to: tables it replaced, and new rows it added."""
        tables = {}
        for name, schema in schemas.ALL_TABLES.items():
            replaced = read_if_present(self.spark, os.path.join(target, "tables", name), schema)
            new = read_if_present(self.spark, os.path.join(target, "added", name), schema)
            if replaced is not None:
                tables[name] = replaced
            elif new is not None:
                tables[name] = self.table(name).unionByName(new)
        return self.with_tables(**tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL_TABLES:
            raise AttributeError(name)
        return self.table(name)


def read_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read Parquet at ``path`` (any file system URI), or None when nothing is there."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a typed table as Parquet."""
    df.write.mode(mode).parquet(path)


def export_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as JSON lines keeping null fields as JSON null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.ALL_TABLES[name])


def max_id(df: DataFrame, column: str = "id"):
    """The table's largest id (0 when empty) as a scalar-subquery column."""
    return df.select(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def create_tables(spark: SparkSession, location: str, names=None) -> list[str]:
    """Create, as empty typed Parquet tables, whichever of the named tables
    (all shop tables by default) do not exist under ``location``; existing
    tables are left alone. Returns the names created."""
    created = []
    for name in names or [n for n in schemas.ALL_TABLES if not n.endswith("_requests")]:
        path = table_path(location, name)
        if read_if_present(spark, path) is not None:
            continue
        empty_table(spark, name).write.mode("ignore").parquet(path)
        created.append(name)
    return created
