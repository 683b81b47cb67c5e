"""The raw request log as a typed change log.

Every write request the server received is one row of ``api_requests``; a
redelivered copy repeats the row with the same ``seq``. Jobs pick the routes
they apply, keep one row per ``seq`` and read fields from the parsed body.
The route filter is applied before de-duplication so it reaches the Parquet
scan; copies are identical, so which copy is kept does not matter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions import body as jb
from shopframe.functions import paths

LOG_COLUMNS = ("seq", "ts", "route", "path", "actor_id", "actor_role", "ip", "body")


def distinct_requests(log: DataFrame, routes: Iterable[str] | None = None,
                      columns: Iterable[str] = LOG_COLUMNS, materialize: bool = True) -> DataFrame:
    """One row per ``seq`` for the given routes, with the parsed body ``v``.

    Adds ``v`` (VARIANT, NULL when the body is absent or does not parse),
    ``malformed`` (a body is present but is not one JSON object) and
    ``path_id`` (the integer after the last '/').

    Copies of a request are identical, so ``distinct`` over the projected
    columns removes them with a hash aggregate. A job reads its slice in
    several branches; with ``materialize`` the slice is checkpointed once
    so the log is scanned once per job.
    """
    df = log
    if routes is not None:
        df = df.where(F.col("route").isin(list(routes)))
    df = df.select(*columns).distinct()
    if materialize:
        df = df.checkpoint(eager=True)
    df = df.withColumn("v", jb.parse("body")).withColumn("malformed", ~jb.body_ok("body"))
    if "path" in df.columns:
        df = df.withColumn("path_id", paths.path_id("path"))
    return df


def ingest_requests(log: DataFrame) -> DataFrame:
    """The typed change log: one row per distinct request.

    Columns: seq, ts, route, actor_id, path_id, query_id, body_ok, reason.
    ``body_ok`` is true when the body is absent or one JSON object; otherwise
    ``reason`` is 'malformed'.
    """
    df = log.select("seq", "ts", "route", "actor_id", "path", "body").distinct()
    ok = jb.body_ok("body")
    return df.select(
        "seq", "ts", "route", "actor_id",
        paths.path_id("path").alias("path_id"),
        paths.query_id("path").alias("query_id"),
        ok.alias("body_ok"),
        F.when(~ok, F.lit("malformed")).alias("reason"),
    )


def quarantine(log: DataFrame) -> DataFrame:
    """Distinct requests whose body is not valid JSON, with the raw text."""
    df = log.select("seq", "ts", "route", "path", "body").distinct()
    return df.where(~jb.body_ok("body"))


def write_ingested(log: DataFrame, change_log_path: str, quarantine_path: str) -> None:
    """Write the typed change log and the quarantine of malformed bodies."""
    ingest_requests(log).write.mode("overwrite").parquet(change_log_path)
    quarantine(log).write.mode("overwrite").parquet(quarantine_path)


def read_changes(spark, path: str, schema, corrupt_column: str = "_corrupt_record") -> tuple[DataFrame, DataFrame]:
    """Load a JSON-lines change log with a declared schema.

    Returns (rows, set_aside): lines that do not parse are kept whole in
    ``corrupt_column`` and returned separately instead of failing the job.
    """
    from pyspark.sql import types as T

    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(corrupt_column, T.StringType(), True)])
    raw = (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", corrupt_column).json(path))
    raw = raw.checkpoint(eager=True)
    good = raw.where(F.col(corrupt_column).isNull()).drop(corrupt_column)
    bad = raw.where(F.col(corrupt_column).isNotNull()).select(corrupt_column)
    return good, bad
