"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import gc
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from shopframe.session import scratch_path


def settled(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs at most the running step. It also lets go of the step's shuffle
    files, so a job of several steps needs the disk of its largest step, not of all of them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "llm", uuid.uuid4().hex)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    del df
    _release_shuffles(spark)
    return table


def _release_shuffles(spark: SparkSession) -> None:
    """Spark deletes shuffle files once the driver's JVM has collected their handles, which may be long after their
    last use. Ask for a collection now, and again once the listeners have let go of the finished query."""
    gc.collect()
    for pause in (0.3, 0):
        spark.sparkContext._jvm.System.gc()
        time.sleep(pause)
