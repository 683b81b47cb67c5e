"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session clock (timestamps are wall-clock
# values without a zone), adaptive execution with skew-join splitting, and ANSI
# mode left at its default so bad casts are caught by the try_ functions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "shopframe") -> SparkSession:
    """A session with the recommended settings, for tests and local runs."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def accept_repeated_keys(spark: SparkSession) -> None:
    """A JSON object may repeat a key, and the last value counts; without this setting Spark wouldn't parse it."""
    if spark.conf.get(REPEATED_KEYS) != "true":
        spark.conf.set(REPEATED_KEYS, "true")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A cluster names a shared folder in that setting and it is used as given.
    Where it is unset, a local session gets a fresh folder under the system
    temporary directory; any other session is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not named:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        named = tempfile.mkdtemp(prefix="shopframe-ckpt-")
    spark.sparkContext.setCheckpointDir(named)
    return spark.sparkContext.getCheckpointDir() or named


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for intermediate tables."""
    return os.path.join(ensure_checkpoint_dir(spark), *parts)
