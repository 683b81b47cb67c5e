"""Importance resampling: draw the texts that are likeliest under a target's words rather than the corpus's own."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.columns import add_columns
from shopframe.llm.decontaminate import normal_words
from shopframe.llm.storage import settled
from shopframe.operators.ordering import global_position

#: Features whose bucket a worker remembers.
REMEMBERED = 1 << 20


class _Buckets(dict):
    """The bucket of each feature, computed when it is first met."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = found = zlib.crc32(feature) % self.buckets
        return found

    def of(self, words: list[bytes], longest: int) -> np.ndarray:
        """The buckets of all runs of 1 to ``longest`` words."""
        runs = [words, *(map(b" ".join, zip(*(words[i:] for i in range(n)))) for n in range(2, longest + 1))]
        return np.fromiter((self[feature] for run in runs for feature in run), np.int64)


def feature_counts(texts: DataFrame, text: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task sends one number per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for body in batch.column(0):
                total += np.bincount(known.of(normal_words(body.as_py() or b""), longest), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held], pa.int64())], ["bucket", "n"])

    found = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in found.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 10, least_words: int = 20,
             longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the texts of at least ``least_words`` words, without replacement, so that their words come
    to be spread like those of ``target``.

    Features are runs of 1 to ``longest`` words in lower case (A-Z), hashed into ``buckets``. A text's ``weight`` is the
    sum over its features of how much likelier the target has them, in thousandths of a natural logarithm; ``score`` adds
    Gumbel noise that depends on ``seed`` and ``key`` only. The highest scores are drawn, ties to smaller keys.

    Returns one row per text: ``key``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1; null if not drawn).
    Null texts have no words. Rows that repeat a key are drawn each for themselves. Other columns are ignored.
    """
    own, wanted = (feature_counts(df, text, buckets, longest) for df in (docs, target))
    size, goal = float(own.sum() + buckets), float(wanted.sum() + buckets)
    gains = np.array([math.floor(1000 * math.log((t + 1) * size / ((s + 1) * goal))) for s, t in zip(own.tolist(), wanted.tolist())])

    def weigh(bodies: list) -> Iterator[tuple]:
        known = _Buckets(buckets)
        for body in bodies:
            words = normal_words(body or b"")
            features = known.of(words, longest)
            yield len(words), len(features), int(gains[features].sum())

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    weighed = add_columns(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", "binary",
                          "n_words bigint, n_features bigint, weight bigint", weigh).drop("text").withColumnRenamed("key", key)
    scored = settled(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))
    fit = scored.where(F.col("n_words") >= least_words)
    order = [F.desc("score"), F.asc_nulls_first(key)]
    columns = [key, "n_features", "weight", "score"]
    want = fit.count() * percent // 100
    if not want:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    last = cutoff(fit, "score", order, want)
    above = (F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & _up_to(key, last[key]))
    drawn = F.coalesce((F.col("n_words") >= least_words) & above, F.lit(False))
    ranked = global_position(scored.where(drawn).select(*columns), order, "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= want, F.col("rank")))  # rows that repeat the last key
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("bigint").alias("rank")))


def _up_to(key: str, last) -> Column:
    return F.col(key).isNull() if last is None else F.col(key).isNull() | (F.col(key) <= F.lit(last))


def cutoff(rows: DataFrame, score: str, order: list[Column], want: int, accuracy: int = 1000):
    """The ``want``-th row in ``order``, which starts with the highest ``score``; there are at least as many rows.

    A quantile sketch gives a narrow range of scores around it. Exact counts of the rows above and down to the range
    tell whether the row is inside; if not, the range is widened. Only the rows inside are sorted.
    """
    share, margin = 1 - want / rows.count(), 2 / accuracy
    while True:
        ends = [max(0.0, share - margin), min(1.0, share + margin)]
        low, high = rows.agg(F.percentile_approx(score, ends, accuracy)).first()[0]
        low, high = low if ends[0] else None, high if ends[1] < 1 else None
        over = F.lit(False) if high is None else F.col(score) > high
        reached = F.lit(True) if low is None else F.col(score) >= low
        above, down_to = rows.agg(F.count_if(over), F.count_if(reached)).first()
        if above < want <= down_to:
            inside = global_position(rows.where(reached & ~over), order, "place")
            return inside.where(F.col("place") == want - above).first()
        margin *= 4
