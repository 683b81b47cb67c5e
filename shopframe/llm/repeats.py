"""Repeated stretches of text, by distributed prefix doubling.

Every position of every text starts with a rank for its first ``length / 2`` tokens: a 64-bit rolling
fingerprint. Positions whose rank is unique in the corpus can't start a repeated window and drop out;
the rest are ranked again by the pair (rank here, rank ``length / 2`` tokens on), which covers the
whole window. Two measures keep the first round small:

* Only one position per window takes part: the one with the smallest rank among the window's first
  halves. Equal windows choose equal positions wherever they stand, so no repeat is missed.
* Consecutive windows that choose the same position form a run. If a whole run occurs twice, all its
  windows do, and only its first copy stands for it in the second round.

Grouping by a rank aggregates before the shuffle, and joins on ranks may be split by adaptive
execution, so a passage that a third of all documents share doesn't meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shopframe.llm.storage import settled

#: Windows handled at once; longer texts go block by block.
BLOCK = 1 << 18
_POSITION = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, made longer on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            n = max(n, 2 * len(cls.up))
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Fingerprints:
    """Fingerprints of any stretch of a token sequence in constant time."""

    def __init__(self, tokens: np.ndarray):
        _Powers.reach(len(tokens) + 1)
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * _Powers.up[: len(tokens)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _Powers.down[start] + (end - start).astype(np.uint64))


def tokens_of(text: bytes, unit: str) -> np.ndarray:
    """One number per byte, or per word between ASCII white space."""
    if unit == "bytes":
        return _BYTE_VALUES[np.frombuffer(text, np.uint8)]
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) | np.uint64(1)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, from running minima of blocks."""
    n = len(x) - width + 1
    blocks = np.concatenate([x, np.full(-len(x) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def runs(tokens: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows that choose the same position: first window, number of windows, rank of the chosen
    half window, fingerprint of the run's whole stretch."""
    half = length // 2
    for low in range(0, len(tokens) - length + 1, BLOCK):
        part = tokens[low : low + BLOCK + length - 1]
        marks = Fingerprints(part)
        at = np.arange(len(part) - half + 1)
        ranks = marks.of(at, at + half)
        chosen = _sliding_min((ranks & ~_POSITION) | at.astype(np.uint64), length - half + 1) & _POSITION
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        end = np.append(first[1:], len(chosen))
        yield first + low, end - first, ranks[chosen[first].astype(np.int64)], marks.of(first, end - 1 + length)


def _texts(batch: pa.RecordBatch, column: int = 1) -> Iterator[tuple[int, bytes]]:
    for i, text in enumerate(batch.column(column)):
        yield i, text.as_py() or b""


def _rows(batch: pa.RecordBatch, schema: pa.Schema, found: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of (key of the batch's row i, arrays...) from per-row arrays."""
    if found:
        index = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
        columns = [np.concatenate(c) for c in list(zip(*found))[1:]]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(index))]
            + [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(f.type)
               for c, f in zip(columns, list(schema)[1:])], schema=schema)


def _arrow(df: DataFrame, key: str, **fields: pa.DataType) -> tuple[pa.Schema, str]:
    """Schema of rows that carry ``key`` and ``fields``, for Arrow and for Spark."""
    names = {pa.int64(): "bigint", pa.int32(): "int"}
    kind = df.schema[key].dataType
    return (pa.schema([("key", to_arrow_type(kind)), *fields.items()]),
            ", ".join([f"key {kind.simpleString()}", *(f"{n} {names[t]}" for n, t in fields.items())]))


def repeated_windows(docs: DataFrame, key: str, text: str, unit: str, length: int, keep_first: bool) -> DataFrame:
    """Runs of windows of ``length`` tokens that occur elsewhere in the corpus.

    ``unit`` is ``bytes`` or ``words``. One row per run: ``key``, ``start`` (first token) and ``windows`` (how
    many consecutive windows). With ``keep_first`` the earliest occurrence of a window, by key and start, is
    not reported; without it, every occurrence is. ``key`` must be unique and not null. Null and short texts
    have no window.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    schema, ddl = _arrow(texts, "key", start=pa.int32(), windows=pa.int32(), rank=pa.int64(), stretch=pa.int64())

    def first_round(batches):
        for batch in batches:
            found, size = [], 0
            for i, body in _texts(batch):
                for run in runs(tokens_of(body, unit), length):
                    found.append((i, *run))
                    size += len(run[0])
                if size > BLOCK:
                    yield from _rows(batch, schema, found)
                    found, size = [], 0
            yield from _rows(batch, schema, found)

    place = F.struct("key", "start")
    found = texts.mapInArrow(first_round, ddl)
    shared = (found.groupBy("rank").agg(F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("mixed"))
              .where("n > 1").drop("n"))
    met = settled(found.join(shared, "rank"))
    whole = met.groupBy("rank", "stretch").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    judged = settled(met.join(whole, ["rank", "stretch"]).select(
        "key", "start", "windows", _repeats(place, keep_first).alias("repeats"),
        (F.col("mixed") & (F.col("first") == place)).alias("open")))

    wanted = judged.where("open").groupBy("key").agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    schema2, ddl2 = _arrow(texts, "key", start=pa.int32(), rank=pa.int64())

    def second_round(batches):
        for batch in batches:
            found, size = [], 0
            for i, body in _texts(batch):
                tokens = tokens_of(body, unit)
                for begin, many in zip(batch.column(2)[i].as_py(), batch.column(3)[i].as_py()):
                    for low in range(0, many, BLOCK):
                        at = np.arange(min(BLOCK, many - low))
                        start = begin + low
                        marks = Fingerprints(tokens[start : start + len(at) + length - 1])
                        found.append((i, at + start, _paired(marks, at, length)))
                        size += len(at)
                if size > BLOCK:
                    yield from _rows(batch, schema2, found)
                    found, size = [], 0
            yield from _rows(batch, schema2, found)

    windows = texts.join(wanted, "key").mapInArrow(second_round, ddl2)
    again = (windows.groupBy("rank").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
             .where("copies > 1"))
    single = windows.join(again, "rank").where(_repeats(place, keep_first)).select(
        "key", "start", F.lit(1).alias("windows"))
    return judged.where("repeats").select("key", "start", "windows").unionByName(single)


def _paired(marks: Fingerprints, at: np.ndarray, length: int) -> np.ndarray:
    """Ranks of whole windows, from the ranks of their two overlapping or adjoining halves."""
    half = (length + 1) // 2
    return _mixed(marks.of(at, at + half) * np.uint64(_BASE) + marks.of(at + length - half, at + length))


def _repeats(place: Column, keep_first: bool) -> Column:
    return (F.col("copies") > 1) & (F.col("first") != place) if keep_first else F.col("copies") > 1


def covered(size: int, starts: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` tokens lie in a reported window."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(starts + windows + length - 1, minlength=size + 1)
    return np.cumsum(edges[:-1]) > 0


def removal(docs: DataFrame, key: str, text: str, unit: str, length: int, keep_first: bool, cut, result: str,
            schema: pa.Schema) -> DataFrame:
    """Join every text with its repeated windows and let ``cut(text, starts, windows)`` make the result's
    columns; without repeats the two arrays are None.

    Different texts may share a key. They are then told apart by a hash of the text, and the one with the lower hash counts
    as the earlier. Where keys are unique they stay as they are, as they make up much of what is shuffled.
    """
    if docs.groupBy(key).count().where("count > 1").isEmpty():
        return _removal(docs, key, text, unit, length, keep_first, cut, result, schema)
    apart = docs.select(F.struct(F.col(key).alias("own"), F.xxhash64(text).alias("mark")).alias("key"), F.col(text).alias("text"))
    found = _removal(apart, "key", "text", unit, length, keep_first, cut, result, schema)
    return found.select(F.col("key.own").alias(key), *schema.names)


def _removal(docs: DataFrame, key: str, text: str, unit: str, length: int, keep_first: bool, cut, result: str,
             schema: pa.Schema) -> DataFrame:
    spans = settled(repeated_windows(docs, key, text, unit, length, keep_first))
    per_text = spans.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    kind = docs.schema[key].dataType.simpleString()

    def apply(batches):
        for batch in batches:
            starts, windows = batch.column(2), batch.column(3)
            rows, size, low = [], 0, 0
            for i, body in _texts(batch):
                found = (x[i].values.to_numpy() if x[i].is_valid else None for x in (starts, windows))
                rows.append(cut(body, *found))
                size += len(body)
                if size > 16 * BLOCK or i == batch.num_rows - 1:
                    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, len(rows)), *columns],
                                                     names=["key", *schema.names])
                    rows, size, low = [], 0, i + 1

    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return texts.join(per_text, "key", "left").mapInArrow(apply, f"key {kind}, {result}").withColumnRenamed("key", key)
