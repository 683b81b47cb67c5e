"""Removal of byte strings that occur more than once, by distributed prefix doubling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopframe.llm.repeats import covered, removal


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts anywhere else, in the same
    text or another.

    Returns one row per text: ``key``, ``kept`` (the remaining bytes), ``n_bytes`` and ``removed`` (the maximal
    removed byte ranges, end exclusive). Strings are judged on the input, so all their copies go. A null text
    counts as empty; empty and short texts stay as they are; exact copies of a long text are emptied, also if they share
    their ``key``; other columns are ignored.
    """

    def cut(body: bytes, starts: np.ndarray | None, windows: np.ndarray | None) -> tuple:
        if starts is None:
            return body, len(body), []
        gone = covered(len(body), starts, windows, length)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        spans = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
        return np.frombuffer(body, np.uint8)[~gone].tobytes(), len(body), spans

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return removal(docs, key, text, "bytes", length, False, cut,
                   "kept binary, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>",
                   pa.schema([("kept", pa.binary()), ("n_bytes", pa.int64()), ("removed", span)]))
