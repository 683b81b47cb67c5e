"""Removal of word passages that an earlier text, or the same text earlier on, already has."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopframe.llm.repeats import covered, removal


def remove_earlier_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 20) -> DataFrame:
    """Cut every word that lies in a window of ``length`` words whose words also start earlier: in a text of
    smaller ``key``, or in the same text further left. The first copy of a passage stays.

    Words are what stands between ASCII white space. Returns one row per text: ``key``, ``kept`` (the words
    left, joined by one space), ``n_words`` and ``n_removed``. A null text has no words; texts under ``length``
    words keep all of them; other columns are ignored. Repeated rows count as one text: none is earlier than the other.
    Of different texts with the same ``key``, either may count as the earlier, whatever the order of rows.
    """

    def cut(body: bytes, starts: np.ndarray | None, windows: np.ndarray | None) -> tuple:
        words = body.split()
        if starts is None:
            return b" ".join(words).decode("utf-8", "replace"), len(words), 0
        gone = covered(len(words), starts, windows, length)
        kept = itertools.compress(words, (~gone).tolist())
        return b" ".join(kept).decode("utf-8", "replace"), len(words), int(gone.sum())

    return removal(docs, key, text, "words", length, True, cut, "kept string, n_words bigint, n_removed bigint",
                   pa.schema([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))
