"""Benchmark passages in training text, found by one Aho-Corasick automaton."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.columns import add_columns
from shopframe.llm.storage import settled
from shopframe.llm.workers import once_per_worker

#: Bytes of the patterns that one automaton holds, about; in a worker it takes some fifty times as many.
MOST_BYTES = 8 << 20
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMAL = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def normal_words(text: bytes) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_NORMAL).split()


def _automaton(patterns: dict[str, tuple[int, list]]) -> ahocorasick.Automaton | None:
    if not patterns:
        return None
    made = ahocorasick.Automaton()
    for pattern, value in patterns.items():
        made.add_word(pattern, value)
    made.make_automaton()
    return made


def _patterns(items: DataFrame, item: str, text: str, window: int) -> Iterator[dict[str, tuple[int, list]]]:
    """Each run of ``window`` item words, between blanks, with its number of words and the items that have it; in parts
    of about ``MOST_BYTES``, at least one."""
    found: dict[str, tuple[int, list]] = {}
    size = 0
    for row in items.select(item, F.col(text).cast("binary").alias("text")).dropna(subset=[item]).toLocalIterator():
        words = normal_words(row["text"] or b"")
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            name = f" {b' '.join(part).decode('latin-1')} "
            size += 0 if name in found else len(name)
            ids = found.setdefault(name, (len(part), []))[1]
            if row[item] not in ids:
                ids.append(row[item])
            if size >= MOST_BYTES:
                yield found
                found, size = {}, 0
    yield found


def find_benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text",
                            item: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Find every run of ``window`` words that a text shares with a benchmark item.

    An item of fewer words is one run. Case, punctuation and spacing don't matter. Adds to each text
    ``n_words``, ``n_hit`` (words inside a shared run), ``items`` (their ids, sorted) and ``spans`` (the
    runs in the original text, as code points, end exclusive; overlapping runs are merged). Null texts and items
    have no words; repeated items are all listed.

    All patterns of a usual benchmark fit one automaton, and the texts are scanned once. Larger ones are split: the texts
    are scanned once for each part, so that no worker holds more than ``MOST_BYTES`` of patterns.
    """
    parts = _patterns(items, item, item_text, window)
    run = "array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>"
    found = _scan(docs, text, next(parts), f"n_words bigint, _runs {run}, items array<{items.schema[item].dataType.simpleString()}>")
    for part in parts:
        found = settled(found.withColumnsRenamed({"_runs": "_runs_before", "items": "_items_before"}))
        found = _scan(found, text, part, f"n_words bigint, _runs {run}, items {found.schema['_items_before'].dataType.simpleString()}")
        found = found.withColumn("items", F.array_sort(F.array_union("_items_before", "items"))).withColumn("_both", F.concat("_runs_before", "_runs"))
        found = add_columns(found, "_both", run, f"_runs {run}", lambda texts: [(_merged(runs),) for runs in texts]).drop(
            "_both", "_runs_before", "_items_before")
    length = F.aggregate("_runs", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"])
    spans = F.transform("_runs", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end")))
    return found.withColumns({"n_hit": length, "spans": spans}).select(
        *(f"`{c}`" for c in docs.columns if c not in ("n_words", "n_hit", "items", "spans")), "n_words", "n_hit", "items", "spans")


def _merged(runs: list[dict]) -> list[dict]:
    """Runs of one text without overlaps; runs that touch become one."""
    out: list[dict] = []
    for one in sorted(runs, key=lambda r: r["first"]):
        if out and one["first"] <= out[-1]["last"]:
            if one["last"] > out[-1]["last"]:
                out[-1] = {**out[-1], "last": one["last"], "end": one["end"]}
        else:
            out.append(one)
    return out


def _scan(docs: DataFrame, text: str, part: dict[str, tuple[int, list]], added: str) -> DataFrame:
    """Scan the texts for the patterns of one automaton."""
    patterns = docs.sparkSession.sparkContext.broadcast(part)
    name = f"benchmark {uuid.uuid4().hex}"

    def scan(body: bytes, made: ahocorasick.Automaton | None) -> tuple:
        words = normal_words(body)
        if not words or made is None:
            return len(words), [], []
        found = list(made.iter(f" {b' '.join(words).decode('latin-1')} "))
        if not found:
            return len(words), [], []
        ends = np.fromiter(accumulate(len(w) + 1 for w in words), np.int64, len(words))
        last = np.searchsorted(ends, [end for end, _ in found])
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, last + 1, -1)
        np.add.at(edges, last + 1 - [n for _, (n, _) in found], 1)
        hit = np.cumsum(edges[:-1]) > 0
        turns = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2).tolist()
        places = [m.span() for m in _WORD.finditer(body)]
        letters = np.concatenate([[0], np.cumsum((np.frombuffer(body, np.uint8) & 0xC0) != 0x80)])
        runs = [{"first": a, "last": b, "start": int(letters[places[a][0]]), "end": int(letters[places[b - 1][1]])} for a, b in turns]
        return len(words), runs, sorted({i for _, (_, ids) in found for i in ids})

    def convert(texts: list) -> list[tuple]:
        made = once_per_worker(name, lambda: _automaton(patterns.value))
        return [scan(t or b"", made) for t in texts]

    return add_columns(docs, text, "binary", added, convert)
