"""Near-duplicates by SimHash: 64-bit fingerprints, linked within a Hamming distance by a self-join of
binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.columns import add_columns
from shopframe.llm.components import connected_components
from shopframe.llm.storage import settled

#: Node pairs held at once while a trie is joined with itself.
FRONTIER = 1 << 18


def fingerprint_of(text: bytes, words: int) -> int:
    """Majority bits of the hashes of all shingles of ``words`` words, repeats included; 0 without words."""
    parts = text.lower().split()
    if not parts:
        return 0
    body = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    last = ends[words - 1 :] if len(parts) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(body[a:b], 42) for a, b in zip(starts[:n].tolist(), last.tolist())], np.uint64, n)
    ones = np.zeros(64, np.int64)
    for low in range(0, n, 1 << 16):
        part = hashes[low : low + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text: str = "text", words: int = 4) -> DataFrame:
    """Add the ``fingerprint`` (bigint) of every text. Only ASCII letters are lower-cased and only ASCII white space
    separates words. A null or empty text has fingerprint 0."""
    return add_columns(docs, text, "binary", "fingerprint bigint",
                       lambda texts: [(fingerprint_of(t or b"", words),) for t in texts])


def _unite(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked elements the smallest label of their group; labels are elements that label themselves."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := label[label], label):
            label[:] = further


def join_tries(marks: np.ndarray, tops: np.ndarray, distance: int) -> np.ndarray:
    """Groups of fingerprints linked within ``distance`` bits, inside each top node.

    ``marks`` are distinct within a node and sorted by (node, fingerprint), so every trie node is a range.
    ``tops`` holds the first index of each node and the total length. Returns for each fingerprint the first
    index of its group. Pairs of nodes are split bit by bit; a pair ends when its differing bits exceed the
    distance, or when both nodes already lie in one and the same group.
    """
    label = np.arange(len(marks))
    ones = np.zeros((65, len(marks) + 1), np.int32)
    for bit in range(64):
        np.cumsum((marks >> np.uint64(63 - bit)) & np.uint64(1), out=ones[bit, 1:])
    for budget in sorted({min(1, distance), distance}):  # near links first: they let most other pairs end early
        start, end = tops[:-1], tops[1:]
        several = end - start > 1
        start, end = start[several], end[several]
        stack = [(0, np.stack([start, end, start, end, np.zeros_like(start)]))]
        while stack:
            bit, pairs = stack.pop()
            if pairs.shape[1] > FRONTIER:
                half = pairs.shape[1] // 2
                stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
                continue
            breaks = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])]) if len(label) else label
            a, b, c, d, used = pairs
            joined = (breaks[a] == breaks[b - 1]) & (breaks[c] == breaks[d - 1]) & (label[a] == label[c])
            pairs = pairs[:, ~joined]
            a, b, c, d, used = pairs
            single = (b - a == 1) & (d - c == 1)
            x, y = a[single], c[single]
            near = np.bitwise_count(marks[x] ^ marks[y]) <= budget
            _unite(label, x[near], y[near])
            pairs = pairs[:, ~single]
            if bit == 64 or not pairs.shape[1]:
                continue
            a, b, c, d, used = pairs
            split = b - (ones[bit][b] - ones[bit][a])
            other = d - (ones[bit][d] - ones[bit][c])
            cross = a != c
            children = np.concatenate([
                np.stack([a, split, c, other, used]), np.stack([split, b, other, d, used]),
                np.stack([a, split, other, d, used + 1]), np.stack([split, b, c, other, used + 1])[:, cross]], 1)
            a, b, c, d, used = children
            stack.append((bit + 1, children[:, (b > a) & (d > c) & (used <= budget) & ((a != c) | (b - a > 1))]))
    return label


def near_links(marks: DataFrame, distance: int = 4) -> DataFrame:
    """Links that join all fingerprints within ``distance`` bits into the same components as all such pairs would.

    ``marks`` has distinct ``fingerprint`` values and a bigint ``leader`` for each; the result has leaders ``a``
    and ``b``. The 64 bits are cut into ``distance + 2`` blocks: two fingerprints in reach agree on at least two
    blocks, so they share the top node of at least one of the tries that start with a pair of blocks. Each top
    node is joined in one task; it holds distinct fingerprints only, copies don't add to it.
    """
    edges = np.linspace(0, 64, distance + 3).astype(int)
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tries = marks.select("leader", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("trie"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("top"))
        for i, m in enumerate(signed)])).alias("node")).select("leader", "fingerprint", "node.*")

    def join(batches) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def links(table: pa.Table) -> pa.RecordBatch:
            leader, mark, trie, top = (table.column(i).to_numpy() for i in range(4))
            change = np.flatnonzero((trie[1:] != trie[:-1]) | (top[1:] != top[:-1])) + 1
            tops = np.concatenate([[0], change, [len(mark)]])
            order = np.lexsort((mark.view(np.uint64), np.repeat(np.arange(len(tops) - 1), np.diff(tops))))
            label = join_tries(mark.view(np.uint64)[order], tops, distance)
            linked = np.flatnonzero(label != np.arange(len(label)))
            return pa.RecordBatch.from_arrays([pa.array(leader[order][linked]), pa.array(leader[order][label[linked]])],
                                              ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            trie, top = held.column(2).to_numpy(), held.column(3).to_numpy()
            last = np.flatnonzero((trie != trie[-1]) | (top != top[-1]))
            if len(last):  # the last node may go on in the next batch
                yield links(held.slice(0, last[-1] + 1))
                held = held.slice(last[-1] + 1)
        if held is not None:
            yield links(held)

    return (tries.repartition("trie", "top").sortWithinPartitions("trie", "top")
            .mapInArrow(join, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                    distance: int = 4) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``distance`` differing bits.

    Returns one row per text: ``key`` (bigint), ``fingerprint`` (bigint) and ``component_id``, the smallest key
    of its group, its own if it has no near-duplicate. Null and empty texts have fingerprint 0 and are linked
    like any other; a text without a key has no group. Copies of a fingerprint count once in the search.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("node"), F.col(text).alias("text"))
    marked = settled(fingerprints(texts, "text", words).drop("text"))
    distinct = settled(marked.where("node is not null").groupBy("fingerprint").agg(F.min("node").alias("leader")))
    groups = connected_components(near_links(distinct, distance)).withColumnRenamed("node", "leader")
    grouped = distinct.join(groups, "leader", "left").select(
        "fingerprint", F.coalesce("component", "leader").alias("component_id"))
    return marked.join(grouped, "fingerprint", "left").select(
        F.col("node").alias(key), "fingerprint", F.when(F.col("node").isNotNull(), F.col("component_id")).alias("component_id"))
