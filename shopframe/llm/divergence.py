"""How far the sources of a language differ in their words, from a sparse matrix of sources and terms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.llm.storage import settled

_LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))
#: Different terms that a task counts before it passes them on.
HELD = 400_000
#: Terms whose columns of the matrix are compared at once.
COLUMNS = 4096
#: Pairs of quadrants that are followed down at once.
FRONTIER = 1 << 17
#: What all terms of a source share, in billionths.
WHOLE = 10 ** 9


def count_terms(docs: DataFrame, text: str, language: str, source: str) -> DataFrame:
    """``n`` occurrences of each ``term`` in a part of a source's texts, and the ``docs`` of that part that have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(lambda: (Counter(), Counter())), 0

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, origin), (total, having) in held.items():
                n = len(total)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * n, pa.string()), pa.array([origin] * n, pa.string()), pa.array(list(total), pa.binary()).cast(pa.string()),
                    pa.array(list(total.values()), pa.int64()), pa.array(list(map(having.__getitem__, total)), pa.int64())],
                    ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, origin, body in zip(*(c.to_pylist() for c in batch.columns)):
                total, having = held[lang, origin]
                words = body.translate(_LETTERS).split()
                size -= len(total)
                total.update(words)
                having.update(set(words))
                size += len(total)
                if size > HELD:
                    yield from passed_on()
                    held.clear()
                    size = 0
        yield from passed_on()

    plain = lambda column, kind: F.coalesce(F.col(column).cast("string"), F.lit("")).cast(kind)
    return docs.select(plain(language, "string").alias("lang"), plain(source, "string").alias("source"), plain(text, "binary").alias("text")
                       ).mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")


def shares(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(WHOLE * (count + 2) / total), exact for totals below 9e13."""
    first, rest = np.divmod((count + 2) * 10 ** 4, total)
    return 1 + first * 10 ** 5 + rest * 10 ** 5 // total


def differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def joint_cells(held: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For a boolean matrix of sources and terms, all (source, other source, term) where at least one has the term.

    The matrix is cut into squares, and each square is a tree of quadrants that are marked if anything is in them. Pairs
    of quadrants that cover the same terms are followed down together; a pair without a mark ends there, unvisited.
    """
    rows, columns = held.shape
    levels = max(1, (rows - 1).bit_length())
    side = 1 << levels
    squares = -(-columns // side)
    padded = np.zeros((side, squares * side), bool)
    padded[:rows, :columns] = held
    marks = [padded.reshape(side, squares, side).transpose(1, 0, 2)]
    for _ in range(levels):
        half = marks[-1].shape[1] // 2
        marks.append(marks[-1].reshape(squares, half, 2, half, 2).any((2, 4)))
    start = np.arange(squares)
    open_pairs = [(levels, start, *[np.zeros(squares, np.int64)] * 3)]
    while open_pairs:
        level, square, a, b, c = open_pairs.pop()
        some = marks[level][square, a, c] | marks[level][square, b, c]
        square, a, b, c = square[some], a[some], b[some], c[some]
        if not level:
            apart = a < b
            yield a[apart], b[apart], (square * side + c)[apart]
            continue
        for low in range(0, len(square), FRONTIER):
            some = slice(low, low + FRONTIER)
            new = np.repeat(square[some], 8)
            below = [np.repeat(2 * x[some], 8) + np.tile(bit, len(new) // 8) for x, bit in (
                (a, [0, 0, 0, 0, 1, 1, 1, 1]), (b, [0, 0, 1, 1, 0, 0, 1, 1]), (c, [0, 1] * 4))]
            useful = (below[0] <= below[1]) & (below[1] << level - 1 < rows)
            open_pairs.append((level - 1, new[useful], *(x[useful] for x in below)))


def audit_sources(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source", least_docs: int = 10,
                  top: int = 10) -> DataFrame:
    """Compare the sources of each language by how often they use each term, and list the terms that set each apart.

    Terms are runs of letters, A-Z in lower case; a language keeps those in at least ``least_docs`` of its texts. With V
    kept terms and N occurrences of them, a term that occurs n times has the share 1 + floor(1e9 (n + 2) / (N + 2 V)).
    Two shares differ by floor((p - q)^2 / (p + q)).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. Part ``pair`` gives the differences from every
    other source of the language, summed over all kept terms. Part ``term`` gives the ``top`` terms that the source has
    more of than its language, by their difference. Ranks start from 1, largest value first, ties by item. Nulls count as
    empty strings; sources without terms are compared like others.

    The list of sources goes to all tasks: the result has a row for every two of them, so it is small next to that. Terms
    that neither source of a pair has all differ by the same, so they are counted, not visited.
    """
    spark = docs.sparkSession
    terms = (count_terms(docs, text, language, source).repartition("lang", "term").groupBy("lang", "term", "source")
             .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).groupBy("lang", "term")
             .agg(F.sum("docs").alias("docs"), F.collect_list("source").alias("sources"), F.collect_list("n").alias("counts")))
    terms = settled(terms.where(F.col("docs") >= least_docs).drop("docs"))
    named = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    used = terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("one")).groupBy("lang", F.col("one.sources").alias("source"))
    groups = (docs.select(named(language).alias("lang"), named(source).alias("source")).distinct()
              .join(used.agg(F.sum("one.counts").alias("n")), ["lang", "source"], "left").na.fill(0, ["n"]).orderBy("lang", "source").collect())
    kept = {r["lang"]: r["count"] for r in terms.groupBy("lang").count().collect()}
    of: dict[str, list] = defaultdict(list)
    for r in groups:
        of[r["lang"]].append((r["source"], r["n"]))
    totals = {lang: np.array([n for _, n in found]) + 2 * kept.get(lang, 0) for lang, found in of.items()}
    places = {lang: {name: i for i, (name, _) in enumerate(found)} for lang, found in of.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in sorted(set(langs.tolist())):
                chosen = batch.filter(pa.array(langs == lang)).sort_by("term")
                place, total = places[lang], totals[lang]
                value, seen = sums.setdefault(lang, np.zeros((2, len(place) ** 2), np.int64))
                for low in range(0, chosen.num_rows, COLUMNS):
                    part = chosen.slice(low, COLUMNS)
                    sources = part.column(2)
                    column = np.repeat(np.arange(part.num_rows), pc.list_value_length(sources).to_numpy())
                    row = np.array([place[name] for name in sources.flatten().to_pylist()])
                    counts = np.zeros((len(place), part.num_rows), np.int64)
                    counts[row, column] = part.column(3).flatten().to_numpy()
                    p = shares(counts, total[:, None])
                    order = np.argsort(-(counts > 0).sum(0), kind="stable")  # rare terms side by side leave quadrants empty
                    for a, b, c in joint_cells(counts[:, order] > 0):
                        pair = a * len(place) + b
                        np.add.at(value, pair, differences(p[a, order[c]], p[b, order[c]]))
                        seen += np.bincount(pair, minlength=len(seen))
                    whole = shares(counts.sum(0), int(total.sum()) - 2 * kept[lang] * (len(place) - 1))
                    more = np.where((counts > 0) & (p > whole), differences(p, whole), -1)
                    first = np.argsort(-more, 1, kind="stable")[:, :top]
                    at, i = np.nonzero(np.take_along_axis(more, first, 1) >= 0)
                    names = part.column(1).take(pa.array(first[at, i]))
                    yield _rows(lang, at, names, np.full(len(at), -1), more[at, first[at, i]], np.zeros(len(at), np.int64))
        for lang, (value, seen) in sums.items():
            pair = np.flatnonzero(seen)
            a, b = np.divmod(pair, len(places[lang]))
            yield _rows(lang, a, pa.nulls(len(a), pa.string()), b, value[pair], seen[pair])

    found = settled(terms.select("lang", "term", "sources", "counts").mapInArrow(
        compare, "lang string, a int, term string, b int, value bigint, seen bigint"))
    # a source's share of a term that it doesn't have
    rest = [(lang, i, name, int(shares(np.int64(0), totals[lang][i])) if kept.get(lang) else 1, kept.get(lang, 0))
            for lang, names in of.items() for i, (name, _) in enumerate(names)]
    known = spark.createDataFrame(rest, "lang string, i int, source string, absent bigint, kept bigint")
    one, other = (known.select("lang", F.col("i").alias(at), F.col("source").alias(f"source_{at}"), F.col("absent").alias(f"absent_{at}"), *more)
                  for at, more in (("a", ["kept"]), ("b", [])))
    sums = found.where("term is null").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    pairs = one.join(other, "lang").where("a < b").join(sums, ["lang", "a", "b"], "left").na.fill(0, ["value", "seen"]).withColumn(
        "value", F.expr("value + (kept - seen) * ((absent_a - absent_b) * (absent_a - absent_b) div (absent_a + absent_b))"))
    both = F.explode(F.array(*(F.struct(F.col(f"source_{x}").alias("source"), F.col(f"source_{y}").alias("item")) for x, y in ("ab", "ba"))))
    pairs = pairs.select("lang", both.alias("one"), "value").select("lang", "one.source", F.lit("pair").alias("part"), "one.item", "value")
    apart = found.where("term is not null").join(known.select("lang", F.col("i").alias("a"), "source"), ["lang", "a"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), F.asc("item"))).alias("rank")
    return pairs.select("*", rank).unionByName(apart.select("*", rank).where(F.col("rank") <= top))


def _rows(lang: str, a: np.ndarray, term: pa.Array, b: np.ndarray, value: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), term, pa.array(b, pa.int32()),
                                       pa.array(value, pa.int64()), pa.array(seen, pa.int64())], ["lang", "a", "term", "b", "value", "seen"])
