"""Approximate nearest neighbours by inner product, in a hierarchical k-means tree searched best bin first."""

from __future__ import annotations

import heapq
import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.llm.storage import settled

#: Vectors that the tree is fitted on, at most about.
SAMPLE = 20_000
#: Queries that the number of visited leaves is calibrated on, at most about.
TRIALS = 200
#: Children of a node.
BRANCHES = 8
#: Sampled vectors that each leaf is fitted on.
PER_LEAF = 16
#: Vectors of a leaf, and queries, that are compared at once.
BLOCK = 1024


def _numbered(children: list[list[int]]) -> list[int]:
    """A running number for each leaf, -1 for inner nodes."""
    ends = iter(range(len(children)))
    return [next(ends) if not c else -1 for c in children]


@dataclass
class Tree:
    """Nodes of a k-means tree: centre, children, and the leaf's number or -1."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int]

    @classmethod
    def fit(cls, points: np.ndarray, leaves: int) -> Tree:
        """Split the largest node into ``BRANCHES`` clusters again and again until there are ``leaves`` leaves."""
        rng = np.random.default_rng(7)
        centres, children = [points.mean(0)], [[]]
        open_nodes = [(-len(points), 0, np.arange(len(points)))]
        while open_nodes and len(open_nodes) < leaves:
            size, node, rows = heapq.heappop(open_nodes)
            if -size <= BRANCHES:
                heapq.heappush(open_nodes, (size, node, rows))
                break
            part = points[rows]
            means = part[rng.choice(len(part), BRANCHES, replace=False)]
            for _ in range(8):
                near = (part @ means.T - 0.5 * (means ** 2).sum(1)).argmax(1)
                means = np.stack([part[near == i].mean(0) if (near == i).any() else means[i] for i in range(BRANCHES)])
            near = (part @ means.T - 0.5 * (means ** 2).sum(1)).argmax(1)
            groups = [rows[near == i] for i in range(BRANCHES) if (near == i).any()]
            if len(groups) == 1:  # equal vectors can't be split
                heapq.heappush(open_nodes, (0, node, rows))
                if all(s == 0 for s, _, _ in open_nodes):
                    break
                continue
            for group in groups:
                children[node].append(len(centres))
                heapq.heappush(open_nodes, (-len(group), len(centres), group))
                centres.append(points[group].mean(0))
                children.append([])
        return cls(np.array(centres), children, _numbered(children))

    def grow(self, twigs: dict[int, Tree]) -> Tree:
        """This tree with some leaves replaced by trees of their own."""
        centres, children, at = [self.centres], [list(c) for c in self.children], len(self.centres)
        for node, leaf in enumerate(self.leaf):
            if leaf in twigs:
                twig = twigs[leaf]
                children[node] = [c + at for c in twig.children[0]]
                children += [[c + at for c in below] for below in twig.children]
                centres.append(twig.centres)
                at += len(twig.centres)
        reached, kept = [0], []
        while reached:  # the roots of the new trees stand for the leaves they replace
            kept.append(reached.pop())
            reached += children[kept[-1]]
        new = {node: i for i, node in enumerate(kept)}
        children = [[new[c] for c in children[node]] for node in kept]
        return Tree(np.concatenate(centres)[kept], children, _numbered(children))

    def visit(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves in the order of a best-bin-first search: the queue always gives the open node
        whose centre is nearest to the query."""
        far = ((self.centres - query) ** 2).sum(1)
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
            for child in self.children[node]:
                heapq.heappush(queue, (far[child], child))
        return found

    def place(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point falls into on its way down."""
        node = np.zeros(len(points), np.int64)
        moving = np.arange(len(points)) if self.children[0] else np.zeros(0, np.int64)
        while len(moving):
            for parent in np.unique(node[moving]):
                rows = moving[node[moving] == parent]
                child = np.array(self.children[parent])
                means = self.centres[child]
                node[rows] = child[(points[rows] @ means.T - 0.5 * (means ** 2).sum(1)).argmax(1)]
            moving = moving[[bool(self.children[n]) for n in node[moving]]]
        return np.array(self.leaf)[node]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _lifted(points: np.ndarray, longest: float) -> np.ndarray:
    """One more component that gives all vectors the same length: the nearest one is then that of the largest
    inner product."""
    return np.column_stack([points, np.sqrt(np.maximum(longest ** 2 - (points ** 2).sum(1), 0))])


def _best(scores: np.ndarray, ids: list[list[int]], k: int) -> tuple[list[int], list[float]]:
    """The ``k`` largest scores with the ids that share them, ties to smaller ids."""
    top = np.argpartition(-scores, k - 1)[:k] if len(scores) > k else np.arange(len(scores))
    top = np.flatnonzero(scores >= scores[top].min())
    found = sorted((-scores[i], one) for i in top.tolist() for one in ids[i])[:k]
    return [one for _, one in found], [float(-s) for s, _ in found]


def _share(df: DataFrame, share: float) -> DataFrame:
    """About that share of the rows, by a hash that doesn't depend on partitions."""
    return df.where(F.pmod(F.xxhash64("h1", F.lit(1)), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)) + 1)


def nearest(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20,
            recall: float = 0.95, sample: int = SAMPLE) -> DataFrame:
    """For every query row, the ``k`` rows of ``vectors`` with the largest inner product, its own id left out.

    The tree has as many leaves as the root of the number of vectors, each fitted on ``PER_LEAF`` of them; its upper
    part is fitted on the driver on at most about ``sample`` vectors, the rest leaf by leaf in tasks. How many leaves a
    search visits is widened until the wanted ``recall`` is reached on at most about ``TRIALS`` queries that are also
    compared with every vector. All queries search their leaves in three rounds, each many times larger than the one
    before; from the second on only vectors as good as the best ``k`` so far are passed on. Copies of a vector are
    searched once and share a score.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner product of the given vectors in double
    precision), nearest first, ties to the smaller id; fewer rows if there are fewer candidates. Null, empty and zero
    vectors, and vectors with null or non-finite components, take no part; a vector shorter than others counts as if
    zeros followed. Ids are bigint.
    """
    spark = vectors.sparkSession
    fit = (F.col("v").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
           & F.exists("v", lambda x: x != 0))
    clean = lambda df: df.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(fit)
    length = clean(vectors.select(key, vector).unionByName(queries.select(key, vector))).agg(F.max(F.size("v"))).first()[0]
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if length is None:
        return empty
    padded = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(length) - F.size("v"))).alias("v")
    group = [F.xxhash64("v").alias("h1"), F.hash("v").alias("h2")]
    # k + 1 ids of each distinct vector are enough for any list, also one that leaves out a copy's own id
    rank = F.row_number().over(Window.partitionBy("h1", "h2").orderBy("id"))
    points = settled(clean(vectors).select("id", padded).select("id", "v", *group).withColumn("r", rank).where(F.col("r") <= k + 1)
                     .groupBy("h1", "h2").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("v").alias("v")))
    asked = settled(clean(queries).select("id", padded).select("id", "v", *group))
    wanted = asked.groupBy("h1", "h2").agg(F.first("v").alias("v")).withColumn("q", F.monotonically_increasing_id())
    wanted = settled(wanted)
    n, longest = points.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).first()
    asking = wanted.count()
    if not n or not asking:
        return empty
    longest = longest ** 0.5
    tree = _fitted(points, n, longest, sample)
    leaf_of = _placing(tree, longest)
    placed = settled(points.select("ids", "v").mapInArrow(leaf_of, "ids array<bigint>, v array<double>, leaf int"))
    trials = np.stack(_share(wanted, TRIALS / asking).select("v").toPandas()["v"].to_list() or [wanted.first()["v"]])
    visits = _calibrate(placed, tree, trials, k, recall)

    sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    held = settled(placed.join(sizes, "leaf").groupBy("leaf", F.pmod(F.xxhash64(F.col("ids")[0]), "blocks").alias("block"))
                   .agg(F.collect_list(F.struct("ids", "v")).alias("held")).select("leaf", "held.ids", F.flatten("held.v").alias("base")))
    best = spark.createDataFrame([], "q bigint, vec_id bigint, score double")
    place = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), F.asc("vec_id")))
    ends = sorted({math.ceil(visits ** (i / 3)) for i in (1, 2, 3)})
    for low, high in zip([0, *ends], ends):
        least = best.groupBy("q").agg(F.when(F.count("*") > k, F.min("score")).alias("least"))
        routed = wanted.join(least, "q", "left").select("q", "v", F.coalesce("least", F.lit(float("-inf"))).alias("least")).mapInArrow(
            _routing(tree, low, high), "leaf int, q array<bigint>, v array<double>, least array<double>")
        near = routed.join(held, "leaf").drop("leaf").mapInArrow(_comparing(k + 1), best.schema)
        best = settled(best.unionByName(near).withColumn("r", place).where(F.col("r") <= k + 1).drop("r"))
    lists = best.withColumn("r", place).groupBy("q").agg(F.sort_array(F.collect_list(F.struct("r", "vec_id", "score"))).alias("found"))
    own = (asked.join(wanted.select("h1", "h2", "q"), ["h1", "h2"]).join(lists, "q")
           .select(F.col("id").alias("query_id"), F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("id")), 1, k).alias("found")))
    return own.select("query_id", F.posexplode("found").alias("place", "one")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", "one.score")


def _fitted(points: DataFrame, n: int, longest: float, sample: int) -> Tree:
    """A tree with about as many leaves as the root of ``n``. What the sample is too small for is fitted by tasks, each
    on the sampled vectors of one leaf."""
    leaves = math.isqrt(n)
    first = np.stack(_share(points, sample / n).select("v").toPandas()["v"].to_list() or [points.first()["v"]])
    tree = Tree.fit(_lifted(first, longest), max(1, min(leaves, sample // PER_LEAF)))
    if leaves <= sample // PER_LEAF:
        return tree

    def split(part: pa.Table) -> pa.Table:
        rows = _lifted(_matrix(part["v"].combine_chunks()), longest)
        twig = Tree.fit(rows, max(1, len(rows) // PER_LEAF))
        return pa.table({"leaf": part["leaf"].slice(0, 1), "twig": pa.array([pickle.dumps(twig)], pa.binary())})

    more = _share(points, leaves * PER_LEAF / n).select("ids", "v").mapInArrow(
        _placing(tree, longest), "ids array<bigint>, v array<double>, leaf int")
    twigs = more.groupBy("leaf").applyInArrow(split, "leaf int, twig binary").collect()
    grown = {r["leaf"]: pickle.loads(r["twig"]) for r in twigs}
    return tree.grow({leaf: twig for leaf, twig in grown.items() if twig.children[0]})


def _placing(tree: Tree, longest: float):
    """Add to ids and vectors the leaf that they fall into."""
    def place(batches):
        for batch in batches:
            leaf = tree.place(_lifted(_matrix(batch.column(1)), longest)) if batch.num_rows else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], ["ids", "v", "leaf"])

    return place


def _routing(tree: Tree, low: int, high: int):
    """Send queries to the leaves that they visit from the ``low``-th to before the ``high``-th. Queries that visit the
    same leaf travel together."""
    def route(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                q, v, least = batch.column(0).to_numpy(), _matrix(batch.column(1)), batch.column(2).to_numpy()
                ways = [tree.visit(one, high)[low:] for one in np.pad(v, ((0, 0), (0, 1)))]
                leaf = np.array([leaf for way in ways for leaf in way], np.int32)
                order = np.argsort(leaf, kind="stable")
                row = np.repeat(np.arange(len(ways)), [len(w) for w in ways])[order]
                names, starts = np.unique(leaf[order], return_index=True)
                ends = [*starts.tolist(), len(row)]
                lists = lambda values, width=1: pa.ListArray.from_arrays(pa.array(np.array(ends) * width, pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), lists(q[row]), lists(v[row].ravel(), v.shape[1]),
                                                  lists(least[row])], ["leaf", "q", "v", "least"])

    return route


def _comparing(k: int):
    """Compare blocks of queries with blocks of vectors; each query's best ``k`` that reach its least score go on."""
    def compare(batches):
        for batch in batches:
            found = ([], [], [])
            for q, v, least, ids, base in zip(*(batch.column(i) for i in range(5))):
                q, ids = q.as_py(), ids.as_py()
                scores = v.values.to_numpy().reshape(len(q), -1) @ base.values.to_numpy().reshape(len(ids), -1).T
                for one, row, bound in zip(q, scores, least.values.to_numpy()):
                    good = np.flatnonzero(row >= bound - 1e-9 * abs(bound)) if bound > -np.inf else np.arange(len(row))
                    if len(good):
                        near, score = _best(row[good], [ids[i] for i in good], k)
                        for column, value in zip(found, ([one] * len(near), near, score)):
                            column.extend(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), pa.float64()))],
                                             ["q", "vec_id", "score"])

    return compare


def _calibrate(placed: DataFrame, tree: Tree, trials: np.ndarray, k: int, recall: float) -> int:
    """How many leaves to visit, so that the trial queries find the wanted share of their true neighbours.

    Each task compares the trial queries with its vectors and passes on their best ``k``.
    """
    shared = placed.sparkSession.sparkContext.broadcast(trials)

    def compare(batches):
        best = [[] for _ in shared.value]
        for batch in batches:
            if batch.num_rows:
                leaf = batch.column(2).to_numpy()
                scores = shared.value @ _matrix(batch.column(1)).T
                for i, row in enumerate(scores):
                    top = np.argpartition(-row, k - 1)[:k] if len(row) > k else np.arange(len(row))
                    best[i] = sorted([*best[i], *zip((-row[top]).tolist(), leaf[top].tolist())])[:k]
        rows = [(i, leaf, -s) for i, found in enumerate(best) for s, leaf in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (
            pa.int32(), pa.int32(), pa.float64()))], ["trial", "leaf", "score"])

    best = placed.mapInArrow(compare, "trial int, leaf int, score double")
    truth = best.withColumn("r", F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score")))).where(F.col("r") <= k)
    needed = []
    far = sum(leaf >= 0 for leaf in tree.leaf)
    for trial, part in truth.toPandas().groupby("trial"):
        turn = {leaf: i for i, leaf in enumerate(tree.visit(np.append(trials[trial], 0.0), far), 1)}
        needed += [turn[leaf] for leaf in part["leaf"]]
    return int(np.quantile(needed, recall, method="higher")) if needed else far
