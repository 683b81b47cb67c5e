"""Deciding which requests win when later requests may not reuse a value
taken by an earlier accepted one."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.operators import scan

#: Requests whose effect on one value is added up in one task.
SPAN = 1 << 20


def first_per_key(candidates: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """Candidates that are the earliest of their key (NULL keys never clash,
    so such rows are all kept). Returns the winning rows."""
    key = list(key)
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    nulls = candidates.where(has_null)
    keyed = candidates.where(~has_null)
    first = keyed.groupBy(*key).agg(F.min(order).alias("_first"))
    winners = keyed.join(first, key).where(F.col(order) == F.col("_first")).drop("_first")
    return winners.unionByName(nulls)


def accept_unique(candidates: DataFrame, keys: Sequence[str], order: str = "seq",
                  id_col: str = "seq") -> DataFrame:
    """Accept candidates in ``order`` unless a value of any of ``keys``
    (each a single column) was taken by an earlier accepted candidate.

    A rejected candidate blocks nothing, so one pass per key is not enough.
    Rounds: a candidate that is earliest among the undecided on every key is
    accepted; undecided candidates sharing a value with it are rejected.
    Candidates that clash with no other candidate are accepted at once, so
    the rounds only run over the clashing few. NULL never clashes. Returns
    the ``id_col`` values of accepted candidates.
    """
    keys = list(keys)
    pending = candidates.select(id_col, order, *keys)
    clash = F.lit(False)
    for k in keys:
        counts = pending.where(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias("_n_" + k))
        pending = pending.join(counts, k, "left")
        clash = clash | (F.coalesce(F.col("_n_" + k), F.lit(1)) > 1)
    pending = pending.withColumn("_clash", clash).drop(*["_n_" + k for k in keys])
    accepted = pending.where(~F.col("_clash")).select(id_col)
    # Each round reads the undecided rows several times; checkpointing them
    # every round keeps the plan of the next round flat.
    pending = pending.where(F.col("_clash")).drop("_clash").checkpoint(eager=True)
    while not pending.isEmpty():
        marked = pending
        for k in keys:
            mins = pending.where(F.col(k).isNotNull()).groupBy(k).agg(F.min(order).alias("_m_" + k))
            marked = marked.join(mins, k, "left")
        won = F.lit(True)
        for k in keys:
            won = won & (F.col(k).isNull() | (F.col(order) == F.col("_m_" + k)))
        winners = marked.where(won).select(id_col, *keys)
        accepted = accepted.unionByName(winners.select(id_col))
        losers = pending.join(winners.select(id_col), id_col, "left_anti")
        blocked = None
        for k in keys:
            taken = winners.where(F.col(k).isNotNull()).select(k).distinct()
            hit = losers.join(taken, k, "left_semi").select(id_col)
            blocked = hit if blocked is None else blocked.unionByName(hit)
        pending = losers.join(blocked, id_col, "left_anti").checkpoint(eager=True)
        accepted = accepted.checkpoint(eager=True)
    return accepted


def clashing_updates(snapshot: DataFrame, checked: DataFrame, eligible: DataFrame, key_sets: Sequence[Sequence[str]],
                     id_col: str = "target_id", keeps_nulls: bool = False) -> DataFrame:
    """Updates that would give a row a unique-key value another row holds at
    that moment, when earlier accepted updates change who holds what.

    ``snapshot`` has ``id`` and the key columns; ``checked`` and ``eligible``
    have ``seq``, ``id_col`` (the row to change) and the key columns.
    ``checked`` are the updates to test (the clash check comes before other
    checks); ``eligible`` are those accepted unless they clash. With
    ``keeps_nulls`` a NULL in an update leaves the row's value as it is; else it
    overwrites it. A key set whose values include NULL never clashes.

    Who holds a value over time depends on which updates are accepted, so the
    answer is a fixed point: assume every eligible update is accepted, find
    clashes against the holders this gives, drop clashing updates,
    and repeat until the accepted set stops changing. A decision only
    depends on earlier requests, so each round settles at least one more
    step of the dependency chain. Returns the ``seq`` of clashing updates.

    Holders are counted, not joined: a row's change takes one holder from its old
    value and gives one to the new, so a running sum per value says how many rows
    hold it when an update wants it. Edits that leave a value alone count for nothing.
    """
    keys = sorted({k for ks in key_sets for k in ks})
    row = lambda df, holder, at, change: df.select(F.col(holder).alias("_row"), at.alias("_at"), F.lit(change).alias("_change"), *keys)
    stored = row(snapshot, "id", F.lit(-1).cast("bigint"), True)
    tested = row(checked, id_col, F.col("seq"), False)
    accepted = eligible.select("seq", id_col, *keys).checkpoint(eager=True)
    previous = None
    while True:
        rows = _with_values_before(stored.unionByName(row(accepted, id_col, F.col("seq"), True)).unionByName(tested), keys, keeps_nulls)
        rows = rows.checkpoint(eager=True)
        hits = reduce(DataFrame.unionByName, [_taken(rows, ks) for ks in key_sets]).distinct().checkpoint(eager=True)
        nxt = eligible.select("seq", id_col, *keys).join(hits, "seq", "left_anti").checkpoint(eager=True)
        if previous is not None and nxt.count() == previous.count() and \
                nxt.join(previous, "seq", "left_anti").isEmpty():
            return hits
        previous, accepted = nxt, nxt


def _with_values_before(rows: DataFrame, keys: Sequence[str], keeps_nulls: bool) -> DataFrame:
    """Add to each change and test of a row ``_old``, the row's values just before, and ``_new``, those it leads to.
    A test comes before the change of the same time."""
    before = Window.partitionBy("_row").orderBy("_at", "_change").rowsBetween(Window.unboundedPreceding, -1)
    if keeps_nulls:
        old = [F.last(F.when(F.col("_change"), F.col(k)), True).over(before).alias(k) for k in keys]
        return rows.withColumn("_old", F.struct(*old)).withColumn(
            "_new", F.struct(*(F.coalesce(F.col(k), F.col("_old")[k]).alias(k) for k in keys)))
    return rows.withColumn("_new", F.struct(*keys)).withColumn("_old", F.last(F.when(F.col("_change"), F.col("_new")), True).over(before))


def _taken(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``seq`` of the tests whose new value of ``keys`` another row holds at that time."""
    value = lambda side: F.struct(*(F.col(side)[k].alias(k) for k in keys))
    complete = reduce(lambda a, b: a & b, [F.col("_value")[k].isNotNull() for k in keys])
    same = value("_old").eqNullSafe(value("_new"))
    moved = rows.where(F.col("_change") & ~same).select("_at", F.explode(F.array(
        F.struct(value("_old").alias("_value"), F.lit(-1).alias("_n")), F.struct(value("_new").alias("_value"), F.lit(1).alias("_n")))).alias("_m"))
    steps = moved.select("_at", "_m.*", F.lit(1).alias("_late"), F.lit(0).alias("_own")).unionByName(rows.where("not _change").select(
        "_at", value("_new").alias("_value"), F.lit(0).alias("_n"), F.lit(0).alias("_late"), same.cast("int").alias("_own")))
    held = scan.running(steps.where(complete), ["_value"], ["_at", "_late"], F.floor(F.col("_at") / SPAN),
                        [scan.Running("_holders", "sum", F.col("_n"))])
    return held.where((F.col("_late") == 0) & (F.col("_holders") > F.col("_own"))).select(F.col("_at").alias("seq"))
