"""Product recommendations learned from the ratings that accounts gave."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.operators.changes import settle
from shopframe.operators.ordering import global_position
from shopframe.sources.tables import Shop

#: Numbers that describe a taste, besides how an account rates and how a product is rated on average.
TASTES = 8
#: How many ratings a mean must outweigh.
DOUBT = 25.0
#: Accounts, and products, that meet in one task at most.
ACCOUNTS, PRODUCTS = 1 << 16, 1 << 18
#: Accounts that are looked at together, and products of similar taste that are kept together.
TOGETHER, SIMILAR = 4096, 128
_VECTOR = f"array_repeat(0D, {TASTES})"


@dataclass
class Ratings:
    """A predicted rating is ``mean`` plus the account's and the product's ``bias`` plus the product of their tastes."""

    mean: float
    accounts: DataFrame
    products: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` to pairs of ``user_id`` and ``product_id``; who or what was never rated counts as average."""
        found = (pairs.join(self.accounts.select("user_id", F.col("bias").alias("_a"), F.col("taste").alias("_ta")), "user_id", "left")
                 .join(self.products.select("product_id", F.col("bias").alias("_p"), F.col("taste").alias("_tp")), "product_id", "left"))
        match = F.aggregate(F.zip_with("_ta", "_tp", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
        return found.withColumn("predicted", self.mean + sum(F.coalesce(x, F.lit(0.0)) for x in (F.col("_a"), F.col("_p"), match))
                                ).drop("_a", "_ta", "_p", "_tp")


def learn_ratings(ratings: DataFrame, penalty: float = 1.0) -> Ratings:
    """Learn from ``user_id``, ``product_id`` and ``rating``, one row per pair and at least one row.

    Means are drawn towards the overall mean where there are few ratings. What they leave unexplained is factorised by
    alternating least squares. It numbers accounts and products by 32-bit integers, so ids are replaced by positions.
    """
    mean = ratings.agg(F.avg("rating")).first()[0]
    rest = ratings.withColumn("rest", F.col("rating") - mean)
    biases = {}
    for side in ("product_id", "user_id"):
        own = rest.groupBy(side).agg((F.sum("rest") / (F.count("*") + DOUBT)).alias("bias"))
        biases[side] = settle(global_position(own, [F.col(side)], "place").withColumn("place", F.col("place").cast("int")))
        rest = rest.join(biases[side].withColumnRenamed("place", f"{side}_place"), side).withColumn("rest", F.col("rest") - F.col("bias")).drop("bias")
    rest = settle(rest)
    model = ALS(rank=TASTES, regParam=penalty, maxIter=8, seed=7, userCol="user_id_place", itemCol="product_id_place", ratingCol="rest").fit(rest)
    tastes = {"user_id": model.userFactors, "product_id": model.itemFactors}
    sides = [settle(biases[side].join(factors.select(F.col("id").alias("place"), F.col("features").cast("array<double>").alias("taste")), "place", "left")
                    .withColumn("taste", F.coalesce("taste", F.expr(_VECTOR)))) for side, factors in tastes.items()]
    return Ratings(mean, *sides)


def held_out_error(ratings: DataFrame) -> DataFrame:
    """Mean squared errors on a tenth of the ratings, learned from the others: of the predictions, and of always
    predicting the others' mean. No row if there are too few ratings to hold any out."""
    apart = F.pmod(F.xxhash64("user_id", "product_id"), F.lit(10)) == 0
    others, held = ratings.where(~apart), ratings.where(apart)
    if others.isEmpty() or held.isEmpty():
        return ratings.sparkSession.createDataFrame([], "ratings bigint, error double, error_of_mean double")
    learned = learn_ratings(others)
    return learned.predict(held).agg(F.count("*").alias("ratings"), F.avg((F.col("rating") - F.col("predicted")) ** 2).alias("error"),
                                     F.avg((F.col("rating") - learned.mean) ** 2).alias("error_of_mean"))


def _similar(taste: np.ndarray) -> list[np.ndarray]:
    """Groups of at most ``SIMILAR`` rows, halved again and again where they differ most; each in the order of the rows."""
    groups = [np.arange(len(taste))]
    while len(groups[0]) > SIMILAR:
        halves = []
        for group in groups:
            widest, middle = np.argmax(np.ptp(taste[group], axis=0)), (len(group) + 1) // 2
            halves += np.split(group[np.argpartition(taste[group, widest], middle - 1)], [middle])
        groups = halves
    return [np.sort(group) for group in groups]


def _best(accounts: pa.Table, products: pa.Table, count: int) -> pa.Table:
    """The ``count`` products that each account would rate best, without those it knows; ties go to the smaller id.

    Products of similar taste form groups. The range of a group's tastes and its largest bias limit what an account can
    find there, so an account only looks into groups that may hold something better than what it has found.
    """
    found = {"user_id": [], "product_id": [], "score": []}
    if len(accounts) and len(products):
        products = products.sort_by("product_id")
        ids, place, bias = (products[c].to_numpy() for c in ("product_id", "place", "bias"))
        taste = products["taste"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        groups = _similar(taste)
        group_of = np.empty(len(ids), np.int64)
        for number, group in enumerate(groups):
            group_of[group] = number
        by_place = np.argsort(place)
        low, high = (np.array([end(taste[group], axis=0) for group in groups]) for end in (np.min, np.max))
        middle, top = (low + high) / 2, np.array([bias[group].max() for group in groups])
        radius = np.array([np.linalg.norm(taste[group] - m, axis=1).max() for group, m in zip(groups, middle)])
    for start in range(0, len(accounts) if len(products) else 0, TOGETHER):
        some = accounts.slice(start, TOGETHER)
        wish = some["taste"].combine_chunks().flatten().to_numpy().reshape(len(some), -1)
        known = some["known"].combine_chunks()
        whose = np.repeat(np.arange(len(some)), known.value_lengths().fill_null(0).to_numpy())
        known = known.flatten().to_numpy()
        at = by_place[np.minimum(np.searchsorted(place, known, sorter=by_place), len(ids) - 1)]
        here = place[at] == known
        whose, at = whose[here], at[here]
        order = np.argsort(group_of[at], kind="stable")
        whose, at = whose[order], at[order]
        ends = np.searchsorted(group_of[at], np.arange(len(groups) + 1))
        in_range = high @ np.maximum(wish, 0).T + low @ np.minimum(wish, 0).T
        in_reach = middle @ wish.T + radius[:, None] * np.linalg.norm(wish, axis=1)
        limit = np.minimum(in_range, in_reach) + (top[:, None] + 1e-9)  # more than rounding can add
        score, which = np.full((len(some), count), -np.inf), np.full((len(some), count), len(ids))
        worst, row = score[:, -1].copy(), np.full(len(some), -1)

        def look(number: int, who: np.ndarray) -> None:
            group = groups[number]
            new = wish[who] @ taste[group].T + bias[group]
            row[who] = np.arange(len(who))
            user, product = row[whose[ends[number]:ends[number + 1]]], np.searchsorted(group, at[ends[number]:ends[number + 1]])
            new[user[user >= 0], product[user >= 0]] = -np.inf
            row[who] = -1
            better = new.max(axis=1) >= worst[who]
            who, new = who[better], new[better]
            first = np.argsort(-new, axis=1, kind="stable")[:, :count]
            new, new_which = np.hstack([score[who], np.take_along_axis(new, first, 1)]), np.hstack([which[who], group[first]])
            first = np.lexsort((new_which, -new), axis=-1)[:, :count]
            score[who], which[who] = np.take_along_axis(new, first, 1), np.take_along_axis(new_which, first, 1)
            worst[who] = score[who, -1]

        likeliest = limit.argmax(axis=0)
        for number in np.unique(likeliest):
            look(number, np.flatnonzero(likeliest == number))
        limit[likeliest, np.arange(len(some))] = -np.inf
        for number in np.argsort(-np.linalg.norm(middle, axis=1)):
            who = np.flatnonzero((limit[number] >= worst) & (limit[number] > -np.inf))
            if len(who):
                look(number, who)
        user, nth = np.nonzero(score > -np.inf)
        found["user_id"].append(some["user_id"].to_numpy()[user])
        found["product_id"].append(ids[which[user, nth]])
        found["score"].append(score[user, nth] + some["bias"].to_numpy()[user])
    types = {"user_id": pa.int64(), "product_id": pa.int64(), "score": pa.float64()}
    return pa.table({name: pa.array(np.concatenate(found[name]) if found[name] else [], kind) for name, kind in types.items()})


def recommend_products(shop: Shop, count: int = 10) -> tuple[DataFrame, DataFrame]:
    """The ``count`` products that each rating account would rate best, and the error on held-out ratings.

    Only products of the shop that someone else rated are recommended, and none that the account has reviewed or
    ordered. Parts of the accounts meet parts of the products, and each account brings the list of what it knows. No
    product is left out that could be among the best, and an account gets fewer only if fewer are left.
    """
    ratings = settle(shop.reviews.where("user_id is not null and product_id is not null and rating is not null")
                     .groupBy("user_id", "product_id").agg(F.avg("rating").cast("double").alias("rating")))
    if ratings.isEmpty():
        return shop.spark.createDataFrame([], "user_id bigint, rank int, product_id bigint, predicted_rating double"), held_out_error(ratings)
    learned = learn_ratings(ratings)
    ordered = shop.order_lines.join(shop.order_headers.select(F.col("id").alias("order_id"), "user_id"), "order_id").select("user_id", "product_id")
    known = (shop.reviews.select("user_id", "product_id").unionByName(ordered).distinct()
             .join(learned.products.select("product_id", "place"), "product_id").groupBy("user_id").agg(F.collect_list("place").alias("known")))
    on_sale = shop.products.select(F.col("id").alias("product_id")).distinct()
    products = settle(learned.products.join(on_sale, "product_id", "left_semi"))
    # Parts are bounded, and there are enough of them to occupy every core.
    rows = [df.count() for df in (learned.accounts, products)]
    product_parts = max(1, -(-rows[1] // PRODUCTS))
    account_parts = max(-(-rows[0] // ACCOUNTS), -(-2 * shop.spark.sparkContext.defaultParallelism // product_parts))
    parts = ["account_part", "product_part"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda df: df.repartition(2 * account_parts * product_parts, *parts).groupBy(*parts)
    accounts = (learned.accounts.join(known, "user_id", "left").withColumn("account_part", F.col("place") % account_parts)
                .select("user_id", "bias", "taste", "known", "account_part", every(product_parts).alias("product_part")))
    products = products.withColumn("product_part", F.col("place") % product_parts).withColumn("account_part", every(account_parts))
    offers = dealt(accounts).cogroup(dealt(products)).applyInArrow(
        lambda some, offered: _best(some, offered, count), "user_id bigint, product_id bigint, score double")
    offers = offers.withColumn("score", F.col("score") + learned.mean)
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id"))
    offers = offers.withColumn("rank", rank).where(F.col("rank") <= count)
    rated = F.greatest(F.lit(0.0), F.least(F.lit(5.0), F.col("score"))).alias("predicted_rating")
    return offers.select("user_id", "rank", "product_id", rated), held_out_error(ratings)
