"""Sales forecasts and the stock that they leave."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.operators.changes import settle
from shopframe.sources.tables import Shop

#: Weeks of sales that a mean covers, those that count as recent, and those that are forecast.
LONG, RECENT, AHEAD = 70, 13, 8


@dataclass
class StockForecast:
    """``weeks``: units and stock left per product and week; ``runs_out``: the products that run out, with the week;
    ``error``: mean squared error on the last weeks before the forecast, next to that of each product's mean."""

    weeks: DataFrame
    runs_out: DataFrame
    error: DataFrame


def weekly_sales(shop: Shop, start: dt.date) -> DataFrame:
    """``units`` per ``product_id`` and ``week``; weeks are counted from ``start``, the one before it is -1."""
    week = F.floor(F.datediff(F.to_date("created_at"), F.lit(start)) / 7).cast("int").alias("week")
    orders = shop.order_headers.where("created_at is not null").select(F.col("id").alias("order_id"), week)
    return (shop.order_lines.where("product_id is not null").join(orders, "order_id")
            .groupBy("product_id", "week").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units")))


def _levels(products: DataFrame, sales: DataFrame, cut: int, first: int) -> DataFrame:
    """What is known of every product before week ``cut``, as units a week: its ``mean``, and how far its recent sales
    (``lately``) and the average product (``others``) differ from it."""
    mean = lambda weeks: F.coalesce(F.sum(F.when(F.col("week") >= cut - weeks, F.col("units"))), F.lit(0.0)) / weeks
    known = (products.select("product_id").join(sales.where(F.col("week") < cut), "product_id", "left").groupBy("product_id")
             .agg(mean(max(1, min(LONG, cut - first))).alias("mean"), mean(RECENT).alias("recent")))
    average = F.broadcast(known.agg(F.avg("mean").alias("average")))  # one row
    return known.join(average, F.lit(True), "left").select(
        "product_id", "mean", (F.col("recent") - F.col("mean")).alias("lately"), (F.col("average") - F.col("mean")).alias("others"))


def _outcomes(levels: DataFrame, sales: DataFrame, cut: int) -> DataFrame:
    """Add what was ``sold`` a week in the weeks from ``cut`` on, and the ``squares`` of the single weeks."""
    sold = (sales.where(F.col("week").between(cut, cut + AHEAD - 1)).groupBy("product_id")
            .agg((F.sum("units") / AHEAD).alias("sold"), (F.sum(F.col("units") ** 2) / AHEAD).alias("squares")))
    return levels.join(sold, "product_id", "left").fillna(0.0, ["sold", "squares"])


def _trust(outcomes: DataFrame) -> tuple[float, float]:
    """How far to move from a product's mean towards its recent sales and towards the average product, by least squares
    over all products; both from 0 to 1."""
    x, y, rest = F.col("lately"), F.col("others"), F.col("sold") - F.col("mean")
    sums = [float(v or 0) for v in outcomes.agg(*(F.sum(a * b) for a, b in ((x, x), (x, y), (y, y), (x, rest), (y, rest)))).first()]
    best = np.linalg.lstsq(np.array([sums[:2], sums[1:3]]), np.array(sums[3:]), rcond=None)[0]
    return tuple(np.clip(best, 0, 1).tolist())


def forecast_stock(shop: Shop, start: dt.date = dt.date(2026, 1, 1)) -> StockForecast:
    """Units of every product in each of the eight weeks from ``start`` on, and the stock that is left after each.

    A forecast lies between the product's mean, its recent sales and the average product's sales. How far it moves from
    the mean is learned from how the eight weeks before turned out, so noise in single products hardly counts. A product
    that never sold is forecast near what others sell at least; one without stock counts as having none.
    """
    products = shop.products.select(F.col("id").alias("product_id"), F.coalesce("stock", F.lit(0)).alias("stock"))
    sales = settle(weekly_sales(shop, start).where("week < 0"))
    first = (sales.agg(F.min("week")).first()[0] or -LONG) + 1  # the first week on record may be incomplete

    def forecast(cut: int) -> DataFrame:
        lately, others = _trust(_outcomes(_levels(products, sales, cut - AHEAD, first), sales, cut - AHEAD))
        units = F.greatest(F.lit(0.0), F.col("mean") + lately * F.col("lately") + others * F.col("others"))
        return _levels(products, sales, cut, first).withColumn("units", units)

    squared = lambda guess: F.avg(F.col("squares") - 2 * F.col(guess) * F.col("sold") + F.col(guess) ** 2)
    error = _outcomes(forecast(-AHEAD), sales, -AHEAD).agg(squared("units").alias("error"), squared("mean").alias("error_of_mean"))
    week = F.explode(F.sequence(F.lit(0), F.lit(AHEAD - 1))).alias("week")
    weeks = forecast(0).join(products, "product_id").select("product_id", "stock", "units", week).select(
        "product_id", (F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(F.col("week") * 7)).alias("week_start"), "units",
        (F.col("stock") - F.col("units") * (F.col("week") + 1)).alias("stock_left"))
    runs_out = weeks.where("stock_left <= 0").groupBy("product_id").agg(F.min("week_start").alias("week_start"))
    return StockForecast(weeks, runs_out, error)
