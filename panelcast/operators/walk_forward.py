"""Walk-forward backtest: in each past month, a forecast learned from the months before it alone.

The model is a linear regression of the tons two months ahead.  Its normal
equations are sums over rows, so one aggregation by month yields the sums for
every cut-off at once, and each model is solved from those of the months whose
target was known by then.  Cost does not grow with the number of test months.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import clip_low, safe_div

AHEAD = 2
MIN_MONTHS = 12
INPUTS = ["last", "lag_1", "lag_2", "mean_3", "mean_12", "year_ago", "one"]
METHODS = ["model", "last", "mean_12", "year_ago"]
#: Ridge penalty relative to each input's sum of squares.
PENALTY = 1e-4


def history_frame(ppanel: DataFrame) -> DataFrame:
    """Per product and month: tons of that month and before (the inputs), and ``real`` tons two months ahead."""
    number = F.year("fecha") * 12 + F.month("fecha")
    series = Window.partitionBy("product_id").orderBy("number")

    def tons(months: int):
        return F.coalesce(F.sum("tn").over(series.rangeBetween(months, months)), F.lit(0.0))
    return ppanel.select("product_id", "fecha", number.alias("number"), F.coalesce("tn", F.lit(0.0)).alias("tn")).select(
        "product_id", "fecha", F.col("tn").alias("last"), tons(-1).alias("lag_1"), tons(-2).alias("lag_2"),
        F.avg("tn").over(series.rangeBetween(-2, 0)).alias("mean_3"),
        F.avg("tn").over(series.rangeBetween(-11, 0)).alias("mean_12"),
        tons(AHEAD - 12).alias("year_ago"), F.lit(1.0).alias("one"), tons(AHEAD).alias("real"))


def backtest_months(months: DataFrame) -> list[dt.date]:
    """Months with at least ``MIN_MONTHS`` earlier ones and one two calendar months later."""
    listed = sorted(r["fecha"] for r in months.select("fecha").distinct().collect())
    later = {_after(m, -AHEAD) for m in listed}
    return [m for m in listed[MIN_MONTHS:] if m in later]


def _after(month: dt.date, k: int) -> dt.date:
    number = month.year * 12 + month.month - 1 + k
    return dt.date(number // 12, number % 12 + 1, 1)


def fit_coefficients(history: DataFrame, test_months: list[dt.date]) -> list[tuple[dt.date, list[float]]]:
    """Coefficients of the inputs for each test month, from rows whose target month is not later.

    Rows weigh less the more a product sells, since errors grow with sales.
    """
    columns, weight = [*INPUTS, "real"], 1 / (1 + F.abs("mean_12"))
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = history.groupBy("fecha").agg(F.array(*[
        F.sum(weight * F.col(columns[i]) * F.col(columns[j])) for i, j in pairs]).alias("sums")).collect()
    found = []
    for month in test_months:
        known = [np.array(r["sums"], float) for r in sums if _after(r["fecha"], AHEAD) <= month]
        products = np.zeros((len(columns), len(columns)))
        products[tuple(zip(*pairs))] = np.sum(known, axis=0)
        inner = np.triu(products, 1).T + products
        squares = inner[:-1, :-1] + np.diag(PENALTY * np.diag(inner)[:-1] + 1e-9)
        found.append((month, np.linalg.solve(squares, inner[:-1, -1]).tolist()))
    return found


def backtest_forecasts(ppanel: DataFrame, listed: DataFrame) -> DataFrame:
    """Forecasts of all methods per test month and listed product, raised to 0, and the ``real`` tons."""
    history = history_frame(ppanel)
    fitted = fit_coefficients(history, backtest_months(ppanel))
    models = ppanel.sparkSession.createDataFrame(fitted, "fecha DATE, coefficients ARRAY<DOUBLE>")
    forecast = sum(F.get("coefficients", i) * F.col(name) for i, name in enumerate(INPUTS))
    rows = (history.join(listed.select("product_id").distinct(), "product_id", "left_semi")
            .join(F.broadcast(models), "fecha").withColumn("model", forecast))
    return rows.select(F.col("fecha").alias("test_month"), "product_id", "real", *[clip_low(m).alias(m) for m in METHODS])


def forecast_errors(forecasts: DataFrame, *by: str) -> DataFrame:
    """Total absolute error of each method relative to the real tons, per value of ``by`` or over all rows."""
    return forecasts.groupBy(*by).agg(
        F.countDistinct("product_id").alias("n_products"), F.coalesce(F.sum("real"), F.lit(0.0)).alias("real_tn"),
        *[safe_div(F.sum(F.abs(F.col("real") - F.col(m))), F.sum("real")).alias(f"error_{m}") for m in METHODS])
