"""Per-series trend, yearly seasonality and uncertainty bounds as forecast features.

A decomposition of each monthly series fitted with window aggregates only
(no per-series model fitting):

* trend: least-squares line of the value against the global month index,
  ``trend = intercept + slope * date_id``;
* seasonal: mean of the detrended value over the series' rows of the same
  calendar month;
* ``yhat = trend + seasonal`` and bounds ``yhat -+ z * sd``, where ``sd`` is
  the standard deviation of the residual ``value - yhat``.

Only rows up to ``fit_until`` enter the fit, so features of later months do
not see their own values; the fitted lines are then evaluated on every row.
All statistics are NULL for a series with at most two fitted values.

Plan: the series statistics are window aggregates over the whole series
partition and the seasonal mean a window over (series, month of year); the
second partitioning refines the first, so both run after one shuffle by the
series key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["product_id", "customer_id"]
OUTPUTS = ["trend", "seasonal", "yhat", "yhat_lower", "yhat_upper", "trend_slope"]


def seasonal_trend(panel: DataFrame, column: str = "tn", keys=None, fit_until: dt.date | None = None,
                   z: float = 1.28, index: str = "date_id") -> DataFrame:
    """Add the decomposition columns (see module doc) to a panel that has ``index``."""
    keys = keys or SERIES
    fit = F.lit(True) if fit_until is None else F.col("fecha") <= F.lit(fit_until)
    y = F.when(fit, F.col(column))
    x = F.col(index).cast("double")
    whole = Window.partitionBy(*keys)
    same_month = Window.partitionBy(*keys, F.month("fecha"))
    t = panel.select("*", F.regr_slope(y, x).over(whole).alias("_b"), F.regr_intercept(y, x).over(whole).alias("_a"),
                     F.count(y).over(whole).alias("_n"))
    t = t.withColumn("_trend", F.when(F.col("_n") > 2, F.col("_a") + F.col("_b") * x))
    t = t.withColumn("_season", F.when(F.col("_n") > 2, F.coalesce(
        F.avg(F.when(fit, F.col(column) - F.col("_trend"))).over(same_month), F.lit(0.0))))
    t = t.withColumn("_yhat", F.col("_trend") + F.col("_season"))
    t = t.withColumn("_sd", F.stddev_samp(F.when(fit, F.col(column) - F.col("_yhat"))).over(whole))
    band = F.lit(z) * F.coalesce(F.col("_sd"), F.lit(0.0))
    return t.select(
        *panel.columns,
        F.col("_trend").alias(f"{column}_trend"),
        F.col("_season").alias(f"{column}_seasonal"),
        F.col("_yhat").alias(f"{column}_yhat"),
        (F.col("_yhat") - band).alias(f"{column}_yhat_lower"),
        (F.col("_yhat") + band).alias(f"{column}_yhat_upper"),
        F.when(F.col("_n") > 2, F.col("_b")).alias(f"{column}_trend_slope"))
