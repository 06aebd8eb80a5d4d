"""Per-series window features of a monthly panel.

A series is one value of ``keys`` (default product_id, customer_id) ordered
by ``fecha``.  Every feature here is a built-in window aggregate over a row
frame of that series, so one ``select`` holds many features over the same
window spec and Spark evaluates them in a single Window node after one
shuffle and one sort by the series key.  Panels built by
:mod:`panelcast.operators.panel` are already hash-partitioned by the series
key, so the windows add no shuffle.

Trailing window of size ``n``: the row and its ``n - 1`` earlier rows.  A
statistic is computed only when the window holds at least ``min_periods``
non-null values (default ``n``), otherwise it is NULL.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import bias_corrected_kurt, bias_corrected_skew, col_, safe_div, safe_log

SERIES = ["product_id", "customer_id"]


def series_window(keys=None, order: str = "fecha"):
    return Window.partitionBy(*(keys or SERIES)).orderBy(order)


def trailing(n: int, keys=None, order: str = "fecha"):
    """Frame of the row and its ``n - 1`` earlier rows of the same series."""
    return series_window(keys, order).rowsBetween(-(n - 1), 0)


def enough(c, n: int, min_periods: int | None = None, keys=None) -> Column:
    return F.count(col_(c)).over(trailing(n, keys)) >= (n if min_periods is None else min_periods)


def lag_col(c: str, k: int, keys=None) -> Column:
    return F.lag(c, k).over(series_window(keys))


def lead_col(c: str, k: int, keys=None) -> Column:
    return F.lead(c, k).over(series_window(keys))


def rolling(stat: str, c: str, n: int, min_periods: int | None = None, keys=None) -> Column:
    """One trailing-window statistic of ``c``: mean, std, min, max, median, sum, std_pop."""
    fr = trailing(n, keys)
    x = F.col(c)
    if stat == "mean":
        value = F.avg(x).over(fr)
    elif stat == "std":
        value = F.stddev_samp(x).over(fr)
    elif stat == "std_pop":
        value = F.stddev_pop(x).over(fr)
    elif stat == "min":
        value = F.min(x).over(fr)
    elif stat == "max":
        value = F.max(x).over(fr)
    elif stat == "sum":
        value = F.sum(x).over(fr)
    elif stat == "median":
        value = sorted_median(F.array_sort(F.collect_list(x).over(fr)))
    else:
        raise ValueError(f"unknown rolling statistic {stat}")
    return F.when(enough(c, n, min_periods, keys), value)


def sorted_median(arr: Column) -> Column:
    """Median of a sorted, null-free array: the middle value or the mean of the two middle ones."""
    size = F.size(arr)
    lo = F.element_at(arr, F.floor((size - 1) / 2).cast("int") + 1)
    hi = F.element_at(arr, F.floor(size / 2).cast("int") + 1)
    return F.when(size > 0, (lo + hi) / 2)


def sorted_quantile(arr: Column, p: float) -> Column:
    """Linear-interpolation quantile at position p(n-1) of a sorted, null-free array."""
    size = F.size(arr)
    pos = F.lit(p) * (size - 1)
    lo_i = F.floor(pos).cast("int")
    hi_i = F.ceil(pos).cast("int")
    lo = F.element_at(arr, lo_i + 1)
    hi = F.element_at(arr, hi_i + 1)
    return F.when(size > 0, lo + (hi - lo) * (pos - lo_i))


def is_constant(c: str, n: int, keys=None) -> Column:
    fr = trailing(n, keys)
    return F.max(c).over(fr) == F.min(c).over(fr)


def rolling_skew(c: str, n: int, keys=None) -> Column:
    """Adjusted Fisher-Pearson skewness of a full window; 0 for a constant window."""
    fr = trailing(n, keys)
    cnt = F.count(c).over(fr)
    value = bias_corrected_skew(F.skewness(c).over(fr), cnt)
    return F.when(cnt >= F.lit(max(n, 3)), F.when(is_constant(c, n, keys), F.lit(0.0)).otherwise(value))


def rolling_kurt(c: str, n: int, keys=None) -> Column:
    """Bias-corrected excess kurtosis of a full window; -3 for a constant window."""
    fr = trailing(n, keys)
    cnt = F.count(c).over(fr)
    value = bias_corrected_kurt(F.kurtosis(c).over(fr), cnt)
    return F.when(cnt >= F.lit(max(n, 4)), F.when(is_constant(c, n, keys), F.lit(-3.0)).otherwise(value))


def rolling_zscore(c: str, n: int, keys=None, eps: float = 1e-6) -> Column:
    fr = trailing(n, keys)
    return F.when(enough(c, n, None, keys),
                  (F.col(c) - F.avg(c).over(fr)) / (F.stddev_samp(c).over(fr) + F.lit(eps)))


def custom(function: Callable[[np.ndarray], float | None], c: str, n: int, keys=None) -> Column:
    """Any function from the values of a trailing window, in time order, to one number.

    The function runs in Python, once per row.  Missing values are NaN, and None or NaN as its result is NULL.
    The first rows of a series have shorter windows.  Where a built-in statistic exists, it is much faster.
    """
    @F.pandas_udf("double")
    def value(values: pd.Series) -> float:
        result = function(values.to_numpy(float))
        return float("nan") if result is None else float(result)
    return value(F.col(c).cast("double")).over(trailing(n, keys))


def median_distance(values: np.ndarray, n: int = 12, least: float = 1e-6) -> float | None:
    """How far the last value lies from the window's median, in robust standard deviations.

    None for fewer than ``n`` values, and if the median distance of all values is below ``least``.
    """
    if len(values) < n:
        return None
    middle = np.median(values)
    spread = np.median(np.abs(values - middle))
    return None if not spread >= least else (values[-1] - middle) / (1.4826 * spread)


def add_lags(df: DataFrame, columns: list[str], lags: list[int], keys=None) -> DataFrame:
    """``{c}_lag_{k}``: value of ``c`` on the k-th earlier row of the same series."""
    return df.select("*", *[lag_col(c, k, keys).alias(f"{c}_lag_{k}") for c in columns for k in lags])


def diff_expr(c: str, k: int, keys=None) -> Column:
    return F.col(c) - lag_col(c, k, keys)


def pct_change_expr(c: str, k: int, keys=None) -> Column:
    return safe_div(F.col(c), lag_col(c, k, keys)) - 1


def trend(c: str, n: int, position: str, keys=None) -> Column:
    """Least-squares slope of ``c`` against the row position inside a full window."""
    fr = trailing(n, keys)
    slope = F.try_divide(F.covar_pop(F.col(c), F.col(position)).over(fr), F.var_pop(F.col(position)).over(fr))
    return F.when(enough(c, n, None, keys), slope)


def with_position(df: DataFrame, keys=None, name: str = "_pos") -> DataFrame:
    """Row number (from 1) of each row within its series."""
    return df.withColumn(name, F.row_number().over(series_window(keys)))


def autocorr(c: str, n: int, k: int, lagged: str, keys=None) -> Column:
    """Pearson correlation of (x_t, x_{t-k}) over the n-k pairs inside a full window of n.

    ``lagged`` is the column holding ``lag(c, k)``.  NULL when fewer than two
    pairs exist or a side is constant.
    """
    if n - k < 2:
        return F.lit(None).cast("double")
    fr = trailing(n - k, keys)
    const = (F.max(c).over(fr) == F.min(c).over(fr)) | (F.max(lagged).over(fr) == F.min(lagged).over(fr))
    # corr() divides by a zero variance on constant frames; the covariance form does not.
    r = F.try_divide(F.covar_pop(F.col(c), F.col(lagged)).over(fr),
                     F.stddev_pop(F.col(c)).over(fr) * F.stddev_pop(F.col(lagged)).over(fr))
    return F.when(enough(c, n, None, keys) & ~const, r)


def log_ratio_to_lagged_mean(c: str, period: int, n: int, keys=None, offset: float = 0.5,
                             min_periods: int | None = None) -> tuple[Column, Column]:
    """(rolling mean column, builder) for ln((c + off) / (lag(mean_n, period) + off)).

    Returns the rolling mean expression to materialise first (as ``_m``) and
    the final expression over it; the lag never leaves the series.
    """
    m = rolling("mean", c, n, min_periods, keys)
    b = F.lag("_m", period).over(series_window(keys))
    return m, safe_log(safe_div(F.col(c) + offset, b + offset))


def sequences(df: DataFrame, columns: list[str], n: int, keys=None) -> Column:
    """Array of the last ``n`` rows' feature vectors (null as 0), oldest first."""
    vec = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns])
    return F.collect_list(vec).over(trailing(n, keys))
