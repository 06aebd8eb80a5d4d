"""Time splits, fold assignment and row weights.

Month-level rules (roles, positional splits, decay weights) are computed on
the distinct months of a frame, a table of tens to hundreds of rows whatever
the data size, and broadcast back.  Row-level rules are pure functions of the
row's key (hash folds) or use distributed selection (the chronological tail
split), so nothing depends on partitioning or row order.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.selection import order_statistics


def time_roles(months: DataFrame, test_month: dt.date, gap: int = 1,
               start: dt.date = dt.date(2017, 1, 1)) -> DataFrame:
    """is_train, is_test and is_scaler per distinct month.

    Train months are strictly before ``test_month - (1 + gap)`` months, so the
    two-months-ahead target of a train row never reaches the test month.
    """
    f = F.col("fecha")
    t = F.lit(test_month)
    return months.select(
        "fecha",
        ((f >= F.lit(start)) & (f < F.add_months(t, -(1 + gap)))).alias("is_train"),
        (f == t).alias("is_test"),
        ((f >= F.lit(start)) & (f <= t)).alias("is_scaler"))


def positional_roles(months: DataFrame) -> DataFrame:
    """Role by position from the latest month: forecast, (gap), test, eval, train."""
    pos = F.row_number().over(Window.orderBy(F.desc("fecha")))
    t = months.select("fecha", pos.alias("_p"))
    role = (F.when(F.col("_p") == 1, "forecast").when(F.col("_p") == 3, "test")
             .when(F.col("_p") == 4, "eval").when(F.col("_p") >= 5, "train"))
    return t.select("fecha", role.alias("role"))


def decay_weights(months: DataFrame, train_end: dt.date, decay: float = 0.99) -> DataFrame:
    """decay ** (n - r - 1) for the r-th of n train months (time order), 1 for later months."""
    train = months.filter(F.col("fecha") <= F.lit(train_end))
    ranked = train.select("fecha", (F.row_number().over(Window.orderBy("fecha")) - 1).alias("_r"),
                          F.count("*").over(Window.partitionBy()).alias("_n"))
    w = ranked.select("fecha", F.pow(F.lit(decay), F.col("_n") - F.col("_r") - 1).alias("weight"))
    return months.join(w, "fecha", "left").select("fecha", F.coalesce("weight", F.lit(1.0)).alias("weight"))


def hash_fold(cols: list[str], k: int, seed: int = 42) -> Column:
    """A fold 0..k-1 that is a pseudo-random function of the given columns and the seed only."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols], F.lit(seed)), F.lit(k)).cast("int")


def tail_split(df: DataFrame, order: list[str], share: float = 0.2) -> DataFrame:
    """is_test for the last ``share`` of rows in the lexicographic ``order`` (keys unique).

    The boundary row is found level by level: the value of the first order
    column by exact selection, then that of the next column within it, and so
    on.  No window spans the whole frame, and only bucket counts are collected.
    """
    n = df.count()
    keep = 1 - Fraction(str(share))
    n_train = (n * keep.numerator) // keep.denominator
    if n_train >= n:
        return df.withColumn("is_test", F.lit(False))
    if n_train == 0:
        return df.withColumn("is_test", F.lit(True))
    # Find the key of the n_train-th row (1-based); rows after it are test rows.
    remaining = n_train
    scope = df
    bound = []
    for c in order:
        value = order_statistics(scope, {c: [remaining]})[c, remaining]
        bound.append(value)
        remaining -= scope.filter(F.col(c) < F.lit(value)).count()
        scope = scope.filter(F.col(c) == F.lit(value))
    after = F.lit(False)
    for i in reversed(range(len(order))):
        c = F.col(order[i])
        lit = F.lit(bound[i]).cast(df.schema[order[i]].dataType)
        after = (c > lit) | ((c == lit) & after) if i < len(order) - 1 else (c > lit)
    return df.withColumn("is_test", after)
