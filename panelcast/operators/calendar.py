"""Calendar features and the global month index.

The month index numbers the distinct months of a frame from 0 in time order.
A global ``dense_rank`` would move every row into one partition; instead the
distinct months (tens to hundreds of values, whatever the row count) are
numbered on their own and broadcast back to the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_index(df: DataFrame, date_col: str = "fecha", name: str = "date_id") -> DataFrame:
    """Distinct months of ``df`` with their index from 0 and the month count ``_n_months``."""
    months = df.select(date_col).distinct()
    w = Window.orderBy(date_col)
    return months.select(date_col, (F.row_number().over(w) - 1).cast("int").alias(name),
                         F.count("*").over(Window.partitionBy()).alias("_n_months"))


def add_month_index(df: DataFrame, date_col: str = "fecha", name: str = "date_id",
                    months: DataFrame | None = None) -> DataFrame:
    """The month index of each row; ``months`` is that of :func:`add_date_features`."""
    idx = month_index(df if months is None else months, date_col, name).drop("_n_months")
    return df.join(F.broadcast(idx), date_col, "left")


def add_date_features(df: DataFrame, date_col: str = "fecha", months: DataFrame | None = None) -> DataFrame:
    """year, mes, quarter, days_in_month, date_id, date_sin and date_cos of each row.

    ``months`` holds the months of ``df`` where they can be had for less than computing ``df``.
    """
    idx = month_index(df if months is None else months, date_col)
    angle = F.lit(2 * math.pi) * F.col("date_id") / F.col("_n_months")
    d = F.col(date_col)
    return (df.join(F.broadcast(idx), date_col, "left")
              .withColumns({"year": F.year(d).cast("int"), "mes": F.month(d).cast("int"),
                            "quarter": F.quarter(d).cast("int"),
                            "days_in_month": F.dayofmonth(F.last_day(d)).cast("int"),
                            "date_sin": F.sin(angle), "date_cos": F.cos(angle)})
              .drop("_n_months"))
