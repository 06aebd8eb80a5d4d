"""Exact order statistics, one-hot vectors and monthly vectors against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from panelcast.jobs import common
from panelcast.operators.category import monthly_value_vector
from panelcast.operators.splits import tail_split


def test_tail_split_keeps_large_ids_apart(spark):
    rows = [(dt.date(2019, 1 + i // 5, 1), (1 << 60) + i) for i in range(20)]
    split = tail_split(spark.createDataFrame(rows, "fecha DATE, id BIGINT"), ["fecha", "id"], 0.35).collect()
    assert sorted(r["id"] - (1 << 60) for r in split if r["is_test"]) == list(range(13, 20))


def test_monthly_vectors_follow_text_order(spark):
    a, b = dt.date(2019, 1, 1), dt.date(2019, 2, 1)
    panel = spark.createDataFrame([(a, "y", 1.0), (a, "x", 2.0), (a, "x", 3.0), (b, "z", 4.0), (b, None, 9.0)],
                                  "fecha DATE, cat1 STRING, tn DOUBLE")
    got = {r["fecha"]: list(r["cat1_totals"]) for r in monthly_value_vector(panel, "cat1").collect()}
    assert got == {a: [5.0, 1.0, 0.0], b: [0.0, 0.0, 4.0]}


def test_months_equal_those_of_the_panel(spark, odd):
    months = [r[0] for r in common.months(spark, odd).collect()]
    assert sorted(months) == sorted(r[0] for r in common.demand_panel(spark, odd).select("fecha").distinct().collect())
