"""Learner comparison, walk-forward backtest and per-brand fits."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

import oracle
from frames import month
from panelcast.operators import walk_forward as WF


@pytest.fixture(scope="module")
def history():
    """Made-up product series of 20 months, with a gap, a late start and an early end."""
    rng = random.Random(1)
    rows = [(p, month(i), rng.random() * 10 * p) for p in range(1, 9) for i in range(20)]
    return [r for r in rows if not (r[0] == 2 and r[1] == month(9) or r[0] == 3 and r[1] < month(7)
                                    or r[0] == 4 and r[1] > month(14))]


def test_later_months_do_not_change_a_forecast(spark, history):
    listed = spark.createDataFrame([(p,) for p in (1, 2, 3, 4, 4, 99)], "product_id BIGINT")

    def forecasts(rows):
        got = WF.backtest_forecasts(spark.createDataFrame(rows, "product_id BIGINT, fecha DATE, tn DOUBLE"), listed)
        return {(r["test_month"], r["product_id"]): r for r in got.collect()}
    before = forecasts(history)
    cut = month(14)
    after = forecasts([(p, m, 1000.0 if m > cut else tn) for p, m, tn in history])
    assert {m for m, _ in before} == {month(i) for i in range(12, 18)}
    assert {p for _, p in before} == {1, 2, 3, 4} and before.keys() == after.keys()
    for key in before:
        same = all(math.isclose(before[key][m], after[key][m], rel_tol=1e-9) for m in WF.METHODS)
        assert same or key[0] > cut
    assert any(before[k]["model"] != after[k]["model"] for k in before if k[0] > cut)


def test_coefficients_equal_direct_least_squares(spark, history):
    frame = WF.history_frame(spark.createDataFrame(history, "product_id BIGINT, fecha DATE, tn DOUBLE"))
    (_, found), = WF.fit_coefficients(frame, [month(15)])
    rows = [r for r in frame.collect() if r["fecha"] <= month(13)]
    x = np.array([[r[c] for c in WF.INPUTS] for r in rows])
    y = np.array([r["real"] for r in rows])
    weight = 1 / (1 + np.abs(x[:, WF.INPUTS.index("mean_12")]))
    squares = x.T @ (x * weight[:, None])
    want = np.linalg.solve(squares + np.diag(WF.PENALTY * np.diag(squares) + 1e-9), x.T @ (y * weight))
    assert np.allclose(found, want, rtol=1e-6)
