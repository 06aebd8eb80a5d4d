"""Seasonal trend decomposition against a direct per-series computation on the edge-case series."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from frames import SCHEMA, edge_panel
from panelcast.operators import calendar
from panelcast.operators.seasonal import seasonal_trend

CUT = dt.date(2017, 12, 1)


def _expected(rows):
    """Per row key: (trend, seasonal, yhat, lower, upper), fitted on rows up to CUT."""
    months = sorted({r[2] for r in rows})
    idx = {m: i for i, m in enumerate(months)}
    out = {}
    series = {}
    for p, c, f, v in rows:
        series.setdefault((p, c), []).append((f, v))
    for key, pts in series.items():
        fit = [(idx[f], v, f.month) for f, v in pts if f <= CUT and v is not None]
        if len(fit) <= 2:
            for f, _ in pts:
                out[(*key, f)] = None
            continue
        xs, ys = [x for x, _, _ in fit], [y for _, y, _ in fit]
        mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
        b = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
        a = my - b * mx
        by_month = {}
        for x, y, m in fit:
            by_month.setdefault(m, []).append(y - (a + b * x))
        season = {m: sum(v) / len(v) for m, v in by_month.items()}
        resid = [y - (a + b * x + season[m]) for x, y, m in fit]
        sd = statistics.stdev(resid) if len(resid) > 1 else 0.0
        for f, _ in pts:
            trend = a + b * idx[f]
            s = season.get(f.month, 0.0)
            out[(*key, f)] = (trend, s, trend + s, trend + s - 1.28 * sd, trend + s + 1.28 * sd)
    return out


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_decomposition_matches_direct_fit(spark):
    rows = edge_panel()
    panel = calendar.add_month_index(spark.createDataFrame(rows, SCHEMA))
    got = seasonal_trend(panel, "tn", fit_until=CUT).collect()
    want = _expected(rows)
    names = ["tn_trend", "tn_seasonal", "tn_yhat", "tn_yhat_lower", "tn_yhat_upper"]
    assert len(got) == len(want)
    checked = 0
    for r in got:
        w = want[(r["product_id"], r["customer_id"], r["fecha"])]
        if w is None:
            assert all(r[n] is None for n in names)
            continue
        checked += 1
        for n, v in zip(names, w):
            assert _close(r[n], v), (r, n, v)
    assert checked > 30
