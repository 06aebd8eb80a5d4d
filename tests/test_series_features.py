"""Window and recursive series features against direct Python computations on edge-case series."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from frames import SCHEMA, edge_panel
from panelcast.jobs import feature_jobs
from panelcast.operators import windows as W

KEY = ["product_id", "customer_id", "fecha"]


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(edge_panel(), SCHEMA).repartition(3)


def _by_series(rows, cols):
    out = {}
    for r in sorted(rows, key=lambda r: (r["product_id"], r["customer_id"], r["fecha"])):
        out.setdefault((r["product_id"], r["customer_id"]), []).append({c: r[c] for c in cols})
    return out


def _series_values():
    s = {}
    for p, c, _, v in edge_panel():
        s.setdefault((p, c), []).append(v)
    return s


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def _window(xs, i, n):
    w = xs[max(0, i - n + 1): i + 1]
    return w if len(w) == n and all(v is not None for v in w) else None


def _skew(w):
    n = len(w)
    m = sum(w) / n
    m2 = sum((x - m) ** 2 for x in w) / n
    m3 = sum((x - m) ** 3 for x in w) / n
    if max(w) == min(w):
        return 0.0
    return math.sqrt(n * (n - 1)) / (n - 2) * m3 / m2 ** 1.5


def _kurt(w):
    n = len(w)
    m = sum(w) / n
    m2 = sum((x - m) ** 2 for x in w) / n
    m4 = sum((x - m) ** 4 for x in w) / n
    if max(w) == min(w):
        return -3.0
    g2 = m4 / m2 ** 2 - 3
    return ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))


def test_rolling_statistics_match_direct_computation(panel):
    cols = []
    for n in (3, 6):
        cols += [W.rolling(s, "tn", n).alias(f"{s}_{n}") for s in ("mean", "std", "min", "max", "median")]
        cols += [W.rolling_skew("tn", n).alias(f"skew_{n}"), W.rolling_kurt("tn", n).alias(f"kurt_{n}")]
    rows = panel.select(*KEY, *cols).collect()
    got = _by_series(rows, [f"{s}_{n}" for n in (3, 6) for s in
                            ("mean", "std", "min", "max", "median", "skew", "kurt")])
    for key, xs in _series_values().items():
        for i in range(len(xs)):
            for n in (3, 6):
                w = _window(xs, i, n)
                m = None if w is None else sum(w) / n
                exp = {
                    "mean": m,
                    "std": None if w is None else math.sqrt(sum((x - m) ** 2 for x in w) / (n - 1)),
                    "min": None if w is None else min(w),
                    "max": None if w is None else max(w),
                    "median": None if w is None else (sorted(w)[(n - 1) // 2] + sorted(w)[n // 2]) / 2,
                    "skew": None if w is None else _skew(w),
                    "kurt": None if w is None or n < 4 else _kurt(w),
                }
                for s, v in exp.items():
                    assert _close(got[key][i][f"{s}_{n}"], v, 1e-7), (key, i, s, n)


def test_constant_window_shape_values(panel):
    rows = panel.filter("product_id = 1 AND customer_id = 2").select(
        *KEY, W.rolling_skew("tn", 6).alias("s"), W.rolling_kurt("tn", 6).alias("k")).orderBy("fecha").collect()
    assert all(r["s"] is None for r in rows[:5]) and all(r["s"] == 0.0 for r in rows[5:])
    assert all(r["k"] == -3.0 for r in rows[5:])


def test_lags_never_cross_series(panel):
    rows = panel.select(*KEY, W.lag_col("tn", 1).alias("l1")).collect()
    got = _by_series(rows, ["l1"])
    for key, xs in _series_values().items():
        assert got[key][0]["l1"] is None
        for i in range(1, len(xs)):
            assert got[key][i]["l1"] == xs[i - 1]


def _ema(xs, span):
    a, y, out = 2 / (span + 1), None, []
    for x in xs:
        if x is not None:
            y = x if y is None else (1 - a) * y + a * x
        out.append(y)
    return out


def _rsi(xs, n):
    g = lo = None
    out = []
    for i, x in enumerate(xs):
        if i > 0 and x is not None and xs[i - 1] is not None:
            d = x - xs[i - 1]
            gain, loss = max(d, 0.0), max(-d, 0.0)
            g = gain if g is None else (1 - 1 / n) * g + gain / n
            lo = loss if lo is None else (1 - 1 / n) * lo + loss / n
        if i + 1 < n + 1 or g is None:
            out.append(None)
        elif lo == 0:
            out.append(100.0)
        else:
            out.append(100 - 100 / (1 + g / lo))
    return out


def test_autocorr_null_on_constant_and_matches_pearson(panel):
    base = W.with_position(panel).select("*", W.lag_col("tn", 1).alias("_l1"))
    rows = base.select(*KEY, W.autocorr("tn", 6, 1, "_l1").alias("ac"),
                       W.trend("tn", 6, "_pos").alias("tr")).collect()
    got = _by_series(rows, ["ac", "tr"])
    for key, xs in _series_values().items():
        for i in range(len(xs)):
            w = _window(xs, i, 6)
            if w is None:
                assert got[key][i]["ac"] is None and got[key][i]["tr"] is None
                continue
            a, b = w[1:], w[:-1]
            ma, mb = sum(a) / 5, sum(b) / 5
            va, vb = sum((x - ma) ** 2 for x in a), sum((x - mb) ** 2 for x in b)
            cov = sum((x - ma) * (y - mb) for x, y in zip(a, b))
            exp = None if max(a) == min(a) or max(b) == min(b) else cov / math.sqrt(va * vb)
            assert _close(got[key][i]["ac"], exp, 1e-7)
            pos = list(range(6))
            mp, mw = 2.5, sum(w) / 6
            slope = sum((p - mp) * (x - mw) for p, x in zip(pos, w)) / sum((p - mp) ** 2 for p in pos)
            assert _close(got[key][i]["tr"], slope, 1e-7)


def test_target_laws(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t = feature_jobs.target_two_ahead(spark, root)
    bad = t.filter(F.abs(F.col("target_1") + F.col("target_2") - F.col("target_diff")) > 1e-9).count()
    assert bad == 0
    lr = feature_jobs.target_log_ratio(spark, root)
    assert lr.filter(F.col("log_target").isNotNull() & (F.abs(F.col("back") - F.col("target")) > 1e-6)).count() == 0
    r = feature_jobs.residual_target(spark, root)
    assert r.filter(F.col("residual").isNotNull() & (F.abs(F.col("back") - F.col("lead2")) > 1e-6)).count() == 0


def test_features_do_not_depend_on_partitioning(spark, panel):
    def run(df):
        cols = [W.rolling("mean", "tn", 3).alias("m"), W.lag_col("tn", 2).alias("l")]
        return sorted(tuple(r) for r in df.select(*KEY, *cols).collect())
    assert run(panel.repartition(1)) == run(panel.repartition(7, "fecha"))
