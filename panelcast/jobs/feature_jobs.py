"""Jobs that derive per-series features and targets from the demand panel.

Each job builds the panel from the raw tables and adds its features with
window expressions over the series key; the panel is hash-partitioned by that
key when it is built, so these windows sort within partitions and never
shuffle again.  Customers who never bought a product have equal series of it,
whose features are worked out once.  The reference SQL beside each job states the same rule in
DuckDB's dialect over the raw tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import expm1_nonneg, log1p_nonneg, safe_div, safe_log
from panelcast.jobs import common
from panelcast.jobs.sql_parts import PANEL, PRODUCT_PANEL, with_ctes
from panelcast.operators import calendar
from panelcast.operators import recursive as R
from panelcast.operators import windows as W
from panelcast.operators.panel import for_alike_customers
from panelcast.session import fresh_dir
from panelcast.sources.tables import write_parquet

KEY = ["product_id", "customer_id", "fecha"]
SERIES = ["product_id", "customer_id"]

_W_SQL = "WINDOW w AS (PARTITION BY product_id, customer_id ORDER BY fecha)"


def _frame(n: int, part: str = "product_id, customer_id") -> str:
    return f"(PARTITION BY {part} ORDER BY fecha ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Lags 1, 2, 3, 6, 12 of tn, and lags of requested tons and stock."""
    panel, alike = common.distinct_series(spark, root)
    spec = [("tn", [1, 2, 3, 6, 12]), ("cust_request_tn", [1, 12]), ("stock_final", [1])]
    rows = panel.select(*KEY, *[W.lag_col(c, k).alias(f"{c}_lag_{k}") for c, ks in spec for k in ks])
    return for_alike_customers(rows, alike)


LAG_FEATURES_SQL = with_ctes(PANEL, final=f"""
SELECT product_id, customer_id, fecha,
  lag(tn, 1) OVER w AS tn_lag_1, lag(tn, 2) OVER w AS tn_lag_2, lag(tn, 3) OVER w AS tn_lag_3,
  lag(tn, 6) OVER w AS tn_lag_6, lag(tn, 12) OVER w AS tn_lag_12,
  lag(cust_request_tn, 1) OVER w AS cust_request_tn_lag_1, lag(cust_request_tn, 12) OVER w AS cust_request_tn_lag_12,
  lag(stock_final, 1) OVER w AS stock_final_lag_1
FROM panel {_W_SQL}""")


def diff_pct_change_features(spark: SparkSession, root: str) -> DataFrame:
    """Differences and percent changes of tn against 1, 3 and 12 rows earlier."""
    panel, alike = common.distinct_series(spark, root)
    ks = [1, 3, 12]
    rows = panel.select(*KEY, *[W.diff_expr("tn", k).alias(f"tn_diff_{k}") for k in ks],
                        *[W.pct_change_expr("tn", k).alias(f"tn_pct_change_{k}") for k in ks])
    return for_alike_customers(rows, alike)


DIFF_PCT_CHANGE_FEATURES_SQL = with_ctes(PANEL, final=f"""
SELECT product_id, customer_id, fecha,
  tn - lag(tn, 1) OVER w AS tn_diff_1, tn - lag(tn, 3) OVER w AS tn_diff_3, tn - lag(tn, 12) OVER w AS tn_diff_12,
  CASE WHEN lag(tn, 1) OVER w <> 0 THEN tn / lag(tn, 1) OVER w - 1 END AS tn_pct_change_1,
  CASE WHEN lag(tn, 3) OVER w <> 0 THEN tn / lag(tn, 3) OVER w - 1 END AS tn_pct_change_3,
  CASE WHEN lag(tn, 12) OVER w <> 0 THEN tn / lag(tn, 12) OVER w - 1 END AS tn_pct_change_12
FROM panel {_W_SQL}""")


ROLLING_STATS = ["mean", "std", "min", "max", "median"]


def rolling_stats(spark: SparkSession, root: str, windows=(3, 6, 12)) -> DataFrame:
    """Trailing mean, sample std, min, max and exact median of tn over full windows."""
    panel, alike = common.distinct_series(spark, root)
    rows = panel.select(*KEY, *[W.rolling(s, "tn", n).alias(f"tn_rolling_{s}_{n}")
                                for n in windows for s in ROLLING_STATS])
    return for_alike_customers(rows, alike)


def _rolling_sql() -> str:
    sql_fn = {"mean": "avg(tn)", "std": "stddev_samp(tn)", "min": "min(tn)", "max": "max(tn)",
              "median": "quantile_cont(tn, 0.5)"}
    cols = []
    for n in (3, 6, 12):
        for s in ROLLING_STATS:
            cols.append(f"CASE WHEN count(tn) OVER {_frame(n)} >= {n} THEN {sql_fn[s]} OVER {_frame(n)} END "
                        f"AS tn_rolling_{s}_{n}")
    return with_ctes(PANEL, final="SELECT product_id, customer_id, fecha,\n  " + ",\n  ".join(cols) + "\nFROM panel")


ROLLING_STATS_SQL = _rolling_sql()


def rolling_shape_stats(spark: SparkSession, root: str, windows=(6, 12)) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis, and z-score of tn over full windows."""
    panel, alike = common.distinct_series(spark, root)
    cols = []
    for n in windows:
        cols += [W.rolling_skew("tn", n).alias(f"tn_rolling_skew_{n}"),
                 W.rolling_kurt("tn", n).alias(f"tn_rolling_kurt_{n}"),
                 W.rolling_zscore("tn", n).alias(f"tn_rolling_zscore_{n}")]
    return for_alike_customers(panel.select(*KEY, *cols), alike)


def _shape_sql() -> str:
    cols = []
    for n in (6, 12):
        f = _frame(n)
        full = f"count(tn) OVER {f} >= {n}"
        const = f"max(tn) OVER {f} = min(tn) OVER {f}"
        cols += [
            f"CASE WHEN {full} THEN CASE WHEN {const} THEN 0.0 ELSE skewness(tn) OVER {f} END END AS tn_rolling_skew_{n}",
            f"CASE WHEN {full} THEN CASE WHEN {const} THEN -3.0 ELSE kurtosis(tn) OVER {f} END END AS tn_rolling_kurt_{n}",
            f"CASE WHEN {full} THEN (tn - avg(tn) OVER {f}) / (stddev_samp(tn) OVER {f} + 0.000001) END "
            f"AS tn_rolling_zscore_{n}",
        ]
    return with_ctes(PANEL, final="SELECT product_id, customer_id, fecha,\n  " + ",\n  ".join(cols) + "\nFROM panel")


ROLLING_SHAPE_STATS_SQL = _shape_sql()


def rolling_autocorr_trend(spark: SparkSession, root: str) -> DataFrame:
    """Autocorrelation at lags 1 and 3 inside 12-row windows, and trend slopes over 6 and 12 rows."""
    panel, alike = common.distinct_series(spark, root)
    base = W.with_position(panel.select(*KEY, "tn"))
    base = base.select("*", W.lag_col("tn", 1).alias("_l1"), W.lag_col("tn", 3).alias("_l3"))
    rows = base.select(*KEY,
                       W.autocorr("tn", 12, 1, "_l1").alias("tn_autocorr_12_1"),
                       W.autocorr("tn", 12, 3, "_l3").alias("tn_autocorr_12_3"),
                       W.trend("tn", 6, "_pos").alias("tn_trend_6"),
                       W.trend("tn", 12, "_pos").alias("tn_trend_12"))
    return for_alike_customers(rows, alike)


def _autocorr_sql() -> str:
    def ac(k):
        f = _frame(12 - k)
        return (f"CASE WHEN count(tn) OVER {_frame(12)} >= 12 AND max(tn) OVER {f} <> min(tn) OVER {f} "
                f"AND max(l{k}) OVER {f} <> min(l{k}) OVER {f} THEN corr(tn, l{k}) OVER {f} END AS tn_autocorr_12_{k}")

    def tr(n):
        return (f"CASE WHEN count(tn) OVER {_frame(n)} >= {n} THEN regr_slope(tn, pos) OVER {_frame(n)} END "
                f"AS tn_trend_{n}")
    return with_ctes(PANEL, f"""
b AS (SELECT product_id, customer_id, fecha, tn, CAST(row_number() OVER w AS DOUBLE) AS pos,
             lag(tn, 1) OVER w AS l1, lag(tn, 3) OVER w AS l3 FROM panel {_W_SQL})""",
                     final=f"SELECT product_id, customer_id, fecha, {ac(1)}, {ac(3)}, {tr(6)}, {tr(12)} FROM b")


ROLLING_AUTOCORR_TREND_SQL = _autocorr_sql()


def diff_log_ratio_feature(spark: SparkSession, root: str) -> DataFrame:
    """ln((tn + 0.5) / (12-row mean two rows earlier + 0.5)), per series."""
    panel, alike = common.distinct_series(spark, root)
    m, ratio = W.log_ratio_to_lagged_mean("tn", 2, 12)
    rows = panel.select(*KEY, "tn", m.alias("_m")).select(*KEY, ratio.alias("tn_log_ratio_2_12"))
    return for_alike_customers(rows, alike)


DIFF_LOG_RATIO_FEATURE_SQL = with_ctes(PANEL, f"""
m AS (SELECT *, CASE WHEN count(tn) OVER {_frame(12)} >= 12 THEN avg(tn) OVER {_frame(12)} END AS m FROM panel),
b AS (SELECT *, lag(m, 2) OVER w AS b FROM m {_W_SQL})""", final="""
SELECT product_id, customer_id, fecha,
  CASE WHEN b IS NOT NULL AND b + 0.5 <> 0 AND (tn + 0.5) / (b + 0.5) > 0 THEN ln((tn + 0.5) / (b + 0.5)) END
    AS tn_log_ratio_2_12
FROM b""")


def ema_features(spark: SparkSession, root: str) -> DataFrame:
    """Exponential moving averages of tn with spans 3, 6 and 12."""
    panel, alike = common.distinct_series(spark, root)
    return for_alike_customers(R.ema_features(panel, "tn", (3, 6, 12)), alike)


def _ema_sql() -> str:
    a = {s: 2.0 / (s + 1.0) for s in (3, 6, 12)}

    def nxt(s):
        return (f"CASE WHEN n.tn IS NULL THEN r.e{s} WHEN r.e{s} IS NULL THEN n.tn "
                f"ELSE r.e{s} * {1 - a[s]!r} + n.tn * {a[s]!r} END")
    body = PANEL + f""",
n AS (SELECT product_id, customer_id, fecha, tn,
             row_number() OVER (PARTITION BY product_id, customer_id ORDER BY fecha) AS rn FROM panel),
r AS (
  SELECT product_id, customer_id, fecha, rn, tn AS e3, tn AS e6, tn AS e12 FROM n WHERE rn = 1
  UNION ALL
  SELECT n.product_id, n.customer_id, n.fecha, n.rn, {nxt(3)}, {nxt(6)}, {nxt(12)}
  FROM r JOIN n ON n.product_id = r.product_id AND n.customer_id = r.customer_id AND n.rn = r.rn + 1)"""
    return ("WITH RECURSIVE " + body.strip() +
            "\nSELECT product_id, customer_id, fecha, e3 AS tn_ema_3, e6 AS tn_ema_6, e12 AS tn_ema_12 FROM r")


EMA_FEATURES_SQL = _ema_sql()


def macd_ppo_trix(spark: SparkSession, root: str) -> DataFrame:
    """MACD (6, 13, 3), PPO (12, 3, 9) and TRIX (12) of tn per series."""
    panel, alike = common.distinct_series(spark, root)
    return for_alike_customers(R.macd_ppo_trix(panel, "tn"), alike)


def rsi_stoch_tsi_kama(spark: SparkSession, root: str) -> DataFrame:
    """RSI 6, stochastic RSI (7, 3, 3), TSI (10, 4) and KAMA 10 of tn per series."""
    panel, alike = common.distinct_series(spark, root)
    return for_alike_customers(R.momentum_indicators(panel, "tn"), alike)


def bollinger_frame(panel: DataFrame, column: str = "tn", keys=None) -> DataFrame:
    """Bollinger bands (12, 2), ulcer index 8, DPO 8 and ROC 12 of ``column``."""
    keys = keys or SERIES
    x = F.col(column)
    f12, f8 = W.trailing(12, keys), W.trailing(8, keys)
    full12 = W.enough(column, 12, None, keys)
    m12 = F.when(full12, F.avg(x).over(f12))
    s12 = F.when(full12, F.stddev_pop(x).over(f12))
    mx8 = F.when(W.enough(column, 8, None, keys), F.max(x).over(f8))
    step1 = W.with_position(panel.select(*keys, "fecha", x.alias(column)), keys).select(
        "*", m12.alias("_m12"), s12.alias("_s12"),
        safe_div(F.lit(100.0) * (x - mx8), mx8).alias("_dd"),
        F.when(W.enough(column, 8, None, keys), F.avg(x).over(f8)).alias("_m8"),
        W.lag_col(column, 5, keys).alias("_l5"), W.lag_col(column, 12, keys).alias("_l12"))
    hi = F.col("_m12") + 2 * F.col("_s12")
    lo = F.col("_m12") - 2 * F.col("_s12")
    ulcer = F.when((F.col("_pos") >= 15) & (F.count("_dd").over(f8) >= 8),
                   F.sqrt(F.avg(F.col("_dd") * F.col("_dd")).over(f8)))
    return step1.select(
        *keys, "fecha",
        hi.alias("bb_high"), lo.alias("bb_low"), F.col("_m12").alias("bb_mid"),
        safe_div(F.lit(100.0) * (hi - lo), F.col("_m12")).alias("bb_width"),
        safe_div(x - lo, hi - lo).alias("bb_pos"),
        ulcer.alias("ulcer_8"),
        (F.col("_l5") - F.col("_m8")).alias("dpo_8"),
        safe_div(F.lit(100.0) * (x - F.col("_l12")), F.col("_l12")).alias("roc_12"))


def bollinger_ulcer_dpo_roc(spark: SparkSession, root: str) -> DataFrame:
    """Bollinger bands, ulcer index, detrended price oscillator and rate of change of tn."""
    panel, alike = common.distinct_series(spark, root)
    return for_alike_customers(bollinger_frame(panel, "tn"), alike)


BOLLINGER_ULCER_DPO_ROC_SQL = with_ctes(PANEL, f"""
a AS (
  SELECT product_id, customer_id, fecha, tn, row_number() OVER w AS pos,
    CASE WHEN count(tn) OVER {_frame(12)} >= 12 THEN avg(tn) OVER {_frame(12)} END AS m12,
    CASE WHEN count(tn) OVER {_frame(12)} >= 12 THEN stddev_pop(tn) OVER {_frame(12)} END AS s12,
    CASE WHEN count(tn) OVER {_frame(8)} >= 8 THEN max(tn) OVER {_frame(8)} END AS mx8,
    CASE WHEN count(tn) OVER {_frame(8)} >= 8 THEN avg(tn) OVER {_frame(8)} END AS m8,
    lag(tn, 5) OVER w AS l5, lag(tn, 12) OVER w AS l12
  FROM panel {_W_SQL}),
b AS (SELECT *, m12 + 2 * s12 AS hi, m12 - 2 * s12 AS lo,
             CASE WHEN mx8 <> 0 THEN 100.0 * (tn - mx8) / mx8 END AS dd FROM a)""", final=f"""
SELECT product_id, customer_id, fecha, hi AS bb_high, lo AS bb_low, m12 AS bb_mid,
  CASE WHEN m12 <> 0 THEN 100.0 * (hi - lo) / m12 END AS bb_width,
  CASE WHEN hi - lo <> 0 THEN (tn - lo) / (hi - lo) END AS bb_pos,
  CASE WHEN pos >= 15 AND count(dd) OVER {_frame(8)} >= 8 THEN sqrt(avg(dd * dd) OVER {_frame(8)}) END AS ulcer_8,
  l5 - m8 AS dpo_8,
  CASE WHEN l12 <> 0 THEN 100.0 * (tn - l12) / l12 END AS roc_12
FROM b""")


def target_frame(panel: DataFrame, column: str = "tn", keys=None) -> DataFrame:
    keys = keys or SERIES
    lead1, lead2 = W.lead_col(column, 1, keys), W.lead_col(column, 2, keys)
    x = F.col(column)
    return panel.select(*keys, "fecha", x.alias(column), lead2.alias("target"), (lead2 - x).alias("target_diff"),
                        (lead1 - x).alias("target_1"), (lead2 - lead1).alias("target_2"))


def target_two_ahead(spark: SparkSession, root: str) -> DataFrame:
    """Targets per series row: tn two rows ahead, its change from now and both one-step changes."""
    panel, alike = common.distinct_series(spark, root)
    return for_alike_customers(target_frame(panel), alike)


TARGET_TWO_AHEAD_SQL = with_ctes(PANEL, final=f"""
SELECT product_id, customer_id, fecha, tn, lead(tn, 2) OVER w AS target, lead(tn, 2) OVER w - tn AS target_diff,
  lead(tn, 1) OVER w - tn AS target_1, lead(tn, 2) OVER w - lead(tn, 1) OVER w AS target_2
FROM panel {_W_SQL}""")


def log_ratio_target(df: DataFrame, base: str, target: str, adj: float) -> tuple:
    """(ratio, log, back) of the damped growth target ln((target + adj) / (base + adj))."""
    ratio = safe_div(F.col(target) + F.lit(adj), F.col(base) + F.lit(adj))
    log_t = safe_log(ratio)
    back = F.exp(log_t) * (F.col(base) + F.lit(adj)) - F.lit(adj)
    return ratio, log_t, back


def target_log_ratio(spark: SparkSession, root: str, adj: float = 50.0) -> DataFrame:
    """Damped log growth from now to two months ahead, and its inverse."""
    panel, alike = common.distinct_series(spark, root)
    t = panel.select(*KEY, "tn", W.lead_col("tn", 2).alias("target"))
    ratio, log_t, _ = log_ratio_target(t, "tn", "target", adj)
    t = t.select(*KEY, "tn", "target", ratio.alias("ratio_target"), log_t.alias("log_target"))
    back = F.exp("log_target") * (F.col("tn") + F.lit(adj)) - F.lit(adj)
    rows = t.select(*KEY, "target", "ratio_target", "log_target", back.alias("back"))
    return for_alike_customers(rows, alike)


TARGET_LOG_RATIO_SQL = with_ctes(PANEL, f"""
t AS (SELECT product_id, customer_id, fecha, tn, lead(tn, 2) OVER w AS target FROM panel {_W_SQL}),
r AS (SELECT *, CASE WHEN tn + 50 <> 0 THEN (target + 50) / (tn + 50) END AS ratio_target FROM t),
l AS (SELECT *, CASE WHEN ratio_target > 0 THEN ln(ratio_target) END AS log_target FROM r)""", final="""
SELECT product_id, customer_id, fecha, target, ratio_target, log_target, exp(log_target) * (tn + 50) - 50 AS back
FROM l""")


def residual_frame(ppanel: DataFrame, n: int = 3, offset: float = 0.5) -> DataFrame:
    keys = ["product_id"]
    base = W.rolling("mean", "tn", n, None, keys)
    t = ppanel.select("product_id", "fecha", base.alias("base"), W.lead_col("tn", 2, keys).alias("lead2"))
    res = safe_log(safe_div(F.col("lead2") + offset, F.col("base") + offset))
    t = t.select("*", res.alias("residual"))
    return t.select("*", (F.exp("residual") * (F.col("base") + offset) - offset).alias("back"))


def residual_target(spark: SparkSession, root: str) -> DataFrame:
    """Log of tons two months ahead over the trailing 3-month mean, per product, and its inverse."""
    return residual_frame(common.product_panel(spark, root), 3)


RESIDUAL_TARGET_SQL = with_ctes(PRODUCT_PANEL, f"""
t AS (SELECT product_id, fecha,
        CASE WHEN count(tn) OVER {_frame(3, 'product_id')} >= 3 THEN avg(tn) OVER {_frame(3, 'product_id')} END AS base,
        lead(tn, 2) OVER (PARTITION BY product_id ORDER BY fecha) AS lead2 FROM ppanel),
r AS (SELECT *, CASE WHEN base + 0.5 <> 0 AND (lead2 + 0.5) / (base + 0.5) > 0
                     THEN ln((lead2 + 0.5) / (base + 0.5)) END AS residual FROM t)""", final="""
SELECT product_id, fecha, base, lead2, residual, exp(residual) * (base + 0.5) - 0.5 AS back FROM r""")


def log1p_transform(spark: SparkSession, root: str) -> DataFrame:
    """ln(1 + c) of non-negative demand columns of the product panel, and the inverse."""
    p = common.product_panel(spark, root)
    cols = ["tn", "cust_request_tn"]
    t = p.select("product_id", "fecha", *[log1p_nonneg(c).alias(f"{c}_log1p") for c in cols])
    return t.select("product_id", "fecha", *[f"{c}_log1p" for c in cols],
                    *[expm1_nonneg(f"{c}_log1p").alias(f"{c}_back") for c in cols])


LOG1P_TRANSFORM_SQL = with_ctes(PRODUCT_PANEL, """
t AS (SELECT product_id, fecha,
        CASE WHEN tn >= 0 THEN ln(1 + tn) WHEN tn < 0 THEN 0.0 END AS tn_log1p,
        CASE WHEN cust_request_tn >= 0 THEN ln(1 + cust_request_tn) WHEN cust_request_tn < 0 THEN 0.0 END
          AS cust_request_tn_log1p FROM ppanel)""", final="""
SELECT product_id, fecha, tn_log1p, cust_request_tn_log1p,
  CASE WHEN tn_log1p >= 0 THEN exp(tn_log1p) - 1 WHEN tn_log1p < 0 THEN 0.0 END AS tn_back,
  CASE WHEN cust_request_tn_log1p >= 0 THEN exp(cust_request_tn_log1p) - 1
       WHEN cust_request_tn_log1p < 0 THEN 0.0 END AS cust_request_tn_back
FROM t""")


def date_features(spark: SparkSession, root: str) -> DataFrame:
    """Year, month, quarter, days in month, global month index and its yearly sine and cosine."""
    panel, months = common.panel_and_months(spark, root)
    return calendar.add_date_features(panel, months=months).select(
        *KEY, "year", "mes", "quarter", "days_in_month", "date_id", "date_sin", "date_cos")


DATE_FEATURES_SQL = with_ctes(PANEL, """
m AS (SELECT fecha, CAST(row_number() OVER (ORDER BY fecha) - 1 AS INTEGER) AS date_id, count(*) OVER () AS n
      FROM (SELECT DISTINCT fecha FROM panel))""", final=f"""
SELECT p.product_id, p.customer_id, p.fecha, CAST(year(p.fecha) AS INTEGER) AS year,
  CAST(month(p.fecha) AS INTEGER) AS mes, CAST(quarter(p.fecha) AS INTEGER) AS quarter,
  CAST(day(last_day(p.fecha)) AS INTEGER) AS days_in_month, m.date_id,
  sin(2 * pi() * m.date_id / m.n) AS date_sin, cos(2 * pi() * m.date_id / m.n) AS date_cos
FROM panel p JOIN m USING (fecha)""")


def sequence_windows(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """Per series month with 11 earlier rows: the last 12 [tn, cust_request_tn, stock_final] vectors."""
    panel, alike = common.distinct_series(spark, root)
    seq = W.sequences(panel, ["tn", "cust_request_tn", "stock_final"], n)
    t = W.with_position(panel).select(*KEY, "_pos", seq.alias("seq"), W.lead_col("tn", 2).alias("target"))
    return for_alike_customers(t.filter(F.col("_pos") >= n).select(*KEY, "seq", "target"), alike)


SEQUENCE_WINDOWS_SQL = with_ctes(PANEL, f"""
v AS (SELECT *, [coalesce(tn, 0.0), coalesce(cust_request_tn, 0.0), coalesce(stock_final, 0.0)] AS vec,
             row_number() OVER w AS pos, lead(tn, 2) OVER w AS target FROM panel {_W_SQL})""", final=f"""
SELECT product_id, customer_id, fecha, list(vec) OVER {_frame(12)} AS seq, target
FROM v QUALIFY pos >= 12""")


def demand_outlier_months(spark: SparkSession, root: str, score: Callable = W.median_distance, n: int = 12) -> DataFrame:
    """Product months whose tons stand out from the product's last ``n`` months.

    ``score`` may be any function from the tons of a window, in time order, to one number; a month stands out
    if its score is over 3 on either side.  The share of such months is written to ``shares`` by month.
    """
    base = fresh_dir(spark, "demand_outlier_months")
    panel = common.stored_product_panel(spark, root)
    scored = panel.select("product_id", "fecha", "tn", W.custom(score, "tn", n, ["product_id"]).alias("score"))
    write_parquet(scored.withColumn("is_outlier", F.coalesce(F.abs("score") > 3, F.lit(False))), f"{base}/months")
    months = spark.read.parquet(f"{base}/months")
    write_parquet(months.groupBy("fecha").agg(F.avg(F.col("is_outlier").cast("int")).alias("share")), f"{base}/shares")
    return months


DEMAND_OUTLIER_MONTHS_SQL = with_ctes(PRODUCT_PANEL, """
recent AS (SELECT product_id, fecha, tn, list(tn) OVER (PARTITION BY product_id ORDER BY fecha
                                                        ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS tons FROM ppanel),
middle AS (SELECT *, list_median(tons) AS med FROM recent),
spread AS (SELECT *, list_median(list_transform(tons, lambda x: abs(x - med))) AS mad FROM middle),
scores AS (SELECT *, CASE WHEN len(tons) = 12 AND mad >= 0.000001 THEN (tn - med) / (1.4826 * mad) END AS score
           FROM spread)""", final="""
SELECT product_id, fecha, tn, score, coalesce(abs(score) > 3, false) AS is_outlier FROM scores""")


def ratio_trend_features(spark: SparkSession, root: str) -> DataFrame:
    """Sold over requested tons, short minus long mean, stock cover and size-weighted quantity."""
    panel, alike = common.distinct_series(spark, root)
    m3, m6 = W.rolling("mean", "tn", 3), W.rolling("mean", "tn", 6)
    t = panel.select(*KEY, "tn", "cust_request_tn", "stock_final", "cust_request_qty", "sku_size",
                     m3.alias("_m3"), m6.alias("_m6"))
    rows = t.select(*KEY,
                    F.coalesce(safe_div("tn", "cust_request_tn"), F.lit(0.0)).alias("ratio_tn_request"),
                    (F.col("_m3") - F.col("_m6")).alias("tn_tendencia"),
                    safe_div("stock_final", F.col("_m3") + 1).alias("stock_ratio"),
                    (F.col("cust_request_qty") * F.col("sku_size")).cast("double").alias("qty_x_size"))
    return for_alike_customers(rows, alike)


RATIO_TREND_FEATURES_SQL = with_ctes(PANEL, f"""
t AS (SELECT *, CASE WHEN count(tn) OVER {_frame(3)} >= 3 THEN avg(tn) OVER {_frame(3)} END AS m3,
                CASE WHEN count(tn) OVER {_frame(6)} >= 6 THEN avg(tn) OVER {_frame(6)} END AS m6 FROM panel)""",
                                     final="""
SELECT product_id, customer_id, fecha,
  coalesce(CASE WHEN cust_request_tn <> 0 THEN tn / cust_request_tn END, 0.0) AS ratio_tn_request,
  m3 - m6 AS tn_tendencia,
  CASE WHEN m3 + 1 <> 0 THEN stock_final / (m3 + 1) END AS stock_ratio,
  CAST(cust_request_qty * sku_size AS DOUBLE) AS qty_x_size
FROM t""")

