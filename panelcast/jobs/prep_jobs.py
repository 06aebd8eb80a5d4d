"""Jobs that prepare the panel for training: scalers, weights, splits, folds and encodings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.jobs import common
from panelcast.jobs.sql_parts import CLEAN_PRODUCTS, FACTS, PANEL, PRODUCT_PANEL, with_ctes
from panelcast.operators import calendar, encoding
from panelcast.operators import scaling as S
from panelcast.operators import splits as SP
from panelcast.operators.category import join_small
from panelcast.session import fresh_dir
from panelcast.sources.tables import read_table, write_parquet

KEY = ["product_id", "customer_id", "fecha"]
SCALER_END = dt.date(2019, 10, 1)


def _stored_stats(stats: DataFrame, name: str) -> DataFrame:
    """Write a fitted statistics table for later inverse transforms and read it back."""
    path = fresh_dir(stats.sparkSession, name)
    write_parquet(stats, path)
    return stats.sparkSession.read.parquet(path)


def standard_scale_by_product(spark: SparkSession, root: str) -> DataFrame:
    """tn and cust_request_tn standardized with tn's per-product mean and std on months <= 2019-10."""
    p = common.stored_product_panel(spark, root)
    stats = _stored_stats(S.fit_standard(p, "tn", ["product_id"], F.col("fecha") <= F.lit(SCALER_END)),
                          "scaler_standard_tn")
    return S.apply_stats(p, stats, ["product_id"], {"tn_scaled": "tn", "cust_request_tn_scaled": "cust_request_tn"},
                         S.standard_forward, ["product_id", "fecha"])


STANDARD_SCALE_BY_PRODUCT_SQL = with_ctes(PRODUCT_PANEL, """
st AS (SELECT product_id, avg(tn) AS mu, stddev_samp(tn) AS sd FROM ppanel WHERE fecha <= DATE '2019-10-01'
       GROUP BY product_id),
r AS (SELECT p.product_id, p.fecha, p.tn, p.cust_request_tn, st.mu, st.sd FROM ppanel p LEFT JOIN st USING (product_id))""",
                                          final="""
SELECT product_id, fecha,
  CASE WHEN tn IS NULL THEN NULL WHEN sd IS NULL OR sd = 0 OR mu IS NULL THEN 0.0 ELSE (tn - mu) / sd END AS tn_scaled,
  CASE WHEN cust_request_tn IS NULL THEN NULL WHEN sd IS NULL OR sd = 0 OR mu IS NULL THEN 0.0
       ELSE (cust_request_tn - mu) / sd END AS cust_request_tn_scaled
FROM r""")


def scaled_measures(spark: SparkSession, root: str) -> DataFrame:
    """All measures of the product panel standardized per product, from one fit on months up to 2019-10."""
    p = common.stored_product_panel(spark, root)
    stats = _stored_stats(S.fit_columns(p, S.STANDARD, "tn|cust_request_.*|stock_.*", ["product_id"],
                                        F.col("fecha") <= F.lit(SCALER_END)), "scaler_measures")
    return S.scale_columns(p, S.STANDARD, stats, ["product_id"]).select(
        "product_id", "fecha", *[f"{c}_scaled" for c in ("cust_request_qty", "cust_request_tn", "tn", "stock_final")])


SCALED_MEASURES_SQL = with_ctes(PRODUCT_PANEL, """
long AS (UNPIVOT (SELECT product_id, fecha, cust_request_qty, cust_request_tn, tn, stock_final FROM ppanel)
         ON cust_request_qty, cust_request_tn, tn, stock_final INTO NAME c VALUE v),
fitted AS (SELECT product_id, c, avg(v) AS mu, stddev_samp(v) AS sd FROM long WHERE fecha <= DATE '2019-10-01' GROUP BY ALL),
scaled AS (SELECT l.product_id, l.fecha, l.c, CASE WHEN sd > 0 THEN (v - mu) / sd ELSE 0.0 END AS s
           FROM long l LEFT JOIN fitted USING (product_id, c))""", final="""
SELECT product_id, fecha, max(s) FILTER (WHERE c = 'cust_request_qty') AS cust_request_qty_scaled,
       max(s) FILTER (WHERE c = 'cust_request_tn') AS cust_request_tn_scaled, max(s) FILTER (WHERE c = 'tn') AS tn_scaled,
       max(s) FILTER (WHERE c = 'stock_final') AS stock_final_scaled
FROM scaled GROUP BY product_id, fecha""")


def robust_scale_by_product(spark: SparkSession, root: str) -> DataFrame:
    """tn scaled by its per-product median and interquartile range on months <= 2019-10."""
    p = common.stored_product_panel(spark, root)
    stats = _stored_stats(S.fit_robust(p, "tn", ["product_id"], F.col("fecha") <= F.lit(SCALER_END)),
                          "scaler_robust_tn")
    return S.apply_stats(p, stats, ["product_id"], {"tn_scaled": "tn"}, S.robust_forward, ["product_id", "fecha"])


ROBUST_SCALE_BY_PRODUCT_SQL = with_ctes(PRODUCT_PANEL, """
st AS (SELECT product_id, quantile_cont(tn, 0.5) AS med, quantile_cont(tn, 0.75) - quantile_cont(tn, 0.25) AS iqr
       FROM ppanel WHERE fecha <= DATE '2019-10-01' AND tn IS NOT NULL GROUP BY product_id)""", final="""
SELECT p.product_id, p.fecha,
  CASE WHEN p.tn IS NULL THEN NULL WHEN st.iqr IS NULL OR st.iqr = 0 THEN 0.0 ELSE (p.tn - st.med) / st.iqr END
    AS tn_scaled
FROM ppanel p LEFT JOIN st USING (product_id)""")


def minmax_scale_by_product(spark: SparkSession, root: str) -> DataFrame:
    """tn divided by its per-product maximum on months <= 2019-10 (minimum fixed at 0)."""
    p = common.stored_product_panel(spark, root)
    stats = _stored_stats(S.fit_minmax(p, "tn", ["product_id"], F.col("fecha") <= F.lit(SCALER_END)),
                          "scaler_minmax_tn")
    return S.apply_stats(p, stats, ["product_id"], {"tn_scaled": "tn"}, S.minmax_forward, ["product_id", "fecha"])


MINMAX_SCALE_BY_PRODUCT_SQL = with_ctes(PRODUCT_PANEL, """
st AS (SELECT product_id, max(tn) AS mx FROM ppanel WHERE fecha <= DATE '2019-10-01' GROUP BY product_id)""", final="""
SELECT p.product_id, p.fecha,
  CASE WHEN p.tn IS NULL THEN NULL WHEN st.mx IS NULL OR st.mx = 0 THEN 0.0 ELSE p.tn / st.mx END AS tn_scaled
FROM ppanel p LEFT JOIN st USING (product_id)""")


def global_robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """tn, cust_request_tn and stock_final scaled by one global median and IQR of months <= 2019-10."""
    panel = common.stored_panel(spark, root)
    cols = ["tn", "cust_request_tn", "stock_final"]
    t = S.global_robust(panel, cols, F.col("fecha") <= F.lit(SCALER_END))
    return t.select(*KEY, *[f"{c}_scaled" for c in cols])


def _global_robust_sql() -> str:
    cols = ["tn", "cust_request_tn", "stock_final"]
    st = ", ".join(f"quantile_cont({c}, 0.5) AS med_{c}, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr_{c}"
                   for c in cols)
    out = ",\n  ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN iqr_{c} IS NULL OR iqr_{c} = 0 THEN 0.0 "
                       f"ELSE ({c} - med_{c}) / iqr_{c} END AS {c}_scaled" for c in cols)
    return with_ctes(PANEL, f"st AS (SELECT {st} FROM panel WHERE fecha <= DATE '2019-10-01')",
                     final=f"SELECT product_id, customer_id, fecha,\n  {out}\nFROM panel, st")


GLOBAL_ROBUST_SCALE_SQL = _global_robust_sql()


def time_decay_weights(spark: SparkSession, root: str, decay: float = 0.99,
                       train_end: dt.date = dt.date(2019, 7, 1)) -> DataFrame:
    """Per month: decay ** (age in train months), 1 after the training period."""
    months = common.months(spark, root)
    return SP.decay_weights(months, train_end, decay)


TIME_DECAY_WEIGHTS_SQL = with_ctes(PRODUCT_PANEL, """
m AS (SELECT DISTINCT fecha FROM ppanel),
t AS (SELECT fecha, row_number() OVER (ORDER BY fecha) - 1 AS r, count(*) OVER () AS n FROM m
      WHERE fecha <= DATE '2019-07-01')""", final="""
SELECT m.fecha, coalesce(pow(0.99, t.n - t.r - 1), 1.0) AS weight FROM m LEFT JOIN t USING (fecha)""")


def manual_weights_apply(spark: SparkSession, root: str) -> DataFrame:
    """Row weight = product of the dictionary factors by month index, product and customer."""
    panel, months = common.panel_and_months(spark, root)
    panel = calendar.add_month_index(panel, months=months)
    mw = read_table(spark, root, "manual_weights").dropDuplicates(["kind", "key"])
    out = panel
    for kind in ["date_id", "product_id", "customer_id"]:
        d = mw.filter(F.col("kind") == kind).select(F.col("key").alias(kind), F.col("weight").alias(f"_w_{kind}"))
        out = join_small(out, d, kind)
    weight = (F.coalesce("_w_date_id", F.lit(1.0)) * F.coalesce("_w_product_id", F.lit(1.0))
              * F.coalesce("_w_customer_id", F.lit(1.0)))
    return out.select(*KEY, weight.alias("weight"),
                      F.coalesce("_w_product_id", F.lit(0.0)).alias("product_only_weight"))


MANUAL_WEIGHTS_APPLY_SQL = with_ctes(PANEL, """
m AS (SELECT fecha, row_number() OVER (ORDER BY fecha) - 1 AS date_id FROM (SELECT DISTINCT fecha FROM panel)),
mw AS (SELECT DISTINCT kind, key, weight FROM manual_weights)""", final="""
SELECT p.product_id, p.customer_id, p.fecha,
  coalesce(d.weight, 1.0) * coalesce(pw.weight, 1.0) * coalesce(cw.weight, 1.0) AS weight,
  coalesce(pw.weight, 0.0) AS product_only_weight
FROM panel p JOIN m USING (fecha)
LEFT JOIN mw d ON d.kind = 'date_id' AND d.key = m.date_id
LEFT JOIN mw pw ON pw.kind = 'product_id' AND pw.key = p.product_id
LEFT JOIN mw cw ON cw.kind = 'customer_id' AND cw.key = p.customer_id""")


def time_split_roles(spark: SparkSession, root: str, test_month: dt.date = dt.date(2019, 10, 1),
                     gap: int = 1, start: dt.date = dt.date(2017, 1, 1)) -> DataFrame:
    """Per month: train, test and scaler-fit flags for a forecast test month with a gap."""
    months = common.months(spark, root)
    return SP.time_roles(months, test_month, gap, start)


TIME_SPLIT_ROLES_SQL = with_ctes(PANEL, final="""
SELECT fecha, fecha >= DATE '2017-01-01' AND fecha < DATE '2019-08-01' AS is_train,
  fecha = DATE '2019-10-01' AS is_test, fecha >= DATE '2017-01-01' AND fecha <= DATE '2019-10-01' AS is_scaler
FROM (SELECT DISTINCT fecha FROM panel)""")


def split_last_months(spark: SparkSession, root: str) -> DataFrame:
    """Per month: forecast, test, eval or train by position from the latest month."""
    return SP.positional_roles(common.months(spark, root))


SPLIT_LAST_MONTHS_SQL = with_ctes(PANEL, final="""
SELECT fecha, CASE WHEN p = 1 THEN 'forecast' WHEN p = 3 THEN 'test' WHEN p = 4 THEN 'eval' WHEN p >= 5 THEN 'train' END
  AS role
FROM (SELECT fecha, row_number() OVER (ORDER BY fecha DESC) AS p FROM (SELECT DISTINCT fecha FROM panel))""")


def chronological_tail_split(spark: SparkSession, root: str) -> DataFrame:
    """Latest fifth of facts by (fecha, customer_id, product_id) held out as test rows."""
    f = common.facts(spark, root).select("periodo", "fecha", "customer_id", "product_id")
    return SP.tail_split(f, ["fecha", "customer_id", "product_id"], 0.2).select(
        "periodo", "customer_id", "product_id", "is_test")


CHRONOLOGICAL_TAIL_SPLIT_SQL = with_ctes(FACTS, final="""
SELECT periodo, customer_id, product_id,
  row_number() OVER (ORDER BY fecha, customer_id, product_id) > (SELECT floor(count(*) * 0.8) FROM facts) AS is_test
FROM facts""")


def hashed_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Shuffled fold from a hash of (product_id, fecha, seed), and positional month fold."""
    p = calendar.add_month_index(common.stored_product_panel(spark, root))
    return p.select("product_id", "fecha", SP.hash_fold(["product_id", "fecha"], k, seed).alias("fold"),
                    (F.col("date_id") % k).cast("int").alias("month_fold"))


def category_codes(spark: SparkSession, root: str) -> DataFrame:
    """cat1, cat2, cat3 and brand as codes 0..k-1 in text order, -1 for NULL."""
    p = common.products(spark, root)
    cols = ["cat1", "cat2", "cat3", "brand"]
    return encoding.category_codes(p, cols).select("product_id", *[f"{c}_code" for c in cols])


CATEGORY_CODES_SQL = with_ctes(CLEAN_PRODUCTS, final="""
SELECT product_id,
  CAST(CASE WHEN cat1 IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY cat1 IS NULL ORDER BY cat1) - 1 END AS INTEGER) AS cat1_code,
  CAST(CASE WHEN cat2 IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY cat2 IS NULL ORDER BY cat2) - 1 END AS INTEGER) AS cat2_code,
  CAST(CASE WHEN cat3 IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY cat3 IS NULL ORDER BY cat3) - 1 END AS INTEGER) AS cat3_code,
  CAST(CASE WHEN brand IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY brand IS NULL ORDER BY brand) - 1 END AS INTEGER) AS brand_code
FROM cprod""")
