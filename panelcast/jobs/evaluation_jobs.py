"""Jobs that score exported model forecasts against the current facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.jobs import common
from panelcast.jobs.sql_parts import FACTS, FORECASTS, with_ctes
from panelcast.plans import evaluation as ev
from panelcast.session import fresh_dir
from panelcast.sources.tables import read_table

TEST_MONTH = "201912"
FUTURE_MONTH = "202002"


def _forecasts(spark: SparkSession, root: str) -> DataFrame:
    return ev.dedup_forecasts(read_table(spark, root, "model_forecasts"))


def _errors(spark: SparkSession, root: str) -> DataFrame:
    return ev.product_errors(_forecasts(spark, root), common.facts(spark, root),
                             common.forecast_list(spark, root), TEST_MONTH)


def product_error_eval(spark: SparkSession, root: str) -> DataFrame:
    """Per run and listed product: actual and forecast tons of the test month and the absolute error."""
    return _errors(spark, root)


_ERRORS_CTE = FACTS + "," + FORECASTS + r""",
pred AS (
  SELECT run_id, product_id, greatest(sum(coalesce(prediction, 0.0)), 0.0) AS pred
  FROM fc WHERE periodo = '201912' AND product_id IN (SELECT product_id FROM flist)
  GROUP BY run_id, product_id),
act AS (SELECT product_id, coalesce(sum(tn), 0.0) AS real FROM facts WHERE periodo = '201912' GROUP BY product_id),
errs AS (
  SELECT p.run_id, p.product_id, coalesce(a.real, 0.0) AS real, p.pred,
         abs(coalesce(a.real, 0.0) - p.pred) AS abs_error
  FROM pred p LEFT JOIN act a USING (product_id))"""

PRODUCT_ERROR_EVAL_SQL = with_ctes(_ERRORS_CTE, final="SELECT * FROM errs")


def total_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Per run: total absolute error over listed products relative to total actual tons."""
    return ev.total_error(_errors(spark, root))


TOTAL_FORECAST_ERROR_SQL = with_ctes(_ERRORS_CTE, final="""
SELECT run_id, count(*) AS n_products,
       CASE WHEN sum(real) <> 0 THEN sum(abs_error) / sum(real) END AS error,
       CASE WHEN sum(abs(real)) <> 0 THEN sum(abs_error) / sum(abs(real)) END AS error_abs_den
FROM errs GROUP BY run_id""")


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return ev.row_pairs(_forecasts(spark, root), common.facts(spark, root), TEST_MONTH)


_PAIRS_CTE = FACTS + "," + FORECASTS + r""",
pairs AS (
  SELECT fc.run_id, coalesce(f.tn, 0.0) AS y, coalesce(fc.prediction, 0.0) AS p
  FROM fc LEFT JOIN facts f
    ON f.periodo = fc.periodo AND f.customer_id = fc.customer_id AND f.product_id = fc.product_id
  WHERE fc.periodo = '201912')"""


def row_level_error(spark: SparkSession, root: str) -> DataFrame:
    """Per run: customer-product level total error of the test month."""
    return ev.row_level_error(_pairs(spark, root))


ROW_LEVEL_ERROR_SQL = with_ctes(_PAIRS_CTE, final="""
SELECT run_id, count(*) AS n_rows,
       CASE WHEN sum(y) <> 0 THEN sum(abs(y - p)) / sum(y) END AS total_error
FROM pairs GROUP BY run_id""")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per run: row-level MSE, R squared and uncentered R squared of the test month."""
    return ev.regression_metrics(_pairs(spark, root))


REGRESSION_METRICS_SQL = with_ctes(_PAIRS_CTE, final="""
SELECT run_id, avg((p - y) * (p - y)) AS mse,
       CASE WHEN sum((y - my) * (y - my)) <> 0
            THEN 1 - sum((p - y) * (p - y)) / sum((y - my) * (y - my)) END AS r2,
       1 - avg((p - y) * (p - y)) / (avg(y * y) + 1e-38) AS r2_zero
FROM (SELECT *, avg(y) OVER (PARTITION BY run_id) AS my FROM pairs) GROUP BY run_id""")


def alpha_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per run: error-minimising scale of the product forecasts, and a held-out check."""
    return ev.alpha_calibration(common.stored(_errors(spark, root), "product_errors"))


def zero_share_eval(spark: SparkSession, root: str) -> DataFrame:
    """Per run: shares of zero actuals and forecasts, error on products that sold."""
    return ev.zero_shares(_errors(spark, root))


ZERO_SHARE_EVAL_SQL = with_ctes(_ERRORS_CTE, final="""
SELECT run_id, avg(CASE WHEN real = 0 THEN 1.0 ELSE 0.0 END) AS share_real_zero,
       avg(CASE WHEN pred = 0 THEN 1.0 ELSE 0.0 END) AS share_pred_zero,
       CASE WHEN sum(CASE WHEN real <> 0 THEN real END) <> 0
            THEN sum(CASE WHEN real <> 0 THEN abs_error END) / sum(CASE WHEN real <> 0 THEN real END) END
         AS error_nonzero
FROM errs GROUP BY run_id""")


def top_error_products(spark: SparkSession, root: str) -> DataFrame:
    """Per run: the five products with the largest absolute error."""
    return ev.top_errors(_errors(spark, root), 5)


TOP_ERROR_PRODUCTS_SQL = with_ctes(_ERRORS_CTE, final="""
SELECT run_id, CAST(rnk AS INTEGER) AS rank, product_id, real, pred, abs_error FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY abs_error DESC, product_id) AS rnk FROM errs)
WHERE rnk <= 5""")


def default_run(forecasts: DataFrame) -> str:
    """The run submitted when none is named: the smallest run id."""
    return forecasts.agg(F.min("run_id")).first()[0]


def write_submission(sub: DataFrame, base: str, run_id: str, error: float | None, iteration: int = 0) -> str:
    """Write a submission CSV (header product_id,tn) into a folder named after run, error and iteration."""
    err = "na" if error is None else f"{error:.6f}"
    path = f"{base}/{run_id}_error{err}_iter{iteration}"
    sub.select("product_id", "tn").write.mode("errorifexists").option("header", True).csv(path)
    return path


def submission_totals(spark: SparkSession, root: str, run_id: str | None = None, alpha: float = 1.0) -> DataFrame:
    """Submission of one run: total forecast tons per listed product for the future month."""
    fc = _forecasts(spark, root)
    run_id = run_id or default_run(fc)
    listed = common.forecast_list(spark, root)
    sub = ev.submission(fc, listed, run_id, FUTURE_MONTH, alpha)
    err_row = ev.total_error(ev.product_errors(fc.filter(F.col("run_id") == run_id), common.facts(spark, root),
                                               listed, TEST_MONTH)).first()
    path = write_submission(sub, fresh_dir(spark, "submissions"), run_id, err_row["error"] if err_row else None)
    return spark.read.schema("product_id BIGINT, tn DOUBLE").option("header", True).csv(path)


SUBMISSION_TOTALS_SQL = with_ctes(FORECASTS, final="""
SELECT product_id, greatest(1.0 * sum(coalesce(prediction, 0.0)), 0.0) AS tn
FROM fc WHERE run_id = (SELECT min(run_id) FROM fc) AND periodo = '202002'
  AND product_id IN (SELECT product_id FROM flist)
GROUP BY product_id""")


def actual_vs_predicted_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Per run and month: forecast and actual total tons, for a results chart."""
    return ev.actual_vs_predicted(_forecasts(spark, root), common.facts(spark, root)).orderBy("run_id", "periodo")


ACTUAL_VS_PREDICTED_BY_PERIOD_SQL = with_ctes(FACTS, FORECASTS, final="""
SELECT fc.run_id, fc.periodo, sum(coalesce(fc.prediction, 0.0)) AS predicted,
       CASE WHEN fc.periodo IN (SELECT periodo FROM facts) THEN coalesce(sum(f.tn), 0.0) END AS actual
FROM fc LEFT JOIN facts f
  ON f.periodo = fc.periodo AND f.customer_id = fc.customer_id AND f.product_id = fc.product_id
GROUP BY fc.run_id, fc.periodo ORDER BY 1, 2""")


def model_average_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Ensemble forecast per month and listed product: mean of the runs' clipped sums."""
    return ev.model_average(_forecasts(spark, root), common.forecast_list(spark, root))


MODEL_AVERAGE_FORECAST_SQL = with_ctes(FORECASTS, final="""
SELECT periodo, product_id, avg(s) AS avg_pred, count(*) AS n_runs FROM (
  SELECT run_id, periodo, product_id, greatest(sum(coalesce(prediction, 0.0)), 0.0) AS s
  FROM fc WHERE product_id IN (SELECT product_id FROM flist) GROUP BY ALL)
GROUP BY periodo, product_id""")
