"""Forecast evaluation: the product-level weighted absolute error and its relatives.

The headline metric sums actual and forecast tons per product for the test
month, raises negative forecast sums to zero and divides the total absolute
error by the total actual tons.  All functions take model forecasts at
customer-product grain (``run_id, periodo, product_id, customer_id,
prediction``) and the current fact table, and aggregate with partial
(map-side) aggregation before any join, so the joins see one row per run and
product.
"""

from __future__ import annotations

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import clip_low, nan_to_null, safe_div
from panelcast.operators.selection import weighted_medians

FORECAST_KEY = ["run_id", "periodo", "product_id", "customer_id"]


def dedup_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecast rows with exact repeats counted once and NaN as NULL."""
    return forecasts.select(*FORECAST_KEY, nan_to_null("prediction").alias("prediction")).dropDuplicates(FORECAST_KEY)


def product_forecast_sums(forecasts: DataFrame, listed: DataFrame, month: str | None = None) -> DataFrame:
    """Per run, month and listed product: forecast sum (NULL as 0) raised to 0."""
    f = forecasts if month is None else forecasts.filter(F.col("periodo") == month)
    sums = f.groupBy("run_id", "periodo", "product_id").agg(
        F.sum(F.coalesce("prediction", F.lit(0.0))).alias("pred"))
    return sums.join(listed, "product_id", "left_semi").withColumn("pred", clip_low("pred"))


def product_actuals(facts: DataFrame, month: str) -> DataFrame:
    """Actual tons per product in one month (NULL tons skipped)."""
    return (facts.filter(F.col("periodo") == month).groupBy("product_id")
                 .agg(F.coalesce(F.sum("tn"), F.lit(0.0)).alias("real")))


def product_errors(forecasts: DataFrame, facts: DataFrame, listed: DataFrame,
                   month: str = "201912") -> DataFrame:
    """One row per (run_id, product_id): actual, clipped forecast sum and absolute error."""
    pred = product_forecast_sums(forecasts, listed, month).drop("periodo")
    real = product_actuals(facts, month)
    out = pred.join(real, "product_id", "left").withColumn("real", F.coalesce("real", F.lit(0.0)))
    return out.select("run_id", "product_id", "real", "pred", F.abs(F.col("real") - F.col("pred")).alias("abs_error"))


def total_error(errors: DataFrame) -> DataFrame:
    """Per run: total absolute error over total actual (and over total |actual|)."""
    return errors.groupBy("run_id").agg(
        F.count("*").alias("n_products"),
        safe_div(F.sum("abs_error"), F.sum("real")).alias("error"),
        safe_div(F.sum("abs_error"), F.sum(F.abs("real"))).alias("error_abs_den"),
    )


def row_pairs(forecasts: DataFrame, facts: DataFrame, month: str = "201912") -> DataFrame:
    """Forecast rows of a month with the actual of the same customer and product (0 if none)."""
    f = forecasts.filter(F.col("periodo") == month)
    a = facts.filter(F.col("periodo") == month).select("periodo", "customer_id", "product_id", "tn")
    return (f.join(a, ["periodo", "customer_id", "product_id"], "left")
             .select("run_id", "periodo", "customer_id", "product_id",
                     F.coalesce("tn", F.lit(0.0)).alias("y"),
                     F.coalesce("prediction", F.lit(0.0)).alias("p")))


def row_level_error(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        safe_div(F.sum(F.abs(F.col("y") - F.col("p"))), F.sum("y")).alias("total_error"),
    )


def weighted_r2(pairs: DataFrame, weight: str) -> DataFrame:
    """Uncentered R squared per run, each row counted by its weight."""
    w = F.col(weight)
    error, size = F.sum(w * (F.col("p") - F.col("y")) ** 2), F.sum(w * F.col("y") ** 2)
    return pairs.groupBy("run_id").agg((1 - safe_div(error, size)).alias("r2_weighted"))


def regression_metrics(pairs: DataFrame) -> DataFrame:
    """Mean squared error, R squared and uncentered R squared per run."""
    sq = (F.col("p") - F.col("y")) ** 2
    agg = pairs.groupBy("run_id").agg(
        F.avg(sq).alias("mse"), F.sum(sq).alias("_sse"),
        (F.var_pop("y") * F.count("*")).alias("_sst"),
        F.avg(F.col("y") ** 2).alias("_my2"),
    )
    return agg.select(
        "run_id", "mse",
        F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
        (1 - F.col("mse") / (F.col("_my2") + F.lit(1e-38))).alias("r2_zero"),
    )


def zero_shares(errors: DataFrame) -> DataFrame:
    nz = F.col("real") != 0
    return errors.groupBy("run_id").agg(
        F.avg(F.when(F.col("real") == 0, 1.0).otherwise(0.0)).alias("share_real_zero"),
        F.avg(F.when(F.col("pred") == 0, 1.0).otherwise(0.0)).alias("share_pred_zero"),
        safe_div(F.sum(F.when(nz, F.col("abs_error"))), F.sum(F.when(nz, F.col("real")))).alias("error_nonzero"),
    )


def top_errors(errors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the greatest absolute error per run (ties to the smaller id)."""
    w = Window.partitionBy("run_id").orderBy(F.desc("abs_error"), F.asc("product_id"))
    return (errors.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                  .select("run_id", F.col("rank").cast("int").alias("rank"), "product_id", "real", "pred", "abs_error"))


def best_scale(errors: DataFrame, group: str = "run_id", lo: float = 0.0, hi: float = 10.0) -> DataFrame:
    """Scale factor ``a`` in [lo, hi] minimising sum |T - a P| per group.

    The objective is convex and piecewise linear in ``a``: for products with
    P > 0 it equals sum P |T/P - a| plus a constant, so its minimiser is the
    weighted median of T/P with weights P, clipped to [lo, hi].  Groups with
    no positive forecast have a constant objective and get 1.0.
    """
    median = weighted_medians(errors.filter(F.col("pred") > 0), group, F.col("real") / F.col("pred"), F.col("pred"), lo, hi)
    groups = errors.select(group).distinct()
    return groups.join(median, group, "left").select(
        group, F.coalesce("median", F.lit(1.0)).alias("alpha"))


def scaled_error(errors: DataFrame, alphas: DataFrame, alpha_col: str = "alpha",
                 group: str = "run_id") -> DataFrame:
    """E(a) = sum |T - a P| / sum T per group for the group's factor."""
    j = errors.join(F.broadcast(alphas), group)
    return j.groupBy(group).agg(
        safe_div(F.sum(F.abs(F.col("real") - F.col(alpha_col) * F.col("pred"))), F.sum("real")).alias("e"))


def half_of(product_id) -> "F.Column":
    """Reproducible split of products into halves 0 and 1 (hash of the id only)."""
    return F.pmod(F.xxhash64(product_id), F.lit(2)).cast("int")


def alpha_calibration(errors: DataFrame) -> DataFrame:
    """Best scale over all products, and one fitted on half 0 checked on half 1."""
    alpha_all = best_scale(errors)
    e_before = errors.groupBy("run_id").agg(safe_div(F.sum("abs_error"), F.sum("real")).alias("error_before"))
    e_after = scaled_error(errors, alpha_all).withColumnRenamed("e", "error_after")
    halves = errors.withColumn("_half", half_of("product_id"))
    fit, other = halves.filter(F.col("_half") == 0), halves.filter(F.col("_half") == 1)
    alpha_half = best_scale(fit).withColumnRenamed("alpha", "alpha_half")
    e_fit = scaled_error(fit, alpha_half, "alpha_half").withColumnRenamed("e", "error_fit")
    e_other = scaled_error(other, alpha_half, "alpha_half").withColumnRenamed("e", "error_other")
    runs = errors.select("run_id").distinct()
    return (runs.join(alpha_all.withColumnRenamed("alpha", "alpha_all"), "run_id", "left")
                .join(e_before, "run_id", "left").join(e_after, "run_id", "left")
                .join(alpha_half, "run_id", "left").join(e_fit, "run_id", "left")
                .join(e_other, "run_id", "left")
                .select("run_id", "alpha_all", "error_before", "error_after", "alpha_half",
                        "error_fit", "error_other"))


def submission(forecasts: DataFrame, listed: DataFrame, run_id: str, month: str = "202002",
               alpha: float = 1.0) -> DataFrame:
    """Total forecast tons per listed product of one run and month, scaled and raised to 0."""
    f = forecasts.filter((F.col("run_id") == run_id) & (F.col("periodo") == month))
    sums = f.groupBy("product_id").agg(F.sum(F.coalesce("prediction", F.lit(0.0))).alias("s"))
    return (sums.join(listed, "product_id", "left_semi")
                .select("product_id", clip_low(F.lit(float(alpha)) * F.col("s")).alias("tn")))


def actual_vs_predicted(forecasts: DataFrame, facts: DataFrame) -> DataFrame:
    """Per run and month: forecast total and actual total over the forecast's series."""
    pairs = forecasts.join(facts.select("periodo", "customer_id", "product_id", F.col("tn").alias("_tn")),
                           ["periodo", "customer_id", "product_id"], "left")
    months_with_facts = facts.select("periodo").distinct().withColumn("_has", F.lit(True))
    agg = pairs.groupBy("run_id", "periodo").agg(
        F.sum(F.coalesce("prediction", F.lit(0.0))).alias("predicted"),
        F.coalesce(F.sum("_tn"), F.lit(0.0)).alias("_actual"))
    return (agg.join(F.broadcast(months_with_facts), "periodo", "left")
               .select("run_id", "periodo", "predicted",
                       F.when(F.col("_has"), F.col("_actual")).alias("actual")))


def model_average(forecasts: DataFrame, listed: DataFrame) -> DataFrame:
    """Mean over runs of the clipped product sums, per month and listed product."""
    s = product_forecast_sums(forecasts, listed)
    return s.groupBy("periodo", "product_id").agg(F.avg("pred").alias("avg_pred"), F.count("*").alias("n_runs"))


class ProductErrorEvaluator(Evaluator):
    """Spark ML evaluator of the product-level error, for tuning with ``CrossValidator`` and friends.

    Sums label and prediction per product, raises negative prediction sums
    to 0 and returns sum |real - pred| / sum real; smaller is better.
    """

    def __init__(self, label_col: str = "label", prediction_col: str = "prediction",
                 product_col: str = "product_id"):
        super().__init__()
        self.label_col, self.prediction_col, self.product_col = label_col, prediction_col, product_col

    def _evaluate(self, dataset: DataFrame) -> float:
        per = dataset.groupBy(self.product_col).agg(
            F.sum(F.coalesce(F.col(self.label_col), F.lit(0.0))).alias("real"),
            F.sum(F.coalesce(F.col(self.prediction_col), F.lit(0.0))).alias("pred"))
        row = per.agg(safe_div(F.sum(F.abs(F.col("real") - F.greatest(F.col("pred"), F.lit(0.0)))),
                               F.sum("real")).alias("e")).first()
        return float("inf") if row["e"] is None else float(row["e"])

    def isLargerBetter(self) -> bool:
        return False
