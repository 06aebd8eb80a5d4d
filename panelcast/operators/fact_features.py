"""Features of individual fact rows for the simple customer model.

Running totals and growth rates are computed on month-level tables
(customer x month, product x month), which are bounded by the number of
entities times months, and joined back onto the facts.  A window over all
rows of a customer would put the largest customer (a tenth of all rows) into
a single task; the grouped aggregation combines partially before its shuffle
instead, so no task sees more than one row per customer and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import log1p_nonneg, safe_div
from panelcast.operators.category import join_small


def running_customer_totals(facts: DataFrame, value: str = "tn", name: str = "cum_customer_tn") -> DataFrame:
    """Per (customer_id, fecha): the customer's total ``value`` over strictly earlier months (0 first)."""
    monthly = facts.groupBy("customer_id", "fecha").agg(F.sum(value).alias("_m"))
    w = Window.partitionBy("customer_id").orderBy("fecha").rowsBetween(Window.unboundedPreceding, -1)
    return monthly.select("customer_id", "fecha", F.coalesce(F.sum("_m").over(w), F.lit(0.0)).alias(name))


def product_growth(facts: DataFrame, months=(1, 3), value: str = "tn") -> DataFrame:
    """Per (product_id, fecha): growth of the product's monthly total over k months, up to the month before.

    ``growth_k = (total_{t-1} - total_{t-1-k}) / total_{t-1-k}``; NULL when one of these calendar months has no
    facts of the product or the earlier total is 0.  The month's own tons are never part of it.
    """
    number = F.year("fecha") * 12 + F.month("fecha")
    monthly = facts.groupBy("product_id", "fecha").agg(F.sum(value).alias("_t")).withColumn("_month", number)
    by_month = Window.partitionBy("product_id").orderBy("_month")

    def total(k: int):
        return F.sum("_t").over(by_month.rangeBetween(-k, -k))
    return monthly.select("product_id", "fecha", *[
        safe_div(total(1) - total(1 + k), total(1 + k)).alias(f"growth_{k}") for k in months])


def add_fact_features(facts: DataFrame) -> DataFrame:
    """log_qty, qty_x_size, month, year, the customer's running total and the product's growth rates."""
    out = facts.withColumns({
        "log_qty": log1p_nonneg(F.col("cust_request_qty")),
        "qty_x_size": F.col("cust_request_qty") * F.col("sku_size"),
        "mes": F.month("fecha"),
        "year": F.year("fecha"),
    })
    out = join_small(out, running_customer_totals(facts), ["customer_id", "fecha"])
    return join_small(out, product_growth(facts), ["product_id", "fecha"])
