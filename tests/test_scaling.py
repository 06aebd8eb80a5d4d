"""Scalers for many columns, value transforms with their inverses, and the wide training table."""

from __future__ import annotations

import math
import statistics

from pyspark.sql import functions as F

from frames import SCHEMA, edge_panel
from panelcast import functions as fn
from panelcast.operators.category import add_monthly_totals
from panelcast.plans import evaluation as ev


def test_transforms_and_their_inverses(spark):
    df = spark.createDataFrame([(3.0, 2.0), (-5.0, 1.0), (None, 1.0), (0.0, -10.0)], "a DOUBLE, b DOUBLE")
    rows = df.select("a", fn.exp_offset(fn.log_offset("a", 10), 10).alias("log"),
                     fn.from_damped_ratio(fn.damped_ratio("a", "b", 10), "b", 10).alias("ratio"),
                     fn.size_weight("a").alias("weight")).collect()
    assert [round(r["log"], 9) if r["log"] is not None else None for r in rows] == [3.0, -5.0, None, 0.0]
    assert [round(r["ratio"], 9) if r["ratio"] is not None else None for r in rows] == [3.0, -5.0, None, None]
    assert [r["weight"] for r in rows] == [3.0, 5.0, 0.0, 0.0]


def test_weighted_r2(spark):
    pairs = spark.createDataFrame([("a", 1.0, 2.0, 3.0), ("a", 2.0, 2.0, 1.0), ("b", 0.0, 1.0, 1.0)],
                                  "run_id STRING, y DOUBLE, p DOUBLE, w DOUBLE")
    got = {r["run_id"]: r["r2_weighted"] for r in ev.weighted_r2(pairs, "w").collect()}
    assert math.isclose(got["a"], 1 - 3 / 7) and got["b"] is None


def wide_panel(spark):
    """A made-up panel with all columns of the demand panel."""
    return spark.createDataFrame(edge_panel(), SCHEMA).withColumns({
        "periodo": F.date_format("fecha", "yyyyMM"), "plan_precios_cuidados": F.lit(0), "cust_request_qty": F.lit(1.0),
        "cust_request_tn": F.col("tn") + 1, "stock_final": F.lit(None).cast("double"),
        "cat1": F.concat(F.lit("c"), F.col("product_id") % 2), "cat2": F.lit("x"), "cat3": F.lit(None).cast("string"),
        "brand": F.concat(F.lit("b"), F.col("product_id")), "sku_size": F.lit(500)})


def test_totals_of_a_filtered_panel_can_cover_all_rows(spark):
    panel = wide_panel(spark)
    part = add_monthly_totals(panel.filter("product_id = 1"), ["cat2"], totals_from=panel)
    whole = {r["fecha"]: r["s"] for r in panel.groupBy("fecha").agg(F.sum("tn").alias("s")).collect()}
    assert all(math.isclose(r["tn_cat2_vendidas"], whole[r["fecha"]]) for r in part.collect())
