"""Schema-level column helpers, the TSV reader and the product-error evaluator on small made-up frames."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions import columns as C
from panelcast.plans.evaluation import ProductErrorEvaluator
from panelcast.sources import tables


@pytest.fixture(scope="module")
def small(spark):
    rows = [(1, 10.0, 2.0), (1, 0.0, 0.0), (2, float("inf"), -1.0), (3, None, 4.0)]
    return spark.createDataFrame(rows, "product_id BIGINT, tn DOUBLE, tn_lag_1 DOUBLE")


def test_columns_matching_and_error(small):
    assert C.columns_matching(small, r"^tn") == ["tn", "tn_lag_1"]
    with pytest.raises(ValueError):
        C.columns_matching(small, "nothing")


def test_operations_and_interactions(small):
    out = C.prod_interactions(C.div_interactions(small, [("tn", "tn_lag_1")]), [("tn", "tn_lag_1")])
    out = out.withColumn("minus", C.column_operation("tn", "tn_lag_1", "-"))
    rows = out.orderBy("product_id", F.col("tn").asc_nulls_last()).collect()
    assert math.isclose(rows[1]["tn_div_tn_lag_1"], 10.0 / (2.0 + 1e-6))
    assert rows[0]["tn_div_tn_lag_1"] == 0.0
    assert rows[1]["tn_prod_tn_lag_1"] == 20.0 and rows[1]["minus"] == 8.0
    with pytest.raises(ValueError):
        C.column_operation("tn", "tn_lag_1", "%")


def test_replace_infinite_and_casts(small):
    out = C.replace_infinite(small)
    assert sorted(r["tn"] for r in out.collect() if r["tn"] is not None) == [0.0, 0.0, 10.0]
    cast = C.cast_type(C.cast_columns(small, {"product_id": "int"}), T.DoubleType(), "float")
    assert dict(cast.dtypes) == {"product_id": "int", "tn": "float", "tn_lag_1": "float"}


def test_tsv_reader_uses_the_fixed_schema(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    src = os.path.join(folder, "stocks.tsv")
    # Made-up stock lines, one with a blank in the month label.
    with open(src, "w") as fh:
        fh.write("periodo\tproduct_id\tstock_final\n201901\t20001\t3.5\n 201902\t20002\t\n")
    df = tables.convert_tsv_to_parquet(spark, src, os.path.join(folder, "out"), "stocks")
    assert df.schema == tables.STOCKS_SCHEMA
    assert sorted((r["product_id"], r["stock_final"]) for r in df.collect()) == [(20001, 3.5), (20002, None)]


def test_product_error_evaluator_matches_brute_force(spark):
    rows = [(1, 5.0, 4.0), (1, 1.0, -3.0), (2, 2.0, 1.0), (3, 0.0, -2.0)]
    df = spark.createDataFrame(rows, "product_id BIGINT, label DOUBLE, prediction DOUBLE")
    sums = {}
    for p, y, q in rows:
        a, b = sums.get(p, (0.0, 0.0))
        sums[p] = (a + y, b + q)
    expected = sum(abs(a - max(b, 0.0)) for a, b in sums.values()) / sum(a for a, _ in sums.values())
    ev = ProductErrorEvaluator()
    assert math.isclose(ev.evaluate(df), expected) and not ev.isLargerBetter()


def test_registered_views_answer_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tables.register_tables(spark, root, ["sell_in", "products"])
    n = spark.sql("SELECT count(*) AS n FROM sell_in s JOIN products p USING (product_id)").first()["n"]
    direct = tables.read_table(spark, root, "sell_in").join(tables.read_table(spark, root, "products"), "product_id")
    assert n == direct.count() > 0
