"""Monthly totals joined onto panel rows, also when there are too many totals to broadcast."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from frames import SCHEMA, edge_panel
from panelcast.operators import category as C


@pytest.mark.parametrize("small", [True, False])
def test_totals_equal_sums_of_rows(spark, monkeypatch, small):
    monkeypatch.setattr(C, "fits_broadcast", lambda df: small)
    rows, groups = edge_panel(), ["product_id", "customer_id"]
    panel = spark.createDataFrame(rows, SCHEMA).repartition(4, "product_id")
    table, joined = C.monthly_totals_table(panel, groups), panel
    for g in groups:
        joined = C.join_totals(joined, C.totals_of(table, g), g)
    sums = defaultdict(list)
    for p, c, m, tn in rows:
        sums["p", p, m].append(tn)
        sums["c", c, m].append(tn)

    def total(*key):
        values = [v for v in sums[key] if v is not None]
        return round(sum(values), 6) if values else None
    got = joined.select(*panel.columns, *[F.round(f"tn_{g}_vendidas", 6) for g in groups]).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(p, c, m, tn, total("p", p, m), total("c", c, m)) for p, c, m, tn in rows], key=str)


def test_product_totals_leave_the_panel_in_place(spark, monkeypatch):
    monkeypatch.setattr(C, "fits_broadcast", lambda df: False)
    panel = spark.createDataFrame(edge_panel(), SCHEMA).repartition(40, "product_id")
    plan = C.join_totals(panel, C.monthly_totals(panel, "product_id"), "product_id")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(product_id" in plan and "Exchange hashpartitioning(fecha" not in plan
    assert "SortMergeJoin" not in plan
