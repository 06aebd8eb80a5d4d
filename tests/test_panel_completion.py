"""Panel completion on small made-up facts: the rows it must give, and that the dense rows are never shuffled."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import month
from panelcast.operators import panel as P
from panelcast.operators.calendar import add_month_index
from panelcast.sources.facts import merge_facts

FACTS = [  # product, customer, month, plan, quantity, requested tons, tons
    (1, 1, 0, 1, 5.0, 2.0, 1.5), (1, 1, 3, None, None, 1.0, 1.0), (1, 2, 1, 0, 1.0, 1.0, None),
    (2, 1, 2, None, 4.0, 3.0, -1.0), (2, 3, 4, 1, 2.0, 2.0, 2.0), (2, 3, 5, 0, 2.0, 2.0, 0.5)]
STOCKS = {(0, 1): 7.0, (3, 1): 8.0, (5, 2): 9.0}


@pytest.fixture
def tables(spark):
    facts = spark.createDataFrame(
        [(month(m).strftime("%Y%m"), month(m), c, p, plan, qty, req, tn) for p, c, m, plan, qty, req, tn in FACTS],
        "periodo STRING, fecha DATE, customer_id BIGINT, product_id BIGINT, plan_precios_cuidados INT, "
        "cust_request_qty DOUBLE, cust_request_tn DOUBLE, tn DOUBLE")
    stocks = spark.createDataFrame([(month(m).strftime("%Y%m"), month(m), p, s) for (m, p), s in STOCKS.items()],
                                   "periodo STRING, fecha DATE, product_id BIGINT, stock_final DOUBLE")
    products = spark.createDataFrame([(1, "A", "B", None, "X", 10)],
                                     "product_id BIGINT, cat1 STRING, cat2 STRING, cat3 STRING, brand STRING, sku_size INT")
    return facts, stocks, products


def started_pairs():
    """Each product with each customer from the later of their first months to the last one."""
    by_key, out = {(p, c, m): rest for p, c, m, *rest in FACTS}, []
    for p in (1, 2):
        for c in (1, 2, 3):
            start = max(min(m for q, _, m, *_ in FACTS if q == p), min(m for _, d, m, *_ in FACTS if d == c))
            for m in range(start, 6):
                plans = [by_key[p, c, e][0] for e in range(m + 1) if by_key.get((p, c, e), [None])[0] is not None]
                values = by_key.get((p, c, m), [None] * 4)[1:]
                out.append((p, c, month(m), plans[-1] if plans else 0, *[v or 0.0 for v in values],
                            STOCKS.get((m, p)), "A" if p == 1 else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("per_list", [10_000, 1])
def test_started_pairs_equal_brute_force(tables, monkeypatch, per_list):
    monkeypatch.setattr(P, "CUSTOMERS_PER_LIST", per_list)
    rows = P.complete_started_pairs(*tables).drop("cat2", "cat3", "brand", "sku_size").collect()
    assert sorted((tuple(r) for r in rows), key=str) == started_pairs()


@pytest.mark.parametrize("per_list", [10_000, 1])
def test_equal_series_are_built_once_and_give_the_whole_panel(tables, monkeypatch, per_list):
    monkeypatch.setattr(P, "CUSTOMERS_PER_LIST", per_list)
    facts, stocks, products = tables
    # Customers 4 and 5 buy only product 3, always in the same months; so their series of products 1 and 2 are equal.
    twins = facts.filter("product_id = 2 AND customer_id = 3").drop("customer_id", "product_id").crossJoin(
        facts.sparkSession.createDataFrame([(4, 3), (5, 3)], "customer_id BIGINT, product_id BIGINT"))
    facts = facts.unionByName(twins).localCheckpoint()
    panel, alike = P.distinct_series(facts, stocks, products, lambda df: df.localCheckpoint())
    whole = P.build_demand_panel(facts, stocks, products)
    assert sorted(map(str, P.for_alike_customers(panel, alike).collect())) == sorted(map(str, whole.collect()))
    if per_list > 1:
        assert panel.filter("product_id = 2 AND customer_id IN (4, 5)").select("customer_id").distinct().count() == 1


@pytest.mark.parametrize("per_list", [10_000, 1])
def test_lists_of_customers_do_not_change_the_panel(tables, monkeypatch, per_list):
    monkeypatch.setattr(P, "CUSTOMERS_PER_LIST", per_list)
    rows = P.build_demand_panel(*tables, extend_from=None).collect()
    active = {1: range(0, 4), 2: range(2, 6)}, {1: range(0, 4), 2: range(1, 2), 3: range(4, 6)}
    assert sorted((r.product_id, r.customer_id, r.fecha) for r in rows) == sorted(
        (p, c, month(m)) for p in active[0] for c in active[1] for m in active[0][p] if m in active[1][c])
    assert {(r.product_id, r.customer_id, r.fecha): r.tn for r in rows if r.periodo} == {
        (p, c, month(m)): tn or 0.0 for p, c, m, *_, tn in FACTS}


def shuffles_after_pairing(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "inline(" in plan
    return plan[:plan.index("inline(")].count("Exchange hashpartitioning")


def test_product_totals_need_no_idle_customers(tables):
    panel = P.build_demand_panel(*tables)
    buyers = P.build_demand_panel(*tables, idle=False)
    assert buyers.exceptAll(panel).isEmpty()
    assert buyers.count() == len(FACTS) + 2  # each product has one month without a fact
    assert sorted(P.product_month_panel(buyers).collect()) == sorted(P.product_month_panel(panel).collect())


def test_product_totals_join_facts_after_summing_them(tables):
    panel, totals = P.build_demand_panel(*tables), P.build_product_totals(*tables)
    assert totals.count() == totals.select("product_id", "fecha").distinct().count() == 8
    assert sorted(P.product_month_panel(totals).collect()) == sorted(P.product_month_panel(panel).collect())


def test_stored_facts_keep_customers_of_a_product_and_month_together(spark, tmp_path):
    rows = [(month(m).strftime("%Y%m"), month(m), c, p, 1, 1.0, 1.0, float(c), dt.datetime(2020, 1, d))
            for m in range(6) for p in range(5) for c in range(20) for d in (1, 2)]
    deliveries = spark.createDataFrame(rows, "periodo STRING, fecha DATE, customer_id BIGINT, product_id BIGINT, "
                                       "plan_precios_cuidados INT, cust_request_qty DOUBLE, cust_request_tn DOUBLE, "
                                       "tn DOUBLE, load_ts TIMESTAMP").repartition(7)
    merge_facts(deliveries).write.parquet(str(tmp_path / "facts"))
    stored = spark.read.parquet(str(tmp_path / "facts"))
    assert stored.count() == 600
    assert stored.select("product_id", "fecha", F.input_file_name()).distinct().count() == 30


def test_month_index_does_not_read_the_dense_rows_again(tables):
    panel = P.build_demand_panel(*tables)
    indexed = add_month_index(panel, months=P.panel_months(tables[0]))
    assert indexed._jdf.queryExecution().optimizedPlan().toString().count("inline(") == 1
    assert indexed.exceptAll(add_month_index(panel)).isEmpty()
    assert indexed.count() == panel.count()
