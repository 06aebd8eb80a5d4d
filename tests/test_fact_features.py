"""Running customer totals and product growth rates against direct computations on made-up facts."""

from __future__ import annotations

import datetime as dt
import math

from panelcast.operators.fact_features import product_growth, running_customer_totals

# Made-up facts: (customer_id, product_id, fecha, tn); month 2017-03 has no facts of product 7.
FACTS = [
    (1, 7, dt.date(2017, 1, 1), 2.0), (2, 7, dt.date(2017, 1, 1), 3.0), (1, 8, dt.date(2017, 1, 1), 1.0),
    (1, 7, dt.date(2017, 2, 1), 4.0), (1, 8, dt.date(2017, 2, 1), 0.0), (2, 8, dt.date(2017, 3, 1), 5.0),
    (1, 7, dt.date(2017, 4, 1), 6.0), (2, 7, dt.date(2017, 4, 1), 1.5), (1, 8, dt.date(2017, 4, 1), 2.0),
    (2, 8, dt.date(2017, 5, 1), 0.0),
]
SCHEMA = "customer_id BIGINT, product_id BIGINT, fecha DATE, tn DOUBLE"


def _add_months(d: dt.date, k: int) -> dt.date:
    m = d.year * 12 + d.month - 1 - k
    return dt.date(m // 12, m % 12 + 1, 1)


def test_running_customer_totals(spark):
    got = {(r["customer_id"], r["fecha"]): r["cum_customer_tn"]
           for r in running_customer_totals(spark.createDataFrame(FACTS, SCHEMA)).collect()}
    for (c, f), v in got.items():
        want = sum(t for cc, _, ff, t in FACTS if cc == c and ff < f)
        assert math.isclose(v, want)
    assert set(got) == {(c, f) for c, _, f, _ in FACTS}


def test_product_growth(spark):
    got = {(r["product_id"], r["fecha"]): r for r in product_growth(spark.createDataFrame(FACTS, SCHEMA)).collect()}
    totals = {}
    for _, p, f, t in FACTS:
        totals[(p, f)] = totals.get((p, f), 0.0) + t
    for (p, f), r in got.items():
        for k in (1, 3):
            latest, prev = (totals.get((p, _add_months(f, back))) for back in (1, 1 + k))
            want = None if latest is None or not prev else (latest - prev) / prev
            have = r[f"growth_{k}"]
            assert (have is None and want is None) or math.isclose(have, want), (p, f, k, have, want)
    assert set(got) == set(totals)
