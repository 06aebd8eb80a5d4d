"""Category codes, integer storage of whole numbers, weighted medians and custom window functions."""

from __future__ import annotations

import math
import random

import numpy as np

import oracle
from frames import SCHEMA, edge_panel
from panelcast.operators import windows as W


def test_custom_window_functions_equal_plain_calls(spark):
    def swing(values):
        return None if len(values) < 2 else float(np.nanmax(values) - values[0])
    panel = spark.createDataFrame(edge_panel(), SCHEMA)
    got = panel.select(*panel.columns, W.custom(swing, "tn", 4).alias("swing"),
                       W.custom(W.median_distance, "tn", 12).alias("score")).collect()
    series = {}
    for r in sorted(got, key=lambda r: r["fecha"]):
        values = series.setdefault((r["product_id"], r["customer_id"]), [])
        values.append(math.nan if r["tn"] is None else r["tn"])
        for name, function, n in (("swing", swing, 4), ("score", W.median_distance, 12)):
            want = function(np.array(values[-n:]))
            if want is None or math.isnan(want):
                assert r[name] is None
            else:
                assert math.isclose(r[name], want)
