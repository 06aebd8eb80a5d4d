"""Small in-memory panels with the edge cases the operators must handle."""

from __future__ import annotations

import datetime as dt

SCHEMA = "product_id BIGINT, customer_id BIGINT, fecha DATE, tn DOUBLE"


def month(i: int) -> dt.date:
    return dt.date(2017 + i // 12, i % 12 + 1, 1)


def series(pid: int, cid: int, values, start: int = 0):
    return [(pid, cid, month(start + i), v) for i, v in enumerate(values)]


def edge_panel():
    """Series: varied, constant, with a null, single row, late start, all zero, negative values."""
    rows = []
    rows += series(1, 1, [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0, 8.0, 9.0, 7.0, 9.0, 3.0, 2.0,
                          3.0, 8.0, 4.0])
    rows += series(1, 2, [2.5] * 16)
    rows += series(2, 1, [1.0, 2.0, None, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0, 12.0, 13.0, 14.0])
    rows += series(3, 1, [7.0])
    rows += series(4, 1, [0.0, 2.0, 1.0, 0.0, 3.0, 0.0, 1.0, 4.0], start=10)
    rows += series(5, 1, [0.0] * 14)
    rows += series(6, 1, [-1.0, 2.0, -3.0, 4.0, 0.5, 0.25, -2.0, 1.0, 3.0, -4.0, 2.0, 1.5, 0.0, 2.0])
    return rows
