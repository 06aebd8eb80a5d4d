"""Column-set helpers: pick columns by pattern, cast by name or by type, pairwise interactions.

These work on the schema only (names and types), so they cost nothing on the
cluster; the expressions they build are built-in functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions import safe_div


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Names of the columns whose name matches the regular expression (search); error if none."""
    rx = re.compile(pattern)
    names = [c for c in df.columns if rx.search(c)]
    if not names:
        raise ValueError(f"no column matches {pattern!r}")
    return names


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns to the given Spark SQL types; other columns unchanged."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def cast_type(df: DataFrame, old: T.DataType, new: str) -> DataFrame:
    """Cast every column of type ``old`` to the type ``new``."""
    names = [f.name for f in df.schema.fields if f.dataType == old]
    return df.withColumns({c: F.col(c).cast(new) for c in names})


def column_operation(a: str, b: str, op: str) -> Column:
    """a + b, a - b, a * b, or a / (b + 1e-9); any other operator is an error."""
    x, y = F.col(a), F.col(b)
    if op == "+":
        return x + y
    if op == "-":
        return x - y
    if op == "*":
        return x * y
    if op == "/":
        return safe_div(x, y + F.lit(1e-9))
    raise ValueError(f"unknown operator {op!r}")


def div_interactions(df: DataFrame, pairs: list[tuple[str, str]], eps: float = 1e-6) -> DataFrame:
    """``{a}_div_{b}`` = a / (b + eps) for each pair (NULL where the divisor is 0)."""
    return df.withColumns({f"{a}_div_{b}": safe_div(F.col(a), F.col(b) + F.lit(eps)) for a, b in pairs})


def prod_interactions(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``{a}_prod_{b}`` = a * b for each pair."""
    return df.withColumns({f"{a}_prod_{b}": F.col(a) * F.col(b) for a, b in pairs})


def replace_infinite(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Replace +-infinity by ``value`` in every floating-point column (NULL and NaN unchanged)."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    inf = float("inf")
    return df.withColumns({c: F.when(F.abs(F.col(c)) == F.lit(inf), F.lit(value)).otherwise(F.col(c))
                           for c in names})
