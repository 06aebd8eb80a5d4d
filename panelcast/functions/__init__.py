"""Column expressions shared by the operators.

All helpers return :class:`pyspark.sql.Column` objects built from built-in
functions, so they stay inside whole-stage code generation.  Division always
goes through :func:`safe_div` because sessions run in ANSI mode, where a plain
division by zero raises.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A valid month label: four digits of year followed by the month 01..12.
PERIODO_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes SQL NULL; the library never mixes both."""
    c = col_(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_valid_periodo(trimmed) -> Column:
    """True when the (already trimmed) text is a ``yyyyMM`` month label."""
    t = col_(trimmed)
    return t.isNotNull() & t.rlike(PERIODO_PATTERN)


def periodo_to_date(trimmed) -> Column:
    """First day of the month of a valid ``yyyyMM`` label, else NULL."""
    t = col_(trimmed)
    return F.when(
        is_valid_periodo(t),
        F.make_date(F.substring(t, 1, 4).cast("int"), F.substring(t, 5, 2).cast("int"), F.lit(1)),
    )


def date_to_periodo(d) -> Column:
    """``yyyyMM`` label of a date."""
    return F.date_format(col_(d), "yyyyMM")


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(col_(a), col_(b))


def clip_low(c, low: float = 0.0) -> Column:
    """Raise values below ``low`` to ``low``; NULL stays NULL."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(c, F.lit(float(low))))


def finite_or_zero(c) -> Column:
    """NULL, NaN and +-infinity become 0."""
    c = col_(c).cast("double")
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(math.inf)), F.lit(0.0)).otherwise(c)


def finite_keep_null(c) -> Column:
    """NaN and +-infinity become 0, NULL stays NULL."""
    c = col_(c).cast("double")
    return F.when(c.isNull(), F.lit(None).cast("double")).when(
        F.isnan(c) | (F.abs(c) == F.lit(math.inf)), F.lit(0.0)).otherwise(c)


def log_offset(c, offset: float = 1.0) -> Column:
    """ln(c + offset), NULL when that is not defined; ``exp_offset`` maps it back."""
    return safe_log(col_(c) + F.lit(float(offset)))


def exp_offset(c, offset: float = 1.0) -> Column:
    """exp(c) - offset, the inverse of :func:`log_offset`."""
    return F.exp(col_(c)) - F.lit(float(offset))


def damped_ratio(target, base, adj: float) -> Column:
    """(target + adj) / (base + adj), NULL when the divisor is 0."""
    return safe_div(col_(target) + F.lit(float(adj)), col_(base) + F.lit(float(adj)))


def from_damped_ratio(ratio, base, adj: float) -> Column:
    """The target of a :func:`damped_ratio`."""
    return col_(ratio) * (col_(base) + F.lit(float(adj))) - F.lit(float(adj))


def size_weight(c) -> Column:
    """The absolute value as a training weight, 0 for NULL, NaN and infinite values."""
    return finite_or_zero(F.abs(col_(c)))


def log1p_nonneg(c) -> Column:
    """ln(1 + c) for c >= 0, 0 for negative c, NULL for NULL."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(c >= 0, F.log1p(c)).otherwise(F.lit(0.0))


def expm1_nonneg(c) -> Column:
    """exp(c) - 1 for c >= 0, 0 for negative c, NULL for NULL (inverse of log1p_nonneg)."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(c >= 0, F.expm1(c)).otherwise(F.lit(0.0))


def safe_log(c) -> Column:
    """Natural log, NULL when the argument is NULL or not positive."""
    c = col_(c)
    return F.when(c > 0, F.log(c))


def row_mean(cols) -> Column:
    """Mean of the non-null values among ``cols``; NULL when all are NULL."""
    cols = [col_(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    count = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    return F.try_divide(total, count)


def digits_concat(a, b) -> Column:
    """The integer whose decimal digits are those of ``a`` followed by those of ``b``."""
    return F.concat(col_(a).cast("string"), col_(b).cast("string")).cast("bigint")


def bias_corrected_skew(pop_skew, n) -> Column:
    """Adjusted Fisher-Pearson skewness from the population one (needs n >= 3)."""
    n = col_(n).cast("double")
    return col_(pop_skew) * F.sqrt(n * (n - 1)) / (n - 2)


def bias_corrected_kurt(pop_excess_kurt, n) -> Column:
    """Bias-corrected sample excess kurtosis from the population one (needs n >= 4)."""
    n = col_(n).cast("double")
    return ((n + 1) * col_(pop_excess_kurt) + 6) * (n - 1) / ((n - 2) * (n - 3))
