"""Rounding and guarded arithmetic.

Spark's ``round`` is half-up on the decimal expansion of a double, which
disagrees with other engines for values that sit just below a half.  Reports use
``round_half_away`` instead: ``sign(x) * floor(|x| * 10^n + 0.5) / 10^n``, with
NaN, infinities and values too large for a ``floor`` to ``bigint`` passed through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FLOOR_LIMIT = 9.0e15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, places: int) -> Column:
    c = _col(c)
    scale = float(10**places)
    scaled = F.abs(c) * F.lit(scale)
    rounded = F.signum(c) * F.floor(scaled + F.lit(0.5)).cast("double") / F.lit(scale) + F.lit(0.0)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(
        F.isnan(c) | (scaled >= F.lit(_FLOOR_LIMIT)), c
    ).otherwise(rounded)


def ratio(num, den, scale: float = 1.0, when_zero=None) -> Column:
    """``num / den * scale`` when ``den > 0``, else ``when_zero`` (NULL by default)."""
    num, den = _col(num), _col(den)
    value = num.cast("double") / den.cast("double")
    if scale != 1.0:
        value = value * F.lit(float(scale))
    fallback = F.lit(when_zero).cast("double") if when_zero is not None else F.lit(None).cast("double")
    return F.when(den > 0, value).otherwise(fallback)


def nonzero_ratio(num, den, scale: float = 1.0) -> Column:
    """``num / den * scale``; NULL when ``den`` is zero or NULL (negative allowed)."""
    num, den = _col(num), _col(den)
    value = num.cast("double") / den.cast("double")
    if scale != 1.0:
        value = value * F.lit(float(scale))
    return F.when(den.isNotNull() & (den != 0), value)


# Money is summed as decimals: the total is then the exact sum rounded once to a
# double, whatever order rows arrive in, so rounded ratios built on it do not
# flip with partitioning.
MONEY_DECIMAL = "decimal(38,9)"


def exact_sum(c) -> Column:
    return F.sum(_col(c).cast(MONEY_DECIMAL)).cast("double")
