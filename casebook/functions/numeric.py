"""Exact arithmetic on integer ratios.

Rounded outputs are ratios of integer sums.  Rounding a double can land on the
wrong side of a half (``round(201/200, 2)``), so the ratio is rounded in
integer arithmetic, half away from zero:

    sign(n) * sign(d) * ((2*|n|*10^k + |d|) div (2*|d|)) / 10^k

The numerator is widened to ``decimal(38,0)`` so that the scaled product cannot
overflow before the integral division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(n: Column | str, d: Column | str, places: int = 0) -> Column:
    """``n / d`` rounded half away from zero to ``places`` decimals.

    Returns a long for ``places == 0`` and a double otherwise; null when either
    side is null or ``d`` is zero.
    """
    n, d = _col(n), _col(d)
    scale = 10**places
    an = F.abs(n.cast("decimal(38,0)"))
    ad = F.abs(d.cast("decimal(38,0)"))
    q = F.call_function("div", an * F.lit(2 * scale) + ad, ad * F.lit(2))
    sign = (F.signum(n) * F.signum(d)).cast("long")
    signed = F.when(d != 0, sign * q)
    if places == 0:
        return signed.cast("long")
    return signed.cast("double") / F.lit(float(scale))


def percent(n: Column | str, d: Column | str) -> Column:
    """``100 * n / d`` as an unrounded double, null when ``d`` is zero."""
    n, d = _col(n), _col(d)
    return F.when(d != 0, (n * F.lit(100)).cast("double") / d.cast("double"))


def ratio_sql(n: str, d: str, places: int = 0) -> str:
    """The same rounding in DuckDB SQL, for the oracle queries."""
    scale = 10**places
    core = (
        f"(sign({n}) * sign({d}) * ((2 * abs(CAST({n} AS HUGEINT)) * {scale} + abs({d}))"
        f" // (2 * abs({d}))))"
    )
    if places == 0:
        return f"CAST(CASE WHEN {d} <> 0 THEN {core} END AS BIGINT)"
    return f"CAST(CASE WHEN {d} <> 0 THEN {core} END AS DOUBLE) / {scale}"
