"""Column expressions shared across operators."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(col: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col, F.lit(lo)), F.lit(hi))


def null_as_zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function Phi(x), as a JVM-side expression.

    Uses the Chebyshev-fitted complementary error function (fractional error
    below 1.2e-7), so no Python runs per row.
    """
    z = F.abs(x) / F.lit(math.sqrt(2.0))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    poly = (F.lit(-1.26551223) + t * (F.lit(1.00002368) + t * (F.lit(0.37409196) + t * (
        F.lit(0.09678418) + t * (F.lit(-0.18628806) + t * (F.lit(0.27886807) + t * (
            F.lit(-1.13520398) + t * (F.lit(1.48851587) + t * (F.lit(-0.82215223) + t * F.lit(
                0.17087277))))))))))
    erfc = t * F.exp(-z * z + poly)
    upper = F.lit(0.5) * erfc  # P(Z > |x|)
    return F.when(x >= 0, F.lit(1.0) - upper).otherwise(upper)


def normal_quantile(p: Column) -> Column:
    """Inverse of the standard normal distribution function (Acklam's algorithm).

    Relative error about 1.15e-9 over (0, 1); one Halley step would tighten it
    further but is not needed for plotting positions.
    """
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
         3.754408661907416e+00]
    p_low = 0.02425

    def horner(coeffs, x):
        acc = F.lit(coeffs[0])
        for k in coeffs[1:]:
            acc = acc * x + F.lit(k)
        return acc

    q_tail = F.sqrt(F.lit(-2.0) * F.log(p))
    low = horner(c, q_tail) / (horner(d, q_tail) * q_tail + F.lit(1.0))
    q_up = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    high = -(horner(c, q_up) / (horner(d, q_up) * q_up + F.lit(1.0)))
    q = p - F.lit(0.5)
    r = q * q
    central = horner(a, r) * q / (horner(b, r) * r + F.lit(1.0))
    return (F.when(p < p_low, low).when(p > 1 - p_low, high).otherwise(central))


def glob_to_regex(pattern: str) -> str:
    """Translate a name pattern (``*`` any run, ``?`` one character) to an anchored regex."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def matches_any(name: str, patterns: list[str]) -> bool:
    return any(re.match(glob_to_regex(p), name) for p in patterns)
