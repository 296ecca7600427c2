"""Distribution tails evaluated on the JVM.

The regularized incomplete beta function of Apache Commons Math (shipped with Spark) is called
through ``reflect``; the result comes back as text and is cast to DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: Column | float | int) -> Column:
    return (c if isinstance(c, Column) else F.lit(c)).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        _d(x),
        _d(a),
        _d(b),
    ).cast("double")


def t_two_sided_p(t: Column, df: Column | float | int) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    t, df = _d(t), _d(df)
    ok = t.isNotNull() & ~F.isnan(t) & df.isNotNull() & (df > 0)
    return F.when(ok, regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5)))


def f_upper_p(f: Column, d1: Column | float | int, d2: Column | float | int) -> Column:
    """Upper tail P(F > f) of the F distribution with (d1, d2) degrees of freedom."""
    f, d1, d2 = _d(f), _d(d1), _d(d2)
    ok = f.isNotNull() & ~F.isnan(f) & (d1 > 0) & (d2 > 0) & (f >= 0)
    return F.when(ok, regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0))
