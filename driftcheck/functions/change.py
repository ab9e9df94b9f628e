"""Column expressions for period-over-period change.

Everything here builds a ``Column`` and stays inside Spark's JVM
expression engine, so whole-stage code generation covers it.

The percent rule of the project, with ``c`` and ``p`` the current and
previous sums and NULL read as 0:

* both 0 -> 0
* one of them 0 and the other positive -> 100
* ``p`` is 0 and ``c`` negative -> NULL (no meaningful base)
* otherwise ``(c - p) / p * 100``, exact, rounded half away from zero
  to two decimals; the denominator keeps its sign.

Decimal division in Spark rounds the quotient to a bounded scale before
any later ``round`` sees it, so ``round((c - p) / p * 100, 2)`` can be
off by a cent (1,000,000.00 -> 1,100,049.96 would give 10.01).  The
exact form works on the integer quotient instead::

    n = 20000 * |c - p| + |p|,   d = 2 * |p|
    hundredths = sign(c - p) * sign(p) * floor(n / d)

``floor(n / d)`` is written as ``(n - n mod d) / d`` so the division is
exact, and every step uses the ``try_`` family so ANSI mode never
raises on a pathological value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

PERCENT_TYPE = "decimal(22,2)"
THRESHOLD_TYPE = "decimal(22,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_percent_change(current: Column | str, previous: Column | str) -> Column:
    """Percent change from ``previous`` to ``current`` as ``decimal(22,2)``.

    Both inputs must be exact numbers (integral or decimal).  NULL inputs
    are read as 0.
    """
    c = F.coalesce(_col(current), F.lit(0))
    p = F.coalesce(_col(previous), F.lit(0))
    diff = F.abs(c - p)
    n = F.lit(20000) * diff + F.abs(p)
    d = F.lit(2) * F.abs(p)
    hundredths = F.try_divide(n - F.try_mod(n, d), d)
    sign = (F.signum(c - p) * F.signum(p)).cast("int")
    general = F.try_divide((hundredths * sign).cast("decimal(38,0)"), F.lit(100))
    return (
        F.when((c == 0) & (p == 0), F.lit(0))
        .when((c == 0) & (p > 0), F.lit(100))
        .when((p == 0) & (c > 0), F.lit(100))
        .when(p == 0, F.lit(None))
        .otherwise(general)
    ).try_cast(PERCENT_TYPE)


def float_percent_change(current: Column | str, previous: Column | str) -> Column:
    """Percent change for floating-point metrics, with the same zero rules.

    Doubles carry no exact cents, so the general case uses plain rounding.
    """
    c = F.coalesce(_col(current), F.lit(0.0))
    p = F.coalesce(_col(previous), F.lit(0.0))
    general = F.round(F.try_divide(c - p, p) * F.lit(100.0), 2)
    return (
        F.when((c == 0) & (p == 0), F.lit(0))
        .when((c == 0) & (p > 0), F.lit(100))
        .when((p == 0) & (c > 0), F.lit(100))
        .when(p == 0, F.lit(None))
        .otherwise(general)
    ).try_cast(PERCENT_TYPE)


def percent_change(current: Column | str, previous: Column | str, data_type=None) -> Column:
    """Pick the exact or floating form from the metric's Spark type."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return float_percent_change(current, previous)
    return exact_percent_change(current, previous)


def delta(current: Column | str, previous: Column | str) -> Column:
    """Current minus previous with NULL or missing sums read as 0."""
    return F.coalesce(_col(current), F.lit(0)) - F.coalesce(_col(previous), F.lit(0))


def exact_double_sum(column: Column | str) -> Column:
    """Sum of a floating-point column that does not depend on the order of addition.

    Each value is taken as a 12-place decimal and the decimals are summed
    exactly; only the total is turned back into a double.  A plain double
    sum differs in its last digits from run to run as partitions arrive in
    a different order.
    """
    return F.sum(_col(column).cast("decimal(38,12)")).cast("double")
