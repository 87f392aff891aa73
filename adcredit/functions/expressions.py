"""Column expressions shared by every report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never move a row into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# CRM status of a purchased (won) lead.
WON_STATUS = 142

# The medium value that marks an unpaid visit. Comparison is exact text:
# 'Organic' and ' organic' are paid media of their own.
ORGANIC_MEDIUM = "organic"

RATE_TYPE = "decimal(38,2)"


def is_paid(medium: Column | str = "medium") -> Column:
    """True for a visit with a medium other than exactly 'organic'.

    A NULL medium is not paid (the comparison is NULL and filters drop it).
    """
    return _col(medium) != F.lit(ORGANIC_MEDIUM)


def is_won(status: Column | str = "status_id") -> Column:
    """True for a purchased lead; NULL status is not won."""
    return _col(status) == F.lit(WON_STATUS)


def day(ts: Column | str) -> Column:
    """Calendar day of a timestamp, taken as stored (no time-zone shift)."""
    return F.to_date(_col(ts))


def week_start(ts: Column | str) -> Column:
    """Monday on or before the day of a timestamp.

    `trunc` on a date keeps the value a date, so no session time zone is
    involved (unlike `date_trunc`, which returns a zoned timestamp).
    """
    return F.trunc(F.to_date(_col(ts)), "week")


def millis_text(ts: Column | str) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss.SSS', microseconds cut, not rounded.

    Built from the NTZ value's own text form, so the session time zone never
    shifts it.
    """
    text = _col(ts).cast("timestamp_ntz").cast("string")  # no fraction, or one without trailing zeros
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0"))


def floor_div(value: Column, size: int) -> Column:
    """floor(value / size) of whole numbers, exact however large they are."""
    return F.call_function("div", value - F.pmod(value, F.lit(size)), F.lit(size))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as an exact decimal(38,2), rounded half away from zero.

    Both operands are integers (counts or sums of whole roubles). The
    quotient is formed with integer arithmetic on decimal(38,0), so there is
    no intermediate rounding. A zero or NULL divisor, or a NULL numerator,
    gives NULL.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    absd = F.abs(d)
    # round(|n| / |d|, 2) == (200|n| + |d|) div (2|d|) / 100
    q = (F.lit(200) * F.abs(n) + absd).cast("decimal(38,0)")
    hundredths = int_div(q, (F.lit(2) * absd).cast("decimal(38,0)"))
    signed = hundredths * F.signum(n).cast("decimal(1,0)") * F.signum(d).cast("decimal(1,0)")
    value = (signed.cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast(RATE_TYPE)
    return F.when((d == 0) | d.isNull() | n.isNull(), F.lit(None).cast(RATE_TYPE)).otherwise(value)


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator, exact, 2 places, half away from zero."""
    return ratio(F.lit(100) * _col(numerator).cast("decimal(38,0)"), denominator)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation over complete (x, y) pairs.

    NULL when there are fewer than two pairs or either series is constant,
    where Spark's `corr` would divide by zero.
    """
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    denom = F.sqrt(sxx * syy)
    return F.when((F.regr_count(yc, xc) < 2) | (denom == 0) | denom.isNull(), F.lit(None).cast("double")).otherwise(
        sxy / denom
    )


def int_div(a: Column, b: Column) -> Column:
    """Integer quotient of two non-negative decimal(38,0) values (b > 0)."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
