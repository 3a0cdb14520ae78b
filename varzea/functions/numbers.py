"""Lenient reading of numbers written as text.

The raw exports write every number as text, with dirty values such as ``1.0``
in integer columns, ``NA`` markers, ``12,5`` prices and padded spaces. These
expressions reproduce the non-ANSI Spark cast the exports were designed for,
independently of the session's ANSI setting, and stay inside whole-stage
codegen (regular expressions and ``try_cast`` only, no Python).

Integer text rule: trim spaces; an optional sign, digits, an optional dot and
digits gives the integer part truncated toward zero (``'.5'`` gives 0,
``'-1.9'`` gives -1); anything else, or a value beyond 32 bits, gives NULL.

Float text rule: trimmed decimal or exponent text, or a NaN / Infinity
spelling; anything else gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of integer text (after trimming spaces).
INT_TEXT_PATTERN = r"^[+-]?([0-9]+|[0-9]*[.][0-9]*)$"
# Accepted shapes of decimal / exponent text (after trimming spaces).
FLOAT_TEXT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# NaN and infinity spellings, compared in lower case.
NAN_SPELLINGS = ["nan", "+nan", "-nan"]
POSITIVE_INFINITY_SPELLINGS = ["inf", "+inf", "infinity", "+infinity"]
NEGATIVE_INFINITY_SPELLINGS = ["-inf", "-infinity"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c: str | Column) -> Column:
    return F.trim(_col(c))


def int_text_ok(c: str | Column) -> Column:
    """True when non-NULL text is accepted by the integer text rule (32-bit range included)."""
    return to_int(c).isNotNull()


def to_int(c: str | Column) -> Column:
    """Integer text rule as a 32-bit int column.

    One pattern check, then the text before the dot is cast; a bare sign or an
    empty integer part ('.5', '-.5') means zero. Kept small so that wide
    projections stay within the JIT compiler's method size limit.
    """
    t = _trimmed(c)
    integer_part = F.substring_index(t, ".", 1)
    return F.when(
        t.rlike(INT_TEXT_PATTERN),
        F.coalesce(integer_part.try_cast("int"), F.when(integer_part.isin("", "+", "-"), F.lit(0))),
    )


def int_text_fractional(c: str | Column) -> Column:
    """True when integer text is accepted but carries a non-zero fraction ('1.9')."""
    return int_text_ok(c) & F.trim(_col(c)).rlike(r"[.][0-9]*[1-9]")


def float_text_ok(c: str | Column) -> Column:
    """True when non-NULL text is accepted by the float text rule."""
    t = _trimmed(c)
    low = F.lower(t)
    return (
        t.rlike(FLOAT_TEXT_PATTERN)
        | low.isin(NAN_SPELLINGS)
        | low.isin(POSITIVE_INFINITY_SPELLINGS)
        | low.isin(NEGATIVE_INFINITY_SPELLINGS)
    )


def to_float(c: str | Column, type_name: str = "float") -> Column:
    """Float text rule as a ``float`` (default) or ``double`` column."""
    t = _trimmed(c)
    low = F.lower(t)
    return (
        F.when(t.rlike(FLOAT_TEXT_PATTERN), t.try_cast(type_name))
        .when(low.isin(NAN_SPELLINGS), F.lit(float("nan")).cast(type_name))
        .when(low.isin(POSITIVE_INFINITY_SPELLINGS), F.lit(float("inf")).cast(type_name))
        .when(low.isin(NEGATIVE_INFINITY_SPELLINGS), F.lit(float("-inf")).cast(type_name))
    )


# Values outside these bounds, other than 0, do not fit a sum of decimals with 10 fractional digits.
LARGEST_EXACT = 1e15
SMALLEST_EXACT = 1e-6


def _exact_sum(x: Column, over=None) -> Column:
    def agg(e: Column) -> Column:
        return e.over(over) if over is not None else e

    size = F.abs(x)
    unfit = F.isnan(x) | (size > F.lit(LARGEST_EXACT)) | ((size < F.lit(SMALLEST_EXACT)) & (size > 0))
    decimal_sum = agg(F.sum(x.try_cast("decimal(38,10)"))).cast("double")
    return F.when(agg(F.max(F.when(unfit, 1).otherwise(0))) == 1, agg(F.sum(x))).otherwise(decimal_sum)


def exact_sum(c: str | Column, over=None) -> Column:
    """Sum of a double column that does not depend on row order.

    Values are summed as decimals with 10 fractional digits and the total is
    returned as a double, so the result is the same on every run and every
    partitioning. If a value is NaN, infinite, above 1e15 or nearer to 0 than
    1e-6, the floating-point sum is returned.
    ``over`` makes it a window aggregate.
    """
    return _exact_sum(_col(c).cast("double"), over)


def exact_mean(c: str | Column, over=None) -> Column:
    """:func:`exact_sum` divided by the count of non-NULL values (NULL when none)."""
    x = _col(c)
    n = F.count(x) if over is None else F.count(x).over(over)
    return F.when(n > 0, exact_sum(x, over) / n)
