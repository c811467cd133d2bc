"""Numeric conversions of raw feed text.

Conversions give NULL instead of failing. Decimals are rounded half away from
zero (Spark's decimal cast rounds HALF_UP), and a value that overflows its
declared precision is NULL. A shape guard runs first, because Spark's cast
would otherwise accept exponents (``1e2``) that the feed's loader rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, unlike $, does not match before a final line break.
# Optional sign, digits, at most one decimal point: 12, 12., .5, -1234.565.
DECIMAL_SHAPE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# Optional sign and digits only.
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Trimmed decimal text as DECIMAL(precision, scale), NULL if it does not fit."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_SHAPE), t.try_cast(f"decimal({precision},{scale})"))


def to_money(c: Column) -> Column:
    """Amount text with thousands commas removed, as DECIMAL(10,2)."""
    return to_decimal(F.replace(c, F.lit(","), F.lit("")), 10, 2)


def to_int(c: Column) -> Column:
    """Trimmed integer text as a 32-bit INT; commas and decimals give NULL."""
    t = F.trim(c)
    return F.when(t.rlike(INTEGER_SHAPE), t.try_cast("int"))


def to_discount(c: Column) -> Column:
    """Discount text as DECIMAL(5,2), before percentages are rescaled."""
    return to_decimal(c, 5, 2)


def without_dollar(c: Column) -> Column:
    """Amount text without the dollar sign that it may start with."""
    return F.regexp_replace(F.trim(c), r"^[$]", "")


def to_whole(c: Column) -> Column:
    """Text of a whole number that may hold commas and end in a point and zeros, as a 32-bit INT."""
    return to_int(F.regexp_replace(F.trim(F.replace(c, F.lit(","), F.lit(""))), r"[.]0+\z", ""))


def to_share(c: Column) -> Column:
    """Discount text as a share: 20% and 20 give 0.20, 1% gives 0.01 and 1 gives 1.00."""
    t = F.trim(c)
    percent = to_discount(F.regexp_replace(t, r"%\z", "")) * F.lit(0.01).cast("decimal(3,2)")
    return F.when(t.endswith("%"), percent.cast("decimal(5,2)")).otherwise(rescale_percent(to_discount(c)))


def rescale_percent(c: Column) -> Column:
    """Read a discount above 1 as a percentage: divide by 100, keep two places.

    The division is a decimal multiplication by 0.01 so it rounds half away
    from zero (14.5 gives 0.15) rather than going through a double.
    """
    return (
        F.when(c > F.lit(1), c * F.lit(0.01).cast("decimal(3,2)"))
        .otherwise(c)
        .cast("decimal(5,2)")
    )
