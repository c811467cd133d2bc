"""Mixed-format date parsing.

Export files mix three date layouts. A value is read by the first layout that
yields a real calendar date, in this order: ISO year-month-day with dashes,
US month/day/year, then day/month/year. Years need four digits, months and days
one or two. Anything else (two-digit years, impossible days such as 31/02,
text, blanks) gives NULL. So ``03/04/2016`` is 4 March and ``13/04/2016`` is
13 April.

Each layout is guarded by a regular expression before ``try_to_date``, so the
parser never accepts more than the layout promises and never throws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, tried in order: (shape guard, Spark datetime pattern).
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
]


def parse_mixed_date(c: Column) -> Column:
    """Parse already-trimmed text by the first matching layout, else NULL."""
    attempts = [
        F.when(c.rlike(guard), F.try_to_date(c, pattern))
        for guard, pattern in DATE_LAYOUTS
    ]
    return F.coalesce(*attempts)


def with_century(c: Column) -> Column:
    """Slash dates with a two-digit year given four digits: 11/8/16 becomes 11/8/2016."""
    return F.regexp_replace(c, r"/(?=[0-9]{2}\z)", "/20")


def date_key(d: Column) -> Column:
    """The date as the integer yyyyMMdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: Column) -> Column:
    """Inverse of :func:`date_key`; NULL when the key is not a real date."""
    return F.try_to_date(k.cast("string"), F.lit("yyyyMMdd"))
