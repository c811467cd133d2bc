"""Text expressions used to clean raw feed fields.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and other white space stay.

    Spark's ``trim`` removes only the space character, which is the rule the
    feed's loader applies. NULL stays NULL and a spaces-only value becomes ''.
    """
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """NULL for empty text, otherwise the value unchanged."""
    return F.nullif(c, F.lit(""))


def truncate(c: Column, width: int) -> Column:
    """The first ``width`` characters (Unicode code points) of ``c``."""
    return F.substring(c, 1, width)


def null_as_empty(c: Column) -> Column:
    """Replace NULL by '' so that NULL and empty text compare equal."""
    return F.coalesce(c, F.lit(""))


def code_point_length(c: Column) -> Column:
    """Length in Unicode code points, as declared VARCHAR widths count."""
    return F.char_length(c)
