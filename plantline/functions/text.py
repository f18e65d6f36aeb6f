"""Text helpers shared by rules and models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and case are kept."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def ts_literal(value: str) -> Column:
    """A timestamp-without-zone literal, independent of the session time zone."""
    return F.lit(value).cast("timestamp_ntz")
