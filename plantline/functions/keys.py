"""Surrogate keys: a stable text hash of one or more columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values as text, NULL as '', joined by ``||``.

    ``concat_ws`` would skip NULLs and shift the remaining values, so every
    value is coalesced to the empty string first.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def row_digest(*cols: str) -> Column:
    """SHA-256 of several columns, 32 bytes; NULL differs from any text, and times keep their microseconds."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in cols])), 256))
