"""Product texts look like ``[CODE] - label``; split them into code and label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First bracketed code anywhere in the text (content: one or more non-']' chars).
CODE_PATTERN = r"\[([^\]]+)\]"
# Leading "[CODE] -" prefix removed from the label.
LABEL_PREFIX_PATTERN = r"^\[[^\]]+\]\s*-\s*"


def product_code(c: Column | str) -> Column:
    """Trimmed content of the first ``[...]``; NULL when there is none.

    ``regexp_extract`` returns '' when nothing matches, which would be
    confused with the legitimate empty code of ``[ ]``, hence the guard.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(CODE_PATTERN), F.trim(F.regexp_extract(c, CODE_PATTERN, 1)))


def product_label(c: Column | str) -> Column:
    """Trimmed text without a leading ``[CODE] -`` prefix."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(c, LABEL_PREFIX_PATTERN, ""))
