"""Planned-stop classification of stoppage types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords marking a stoppage type as planned, matched in the lower-cased type.
# Plain substring matching: "Non planifié" counts as planned and the accented
# "Maintenance préventive" does not; pass other keywords to change that.
PLANNED_KEYWORDS = ("planifi", "maintenance preventive", "changement")


def is_planned_stop(c: Column | str, keywords: tuple[str, ...] = PLANNED_KEYWORDS) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    low = F.lower(c)
    return F.coalesce(reduce(lambda a, b: a | b, [low.contains(k) for k in keywords]), F.lit(False))
