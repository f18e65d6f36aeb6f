"""Calendar attributes of a day, as used by the day dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_COLUMNS = [
    "temps_key",
    "date",
    "annee",
    "mois",
    "nom_mois",
    "semaine",
    "jour_semaine_num",
    "jour_semaine_nom",
    "est_weekend",
]


def calendar_attributes(day: Column | str) -> list[Column]:
    """Day key (yyyyMMdd), ISO year and week, month, ISO weekday and names.

    ``annee`` is the ISO week-numbering year, next to the calendar month.
    Names are English and right-padded to 9 characters.
    """
    d = F.col(day) if isinstance(day, str) else day
    iso_dow = F.weekday(d) + F.lit(1)
    return [
        F.date_format(d, "yyyyMMdd").cast("int").alias("temps_key"),
        d.alias("date"),
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("annee"),
        F.month(d).alias("mois"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("nom_mois"),
        F.weekofyear(d).alias("semaine"),
        iso_dow.cast("int").alias("jour_semaine_num"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("jour_semaine_nom"),
        iso_dow.isin(6, 7).alias("est_weekend"),
    ]
