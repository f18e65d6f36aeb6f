"""One standard spelling for every stoppage reason."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import plantline
from plantline.functions.keys import surrogate_key
from plantline.session import ship_package


def plain_spelling(text: str) -> str:
    """Composed accents, lower case, single spaces; accents and punctuation still count."""
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text).lower()).strip()


def _with_plain_spelling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        yield pairs.assign(plain_type=pairs["type_arret"].map(plain_spelling), plain_motif=pairs["motif"].map(plain_spelling))


def standard_reasons(stg_arr: DataFrame) -> DataFrame:
    """Every (type, reason) pair with its stoppages and the pair most used for the same reason.

    Ties go to the smallest type, then reason.  Spark has no function that
    composes accents, so the distinct pairs alone pass through Python.
    """
    ship_package(stg_arr.sparkSession, plantline)
    pairs = stg_arr.groupBy("type_arret", "motif").agg(F.count(F.lit(1)).alias("nb_arrets"))
    spelled = pairs.mapInPandas(
        _with_plain_spelling, "type_arret string, motif string, nb_arrets bigint, plain_type string, plain_motif string"
    )
    most_used = Window.partitionBy("plain_type", "plain_motif").orderBy(F.desc("nb_arrets"), "type_arret", "motif")
    return spelled.select(
        "type_arret",
        "motif",
        surrogate_key("type_arret", "motif").alias("motif_key"),
        "nb_arrets",
        F.first("type_arret").over(most_used).alias("standard_type"),
        F.first("motif").over(most_used).alias("standard_motif"),
    ).withColumn("standard_key", surrogate_key("standard_type", "standard_motif"))
