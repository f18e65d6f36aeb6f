"""Order versions, machine time, running totals, load and reference audits, standard reasons: small rows with known answers."""

from __future__ import annotations

import datetime as dt

from plantline.operators import audits, reasons
from plantline.plans.gold_jobs import models
from plantline.plans.gold_refresh import read_model

# The rows below are made up for these tests.

DAY = dt.datetime(2026, 3, 10)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def test_standard_reasons(spark):
    pairs = [("Panne", "Réglage"), ("Panne", "Re\u0301glage"), ("PANNE", "réglage\u00a0 "), ("PANNE", "réglage\u00a0 "), ("Panne", "Reglage")]
    got = {
        (r.type_arret, r.motif): (r.nb_arrets, r.standard_type, r.standard_motif)
        for r in reasons.standard_reasons(spark.createDataFrame(pairs, "type_arret string, motif string")).collect()
    }
    common = pairs[2]
    assert got == {
        pairs[0]: (1, *common),
        pairs[1]: (1, *common),
        common: (2, *common),
        pairs[4]: (1, *pairs[4]),
    }


def test_reference_report_counts_each_fault(spark):
    production = spark.createDataFrame([("OF1", "m1", "p1", 1), ("OF1", "m1", "p1", 1), ("OF2", None, "p9", 1)], "code_of string, machine_key string, produit_key string, temps_key int")
    stops = spark.createDataFrame([("OF1", "m1", "r1", 1), ("OF2", "m1", "r1", 2)], "code_of string, machine_key string, motif_key string, temps_key int")
    tables = {
        "fact_production": production,
        "fact_arrets": stops,
        "fact_rebuts": production.limit(0),
        "dim_machine": spark.createDataFrame([("m1",)], "machine_key string"),
        "dim_produit": spark.createDataFrame([("p1",), ("p1",)], "produit_key string"),
        "dim_motif_arret": spark.createDataFrame([("r1",)], "motif_key string"),
        "dim_temps": spark.createDataFrame([(1,)], "temps_key int"),
    }
    got = {(r.model, r.column_name): tuple(r)[2:] for r in audits.reference_report(tables).collect()}
    assert len(got) == 11
    assert got["fact_production", "machine_key"] == (3, 1, 0, 0)
    assert got["fact_production", "produit_key"] == (3, 0, 1, 2)
    assert got["fact_arrets", "code_of"] == (2, 0, 0, 1)
    assert got["fact_arrets", "temps_key"] == (2, 0, 1, 0)
    assert got["fact_rebuts", "code_of"] == (0, 0, 0, 0)
