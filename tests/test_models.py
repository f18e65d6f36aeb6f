"""Staging, dimension and fact behaviour on hand-built validated rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from plantline.config import RunConfig
from plantline.operators import marts, staging
from plantline.plans.models import GoldModels
from tests.test_rules import GOOD_ORDER, frame

# The rows below are made up for these tests.

CFG = RunConfig()
T0 = dt.datetime(2026, 3, 10, 8, 0)


def validated(df):
    return df.withColumns({"quality_score": F.lit(Decimal("100.00")), "validated_at": F.lit(T0)})


def test_latest_snapshot_nulls_first_and_padding(spark):
    rows = [
        {**GOOD_ORDER, "code_of": "OF1", "date_fin": T0, "qte_produite": 50},
        {**GOOD_ORDER, "code_of": "OF1", "date_fin": T0, "qte_produite": None},
        {**GOOD_ORDER, "code_of": "OF2", "date_fin": None},
        {**GOOD_ORDER, "code_of": "  OF2 ", "date_fin": T0},
        {**GOOD_ORDER, "code_of": "of2", "date_fin": None},
    ]
    stg = staging.stg_realisations(validated(frame(spark, "raw_excel_realisations", rows)))
    got = {r.code_of: r.source_id for r in stg.collect()}
    assert got == {"OF1": 2, "OF2": 4, "of2": 5}


def test_latest_cadence_tie_breaks_on_id(spark):
    rows = [{"code_of": "OF1", "trs_pct": Decimal("80")}, {"code_of": "OF1", "trs_pct": Decimal("90")}]
    cad = staging.stg_cadences(validated(frame(spark, "raw_excel_cadences", rows)))
    assert [r.source_id for r in staging.latest_cadence(cad).collect()] == [2]


def test_product_dimension_keeps_conflicting_labels(spark):
    rows = [
        {**GOOD_ORDER, "code_of": "OF1", "produit": "[P1] - Gel"},
        {**GOOD_ORDER, "code_of": "OF2", "produit": "[P1] - Gel v2"},
        {**GOOD_ORDER, "code_of": "OF3", "produit": "Gel"},
    ]
    stg = staging.stg_realisations(validated(frame(spark, "raw_excel_realisations", rows)))
    dim = marts.dim_produit(stg).collect()
    assert sorted(r.libelle for r in dim) == ["Gel", "Gel v2"]
    assert len({r.produit_key for r in dim}) == 1


def test_calendar_spans(spark):
    one_day = [{**GOOD_ORDER, "date_debut": T0, "date_fin": T0}]
    stg = staging.stg_realisations(validated(frame(spark, "raw_excel_realisations", one_day)))
    empty_stops = staging.stg_arrets(validated(frame(spark, "raw_excel_arrets", [])))
    assert marts.dim_temps(stg, empty_stops).count() == 15
    empty_orders = staging.stg_realisations(validated(frame(spark, "raw_excel_realisations", [])))
    assert marts.dim_temps(empty_orders, empty_stops).count() == 0


def test_scrap_of_unknown_order_stays(spark):
    bronze = {
        "raw_excel_realisations": frame(spark, "raw_excel_realisations", [{**GOOD_ORDER, "date_debut": T0}]),
        "raw_excel_arrets": frame(spark, "raw_excel_arrets", []),
        "raw_excel_rebuts": frame(
            spark,
            "raw_excel_rebuts",
            [
                {"code_of": "OF1", "quantite": 3, "motif": "m", "composant_cible": "c", "date_saisie": T0},
                {"code_of": "OF9", "quantite": 3, "motif": "m", "composant_cible": "c", "date_saisie": dt.datetime(2030, 1, 1)},
            ],
        ),
        "raw_excel_cadences": frame(spark, "raw_excel_cadences", []),
    }
    m = GoldModels(bronze, CFG)
    got = {r.code_of: r for r in m.fact_rebuts.collect()}
    assert got["OF1"].machine_key is not None and got["OF1"].produit_key is not None and got["OF1"].temps_key == 20260310
    assert got["OF9"].machine_key is None and got["OF9"].produit_key is None and got["OF9"].temps_key is None


def test_stoppage_rollup_long_stops(spark):
    base = {"code_of": "OF1", "date_debut": T0, "motif": "m", "type_arret": "t"}
    rows = [{**base, "duree_min": Decimal("60")}, {**base, "duree_min": Decimal("60.01")}]
    stops = staging.stg_arrets(validated(frame(spark, "raw_excel_arrets", rows)))
    r = marts.stoppage_rollup(stops).first()
    assert (r.nb_arrets, r.duree_arrets_totale_min, r.nb_arrets_longs) == (2, Decimal("120.01"), 1)


def test_assertions_match_direct_counts(spark, sf001):
    from plantline.operators import assertions
    from plantline.plans.reports import assertion_tables
    from plantline.sources.tables import read_bronze

    tables = assertion_tables(GoldModels(read_bronze(spark, sf001), CFG))
    got = {r.assertion: r.failures for r in assertions.report(tables).collect()}
    assert len(got) == 18
    for model, col in assertions.NOT_NULL:
        name = assertions._name("not_null", model, col)
        assert got[name] == tables[model].where(F.col(col).isNull()).count(), name
    for model, col in assertions.UNIQUE:
        name = assertions._name("unique", model, col)
        want = tables[model].where(F.col(col).isNotNull()).groupBy(col).count().where("count > 1").count()
        assert got[name] == want, name
    assert got["unique_dim_produit_produit_key"] > 0
    dups = assertions.duplicates(tables).where("model = 'dim_produit'").count()
    assert dups == got["unique_dim_produit_produit_key"]


def test_hot_work_order_keeps_the_right_snapshot(spark):
    import random

    rng = random.Random(11)
    rows = []
    for i in range(1500):
        # One order holds a third of all snapshots; the rest are spread thin.
        code = "OF-HOT" if i % 3 == 0 else f"OF{i % 97:03d}"
        fin = None if rng.random() < 0.2 else T0 + dt.timedelta(hours=rng.randint(0, 50))
        qty = None if rng.random() < 0.1 else rng.randint(0, 20)
        rows.append({**GOOD_ORDER, "code_of": code, "date_fin": fin, "qte_produite": qty})
    df = validated(frame(spark, "raw_excel_realisations", rows)).repartition(7)
    got = {r.code_of: r.source_id for r in staging.stg_realisations(df).collect()}

    def key(item):
        i, r = item
        fin, qty = r["date_fin"], r["qte_produite"]
        return (fin is not None, fin or T0, qty is None, qty or 0, i)

    want = {}
    for code in {r["code_of"] for r in rows}:
        best = max(((i + 1, r) for i, r in enumerate(rows) if r["code_of"] == code), key=key)
        want[code] = best[0]
    assert got == want


def test_changeover_matrix_counts_every_distinct_changeover(spark, sf001):
    from pyspark.sql import functions as F

    from plantline.config import RunConfig
    from plantline.plans import reports
    from plantline.plans.gold_jobs import models

    matrix = reports.changeover_matrix(spark, sf001)
    keys = ["machine", "produit_precedent", "produit_suivant"]
    assert matrix.groupBy(*keys).count().where("count > 1").count() == 0
    rows = models(spark, sf001, RunConfig()).validated("raw_excel_changements")
    data = ["machine", "of_precedent", "of_suivant", "date_debut", "date_fin", "duree_min"]
    assert matrix.agg(F.sum("nb_changements")).first()[0] == rows.select(*data).distinct().count() > 0
