"""Rule boundaries, classes, scores and routing on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from plantline.config import RunConfig
from plantline.operators import quality
from plantline.schemas import bronze_schema, ddl

# The rows below are made up for these tests: each isolates one rule boundary.

CFG = RunConfig(as_of="2026-09-01 00:00:00")


def frame(spark, table, rows):
    """Rows given as dicts of data columns; lineage filled in."""
    cols = [c for c, _ in bronze_schema(table)]
    data = []
    for i, r in enumerate(rows, start=1):
        base = {"_id": i, "_source_file": "f.xlsx", "_ingested_at": dt.datetime(2026, 8, 1), "_dag_run_id": "r"}
        data.append(tuple({**base, **r}.get(c) for c in cols))
    return spark.createDataFrame(data, ddl(bronze_schema(table)))


def hits(df, table):
    out = {}
    for r in quality.rule_hits(df, table, CFG).collect():
        out.setdefault(r.source_row_id, set()).add(r.rule_code)
    return out


GOOD_ORDER = {
    "code_of": "OF1",
    "produit": "[P1] - Gel",
    "atelier": "Injection",
    "machine": "M1",
    "date_debut": dt.datetime(2026, 3, 1),
    "qte_prevue": 100,
    "qte_produite": 100,
    "qte_rebut": 1,
}


def test_realisation_boundaries(spark):
    rows = [
        {**GOOD_ORDER, "qte_prevue": 100, "qte_produite": 300},
        {**GOOD_ORDER, "qte_prevue": 100, "qte_produite": 301},
        {**GOOD_ORDER, "qte_prevue": 0, "qte_produite": 500},
        {**GOOD_ORDER, "date_debut": dt.datetime(2026, 9, 2)},
        {**GOOD_ORDER, "date_debut": dt.datetime(2026, 9, 2, 0, 0, 1)},
        {**GOOD_ORDER, "machine": "   ", "produit": None},
        {**GOOD_ORDER, "qte_prevue": 2_000_000_000, "qte_produite": 2_100_000_000},
    ]
    got = hits(frame(spark, "raw_excel_realisations", rows), "raw_excel_realisations")
    assert 1 not in got and got[2] == {"QC001"} and 3 not in got
    assert 4 not in got and got[5] == {"QB003"}
    assert got[6] == {"QD002", "QD003"}
    assert 7 not in got


def test_quarantine_lists_blocking_codes_only(spark):
    df = frame(spark, "raw_excel_realisations", [{**GOOD_ORDER, "machine": "   ", "produit": None}])
    q = quality.quarantined_rows(df, "raw_excel_realisations", CFG).first()
    assert q.failed_rules == ["QD002", "QD003"] and q.severity_max == "CRITICAL"
    scrap = frame(spark, "raw_excel_rebuts", [{"code_of": "OF1", "quantite": 0, "motif": "x"}])
    q = quality.quarantined_rows(scrap, "raw_excel_rebuts", CFG).first()
    assert q.failed_rules == ["QA008"] and q.severity_max == "CRITICAL"


def test_stoppage_duration_boundary(spark):
    base = {"code_of": "OF1", "date_debut": dt.datetime(2026, 3, 1), "motif": "m", "type_arret": "t"}
    rows = [{**base, "duree_min": Decimal(v)} if v is not None else base for v in ["1440", "1440.01", None]]
    got = hits(frame(spark, "raw_excel_arrets", rows), "raw_excel_arrets")
    assert 1 not in got and got[2] == {"QC007"} and 3 not in got


def test_cadence_boundaries_and_scores(spark):
    base = {"code_of": "OF1", "disponibilite_pct": Decimal("90"), "performance_pct": Decimal("90"), "qualite_pct": Decimal("99")}
    values = ["-0.01", "0", "80", "100", "150", "150.01"]
    rows = [{**base, "trs_pct": Decimal(v)} for v in values]
    rows.append({**base, "trs_pct": Decimal("70"), "disponibilite_pct": Decimal("-5")})
    df = frame(spark, "raw_excel_cadences", rows)
    got = hits(df, "raw_excel_cadences")
    assert got[1] == {"QC003B"} and got[2] == {"QC003C"} and 3 not in got and 4 not in got
    assert got[5] == {"QC003D"} and got[6] == {"QC003"}
    v = {r._id: r for r in quality.validated_rows(df, "raw_excel_cadences", CFG).collect()}
    assert v[7].quality_score == Decimal("83.33") and v[7].quality_flags == "QC003C, QC004B"
    assert v[3].quality_score == Decimal("100.00") and v[3].quality_flags == "VALID"


def test_scrap_info_only_is_validated(spark):
    df = frame(spark, "raw_excel_rebuts", [{"code_of": "OF1", "quantite": 2, "motif": "m", "composant_cible": None}])
    v = quality.validated_rows(df, "raw_excel_rebuts", CFG).first()
    assert v.quality_score == Decimal("75.00") and v.quality_flags == "QD007"


def test_progress_and_changeover_rules(spark):
    p = frame(spark, "raw_excel_progressions", [{"code_of": "OF1", "cumul_rebut": 11, "cumul_prod": 10}])
    assert hits(p, "raw_excel_progressions") == {1: {"QC008"}}
    c = frame(spark, "raw_excel_changements", [{"machine": "M1", "duree_min": Decimal("480.01")}, {"machine": "M1", "duree_min": Decimal("480")}])
    assert hits(c, "raw_excel_changements") == {1: {"QC009"}}


def test_rate_rounds_half_up(spark):
    rows = [{**GOOD_ORDER} for _ in range(29)] + [{**GOOD_ORDER, "machine": None} for _ in range(3)]
    stats = quality.table_stats(frame(spark, "raw_excel_realisations", rows), "raw_excel_realisations", CFG).first()
    assert stats.quality_rate_pct == Decimal("90.63")
    assert (stats.rows_checked, stats.rows_valid, stats.rows_critical, stats.rows_quarantined) == (32, 29, 3, 3)


def test_empty_table_gives_no_stats(spark):
    df = frame(spark, "raw_excel_changements", [])
    assert quality.table_stats(df, "raw_excel_changements", CFG).count() == 0
    assert quality.rule_counts(df, "raw_excel_changements", CFG).count() == 0


def test_routes_partition_the_table(spark, sf001):
    from plantline.sources.tables import read_table

    for t in ["raw_excel_realisations", "raw_excel_cadences"]:
        df = read_table(spark, sf001, t)
        v = quality.validated_rows(df, t, CFG).select("_id")
        q = quality.quarantined_rows(df, t, CFG).select("_id")
        assert v.count() + q.count() == df.count()
        assert v.join(q, "_id").count() == 0
