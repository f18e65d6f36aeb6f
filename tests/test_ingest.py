"""Cell-table ingestion: tokens, headers, typing, ids, ledger and crash safety."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from plantline.config import RunConfig
from plantline.operators import ingest
from plantline.plans.ingest_jobs import load
from plantline.schemas import LEDGER_COLUMNS, bronze_schema, ddl
from plantline.sinks.bronze import BronzeCatalog
from plantline.sinks.store import Store

# Cells, file names and hashes below are made up for these tests, including the malformed values.

CELLS = "file_name string, file_hash string, file_modified_at timestamp_ntz, sheet_name string, row_no int, cells array<string>"
MOD = dt.datetime(2026, 8, 4)
HEADER = ["Code  OF", "Date Début", "Date Fin", "Qté Prévue", "Qté Produite", "Qté Rebut", "Machine", "Atelier", "Produit"]


def cells(spark, rows):
    return spark.createDataFrame([(f, h, MOD, s, n, c) for f, h, s, n, c in rows], CELLS)


def test_header_normalisation(spark):
    raw = ["Qté Prévue", "Durée (min)", "TRS (%)", "Code  OF", " Type ", "Reçu", "Cadence Réelle (pcs/min)", "Écart (%)"]
    df = cells(spark, [("a.xlsx", "h", "Détails Cadences", 0, raw)])
    got = [(r.raw_header, r.normalized, r.column_name) for r in ingest.header_columns(df).orderBy("col_no").collect()]
    assert [g[1] for g in got] == ["qte_prevue", "duree__min", "trs", "code_of", "type", "reçu", "cadence_reelle__pcs_min", "ecart"]
    assert [g[2] for g in got] == ["qte_prevue", "duree_min", "trs_pct", "code_of", "type_arret", "reçu", "cadence_reelle", "ecart_pct"]


def test_tokens_and_blank_rows(spark):
    df = cells(
        spark,
        [
            ("a.xlsx", "h", "Realisations", 0, HEADER),
            ("a.xlsx", "h", "Realisations", 1, ["N/A", "", None, "NA", "#N/A", "null", "nan", "None", "<NA>"]),
            ("a.xlsx", "h", "Realisations", 2, [None, "31/02/2026", None, None, None, None, None, None, None]),
            ("a.xlsx", "h", "Realisations", 3, [" N/A", "n.a.", "-", None, None, None, None, None, None]),
            ("a.xlsx", "h", "Notes", 1, ["x"]),
        ],
    )
    nulled = {r.row_no: r.cells for r in ingest.nullify_tokens(df).collect()}
    assert set(nulled) == {1, 2, 3}
    assert nulled[1] == [None] * 9 and nulled[3][:3] == [" N/A", "n.a.", "-"]
    kept = [r.row_no for r in ingest.drop_blank_rows(ingest.nullify_tokens(df)).orderBy("row_no").collect()]
    assert kept == [2, 3]


def test_typing_dates_and_numbers(spark):
    row = ["OF1", "05/03/2026 08:00", "2026-03-05 08:00:00", "12.5", "1e3", "12,5", "M1", "Inj", "[P1] - Gel"]
    bad = ["OF2", "31/02/2026", "2026-03-05", "12.0", "85%", "1 000", "M1", "Inj", "[P1] - Gel"]
    df = cells(spark, [("a.xlsx", "h", "Realisations", 0, HEADER), ("a.xlsx", "h", "Realisations", 1, row), ("a.xlsx", "h", "Realisations", 2, bad)])
    typed = {r.code_of: r for r in ingest.append_rows(df).collect()}
    ok, ko = typed["OF1"], typed["OF2"]
    assert ok.date_debut == dt.datetime(2026, 3, 5, 8) and ok.date_fin == dt.datetime(2026, 3, 5, 8)
    assert (ok.qte_prevue, ok.qte_produite, ok.qte_rebut) == (13, 1000, None)
    assert ko.date_debut is None and ko.date_fin == dt.datetime(2026, 3, 5)
    assert (ko.qte_prevue, ko.qte_produite, ko.qte_rebut) == (12, None, None)
    assert ok.target_table == "raw_excel_realisations" and ok.ligne is None and ok.duree_min is None


def test_numeric_cells_are_exact(spark):
    df = cells(spark, [("a.xlsx", "h", "Détails Arrêts", 0, ["Durée (min)"]), ("a.xlsx", "h", "Détails Arrêts", 1, ["2.125"])])
    r = ingest.numeric_cells(df).first()
    assert r.column_name == "duree_min" and r.value == Decimal("2.1250000000")
    typed = ingest.append_rows(df).first()
    assert typed.duree_min == Decimal("2.13")


def _drop(spark):
    rows = []
    for name, h in [("R_2.xlsx", "h2"), ("R_1.xlsx", "h1"), ("R_1 copie.xlsx", "h1"), ("R_0.xlsx", "h0")]:
        rows.append((name, h, "Realisations", 0, HEADER))
        for i in range(1, 4):
            rows.append((name, h, "Realisations", i, [f"OF{i}", "05/03/2026 08:00", None, "10", "9", "0", "M1", "Inj", "[P1] - Gel"]))
        rows.append((name, h, "Détails Arrêts", 0, ["Code OF"]))
    return cells(spark, rows)


def test_skip_ingested_and_ids(spark, tmp_path):
    df = _drop(spark)
    ledger = spark.createDataFrame(
        [("R_0.xlsx", "h0", "Realisations", 3, dt.datetime(2026, 8, 1), "old")], ddl(LEDGER_COLUMNS)
    )
    loaded = ingest.sheets_to_load(ingest.sheet_sizes(df), ledger)
    keep = {(r.file_name, r.sheet_name) for r in loaded.collect()}
    assert keep == {("R_1 copie.xlsx", "Realisations"), ("R_2.xlsx", "Realisations")}
    bronze = {"raw_excel_realisations": spark.createDataFrame([(41,)], "_id long")}
    before = ingest.ids_before(loaded, ingest.max_ids(bronze))
    rows = ingest.with_lineage(ingest.kept_rows(df, loaded), before, "run_1", "2026-09-01 00:00:00")
    ids = {(r.file_name, r.row_no): r._id for r in rows.collect()}
    assert ids == {("R_1 copie.xlsx", 1): 42, ("R_1 copie.xlsx", 2): 43, ("R_1 copie.xlsx", 3): 44,
                   ("R_2.xlsx", 1): 45, ("R_2.xlsx", 2): 46, ("R_2.xlsx", 3): 47}


def test_load_twice_and_crash_safety(spark, tmp_path):
    df = _drop(spark)
    store = Store(spark, str(tmp_path / "wh"))
    catalog = BronzeCatalog(spark, store)
    first = load(catalog, df, RunConfig())
    assert first.ledger_rows.count() == 3
    assert catalog.table("raw_excel_realisations").count() == 9
    assert not list((tmp_path / "wh" / "_work").glob("scratch-*"))
    again = load(catalog, df, RunConfig())
    assert again.ledger_rows.count() == 0 and catalog.table("raw_excel_realisations").count() == 9
    summary = {(r.file_name, r.sheet_name): r.status for r in again.summary.collect()}
    assert set(summary.values()) == {"skipped (duplicate)"}
    # Bronze rows written without their ledger rows (a crash before the commit) stay invisible.
    orphan = catalog.table("raw_excel_realisations").limit(2).withColumn("load_batch", F.lit("lost"))
    store.append("raw_excel_realisations", store.publish("_work/orphan", orphan), partition_by=["load_batch"])
    stored = store.read_appended("raw_excel_realisations")
    assert stored.columns == [c for c, _ in bronze_schema("raw_excel_realisations")] + ["load_batch"] and stored.count() == 11
    assert catalog.table("raw_excel_realisations").count() == 9


def test_dates_ignore_session_time_zone(spark):
    df = cells(spark, [("a.xlsx", "h", "Realisations", 0, HEADER),
                       ("a.xlsx", "h", "Realisations", 1, ["OF1", "29/03/2026 02:30", None, None, None, None, "M", "A", "P"])])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        got = ingest.append_rows(df).first().date_debut
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2026, 3, 29, 2, 30)


def test_cells_ending_in_a_line_break_are_no_dates_or_numbers(spark):
    from pyspark.sql import functions as F

    from plantline.operators.ingest import parse_number, parse_timestamp

    cells = spark.createDataFrame([("05/03/2026",), ("05/03/2026\n",), ("2026-03-05\n",), ("12",), ("12\n",)], "c string")
    rows = cells.select(parse_timestamp(F.col("c")).isNotNull(), parse_number(F.col("c")).isNotNull()).collect()
    assert [tuple(r) for r in rows] == [(True, False), (False, False), (False, False), (False, True), (False, False)]
