"""Table layouts: the six bronze tables, the ledger and the sheet names.

Bronze tables start with four lineage columns followed by the sheet's data
columns, in this order.  Types are Spark SQL type strings.
"""

from __future__ import annotations

LINEAGE = [
    ("_id", "bigint"),
    ("_source_file", "string"),
    ("_ingested_at", "timestamp_ntz"),
    ("_dag_run_id", "string"),
]

# Data columns of each bronze table, in table order.
BRONZE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "raw_excel_realisations": [
        ("code_of", "string"),
        ("produit", "string"),
        ("atelier", "string"),
        ("ligne", "string"),
        ("machine", "string"),
        ("operateur", "string"),
        ("effectif_journalier", "int"),
        ("date_debut", "timestamp_ntz"),
        ("date_fin", "timestamp_ntz"),
        ("qte_prevue", "int"),
        ("qte_produite", "int"),
        ("qte_rebut", "int"),
        ("statut", "string"),
    ],
    "raw_excel_arrets": [
        ("code_of", "string"),
        ("produit", "string"),
        ("atelier", "string"),
        ("machine", "string"),
        ("date_debut", "timestamp_ntz"),
        ("date_fin", "timestamp_ntz"),
        ("duree_min", "decimal(10,2)"),
        ("type_arret", "string"),
        ("motif", "string"),
    ],
    "raw_excel_rebuts": [
        ("code_of", "string"),
        ("produit", "string"),
        ("atelier", "string"),
        ("machine", "string"),
        ("date_saisie", "timestamp_ntz"),
        ("quantite", "int"),
        ("motif", "string"),
        ("composant_cible", "string"),
    ],
    "raw_excel_cadences": [
        ("code_of", "string"),
        ("produit", "string"),
        ("atelier", "string"),
        ("machine", "string"),
        ("qte_produite", "int"),
        ("duree_totale_min", "decimal(10,2)"),
        ("duree_arrets_min", "decimal(10,2)"),
        ("temps_net_min", "decimal(10,2)"),
        ("cadence_reelle", "decimal(10,4)"),
        ("cadence_theorique", "decimal(10,4)"),
        ("ecart_pct", "decimal(10,2)"),
        ("disponibilite_pct", "decimal(10,2)"),
        ("performance_pct", "decimal(10,2)"),
        ("qualite_pct", "decimal(10,2)"),
        ("trs_pct", "decimal(10,2)"),
    ],
    "raw_excel_progressions": [
        ("code_of", "string"),
        ("produit", "string"),
        ("atelier", "string"),
        ("machine", "string"),
        ("date_rapport", "timestamp_ntz"),
        ("qte_produite", "int"),
        ("qte_rebut", "int"),
        ("cumul_prod", "int"),
        ("cumul_rebut", "int"),
    ],
    "raw_excel_changements": [
        ("machine", "string"),
        ("of_precedent", "string"),
        ("of_suivant", "string"),
        ("date_debut", "timestamp_ntz"),
        ("date_fin", "timestamp_ntz"),
        ("duree_min", "decimal(10,2)"),
    ],
}

BRONZE_TABLES = list(BRONZE_COLUMNS)

# Workbook sheet name -> bronze table.
SHEET_TABLES: dict[str, str] = {
    "Realisations": "raw_excel_realisations",
    "Détails Arrêts": "raw_excel_arrets",
    "Détails Rebuts": "raw_excel_rebuts",
    "Détails Cadences": "raw_excel_cadences",
    "Détails Progressions": "raw_excel_progressions",
    "Détails Changements": "raw_excel_changements",
}
SHEETS = list(SHEET_TABLES)

# Date columns parsed day first, per sheet.
SHEET_DATE_COLUMNS: dict[str, list[str]] = {
    "Realisations": ["date_debut", "date_fin"],
    "Détails Arrêts": ["date_debut", "date_fin"],
    "Détails Rebuts": ["date_saisie"],
    "Détails Cadences": [],
    "Détails Progressions": ["date_rapport"],
    "Détails Changements": ["date_debut", "date_fin"],
}

# A column is numeric when its name contains one of these fragments.
NUMERIC_NAME_PARTS = ["pct", "min", "qte", "quantite", "duree", "effectif", "cadence", "ecart", "cumul"]

LEDGER_COLUMNS = [
    ("filename", "string"),
    ("file_hash", "string"),
    ("sheet_name", "string"),
    ("rows_ingested", "int"),
    ("ingested_at", "timestamp_ntz"),
    ("dag_run_id", "string"),
]


# Cell table of dropped workbooks: one row per (file, sheet, row); row 0 is the header.
SHEET_ROWS_COLUMNS = [
    ("file_name", "string"),
    ("file_hash", "string"),
    ("file_modified_at", "timestamp_ntz"),
    ("sheet_name", "string"),
    ("row_no", "int"),
    ("cells", "array<string>"),
]


def all_data_columns() -> list[tuple[str, str]]:
    """Union of the data columns of all bronze tables, first occurrence order."""
    seen: dict[str, str] = {}
    for cols in BRONZE_COLUMNS.values():
        for name, typ in cols:
            seen.setdefault(name, typ)
    return list(seen.items())


def bronze_schema(table: str) -> list[tuple[str, str]]:
    return LINEAGE + BRONZE_COLUMNS[table]


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in columns)
