"""From spreadsheet cells to typed bronze rows.

The input is a cell table with one row per (file, sheet, row): ``file_name``,
``file_hash``, ``sheet_name``, ``row_no`` (0 is the header) and ``cells``
(the row's cells in column order, as text).  The workbook reader produces
it from the files; every step below is a plain DataFrame transformation of
it, so sheets of many files are processed in parallel.

Header cells are normalised and mapped to bronze column names; data cells
are nulled when they hold a spreadsheet null token, blank rows are dropped
before any typing, dates are parsed day first and numbers are parsed as
exact decimals and rounded half away from zero to the column's scale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.text import ts_literal
from plantline.operators.ordering import ordered_position
from plantline.schemas import BRONZE_COLUMNS, NUMERIC_NAME_PARTS, SHEET_DATE_COLUMNS, SHEET_TABLES, SHEETS, all_data_columns

# Cell texts read as NULL: the spreadsheet reader's default null markers plus
# the empty string, matched exactly (case-sensitive, untrimmed).
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Normalised header -> bronze column name.
HEADER_ALIASES = {
    "duree__min": "duree_min",
    "duree_totale__min": "duree_totale_min",
    "duree_arrets__min": "duree_arrets_min",
    "temps_net__min": "temps_net_min",
    "cadence_reelle__pcs_min": "cadence_reelle",
    "cadence_theorique__pcs_min": "cadence_theorique",
    "type": "type_arret",
    "ecart": "ecart_pct",
    "disponibilite": "disponibilite_pct",
    "performance": "performance_pct",
    "qualite": "qualite_pct",
    "trs": "trs_pct",
}

# Accented letters folded in headers (others, such as ç and ë, are kept).
ACCENTS_FROM = "éèêàâùûîïôö"
ACCENTS_TO = "eeeaauuiioo"

# Accepted date texts: day first d/M/yyyy with optional H:mm or H:mm:ss, else ISO
# yyyy-MM-dd with optional HH:mm:ss.  Groups: day, month, year, hour, minute, second.
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?\z"
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?\z"

# A plain number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def named_sheets(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("sheet_name").isin(SHEETS))


def target_table(sheet: Column) -> Column:
    mapping = F.create_map(*[x for s, t in SHEET_TABLES.items() for x in (F.lit(s), F.lit(t))])
    return mapping[sheet]


def nullify_tokens(cells: DataFrame) -> DataFrame:
    """Data rows of the six sheets with null-token cells replaced by NULL."""
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    data = named_sheets(cells).where(F.col("row_no") >= 1)
    return data.withColumn("cells", F.transform("cells", lambda c: F.when(~F.array_contains(tokens, c), c)))


def normalize_header(raw: Column) -> Column:
    """Column-style name: strip, lower, fold accents, white space and symbols to ``_``."""
    s = F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")
    s = F.translate(F.lower(s), ACCENTS_FROM, ACCENTS_TO)
    s = F.regexp_replace(s, r"(?U)\s+", "_")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_]", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def apply_alias(normalized: Column) -> Column:
    mapping = F.create_map(*[x for k, v in HEADER_ALIASES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(mapping[normalized], normalized)


def header_columns(cells: DataFrame) -> DataFrame:
    """One row per header cell: file_name, sheet_name, col_no, raw_header, normalized, column_name."""
    headers = named_sheets(cells).where(F.col("row_no") == 0)
    exploded = headers.select("file_name", "sheet_name", F.posexplode("cells").alias("pos", "raw_header"))
    normalized = normalize_header(F.col("raw_header"))
    return exploded.select(
        "file_name",
        "sheet_name",
        (F.col("pos") + 1).cast("int").alias("col_no"),
        "raw_header",
        normalized.alias("normalized"),
        apply_alias(normalized).alias("column_name"),
    )


def drop_blank_rows(nullified: DataFrame) -> DataFrame:
    """Rows keeping at least one non-NULL cell (checked before any typing)."""
    return nullified.where(F.exists("cells", lambda c: c.isNotNull()))


def sheet_header_names(cells: DataFrame) -> DataFrame:
    """file_name, sheet_name, names: the mapped column name of each header position."""
    headers = named_sheets(cells).where(F.col("row_no") == 0)
    names = F.transform("cells", lambda h: apply_alias(normalize_header(h)))
    return headers.select("file_name", "sheet_name", names.alias("names"))


DATE_PATTERN = f"{DAY_FIRST_PATTERN}|{ISO_PATTERN}"


def parse_timestamp(c: Column) -> Column:
    """Day-first d/M/yyyy[ H:mm[:ss]], else ISO yyyy-MM-dd[ HH:mm:ss]; impossible days give NULL.

    One regular expression checks the shape, then the text's digit runs are
    the date and time fields (day first when the text has a slash).  They are
    assembled into a timestamp without zone, so the result does not depend on
    the session time zone (no daylight-saving gap).
    """
    digits = F.regexp_extract_all(c, F.lit(r"(\d+)"), 1)
    day_first = c.contains("/")

    def part(i: Column | int) -> Column:
        index = i if isinstance(i, Column) else F.lit(i)
        return F.coalesce(F.try_element_at(digits, index).cast("int"), F.lit(0))

    year = part(F.when(day_first, F.lit(3)).otherwise(F.lit(1)))
    day = part(F.when(day_first, F.lit(1)).otherwise(F.lit(3)))
    second = part(6)
    stamp = F.try_make_timestamp_ntz(year, part(2), day, part(4), part(5), second)
    return F.when(c.rlike(DATE_PATTERN) & (second < 60), stamp)


def parse_number(c: Column) -> Column:
    """Exact decimal value of a plain number cell, NULL for anything else."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("decimal(38,10)"))


def is_numeric_column(name: str) -> bool:
    return any(part in name for part in NUMERIC_NAME_PARTS)


def _scale(type_name: str) -> int:
    if type_name.startswith("decimal"):
        return int(type_name.rstrip(")").split(",")[1])
    return 0


def typed_value(cell: Column, name: str, type_name: str) -> Column:
    """A cell typed by its column: day-first dates, exact numbers rounded to the scale, or text."""
    if type_name.startswith("timestamp"):
        return parse_timestamp(cell)
    if is_numeric_column(name) or type_name.startswith(("int", "decimal", "bigint")):
        return F.round(parse_number(cell), _scale(type_name)).try_cast(type_name)
    return cell


def _cell_of(name: Column | str) -> Column:
    target = F.lit(name) if isinstance(name, str) else name
    pos = F.array_position(F.col("names"), target).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos))


def _sheets_with(column: str) -> list[str]:
    return [sheet for sheet, table in SHEET_TABLES.items() if column in dict(BRONZE_COLUMNS[table])]


def with_header_names(rows: DataFrame, cells: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Attach each sheet's mapped header names (one small row per file and sheet) to its rows."""
    names = headers if headers is not None else sheet_header_names(cells)
    return rows.join(names, ["file_name", "sheet_name"], "left")


def append_rows(cells: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Typed bronze rows of every non-blank data row of the six sheets.

    Columns: target_table, file_name, row_no, then the union of all bronze
    data columns; a column the sheet's table lacks, or the sheet's header
    lacks, is NULL.  A column's typing depends only on its name, so all
    sheets are typed in one projection, in one pass over the cells.
    """
    rows = with_header_names(drop_blank_rows(nullify_tokens(cells)), cells, headers)
    wide = all_data_columns()
    # First each column's raw cell (NULL when the sheet's table lacks the column), then its typing:
    # the lookup is computed once per column instead of inside every branch of the typing.
    raw = rows.select(
        "sheet_name",
        "file_name",
        "row_no",
        *[F.when(F.col("sheet_name").isin(_sheets_with(n)), _cell_of(n)).alias(n) for n, _ in wide],
    )
    values = [typed_value(F.col(n), n, t).cast(t).alias(n) for n, t in wide]
    return raw.select(target_table(F.col("sheet_name")).alias("target_table"), "file_name", "row_no", *values)


def _exploded_cells(cells: DataFrame, by_sheet: dict[str, list[str]]) -> DataFrame:
    """One row per (kept row, listed column present in its header), with the raw cell."""
    rows = with_header_names(drop_blank_rows(nullify_tokens(cells)), cells)
    listed = F.create_map(
        *[x for sheet, cols in by_sheet.items() for x in (F.lit(sheet), F.array(*[F.lit(c) for c in cols]))]
    )
    present = F.filter(F.coalesce(listed[F.col("sheet_name")], F.array()), lambda c: F.array_contains("names", c))
    exploded = rows.select("file_name", "sheet_name", "row_no", "names", "cells", F.explode(present).alias("column_name"))
    return exploded.select("file_name", "sheet_name", "row_no", "column_name", _cell_of(F.col("column_name")).alias("raw"))


def timestamp_cells(cells: DataFrame) -> DataFrame:
    """Each date cell of the kept rows with its parsed value."""
    found = _exploded_cells(cells, {s: c for s, c in SHEET_DATE_COLUMNS.items() if c})
    return found.withColumn("value", parse_timestamp(F.col("raw")))


def numeric_cells(cells: DataFrame) -> DataFrame:
    """Each numeric cell (by column name) of the kept rows with its exact decimal value.

    Only header positions that are present in the sheet are listed.
    """
    rows = with_header_names(drop_blank_rows(nullify_tokens(cells)), cells)
    pairs = rows.select(
        "file_name",
        "sheet_name",
        "row_no",
        F.posexplode("names").alias("pos", "column_name"),
        "cells",
    ).where(F.exists(F.array(*[F.lit(p) for p in NUMERIC_NAME_PARTS]), lambda p: F.col("column_name").contains(p)))
    raw = F.try_element_at(F.col("cells"), (F.col("pos") + 1).cast("int"))
    return pairs.select(
        "file_name",
        "sheet_name",
        "row_no",
        "column_name",
        raw.alias("raw"),
        parse_number(raw).alias("value"),
    )


def sheet_sizes(cells: DataFrame) -> DataFrame:
    """One row per (file, sheet): its data rows, and those with a value (``filled_rows``).

    One pass over the cells; everything a load decides about sheets follows
    from this small table.
    """
    data = F.col("row_no") >= 1
    filled = F.exists("cells", lambda c: c.isNotNull() & ~c.isin(NULL_TOKENS))
    return cells.groupBy("file_name", "file_hash", "sheet_name").agg(
        F.min("file_modified_at").alias("file_modified_at"),
        F.count_if(data).alias("data_rows"),
        F.count_if(data & filled).cast("int").alias("filled_rows"),
    )


def sheets_to_load(sheets: DataFrame, ledger: DataFrame, by_arrival: bool = False) -> DataFrame:
    """(file_name, file_hash, sheet_name, rows_ingested) to load: one file per hash, sheets the ledger lacks.

    Of equal files the first name in binary order is kept; ``by_arrival``
    takes the earliest modified one instead (ties by name), as a file stream
    sees them.  Sheets with only a header are left out; blank data rows still
    count as rows here, but are not ingested.
    """
    equal_files = Window.partitionBy("file_hash")
    if by_arrival:
        first = F.min(F.struct("file_modified_at", "file_name")).over(equal_files).getField("file_name")
    else:
        first = F.min("file_name").over(equal_files)
    kept = sheets.where(F.col("file_hash").isNotNull()).withColumn("__first", first)
    kept = named_sheets(kept).where((F.col("data_rows") > 0) & (F.col("file_name") == F.col("__first")))
    return kept.join(ledger.select("file_hash", "sheet_name"), ["file_hash", "sheet_name"], "left_anti").select(
        "file_name", "file_hash", "sheet_name", F.col("filled_rows").alias("rows_ingested")
    )


def kept_rows(cells: DataFrame, loaded: DataFrame) -> DataFrame:
    """Typed rows of the sheets in ``loaded``."""
    keep = loaded.select("file_name", "sheet_name")
    return append_rows(cells.join(keep, ["file_name", "sheet_name"], "left_semi"), sheet_header_names(cells))


def ids_before(loaded: DataFrame, max_ids: DataFrame) -> DataFrame:
    """(target_table, file_name, before): the id after which each loaded sheet's rows are numbered.

    That is the table's largest stored id (0 when empty) plus the rows of the
    table in earlier files (binary file name order), from running totals over
    all sheets less what earlier tables hold.
    """
    sizes = loaded.groupBy(target_table(F.col("sheet_name")).alias("target_table"), "file_name").agg(F.sum("rows_ingested").alias("rows"))
    totals = ordered_position(sizes, [F.col("target_table"), F.col("file_name")], running={"upto": F.col("rows")})
    earlier = F.col("upto") - F.col("rows")
    tables = totals.groupBy("target_table").agg(F.min(earlier).alias("start")).join(max_ids, "target_table", "left")
    return totals.join(tables, "target_table").select(
        "target_table", "file_name", (F.coalesce("max_id", F.lit(0)) + earlier - F.col("start")).alias("before")
    )


def with_lineage(rows: DataFrame, before: DataFrame, run_id: str, as_of: str) -> DataFrame:
    """Add reproducible ``_id`` and the other lineage columns to typed rows.

    ``_id`` counts on from ``before`` (see ``ids_before``) by row number in
    the sheet.  The rank is a window over one sheet, bounded by the workbook
    format's row limit.
    """
    in_sheet = Window.partitionBy("target_table", "file_name").orderBy("row_no")
    ranked = rows.withColumn("__rank", F.row_number().over(in_sheet)).join(before, ["target_table", "file_name"])
    return ranked.withColumns(
        {
            "_id": (F.col("before") + F.col("__rank")).cast("bigint"),
            "_source_file": F.col("file_name"),
            "_ingested_at": ts_literal(as_of),
            "_dag_run_id": F.lit(run_id),
        }
    ).drop("__rank", "before")


def max_ids(bronze: dict[str, DataFrame]) -> DataFrame:
    """target_table, max_id of every bronze table (NULL when empty)."""
    frames = [df.agg(F.max("_id").alias("max_id")).select(F.lit(t).alias("target_table"), "max_id") for t, df in bronze.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def ledger_rows(loaded: DataFrame, run_id: str, as_of: str) -> DataFrame:
    return loaded.select(
        F.col("file_name").alias("filename"),
        "file_hash",
        "sheet_name",
        "rows_ingested",
        ts_literal(as_of).alias("ingested_at"),
        F.lit(run_id).alias("dag_run_id"),
    )


def summary(sheets: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per dropped file and sheet with data rows: rows loaded, or skipped as a duplicate."""
    listed = named_sheets(sheets).where(F.col("data_rows") > 0).select("file_name", "sheet_name").distinct()
    joined = listed.join(loaded.select("file_name", "sheet_name", "rows_ingested"), ["file_name", "sheet_name"], "left")
    taken = F.col("rows_ingested").isNotNull()
    return joined.select(
        "file_name",
        "sheet_name",
        F.when(taken, F.concat(F.col("rows_ingested").cast("string"), F.lit(" rows ingested")))
        .otherwise(F.lit("skipped (duplicate)"))
        .alias("status"),
        F.coalesce(F.col("rows_ingested"), F.lit(0)).cast("bigint").alias("rows_loaded"),
    )
