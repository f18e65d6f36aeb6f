"""The workbook source on small files written by the test."""

from __future__ import annotations

import os

import pytest

from plantline.schemas import SHEETS
from plantline.sources.workbook import WorkbookError, decode_workbook, discover_files, fingerprint_files, read_workbooks
from tests.workbook_files import build

# Workbooks here are written by the test itself with invented contents.


def sample() -> bytes:
    sheets = {s: {(1, 1): ("s", "Code OF")} for s in SHEETS}
    sheets["Realisations"] = {
        (1, 1): ("s", "Code OF"),
        (1, 2): ("s", "Date Début"),
        (1, 3): ("s", "Qté Prévue"),
        (2, 1): ("s", "OF1"),
        (2, 2): ("d", "46086.3333333333"),
        (2, 3): ("n", "12.5"),
        (4, 3): ("e", "#N/A"),
        (5, 1): ("b", "1"),
    }
    return build(sheets)


def test_decode_shared_sparse_dates_errors():
    rows = {(s, r): c for s, r, c in decode_workbook("a.xlsx", sample(), ["Realisations"])}
    assert rows[("Realisations", 0)] == ["Code OF", "Date Début", "Qté Prévue"]
    assert rows[("Realisations", 1)] == ["OF1", "2026-03-05 08:00:00", "12.5"]
    assert rows[("Realisations", 2)] == [None, None, None]
    assert rows[("Realisations", 3)] == [None, None, "#N/A"]
    assert rows[("Realisations", 4)] == ["True", None, None]


def test_a_small_sheet_that_declares_the_whole_grid():
    whole = build({"Realisations": {(1, 1): ("s", "Code OF"), (3, 2): ("n", "7")}}, dimension="A1:XFD1048576")
    assert [c for _, _, c in decode_workbook("a.xlsx", whole, ["Realisations"])] == [["Code OF", None], [None, None], [None, "7"]]
    wider = build({"Realisations": {(1, 1): ("s", "Code OF")}}, dimension="A1:C9")
    assert [c for _, _, c in decode_workbook("a.xlsx", wider, ["Realisations"])] == [["Code OF", None, None]]


def test_missing_sheet_names_file_and_sheet():
    data = build({"Realisations": {(1, 1): ("s", "x")}})
    with pytest.raises(WorkbookError, match=r"b\.xlsx.*Détails Arrêts"):
        list(decode_workbook("b.xlsx", data, SHEETS))
    assert [s for s, _, _ in decode_workbook("b.xlsx", data, SHEETS, skip_missing=True)] == ["Realisations"]


def test_folder_discovery_hash_and_read(spark, tmp_path):
    data = sample()
    for name in ["R_2.xlsx", "R_1.xlsx", "R_1 copy.xlsx"]:
        (tmp_path / name).write_bytes(data)
    (tmp_path / "~$R_1.xlsx").write_bytes(b"lock")
    (tmp_path / "notes.csv").write_text("a")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "R_3.xlsx").write_bytes(data)
    found = [r.file_name for r in discover_files(spark, str(tmp_path)).collect()]
    assert found == ["R_1 copy.xlsx", "R_1.xlsx", "R_2.xlsx"]
    hashes = {r.file_name: r.file_hash for r in fingerprint_files(spark, str(tmp_path)).collect()}
    assert len(set(hashes.values())) == 1 and len(next(iter(hashes.values()))) == 64
    cells = read_workbooks(spark, str(tmp_path))
    assert cells.where("sheet_name = 'Realisations'").count() == 3 * 5
    assert {r.file_hash for r in cells.select("file_hash").distinct().collect()} == set(hashes.values())


def test_empty_folder_lists_nothing(spark, tmp_path):
    os.makedirs(tmp_path / "empty", exist_ok=True)
    (tmp_path / "empty" / "readme.txt").write_text("x")
    assert discover_files(spark, str(tmp_path / "empty")).count() == 0
