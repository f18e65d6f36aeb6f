"""A tiny .xlsx writer for tests: shared strings, sparse cells, numbers, dates, errors."""

from __future__ import annotations

import io
import zipfile

_HEAD = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def build(sheets: dict[str, dict[tuple[int, int], tuple[str, str]]], dimension: str | None = None) -> bytes:
    """sheets: name -> {(row, col) 1-based: (kind, value)}; kind s (shared), n, d (date serial), e, b."""
    declared = f'<dimension ref="{dimension}"/>' if dimension else ""
    strings: list[str] = []
    index: dict[str, int] = {}
    sheet_xml = []
    for name, cells in sheets.items():
        rows: dict[int, list] = {}
        for (r, c), v in sorted(cells.items()):
            rows.setdefault(r, []).append((c, v))
        parts = [_HEAD, f'<worksheet xmlns="{_MAIN}">{declared}<sheetData>']
        for r in sorted(rows):
            parts.append(f'<row r="{r}">')
            for c, (kind, value) in rows[r]:
                ref = f"{_col(c)}{r}"
                if kind == "s":
                    if value not in index:
                        index[value] = len(strings)
                        strings.append(value)
                    parts.append(f'<c r="{ref}" t="s"><v>{index[value]}</v></c>')
                elif kind == "d":
                    parts.append(f'<c r="{ref}" s="1"><v>{value}</v></c>')
                elif kind == "e":
                    parts.append(f'<c r="{ref}" t="e"><v>{value}</v></c>')
                elif kind == "b":
                    parts.append(f'<c r="{ref}" t="b"><v>{value}</v></c>')
                else:
                    parts.append(f'<c r="{ref}"><v>{value}</v></c>')
            parts.append("</row>")
        parts.append("</sheetData></worksheet>")
        sheet_xml.append((name, "".join(parts)))
    sst = [_HEAD, f'<sst xmlns="{_MAIN}">']
    for s in strings:
        sst.append(f'<si><r><t>{s[:1]}</t></r><r><t xml:space="preserve">{s[1:]}</t></r></si>' if len(s) > 1 else f"<si><t>{s}</t></si>")
    sst.append("</sst>")
    styles = (
        f'{_HEAD}<styleSheet xmlns="{_MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>'
        '</numFmts><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>'
    )
    wb = [_HEAD, f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>']
    rels = [_HEAD, '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">']
    for i, (name, _) in enumerate(sheet_xml, start=1):
        wb.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
        rels.append(f'<Relationship Id="rId{i}" Type="{_REL}/worksheet" Target="worksheets/sheet{i}.xml"/>')
    wb.append("</sheets></workbook>")
    rels.append("</Relationships>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", "".join(wb))
        z.writestr("xl/_rels/workbook.xml.rels", "".join(rels))
        z.writestr("xl/sharedStrings.xml", "".join(sst))
        z.writestr("xl/styles.xml", styles)
        for i, (_, xml) in enumerate(sheet_xml, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", xml)
    return buf.getvalue()
