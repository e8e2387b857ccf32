"""Cell-level reading and writing of single-sheet XLSX workbooks.

Used inside Spark tasks: a task writes one workbook of at most one sheet's
rows, or parses one workbook file.  Only what a data hand-off needs is
handled: text (shared or inline strings), numbers, booleans, dates as serial
numbers with a date format, and empty cells.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape
from tessera.tasks import ship_by_value

# Rows a worksheet can hold, the header row included.
SHEET_ROWS = 1_048_576

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
EPOCH = dt.datetime(1899, 12, 30)
# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    '</Types>')
_ROOT_RELS = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{PKG_REL_NS}">'
    f'<Relationship Id="rId1" Type="{REL_NS}/officeDocument" Target="xl/workbook.xml"/>'
    '</Relationships>')
_WORKBOOK = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{MAIN_NS}" '
    f'xmlns:r="{REL_NS}"><sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
_WORKBOOK_RELS = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{PKG_REL_NS}">'
    f'<Relationship Id="rId1" Type="{REL_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
    f'<Relationship Id="rId2" Type="{REL_NS}/styles" Target="styles.xml"/>'
    '</Relationships>')
# Style 1 shows a date, style 2 a date with time of day.
_STYLES = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><styleSheet xmlns="{MAIN_NS}">'
    '<fonts count="1"><font/></fonts><fills count="1"><fill/></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="3"><xf/><xf numFmtId="14" applyNumberFormat="1"/>'
    '<xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>')


ship_by_value(__name__)

def column_letter(index: int) -> str:
    """0 -> A, 25 -> Z, 26 -> AA."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


# Characters XML cannot hold, or would change, are written as _xHHHH_, as is text that looks like it.
_UNSAFE = re.compile(r"[\x00-\x08\x0B-\x1F\uFFFE\uFFFF]|_(?=x[0-9A-Fa-f]{4}_)")
_CODED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _encoded(text: str) -> str:
    return escape(_UNSAFE.sub(lambda m: f"_x{ord(m[0]):04X}_", text))


def _decoded(text: str) -> str:
    return text if "_x" not in text else _CODED.sub(lambda m: chr(int(m[1], 16)), text)


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        if isinstance(value, float) and (math.isnan(value) or math.isinf(value)):
            return ""
        return f'<c r="{ref}"><v>{repr(value) if isinstance(value, float) else value}</v></c>'
    if isinstance(value, dt.datetime):
        serial = (value.replace(tzinfo=None) - EPOCH).total_seconds() / 86400.0
        return f'<c r="{ref}" s="2"><v>{serial!r}</v></c>'
    if isinstance(value, dt.date):
        return f'<c r="{ref}" s="1"><v>{(value - EPOCH.date()).days}</v></c>'
    text = _encoded(str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def write_workbook(out, header: Sequence[str], rows: Iterable[Sequence]) -> int:
    """Write a one-sheet workbook to the binary stream ``out``; return data rows."""
    letters = [column_letter(i) for i in range(len(header))]
    count = 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", _CONTENT_TYPES)
        zf.writestr("_rels/.rels", _ROOT_RELS)
        zf.writestr("xl/workbook.xml", _WORKBOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        zf.writestr("xl/styles.xml", _STYLES)
        # A full sheet's XML passes 2 GiB, which only the 64-bit form of the archive can hold.
        with zf.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet:
            sheet.write(f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                        f'<worksheet xmlns="{MAIN_NS}"><sheetData>'.encode())
            head = "".join(_cell(f"{c}1", h) for c, h in zip(letters, header))
            sheet.write(f'<row r="1">{head}</row>'.encode())
            for count, row in enumerate(rows, start=1):
                if count + 1 > SHEET_ROWS:
                    raise ValueError(f"a sheet holds at most {SHEET_ROWS - 1} data rows")
                r = count + 1
                cells = "".join(_cell(f"{c}{r}", v) for c, v in zip(letters, row))
                sheet.write(f'<row r="{r}">{cells}</row>'.encode())
            sheet.write(b"</sheetData></worksheet>")
    return count


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find(f"{_q('sheets')}/{_q('sheet')}")
    rid = sheet.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_decoded("".join(t.text or "" for t in si.iter(_q("t")))) for si in root.iter(_q("si"))]


_DATE_CODE = re.compile(r"[dmyhs]", re.IGNORECASE)


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    fmts = root.find(_q("numFmts"))
    if fmts is not None:
        for f in fmts:
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", ""))
            custom[int(f.get("numFmtId"))] = bool(_DATE_CODE.search(code))
    xfs = root.find(_q("cellXfs"))
    out = set()
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


_ROW, _CELL, _VALUE, _TEXT = (_q(tag) for tag in ("row", "c", "v", "t"))


def read_workbook(source: bytes | BinaryIO) -> Iterator[list]:
    """Yield the first sheet's rows as lists of Python values; row 1 first.

    ``source`` is a workbook's bytes or a seekable stream of them, which is read as rows
    are asked for.  Missing cells are ``None``; numbers in date-formatted cells become
    ``datetime`` values; whole numbers become ``int``.
    """
    with zipfile.ZipFile(io.BytesIO(source) if isinstance(source, bytes) else source) as zf:
        strings, dates = _shared_strings(zf), _date_styles(zf)
        places: dict[str, int] = {}
        with zf.open(_first_sheet_path(zf)) as sheet:
            expected = 1
            for _, elem in ET.iterparse(sheet, events=("end",)):
                if elem.tag != _ROW:
                    continue
                r = int(elem.get("r", expected))
                while expected < r:
                    yield []
                    expected += 1
                values: list = []
                for pos, c in enumerate(elem.iter(_CELL)):
                    ref = c.get("r")
                    if ref:
                        letters = ref.rstrip("0123456789")
                        pos = places.get(letters)
                        if pos is None:
                            pos = places[letters] = column_index(letters)
                    if pos >= len(values):
                        values.extend([None] * (pos + 1 - len(values)))
                    values[pos] = _value(c, strings, dates)
                yield values
                expected = r + 1
                elem.clear()


def _value(c, strings: list[str], dates: set[int]):
    kind = c.get("t", "n")
    if kind == "inlineStr":
        return _decoded("".join([t.text or "" for t in c.iter(_TEXT)]))
    text = c.findtext(_VALUE)
    if not text:
        return None
    if kind == "s":
        return strings[int(text)]
    if kind in ("str", "e"):
        return text
    if kind == "b":
        return text == "1"
    number = float(text)
    if int(c.get("s", "0")) in dates:
        return EPOCH + dt.timedelta(days=number)
    return int(number) if number.is_integer() and abs(number) < 2**53 else number
