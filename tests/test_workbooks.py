"""Tests for workbook reading, writing and file discovery."""

import io
import os
import zipfile

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from haulbook.sources import workbooks, xlsx
from haulbook.sources.files import output_path, read_folders, with_contents
from haulbook.sources.storage import replace_file
from haulbook.sources.workbooks import read_sheets, write_sheets
from tests.spreadsheets import build_xlsx_package, workbook
from tests.support import assert_rows, create_df, collect_tuples


def test_parses_all_cell_encodings():
    shared_strings = (
        "<si><t>plain</t></si><si><t/></si>"
        "<si><r><rPr><b/></rPr><t>two </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></si>"
    )
    rows_xml = (
        '<row r="2"><c r="B2" t="s"><v>2</v></c><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row>'
        '<row r="3"><c r="A3"/><c r="B3" t="inlineStr"><is><t/></is></c></row>'
        '<row><c><v>1.2345E4</v></c><c t="b"><v>1</v></c><c t="str"><f>A1</f><v>sum</v></c>'
        '<c t="inlineStr"><is><t>a_x000D_b</t></is></c></row>'
    )
    assert list(
        xlsx.read_first_sheet(build_xlsx_package(rows_xml, shared_strings))
    ) == [
        (2, [None, "two runs", "plain"], "sss"),
        (4, ["12345", "1", "sum", "a\rb"], "nbss"),
    ]


def test_detects_date_formatted_numbers():
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;dias&quot;"/></numFmts>'
        '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    cells = "".join(f'<c s="{style}"><v>45000</v></c>' for style in range(4))
    content = build_xlsx_package(f"<row>{cells}</row>", styles=styles)
    assert list(xlsx.read_first_sheet(content)) == [(1, ["45000"] * 4, "nDDn")]


def test_corrupt_file_yields_one_error_and_no_data_rows(spark):
    # These files are corrupted on purpose.
    valid_workbook = workbook(["a"], [1, "beyond the header"])
    many_rows = "<row><c><v>1</v></c></row>" * 6000
    contents = {
        "empty": b"",
        "cut off": valid_workbook[:-30],
        "legacy": b"\xd0\xcf\x11\xe0" + bytes(100),
        "breaks late": build_xlsx_package(many_rows + "<row>"),
        "no such string": build_xlsx_package('<row><c t="s"><v>7</v></c></row>'),
        "rows out of order": build_xlsx_package('<row r="3"/><row r="2"/>'),
        "blank": build_xlsx_package(""),
        "good": valid_workbook,
    }
    parsed_df = read_sheets(
        create_df(spark, "name string, conteudo binary", list(contents.items()))
    )
    assert_rows(
        parsed_df.select("name", "linha", "header", F.isnotnull("error")),
        [(name, 1, None, True) for name in list(contents)[:-2]]
        + [
            ("blank", 1, (), False),
            ("good", 1, ("a", None), False),
            ("good", 2, ("a", None), False),
        ],
    )


def test_small_files_are_batched_with_per_file_headers():
    files = [
        {"n": n, "conteudo": workbook([f"h{n}"], *[[str(n)]] * 49)} for n in range(100)
    ]
    batches = list(
        workbooks._parse_workbook_batches([pa.RecordBatch.from_pylist(files)], False)
    )
    assert len(batches) == 2
    assert_rows(
        pa.Table.from_batches(batches).select(["n", "linha", "cells", "header"]),
        [
            (n, row_number, (str(n) if row_number > 1 else f"h{n}",), (f"h{n}",))
            for n in range(100)
            for row_number in range(1, 51)
        ],
    )


def test_sheet_write_read_round_trip(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    texts = [
        "<&>",
        " a\r\n",
        "\x00\x1f",
        "_x000D_",
        "_x005F_x0041_",
        "_x0041\x01",
        "🚚",
        "]]>",
        "007",
    ]
    rows = [
        *[
            ("a b/first.xlsx", n, (text, None, str(n)), "ssn")
            for n, text in enumerate(texts, 1)
        ],
        *[("a b/first.xlsx", n, ("x" * 500,), "s") for n in range(20, 200)],
        ("wide.xlsx", 1, tuple(map(str, range(710))), "s" * 708 + "Db"),
    ]
    schema = "path string, linha bigint, cells array<string>, kinds string"
    write_sheets(create_df(spark, schema, rows[::-1]), tmp_path)
    assert zipfile.ZipFile(tmp_path / "wide.xlsx").testzip() is None
    files_df = with_contents(
        create_df(spark, schema, rows).select("path").distinct(), tmp_path
    )
    assert_rows(read_sheets(files_df).drop("header", "error"), rows)


def test_zip64_sheet_round_trip(monkeypatch):
    monkeypatch.setattr(xlsx, "_PLAIN_ZIP_SIZE", 40)
    stream = io.BytesIO()
    xlsx.write_sheet(stream, [b"<row><c><v>%d</v></c></row>" % n for n in range(1, 6)])
    parsed_rows = list(xlsx.read_first_sheet(stream.getvalue()))
    assert parsed_rows == [(n, [str(n)], "n") for n in range(1, 6)]


def test_splits_only_valid_sheets_produced_by_write_sheet():
    rows = [b'<row r="%d"><c><v>%d</v></c></row>' % (n, n) for n in range(1, 6)]
    stream = io.BytesIO()
    xlsx.write_sheet(stream, rows)
    chunks = map(xlsx.read_first_sheet, xlsx.split_sheet(stream.getvalue(), 7))
    assert [[row[0] for row in chunk] for chunk in chunks] == [
        [1],
        [1, 2],
        [1, 3],
        [1, 4],
        [1, 5],
    ]
    # The second file is truncated on purpose.
    for unsplittable in (
        build_xlsx_package(b"".join(rows).decode()),
        stream.getvalue()[:-30],
    ):
        assert list(xlsx.split_sheet(unsplittable, 7)) == [unsplittable]


def test_failed_write_preserves_existing_file(tmp_path):
    target = tmp_path / "report.xlsx"
    target.write_bytes(b"earlier")
    with pytest.raises(ConnectionError), replace_file(
        fs.LocalFileSystem(), str(target)
    ) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"earlier"]


def test_read_folders_is_non_recursive_and_includes_empty_files(spark, tmp_path):
    first_dir = tmp_path / "lote [1] ç"
    second_dir = tmp_path / "lote 2"
    empty_dir = tmp_path / "bare"
    contents = {
        first_dir / "CONSULTA 1.xlsx": b"one",
        first_dir / "CONSULTA 2.xls": b"",
        first_dir / "notes.txt": b"",
        first_dir / "old" / "CONSULTA 3.xlsx": b"below",
        first_dir / "year=2022" / "CONSULTA 4.xlsx": b"below",
        second_dir / "Grid.xlsx": b"two",
    }
    empty_dir.mkdir()
    for path, content in contents.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    assert_rows(
        read_folders(spark, [first_dir, second_dir, empty_dir]).drop("modificado_em"),
        [
            (str(first_dir), "CONSULTA 1.xlsx", b"one"),
            (str(first_dir), "CONSULTA 2.xls", b""),
            (str(second_dir), "Grid.xlsx", b"two"),
        ],
    )


def test_output_paths_are_unique_and_stay_under_root(spark):
    folders = [
        "a",
        "a/b",
        "../a",
        "a/../..",
        "a//b",
        "a/",
        "",
        ".",
        "%2E",
        "_a",
        "c:\\x",
    ]
    file_keys = [
        (folder, name) for folder in folders for name in ("x.xlsx", "b/x.xlsx")
    ]
    paths = collect_tuples(
        create_df(spark, "pasta string, nome string", file_keys).select(output_path())
    )
    resolved = {os.path.normpath(f"/root/{path}") for (path,) in paths}
    assert len(resolved) == len(file_keys)
    assert all(path.startswith("/root/") and "/." not in path for path in resolved)
    assert "/root/a/b/x.xlsx" in resolved
