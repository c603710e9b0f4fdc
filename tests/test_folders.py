"""Test workbook folder analyses against a reference implementation on sample and edge-case files."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from haulbook.conventions import MONEY_COLUMNS, REPORT_HEADER
from haulbook.plans import folders
from haulbook.plans.stages import files as stages
from haulbook.sources.tables import open_tables
from tests import spreadsheets as naive
from tests.odd_folders import EDGE_CASE_FILES
from tests.scenario import RULE
from tests.support import assert_rows, read_rows, collect_tuples, write_tables


@pytest.fixture(scope="module")
def files(data_root):
    return read_rows(data_root / "sf0.01", "pasta_arquivo") + EDGE_CASE_FILES


@pytest.fixture(scope="module")
def rules(data_root):
    master_data = read_rows(data_root / "sf0.01", "cadastro") + [
        {**RULE, "id": 99, "tabela": "regra"}
    ]
    return [row for row in master_data if row["tabela"] == "regra"]


@pytest.fixture(scope="module")
def source(spark, files, rules, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("folders"), pasta_arquivo=files, cadastro=rules
    )


def read_report_sheets(files):
    """Return (folder, name, sheet) for each report file."""
    return [
        (file_row["pasta"], file_row["nome"], sheet)
        for file_row, sheet in naive.reports(files)
    ]


def find_missing_columns(header):
    return tuple(name for name in naive.REQUIRED_COLUMNS if name not in header)


def test_audited_workbooks_round_trip(spark, source, files, rules):
    audit_columns = ("Operacao", "Apontamento", "Validar Placa")
    expected = [
        (
            *file_key,
            (*header, *[name for name in audit_columns if name not in header]),
            len(rows),
            sum(row[2] != naive.UNDEFINED for row in rows.values()),
            sum(row[3] == "ok" for row in rows.values()),
        )
        for file_key, (header, rows) in naive.audit(files, rules).items()
    ]
    assert_rows(stages.audited_workbooks(spark, source), expected)


def test_loads_typed_rows(spark, source, files):
    def parse_date(value):
        try:
            parsed = datetime.strptime(str(value), "%d-%m-%Y").date()
        except ValueError:
            return None
        return parsed if len(value) == 10 else None

    def parse_money(value):
        if isinstance(value, Decimal):
            return value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if re.fullmatch(r"-?\d{1,3}(\.\d{3})*,\d\d", value or ""):
            return Decimal(value.replace(".", "").replace(",", "."))
        return None

    def parse_text(value):
        return None if value is None else str(value)

    parsers = {
        **{
            "dt_processo": parse_date,
            "nr_cte": naive.whole,
            "nm_cliente": parse_text,
            "equipamento_tracao": parse_text,
        },
        **dict.fromkeys(MONEY_COLUMNS, parse_money),
        **{
            "fatura_id": naive.whole,
            "nr_cnpj_filial": parse_text,
            "dc_observacao": parse_text,
        },
        "Viagem": naive.whole,
    }
    expected = [
        (
            folder,
            name,
            row_number,
            *[parse(row.get(column)) for column, parse in parsers.items()],
        )
        for folder, name, sheet in read_report_sheets(files)
        for row_number, row in (sheet[1] if sheet else {}).items()
    ]
    assert date(2023, 1, 5) in {row[3] for row in expected}
    assert_rows(folders.workbook_rows_load(spark, source), expected)


def test_reports_cell_parse_errors(spark, make_tables):
    errors_df = folders.workbook_cell_faults(
        spark, make_tables(pasta_arquivo=EDGE_CASE_FILES)
    )
    assert_rows(
        errors_df.filter("pasta = 'good'").drop("pasta"),
        [
            ("CONSULTA a.xlsx", 7, "Viagem", "n/d"),
            ("CONSULTA edited.xls", 3, "dt_processo", "31-02-2023"),
            ("CONSULTA edited.xls", 3, "vr_total", "R$ 5,00"),
            ("CONSULTA edited.xls", 3, "vr_frete", "12.5"),
        ],
    )


def test_quarantine_stores_file_content_and_rejection_reason(
    spark, source, files, tmp_path
):
    expected = [
        (
            file_row["pasta"],
            file_row["nome"],
            "missing_columns" if sheet else "unreadable",
        )
        + (sheet and find_missing_columns(sheet[0]), file_row["conteudo"])
        for file_row, sheet in naive.reports(files)
        if not sheet or find_missing_columns(sheet[0])
    ]
    quarantined_df = folders.quarantine_reports(
        open_tables(spark, source).files, f"{tmp_path}/refused"
    )
    assert_rows(quarantined_df.drop("detail"), expected)
    quarantine_rows = collect_tuples(folders.workbook_quarantine(spark, source))
    assert len(quarantine_rows) == len(expected) and all(
        row[-1] for row in quarantine_rows
    )


def test_loads_tracker_snapshots(spark, source, files):
    expected_summaries, expected_rows = [], []
    for folder in {file_row["pasta"] for file_row in files}:
        name, state, rows, plates_by_trip = naive.load_tracker(files, folder)
        invalid_id_count = sum(key is None for key, _ in rows)
        blank_plate_count = list(plates_by_trip.values()).count("")
        expected_summaries.append(
            (
                folder,
                name,
                state,
                len(rows),
                invalid_id_count,
                len(plates_by_trip),
                blank_plate_count,
            )
        )
        if state == "loaded":
            [tracker_file] = [
                file_row
                for file_row in files
                if (file_row["pasta"], file_row["nome"]) == (folder, name)
            ]
            for row_number, row in naive.read_sheet(tracker_file["conteudo"])[
                1
            ].items():
                cells = [
                    str(row[column]) if column in row else None
                    for column in ("Id", "Placa")
                ]
                expected_rows.append((folder, row_number, *cells))
    assert {row[2] for row in expected_summaries} == {
        "absent",
        "unreadable",
        "missing_columns",
        "loaded",
    }
    assert_rows(folders.tracker_snapshot_load(spark, source), expected_summaries)
    assert_rows(stages.folder_tracker_rows(spark, source), expected_rows)


def test_detects_header_drift(spark, source, files):
    row_counts_by_header = {}
    for _, _, sheet in read_report_sheets(files):
        if sheet:
            row_counts_by_header.setdefault(tuple(sheet[0]), []).append(len(sheet[1]))
    expected = [
        (
            "|".join(header),
            tuple(name for name in REPORT_HEADER if name not in header),
            tuple(name for name in header if name not in REPORT_HEADER),
            len(row_counts),
            sum(row_counts),
        )
        for header, row_counts in row_counts_by_header.items()
    ]
    assert_rows(folders.workbook_header_drift(spark, source), expected)


def test_parsing_stages_match_reference(spark, source, files):
    readable_reports = [
        (folder, name, *sheet)
        for folder, name, sheet in read_report_sheets(files)
        if sheet
    ]
    assert_rows(
        stages.header_checks(spark, source),
        [
            (
                folder,
                name,
                not find_missing_columns(header),
                find_missing_columns(header),
            )
            for folder, name, header, _ in readable_reports
        ],
    )
    assert_rows(
        stages.reading_outcomes(spark, source).selectExpr(
            "pasta", "nome", "isnull(error)", "row_count"
        ),
        [
            (folder, name, bool(sheet), len(sheet[1]) if sheet else 0)
            for folder, name, sheet in read_report_sheets(files)
        ],
    )
    assert_rows(
        stages.report_cells(spark, source).select("pasta", "nome", "linha", "text"),
        [
            (folder, name, row_number, str(value))
            for folder, name, _, rows in readable_reports
            for row_number, row in rows.items()
            for value in row.values()
        ],
    )


@pytest.mark.parametrize(
    "analysis",
    [
        folders.workbook_rows_load,
        folders.tracker_snapshot_load,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, analysis):
    assert analysis(spark, empty_dir).count() == 0
