"""Test worklists, revenue transfers and re-export changes against hand-computed results."""

import json
import re
from datetime import date
from decimal import Decimal

import pytest

from haulbook import cli
from haulbook.plans.reexports import workbook_reexport_changes
from haulbook.plans.transfers import RevenueTransfers
from haulbook.plans.worklist import write_worklists
from haulbook.sources.tables import open_tables
from tests.scenario import TABLES, shipment
from tests.spreadsheets import file, read_sheet, workbook
from tests.support import assert_rows, read_manifest_paths, read_csv


@pytest.fixture
def tables(spark, make_tables):
    return open_tables(spark, make_tables(**TABLES))


def test_worklists_rank_findings_and_are_overwritten_on_rerun(
    spark, tables, empty_dir, tmp_path
):
    counts = write_worklists(tables, tmp_path).counts
    assert {name: count for name, count in counts.items() if count} == {
        "mismatch": 1,
        "trip_not_tracked": 1,
        "no_trip": 1,
        "unbalanced": 2,
    }
    [path] = read_manifest_paths(tmp_path)
    rows = read_sheet(path.read_bytes())[1].values()
    assert path.name == "WORKLIST-1.xlsx"
    assert [(row["place"], row["processo_id"], row["findings"]) for row in rows] == [
        (1, 3, "trip_not_tracked, unbalanced"),
        (2, 1, "mismatch"),
        (3, 2, "no_trip, unbalanced"),
    ]
    write_worklists(open_tables(spark, empty_dir), tmp_path)
    assert read_manifest_paths(tmp_path) == []


def test_revenue_transfer_to_tracked_truck_is_idempotent(
    spark, make_tables, tmp_path, capsys
):
    shipment_dates = {
        1: "2025-01-10",
        2: "2025-01-10",
        3: "2025-01-10",
        4: "2025-02-01",
    }
    legs = [
        (1, "a-1", 10),
        (1, "a-1", 10),
        (1, "UNKNOWN", 5),
        (2, "A1", 7),
        (2, "B2", 7),
    ]
    legs += [(3, "A1", 9), (4, "A1", 3)]
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    source_dir = make_tables(
        processo=[
            shipment(n, day, note=f"VG - {n}") for n, day in shipment_dates.items()
        ],
        processo_rodoviario=[(*leg, Decimal(amount)) for *leg, amount in legs],
        grid_viagem=[
            (n, str(n), "NOBODY" if n == 3 else "b 2") for n in shipment_dates
        ],
        view_equipamento=[(1, "A1"), (2, "B-2"), (3, "B2")],
        equipamento_negocio=[
            (1, 5, date(2024, 1, 1), None),
            *[
                (2, business_line, date(2025, 1, 10), date(2025, 1, 10))
                for business_line in (8, 7, None)
            ],
            (2, 6, january, date(2025, 1, 31)),
        ],
    )
    transfers = RevenueTransfers(spark, tmp_path / "journal")
    transfers.post(open_tables(spark, source_dir))
    rerun_args = (
        f"--tables {source_dir} --start 5/1/2025 --end 6/1/2025 --output {tmp_path}"
    )
    cli.main(f"transfers {rerun_args}".split())
    assert_rows(
        transfers.balances(),
        [
            (january, 1, 5, 2, 0, 20, 0, -20),
            (january, None, None, 1, 0, 5, 0, -5),
            (january, 2, 7, 0, 3, 0, 25, 25),
            (february, 1, 5, 1, 0, 3, 0, -3),
            (february, 2, None, 0, 1, 0, 3, 3),
        ],
    )
    skipped_rows = read_csv(json.loads(capsys.readouterr().out)["set_aside"])
    assert [(row["processo_id"], row["tracker_plate"]) for row in skipped_rows] == [
        ("3", "NOBODY")
    ]


def test_compares_only_consecutive_exports(spark, make_tables):
    header = ["nr_cnpj_filial", "nr_cte", "equipamento_tracao", "fatura_id"]
    v1_rows = [
        ["B", 1, "X", 12],
        ["B", 1, "Y", 0],
        ["B", 2, "GONE", 1],
        ["B", 4, "P", 7],
    ]
    v2_rows = [
        ["B", "1.0", "Y", -0.0],
        ["B", 1, "X", 12.0],
        ["B", 3, None, 5],
        ["B", 4, "R", 7],
    ]
    v3_rows = [
        ["B", 1, "X"],
        ["B", 1, "X"],
        ["B", 3],
        ["B", 4, "R"],
        [None, 9, "ignored"],
    ]
    v1_name = "CONSULTA.xlsx"
    v2_name = "CONSULTA (2).xls"
    v3_name = "CONSULTA (3).xlsx"
    files = [
        file("a", v1_name, workbook(header, *v1_rows), 1),
        file("b", v1_name, workbook(header[::-1], ["7.0", "P", 4, "B"]), 2),
        file("a", v2_name, workbook(header, *v2_rows), 2),
        file("a", v3_name, workbook(header[:3], *v3_rows), 3),
        file("a", "CONSULTA (4).xlsx", workbook(header[1:]), 4),
    ]
    plate_col, invoice_col = header[2:]
    assert_rows(
        workbook_reexport_changes(spark, make_tables(pasta_arquivo=files)).drop(
            "nr_cnpj_filial"
        ),
        [
            (
                1,
                "a",
                v3_name,
                plate_col,
                "a",
                v2_name,
                "changed",
                ("X", "Y"),
                ("X", "X"),
            ),
            (2, "a", v2_name, plate_col, "a", v1_name, "removed", ("GONE",), ()),
            (2, "a", v2_name, invoice_col, "a", v1_name, "removed", ("1",), ()),
            (3, "a", v2_name, plate_col, "a", v1_name, "added", (), ("",)),
            (3, "a", v2_name, invoice_col, "a", v1_name, "added", (), ("5",)),
            (4, "b", v1_name, invoice_col, "a", v1_name, "changed", ("7",), ("7.0",)),
            (4, "a", v2_name, invoice_col, "b", v1_name, "changed", ("7.0",), ("7",)),
            (4, "a", v2_name, plate_col, "b", v1_name, "changed", ("P",), ("R",)),
        ],
    )
