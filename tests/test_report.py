"""Test the report job and its audit on a small dataset with hand-computed results."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from haulbook.conventions import REPORT_HEADER
from haulbook.operators.reconcile import SystemNames
from haulbook.plans.audit import audit_rows, run_report_audit, summarize_audit
from haulbook.plans.charges import leg_charge_proration, proration_balance
from haulbook.plans.report import (
    ReportRequest,
    export_quarters,
    report_sort_keys,
    report_rows,
    run_report,
)
from haulbook.plans.stages.files import exported_report
from haulbook.plans.stages.report import sorted_rows
from haulbook.sources.tables import open_tables
from tests.scenario import CUSTOMER, REQUEST, TABLES, shipment
from tests.spreadsheets import UNDEFINED, read_sheet
from tests.support import (
    assert_rows,
    create_df,
    read_manifest_paths,
    collect_tuples,
    write_tables,
)

WORKBOOK_NAME = "CONSULTA_EMISSAO_01-01-2025_a_01-02-2025"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return open_tables(
        spark, write_tables(tmp_path_factory.mktemp("scenario"), **TABLES)
    )


@pytest.fixture(scope="module")
def audited(tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("audited")
    return run_report_audit(tables, REQUEST, tables.rules, tables.tracker, output_dir)


def get_dates_by_file(output_dir):
    sheets = {
        path.name: read_sheet(path.read_bytes())
        for path in read_manifest_paths(output_dir)
    }
    assert all(header == list(REPORT_HEADER) for header, _ in sheets.values())
    return {
        name: {row_number: row["dt_processo"] for row_number, row in rows.items()}
        for name, (_, rows) in sheets.items()
    }


def test_audited_rows_and_summary(audited):
    audited_df, summary_df = audited
    assert_rows(
        audited_df.select(
            "nr_cte", "vr_total", "vr_frete", "vr_pedagio", "fatura_id", "data_processo"
        ),
        [
            (None, "0,00", "0,00", "0,00", None, "01/02"),
            (5001, "600,00", "480,00", "120,00", 9, "14/01"),
            (5001, "400,00", "320,00", "80,00", 9, "14/01"),
            (5002, "2.000,00", "1.234,57", "0,00", None, "20/01"),
        ],
    )
    assert_rows(
        audited_df.select(
            "equipamento_tracao", "viagem", "operacao", "apontamento", "validar_placa"
        ),
        [
            (None, None, UNDEFINED, UNDEFINED, "Viagem não encontrada na observação"),
            ("ABC-1234", 101, "A HQ", "VIAGEM HQ - A", "Placa ok no rastreador"),
            (
                "XYZ-9876",
                101,
                "A HQ",
                "VIAGEM HQ - A",
                "Placa ABC1234 encontrada no rastreador",
            ),
            (
                "ABC-1234",
                102,
                "A HQ",
                "DIARIA HQ - A",
                "Viagem não encontrada no rastreador",
            ),
        ],
    )
    assert collect_tuples(summary_df) == [(4, 3, 1, 1, 1, 0, 1)]


def test_audit_is_idempotent(tables, audited):
    reaudited_df = audit_rows(audited[0], tables.rules, tables.tracker).drop("status")
    assert sorted(reaudited_df.columns) == sorted(audited[0].columns)
    assert_rows(reaudited_df.select(*audited[0].columns), audited[0])


def test_audit_skips_plate_validation_without_tracker(tables, audited):
    unvalidated_df = audit_rows(audited[0], tables.rules)
    assert_rows(
        unvalidated_df.select("validar_placa"), [("Validação não realizada",)] * 4
    )
    assert collect_tuples(summarize_audit(unvalidated_df)) == [(4, 3, 0, 0, 0, 0, 0)]


def test_messages_use_custom_system_names(tables, audited):
    result_df = audit_rows(
        audited[0], tables.rules, tables.tracker, SystemNames("ERP", "GPS")
    )
    assert ("Placa ok no GPS",) in collect_tuples(result_df.select("validar_placa"))


def test_report_splits_into_volumes_and_rerun_leaves_no_stale_rows(
    tables, tmp_path, many_tasks
):
    run = run_report(tables, REQUEST, tmp_path, rows_per_volume=3)
    assert run.counts == {
        "row_count": 4,
        "with_trip": 3,
        "with_marker": 2,
        "zero_divisors": 0,
    }
    sorted_df = run.rows.orderBy("volume", "linha")
    assert collect_tuples(sorted_df.select("nr_cte")) == [
        (None,),
        (5001,),
        (5001,),
        (5002,),
    ]
    assert get_dates_by_file(tmp_path) == {
        f"{WORKBOOK_NAME}.xlsx": {2: "01-02-2025", 3: "15-01-2025", 4: "15-01-2025"},
        f"{WORKBOOK_NAME}_2.xlsx": {2: "20-01-2025"},
    }
    last_row = read_sheet(Path(run.paths[1]).read_bytes())[1][2]
    assert (last_row["nr_cte"], last_row["nm_cliente"], last_row["Viagem"]) == (
        5002,
        CUSTOMER,
        102,
    )

    run = run_report(tables, ReportRequest("nobody", REQUEST.period), tmp_path)
    assert set(run.counts.values()) == {0}
    assert get_dates_by_file(tmp_path) == {f"{WORKBOOK_NAME}.xlsx": {}}


def test_export_quarters_writes_only_non_empty_quarters(tables, tmp_path):
    export_quarters(
        tables, ReportRequest.parse("BUILD", "1-10-2024", "31-12-2025"), tmp_path
    )
    assert list(get_dates_by_file(tmp_path)) == [
        "CONSULTA_EMISSAO_01-01-2025_a_31-03-2025.xlsx"
    ]
    initial_paths = read_manifest_paths(tmp_path)
    export_quarters(
        tables, ReportRequest.parse("BUILD", "1-4-2025", "1-4-2025"), tmp_path
    )
    assert read_manifest_paths(tmp_path) == initial_paths
    export_quarters(
        tables, ReportRequest.parse("nobody", "1-1-2025", "1-1-2025"), tmp_path
    )
    assert read_manifest_paths(tmp_path) == []


def test_sorted_stage_is_in_workbook_order(spark, data_root):
    keys = [
        row[:2] for row in collect_tuples(sorted_rows(spark, data_root / "sf0.001"))
    ]
    assert len(keys) > 100
    assert keys == sorted(keys, key=lambda key: (key[0], key[1] is None, key[1]))


def test_dates_sort_lexicographically_unless_chronological_is_requested(spark):
    rows = [
        ("15-01-2025", 2),
        ("15-01-2025", None),
        ("01-02-2025", 3),
        ("15-01-2025", 10),
    ]
    report_df = create_df(spark, "dt_processo string, nr_cte bigint", rows)
    assert [n for _, n in collect_tuples(report_df.orderBy(*report_sort_keys()))] == [
        3,
        2,
        10,
        None,
    ]
    assert [
        n for _, n in collect_tuples(report_df.orderBy(*report_sort_keys(True)))
    ] == [2, 10, None, 3]


def test_report_fans_out_charges_deduplicates_and_counts_zero_divisors(
    spark, make_tables, tmp_path
):
    overrides = {
        "processo": [shipment(1, "2025-01-02", 100), shipment(2, "2025-01-03", 0)],
        "processo_rodoviario": [(1, "A", Decimal(50))] * 2 + [(2, "A", Decimal(50))],
        "processo_comp_valor_c": [
            *[(1, 1, Decimal(amount)) for amount in (10, 20, 20)],
            *[(1, 2, Decimal(amount)) for amount in (2, 4, 6)],
            (2, 1, Decimal(10)),
        ],
    }
    tables = open_tables(spark, make_tables(**TABLES | overrides))
    with pytest.raises(PySparkException, match="receivable of zero"):
        run_report(tables, REQUEST, tmp_path, strict=True)
    assert list(tmp_path.iterdir()) == []

    run = run_report(tables, REQUEST, tmp_path)
    assert_rows(
        run.rows.select("vr_frete", "vr_pedagio"),
        [(f"{freight},00", f"{toll},00") for freight in (5, 10) for toll in (1, 2, 3)]
        + [("0,00", "0,00")],
    )
    assert run.counts["zero_divisors"] == 1


def test_each_vehicle_matching_a_plate_yields_its_business_lines_or_null(
    spark, make_tables
):
    fleet_tables = {
        "view_equipamento": [(1, "ABC-1234"), (2, "ABC-1234"), (3, "xyz-9876")],
        "equipamento_negocio": [
            (1, 1, date(2025, 1, 15), None),
            (2, 1, date(2025, 1, 1), date(2025, 1, 15)),
            (3, 1, date(2025, 1, 1), None),
        ],
        "cadastro": [*TABLES["cadastro"], (1, "tipo_negocio", None, "DRY")],
    }
    report_df = report_rows(
        open_tables(spark, make_tables(**TABLES | fleet_tables)), REQUEST
    )
    assert_rows(
        report_df.select("dt_processo", "equipamento_tracao", "nm_negocio"),
        [
            ("15-01-2025", "ABC-1234", "DRY"),
            ("15-01-2025", "XYZ-9876", None),
            ("20-01-2025", "ABC-1234", "DRY"),
            ("20-01-2025", "ABC-1234", None),
            ("01-02-2025", None, None),
        ],
    )


def test_prorated_shares_sum_to_total_charges_for_balanced_shipments(spark, data_root):
    source = data_root / "sf0.001"
    balanced_df = proration_balance(spark, source).filter("verdict = 'balanced'")
    shares_df = leg_charge_proration(spark, source).groupBy("processo_id").sum("share")
    totals = collect_tuples(
        balanced_df.join(shares_df, "processo_id").select("charges_total", "sum(share)")
    )
    assert totals and all(
        abs(charges_total - shares_total) < Decimal("0.000001")
        for charges_total, shares_total in totals
    )


def test_special_characters_and_large_integers_round_trip(spark, make_tables):
    note = " <b>a & b</b>\r\n\x01 _x0041_ 🚚 VG-9223372036854775807\t"
    data_dir = make_tables(
        **TABLES | {"processo": [shipment(9, "2025-01-02", note=note)]}
    )
    exported_df = exported_report(spark, data_dir, REQUEST)
    assert collect_tuples(
        exported_df.select("workbook", "linha", "dc_observacao", "viagem")
    ) == [(WORKBOOK_NAME, 2, note, "9223372036854775807")]
