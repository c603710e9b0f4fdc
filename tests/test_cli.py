"""End-to-end CLI tests, from source tables to exported and audited workbooks."""

import json
from datetime import date
from pathlib import Path

import pytest

from haulbook import cli
from haulbook.session import materialize, generate_work_path
from haulbook.sources.tables import SCHEMAS, read_rules
from haulbook.streaming.billing import ChargeTotals
from haulbook.streaming.folders import LiveFolderAudit
from tests.odd_folders import EDITED_REPORT, REPORT, TRACKER
from tests.scenario import RULE, TABLES
from tests.spreadsheets import audit_rows, file, read_sheet, workbook
from tests.support import assert_rows, create_df, read_csv

PERIOD_ARGS = "--start 1/1/2025 --end 01-02-2025"


def test_rejects_invalid_date_before_reading_input(capsys):
    request_args = "--customer x --start 31/02/2025 --end 1/3/2025"
    with pytest.raises(SystemExit):
        cli.main(f"report --tables nowhere {request_args} --output nowhere".split())
    assert "'31/02/2025' is not a date" in capsys.readouterr().err


def test_report_then_audit(make_tables, tmp_path, capsys):
    report_dir = tmp_path / "desk"
    output_dir = tmp_path / "results"
    rules_path = tmp_path / "rules.json"
    request_args = f"--customer building {PERIOD_ARGS}"
    cli.main(
        f"report --tables {make_tables(**TABLES)} {request_args} --by-date --output {report_dir}".split()
    )
    summary = json.loads(capsys.readouterr().out)
    assert summary["row_count"] == 4
    [report_dir] = [Path(path).parent for path in summary["workbooks"]]

    rules_path.write_text(json.dumps([RULE]))
    (report_dir / "Grid.xlsx").write_bytes(workbook(["Id", "Placa"], [102, "abc 1234"]))
    (report_dir / "CONSULTA empty.xlsx").touch()
    cli.main(
        f"audit {report_dir} --rules {rules_path} --tracker-name GPS --output {output_dir}".split()
    )
    [rejection] = read_csv(json.loads(capsys.readouterr().out)["lists"]["refusals"])
    assert "Not a readable xlsx workbook" in rejection["detail"]
    [audited_path] = (output_dir / "workbooks").rglob("*.xlsx")
    row = read_sheet(audited_path.read_bytes())[1][4]
    assert (row["Apontamento"], row["Validar Placa"]) == (
        "DIARIA HQ - A",
        "Placa ok no GPS",
    )


def test_audit_lists_all_files_without_truncation(tmp_path, capsys):
    (tmp_path / "rules.json").write_text(json.dumps([RULE]))
    file_names = {
        kind: [f"CONSULTA {kind} {n:02}.xlsx" for n in range(25)]
        for kind in ("fine", "cut")
    }
    for valid_name, truncated_name in zip(*file_names.values()):
        (tmp_path / valid_name).write_bytes(REPORT)
        (tmp_path / truncated_name).write_bytes(REPORT[:99])
    cli.main(
        f"audit {tmp_path} --rules {tmp_path}/rules.json --output {tmp_path}/out".split()
    )
    totals, csv_dirs = json.loads(capsys.readouterr().out).values()
    assert (totals["reports"], totals["unreadable"], totals["not_checked"]) == (
        50,
        25,
        150,
    )
    summaries = [
        (row["nome"], row["row_count"]) for row in read_csv(csv_dirs["summaries"])
    ]
    assert summaries == [(name, "6") for name in file_names["fine"]]
    assert [row["nome"] for row in read_csv(csv_dirs["refusals"])] == file_names["cut"]
    assert [row["state"] for row in read_csv(csv_dirs["unusable_trackers"])] == [
        "absent"
    ]

    for name in (*file_names["fine"][1:], *file_names["cut"]):
        (tmp_path / name).unlink()
    options = f"--rules {tmp_path}/rules.json --output {tmp_path}/out"
    cli.main(f"audit {tmp_path} --resume {options}".split())
    totals, csv_dirs = json.loads(capsys.readouterr().out).values()
    assert (totals["reports"], len(read_csv(csv_dirs["superseded"]))) == (1, 24)


def test_analyse_accepts_customer_and_period_and_writes_arrays_to_csv(
    make_tables, tmp_path
):
    fleet_tables = {
        "view_equipamento": [(1, "ABC-1234")],
        "equipamento_negocio": [
            (1, business_line, date(2024, 1, 1), None) for business_line in (1, 2)
        ],
    }
    options = f"--tables {make_tables(**TABLES | fleet_tables)} {PERIOD_ARGS} --format csv --output {tmp_path}"
    cli.main(
        f"analyse shipment_selection --customer building {options}/selection".split()
    )
    assert (
        sum(row["verdict"] == "kept" for row in read_csv(tmp_path / "selection")) == 3
    )
    cli.main(f"analyse assignment_timeline {options}/timeline".split())
    [interval] = read_csv(tmp_path / "timeline")
    assert {"2025-01-01", "2025-02-01", "[1,2]"} <= set(interval.values())


def test_runs_analysis_by_name(spark, make_tables, tmp_path):
    cli.main(
        f"analyse trips_not_tracked --tables {make_tables(**TABLES)} --output {tmp_path}/o".split()
    )
    assert [row.viagem for row in spark.read.parquet(f"{tmp_path}/o").collect()] == [
        102
    ]


def test_streaming_audit_handles_late_trackers_overwrites_and_empty_files(
    spark, tmp_path
):
    input_dir = tmp_path / "desk"
    output_dir = tmp_path / "results"
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps([RULE]))
    (input_dir / "lote 1").mkdir(parents=True)
    first_batch = {"CONSULTA ç.xlsx": REPORT, "CONSULTA again.xlsx": REPORT}
    second_batch = {
        "Grid.xlsx": TRACKER,
        "CONSULTA again.xlsx": EDITED_REPORT,
        "CONSULTA 0.xlsx": b"",
    }
    for batch in ({}, first_batch, second_batch):
        for name, content in batch.items():
            (input_dir / "lote 1" / name).write_bytes(content)
        cli.main(
            f"stream audit --feeds {input_dir} --rules {rules_path} --output {output_dir}".split()
        )
    job = LiveFolderAudit(spark, output_dir, read_rules(spark, str(rules_path)))
    files = [
        file(str(input_dir / "lote 1"), *entry)
        for entry in (first_batch | second_batch).items()
    ]
    assert_rows(job.read(), audit_rows(files, [RULE]))
    assert_rows(job.quarantine.read().select("nome"), [("CONSULTA 0.xlsx",)])


def test_command_cleans_up_only_its_own_intermediate_tables(
    spark, make_tables, tmp_path
):
    existing_df = materialize(spark.range(3))
    work_dir = Path(generate_work_path(spark, "any").removeprefix("file:")).parent
    paths_before = set(work_dir.iterdir())
    options = f"--tables {make_tables(**TABLES)} --format csv --output {tmp_path}/o"
    cli.main(f"analyse waybill_number_breaks {options}".split())
    assert set(work_dir.iterdir()) == paths_before and existing_df.count() == 3


def test_report_audit_prints_summary(make_tables, tmp_path, capsys):
    source_dir = make_tables(**TABLES)
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps([RULE]))
    input_args = f"--tables {source_dir} --rules {rules_path} --tracker {source_dir}/grid_viagem.parquet"
    cli.main(
        f"report-audit {input_args} --customer build {PERIOD_ARGS} --output {tmp_path}".split()
    )
    assert json.loads(capsys.readouterr().out)["mismatch"] == 1


def test_stream_processes_available_files_in_micro_batches(spark, tmp_path):
    feed_dir = tmp_path / "processo_comp_valor_c"
    for _ in range(2):
        create_df(spark, SCHEMAS[feed_dir.name], [(1, 1, None)]).coalesce(
            1
        ).write.parquet(str(feed_dir), "append")
    options = f"--feeds {tmp_path} --files-per-batch 1 --output {tmp_path}/totals"
    cli.main(f"stream charge-totals {options}".split())
    totals_df = ChargeTotals(spark, f"{tmp_path}/totals").read()
    assert_rows(totals_df.select("processo_id", "lines"), [(1, 2)])


def test_audit_and_history_handle_folder_without_reports(spark, tmp_path, capsys):
    (tmp_path / "rules.json").write_text("[]")
    cli.main(
        f"audit {tmp_path} --rules {tmp_path}/rules.json --output {tmp_path}/audit".split()
    )
    cli.main(f"history {tmp_path} --output {tmp_path}/history".split())
    assert set(json.loads(capsys.readouterr().out)["totals"].values()) == {0}
    assert [path.name for path in tmp_path.glob("*/*")] == ["record"]
