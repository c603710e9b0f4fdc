"""Tests for the streaming jobs with out-of-order input, restarts and micro-batch replay."""

import re
import shutil
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from haulbook.conventions import CHARGE_CODES
from haulbook.plans.plates_sql import PLATE_RECONCILE
from haulbook.plans.report import DEFAULT_REQUEST
from haulbook.plans.report_sql import BILLING_REPORT
from haulbook.sources.stored import UpsertTable
from haulbook.sources.tables import LOOKUP_SCHEMAS, SCHEMAS, open_tables
from haulbook.streaming.billing import (
    ChargeTotals,
    DailyBilling,
    StreamingBillingReport,
)
from haulbook.streaming.folders import LiveFolderAudit, LiveWorkbooks
from haulbook.streaming.job import CheckpointMismatchError, read_table_stream
from haulbook.streaming.tracker import StreamingPlateCheck, TripPlates, WorkSpells
from tests import spreadsheets as naive
from tests.dirty_tables import generate_dirty_tables
from tests.odd_folders import HEADER, EDGE_CASE_FILES, REPORT, TRACKER
from tests.scenario import RULE
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows,
    create_df,
    read_rows,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that runs a streaming job over two input batches per table.

    The second batch fails right after its first upsert and is replayed after a restart.
    """
    original_upsert = UpsertTable.upsert

    def upsert_and_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise ConnectionError("lost after writing")

    def run_job(job, combine=lambda stream_df: stream_df, **batches_by_table):
        def process_available():
            streams = [
                read_table_stream(spark, table, tmp_path / table)
                for table in batches_by_table
            ]
            job.start(combine(*streams)).awaitTermination()

        def write_batch(batch_index):
            for table, batches in batches_by_table.items():
                (tmp_path / table).mkdir(exist_ok=True)
                arrow_table = create_arrow_table(SCHEMAS[table], batches[batch_index])
                pq.write_table(arrow_table, tmp_path / table / f"{batch_index}.parquet")

        write_batch(0)
        process_available()
        write_batch(1)
        with monkeypatch.context() as patch:
            patch.setattr(UpsertTable, "upsert", upsert_and_fail)
            with pytest.raises(StreamingQueryException, match="lost after writing"):
                process_available()
        process_available()
        return job.read()

    return run_job


@pytest.fixture
def root(tmp_path):
    return f"{tmp_path}/result"


def split_alternating_rows(rows):
    return rows[1::2], rows[::2]


def group_rows_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_report_deduplicates_rows_across_batches(spark, make_tables, deliver, root):
    tables = generate_dirty_tables(seed=1)
    first_batch, second_batch = split_alternating_rows(tables["processo"])
    second_batch += [row | {"id": row["id"] + 2000} for row in first_batch]
    first_batch += [row | {"id": row["id"] + 1000} for row in first_batch]
    data_dir = make_tables(**tables | {"processo": first_batch + second_batch})
    job = StreamingBillingReport(
        spark, root, open_tables(spark, data_dir), DEFAULT_REQUEST
    )
    assert_matches_sql(
        deliver(job, processo=(first_batch, second_batch)), data_dir, BILLING_REPORT
    )


def test_daily_billing(spark, dirty_dir, deliver, root):
    def has_trip(note):
        match = re.search(r"VG\s*[-–]\s*([0-9]+)", note)
        return bool(match) and int(match[1]) < 2**63

    shipments = read_rows(dirty_dir, "processo")
    billed = [
        row
        for row in shipments
        if row["dt_processo"] and row["tp_situacao"] in ("01", "02")
    ]
    expected = []
    for key, rows in group_rows_by_key(
        billed, lambda row: (row["dt_processo"].date(), row["filial_id"])
    ).items():
        notes = [row["dc_observacao"] or "" for row in rows]
        amount = sum(row["vr_receber"] or 0 for row in rows)
        marker_count = sum(bool(re.search(r"\*\d\d/\d\d", note)) for note in notes)
        expected.append(
            (*key, len(rows), amount, sum(map(has_trip, notes)), marker_count)
        )
    assert_rows(
        deliver(DailyBilling(spark, root), processo=split_alternating_rows(shipments)),
        expected,
    )


def test_charge_totals(spark, dirty_dir, deliver, root):
    charges = read_rows(dirty_dir, "processo_comp_valor_c")
    expected = []
    for shipment_id, rows in group_rows_by_key(
        charges, lambda row: row["processo_id"]
    ).items():
        rows_by_column = group_rows_by_key(
            rows, lambda row: CHARGE_CODES.get(row["comp_valor_id"])
        )
        columns = [*CHARGE_CODES.values(), None]
        totals = [
            sum(row["vl_comp"] or 0 for row in rows_by_column[name]) for name in columns
        ]
        if shipment_id is not None:
            expected.append((shipment_id, len(rows), *totals))
    assert_rows(
        deliver(
            ChargeTotals(spark, root),
            processo_comp_valor_c=split_alternating_rows(charges),
        ),
        expected,
    )


def test_trip_plates(spark, dirty_dir, deliver, root):
    records = read_rows(dirty_dir, "grid_viagem")
    trips = group_rows_by_key(records, lambda row: naive.normalize_trip_key(row["id"]))
    null_key_rows, expected = trips.pop(None), []
    for key, rows in trips.items():
        ordered_plates = sorted(
            (row["linha"], naive.normalize_plate(row["placa"])) for row in rows
        )
        expected.append((key, *ordered_plates[0], *ordered_plates[-1], len(rows)))
    job = TripPlates(spark, root)
    assert_rows(deliver(job, grid_viagem=split_alternating_rows(records)), expected)
    assert_rows(job.without_trip.read(), [tuple(row.values()) for row in null_key_rows])


def test_plate_check_results_are_updated_by_later_batches(
    spark, dirty_dir, deliver, root
):
    job = StreamingPlateCheck(spark, root, open_tables(spark, dirty_dir))
    batches = {
        name: split_alternating_rows(read_rows(dirty_dir, name))
        for name in ("processo", "grid_viagem")
    }
    assert_matches_sql(deliver(job, job.feed, **batches), dirty_dir, PLATE_RECONCILE)


def test_late_record_merges_two_sessions(spark, deliver, root):
    def at_hour(offset):
        return datetime(2024, 1, 1) + timedelta(hours=offset)

    def make_records(*events):
        return [
            (0, None, plate, None if offset is None else at_hour(offset))
            for plate, offset in events
        ]

    first_batch = make_records(
        ("a-1", -500), ("a-1", 0), ("A1", 144), ("A 1", 144), ("B2", 0), ("nan", 0)
    )
    second_batch = make_records(("A1", 72), ("B2", 73), ("B2", None), (None, 5))
    assert_rows(
        deliver(WorkSpells(spark, root), grid_viagem=(first_batch, second_batch)),
        [
            ("A1", at_hour(-500), at_hour(-500), 1),
            ("A1", at_hour(0), at_hour(144), 4),
            ("B2", at_hour(0), at_hour(0), 1),
            ("B2", at_hour(73), at_hour(73), 1),
        ],
    )


def test_late_tracker_file_updates_folder_audit(spark, deliver, root):
    late_names = (
        "Grid_1.xlsx",
        "Grid.xlsx",
        "CONSULTA no trips.xlsx",
        "CONSULTA cut.xlsx",
    )
    late_files = [file for file in EDGE_CASE_FILES if file["nome"] in late_names]
    early_files = [file for file in EDGE_CASE_FILES if file not in late_files]
    superseded = [naive.file("good", name, REPORT) for name in late_names[2:]]
    lower_priority = [
        naive.file("renamed tracker", "Grid_late.xlsx", naive.workbook(["Id", "Placa"]))
    ]
    job = LiveFolderAudit(
        spark, root, create_df(spark, LOOKUP_SCHEMAS["regra"], [RULE])
    )
    result_df = deliver(
        job, pasta_arquivo=(early_files + superseded, late_files + lower_priority)
    )
    assert_rows(result_df, naive.audit_rows(EDGE_CASE_FILES, [RULE]))
    assert job.quarantine.read().count() == 4


def test_workbook_audit_uses_latest_file_versions(spark, deliver, root):
    def make_report(folder, content, day):
        return naive.file(folder, "CONSULTA.xlsx", content, day)

    first_batch = [
        make_report(folder, REPORT, 2)
        for folder in ("edited", "kept", "spoilt", "tracked")
    ]
    first_batch += [naive.file("tracked", "Grid.xlsx", b"")]
    second_batch = [
        make_report("edited", naive.workbook(HEADER), 3),
        make_report("kept", b"", 1),
    ]
    second_batch += [
        make_report("spoilt", b"", 3),
        naive.file("tracked", "Grid.xlsx", TRACKER, 2),
    ]
    job = LiveWorkbooks(spark, root, create_df(spark, LOOKUP_SCHEMAS["regra"], [RULE]))
    assert_rows(
        deliver(job, pasta_arquivo=(first_batch, second_batch)).drop("nome"),
        [
            ("edited", datetime(2023, 1, 3), "audited", None, 0, 0, 0),
            ("kept", datetime(2023, 1, 2), "audited", None, 6, 3, 0),
            ("spoilt", datetime(2023, 1, 3), "unreadable", None, 0, 0, 0),
            ("tracked", datetime(2023, 1, 2), "audited", "Grid.xlsx", 6, 3, 2),
        ],
    )
    assert_rows(job.audit.superseded().select("pasta"), [("spoilt",)])
    assert_rows(job.audit.manifest().filter("attempt = 1").select("pasta"), [("kept",)])


def test_start_fails_when_tables_exist_without_checkpoint(
    spark, deliver, root, tmp_path
):
    charges = [(1, 1, None)]
    deliver(ChargeTotals(spark, root), processo_comp_valor_c=(charges, charges))
    copied_root = shutil.copytree(
        root, f"{root}-copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    stream_df = read_table_stream(
        spark, "processo_comp_valor_c", tmp_path / "processo_comp_valor_c"
    )
    with pytest.raises(CheckpointMismatchError):
        ChargeTotals(spark, copied_root).start(stream_df)
