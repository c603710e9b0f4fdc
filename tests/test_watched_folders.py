"""Check that the incremental folder audit matches a full recompute after file and rule changes."""

import os

import pytest
from pyspark.errors import PythonException

from haulbook.sources.stored import UpsertTable
from haulbook.sources.tables import LOOKUP_SCHEMAS
from haulbook.sources.watcher import FolderWatcher
from haulbook.streaming.folders import LiveFolderAudit, LiveWorkbooks
from tests import spreadsheets as naive
from tests.odd_folders import EDITED_REPORT, REPORT, TRACKER
from tests.scenario import RULE
from tests.support import assert_rows, create_df, read_csv, collect_tuples

NEW_RULE = RULE | {"sufixo": "NEW CONTRACT"}
INITIAL_FILES = {
    "replaced/CONSULTA.xlsx": REPORT,
    "replaced/Grid_jan.xlsx": TRACKER,
    "spare/CONSULTA.xlsx": REPORT,
    "spare/CONSULTA cut.xlsx": REPORT[:99],
    "spare/CONSULTA gone.xlsx": REPORT,
    "spare/Grid_1.xlsx": b"",
    "spare/Grid_2.xlsx": TRACKER,
    "spare/old/CONSULTA.xlsx": REPORT,
    "untracked/CONSULTA.xlsx": REPORT,
    "untracked/CONSULTA older.xlsx": EDITED_REPORT,
    "untracked/Grid.xlsx": TRACKER,
    "quiet/CONSULTA.xlsx": naive.workbook(
        naive.REQUIRED_COLUMNS, ["no", "rule", "fits"]
    ),
}


@pytest.fixture
def desk(tmp_path):
    for name, content in INITIAL_FILES.items():
        (tmp_path / "desk" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "desk" / name).write_bytes(content)
    os.utime(tmp_path / "desk/untracked/CONSULTA older.xlsx", (10**9, 10**9))
    return tmp_path / "desk"


@pytest.fixture
def job_with(spark, tmp_path):
    def create_job(job_class, rule):
        return job_class(
            spark, tmp_path / "out", create_df(spark, LOOKUP_SCHEMAS["regra"], [rule])
        )

    return create_job


def apply_file_changes(watched_dir):
    (watched_dir / "replaced/Grid_mar.xlsx").write_bytes(
        naive.workbook(["Id", "Placa"], [123, "NEW"])
    )
    (watched_dir / "untracked/CONSULTA older.xlsx").replace(
        watched_dir / "untracked/CONSULTA.xlsx"
    )
    (watched_dir / "replaced/Grid_jan.xlsx").unlink()
    (watched_dir / "untracked/Grid.xlsx").unlink()
    for name in (
        "CONSULTA cut.xlsx",
        "CONSULTA gone.xlsx",
        "Grid_1.xlsx",
        "old/CONSULTA.xlsx",
    ):
        (watched_dir / "spare" / name).unlink()
    (watched_dir / "spare/old").rmdir()


def compute_expected_audit(watched_dir, rule):
    paths = watched_dir.rglob("*.xlsx")
    files = [
        naive.file(str(path.parent), path.name, path.read_bytes()) for path in paths
    ]
    return naive.audit_rows(files, [rule])


def test_stored_audit_results_reflect_file_and_rule_changes(desk, job_with):
    job_with(LiveFolderAudit, RULE).watch(desk)
    apply_file_changes(desk)
    job = job_with(LiveFolderAudit, NEW_RULE)
    assert job.watch(desk) and not job.watch(desk)
    assert_rows(job.read(), compute_expected_audit(desk, NEW_RULE))
    assert job.quarantine.read().isEmpty()


def test_published_workbooks_reflect_file_and_rule_changes(desk, job_with, tmp_path):
    job_with(LiveWorkbooks, RULE).watch(desk)
    [unaffected_file] = (tmp_path / "out/workbooks").rglob("quiet/*.xlsx")
    original_mtime = unaffected_file.stat().st_mtime_ns
    apply_file_changes(desk)
    job = job_with(LiveWorkbooks, NEW_RULE)
    assert job.watch(desk) and not job.watch(desk)

    published_rows = [
        (
            folder,
            name,
            row_number,
            row["Operacao"],
            row["Apontamento"],
            row["Validar Placa"],
        )
        for folder, name, _, content in collect_tuples(job.audit.outputs())
        for row_number, row in naive.read_sheet(content)[1].items()
    ]
    assert sorted(published_rows) == sorted(compute_expected_audit(desk, NEW_RULE))
    assert unaffected_file.stat().st_mtime_ns == original_mtime

    run_record = job.publish()

    def read_listed_paths(name):
        paths = (
            f"{row['pasta']}/{row['nome']}" for row in read_csv(run_record.paths[name])
        )
        return [path.removeprefix(f"{desk}/") for path in paths]

    assert (run_record.overall["reports"], read_listed_paths("refusals")) == (4, [])
    assert read_listed_paths("unusable_trackers") == ["quiet/", "untracked/"]
    assert read_listed_paths("superseded") == [
        "spare/CONSULTA gone.xlsx",
        "spare/old/CONSULTA.xlsx",
        "untracked/CONSULTA older.xlsx",
    ]


def test_detects_file_deleted_after_interrupted_poll(spark, tmp_path, monkeypatch):
    def failing_upsert(*_, **__):
        raise ConnectionError

    report_path = tmp_path / "desk/CONSULTA.xlsx"
    report_path.parent.mkdir()
    report_path.write_bytes(b"brief")
    watcher = FolderWatcher(spark, report_path.parent, tmp_path / "state")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        watcher.poll()
    report_path.unlink()
    watcher.poll()
    report_path.parent.rmdir()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        watcher.poll()
    changes_df = spark.read.parquet(f"{tmp_path}/state/inbox/*")
    assert_rows(changes_df.select("poll", "conteudo"), [(0, b"brief"), (1, None)])


def test_detects_rename_over_file_with_same_mtime_and_size(spark, tmp_path):
    old_file = tmp_path / "desk/Grid.xlsx"
    new_file = tmp_path / "desk/Grid (2).xlsx"
    old_file.parent.mkdir()
    for path, content in {old_file: b"old", new_file: b"new"}.items():
        path.write_bytes(content)
        os.utime(path, (10**9, 10**9))
    watcher = FolderWatcher(spark, old_file.parent, tmp_path / "state")
    watcher.poll()
    new_file.replace(old_file)
    watcher.poll()
    changes_df = spark.read.parquet(f"{tmp_path}/state/inbox/*").filter("poll = 1")
    assert_rows(
        changes_df.select("nome", "conteudo"),
        [(old_file.name, b"new"), (new_file.name, None)],
    )
