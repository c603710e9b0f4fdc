"""Tests for persisted tables and the jobs that merge into them."""

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from haulbook.plans.history import WaybillHistory
from haulbook.session import (
    CHECKPOINT_DIR,
    MissingSharedStorageError,
    generate_work_path,
)
from haulbook.sources.storage import replace_file, resolve_task_file_system
from haulbook.sources.stored import PartitionedTable, UpsertTable
from haulbook.sources.tables import SCHEMAS
from tests import spreadsheets as naive
from tests.scenario import shipment
from tests.support import assert_rows, create_df, read_rows

SCHEMA = "k bigint, v string"
JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def get_file_mtimes(folder, pattern="*"):
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in folder.rglob(pattern)
        if path.is_file()
    }
    assert mtimes
    return mtimes


def session(conf, master="yarn"):
    sc = SimpleNamespace(getCheckpointDir=str, master=master)
    return SimpleNamespace(conf=conf, sparkContext=sc)


@pytest.mark.parametrize(
    "warehouse", ["file:/home/clerk/spark-warehouse", "/warehouse"]
)
def test_work_path_requires_shared_storage_on_cluster(warehouse):
    conf = {"spark.sql.warehouse.dir": warehouse}
    assert generate_work_path(session(conf, "local[8]"), "x").startswith(warehouse)
    with pytest.raises(MissingSharedStorageError, match=CHECKPOINT_DIR):
        generate_work_path(session(conf), "x")


def test_work_path_prefers_checkpoint_dir_over_warehouse():
    warehouse_conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    checkpoint_conf = warehouse_conf | {CHECKPOINT_DIR: "hdfs:///work/"}
    assert generate_work_path(session(checkpoint_conf), "x").startswith(
        "hdfs:///work/haulbook/x-"
    )
    assert generate_work_path(session(warehouse_conf), "x").startswith(
        "hdfs:///warehouse/"
    )


def test_remote_path_supports_spaces_and_accents():
    file_system, folder = resolve_task_file_system(
        "mock://store/faturas/março 2025/100% #1"
    )
    with replace_file(file_system, f"{folder}/a.xlsx") as stream:
        stream.write(b"done")
    assert (
        file_system.open_input_file("faturas/março 2025/100% #1/a.xlsx").read()
        == b"done"
    )


def test_upsert_applies_changes_and_skips_replayed_batch(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, SCHEMA, ["k"], F.col("k"))
    assert table.read().count() == 0
    initial_rows = [(1, "a"), (2, "b"), (3, "c"), (None, "d")]
    table.upsert(create_df(spark, SCHEMA, initial_rows), 0)
    table.upsert(
        create_df(spark, SCHEMA, [(1, None), (4, "e")]),
        1,
        create_df(spark, SCHEMA, initial_rows[:2]),
    )
    table.upsert(create_df(spark, SCHEMA, [(1, "replayed")]), 1)
    assert_rows(table.read(), [(1, None), (3, "c"), (4, "e"), (None, "d")])
    assert_rows(
        table.rows_for(create_df(spark, SCHEMA, initial_rows[1:3] * 2), "k"), [(3, "c")]
    )


def test_delete_between_batches_does_not_consume_batch_id(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, SCHEMA, ["k"], F.col("k"))
    table.upsert(create_df(spark, SCHEMA, [(1, "a"), (None, "b")]), 0)
    table.remove(create_df(spark, SCHEMA, [(1, None)]))
    table.upsert(create_df(spark, SCHEMA, [(1, "replayed")]), 0)
    table.upsert(create_df(spark, SCHEMA, [(None, "next")]), 1)
    assert_rows(table.read(), [(None, "next")])


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def open_table(num_partitions):
        return UpsertTable(
            spark, tmp_path, SCHEMA, ["k"], F.floor(F.col("k") / 100), num_partitions
        )

    initial_values = dict.fromkeys(range(401), "first")
    open_table(7).upsert(create_df(spark, SCHEMA, initial_values.items()))
    initial_mtimes = get_file_mtimes(tmp_path, "*.parquet")
    deletes_df = create_df(spark, SCHEMA, [(101, None), (400, None)])
    open_table(2).upsert(create_df(spark, SCHEMA, [(100, "new")]), remove=deletes_df)

    expected = [
        row
        for row in (initial_values | {100: "new"}).items()
        if row[0] not in (101, 400)
    ]
    assert_rows(open_table(3).read(), expected)
    changed_files = (
        get_file_mtimes(tmp_path, "*.parquet").items() - initial_mtimes.items()
    )
    rewritten_keys = [
        key for path, _ in changed_files for key in pq.read_table(path)["k"].to_pylist()
    ]
    assert sorted(rewritten_keys) == [100, *range(102, 200)]


def test_failed_upsert_commits_nothing(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, SCHEMA, ["k"], F.col("k"))
    df = spark.range(5).select(F.col("id").alias("k"), F.lit("v").alias("v"))
    with pytest.raises(PySparkException):
        table.upsert(
            df.withColumn("v", F.assert_true(F.col("k") < 4).cast("string")), 0
        )
    table.upsert(df.filter("k = 0"), 0)
    assert_rows(table.read(), [(0, "v")])


def test_partitions_are_replaced_atomically(spark, tmp_path, capsys):
    table = PartitionedTable(spark, tmp_path, SCHEMA, "k")
    initial_rows = [(1, "a"), (2, "b"), (3, "c")]
    table.replace(create_df(spark, SCHEMA, initial_rows))
    failing_df = spark.range(3).selectExpr(
        "id AS k", "string(assert_true(id < 2)) AS v"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, [3])
    snapshot_df = table.read()
    table.replace(create_df(spark, SCHEMA, [(1, "new")]), [2])
    assert_rows(table.read(), [(1, "new"), (3, "c")])
    assert_rows(snapshot_df, initial_rows)
    table.read().filter("k = 3").explain("formatted")
    assert "PartitionFilters: [isnotnull(k" in capsys.readouterr().out


def make_report_file(folder, name, day, *rows):
    header = ["nr_cnpj_filial", "nr_cte", "equipamento_tracao"]
    return naive.file(
        folder, f"CONSULTA {name}.xlsx", naive.workbook(header, *rows), day
    )


def test_history_keeps_each_waybill_from_its_latest_file(spark, data_root, tmp_path):
    files = [
        make_report_file(
            "b",
            "old",
            1,
            ["B", 1, "x"],
            ["B", 1, "y"],
            ["B", 1, "y"],
            ["B", 2, "omitted later"],
        ),
        make_report_file(
            "b",
            "new",
            2,
            ["B", "1.0", "tie"],
            ["B", 3, "same"],
            ["B", 3, "same"],
            ["B", "?"],
        ),
        make_report_file(
            "c", "older", 1, ["B", 3, "delivered early"], ["C", 1, "other branch"]
        ),
        make_report_file("a", "new", 2, [None, 1], ["B", 1, "wins the tie"]),
        *read_rows(data_root / "sf0.01", "pasta_arquivo"),
    ]
    batches = [
        create_df(spark, SCHEMAS["pasta_arquivo"], batch)
        for batch in (files[::2], files[1::2])
    ]
    history = WaybillHistory(spark, tmp_path)
    for batch_df in batches:
        history.merge(batch_df)
    assert_rows(history.read(), naive.history(files))
    assert history.without_waybill.read().filter("pasta IN ('a', 'b')").count() == 2

    mtimes_before_replay = get_file_mtimes(tmp_path)
    history.merge(batches[0])
    assert get_file_mtimes(tmp_path) == mtimes_before_replay


def test_newer_file_version_replaces_older_version_in_history(spark, tmp_path):
    other_file = make_report_file("a", "other", 1, ["B", 1, "comes back"])
    old_version = make_report_file(
        "a", "same", 2, ["B", 1, "x"], ["B", 2, "x"], ["B", 3, "x"], ["B", None, "x"]
    )
    new_version = make_report_file("a", "same", 3, ["B", 2, "edited"])
    history = WaybillHistory(spark, tmp_path)
    for batch in ([other_file, old_version], [new_version], [old_version]):
        history.merge(create_df(spark, SCHEMAS["pasta_arquivo"], batch))
    assert_rows(
        history.read().select(
            "nome", "linha", "nr_cte", "equipamento_tracao", "versions"
        ),
        [
            (other_file["nome"], 2, 1, "comes back", 1),
            (new_version["nome"], 2, 2, "edited", 1),
        ],
    )
    assert history.without_waybill.read().isEmpty()
