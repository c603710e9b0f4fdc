"""Test that driver, task and Python worker memory usage stays bounded as the input grows."""

import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from haulbook import session
from haulbook.learning.mismatch import learn_mismatch_risk
from haulbook.plans.audit import report_to_audit
from haulbook.plans.audit_sql import REPORT_TO_AUDIT
from haulbook.plans.capacity import bucketed_billing_report
from haulbook.plans.capacity_sql import BUCKETED_BILLING_REPORT
from haulbook.plans.charges import repeated_charge_fanout
from haulbook.plans.report import billing_report, report_run_counts
from haulbook.plans.report_sql import REPORT_RUN_COUNTS
from haulbook.plans.stages.report import merged_rows
from haulbook.plans.stages.report_sql import MERGED_ROWS
from haulbook.session import materialize
from haulbook.sources import workbooks
from haulbook.sources.tables import open_tables
from haulbook.sources.workbooks import write_sheets
from tests.scenario import TABLES
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture
def many_branches(spark, make_tables):
    """Return the scenario tables with a branch table that is small on disk but large in memory."""
    tables = open_tables(spark, make_tables(**TABLES))
    extra_branches_df = spark.range(10, 500_000).select(
        "id", F.hash("id").cast("string").alias("nr_cnpj")
    )
    return tables.replacing(
        filial=materialize(tables.read("filial").union(extra_branches_df))
    )


@pytest.fixture
def broadcast_sizes(monkeypatch):
    """Record the estimated size in bytes of each table broadcast in a Parquet write's plan."""
    sizes = []
    original_parquet = DataFrameWriter.parquet

    def visit(node):
        if node.nodeName() == "BroadcastHashJoin":
            build_side = (
                node.right()
                if node.buildSide().toString() == "BuildRight"
                else node.left()
            )
            sizes.append(int(str(build_side.logicalLink().get().stats().sizeInBytes())))
        for i in range(node.children().size()):
            visit(node.children().apply(i))

    def parquet_spy(writer, *args, **kwargs):
        visit(writer._df._jdf.queryExecution().sparkPlan())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return sizes


@pytest.fixture
def batch_sizes(spark, monkeypatch, tmp_path_factory):
    """Return a function listing the byte sizes of mapInArrow input batches with a given column."""
    log_dir = tmp_path_factory.mktemp("batches")
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def map_in_arrow_spy(df, function, schema):
        def record_sizes(batches):
            for batch in batches:
                for name in batch.column_names:
                    with (log_dir / name).open("a") as log_file:
                        log_file.write(f"{batch.nbytes} ")
                yield batch

        return original_map_in_arrow(
            df, lambda batches: function(record_sizes(batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    return lambda column: list(map(int, (log_dir / column).read_text().split()))


@pytest.fixture
def run_scaled_down(spark, configure, monkeypatch, tmp_path):
    """Return a runner that simulates huge input; it returns the result and max write task count."""

    def run(job, data_dir):
        monkeypatch.setattr(session, "TASK_BYTES", 16 << 10, raising=False)
        configure(
            {
                session.JOB_FOLDER: str(tmp_path),
                "spark.sql.shuffle.partitions": "2",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            }
        )
        result_df = materialize(job(spark, data_dir))
        return result_df, max(
            len(list(table_dir.glob("*.parquet"))) for table_dir in tmp_path.iterdir()
        )

    return run


@pytest.fixture
def report_files(monkeypatch):
    """Record the file count, and therefore the task count, of each Parquet write of report rows."""
    file_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        original_parquet(writer, path)
        if {"nm_cliente", "equipamento_tracao"} <= set(writer._df.columns):
            file_counts.append(len(list(Path(path).glob("*.parquet"))))

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return file_counts


def test_workbooks_are_written_from_small_batches(
    spark, configure, batch_sizes, tmp_path
):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})
    cells_expr = "transform(sequence(1, 10), n -> md5(concat(id, '-', n))) AS cells"
    columns = "'a.xlsx' AS path", "id AS linha", cells_expr, "repeat('s', 10) AS kinds"
    write_sheets(spark.range(1, 30_000, 1, 1).selectExpr(*columns), tmp_path)
    assert max(batch_sizes("path")) < 3 << 20


def test_large_batch_is_rendered_to_xml_in_small_chunks():
    rows = [
        {"path": "a", "linha": n, "cells": ["x"] * 20, "kinds": "s" * 20}
        for n in range(9_000)
    ]
    chunks = list(workbooks._render_xml_blocks([pa.RecordBatch.from_pylist(rows)]))
    assert len(chunks) > 4 and max(chunk.nbytes for chunk in chunks) < 3 << 20


def test_shipment_labeling_parallelism_scales_with_input(
    spark, data_root, run_scaled_down
):
    expected = learn_mismatch_risk(spark, data_root / "sf0.01").toArrow()
    risks_df, num_tasks = run_scaled_down(learn_mismatch_risk, data_root / "sf0.01")
    assert num_tasks > 8
    assert_rows(risks_df, expected)


def test_xml_blocks_are_streamed_from_batches():
    rows = [
        {"path": "a", "linha": n, "cells": ["x" * 900], "kinds": "s"}
        for n in range(9_000)
    ]
    batches = list(workbooks._render_xml_blocks([pa.RecordBatch.from_pylist(rows)]))
    tracemalloc.start()
    try:
        total_size = sum(len(markup) for _, markup in workbooks._blocks(batches))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total_size > 9_000 * 900 and peak_bytes < total_size / 10


@pytest.mark.parametrize(
    "job", [billing_report, bucketed_billing_report, report_run_counts]
)
def test_zip_task_input_is_under_half_the_cell_data_size(
    spark, data_root, batch_sizes, job
):
    job(spark, data_root / "sf0.01")
    assert sum(batch_sizes("markup")) < sum(batch_sizes("cells")) / 2


def test_charge_count_parallelism_scales_with_input(spark, data_root, run_scaled_down):
    expected = repeated_charge_fanout(spark, data_root / "sf0.01").toArrow()
    fanout_df, num_tasks = run_scaled_down(repeated_charge_fanout, data_root / "sf0.01")
    assert num_tasks > 8
    assert_rows(fanout_df, expected)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (report_run_counts, REPORT_RUN_COUNTS),
        (report_to_audit, REPORT_TO_AUDIT),
        (merged_rows, MERGED_ROWS),
    ],
    ids=["workbook", "audit", "stage"],
)
def test_report_merge_parallelism_scales_with_input(
    data_root, run_scaled_down, report_files, job, statement
):
    result_df, _ = run_scaled_down(job, data_root / "sf0.01")
    assert report_files[0] > 8
    assert_matches_sql(result_df, data_root / "sf0.01", statement)


def test_bucket_count_scales_with_table_size(data_root, run_scaled_down, tmp_path):
    result_df, _ = run_scaled_down(bucketed_billing_report, data_root / "sf0.001")
    assert len(list(tmp_path.glob("buckets-*/**/buckets/processo/*.parquet"))) > 4
    assert_matches_sql(result_df, data_root / "sf0.001", BUCKETED_BILLING_REPORT)
