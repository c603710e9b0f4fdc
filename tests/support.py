"""Helpers for writing small test tables and comparing results."""

import csv
import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulbook.sources.tables import SCHEMAS


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples or dicts; omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(folder, **rows_by_table):
    """Write every source table to ``folder`` as Parquet; tables without given rows are empty."""
    assert set(rows_by_table) <= set(SCHEMAS)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def read_rows(folder, table_name):
    """Read a Parquet source table as a list of dicts."""
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def read_manifest_paths(folder):
    """Return the paths listed in a folder's manifest."""
    manifest = json.loads(Path(folder, "current.json").read_text())
    return [Path(folder, path) for paths in manifest.values() for path in paths]


def read_csv(folder):
    """Read all CSV files in ``folder`` as a list of dicts."""
    contents = [path.read_text() for path in sorted(Path(folder).glob("*.csv"))]
    return [
        row
        for text in contents
        for row in csv.DictReader(text.splitlines(keepends=True))
    ]


def run_sql(folder, query):
    """Run a DuckDB query over the Parquet tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as tuples, in order, converting lists to tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [column.to_pylist() for column in table.columns]
    return [
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in zip(*columns)
    ]


def assert_rows(actual, expected):
    """Assert that the actual and expected rows match, including duplicates, in any order."""
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(
        expected if isinstance(expected, list) else collect_tuples(expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {extra[:5]}; missing: {missing[:5]}"


def assert_matches_sql(df, folder, query):
    """Assert that a DataFrame matches a query's column names, types and rows; return the row count."""
    actual = df.toArrow()
    expected = run_sql(folder, query)
    assert actual.column_names == expected.column_names
    with duckdb.connect() as connection:
        assert (
            connection.from_arrow(actual).types == connection.from_arrow(expected).types
        )
    assert_rows(actual, expected)
    return actual.num_rows


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_records_written(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_records_written(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_records_written(node.plan())
        child_total = sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node_type == "ShuffleExchangeExec":
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())
