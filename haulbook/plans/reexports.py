"""Change detection for waybills across consecutive exports of the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.conventions import REPORT_HEADER
from haulbook.functions.identifiers import whole_number
from haulbook.operators.joins import lookup, semi_join, anti_join
from haulbook.operators.ordered import with_preceding_aggregates, with_row_number
from haulbook.plans.history import WAYBILL_KEY
from haulbook.plans.sheets import read_report_sheets
from haulbook.session import materialize
from haulbook.sources.files import FILE_KEY
from haulbook.sources.tables import Source, open_tables
from haulbook.sources.workbooks import (
    cell,
    is_data_row,
    missing_columns,
    normalized_cell,
)

COMPARED_COLUMNS = tuple(title for title in REPORT_HEADER if title not in WAYBILL_KEY)

# Matches the file extension and the optional " (n)" suffix added by a repeated download.
_COPY_SUFFIX_PATTERN = r"(?: \([0-9]+\))?\.xlsx?\z"


def workbook_reexport_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the values that changed since the previous export, per waybill, export and column.

    A waybill's exports are the files that contain it, plus files with the same base name in the
    same folder, so a waybill that appears in or disappears from a re-export is reported as
    ``added`` or ``removed``. Only consecutive exports are compared, and only on shared columns.
    """
    has_key_columns = F.size(missing_columns(WAYBILL_KEY)) == 0
    sheets = materialize(
        read_report_sheets(open_tables(spark, source).files).filter(has_key_columns)
    )
    exports = _sequence_exports(sheets.filter(~is_data_row()))
    snapshots = _collect_waybill_values(sheets.filter(is_data_row()))
    snapshots = materialize(
        lookup(snapshots, exports.select(*FILE_KEY, "turn"), FILE_KEY, "inner")
    )

    pairs = _pair_consecutive_exports(snapshots.select(*WAYBILL_KEY, "turn"), exports)
    for side, seq_column in (("old", "previous"), ("new", "turn")):
        export = F.struct(*FILE_KEY, "header").alias(side)
        join_key = F.col("turn").alias(seq_column)
        value_lists = F.col("lists").alias(f"{side}_lists")
        pairs = lookup(pairs, exports.select(join_key, export), seq_column, "inner")
        pairs = lookup(
            pairs,
            snapshots.select(*WAYBILL_KEY, join_key, value_lists),
            [*WAYBILL_KEY, seq_column],
        )

    pairs = pairs.filter(~F.col("old_lists").eqNullSafe(F.col("new_lists")))
    exploded = pairs.select(
        "*", F.posexplode(F.lit(list(COMPARED_COLUMNS))).alias("at", "column_name")
    )
    old, new = (
        F.coalesce(F.get(f"{side}_lists", "at"), F.array()) for side in ("old", "new")
    )
    is_shared_column = F.array_contains(
        F.array_intersect("old.header", "new.header"), F.col("column_name")
    )
    change_type = F.when(F.size(old) == 0, "added").when(F.size(new) == 0, "removed")
    return exploded.filter((old != new) & is_shared_column).select(
        *WAYBILL_KEY,
        "new.pasta",
        "new.nome",
        "column_name",
        *[F.col(f"old.{name}").alias(f"old_{name}") for name in FILE_KEY],
        change_type.otherwise("changed").alias("change"),
        old.alias("old_values"),
        new.alias("new_values"),
    )


def _sequence_exports(headers: DataFrame) -> DataFrame:
    """Order the files by modification time and link each to the previous one in its family.

    ``turn`` is the file's sequence number, ``family`` is its folder and base name, and
    ``previous`` is the sequence number of the preceding file in that family.
    """
    family = F.struct(
        "pasta", F.regexp_replace("nome", _COPY_SUFFIX_PATTERN, "").alias("stem")
    )
    files = headers.select(*FILE_KEY, "modificado_em", "header", family.alias("family"))
    numbered = with_row_number(
        files, ["modificado_em", F.desc("pasta"), F.desc("nome")], "turn"
    )
    return materialize(
        with_preceding_aggregates(
            numbered, ["turn"], ["family"], maxima={"previous": "turn"}
        )
    )


def _collect_waybill_values(data_rows: DataFrame) -> DataFrame:
    """Collect the sorted values of each compared column into ``lists``, per file and waybill.

    The lists are bounded by the size of one sheet, so collecting them is safe.
    """
    branch_column, number_column = WAYBILL_KEY
    key_columns = cell(branch_column).alias(branch_column), whole_number(
        cell(number_column)
    ).alias(number_column)
    cell_values = F.transform(
        F.lit(list(COMPARED_COLUMNS)),
        lambda name: F.nvl(normalized_cell(name), F.lit("")),
    )
    grouped = (
        data_rows.select(*FILE_KEY, *key_columns, cell_values.alias("texts"))
        .dropna(subset=list(WAYBILL_KEY))
        .groupBy(*FILE_KEY, *WAYBILL_KEY)
        .agg(F.collect_list("texts").alias("rows"))
    )

    def get_sorted_values(_: Column, index: Column) -> Column:
        return F.sort_array(F.transform("rows", lambda row: row[index]))

    return grouped.withColumn(
        "lists", F.transform(F.col("rows")[0], get_sorted_values)
    ).drop("rows")


def _pair_consecutive_exports(snapshots: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the consecutive export pairs (``previous``, ``turn``) to compare for each waybill.

    Nearly all waybills appear in a single file family, whose sequence already gives the adjacent
    exports. Only waybills that span several families need those files merged into a new sequence.
    """
    sequence = exports.select("family", "previous", "turn")
    families = (
        lookup(snapshots, sequence, "turn", "inner")
        .select(*WAYBILL_KEY, "family")
        .distinct()
    )
    multi_family = materialize(
        families.groupBy(*WAYBILL_KEY).count().filter(F.col("count") > 1)
    )

    single_family = anti_join(snapshots, multi_family, *WAYBILL_KEY)
    previous_pairs = lookup(single_family, sequence, "turn", "inner")
    next_pairs = lookup(
        single_family.withColumnRenamed("turn", "previous"),
        sequence,
        "previous",
        "inner",
    )
    merged = lookup(
        semi_join(families, multi_family, *WAYBILL_KEY),
        sequence.drop("previous"),
        "family",
        "inner",
    )
    multi_family_pairs = with_preceding_aggregates(
        merged, ["turn"], WAYBILL_KEY, maxima={"previous": "turn"}
    )
    pairs = previous_pairs.unionByName(next_pairs).unionByName(multi_family_pairs)
    return pairs.select(*WAYBILL_KEY, "previous", "turn").dropna().distinct()
