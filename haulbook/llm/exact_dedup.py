"""Exact deduplication by assigning every text a collision-free integer ID.

Each text is split into fixed-size blocks. The distinct blocks are sorted and assigned IDs by
position. Adjacent IDs are then paired and assigned new IDs in the same way, level by level, until
one ID remains (Karp, Miller and Rosenberg, "Rapid identification of repeated patterns in strings,
trees and arrays", 1972). Two texts end at the same level with the same ID if and only if they are
equal. Only DataFrame functions are used, and no shuffled row is longer than a block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.expressions import let, to_valid_text
from haulbook.operators.joins import broadcast_if_small, lookup
from haulbook.operators.keys import build_key_sets
from haulbook.operators.rows import union_by_name
from haulbook.session import condense, materialize

BLOCK_BYTES = 1024

# Sentinel paired with the last ID of an odd-length sequence. Real IDs are never negative.
_NULL_BLOCK_ID = -1


def group_exact_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    keep: Callable[[Column], Column] = F.max,
    carry: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group rows by text and return each row's ``key``, ``keep_id``, ``group_size`` and ``kept`` flag.

    Texts are compared byte by byte, so normalize them first. ``keep`` is the aggregate function
    that selects the key to retain. Columns in ``carry`` are passed through, and others are ignored.

    A null text equals the empty string, and each doubling of the longest text adds one level.
    Exactly one row per group is kept, even if several share the selected key. A null key is
    selected only if the group has no non-null key. An empty input returns no rows.
    """
    text_ids = assign_text_ids(docs, [key, *carry], text=text, block_bytes=block_bytes)
    key_col = F.col("fields")[key]
    groups = text_ids.groupBy("level", "name").agg(
        keep(F.when(key_col.isNotNull(), F.struct(key_col.alias("key"), "row"))).alias(
            "winner"
        ),
        F.min("row").alias("any_row"),
        F.count("*").alias("group_size"),
    )
    result_cols = {
        "keep_id": F.col("winner.key"),
        "group_size": F.col("group_size"),
        "kept": F.col("row") == F.coalesce("winner.row", "any_row"),
    }
    passthrough_cols = {
        name: F.col("fields")[name] for name in carry if name not in result_cols
    }
    columns = {key: key_col} | result_cols | passthrough_cols
    joined = lookup(text_ids, groups, ["level", "name"], "inner")
    return joined.select(*[value.alias(name) for name, value in columns.items()])


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    keep: Callable[[Column], Column] = F.max,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return the rows kept by :func:`group_exact_duplicates`, with all columns unchanged.

    Texts are compared after applying ``normalise``. Nulls, ties, long texts and empty input are
    handled as in that function. Rows are first materialized with unique IDs, so that even identical
    rows can be distinguished, and the duplicates are then filtered out by ID. The filter shuffles
    few of the retained texts.
    """
    row_id = F.monotonically_increasing_id().alias("number")
    materialized = materialize(docs.select(F.struct("*").alias("row"), row_id))
    row = F.col("row")
    normalized = materialized.select(
        "number", row[key], normalise(to_valid_text(row[text]))
    )
    groups = group_exact_duplicates(
        normalized.toDF("number", "doc_id", "text"), keep=keep, carry=["number"]
    )
    [duplicate_ids] = build_key_sets(
        materialize(groups.filter("NOT kept").select("number")), "number"
    )
    return duplicate_ids.exclude(materialized, "number").select("row.*")


def assign_text_ids(
    docs: DataFrame,
    fields: Sequence[str],
    *,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    shelf_of: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return each row's ID (``row``), ``fields`` struct and text ID (``level`` and ``name``).

    Text IDs are comparable only within a single call. ``shelf_of`` is the hash function that
    distributes blocks across tasks. It does not affect which texts share an ID.
    """
    if block_bytes < 1:
        raise ValueError("a block must hold at least one byte")
    df = docs.select(
        F.struct(*fields).alias("fields"), to_valid_text(text).alias("text")
    )
    block_ids = _assign_block_ids(df, block_bytes, shelf_of)
    max_blocks = block_ids.agg(F.max("length")).first()[0] or 1

    levels = [block_ids.select("row", "position", "length", "name")]
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(condense(_merge_adjacent_ids(levels[-1].filter("length > 1"))))
    roots = (
        level_ids.filter("length = 1").select(
            "row", F.lit(level).alias("level"), "name"
        )
        for level, level_ids in enumerate(levels)
    )
    return (
        block_ids.filter("position = 0")
        .select("row", "fields")
        .join(union_by_name(*roots), "row")
    )


def _assign_block_ids(
    df: DataFrame, block_bytes: int, shelf_of: Callable[[Column], Column]
) -> DataFrame:
    """Return the block ID (``name``) per ``row`` and ``position``, with the block count (``length``).

    Only distinct blocks are shuffled, and only once. They are sorted by hash (``shelf``) and then
    by content. Blocks without a hash collision look up their ID using the hash alone as the join
    key. Colliding blocks are also joined on their bytes.
    """

    def split_into_blocks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(block_bytes)
        )
        return F.transform(
            starts, lambda start: F.substring(data, start, F.lit(block_bytes))
        )

    blocks = (
        df.withColumn("blocks", let(F.col("text").cast("binary"), split_into_blocks))
        .withColumns(
            {"row": F.monotonically_increasing_id(), "length": F.size("blocks")}
        )
        .select(
            "row",
            "fields",
            "length",
            F.posexplode_outer("blocks").alias("position", "block"),
        )
        .withColumn("shelf", shelf_of(F.col("block")))
    )
    distinct_blocks = (
        blocks.groupBy("shelf")
        .agg(F.collect_set("block").alias("blocks"))
        .select(
            "shelf",
            (F.size("blocks") > 1).alias("shared"),
            F.explode("blocks").alias("block"),
        )
        .select("shelf", F.when(F.col("shared"), F.col("block")).alias("block"))
    )
    block_ids = materialize(_assign_ordered_ids(distinct_blocks))
    collisions = block_ids.dropna(subset="block").withColumnRenamed(
        "name", "name_by_bytes"
    )
    occurrences = materialize(
        blocks.join(broadcast_if_small(collisions), ["shelf", "block"], "left")
        .withColumn("fields", F.when(F.col("position") == 0, F.col("fields")))
        .drop("block")
    )
    joined = lookup(
        occurrences, block_ids.filter(F.isnull("block")).drop("block"), "shelf"
    )
    block_id = F.coalesce("name", "name_by_bytes").alias("name")
    return materialize(joined.select("row", "fields", "position", "length", block_id))


def _merge_adjacent_ids(level_ids: DataFrame) -> DataFrame:
    """Build the next level by replacing each pair of adjacent IDs with a single ID."""
    is_left = F.col("position") % 2 == 0
    pairs = level_ids.groupBy(
        "row",
        F.shiftright("position", 1).alias("position"),
        F.shiftright(F.col("length") + 1, 1).alias("length"),
    ).agg(
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.max(F.when(~is_left, F.col("name")).otherwise(_NULL_BLOCK_ID)).alias("right"),
    )
    pair_ids = _assign_ordered_ids(pairs.select("left", "right").distinct())
    return lookup(pairs, pair_ids, ["left", "right"]).drop("left", "right")


def _assign_ordered_ids(distinct_df: DataFrame) -> DataFrame:
    """Assign row IDs by sort position. The order is total, so task retries produce the same IDs."""
    sorted_df = distinct_df.sortWithinPartitions(*distinct_df.columns)
    return sorted_df.withColumn("name", F.monotonically_increasing_id())
