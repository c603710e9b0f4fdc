"""Many-to-many joins that use salting to distribute large per-key products across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.operators.joins import broadcast_if_small, lookup
from haulbook.operators.skew import SALT_COLUMN, find_heavy_hitters, with_salt
from haulbook.session import materialize, estimate_task_count

# Keys with more combinations than this are split across multiple tasks.
UNSPLIT_COMBINATIONS = 1024

# Target number of rows from each side per tile in a many-to-many join.
TILE_ROWS = 128

# Once a single key has this many tiles per task, tiles grow beyond TILE_ROWS instead.
TILES_PER_TASK = 16


def combinations(
    parents: DataFrame,
    items: DataFrame,
    key: str,
    axes: Sequence[str],
    split_threshold: int = UNSPLIT_COMBINATIONS,
) -> DataFrame:
    """Return the Cartesian product of each parent's items, taking one item per axis.

    ``items`` must be distinct rows with the parent ``key``, an ``axis`` (an index into ``axes``)
    and any other columns. The result has the key and one struct column per axis, holding the item
    or null if the parent has none on that axis. This is equivalent to one outer join per axis,
    with the same row fan-out.

    A key with many combinations is partitioned into a grid (Afrati and Ullman, "Optimizing joins in
    a map-reduce environment", 2010), where an axis with n items has sqrt(n) buckets. Each item is
    replicated to every cell of its bucket, and each cell computes its local product. This limits
    arrays to about sqrt(n) items and distributes the cells of a hot key across all tasks.
    """
    item = F.struct(*items.drop(key).columns).alias("item")
    replicated = _replicate_to_cells(
        lookup(items, _build_salt_grids(items, key, len(axes), split_threshold), key)
    )
    cells = (
        replicated.select(key, "cell", "used_axes", item)
        .unionByName(
            parents.select(key, F.lit(0).alias("cell")), allowMissingColumns=True
        )
        .repartition(estimate_task_count(items), key, "cell")
        .groupBy(key, "cell")
        .agg(
            F.collect_list("item").alias("items"), F.max("used_axes").alias("used_axes")
        )
    )
    # Hashing can leave a bucket empty. Its cells must produce no rows rather than a null item.
    has_all_axes = F.size(F.array_distinct("items.axis")) == F.col("used_axes")
    combined = cells.filter(F.isnull("used_axes") | has_all_axes).select(
        key,
        *[_filter_items_by_axis(index).alias(name) for index, name in enumerate(axes)],
    )
    for name in axes:
        combined = combined.withColumn(name, F.explode_outer(name))
    return combined


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    parents: DataFrame | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Inner join two DataFrames that may both have hot keys, including duplicate rows.

    Adaptive query execution (AQE) sees a join's input size but not its fan-out, so a sketch detects
    the hot keys first. Their rows are salted into buckets on each side, and each pair of buckets is
    joined in its own tile. All other keys use a single tile. ``parents``, which must be unique on
    the key, is joined in the same step.

    Each side is scanned twice, once for keys and once for rows, and shuffled once. A side that is
    not a direct Parquet scan is materialized first. Materialized tables are written under
    ``folder``, if given.
    """
    sides = {"_left": with_salt(left, folder), "_right": with_salt(right, folder)}
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_counts = broadcast_if_small(
        materialize(
            _compute_split_counts(sides, key, TILES_PER_TASK * num_partitions), folder
        )
    )

    def replicate_to_tiles(df: DataFrame, side: str | None = None) -> DataFrame:
        with_splits = lookup(df.dropna(subset=key), split_counts, key).fillna(
            1, list(sides)
        )
        left_splits, right_splits = map(F.col, sides)
        first_tile, step, num_tiles = {
            "_left": (
                F.pmod(SALT_COLUMN, left_splits) * right_splits,
                F.lit(1),
                right_splits,
            ),
            "_right": (F.pmod(SALT_COLUMN, right_splits), right_splits, left_splits),
            None: (F.lit(0), F.lit(1), left_splits * right_splits),
        }[side]
        tiles = F.sequence(first_tile, first_tile + (num_tiles - 1) * step, step)
        replicated = with_splits.withColumn("_tile", F.explode(tiles)).drop(
            SALT_COLUMN, *sides
        )
        return replicated.repartition(num_partitions, key, "_tile").hint("merge")

    joined = replicate_to_tiles(sides["_right"], "_right")
    if parents is not None:
        joined = joined.join(replicate_to_tiles(parents), [key, "_tile"])
    return (
        replicate_to_tiles(sides["_left"], "_left")
        .join(joined, [key, "_tile"])
        .drop("_tile")
    )


def _compute_split_counts(
    sides: dict[str, DataFrame], key: str, max_tiles: int
) -> DataFrame:
    """Return the number of salt buckets on each side for keys that need more than one tile."""
    left, right = (
        df.select(key, F.lit(name).alias("_side")) for name, df in sides.items()
    )
    hot_keys = find_heavy_hitters(left.union(right), key, ["_side"]).filter(
        F.col("estimate") > TILE_ROWS
    )
    target_splits = F.ceil(F.col("estimate") / TILE_ROWS)
    splits = [
        F.max(F.when(F.col("_side") == name, target_splits).otherwise(1))
        for name in sides
    ]
    scale_factor = F.greatest(F.sqrt(splits[0] / max_tiles * splits[1]), F.lit(1))
    capped_splits = (
        F.least(F.ceil(count / scale_factor), F.lit(max_tiles)) for count in splits
    )
    return hot_keys.groupBy(key).agg(
        *[count.alias(name) for count, name in zip(capped_splits, sides)]
    )


def _build_salt_grids(
    items: DataFrame, key: str, num_axes: int, split_threshold: int
) -> DataFrame:
    """Return each hot key's per-axis bucket counts (``parts``) and grid ``strides``."""
    axis_sizes = F.array(
        *[F.count_if(F.expr(f"axis = {index}")) for index in range(num_axes)]
    )
    strides_sql = "aggregate(parts, array(1L), (so_far, n) -> so_far || array(array_max(so_far) * n))"
    return (
        items.groupBy(key)
        .agg(axis_sizes.alias("sizes"))
        .filter(
            f"aggregate(sizes, 1D, (product, n) -> product * greatest(n, 1)) > {split_threshold}"
        )
        .selectExpr(
            key,
            "size(array_remove(sizes, 0L)) AS used_axes",
            "transform(sizes, n -> greatest(floor(sqrt(n)), 1)) AS parts",
        )
        .withColumn("strides", F.expr(strides_sql))
    )


def _replicate_to_cells(items: DataFrame) -> DataFrame:
    """Replicate each item to its grid cells; items of a key without a grid go to cell 0.

    A cell ID is a mixed-radix number with one digit per axis. An item's hash fixes the digit for
    its own axis, and ``rest`` enumerates all values of the lower and higher digits.
    """
    item_hash = F.xxhash64(*items.drop("used_axes", "parts", "strides").columns)
    axis_offset = F.pmod(item_hash, F.expr("parts[axis]")) * F.expr("strides[axis]")
    other_axes_offset = F.expr(
        "rest % strides[axis] + (rest div strides[axis]) * strides[axis + 1]"
    )
    replica_ids = F.expr(
        "sequence(0, coalesce(array_max(strides) div parts[axis], 1) - 1)"
    )
    replicated = items.withColumn("rest", F.explode(replica_ids))
    return replicated.withColumn("cell", F.zeroifnull(axis_offset + other_axes_offset))


def _filter_items_by_axis(index: int) -> Column:
    return F.expr(f"filter(items, item -> item.axis = {index})")
