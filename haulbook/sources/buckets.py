"""Bucketed tables, which are shuffled once at write time so that later joins need no shuffle.

Plain bucketing would put all rows of a hot key into one bucket, and Spark cannot split a bucket.
Hot keys are therefore salted, and tables are bucketed by key and salt (the ``lane`` column). The
other side of the join is replicated once per salt value.

Filter keys can be salted and repartitioned to match the buckets in the same way. However many keys
there are, the filter then does not shuffle the bucketed table.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.joins import broadcast_if_small, lookup
from haulbook.operators.keys import KeySet
from haulbook.operators.rows import union_by_name
from haulbook.operators.skew import SALT_COLUMN, with_salt
from haulbook.session import materialize, small_task_count, small_tasks, write_table
from haulbook.sources.exports import current_exports, new_export, publish_export
from haulbook.sources.storage import HadoopFolder, scratch_folder
from haulbook.sources.tables import TABLE_KEYS, SCHEMAS, Tables

ROWS_PER_LANE = 100_000

_SHIPMENTS = "processo"
_LEGS = "processo_rodoviario"
_LAYOUT_FILE = "layout.json"
_HOT_KEYS_SCHEMA = "_hot bigint, lanes int"


class KeySalting:
    """Computes the salt count of each hot key in ``df`` (``hot``) and the salted rows (``dealt``)."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        buckets: int,
        rows_per_lane: int,
        folder: str,
    ):
        df = with_salt(df, folder)
        # Cap at a few salts per bucket; more would only add replication on the other join side.
        salt_count = F.least(
            F.ceil(F.count("*") / rows_per_lane), F.lit(8 * buckets)
        ).cast("int")
        salt_counts_df = df.groupBy(F.xxhash64(*keys).alias("_hot")).agg(
            salt_count.alias("lanes")
        )
        self.hot = broadcast_if_small(
            materialize(salt_counts_df.filter("lanes > 1"), folder)
        )
        salt = F.pmod(SALT_COLUMN, "lanes").cast("int")
        self.dealt = (
            _with_salt_counts(df, keys, self.hot)
            .withColumn("lane", salt)
            .drop(SALT_COLUMN, "lanes")
        )

    def copied(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row per salt value (``lane``) of its key, with the salt count (``lanes``)."""
        return _replicate_across_salts(df, keys, self.hot)


class BucketedTables(Tables):
    """Reads the snapshot written by :func:`bucket_sources`, and other tables from ``source_tables``.

    Every job gives the same results as on the source tables at the time of the snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str, source_tables: Tables):
        if not (exports := current_exports(spark, folder).get("buckets")):
            raise FileNotFoundError(f"{folder} holds no bucketed tables")
        self._spark = spark
        self._root = f"{folder}/{exports[0]}"
        self._others = source_tables
        layout = json.loads(HadoopFolder(spark, self._root).read_text(_LAYOUT_FILE))
        self.buckets = layout["buckets"]
        self.names = [_SHIPMENTS, *layout["tables"]]

        def read_table(name: str, key: str, salt_ddl: str) -> DataFrame:
            path = f"{self._root}/{name}"
            schema = f"{SCHEMAS[name]}, {salt_ddl}"
            return read_bucketed(spark, path, schema, [key, "lane"], self.buckets)

        shipments_df = read_table(_SHIPMENTS, "id", "lanes int, lane int")
        salted_dfs = {
            name: read_table(name, TABLE_KEYS[name], "lane int")
            for name in layout["tables"]
        }
        self._laned = Tables.of(processo=shipments_df, **salted_dfs)
        unsalted_tables = source_tables.replacing(
            processo=shipments_df.filter("lane = 0").drop("lane", "lanes"),
            **{name: df.drop("lane") for name, df in salted_dfs.items()},
        )
        super().__init__(unsalted_tables.read)

    def rows_with(self, name: str, keys: KeySet) -> DataFrame:
        """Filter a table by key, shuffling only the keys if a bucketed table would need a shuffle."""
        key = TABLE_KEYS[name]
        if name not in self.names or not keys.needs_shuffle(self.read(name), key):
            return super().rows_with(name, keys)
        hot_keys_df = self._spark.read.schema(_HOT_KEYS_SCHEMA).parquet(
            f"{self._root}/lanes/{name}"
        )
        distinct_keys_df = (
            keys.keys.toDF(key).withColumn(key, F.col(key).cast("bigint")).distinct()
        )
        salted_keys_df = _replicate_across_salts(
            distinct_keys_df, [key], broadcast_if_small(hot_keys_df)
        )
        partitioned_keys_df = salted_keys_df.repartition(
            self.buckets, key, "lane"
        ).hint("merge")
        in_range_df = self._laned.read(name).filter(keys.in_range(key))
        return in_range_df.join(partitioned_keys_df, [key, "lane"], "left_semi").select(
            *self.read(name).columns
        )

    def outdated(self) -> list[str]:
        """Return the names of bucketed tables that differ from their source, ignoring row order.

        Each side is scanned once, and only row counts and sums of row hashes are shuffled.
        """

        def hash_rows(name: str, df: DataFrame, sign: int) -> DataFrame:
            exprs = {
                "name": F.lit(name),
                "sign": F.lit(sign),
                "hash": _row_hash(df) * sign,
            }
            return df.select(*[expr.alias(column) for column, expr in exprs.items()])

        sides = (self, 1), (self._others, -1)
        hashes_df = union_by_name(
            *[
                hash_rows(n, side.read(n), sign)
                for n in self.names
                for side, sign in sides
            ]
        )
        has_changed = (F.sum("sign") != 0) | (F.sum("hash") != 0)
        return sorted(
            name
            for name, is_stale in hashes_df.groupBy("name").agg(has_changed).collect()
            if is_stale
        )

    def shipment_legs(
        self, enrich: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Left join shipments to legs with a bucketed join, scanning each table once."""
        legs_df = self._laned.legs.withColumn("_is_leg", F.lit(True))
        joined_df = self._laned.shipments.join(legs_df, ["processo_id", "lane"], "left")
        # A shipment with several salts always has legs, so drop replicas whose salt matched none.
        filtered_df = joined_df.filter(F.col("_is_leg") | (F.col("lanes") == 1))
        return enrich(filtered_df.drop("lane", "lanes", "_is_leg"))


def bucket_sources(
    tables: Tables,
    folder: str,
    buckets: int | None = None,
    rows_per_lane: int = ROWS_PER_LANE,
    *,
    for_reports: bool = False,
    if_changed: bool = False,
) -> BucketedTables:
    """Write a snapshot of shipments and legs bucketed by shipment id, and return tables that use it.

    ``buckets`` sets the join parallelism. It defaults to the session's number of shuffle
    partitions, or more if a bucket would be too large to sort. ``for_reports`` adds the other large
    tables that reports join, each bucketed by its join key. With ``if_changed``, an existing
    snapshot with the same tables and bucket count is reused if it still matches the source. A new
    snapshot replaces the previous one only once it is complete.
    """
    spark = tables.read(_LEGS).sparkSession
    table_names = list(TABLE_KEYS) if for_reports else [_LEGS]
    buckets = buckets or _estimate_bucket_count(
        spark, [tables.read(name) for name in (_SHIPMENTS, *table_names)]
    )
    if if_changed and "buckets" in current_exports(spark, folder):
        existing = BucketedTables(spark, folder, tables)
        if (existing.buckets, existing.names) == (
            buckets,
            [_SHIPMENTS, *table_names],
        ) and not existing.outdated():
            return existing

    export = new_export(spark, folder)
    root = f"{folder}/{export}/buckets"
    with scratch_folder(spark, "lanes") as scratch_dir:

        def write_salted_table(name: str) -> KeySalting:
            df, key = tables.read(name), TABLE_KEYS[name]
            with small_tasks(df):
                salting = KeySalting(df, [key], buckets, rows_per_lane, scratch_dir)
                write_table(salting.hot, f"{root}/lanes/{name}")
                write_bucketed(salting.dealt, f"{root}/{name}", [key, "lane"], buckets)
            return salting

        salting_by_table = {name: write_salted_table(name) for name in table_names}
        shipments_df = salting_by_table[_LEGS].copied(tables.read(_SHIPMENTS), ["id"])
        with small_tasks(tables.read(_SHIPMENTS)):
            write_bucketed(
                shipments_df, f"{root}/{_SHIPMENTS}", ["id", "lane"], buckets
            )
    HadoopFolder(spark, root).publish(
        _LAYOUT_FILE, json.dumps({"buckets": buckets, "tables": table_names})
    )
    publish_export(spark, folder, export, ["buckets"])
    return BucketedTables(spark, folder, tables)


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Write a new table with one sorted file per bucket, and return it as a DataFrame."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = (
            df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
        )
        writer.saveAsTable(
            table_name, "parquet", path=HadoopFolder(df.sparkSession, path).uri
        )
        return df.sparkSession.table(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Read a table written by :func:`write_bucketed` in any session, preserving its bucketing."""
    bucket_columns = ", ".join(keys)
    location = re.sub(r"['\\]", r"\\\g<0>", HadoopFolder(spark, path).uri)
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet"
            f" CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def _estimate_bucket_count(spark: SparkSession, tables: Sequence[DataFrame]) -> int:
    """Scale the bucket count with the largest table, because one task sorts a whole bucket."""
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    required_buckets = min(max(map(small_task_count, tables)), max_buckets)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), required_buckets)


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    joined_df = lookup(df.withColumn("_hot", F.xxhash64(*keys)), hot_keys_df, "_hot")
    return joined_df.fillna({"lanes": 1}).drop("_hot")


def _replicate_across_salts(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    salts = F.sequence(F.lit(0), F.col("lanes") - 1)
    return _with_salt_counts(df, keys, hot_keys_df).withColumn("lane", F.explode(salts))


def _row_hash(df: DataFrame) -> Column:
    """Hash each row to a decimal, so that sums cannot overflow.

    Null flags are hashed too, because Spark's hash functions skip nulls.
    """
    return F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(20,0)")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from the catalog. DataFrames already opened on the table,
    and its data files, remain valid after the drop.
    """
    table_name = f"haulbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
