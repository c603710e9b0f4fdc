"""Versioned, partitioned Parquet tables that are updated by replacing whole partitions.

Overwriting files in place loses data if the job fails midway. New partitions are therefore written
to a new folder and become visible only once a numbered manifest references them. Commits are
atomic, and data files are never deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.operators.joins import semi_join
from haulbook.session import materialize
from haulbook.sources.storage import HadoopFolder, scratch_folder

# Session config key for the number of partitions in a new UpsertTable.
PARTITIONS_SETTING = "haulbook.table.partitions"

# Manifests are grouped into subfolders of this size to keep directory listings short.
_VERSIONS_PER_GROUP = 1_000


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan."""
    return spark.createDataFrame([], schema).filter(F.lit(False))


class PartitionedTable:
    """A table partitioned by ``partition_column`` and updated by replacing whole partitions.

    A version holds only the partitions that it wrote. Its manifest maps each of the table's
    partitions to the version that holds it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_column: str
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._column = partition_column
        self._data = f"{path}/data"
        self._markers = f"{path}/versions"

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        for group in reversed(HadoopFolder(self._spark, self._markers).names()):
            if versions := self._shelf(int(group)).names():
                return int(versions[-1]) + 1
        return 0

    def partitions(self) -> dict[str, str]:
        """Return a mapping from each partition value, as a string, to its version name."""
        return self._marker()["partitions"]

    def notes(self) -> dict[str, int]:
        """Return the metadata that writers have recorded with their commits."""
        return self._marker()["notes"]

    def read(self, partition_values: Iterable | None = None) -> DataFrame:
        """Read the given partitions, or all by default, without listing or opening any others."""
        partition_versions = self.partitions()
        selected = (
            partition_versions
            if partition_values is None
            else sorted(partition_versions.keys() & set(map(str, partition_values)))
        )
        paths = [
            f"{self._folder(partition_versions[value])}/{self._column}={value}"
            for value in selected
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._data)
        return reader.parquet(*paths).select(*self._schema.names)

    def replace(
        self, df: DataFrame, partition_values: Iterable = (), **notes: int
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others in ``partition_values``.

        Rows are rebalanced, so a large partition is written by many tasks and a small one by one.
        """
        version = self.next_version()
        previous_manifest = self._marker()
        version_name = f"{version:010d}-{uuid.uuid4().hex}"
        rebalanced_df = df.select(*self._schema.names).hint("rebalance", self._column)
        rebalanced_df.write.partitionBy(self._column).parquet(
            self._folder(version_name)
        )
        replaced = set(map(str, partition_values))
        retained = {
            value: name
            for value, name in previous_manifest["partitions"].items()
            if value not in replaced
        }
        folders = HadoopFolder(self._spark, self._folder(version_name)).names()
        written = {
            folder.removeprefix(f"{self._column}="): version_name for folder in folders
        }
        manifest = {
            "partitions": retained | written,
            "notes": previous_manifest["notes"] | notes,
        }
        self._shelf(version).publish(f"{version:010d}", json.dumps(manifest))

    def _marker(self) -> dict:
        if (version := self.next_version() - 1) < 0:
            return {"partitions": {}, "notes": {}}
        return json.loads(self._shelf(version).read_text(f"{version:010d}"))

    def _shelf(self, version: int) -> HadoopFolder:
        return HadoopFolder(
            self._spark,
            f"{self._markers}/{version - version % _VERSIONS_PER_GROUP:010d}",
        )

    def _folder(self, version_name: str) -> str:
        return f"{self._data}/version={version_name}"


class UpsertTable:
    """A :class:`PartitionedTable` that supports upserts and deletes by ``key``.

    Writes are copy-on-write and rewrite only the affected partitions, so reads are plain scans.
    ``partition_expr`` is an integer expression over the key columns, such as an id range. It is
    taken modulo ``partitions``, which defaults to :data:`PARTITIONS_SETTING`, or else the number of
    shuffle partitions. The partition count is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_expr: Column,
        partitions: int | None = None,
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._key = key
        self._table = PartitionedTable(spark, path, f"{schema}, part int", "part")
        default_partitions = spark.conf.get(
            PARTITIONS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._count = self._table.notes().get(
            "partitions", partitions or int(default_partitions)
        )
        self._part = (
            F.pmod(F.zeroifnull(partition_expr), F.lit(self._count))
            .cast("int")
            .alias("part")
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._table.next_version() > 0

    def last_batch(self) -> int:
        """Return the highest committed batch id, or -1 if there is none."""
        return self._table.notes().get("batch", -1)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._table.read().drop("part")

    def rows_for(self, keys_df: DataFrame, *columns: str) -> DataFrame:
        """Return the rows matching ``keys_df`` on ``columns``, which must determine the partition."""
        if not self._table.partitions():
            return create_empty_df(self._spark, self._schema)
        pruned_df = self._table.read(self._parts_of(keys_df)).drop("part")
        return semi_join(pruned_df, keys_df.select(*columns).distinct(), *columns)

    def upsert(
        self, df: DataFrame, batch: int | None = None, remove: DataFrame | None = None
    ) -> None:
        """Delete existing rows whose keys appear in ``df`` or ``remove``, then insert ``df``.

        Key comparison is null-safe. A ``batch`` that is already committed is skipped, which makes
        streaming replays idempotent.
        """
        if batch is not None and batch <= self.last_batch():
            return
        notes = {"partitions": self._count} | (
            {} if batch is None else {"batch": batch}
        )
        cast_columns = [
            F.col(field.name).cast(field.dataType.simpleString())
            for field in self._schema
        ]
        changes_df = df.select(*cast_columns, F.lit(True).alias("_stays"))
        if not self._table.partitions():
            self._table.replace(changes_df.select("*", self._part), **notes)
            return
        if remove is not None:
            changes_df = changes_df.unionByName(
                remove.select(*self._key), allowMissingColumns=True
            )
        with scratch_folder(self._spark, "changes") as scratch_dir:
            changes_df = materialize(changes_df, scratch_dir)
            if (affected_partitions := self._parts_of(changes_df)) or batch is not None:
                keys_df = changes_df.select(*self._key).toDF(
                    *[f"_{name}" for name in self._key]
                )
                join_condition = [
                    F.col(name).eqNullSafe(F.col(f"_{name}")) for name in self._key
                ]
                unchanged_df = self._table.read(affected_partitions).join(
                    keys_df, join_condition, "left_anti"
                )
                upserts_df = changes_df.filter("_stays").select(
                    *self._schema.names, self._part
                )
                self._table.replace(
                    unchanged_df.unionByName(upserts_df), affected_partitions, **notes
                )

    def remove(self, keys_df: DataFrame) -> None:
        """Delete the rows with the given keys."""
        self.upsert(create_empty_df(self._spark, self._schema), remove=keys_df)

    def _parts_of(self, df: DataFrame) -> list[int]:
        return [
            partition for (partition,) in df.select(self._part).distinct().collect()
        ]
