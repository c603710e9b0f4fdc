"""Streaming jobs on the tracker feed: plates per trip, plate check results and work sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.identifiers import clean_plate, is_plate_present
from haulbook.operators.intervals import (
    to_interval,
    merge_sessions,
    build_session_fragments,
)
from haulbook.operators.joins import join_children, lookup
from haulbook.operators.keys import filter_by_keys
from haulbook.operators.reconcile import (
    check_plates,
    get_tracker_trip_records,
    with_tracker_keys,
)
from haulbook.operators.rows import first_per_key, repeat_rows, union_by_name
from haulbook.plans.lookups import with_trip_key
from haulbook.session import materialize
from haulbook.sources.stored import UpsertTable
from haulbook.sources.tables import SCHEMAS, Tables
from haulbook.streaming.job import IDS_PER_RANGE, StreamJob


class TripPlates(StreamJob):
    """Track each trip's first and last plate, by export row order, from the ``grid_viagem`` stream.

    The plates are held in Spark's aggregation state, and each micro-batch upserts the trips it
    changed. Rows whose id is not a valid trip number are each grouped separately and stored in the
    ``without_trip`` table.
    """

    output_mode = "update"
    _SCHEMA = (
        "trip_key string, first_linha bigint, first_plate string, last_linha bigint,"
        " last_plate string, row_count bigint"
    )
    _EXPORTED = ("linha", "id", "placa", "dt_registro")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._trips = UpsertTable(
            spark, f"{root}/trips", self._SCHEMA, ["trip_key"], _trip_range_partition()
        )
        row_range_partition = F.floor(F.col("linha") / IDS_PER_RANGE)
        self.without_trip = UpsertTable(
            spark,
            f"{root}/without_trip",
            SCHEMAS["grid_viagem"],
            self._EXPORTED,
            row_range_partition,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        unkeyed_row = F.when(F.isnull("trip_key"), F.struct(*self._EXPORTED)).alias(
            "stray"
        )
        return (
            with_tracker_keys(stream_df)
            .groupBy("trip_key", unkeyed_row)
            .agg(
                F.min("linha").alias("first_linha"),
                F.min_by("tracker_plate", "linha").alias("first_plate"),
                F.max("linha").alias("last_linha"),
                F.max_by("tracker_plate", "linha").alias("last_plate"),
                F.count("*").alias("row_count"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        batch_df = materialize(batch_df, scratch_dir)
        unkeyed_df = batch_df.dropna(subset="stray").select("stray.*", "row_count")
        self.without_trip.upsert(repeat_rows(unkeyed_df, "row_count"), batch_id)
        self._trips.upsert(batch_df.dropna(subset="trip_key"), batch_id)

    def read(self) -> DataFrame:
        return self._trips.read()


class StreamingPlateCheck(StreamJob):
    """Run the plate check incrementally on shipments and tracker rows arriving in any order.

    Build the input stream with :meth:`feed`. When a shipment arrives, it gets one result for each
    of its legs in ``tables`` at that time. The results are recomputed when the trip's first tracker
    row arrives or is superseded by an earlier row.
    """

    _LEG = ("trip_key", "processo_id", "plate")
    _SCHEMA = (
        "trip_key string, processo_id bigint, plate string, legs bigint, tracker_plate string,"
        " status string"
    )

    def __init__(self, spark: SparkSession, root: str, tables: Tables):
        super().__init__(spark, root)
        self._tables = tables
        trip_schema = "trip_key string, linha bigint, tracker_plate string"
        self._trips = UpsertTable(
            spark, f"{root}/trips", trip_schema, ["trip_key"], _trip_range_partition()
        )
        self._verdicts = UpsertTable(
            spark, f"{root}/verdicts", self._SCHEMA, self._LEG, _trip_range_partition()
        )

    @staticmethod
    def feed(shipments_df: DataFrame, tracker_df: DataFrame) -> DataFrame:
        """Union the ``processo`` and ``grid_viagem`` streams so that they share one checkpoint."""
        keyed_shipments_df = with_trip_key(Tables.of(processo=shipments_df).shipments)
        trip_records_df = get_tracker_trip_records(tracker_df).select(
            "trip_key", "linha", "tracker_plate"
        )
        return union_by_name(
            keyed_shipments_df.select("trip_key", "processo_id"), trip_records_df
        )

    def store(self, batch_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        batch_df = materialize(batch_df, scratch_dir)
        stored_df = self._trips.rows_for(batch_df, "trip_key")
        incoming_df = batch_df.dropna(subset="linha").select(
            *stored_df.columns, F.lit(True).alias("changed")
        )
        trips_df = materialize(
            first_per_key(union_by_name(incoming_df, stored_df), ["trip_key"], "linha"),
            scratch_dir,
        )
        changed_trips_df = trips_df.filter("changed")

        shipments_df = batch_df.dropna(subset="processo_id").select(
            "processo_id", "trip_key"
        )
        legs_df = filter_by_keys(
            self._tables.legs, "processo_id", shipments_df, "processo_id", scratch_dir
        )
        new_legs_df = (
            join_children(shipments_df, legs_df, "processo_id")
            .withColumn("plate", clean_plate("equipamento_tracao"))
            .groupBy(*self._LEG)
            .agg(F.count("*").alias("legs"))
        )
        stale_legs_df = self._verdicts.rows_for(changed_trips_df, "trip_key").select(
            *new_legs_df.columns
        )
        unchecked_df = new_legs_df.union(stale_legs_df).distinct()
        self._verdicts.upsert(
            check_plates(unchecked_df, trips_df, spread_by="processo_id"), batch_id
        )
        # Upsert the trips last, so that a replayed batch can still detect which trips it changes.
        self._trips.upsert(changed_trips_df, batch_id)

    def read(self) -> DataFrame:
        return repeat_rows(self._verdicts.read(), "legs").select(
            "processo_id",
            F.col("trip_key").cast("bigint").alias("viagem"),
            "plate",
            "tracker_plate",
            "status",
        )


class WorkSpells(StreamJob):
    """Sessionize the ``grid_viagem`` stream into periods of continuous work per truck.

    Records at most ``gap`` apart belong to the same session. A late record may bridge two stored
    sessions, which are then merged. Spark's session windows would have to drop such a record.
    """

    _SCHEMA = "plate string, first_seen timestamp_ntz, last_seen timestamp_ntz, row_count bigint"

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = timedelta(hours=72)
    ):
        super().__init__(spark, root)
        self._gap = gap
        key_cols = ["plate", "first_seen", "last_seen"]
        end_date_partition = F.unix_date(F.col("last_seen").cast("date"))
        self._spells = UpsertTable(
            spark, f"{root}/spells", self._SCHEMA, key_cols, end_date_partition
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        records_df = stream_df.select(
            clean_plate("placa").alias("plate"), "dt_registro"
        )
        return records_df.filter(is_plate_present("plate") & F.isnotnull("dt_registro"))

    def store(self, batch_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        fragments_df = materialize(
            build_session_fragments(batch_df, ["plate"], "dt_registro", self._gap),
            scratch_dir,
        )
        candidates_df = self._within_reach(fragments_df)
        sessions_df = merge_sessions(
            fragments_df.unionByName(candidates_df), ["plate"], self._gap
        )
        self._spells.upsert(sessions_df, batch_id, remove=candidates_df)

    def read(self) -> DataFrame:
        return self._spells.read()

    def _within_reach(self, fragments_df: DataFrame) -> DataFrame:
        """Return the stored sessions that the new fragments could extend, skipping older files."""
        bounds_df = fragments_df.groupBy("plate").agg(
            (F.min("first_seen") - to_interval(self._gap)).alias("since"),
            (F.max("last_seen") + to_interval(self._gap)).alias("until"),
        )
        cutoff = F.lit(bounds_df.agg(F.min("since").cast("string")).first()[0]).cast(
            "timestamp_ntz"
        )
        recent_df = self._spells.read().filter(F.col("last_seen") >= cutoff)
        overlaps = (F.col("last_seen") >= F.col("since")) & (
            F.col("first_seen") <= F.col("until")
        )
        return lookup(recent_df, bounds_df, "plate", "left_semi", where=overlaps)


def _trip_range_partition() -> Column:
    return F.floor(F.col("trip_key").try_cast("bigint") / IDS_PER_RANGE)
