"""Transfer leg revenue from the billed truck to the tracked truck after plate reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.dates import in_period, truncate_to_month
from haulbook.functions.identifiers import clean_plate, is_plate_present
from haulbook.functions.money import MONEY_TYPE, TOTAL_TYPE, total
from haulbook.operators.intervals import keep_longest_periods
from haulbook.operators.joins import join_effective_periods, lookup, anti_join
from haulbook.operators.keys import filter_by_keys
from haulbook.operators.reconcile import get_first_plate_per_trip
from haulbook.operators.rows import count_where, with_pushdown_barrier
from haulbook.period import Period
from haulbook.plans.lookups import filter_shipments_with_trip
from haulbook.session import materialize, generate_work_path
from haulbook.sources.storage import scratch_folder
from haulbook.sources.stored import PartitionedTable
from haulbook.sources.tables import Source, Tables, open_tables

_SCHEMA = (
    f"month date, day date, processo_id bigint, viagem bigint, vr_total {MONEY_TYPE},"
    " plate string, from_vehicle bigint, from_line bigint,"
    " tracker_plate string, to_vehicle bigint, to_line bigint"
)


class RevenueTransfers:
    """A journal, partitioned by month, of legs driven by a truck other than the billed one.

    A leg is disputed if its plate is a mismatch and no leg of its billable shipment has the
    tracker plate. It is transferred if that plate belongs to a registered vehicle, and left
    unresolved otherwise. A plate resolves to the lowest matching vehicle ID. A vehicle's business
    line on a given date comes from the effective assignment with the latest start date, with ties
    broken by the lowest line ID.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._legs = PartitionedTable(spark, path, _SCHEMA, "month")

    def post(self, tables: Tables, period: Period | None = None) -> None:
        """Overwrite the month partitions that overlap ``period``, or all of them if it is omitted.

        Transferred and unresolved legs are overwritten in one step, so reruns are idempotent.
        """
        months = period.whole_months() if period else None
        with scratch_folder(self._spark, "transfers") as scratch_dir:
            legs_df = materialize(
                _find_disputed_legs(tables, months, scratch_dir), scratch_dir
            )
            assignments_df = materialize(
                _get_daily_vehicle_assignments(legs_df, tables), scratch_dir
            )
            for side, plate_col in {"from": "plate", "to": "tracker_plate"}.items():
                renamed_df = assignments_df.toDF(
                    plate_col, "day", f"{side}_vehicle", f"{side}_line"
                )
                legs_df = lookup(legs_df, renamed_df, [plate_col, "day"])
            existing_months = map(date.fromisoformat, self._legs.partitions())
            target_months = [
                m
                for m in existing_months
                if not months or months.start <= m <= months.end
            ]
            self._legs.replace(
                legs_df.withColumn("month", truncate_to_month("day")), target_months
            )

    def journal(self) -> DataFrame:
        """Return each transferred leg with its shipment, amount, and both vehicles and lines."""
        return self._legs.read().dropna(subset="to_vehicle")

    def set_aside(self) -> DataFrame:
        """Return the disputed legs left unresolved because no vehicle has the tracker plate."""
        return (
            self._legs.read()
            .filter(F.isnull("to_vehicle"))
            .drop("to_vehicle", "to_line")
        )

    def balances(self) -> DataFrame:
        """Aggregate transfers in and out by month, vehicle and line. Monthly ``net`` sums to 0."""
        entries = [
            F.struct(
                F.col(f"{side}_vehicle").alias("equipamento_id"),
                F.col(f"{side}_line").alias("line_id"),
                F.lit(side == "to").alias("receives"),
            )
            for side in ("from", "to")
        ]
        is_incoming = F.col("receives")
        amount = F.col("vr_total")
        return (
            self.journal()
            .select("month", amount, F.inline(F.array(*entries)))
            .groupBy("month", "equipamento_id", "line_id")
            .agg(
                *count_where(legs_out=~is_incoming, legs_in=is_incoming),
                total(F.when(~is_incoming, amount)).alias("amount_out"),
                total(F.when(is_incoming, amount)).alias("amount_in"),
            )
            .withColumn(
                "net", (F.col("amount_in") - F.col("amount_out")).cast(TOTAL_TYPE)
            )
        )


def truck_revenue_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Post all transfers to a journal in a new working directory and return monthly balances."""
    transfers = RevenueTransfers(spark, generate_work_path(spark, "transfers"))
    transfers.post(open_tables(spark, source))
    return transfers.balances()


def _find_disputed_legs(
    tables: Tables, months: Period | None, scratch_dir: str
) -> DataFrame:
    shipments_df = tables.dated_billable.filter(
        in_period("day", months) if months else F.lit(True)
    )
    tracked_df = lookup(
        filter_shipments_with_trip(shipments_df),
        get_first_plate_per_trip(tables.tracker),
        "trip_key",
        "inner",
    )
    tracked_df = materialize(
        tracked_df.select("processo_id", "day", "viagem", "tracker_plate"), scratch_dir
    )
    legs_df = tables.legs
    if months:
        legs_df = filter_by_keys(
            legs_df, "processo_id", tracked_df, "processo_id", scratch_dir
        )
    legs_df = with_pushdown_barrier(legs_df, "plate", clean_plate("equipamento_tracao"))
    legs_df = legs_df.filter(is_plate_present("plate")).drop("equipamento_tracao")
    joined_df = materialize(
        lookup(legs_df, tracked_df, "processo_id", "inner"), scratch_dir
    )
    plates_match = F.col("plate") == F.col("tracker_plate")
    return anti_join(
        joined_df.filter(~plates_match), joined_df.filter(plates_match), "processo_id"
    )


def _get_daily_vehicle_assignments(legs_df: DataFrame, tables: Tables) -> DataFrame:
    """Resolve the vehicle and line for each distinct registered plate and date in ``legs_df``."""
    plate_days_df = legs_df.select(
        F.explode(F.array("plate", "tracker_plate")).alias("plate"), "day"
    )
    vehicles_df = (
        tables.vehicles.groupBy(clean_plate("equipamento_tracao").alias("plate"))
        .agg(F.min("equipamento_id").alias("equipamento_id"))
        .filter(is_plate_present("plate"))
    )
    registered_df = lookup(plate_days_df.distinct(), vehicles_df, "plate", "inner")
    assignment_keys = ["equipamento_id", "tipo_negocio_id"]
    assignments_df = tables.assignments.dropna(subset=assignment_keys)
    assignments_df = keep_longest_periods(
        assignments_df, assignment_keys, "dt_inicio", "dt_final"
    )
    latest_line_id = F.min(F.struct(F.datediff("day", "dt_inicio"), "tipo_negocio_id"))[
        "tipo_negocio_id"
    ]
    effective_df = join_effective_periods(
        registered_df, assignments_df, "equipamento_id"
    )
    return effective_df.groupBy(*registered_df.columns).agg(
        latest_line_id.alias("line_id")
    )
