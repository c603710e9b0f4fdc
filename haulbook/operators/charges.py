"""Pivot charge lines into one column per charge code."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.conventions import CHARGE_CODES
from haulbook.functions.money import total
from haulbook.operators.combinations import combinations
from haulbook.operators.joins import semi_join
from haulbook.operators.rows import repeat_rows


def reported(charges: DataFrame, codes: Mapping[int, str] = CHARGE_CODES) -> DataFrame:
    """Filter charge lines to the codes included in the report."""
    return charges.filter(F.col("comp_valor_id").isin(*codes))


def charge_sums(codes: Mapping[int, str] = CHARGE_CODES) -> list[Column]:
    """Return one sum aggregate per code, aliased to its column name and defaulting to 0."""
    return [
        total(_value_for_code(code, F.col("vl_comp"))).alias(name)
        for code, name in codes.items()
    ]


def charge_totals(
    charges: DataFrame, codes: Mapping[int, str] = CHARGE_CODES
) -> DataFrame:
    """Return one row per ``processo_id`` with reported charges, with a total for each code."""
    return reported(charges, codes).groupBy("processo_id").agg(*charge_sums(codes))


def to_charge_items(
    charges: DataFrame, codes: Mapping[int, str] = CHARGE_CODES
) -> DataFrame:
    """Convert reported charge lines to ``amount`` and ``axis``, the code's index in ``codes``."""
    axis = (F.array_position(F.lit(list(codes)), F.col("comp_valor_id")) - 1).cast(
        "int"
    )
    amount = F.col("vl_comp").alias("amount")
    return reported(charges, codes).select("processo_id", axis.alias("axis"), amount)


def pivot_charges(
    shipments: DataFrame, charges: DataFrame, codes: Mapping[int, str] = CHARGE_CODES
) -> DataFrame:
    """Return the Cartesian product of each shipment's charge lines, with one column per code.

    A code with no lines yields null. Duplicate lines are collapsed into a count before the shuffle,
    and the resulting duplicate rows are expanded only in the final step.
    """
    column_names = list(codes.values())
    items = (
        to_charge_items(charges, codes).groupBy("processo_id", "axis", "amount").count()
    )
    items = semi_join(items, shipments, "processo_id")
    combined = combinations(shipments, items, "processo_id", column_names)
    num_copies = math.prod(
        F.coalesce(f"{name}.count", F.lit(1)) for name in column_names
    )
    amounts = [F.col(f"{name}.amount").alias(name) for name in column_names]
    return repeat_rows(
        combined.select("processo_id", *amounts, num_copies.alias("copies")), "copies"
    )


def _value_for_code(code: int, value: Column) -> Column:
    return F.when(F.col("comp_valor_id") == code, value)
