"""Test that approximate aggregates are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from haulbook.plans import estimates, estimates_sql
from tests.support import run_sql, collect_tuples


@pytest.fixture(params=["sample", "dirty", "empty"])
def source(request, data_root, dirty_dir, empty_dir):
    return {"sample": data_root / "sf0.1", "dirty": dirty_dir, "empty": empty_dir}[
        request.param
    ]


def test_approx_distinct_counts_within_tolerance(spark, source):
    exact = {
        row[:2]: row[2:]
        for row in collect_tuples(run_sql(source, estimates_sql.DISTINCT_TRIPS_PLATES))
    }
    approx_rows = collect_tuples(estimates.approx_distinct_trips_plates(spark, source))
    assert len(approx_rows) == len(exact)
    for branch, month, shipment_count, *approx_counts in approx_rows:
        assert shipment_count == exact[branch, month][0]
        for approx_count, exact_count in zip(approx_counts, exact[branch, month][1:]):
            assert abs(approx_count - exact_count) <= 0.04 * exact_count


def test_approx_quantiles_within_rank_tolerance(spark, source):
    exact = {
        row[:2]: row[2]
        for row in collect_tuples(run_sql(source, estimates_sql.SORTED_CHARGE_AMOUNTS))
    }
    approx_rows = collect_tuples(estimates.approx_charge_quantiles(spark, source))
    assert len(approx_rows) == len(exact)
    for business_line, charge_code, count, *approx_values in approx_rows:
        amounts = exact[business_line, charge_code]
        assert count == len(amounts) and approx_values == sorted(approx_values)
        for quantile, value in zip((0.5, 0.9, 0.99), approx_values):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
