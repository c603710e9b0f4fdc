"""Test the most complex analyses against hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from haulbook.plans.charges import business_line_charges, charge_outliers
from haulbook.plans.controls import audit_review_sample, reference_integrity
from haulbook.plans.invoices import (
    customer_monthly_billing,
    invoice_report_gaps,
    uninvoiced_aging,
)
from haulbook.plans.plates import plate_mismatch_causes
from haulbook.plans.trips import missing_trip_recovery, trip_statement
from tests.scenario import REQUEST, TABLES, shipment
from tests.support import assert_rows


def test_trip_recovery_selects_latest_truck_trip_in_lookback_window(spark, make_tables):
    noon = datetime(2025, 1, 10, 12)
    lookback = timedelta(hours=168)
    epsilon = timedelta(microseconds=1)
    notes = {1: "vg - 9", 2: "VG-" + "9" * 30}
    tracker_rows = [
        ("1", "A1", noon - lookback - epsilon),
        ("2", "A1", noon - lookback),
        ("-03.0", "a 1", noon),
        ("4", "A1", noon),
        ("4", "A1", noon - epsilon),
        ("n/d", "A1", noon),
        ("5", "A1", noon + epsilon),
        ("6", "NAN", noon),
    ]
    data_dir = make_tables(
        processo=[shipment(n, str(noon), note=note) for n, note in notes.items()],
        processo_rodoviario=[(1, "a-1"), (1, "A1"), (1, "B2"), (1, "nan"), (2, "A1")],
        grid_viagem=[(row_number, *row) for row_number, row in enumerate(tracker_rows)],
    )
    expected = [(1, "A1", "3", noon, 3), (1, "B2", None, None, 0)]
    assert_rows(missing_trip_recovery(spark, data_dir), expected)


def test_plate_mismatch_is_classified_by_first_matching_cause(spark, make_tables):
    plates_by_cause = {
        "tracker_blank": ["", "ABC1234"],
        "later_tracker_row": ["ABC1235", "abc-1234"],
        "punctuation": ["ABC.1234"],
        "plate_pattern": ["ABC1C34"],
        "one_character": ["ABC1D34"],
        "other_leg": ["XYZ9876"],
        "different_truck": ["BAC1234"],
    }
    cause_by_trip = dict(enumerate(plates_by_cause, 1))
    tracker_rows = [
        (str(trip), plate)
        for trip, cause in cause_by_trip.items()
        for plate in plates_by_cause[cause]
    ]
    data_dir = make_tables(
        processo=[
            shipment(trip, "2025-01-10", note=f"VG - {trip}") for trip in cause_by_trip
        ],
        processo_rodoviario=[(trip, "ABC-1234") for trip in cause_by_trip] * 2
        + [(6, "xyz 9876")],
        grid_viagem=[(row_number, *row) for row_number, row in enumerate(tracker_rows)],
    )
    expected = [
        (trip, "ABC1234", trip, plates_by_cause[cause][0], cause)
        for trip, cause in cause_by_trip.items()
    ]
    assert_rows(plate_mismatch_causes(spark, data_dir), expected)


def test_each_leg_is_counted_once_under_latest_truck_business_line(spark, make_tables):
    month_start = date(2025, 1, 1)
    shipment_date = date(2025, 1, 10)
    data_dir = make_tables(
        processo=[
            shipment(1, str(shipment_date), 300),
            shipment(2, str(shipment_date), 0),
            shipment(3, str(shipment_date), status="03"),
        ],
        processo_rodoviario=[
            (*leg, Decimal(100)) for leg in zip((1, 1, 1, 2, 3), "AAaAA")
        ],
        processo_comp_valor_c=[
            (1, 1, Decimal(60)),
            (1, 1, Decimal(40)),
            (1, 2, Decimal("-0.05")),
            (2, 1, Decimal(50)),
        ],
        view_equipamento=[(1, "A"), (2, "A")],
        equipamento_negocio=[
            (1, 3, month_start, None),
            (1, 8, shipment_date, shipment_date),
            (2, 7, shipment_date, None),
            (2, None, shipment_date, None),
            (2, 1, shipment_date + timedelta(1), None),
        ],
    )
    assert_rows(
        business_line_charges(spark, data_dir),
        [
            (month_start, 7, None, 3, Decimal("66.66"), Decimal("-0.04"), 0, 0, 0, 0),
            (
                month_start,
                None,
                None,
                1,
                Decimal("33.33"),
                Decimal("-0.02"),
                0,
                0,
                0,
                0,
            ),
        ],
    )


def test_flags_charges_above_ten_times_lower_median(spark, make_tables):
    amounts = [*range(1, 19), 100, 60, -5]
    charge_rows = [(n, 1, Decimal(amount)) for n, amount in enumerate(amounts)] + [
        (19, 1, Decimal(41))
    ]
    small_sample_rows = [(n, 2, Decimal(1 if n else 1_000)) for n in range(19)]
    data_dir = make_tables(
        processo=[shipment(n, "2025-01-02") for n in range(21)],
        processo_comp_valor_c=charge_rows + small_sample_rows,
    )
    assert_rows(charge_outliers(spark, data_dir), [(19, 1, 1, 101, 10, 20)])


def test_audit_selects_shipment_whose_running_total_reaches_sample_point(
    spark, make_tables
):
    amounts = ["99999.99", "0.01", "-500000", "0.01", "250000", "49999.98"]
    shipments = [shipment(n, "2025-01-02", amount) for n, amount in enumerate(amounts)]
    data_dir = make_tables(
        processo=[shipment(-1, "2025-01-02", 70_000, status="03"), *shipments]
    )
    assert_rows(
        audit_review_sample(spark, data_dir),
        [(1, Decimal("0.01"), 100_000, 1), (4, 250_000, Decimal("350000.01"), 2)],
    )


def test_multiple_legs_do_not_inflate_trip_totals(spark, make_tables):
    shipments = [
        *TABLES["processo"],
        shipment(5, "2025-01-18", 70, "Pernoite VG – 0101"),
    ]
    charge_rows = TABLES["processo_comp_valor_c"] + [(5, 22, Decimal(35))] * 2
    legs = TABLES["processo_rodoviario"] + [(5, "abc 1234"), (5, "nan")]
    data_dir = make_tables(
        processo=shipments, processo_comp_valor_c=charge_rows, processo_rodoviario=legs
    )
    first_date, last_date, other_trip_date = (
        date(2025, 1, day) for day in (15, 18, 20)
    )
    assert_rows(
        trip_statement(spark, data_dir),
        [
            (101, 2, first_date, last_date, 1070, 2, 800, 200, 0, 0, 0, 70),
            (
                102,
                1,
                other_trip_date,
                other_trip_date,
                6000,
                1,
                Decimal("3703.70"),
                0,
                0,
                0,
                0,
                0,
            ),
        ],
    )


def test_aging_bucket_upper_bounds_are_inclusive(spark, make_tables):
    closing_date = date(2025, 12, 31)
    date_by_age = {
        age: closing_date - timedelta(age)
        for age in (-1, 0, 30, 31, 60, 61, 90, 91, 400)
    }
    data_dir = make_tables(
        processo=[
            *[shipment(age, str(day)) for age, day in date_by_age.items()],
            (7, None, "01"),
        ],
        finreceber_parcela=[(1, 400), (2, 91)],
        fatura_receber_parcela=[(5, 1), (None, 2)],
    )
    max_age_by_bucket = {"0-30": 30, "31-60": 60, "61-90": 90}
    expected = [
        (1, bucket, 2, 200, date_by_age[age])
        for bucket, age in max_age_by_bucket.items()
    ]
    expected += [(1, "91+", 1, 100, date_by_age[91]), (None, "undated", 1, 0, None)]
    assert_rows(uninvoiced_aging(spark, data_dir), expected)


def test_monthly_billing_fills_missing_months_and_resets_year_to_date(
    spark, make_tables
):
    billing_rows = [
        ("2024-11-30", 10),
        ("2025-01-01", 5),
        ("2025-01-31", 2),
        ("2025-02-01", 4),
    ]
    data_dir = make_tables(
        processo=[shipment(n, *row) for n, row in enumerate(billing_rows)]
    )
    assert_rows(
        customer_monthly_billing(spark, data_dir),
        [
            (1, date(2024, 11, 1), 1, 10, None, 10),
            (1, date(2024, 12, 1), 0, 0, -10, 10),
            (1, date(2025, 1, 1), 2, 7, 7, 7),
            (1, date(2025, 2, 1), 1, 4, -3, 11),
        ],
    )


def test_integrity_check_counts_duplicate_foreign_keys_but_deduplicates_parent_keys(
    spark, make_tables
):
    data_dir = make_tables(
        processo=[(1,)],
        processo_rodoviario=[(1, "A"), (2, "a"), (2, "A "), (None, "A"), (1, None)],
        view_equipamento=[(1, "A"), (2, "A")],
    )
    assert_rows(
        reference_integrity(spark, data_dir).filter("row_count > 1"),
        [
            ("processo_rodoviario.processo_id", 5, 1, 2),
            ("processo_rodoviario.equipamento_tracao_nr_equipamento", 5, 1, 2),
        ],
    )


def test_invoice_gaps_list_shipments_not_reported_under_their_invoice(
    spark, make_tables
):
    billing_tables = {
        "processo": [*TABLES["processo"], shipment(5, "2024-12-31", 50)],
        "finreceber_parcela": [(n, n) for n in range(1, 6)] + [(6, 1)],
        "fatura_receber_parcela": [(9, n) for n in (1, 1, 2, 4, 5, 6)]
        + [(12, 2), (3, 3), (2, 3)],
    }
    assert_rows(
        invoice_report_gaps(spark, make_tables(**TABLES | billing_tables), REQUEST),
        [
            (9, 2, "later_invoice", 12, 500, 4, 1),
            (9, 4, "status", None, 100, 4, 1),
            (9, 5, "period", None, 50, 4, 1),
        ],
    )
