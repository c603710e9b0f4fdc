"""Test column expressions against hand-computed cases and pure Python reference results."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulbook.functions import dates, identifiers, money, notes, text
from haulbook.period import Period, parse_day
from tests import spreadsheets
from tests.support import create_df, collect_tuples

NBSP = "\N{NO-BREAK SPACE}"
HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)

DAY_FIRST_CASES = {
    **dict.fromkeys(["01/02/2025", "1-2-2025", "01/02-2025"], date(2025, 2, 1)),
    "29/02/2024": date(2024, 2, 29),
    **dict.fromkeys(
        ["29/02/2025", "2025-02-01", "01-02-25", "1-13-2025", "01-01-0000"]
    ),
    **dict.fromkeys(["01-02-2025 ", "01-02-2025\n", "001-02-2025", ""]),
}

TEXT_CASES = {
    dates.parse_day_first: DAY_FIRST_CASES,
    dates.parse_report_day: {
        "01-02-2025": date(2025, 2, 1),
        "1-2-2025": None,
        "01/02/2025": None,
    },
    text.normalize: {f"\t isenção ß{NBSP}\n": "ISENÇÃO SS", None: ""},
    text.words: {f" a\tb{NBSP}{NBSP}c\n": ("a", "b", "c"), "  ": (), None: None},
    notes.trip_number: {
        **dict.fromkeys(
            ["VG - 42 *05/03", "VG–42", f"VG{NBSP}-\n42", "AVG-0042", "VG-42 VG-7"], 42
        ),
        **dict.fromkeys(
            [
                "vg - 42",
                "VG 42",
                "VG — 42",
                "VG-٤٢",
                "VG-" + "9" * 20 + " VG-1",
                "",
                None,
            ]
        ),
        "VG-" + "0" * 30 + "7": 7,
        "x " * 50_000 + "VG-9223372036854775807": 2**63 - 1,
    },
    notes.trip_numbers: {"VG-3 VG-" + "9" * 20 + " VG - 01": (3, 1), "none": ()},
    notes.marker: {
        "a *31/02 *01/01": "31/02",
        "*5/3": None,
        "*05/033": "05/03",
        None: None,
    },
    notes.service_word: {
        "Diária VG - 42": "DIÁRIA",
        "  pernoite\tvg - 42": "PERNOITE",
        "VG - 42 ESTADIA VG - 7": "ESTADIA",
        "VG VG": "VG",
        "a VGX b VG": "B",
        **dict.fromkeys(["DESCARGA VG-42", "VG - 42", " VG", "", None]),
    },
    identifiers.clean_plate: {
        f" abc-1d23{NBSP}": "ABC1D23",
        "a.b": "A.B",
        "--": "",
        None: "",
    },
    identifiers.clean_number: {
        " 1.234-5 ": "12345",
        "007": "007",
        "1/2": "1/2",
        None: "",
    },
    identifiers.in_old_pattern: {
        "ABC1C34": "ABC1234",
        "ABC1K34": "ABC1K34",
        "ABC1C3": "ABC1C3",
    },
    identifiers.trip_key: {
        **dict.fromkeys(["123", "123.0", " -0123.00\t", "+123.", "1.230"], "123"),
        **{"100": "100", "0": "0", "-00.0": "0", "0.5": "05", "7" * 50: "7" * 50},
        **dict.fromkeys(["12-3", "1.234.567", "n/d", "1e3", "1 2", ".", "", None]),
    },
    identifiers.whole_number: {
        "12": 12,
        "-12.00": -12,
        "12.5": None,
        "x": None,
        "9" * 20: None,
    },
    identifiers.number_or_null: {" 12.5": Decimal("12.5"), "12-3": None, "1e3": None},
    money.format_money: {
        **{"1234567.891": "1.234.567,89", "-1234.5": "-1.234,50", "0.125": "0,12"},
        **{"2.675": "2,67", "2.665": "2,67", "-0.001": "-0,00", "0.005": "0,01"},
        **dict.fromkeys(
            [None, "NaN", "Infinity", "", "NaT", "0E-20", "abc", "1.234,56"], "0,00"
        ),
    },
    money.parse_money: {
        **{
            "-1.234,56": Decimal("-1234.56"),
            "0,00": 0,
            "1.000.000,10": Decimal("1000000.10"),
        },
        **dict.fromkeys(
            ["R$ 5,00", "1234,56", "5,0", "5", "1,234.56", "9.999.999.999.999.999,00"]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_cases(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = TEXT_CASES[function]
    df = create_df(spark, "value string", [(value,) for value in cases])
    assert dict(collect_tuples(df.select("value", function("value")))) == cases


@pytest.mark.parametrize(("typed", "day"), DAY_FIRST_CASES.items())
def test_parse_day_matches_column_date_parsing(typed, day):
    if day:
        assert parse_day(typed) == day
    else:
        with pytest.raises(ValueError):
            parse_day(typed)


def test_period_labels_and_quarters():
    period = Period.parse("1/2/2024", "01-04-2024")
    assert period.label == "01-02-2024_a_01-04-2024"
    assert period.whole_months().label == "01-02-2024_a_30-04-2024"
    assert [quarter.label for quarter in period.quarters()] == [
        "01-01-2024_a_31-03-2024",
        "01-04-2024_a_30-06-2024",
    ]
    assert Period.parse("2/2/2024", "1/2/2024").quarters() == []


def test_customer_label_is_truncated_and_requires_name_and_id(spark):
    customers_df = create_df(
        spark, "name string, id string", [("A", "1"), ("A", None), ("é" * 120, "1")]
    )
    labels_df = customers_df.select(text.customer_label("name", "id"))
    assert collect_tuples(labels_df) == [("A 1",), (None,), ("é" * 100,)]


def test_contains_ignoring_case_treats_wildcards_as_literals(spark):
    names_df = create_df(
        spark, "name string", [("100%_NATURAL",), ("100 x natural",), (None,)]
    )
    result_df = names_df.select(text.contains_ignoring_case("name", "0%_nat"))
    assert collect_tuples(result_df) == [(True,), (False,), (None,)]


def test_day_month_markers_resolve_to_nearest_date(spark):
    cases = [
        (date(2025, 1, 2), "31/12", 2),
        (date(2024, 12, 30), "02/01", -3),
        (date(2025, 3, 1), "29/02", 366),
        (date(2026, 3, 1), "29/02", None),
        (date(2024, 7, 2), "01/01", 183),
        (date(2024, 7, 2), "00/13", None),
    ]
    df = create_df(spark, "day date, marker string", [case[:2] for case in cases])
    assert (
        collect_tuples(df.select("*", dates.days_since_nearest("day", "marker")))
        == cases
    )


def test_timestamp_functions_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    dst_gap_timestamp = datetime(2018, 11, 4, 0, 30, 0, 5)
    df = create_df(spark, "t timestamp_ntz", [(dst_gap_timestamp,)])
    result_df = df.select(
        dates.to_epoch_seconds("t"), dates.format_day_first(dates.truncate_to_day("t"))
    )
    assert collect_tuples(result_df) == [(Decimal("1541291400.000005"), "04-11-2018")]


def test_format_money_matches_float_rounding_for_half_cents(spark):
    half_cents_df = spark.range(-3000, 30000).select(
        (F.col("id") * Decimal("0.005")).alias("amount")
    )
    for amount, formatted in collect_tuples(
        half_cents_df.select("amount", money.format_money("amount"))
    ):
        assert formatted == f"{float(amount):,.2f}".translate(str.maketrans(",.", ".,"))


def test_format_money_matches_float_formatting_for_large_amounts(spark):
    magnitudes = [
        Decimal("1.428571425714285715714286") * 3**power for power in range(25, 61)
    ]
    literals = [
        f"{sign}{magnitude:.9f}"
        for magnitude in [*magnitudes, 2**46, 2**50, 2**63]
        for sign in "+-"
    ]
    amounts_df = create_df(
        spark,
        f"amount {money.SHARE_TYPE}",
        [(Decimal(literal),) for literal in literals],
    )
    for amount, formatted in collect_tuples(
        amounts_df.select("amount", money.format_money("amount"))
    ):
        assert formatted == f"{float(amount):,.2f}".translate(str.maketrans(",.", ".,"))


def reference_prorated_amount(amount, part, total, scale):
    if None in (amount, part, total) or total == 0:
        return 0
    with localcontext(prec=80):
        return (amount * part / total).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)


AMOUNT = (
    st.none() | st.decimals(-99, 99, places=2) | st.decimals(-(10**9), 10**9, places=2)
)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(AMOUNT, AMOUNT, AMOUNT), min_size=60, max_size=60))
def test_proration_is_exact(spark, cases):
    just_below_half_cent = Decimal("49.99"), Decimal("50.01"), Decimal("500000.00")
    half_cent = Decimal("-0.01"), Decimal(1), Decimal(2)
    cases = [
        *cases,
        just_below_half_cent,
        half_cent,
        (Decimal(1), Decimal(5), Decimal(0)),
    ]
    df = create_df(
        spark, ", ".join(f"{name} {money.MONEY_TYPE}" for name in "abc"), cases
    )
    result_df = df.select(money.prorate(*"abc"), money.prorate_to_cents(*"abc"))
    assert collect_tuples(result_df) == [
        (reference_prorated_amount(*case, 9), reference_prorated_amount(*case, 2))
        for case in cases
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("0019.- +aZ", max_size=6), min_size=100, max_size=100))
def test_trip_keys_and_plates_match_python_reference(spark, values):
    df = create_df(spark, "value string", [(value,) for value in values])
    plate = identifiers.clean_plate("value")
    result_df = df.select(
        identifiers.trip_key("value"), plate, identifiers.clean_plate(plate)
    )
    assert collect_tuples(result_df) == [
        (
            spreadsheets.normalize_trip_key(value),
            *[spreadsheets.normalize_plate(value)] * 2,
        )
        for value in values
    ]
