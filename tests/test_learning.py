"""Test the models for accuracy on held-out shipments, target leakage and determinism."""

import math
import re
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulbook.learning.anomalies import learn_billing_anomalies
from haulbook.learning.freight import learn_freight_estimate
from haulbook.learning.mismatch import learn_mismatch_risk
from haulbook.learning.segments import SHARE_COLUMNS, learn_customer_segments
from haulbook.learning.service_words import SERVICE_WORDS, learn_label_word
from haulbook.learning.templates import learn_note_templates
from haulbook.learning.training import SCORING_START
from haulbook.plans import sql_fragments as sql
from haulbook.sources.tables import Tables, open_tables
from tests.scenario import shipment
from tests.support import assert_rows, run_sql, collect_tuples

MODELS = [
    learn_mismatch_risk,
    learn_label_word,
    learn_freight_estimate,
    learn_customer_segments,
    learn_note_templates,
    learn_billing_anomalies,
]
SCORING_PERIOD_FILTER = f"dt_processo >= DATE '{SCORING_START}'"


@pytest.fixture(scope="module")
def source(data_root):
    return data_root / "sf0.01"


@pytest.fixture
def reshuffled(spark, source):
    """Return the source tables with a different row order and partitioning."""
    tables = open_tables(spark, source)
    return Tables(lambda name: tables.read(name).repartition(3))


def test_mismatch_risk(spark, source, reshuffled):
    risks_df = learn_mismatch_risk(spark, source)
    labels_sql = f"""
        SELECT processo_id, bool_or(status = 'mismatch') FROM {sql.CHECKED_LEGS}
        WHERE {SCORING_PERIOD_FILTER} AND status IN ('ok', 'mismatch') GROUP BY ALL
    """
    assert_rows(risks_df.drop("risk"), run_sql(source, labels_sql))
    pdf = risks_df.toPandas()
    positives = pdf.mismatched.sum()
    negatives = (~pdf.mismatched).sum()
    auc = (pdf.risk.rank()[pdf.mismatched].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert auc > 0.72 and pdf.risk.between(0, 1).all()
    assert pdf.risk.mean() == pytest.approx(pdf.mismatched.mean(), abs=0.03)
    assert_rows(learn_mismatch_risk(spark, reshuffled), risks_df)


def test_label_word_beats_baseline_without_note_leakage(spark, source, reshuffled):
    predictions_df = learn_label_word(spark, source)
    labels_sql = f"""
        SELECT id, if(word IN {SERVICE_WORDS}, word, NULL) FROM (
            SELECT *, if(regexp_matches({sql.NORMALIZED_NOTE}, '^(VG|ISENÇÃO)'), 'VIAGEM', {sql.SERVICE_WORD})
                   AS word
            FROM processo WHERE {SCORING_PERIOD_FILTER}
        )
    """
    assert_rows(predictions_df.drop("suggested"), run_sql(source, labels_sql))
    pdf = predictions_df.toPandas()
    labeled_pdf = pdf.dropna(subset="actual")
    assert set(pdf.suggested) == set(SERVICE_WORDS)
    assert (labeled_pdf.actual == labeled_pdf.suggested).mean() > (
        labeled_pdf.actual == "VIAGEM"
    ).mean() + 0.12
    masked_note = F.when(~F.expr(SCORING_PERIOD_FILTER), F.col("dc_observacao"))
    masked_tables = reshuffled.replacing(
        processo=reshuffled.read("processo").withColumn("dc_observacao", masked_note)
    )
    assert_rows(
        learn_label_word(spark, masked_tables).drop("actual"),
        predictions_df.drop("actual"),
    )


def test_literal_viagem_is_not_a_service_word(spark, make_tables):
    shipments = [
        shipment(1, "2025-08-01", note="VIAGEM VG - 1"),
        shipment(2, "2025-08-01", note="vg-2"),
    ]
    assert_rows(
        learn_label_word(spark, make_tables(processo=shipments)),
        [(1, None, "VIAGEM"), (2, "VIAGEM", "VIAGEM")],
    )


def test_freight_estimate_beats_baseline_without_amount_leakage(
    spark, source, reshuffled
):
    estimates_df = learn_freight_estimate(spark, source)
    freight_sql = f"""(
        SELECT id, dt_processo, sum(vl_comp) AS freight
        FROM processo JOIN processo_comp_valor_c ON processo_id = id
        WHERE comp_valor_id = 1 AND {sql.IS_BILLABLE} GROUP BY ALL HAVING freight > 0
    )"""
    assert_rows(
        estimates_df.drop("expected"),
        run_sql(
            source,
            f"SELECT id, freight FROM {freight_sql} WHERE {SCORING_PERIOD_FILTER}",
        ),
    )
    [(median,)] = collect_tuples(
        run_sql(
            source,
            f"SELECT median(freight) FROM {freight_sql} WHERE NOT {SCORING_PERIOD_FILTER}",
        )
    )
    rows = collect_tuples(estimates_df)
    abs_log_error = sum(
        abs(math.log(estimate / float(freight))) for _, freight, estimate in rows
    )
    assert abs_log_error < 0.6 * sum(
        abs(math.log(median / freight)) for _, freight, _ in rows
    )

    multiplier = (
        F.col("processo_id").isin([row[0] for row in rows[:200]]).cast("int") + 1
    )
    charges_df = reshuffled.charges.withColumn("vl_comp", F.col("vl_comp") * multiplier)
    rerun_df = learn_freight_estimate(
        spark, reshuffled.replacing(processo_comp_valor_c=charges_df)
    )
    assert_rows(rerun_df.drop("freight"), estimates_df.drop("freight"))


def test_customer_segments(spark, source, reshuffled):
    segments_df = learn_customer_segments(spark, source)
    pdf = segments_df.toPandas()
    points = pdf[list(SHARE_COLUMNS)].to_numpy()
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(points.sum(axis=1), 1)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() > 0.97
    assert (
        squared_distances.min(axis=1).sum()
        < 0.65 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert_rows(learn_customer_segments(spark, reshuffled), segments_df)


def test_templates_group_recurring_notes_and_propose_patterns_only_for_trips(
    spark, make_tables
):
    expected = {
        "VG - <N> <DAY>": ["VG - 5001 *01/02", "vg -  5002 *03/04", "Vg - 5003 *05/06"],
        "VG: <N> <TEXT>": ["VG: 5004 late", "vg: 5005 NF 5006"],
        "<TEXT> VG-<N>": ["taxa de descarga VG-5008", "DIARIA VG-5009"],
        "NF <N>": ["NF 88", "NF 77", "NF 5007"],
        "<TEXT>": [None, "said once"],
    }
    notes = [note for examples in expected.values() for note in examples]
    shipments = [shipment(n, "2025-01-01", note=note) for n, note in enumerate(notes)]
    rows = learn_note_templates(spark, make_tables(processo=shipments)).collect()
    by_template = {row.template: row for row in rows}
    assert {row.template: (row.shipments, row.example) for row in rows} == {
        template: (len(examples), examples[0])
        for template, examples in expected.items()
    }
    assert (
        by_template["VG - <N> <DAY>"].with_trip,
        by_template["VG - <N> <DAY>"].recoverable,
    ) == (1, 2)
    assert by_template["NF <N>"].proposed_pattern is None
    pattern = by_template["VG: <N> <TEXT>"].proposed_pattern.replace("(?iU)", "(?i)")
    assert re.search(pattern, "NF 1 Vg : 42")[1] == "42"


def test_shipment_with_multiple_anomalies_ranks_first(spark, make_tables):
    shipment_ids = range(1, 41)
    data_dir = make_tables(
        processo=[
            shipment(n, "2025-01-06 10:00", note=f"VG - {n}") for n in shipment_ids
        ],
        processo_rodoviario=[
            (n, "A", Decimal(10 if n in (7, 9) else 100)) for n in shipment_ids
        ],
        processo_comp_valor_c=[
            (n, 1, Decimal(10_000 if n == 9 else 100)) for n in shipment_ids
        ],
        grid_viagem=[
            (n, str(n), "B" if n == 9 else "A", datetime(2025, 1, 5))
            for n in shipment_ids
        ],
    )
    ranked = sorted(
        learn_billing_anomalies(spark, data_dir).collect(), key=lambda row: row.rank
    )
    assert [row.rank for row in ranked] == list(shipment_ids)
    assert [row.processo_id for row in ranked[:2]] == [9, 7]
    assert set(ranked[0].reasons) == {
        "charges_to_receivable",
        "legs_to_receivable",
        "tracker_plate",
    }
    assert (ranked[2].score, ranked[2].reasons) == (0, [])


def test_tracker_plate_matching_any_leg_is_not_anomalous(spark, make_tables):
    tracker_plates = dict(enumerate("AAAAAACCCCBZ", 1))
    data_dir = make_tables(
        processo=[
            shipment(n, "2025-01-06 10:00", note=f"VG - {n}") for n in tracker_plates
        ],
        processo_rodoviario=[
            (n, plate, Decimal(30)) for n in tracker_plates for plate in "ABC"
        ],
        grid_viagem=[
            (n, str(n), plate, datetime(2025, 1, 5))
            for n, plate in tracker_plates.items()
        ],
    )
    anomalies_df = learn_billing_anomalies(spark, data_dir).where("score > 0")
    assert_rows(
        anomalies_df.select("processo_id", "reasons"), [(12, ("tracker_plate",))]
    )


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_dirty_and_empty_tables(spark, dirty_dir, empty_dir, model):
    rows = collect_tuples(model(spark, dirty_dir))
    assert rows and all(row[-1] is not None for row in rows)
    assert len({row[0] for row in rows}) == len(rows)
    assert model(spark, empty_dir).count() == 0
