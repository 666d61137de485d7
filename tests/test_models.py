"""Evaluate models on holdout data and check that they score every edge-case row."""

import string
from datetime import datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest

from chartfold.models.notes import (
    CODING_MODEL,
    diagnosis_coding_model,
    note_topics,
    note_type_model,
    predict_label,
)
from chartfold.models.segments import SEGMENTS, patient_segments
from chartfold.models.stays import (
    discharge_features,
    length_of_stay_model,
    readmission_model,
)
from chartfold.models.training import load_model
from chartfold.reports.sql import COMPLETED_STAYS, READMISSIONS
from chartfold.sinks.store import Store
from tests.support import (
    assert_matches_sql,
    to_multiset,
    run_duckdb_query,
    write_source,
)

LENGTH_OF_STAY_DAYS_SQL = "(epoch_us(discharge_time) - epoch_us(admit_time)) / 86400e6"


@pytest.fixture(params=["odd_source", "large_source"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_readmission_risk(spark, source, large_source):
    result_df = readmission_model(spark, source)
    holdout_sql = f"""SELECT * EXCLUDE (next_admit_time) FROM ({READMISSIONS})
        WHERE discharge_time >= '2024-01-01' AND discharge_time < '2024-12-01'"""
    assert_matches_sql(result_df.drop("risk"), source, holdout_sql)
    predictions = result_df.toPandas()
    assert predictions.risk.between(0, 1).all()
    if source == large_source:
        assert compute_roc_auc(predictions.readmitted, predictions.risk) >= 0.66


def test_length_of_stay(spark, source, large_source):
    result_df = length_of_stay_model(spark, source)
    stays_sql = (
        f"SELECT *, {LENGTH_OF_STAY_DAYS_SQL} AS actual_days FROM {COMPLETED_STAYS}"
    )
    holdout_sql = f"{stays_sql} WHERE admit_time >= '2024-01-01'"
    assert_matches_sql(result_df.drop("predicted_days"), source, holdout_sql)
    predictions = result_df.toPandas()
    assert (
        np.isfinite(predictions.predicted_days).all()
        and (predictions.predicted_days >= 0).all()
    )
    if source == large_source:
        training_data = run_duckdb_query(
            source, f"{stays_sql} WHERE discharge_time < '2024-01-01'"
        ).df()
        baseline_mae = (
            (predictions.actual_days - training_data.actual_days.median()).abs().mean()
        )
        assert (
            predictions.actual_days - predictions.predicted_days
        ).abs().mean() <= 0.88 * baseline_mae


def test_features_do_not_leak_future_data(spark, odd_tables):
    cutoff_filter = "admit_time < TIMESTAMP_NTZ '2023-06-01'"
    as_of_tables = {
        **odd_tables,
        "admission": odd_tables["admission"].where(cutoff_filter),
        "patients": odd_tables["patients"].drop("life_status"),
    }
    assert to_multiset(discharge_features(as_of_tables)) == to_multiset(
        discharge_features(odd_tables).where(cutoff_filter)
    )


def test_note_types(spark, source, large_source):
    result_df = note_type_model(spark, source)
    training_sql = """SELECT note_id, note_time, nullif(lower(trim(note_type, ' ')), '') AS known_type
        FROM (SELECT DISTINCT * FROM note_events) WHERE note_text IS NOT NULL
        AND (known_type IS NOT NULL AND note_time < '2024-01-01')"""
    assert_matches_sql(
        result_df.drop("predicted_type"), source, f"{training_sql} IS NOT TRUE"
    )
    predictions = result_df.toPandas()
    assert set(predictions.predicted_type) <= set(
        run_duckdb_query(source, training_sql).df().known_type
    )
    if source == large_source:
        labeled = predictions.dropna(subset="known_type")
        assert (labeled.predicted_type == labeled.known_type).mean() >= 0.85


def test_diagnosis_coding(spark, source, large_source):
    result_df = diagnosis_coding_model(spark, source)
    admissions_sql = """
        SELECT admission_id, (SELECT min(icd_code)[:3] FROM diagnosis_icd
          WHERE admission_id = a.admission_id AND sequence = 1 AND icd_version = 10)
          AS known_category
        FROM admission a
        WHERE admission_id IN (SELECT admission_id FROM note_events WHERE note_text IS NOT NULL)
        GROUP BY admission_id HAVING min(admit_time)"""
    assert_matches_sql(
        result_df.drop("predicted_category"),
        source,
        f"{admissions_sql} >= '2024-01-01'",
    )
    predictions = result_df.toPandas()
    training_data = run_duckdb_query(source, f"{admissions_sql} < '2024-01-01'").df()
    assert set(predictions.predicted_category) <= set(
        training_data.known_category.dropna()
    )
    if source == large_source:
        labeled = predictions.dropna(subset="known_category")
        assert (labeled.predicted_category == labeled.known_category).mean() >= 0.6


def test_saved_model_scores_raw_notes_using_rare_terms(spark, tmp_path, target):
    # Synthetic notes: 17,576 filler terms are more frequent than the two predictive terms.
    filler = " ".join(map("".join, product(string.ascii_lowercase, repeat=3)))
    texts = ["zymosis", "zygoma"] * 2 + [filler] * 3
    tables = {
        "admission": [
            (n, n, datetime(2023 + n // 2, 6, 1), *[None] * 5) for n in range(4)
        ],
        "note_events": [(n, n, *[None] * 5, text) for n, text in enumerate(texts)],
        "diagnosis_icd": [
            (n, n, code, 10, None, None, 1) for n, code in enumerate(["A100", "B200"])
        ],
    }
    source = write_source(tmp_path, tables)
    expected = {(2, "A10"): 1, (3, "B20"): 1}
    assert (
        to_multiset(
            diagnosis_coding_model(spark, source, target).drop("known_category")
        )
        == expected
    )

    holdout_df = spark.read.parquet(f"{source}/note_events.parquet").where(
        "admission_id IN (2, 3)"
    )
    predictions_df = predict_label(
        load_model(Store(spark, target), CODING_MODEL), holdout_df, "category"
    )
    assert to_multiset(predictions_df.select("admission_id", "category")) == expected
    topic_shares_df = (
        note_topics(spark, source, topics=2).where("admission_id = 2").select("share")
    )
    assert (0.5,) not in to_multiset(topic_shares_df)


def test_patient_segments(spark, source, large_source, target):
    assignments = (
        patient_segments(spark, source, target).toPandas().set_index("patient_id")
    )
    patient_codes_sql = """SELECT DISTINCT patient_id, icd_code FROM admission JOIN diagnosis_icd
        USING (admission_id) WHERE icd_version = 10 AND icd_code[1] BETWEEN 'A' AND 'Z'"""
    codes = run_duckdb_query(source, patient_codes_sql).df()
    counts = pd.crosstab(codes.patient_id, codes.icd_code.str[0])
    assert assignments.codes.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    by_segment = profiles.groupby(assignments.segment)
    stored_segments = (
        Store(spark, target).read(SEGMENTS).toPandas().set_index("segment").sort_index()
    )
    assert stored_segments.patients.to_dict() == by_segment.size().to_dict()
    assert np.allclose(stored_segments[profiles.columns], by_segment.mean())
    if source == large_source:
        within_cluster_sse = (
            ((profiles - by_segment.transform("mean")) ** 2).to_numpy().sum()
        )
        assert set(assignments.segment) == set(range(8))
        assert (
            within_cluster_sse
            <= 0.57 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
        )


def test_every_admission_with_text_has_full_topic_distribution(spark, odd_source):
    topic_shares = (
        note_topics(spark, odd_source, topics=3)
        .toPandas()
        .groupby("admission_id")
        .share
    )
    admissions_sql = (
        "SELECT DISTINCT admission_id FROM note_events WHERE note_text IS NOT NULL"
    )
    assert set(topic_shares.groups) == set(
        run_duckdb_query(odd_source, admissions_sql).df().admission_id.dropna()
    )
    assert (topic_shares.size() == 3).all() and np.allclose(topic_shares.sum(), 1)


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    # Synthetic notes: two known topics among many routine notes.
    topic_texts = ["cough wheeze sputum inhaler", "fracture cast splint crutches"]
    texts = [*topic_texts * 40, *["slept well"] * 500]
    notes = [(n, n, *[None] * 5, text) for n, text in enumerate(texts)]
    result_df = note_topics(
        spark, write_source(tmp_path, {"note_events": notes}), topics=2
    )
    dominant_topics = result_df.where("admission_id < 80 AND share > 0.6").collect()
    assert len(dominant_topics) == 80
    for row in dominant_topics:
        assert set(row.top_words.split()[:4]) == set(texts[row.admission_id].split())


@pytest.mark.parametrize(
    "job",
    [
        readmission_model,
        length_of_stay_model,
        note_type_model,
        diagnosis_coding_model,
        note_topics,
        patient_segments,
    ],
)
def test_empty_training_set_is_logged_and_returns_no_rows(
    spark, empty_source, caplog, job
):
    assert job(spark, empty_source).collect() == []
    assert "no examples" in caplog.text
