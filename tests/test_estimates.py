"""Check that approximate jobs stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from chartfold.audits.profiles import approx_hot_keys
from chartfold.audits.sizes import approx_patients_per_code, approx_size_quantiles
from chartfold.reports.sql import PATIENT_CODES
from chartfold.reports.stays import approx_rolling_patients
from tests.support import run_duckdb_query


@pytest.fixture(params=["odd_source", "large_source", "empty_source"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_patients_per_code(spark, source):
    query = f"SELECT icd_code, count(*) FROM {PATIENT_CODES} GROUP BY 1"
    exact = dict(run_duckdb_query(source, query).fetchall())
    estimates = dict(approx_patients_per_code(spark, source).collect())
    assert estimates.keys() == exact.keys()
    assert all(
        estimates[code] >= 1 and is_close(estimates[code], exact[code])
        for code in exact
    )


def test_rolling_patients(spark, source):
    query = """
        WITH dated AS (
          SELECT patient_id, date_trunc('month', admit_time)::DATE AS month FROM admission
          WHERE patient_id IS NOT NULL AND admit_time IS NOT NULL)
        SELECT month, count(*), count(DISTINCT patient_id), (SELECT count(DISTINCT patient_id)
          FROM dated WHERE month BETWEEN d.month - INTERVAL 11 MONTH AND d.month)
        FROM dated d GROUP BY month ORDER BY month"""
    estimates = sorted(approx_rolling_patients(spark, source).collect())
    for estimate, exact in zip(
        estimates, run_duckdb_query(source, query).fetchall(), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert is_close(estimate.est_month, exact[2]) and is_close(
            estimate.est_year, exact[3]
        )


def test_size_quantiles(spark, source):
    query = """
        WITH sized AS (SELECT admission_id, coalesce(strlen(note_text), 0) AS size FROM note_events)
        SELECT grain, list(size ORDER BY size) FROM (
          SELECT 'note' AS grain, size FROM sized
          UNION ALL SELECT 'admission', sum(size) FROM sized
          WHERE admission_id IS NOT NULL GROUP BY admission_id
          UNION ALL SELECT 'patient', sum(size) FROM sized
          JOIN (SELECT DISTINCT admission_id, patient_id FROM admission) USING (admission_id)
          WHERE patient_id IS NOT NULL GROUP BY patient_id
        ) GROUP BY grain"""
    exact = dict(run_duckdb_query(source, query).fetchall())
    rows = approx_size_quantiles(spark, source).collect()
    assert sorted(row[:2] for row in rows) == [
        (grain, percentile)
        for grain in sorted(exact)
        for percentile in (50, 90, 99, 100)
    ]
    for grain, percentile, n, estimate in rows:
        sizes = exact[grain]
        tolerance = 0 if percentile == 100 else 0.005 * n + 1
        min_rank = bisect_left(sizes, estimate) + 1
        max_rank = bisect_right(sizes, estimate)
        assert n == len(sizes) and min_rank <= max_rank
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_hot_keys(spark, source):
    hot_keys = {row[:2]: row[2:] for row in approx_hot_keys(spark, source).collect()}
    for column in (
        "admission.patient_id",
        "note_events.admission_id",
        "note_events.author",
        "diagnosis_icd.admission_id",
        "diagnosis_icd.icd_code",
    ):
        query = f"SELECT {column}::VARCHAR, count(*) FROM {column.partition('.')[0]} GROUP BY 1"
        exact = dict(run_duckdb_query(source, query).fetchall())
        total = sum(exact.values())
        for value, row_count in exact.items():
            if (column, value) in hot_keys:
                estimate, total_rows = hot_keys.pop((column, value))
                assert total_rows == total and row_count >= 0.005 * total >= abs(
                    estimate - row_count
                )
            else:
                assert row_count < 0.01 * total
    assert not hot_keys
