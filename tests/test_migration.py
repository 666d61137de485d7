import pytest

from chartfold.audits.reconciliation import reconcile_documents
from chartfold.plans import sql
from chartfold.plans.collection import index_name, load_patients
from chartfold.plans.records import PATIENT_PATHS
from tests.odd_rows import make_edge_case_rows
from tests.support import to_multiset, write_source

EXPECTED_DATASETS = {
    "patients",
    "diagnosis_dictionary",
    *map(index_name, PATIENT_PATHS),
}


@pytest.fixture
def colliding_source(tmp_path) -> str:
    entries = [("V700", 9, "A"), ("V700", 9, "B"), ("V700", 10, "A"), ("v700", 9, "A")]
    entries += [(None, 9, None)] * 2
    tables = {
        **make_edge_case_rows(),
        "d_diagnosis_icd": [(*entry, None, None) for entry in entries],
    }
    return write_source(tmp_path / "colliding", tables)


def test_reconciliation_detects_corrupted_value(spark, odd_tables, target):
    # Simulate corruption by overwriting one patient's gender during the load.
    corrupted_df = odd_tables["patients"].replace("X", "?", "gender")
    load_patients(spark, {**odd_tables, "patients": corrupted_df}, target)
    report_df = reconcile_documents(spark, odd_tables, target).filter(
        "source_table = 'patients'"
    )
    assert to_multiset(report_df.select("missing_rows", "surplus_rows")) == {(1, 1): 1}
