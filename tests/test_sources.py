import uuid
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from chartfold.sources.files import read_table
from chartfold.workspace import (
    run_concurrently,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from tests.support import to_multiset

PATIENTS_CSV_HEADER = "patient_id,date_of_birth,dob_privacy,gender,life_status\n"


def test_read_table_supports_orc_format(spark, odd_tables, tmp_path):
    odd_tables["admission"].write.orc(str(tmp_path / "admission.orc"))
    assert to_multiset(
        read_table(spark, str(tmp_path), "admission", "orc")
    ) == to_multiset(odd_tables["admission"])


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_removes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in inner_df.inputFiles()
    )
    assert outer_df.count() == 3


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
