import runpy
import sys

import pytest


def test_cli_runs_corpus_job_with_options(spark, data_dir, target, monkeypatch):
    path_args = ["--source", f"{data_dir}/sf0.001", "--output", target]
    monkeypatch.setattr(
        sys, "argv", ["chartfold.llm", "shard_manifest", "--shards", "3", *path_args]
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("chartfold.llm")
    assert {row.shard for row in spark.read.parquet(target).collect()} == {0, 1, 2}
