import json

import pytest

from chartfold import cli
from chartfold.plans import sql
from chartfold.sinks.store import Store
from tests.odd_rows import make_edge_case_rows
from tests.support import write_table


def test_runs_job_with_cli_options(spark, odd_source, target, tmp_path):
    output = str(tmp_path / "output")
    date_args = ["--start", "1969-01-01", "--end", "1970-01-01"]
    path_args = ["--source", odd_source, "--target", target, "--output", output]
    assert cli.main(["lookup_admit_time", *path_args, *date_args]) == 0
    documents = [
        json.loads(row.document) for row in spark.read.parquet(output).collect()
    ]
    assert documents
    for document in documents:
        assert any(
            str(admission["admitTime"]).startswith("1969")
            for admission in document["admissions"]
        )


def test_stream_processes_each_file_once(spark, target, tmp_path):
    write_table(
        tmp_path / "note_events" / "0.parquet",
        "note_events",
        make_edge_case_rows()["note_events"],
    )
    for _ in range(2):
        assert (
            cli.main(
                ["stream_note_windows", "--feeds", str(tmp_path), "--target", target]
            )
            == 0
        )
    assert Store(spark, target).latest_version() == 1


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
