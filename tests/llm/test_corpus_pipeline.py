from collections import Counter

import pytest

import corpus_pipeline
from chartfold.llm.tasks import checkpoint_and_free_shuffles
from tests.llm import corpus

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


@pytest.fixture
def source(spark, tmp_path) -> str:
    labels = [(n, 1) for n in range(0, 300, 2)] + [(None, 1), (1, None)]
    corpus.create_df(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, source):
    texts = {n: corpus.generate_text(n, 150 + n % 50) for n in range(300)}
    # Synthetic low-quality documents.
    texts |= {
        n: corpus.generate_text(n, 100).replace(" ", " ### ") for n in range(300, 340)
    }
    texts |= {
        400: texts[0],
        401: texts[1],
        402: corpus.apply_random_edits(texts[2], 0, 2),
        403: None,
    }
    rows = [
        (n, text, "xx", "ab"[n % 5 == 0], len(text or "")) for n, text in texts.items()
    ]
    docs = corpus.create_df(spark, rows, DOCUMENTS_SCHEMA)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == corpus.create_df(spark, [], DOCUMENTS_SCHEMA).dtypes
        docs = checkpoint_and_free_shuffles(stage(spark, docs, source))
        outputs.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in output) for output in outputs
    )

    assert filtered == Counter([*range(300), 400, 401, 402])
    assert (filtered - exact_deduped, exact_deduped - near_deduped) == (
        Counter([0, 1]),
        Counter([402]),
    )
    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 3
    assert (
        len({sum(len(row.text.split()) for row in output) for output in outputs[2:4]})
        == 1
    )
    assert all(row.n_chars == len(row.text) for row in outputs[3])
    assert encoded == mixed and all(
        row.round_trips and row.n_tokens for row in outputs[4]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, source, name, stage):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in corpus.make_edge_case_documents()
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_df(spark, rows, DOCUMENTS_SCHEMA), "score", "size", "epoch"
    )
    result_df = checkpoint_and_free_shuffles(stage(spark, docs, source))
    assert not result_df.isEmpty()
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == docs.dtypes and corpus.preserves_conflicting_columns(
            result_df
        )
    assert stage(spark, docs.limit(0), source).collect() == []


def test_end_to_end_pipeline_tokens_round_trip(spark, data_dir):
    rows = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) > 100 and all(row.round_trips for row in rows)
