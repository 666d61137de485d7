from chartfold.plans import sql
from chartfold.plans.variants import deduplicated_documents
from tests.support import (
    assert_matches_sql,
    measure_shuffle_bytes,
    make_long_note_tables,
    write_source,
)


def test_rows_with_unique_ids_are_shuffled_only_for_nesting(cluster, tmp_path):
    tables, text_bytes = make_long_note_tables()
    tables["note_events"] += [tables["note_events"][0], (1001, 1001, *[None] * 5, "")]
    source = write_source(tmp_path, tables)

    def deduplicate() -> None:
        documents = deduplicated_documents(cluster, source)
        assert_matches_sql(documents, source, sql.DEDUPLICATED_DOCUMENTS)

    assert measure_shuffle_bytes(cluster, deduplicate) < 2.5 * text_bytes
