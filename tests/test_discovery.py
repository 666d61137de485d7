from chartfold.audits.discovery import discover_links
from chartfold.audits.sql import DISCOVERED_LINKS
from tests.support import assert_matches_sql, to_multiset


def test_discovers_foreign_keys_in_sample_data(spark, sample_source):
    links = discover_links(spark, sample_source)
    assert assert_matches_sql(links, sample_source, DISCOVERED_LINKS) >= 4


def test_foreign_key_requires_90_percent_match_and_compatible_types(spark):
    tables = {
        "a": spark.range(10).selectExpr("least(id, 8) AS key", "string(id) AS text"),
        "b": spark.range(21).selectExpr(
            "int(if(id < 20, id % 10, NULL)) AS link", "id % 11 AS far"
        ),
        "c": spark.range(10).selectExpr("double(id)"),
    }
    links = discover_links(spark, tables, list(tables))
    assert to_multiset(links) == {("b", "link", "a", "key", 20, 18, 10, 9): 1}
