import pytest

from chartfold.llm import sieve
from chartfold.operators.keys import null_safe_join
from tests.support import to_multiset


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bitmap_collisions_do_not_affect_join_results(spark, monkeypatch, how):
    monkeypatch.setattr(sieve, "MAX_WORDS", 2)
    large_df = spark.range(600).selectExpr("nullif(id % 500, 0) AS key", "id")
    small_df = spark.range(0, 700, 7).selectExpr("nullif(id, 0) AS key", "-id AS other")
    assert to_multiset(
        sieve.prefiltered_join(large_df, small_df, "key", how)
    ) == to_multiset(null_safe_join(large_df, small_df, ["key"], how))
