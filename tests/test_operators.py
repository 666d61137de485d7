"""Compare operators that split skewed groups against sequential reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from chartfold.operators import baskets, graph, intervals, ordering, overlaps
from chartfold.operators.ordering import SLICE, OrderedGroups, following, preceding
from chartfold.operators.packing import pack_into_buckets
from chartfold.operators.similarity import find_similar_sets
from chartfold.operators.statistics import exact_medians
from tests.support import to_multiset


@pytest.fixture
def rng() -> random.Random:
    return random.Random(0)


def generate_skewed_keys(rng: random.Random, count: int) -> list[int | None]:
    """Generate random keys with one hot key that accounts for over half of the rows."""
    return rng.choices([None, *range(20)], weights=[1] * 10 + [30] + [1] * 10, k=count)


def hour(offset: int | None) -> datetime | None:
    return None if offset is None else datetime(2024, 1, 1) + timedelta(hours=offset)


def test_running_aggregates_match_window_functions_and_split_hot_key(cluster, rng):
    rows = [
        (k, n, rng.choice([None, *range(9)]))
        for n, k in enumerate(generate_skewed_keys(rng, 900))
    ]
    df = cluster.createDataFrame(rows, "key INT, n INT, value LONG")
    groups = OrderedGroups.of(df, ["key"], ["n"])
    assert groups.sliced.groupBy(SLICE).count().agg(F.max("count")).first()[0] < 300

    result = groups.with_running(
        total=preceding(F.sum, "value"), low=following(F.min, "value")
    )
    result = result.with_running(high=preceding(F.max, col("total") % 97))
    window = Window.partitionBy("key").orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        coalesce(F.sum("value").over(preceding_window), lit(0)).alias("total"),
        F.min("value").over(window.rowsBetween(1, Window.unboundedFollowing)),
    ).withColumn("high", F.max(col("total") % 97).over(preceding_window))
    assert to_multiset(result.rows) == to_multiset(expected_df)


def test_duplicate_index_is_contiguous_across_batches(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_COPIES_PER_STEP", 3)
    counts = {"a": 1, "b": 3, None: 7}
    df = spark.createDataFrame(
        [(text,) for text in Counter(counts).elements()], "text STRING"
    )
    expected = Counter(
        (text, n) for text, count in counts.items() for n in range(count)
    )
    assert to_multiset(ordering.add_duplicate_index(df, "copy")) == expected


@pytest.mark.parametrize(
    ("sizes", "capacity"),
    [([0, 0, 1, 4, 5, 10, 11], 10), ([0] * 9 + [1], 25), ([3], 10)],
)
def test_bin_packing_matches_sequential_next_fit(cluster, rng, sizes, capacity):
    positions = [None, *range(1, 60)]
    rows = [
        (key, rng.choice(positions), rng.choice(sizes))
        for key in generate_skewed_keys(rng, 600)
    ]
    rows += [(9, 30, sizes[0])] * 400
    expected = Counter()
    current_bucket = Counter()
    used_capacity = {}
    for key, position, size in sorted(rows, key=lambda row: (row[1] or 0, row[2])):
        if key not in used_capacity or used_capacity[key] + size > capacity:
            current_bucket[key], used_capacity[key] = current_bucket[key] + 1, 0
        used_capacity[key] += size
        expected[key, position, size, current_bucket[key]] += 1

    df = cluster.createDataFrame(rows, "key INT, position INT, size LONG")
    assert (
        to_multiset(
            pack_into_buckets(df, ["key"], ["position"], "size", capacity, "bucket")
        )
        == expected
    )


def test_medians_are_exact(cluster, rng):
    values_by_key = defaultdict(list)
    for key in generate_skewed_keys(rng, 500):
        values_by_key[key].append(rng.randrange(150))
    rows = [
        (key, *value_count)
        for key, values in values_by_key.items()
        for value_count in Counter(values).items()
    ]
    histogram_df = cluster.createDataFrame(rows, "key INT, value LONG, n LONG")
    expected = {key: median(values) for key, values in values_by_key.items()}
    assert (
        dict(exact_medians(histogram_df, ["key"], "value", "n").collect()) == expected
    )


def test_max_covering_value_matches_brute_force(cluster, rng):
    interval_rows = []
    for key in generate_skewed_keys(rng, 300):
        start, length = rng.randrange(400), rng.choice([-1, 0, 1, 2, 5, 9, 60])
        interval_rows.append((key or 0, start, start + length, rng.randrange(1, 50)))
    interval_rows.append((9, 350, None, 0))
    points = {(key or 0, rng.randrange(480)) for key in generate_skewed_keys(rng, 900)}
    expected = Counter()
    for key, time in points:
        covering_values = [
            v
            for k, s, e, v in interval_rows
            if k == key and s <= time and (e is None or time < e)
        ]
        expected.update(
            [(key, hour(time), max(covering_values))] if covering_values else []
        )

    result_df = intervals.max_covering_value(
        cluster.createDataFrame(
            [(k, hour(t)) for k, t in points], "key INT, time TIMESTAMP_NTZ"
        ),
        cluster.createDataFrame(
            [
                (key, hour(start), hour(end), value)
                for key, start, end, value in interval_rows
            ],
            "key INT, start TIMESTAMP_NTZ, end TIMESTAMP_NTZ, value INT",
        ),
        "key",
        "time",
    )
    assert to_multiset(result_df) == expected


@pytest.mark.parametrize(("owners", "min_crowd"), [(400, 1000), (150, 1000), (150, 3)])
def test_overlap_counts_match_pairwise_comparison(
    cluster, rng, monkeypatch, owners, min_crowd
):
    monkeypatch.setattr(overlaps, "_ROSTER_SIZE", 4)
    interval_rows = set()
    for n, key in enumerate(generate_skewed_keys(rng, 400)):
        start = rng.randrange(100)
        interval_rows.add((n % owners, key or 0, start, start + rng.choice([1, 2, 30])))
    overlapping_pairs = {
        frozenset([a[0], b[0]])
        for a, b in combinations(interval_rows, 2)
        if a[0] != b[0] and a[1] == b[1] and max(a[2], b[2]) < min(a[3], b[3])
    }
    df = cluster.createDataFrame(
        sorted(interval_rows), "owner INT, key INT, start INT, end INT"
    )
    actual = Counter(dict(overlaps.count_overlaps(df, min_crowd).collect()))
    assert actual == Counter(owner for pair in overlapping_pairs for owner in pair)


def test_dense_overlaps_are_counted_without_enumerating_pairs(spark):
    ids_df = spark.range(100_000)
    overlapping_df = ids_df.selectExpr(
        "id AS owner", "1 AS key", "-id AS start", "id + 1 AS end"
    )
    counts_df = overlaps.count_overlaps(overlapping_df).groupBy("others").count()
    assert to_multiset(counts_df) == {(99_999, 100_000): 1}


def test_connected_components_handles_long_chains_and_hubs(cluster, rng):
    nodes = rng.sample(range(-(2**40), 2**40), 1504)
    chain = nodes[:1000]
    star = nodes[1000:1500]
    pair = nodes[1500:1502]
    other_pair = nodes[1502:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        pair,
        pair,
        other_pair,
    ]
    nodes_by_component = defaultdict(list)
    for node, component in graph.connected_components(
        cluster.createDataFrame(edges, "a LONG, b LONG")
    ).collect():
        nodes_by_component[component].append(node)
    expected = chain, star, pair, other_pair
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_co_occurrence_counts_are_independent_of_tile_size(cluster, rng, monkeypatch):
    monkeypatch.setattr(baskets, "_TILE_SIDE", 3)
    basket_items = [rng.sample(range(14), rng.randint(1, 7)) for _ in range(40)] + [
        range(30)
    ] * 2
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    result_df = baskets.count_co_occurrences(
        cluster.createDataFrame(rows, "basket INT, item INT"), 4
    )
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(sorted(items), 2)
    )
    expected = Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= 4
    )
    assert to_multiset(result_df.select("item_a", "item_b", "baskets")) == expected


def test_frequent_itemset_mining_handles_very_large_basket(spark):
    triples_df = spark.range(3000 * 4).selectExpr(
        "id AS basket", "explode(sequence(id div 4 * 3, id div 4 * 3 + 2)) AS item"
    )
    large_basket_df = spark.range(2000 * 3).selectExpr("-1L AS basket", "id AS item")
    itemsets_df = baskets.find_frequent_itemsets(
        triples_df.union(large_basket_df), 5, Fraction(0)
    )
    actual = itemsets_df.filter("size(items) > 2").collect()
    expected = [([n, n + 1, n + 2], 5) for n in range(0, 2000 * 3, 3)]
    assert sorted((row["items"], row.baskets) for row in actual) == expected


@pytest.mark.parametrize("max_bucket", [3, 256])
def test_similar_sets_match_pairwise_jaccard_comparison(cluster, rng, max_bucket):
    sets = [set(rng.sample(range(30), rng.randint(3, 12))) for _ in range(40)]
    sets += [
        base_set ^ set(rng.sample(range(30), rng.randint(1, 4)))
        for base_set in sets * 2
    ]
    sets += [set(range(6))] * 8 + [{*range(5), extra} for extra in range(10, 18)]
    expected = Counter(
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 5 and 5 * len(x & y) >= 3 * len(x | y)
    )
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    items_df = cluster.createDataFrame(rows, "owner INT, item INT")
    assert (
        to_multiset(find_similar_sets(items_df, Fraction(3, 5), 5, max_bucket))
        == expected
    )
