"""Test the generic operators against brute-force results and under data skew."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullifzero,
    spark_partition_id,
    when,
)

from fairstars.analytics.similarity import similar_reviewers
from fairstars.operators.components import connected_components
from fairstars.operators.nearest import find_nearest_neighbours
from fairstars.operators.ordering import (
    split_by_range,
    number_rows,
    top_rows,
    with_exclusive_prefix_sums,
)
from fairstars.operators.overlap import find_similar_pairs, find_overlapping_pairs
from fairstars.operators.skew import join_salted, join_summary, rebalance
from fairstars.plans.upkeep import rebalance_reviews
from fairstars.sources.scratch import checkpoint_as_table
from fairstars.sources.tables import as_reviews, read_reviews
from tests.support import assert_rows, configured, make_df, measured, collect_rows


def max_task_row_fraction(df) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.fixture
def skewed(strained):
    """Yield 6,000 rows, a third of them duplicates with key 0, in a session with 16 shuffle partitions."""
    with configured(strained, {"spark.sql.shuffle.partitions": 16}):
        row_id = col("id")
        key = when(row_id % 3 == 0, 0).otherwise(row_id % 499)
        yield strained.range(6_000, numPartitions=16).select(key.alias("key"))


def test_join_summary_distributes_hot_key(skewed):
    summary = skewed.groupBy("key").count().filter("key != 7")
    joined = join_summary(skewed, summary, ["key"], "count", "left")
    assert_rows(joined, collect_rows(skewed.join(summary, "key", "left")))
    assert (
        max_task_row_fraction(joined)
        < 0.15
        < 1 / 3
        < max_task_row_fraction(skewed.join(summary, "key"))
    )


def test_joins_include_hot_keys_beyond_limit(skewed, monkeypatch):
    monkeypatch.setattr("fairstars.operators.skew.MAX_HOT_KEYS", 2)
    df = skewed.select((col("key") % 5).alias("key"))
    summary = df.groupBy("key").count()
    for joined in (
        join_summary(df, summary, ["key"], "count"),
        join_salted(df, summary, ["key"]),
    ):
        assert_rows(joined, collect_rows(df.join(summary, "key")))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_null_keys(skewed, how):
    left_df = skewed.select(nullifzero("key").alias("key"))
    right_df = make_df(
        left_df.sparkSession,
        [(key, 1) for key in [None, 5, *range(250)]],
        "key bigint, value int",
    )
    joined = join_salted(left_df, right_df, ["key"], how)
    assert_rows(joined, collect_rows(left_df.join(right_df, "key", how)))
    assert max_task_row_fraction(joined) < 0.2


def test_salted_join_distributes_high_fan_out_key(skewed):
    df = skewed.sparkSession.range(20, numPartitions=1).select(
        floor(col("id") / 20).alias("key"), "id"
    )
    joined = join_salted(df, skewed, ["key"], fans_out=True)
    assert joined.count() == df.join(skewed, "key").count()
    assert max_task_row_fraction(joined) < 0.3


def test_rebalance_equalizes_partition_sizes_and_preserves_rows(
    spark, awkward_dir, caplog
):
    with caplog.at_level("INFO", "fairstars"):
        reviews = read_reviews(spark, awkward_dir)
        balanced = rebalance_reviews(spark, awkward_dir)
    assert "the rows are in 16 partitions" in caplog.messages
    sizes = Counter(row.partition_id for row in balanced.collect())
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert_rows(balanced.drop("partition_id"), collect_rows(reviews))

    cached = rebalance(reviews, 3, cache=True)
    assert cached.is_cached and cached.rdd.getNumPartitions() == 3
    cached.unpersist()


def test_row_numbers_are_consecutive_across_partitions(strained):
    values = random.Random(0).sample(range(10_000), 500)
    numbered = number_rows(
        make_df(strained, [(value,) for value in values], "value int"), [desc("value")]
    )
    assert collect_rows(numbered) == [
        (value, rank)
        for rank, value in enumerate(sorted(values, reverse=True), start=1)
    ]


def test_top_rows_has_no_position_gaps_when_limit_exceeds_row_count(strained):
    df = make_df(strained, [(value,) for value in range(9)], "value int")
    assert collect_rows(top_rows(df, [desc("value")], 10)) == [
        (9 - position, position) for position in range(1, 10)
    ]


def test_prefix_sums_split_hot_key_across_partitions(skewed):
    df = skewed.withColumn("step", monotonically_increasing_id())
    expected, running_totals = [], Counter()
    for key, step in sorted(collect_rows(df), reverse=True):
        expected.append((key, step, running_totals[key]))
        running_totals[key] += step % 7
    totals = with_exclusive_prefix_sums(
        df, ["key"], [desc("step")], {"total": col("step") % 7}
    )
    assert_rows(totals, expected)
    assert max_task_row_fraction(totals) < 0.25


@pytest.mark.parametrize("values", [[], [5, 5], [-(2**63), -1, 0, 7, 2**63 - 1]])
def test_split_by_range_returns_each_row_once_in_range_order(spark, values):
    splits = split_by_range(
        make_df(spark, [(value,) for value in values], "value bigint"), col("value"), 3
    )
    assert [row.value for split in splits for row in sorted(split.collect())] == values


def generate_random_sets(seed: int) -> dict[int, dict[int, int]]:
    """Generate sets with many frequent items, including near-duplicates and sets that saturate their bitmaps."""
    rng = random.Random(seed)
    weights = [1 / (1 + item) for item in range(1_500)]
    sets = [
        set(rng.choices(range(1_500), weights, k=rng.choice([2, 6, 12, 25, 400])))
        for _ in range(60)
    ]
    sets += [
        {item for item in original if rng.random() < 0.65} | {rng.randrange(9)}
        for original in sets[:25]
    ]
    return {
        member: {item: rng.randrange(9) for item in items}
        for member, items in enumerate(sets)
    }


def make_entries_df(spark, sets):
    rows = [
        (member, item, value)
        for member, items in sets.items()
        for item, value in items.items()
    ]
    return make_df(spark, rows, "member int, item int, value int")


def canonicalize_pairs(pairs, *columns):
    return pairs.select(
        least("member_a", "member_b"),
        greatest("member_a", "member_b"),
        "n_common",
        *columns,
    )


@pytest.mark.parametrize(
    ("min_shared", "packed"), [(1, 256), (3, 12), (6, 256), (6, 0)]
)
def test_overlapping_pairs_match_brute_force(strained, monkeypatch, min_shared, packed):
    monkeypatch.setattr("fairstars.operators.overlap.MAX_PACKED_ENTRIES", packed)
    sets = generate_random_sets(min_shared)
    expected = [
        (a, b, len(common), sum(sets[a][item] * sets[b][item] for item in common))
        for a, b in combinations(sets, 2)
        if len(common := sets[a].keys() & sets[b].keys()) >= min_shared
    ]
    pairs = find_overlapping_pairs(
        make_entries_df(strained, sets), min_shared, {"dot": lambda a, b: a * b}
    )
    assert_rows(canonicalize_pairs(pairs, "dot"), expected)


@pytest.mark.parametrize(
    ("shared", "containment", "jaccard"),
    [(1, 0.0, 0.5), (1, 0.0, 0.2), (4, 0.5, 0.0), (2, 0.9, 0.1)],
)
def test_similar_pairs_match_brute_force(strained, shared, containment, jaccard):
    sets = generate_random_sets(shared)
    expected = []
    for a, b in combinations(sets, 2):
        n_common = len(sets[a].keys() & sets[b].keys())
        min_size = min(len(sets[a]), len(sets[b]))
        if (
            n_common >= shared
            and n_common / min_size >= containment
            and n_common / len(sets[a] | sets[b]) >= jaccard
        ):
            expected.append((a, b, n_common))
    pairs = find_similar_pairs(
        make_entries_df(strained, sets).drop("value"), shared, 1, containment, jaccard
    )
    assert_rows(canonicalize_pairs(pairs), expected)


def test_items_shared_by_all_members_are_counted_without_pair_explosion(spark):
    """Enumerating member pairs would produce five billion rows for each of the three common items."""
    member = col("id")
    pair_id = floor(col("id") / 2)
    items = array(
        *[lit(-item) for item in (1, 2, 3)],
        *[pair_id * 4 + offset for offset in range(4)],
    )
    entries = spark.range(100_000).select(
        member.alias("member"), explode(items).alias("item")
    )
    overlapping_pairs = find_overlapping_pairs(entries.withColumn("value", lit(1)), 5)
    for pairs in (overlapping_pairs, find_similar_pairs(entries, min_jaccard=0.5)):
        assert collect_rows(pairs.groupBy("n_common").count()) == [(7, 50_000)]


def test_shuffled_rows_scale_near_linearly_with_eight_hot_products(spark):
    """All users are similar, so doubling the user count quadruples the number of pairs."""
    shuffled_rows = []
    for n_users in (300, 600):
        df = spark.range(8 * n_users).selectExpr(
            "id % 8 AS p", "id DIV 8 AS u", "id % 8 + pmod(hash(id), 3) AS r"
        )
        with configured(spark, {"spark.fairstars.crowdedItem": n_users - 1}), measured(
            spark
        ) as metrics:
            assert (
                len(similar_reviewers(as_reviews(df, *"pur")).collect()) == 5 * n_users
            )
        shuffled_rows.append(metrics["shuffled"])
    assert (
        shuffled_rows[1] < 2.2 * shuffled_rows[0]
        and shuffled_rows[1] < 600 * 599 / 2 / 2
    )


def test_connected_components_match_brute_force(strained):
    rng = random.Random(0)
    chain = rng.sample(range(1_000), 600)
    edges = (
        list(zip(chain, chain[1:]))
        + [(2_000, leaf) for leaf in range(2_001, 2_300)]
        + [(3_000, 3_000)]
    )
    edges += [
        (rng.randrange(1_000, 1_400), rng.randrange(1_000, 1_400)) for _ in range(200)
    ] * 2
    rng.shuffle(edges)
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    # Use tiny Arrow batches so that no task sees enough edges to resolve the components locally.
    with configured(strained, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        components = connected_components(make_df(strained, edges, "a int, b int"))
    assert_rows(
        components,
        [
            (node, min(members), len(members))
            for node, members in component_by_node.items()
        ],
    )


def run_neighbour_search(spark, points, k, **options):
    vectors = make_df(
        spark,
        [(str(i), list(point)) for i, point in enumerate(points)],
        "id string, vector array<double>",
    )
    neighbours = defaultdict(list)
    for row in (
        find_nearest_neighbours(vectors, k, **options)
        .rows.orderBy("position")
        .collect()
    ):
        assert row.similarity == pytest.approx(
            points[int(row.id)] @ points[int(row.neighbour_id)]
        )
        neighbours[int(row.id)].append(int(row.neighbour_id))
    assert all(
        len(set(neighbours[i]) - {i}) == min(k, len(points) - 1)
        for i in range(len(points))
    )
    return neighbours


def test_nearest_neighbours_have_high_recall(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(30, 16)).repeat(100, axis=0) + rng.normal(size=(3_000, 16)) / 2
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ground_truth = np.argsort(-points @ points.T)[:, 1:11]
    neighbours = run_neighbour_search(spark, points, 10)
    assert (
        np.mean([len(set(neighbours[i]) & set(ground_truth[i])) for i in neighbours])
        >= 9.5
    )


def test_reported_recall_matches_measured_recall_for_100k_vectors(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(50, 12)).repeat(2_000, axis=0)
        + rng.normal(size=(100_000, 12)) / 2
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = spark.createDataFrame(
        pa.table({"id": np.arange(100_000).astype(str), "vector": list(points)})
    )
    neighbours, recall = find_nearest_neighbours(checkpoint_as_table(vectors), 10)
    sampled = (
        neighbours.filter("cast(id AS int) % 250 = 0")
        .groupBy("id")
        .agg(collect_list("neighbour_id"))
        .collect()
    )
    hits = [
        np.isin(np.int64(ids), np.argpartition(-points @ points[int(i)], 11)[:11])
        for i, ids in sampled
    ]
    assert recall >= 0.95 and np.mean(hits) == pytest.approx(recall, abs=0.02)


@pytest.mark.parametrize("count", [0, 1, 2, 47])
def test_identical_vectors_get_complete_neighbour_lists(spark, count):
    run_neighbour_search(spark, np.tile([0.6, 0.8], (count, 1)), 5, block_size=4)
