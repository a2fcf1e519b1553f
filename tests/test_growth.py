"""Scalability tests for the shuffle volume and storage footprint of the larger analyses."""

import time
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from fairstars.analytics import listings, network, normalization, products, similarity
from fairstars.jobs.history import RatingHistory
from fairstars.jobs.incremental import ProductScores
from fairstars.operators import meetings
from fairstars.operators.overlap import find_similar_pairs
from fairstars.sources import scratch
from fairstars.sources.tables import as_reviews
from tests.support import assert_rows, configured, measured, collect_rows


def generate_reviews(spark, n_users: int):
    """Generate synthetic reviews in which each user gives 1, 2, 3 and 4 stars to four of ``n_users`` products."""
    df = spark.range(4 * n_users).selectExpr(
        "id DIV 4 AS u", "id % 4 + 1 AS r", "id + 1600000000 AS t"
    )
    return as_reviews(df.withColumn("p", expr(f"(u + r * r * r) % {n_users}")), *"purt")


def test_checkpoint_removes_shuffle_files_and_restores_session_config(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    setting_before = spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING)
    for checkpoint_fn in (scratch.checkpoint, scratch.checkpoint_as_table):
        checkpointed_df = checkpoint_fn(spark.range(1_000).repartition(4, "id"))
        assert sorted(collect_rows(checkpointed_df)) == [(i,) for i in range(1_000)]
    # Spark removes the files in the background.
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert (
        not list_shuffle_files() - files_before
        and spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == setting_before
    )


def uncompressed_checkpoint_columns(spark, compute) -> list[set[str]]:
    """Return the columns of each DataFrame that ``compute`` checkpoints without compression."""
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        compute()
    return [set(call.args[0].columns) for call in checkpoint_spy.call_args_list]


def count_shuffled_rows(spark, compute) -> int:
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), measured(
        spark
    ) as metrics:
        compute()
    return metrics["shuffled"]


def assert_no_per_node_shuffle_per_iteration(spark, iterate) -> None:
    reviews = generate_reviews(spark, 1_000)
    one_iter_rows, two_iter_rows = [
        count_shuffled_rows(spark, lambda n=n: iterate(reviews, n)) for n in (1, 2)
    ]
    assert two_iter_rows - one_iter_rows < 100


def assert_no_uncompressed_edge_checkpoint(spark, compute) -> None:
    assert not any(
        {"user_id", "product_id"} <= columns
        for columns in uncompressed_checkpoint_columns(spark, compute)
    )


def assert_low_overlap_pairs_not_shuffled(
    spark, query, member_type: str = "product"
) -> None:
    """Assert that ``query`` does not shuffle pairs of members that share only one item.

    Members are the lines of a finite plane and items are its points, so any two members share at most one item.
    """
    order = 47
    point_expr = f"id % {order} * {order} + (id DIV {order**2} * id + id DIV {order}) % {order} AS item"
    plane = spark.range(order**3).selectExpr(
        f"id DIV {order} AS member", point_expr, "id % 5 + 1 AS rating"
    )
    reviews = as_reviews(
        plane,
        *(["member", "item"] if member_type == "product" else ["item", "member"]),
        "rating",
    )
    assert (
        count_shuffled_rows(spark, lambda: assert_rows(query(reviews), []))
        < 6 * order**3
    )


def test_similar_reviewers_does_not_shuffle_low_overlap_pairs(spark):
    assert_low_overlap_pairs_not_shuffled(spark, similarity.similar_reviewers, "user")


def test_similar_products_does_not_shuffle_low_overlap_pairs(spark):
    assert_low_overlap_pairs_not_shuffled(spark, similarity.similar_products)


def test_pair_spanning_multiple_blocks_is_aggregated_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(meetings, "MEETINGS_PER_TASK", 10_000)
    entries = spark.range(20 * 200).selectExpr(
        "id % 20 + 1 AS member", "id DIV 20 AS cell", "id % 20 + 1 AS value"
    )
    members = spark.range(1, 21).selectExpr(
        "id AS member", "id AS code", "200 AS n_entries", "0 AS tag"
    )
    cooccurrences = meetings.find_candidate_cooccurrences(
        entries, members, 190 * 200, lambda counts, *_: counts >= 5
    )
    grouped = cooccurrences.groupBy(
        least("a", "b"), greatest("a", "b"), spark_partition_id().alias("task")
    )
    sums = collect_rows(grouped.agg(F.sum(col("value_a") * col("value_b"))))
    expected = [(a, b, 200 * a * b) for a in range(1, 21) for b in range(a + 1, 21)]
    assert sorted((a, b, total) for a, b, _, total in sums) == expected
    assert len({task for _, _, task, _ in sums}) == 7


def test_centred_votes_uses_one_shuffle_without_skew(spark):
    def run_and_verify():
        values = similarity.centred_votes(generate_reviews(spark, 1_000)).select(
            "value"
        )
        assert_rows(values, [(-1.5,), (-0.5,), (0.5,), (1.5,)] * 1_000)

    assert count_shuffled_rows(spark, run_and_verify) < 1.1 * 4_000


def test_history_initializes_in_two_shuffles_and_is_not_reshuffled_by_large_merge(
    spark, tmp_path
):
    reviews = generate_reviews(spark, 20_000)
    history = RatingHistory(spark, str(tmp_path))
    assert (
        count_shuffled_rows(spark, lambda: history.initialize(reviews)) < 2.1 * 80_000
    )
    changes = reviews.filter("ts % 80 = 0").selectExpr(
        "*", "ts AS change_id", "'delete' AS change_type"
    )
    assert count_shuffled_rows(spark, lambda: history.merge(changes)) < 40_000
    assert history.read().count() == 79_000


def test_neighbour_predictions_compress_checkpointed_votes(spark):
    reviews = generate_reviews(spark, 100)
    assert_no_uncompressed_edge_checkpoint(
        spark, lambda: similarity.neighbour_rating_predictions(reviews, reviews)
    )


def test_thousand_user_batch_does_not_shuffle_stored_ratings(spark, tmp_path):
    reviews = generate_reviews(spark, 50_000)
    scores = ProductScores(spark, str(tmp_path))
    scores.add(0, reviews)
    batch = reviews.filter("ts % 200 = 0").withColumn("rating", lit(5.0))
    assert count_shuffled_rows(spark, lambda: scores.add(1, batch)) < 100_000
    assert_rows(
        scores.read(), collect_rows(products.product_scores(reviews.union(batch)))
    )


def test_percentile_ratings_uses_one_shuffle_without_skew(spark):
    def run_and_verify():
        percentiles = normalization.percentile_ratings(
            generate_reviews(spark, 1_000)
        ).select("rating", "user_percentile")
        assert_rows(
            percentiles,
            [(1.0, 0.125), (2.0, 0.375), (3.0, 0.625), (4.0, 0.875)] * 1_000,
        )

    assert count_shuffled_rows(spark, run_and_verify) < 1.1 * 4_000


def test_pagerank_shuffles_scores_by_block(spark):
    assert_no_per_node_shuffle_per_iteration(
        spark, lambda reviews, n: network.product_pagerank(reviews, 2 * n)
    )


def test_audience_twins_does_not_shuffle_low_overlap_pairs(spark):
    assert_low_overlap_pairs_not_shuffled(spark, listings.audience_twins)


def test_co_reviewed_products_does_not_shuffle_low_overlap_pairs(spark):
    assert_low_overlap_pairs_not_shuffled(spark, similarity.co_reviewed_products)


def test_postings_with_votes_compress_losslessly_to_under_four_bytes_each():
    rng = np.random.default_rng(0)
    n_blocks = 4
    stride = 50_000
    n_cells = 400
    cell_size = 50
    member_codes = np.sort(
        [
            rng.choice(n_blocks * stride, cell_size, replace=False)
            for _ in range(n_cells)
        ]
    )
    postings = member_codes << meetings.TAG_BITS | meetings.TAG_MASK
    votes = member_codes % 5 + 1.0
    columns = {
        "cell": np.arange(n_cells).repeat(cell_size),
        "holder": postings.ravel(),
        "value": votes.ravel(),
    }
    posting_lists = meetings._build_posting_lists(
        pa.table({"part": [0] * postings.size, **columns}), n_blocks, stride
    ).slice(0, 1)
    payloads = [
        value
        for value in posting_lists.to_pylist()[0].values()
        if isinstance(value, bytes)
    ]
    assert (
        sum(len(pa.compress(payload, "lz4")) for payload in payloads)
        < 4 * postings.size
    )

    candidates = pa.Table.from_batches(
        list(
            meetings._generate_block_candidates(
                posting_lists, n_blocks, stride, lambda counts, *_: counts > 0
            )
        )
    )
    a, b = np.triu_indices(cell_size, 1)
    expected = [
        column[:, indices][member_codes[:, a] < stride].tolist()
        for indices in (a, b)
        for column in (postings, votes)
    ]
    assert sorted(zip(*candidates.to_pydict().values())) == sorted(zip(*expected))


def test_posting_encoding_round_trips_max_codes_and_tags():
    postings = np.int64(
        [2**63 - 1, 0, meetings.TAG_MASK, 2**62, 2**63 - 1 - meetings.TAG_MASK, 1]
    )
    assert (
        meetings._decode_postings(
            pa.scalar(meetings._encode_postings(postings))
        ).tolist()
        == postings.tolist()
    )


def test_reviews_unique_to_one_listing_are_shuffled_once(spark):
    user_id = when(col("id") < 200, col("id") % 100).otherwise(col("id"))
    item = struct(
        user_id.cast("string").alias("user_id"), lit(4.0).alias("rating")
    ).alias("item")
    entries = spark.range(20_000).select(expr("id DIV 100").alias("member"), item)

    def run_and_verify():
        assert_rows(
            find_similar_pairs(entries, min_shared=4, min_containment=0.5),
            [(0, 1, 100, 100, 100)],
        )

    assert count_shuffled_rows(spark, run_and_verify) < 1.5 * 20_000


def test_listing_merge_shuffles_once_for_reviews_and_once_for_scores(spark):
    df = spark.range(40_000).selectExpr(
        "id % 200 AS p", "id DIV 200 AS u", "4 AS r", "id + 1600000000 AS t"
    )
    reviews = as_reviews(
        df.union(df.filter("p = 0").withColumn("p", lit(200))), *"purt"
    )
    expected = [
        ("0", "0", 2, 0.0),
        ("200", "0", 2, 0.0),
        *[(str(i), str(i), 1, 0.0) for i in range(1, 200)],
    ]
    assert (
        count_shuffled_rows(
            spark,
            lambda: assert_rows(listings.merged_listing_scores(reviews), expected),
        )
        < 2.5 * 40_000
    )


def test_distinct_user_count_parallelism_scales_with_input_size(spark):
    catalog = spark.range(1_000).selectExpr(
        "string(id) AS product_id", "'toys' AS category", "string(NULL) AS brand"
    )
    with configured(spark, {"spark.fairstars.rowsPerSalt": 10}), measured(
        spark
    ) as metrics:
        user_counts = products.category_brand_rollup(
            generate_reviews(spark, 1_000), catalog
        ).select("level", "n_users")
        assert_rows(
            user_counts, [("brand", 1_000), ("category", 1_000), ("total", 1_000)]
        )
    assert metrics["widest"] >= 40
