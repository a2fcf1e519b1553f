"""Test review graphs, collusion rings and duplicate listings on small inputs with known results."""

from fairstars.analytics.collusion import lockstep_reviewer_pairs, reviewer_rings
from fairstars.analytics.listings import merged_listing_scores
from fairstars.analytics.network import review_graph_components, review_graph_core
from tests.made_up import DAY, START_OF_2021
from tests.support import assert_rows, make_df


def links(spark, edges: str):
    """Build a reviews DataFrame from two-character tokens, each a product ID followed by a user ID."""
    return make_df(
        spark, [(product, user, 3.0, None) for product, user in edges.split()]
    )


def test_k_core_iteratively_prunes_dangling_path_and_keeps_cycle(strained):
    cycle = "A1 A2 B1 B2"
    dangling_path = "B3 C3 C4 D4 D5 E5 E5"
    core = review_graph_core(links(strained, f"{cycle} {dangling_path}"), min_links=2)
    assert_rows(
        core,
        [("product", "A", 2), ("product", "B", 2), ("user", "1", 2), ("user", "2", 2)],
    )


def test_user_and_product_with_same_id_are_not_connected(spark):
    first_component = [("product", "A"), ("product", "C"), ("user", "B")]
    second_component = [("product", "B"), ("user", "A")]
    assert_rows(
        review_graph_components(links(spark, "AB CB BA")),
        [(*node, "A", 1, 2) for node in first_component]
        + [(*node, "B", 1, 1) for node in second_component],
    )


def test_ring_transitively_connects_reviewers_exactly_two_days_apart(spark):
    delays = {"ann": 0, "bob": 2 * DAY, "cy": 4 * DAY, "too late": 6 * DAY + 1}
    reviews = [
        (product, user, 5.0, START_OF_2021 + delay)
        for product in "ABCD"
        for user, delay in delays.items()
    ]
    rings = reviewer_rings(lockstep_reviewer_pairs(make_df(spark, reviews * 2)))
    assert_rows(
        rings, [("ann", "ann", 3, 1), ("bob", "ann", 3, 2), ("cy", "ann", 3, 1)]
    )


def test_repeat_review_two_days_later_does_not_create_self_pair(spark):
    delays = [("ann", 0), ("ann", 2 * DAY), ("bob", DAY)]
    reviews = [
        (product, user, 5.0, START_OF_2021 + delay)
        for product in "ABCD"
        for user, delay in delays
    ]
    assert_rows(lockstep_reviewer_pairs(make_df(spark, reviews)), [("ann", "bob", 4)])


def test_listings_merge_when_overlap_is_at_least_half_of_smaller_listing(spark):
    user_ids = {
        "A": range(8),
        "B": range(4, 24),
        "C": range(20, 24),
        "just under half": [*range(12, 16), *range(30, 35)],
    }
    reviews = [
        (product, f"u{user_id}", 4.0, START_OF_2021)
        for product in user_ids
        for user_id in user_ids[product]
    ]
    assert_rows(
        merged_listing_scores(make_df(spark, reviews)),
        [(product, "A", 3, 0.0) for product in "ABC"]
        + [("just under half", "just under half", 1, 0.0)],
    )


def test_duplicate_reviews_count_once_per_listing(strained):
    user_ids = {
        "A": [*range(8), 0, 0, *[1, 7] * 50],
        "B": range(4, 24),
        "under half": [*range(12, 16), *range(30, 35)],
    }
    user_ids["under half"] += [12, *[13] * 50]
    ratings = {"A": 0.0, "B": -0.0, "under half": 0.0}
    reviews = [
        (product, f"u{user_id}", ratings[product], START_OF_2021)
        for product in user_ids
        for user_id in user_ids[product]
    ]
    assert_rows(
        merged_listing_scores(make_df(strained, reviews)),
        [("A", "A", 2, 0.0), ("B", "A", 2, 0.0), ("under half", "under half", 1, 0.0)],
    )
