"""Tests for the analytics functions on small synthetic datasets with hand-computed expected rows."""

from datetime import date
from math import sqrt

import pytest

from fairstars.analytics import (
    collusion,
    listings,
    network,
    normalization,
    products,
    quality,
    rankings,
    reviewers,
    robustness,
    similarity,
    timelines,
)
from fairstars.sources.tables import SCHEMAS
from tests.made_up import DAY, START_OF_2021, to_utc_datetime
from tests.support import assert_rows, make_df


def day(offset: int) -> int:
    return START_OF_2021 + offset * DAY


# Ann's mean rating is 3 and Bob's and Cy's are 4, so the scores per user are 2, 0, -2; 1, -2, 1; 0, 0.
EXAMPLE_REVIEWS = [
    *[("A", "ann", 5.0, day(0)), ("B", "ann", 3.0, day(0)), ("C", "ann", 1.0, day(31))],
    *[
        ("A", "bob", 5.0, day(31)),
        ("A", "bob", 2.0, day(32)),
        ("B", "bob", 5.0, day(33)),
    ],
    *[("B", "cy", 4.0, day(0)), ("C", "cy", 4.0, day(0))],
]
THREE_REVIEWS = [("A", "u", 5.0, 1), ("B", "u", 1.0, 1), ("A", "v", 3.0, 1)]


@pytest.fixture(scope="module")
def shop(spark):
    return make_df(spark, EXAMPLE_REVIEWS)


def make_reviews_df(spark, **by_user: str):
    """Build a reviews DataFrame from each user's two-character product/rating tokens, e.g. u="A5 B1"."""
    return make_df(
        spark,
        [
            (product, user, float(rating), 1)
            for user, tokens in by_user.items()
            for product, rating in tokens.split()
        ],
    )


def make_catalog_df(spark, *rows):
    return make_df(
        spark,
        [(*row, None, None, None)[:4] for row in rows],
        SCHEMAS["product_catalog"],
    )


def test_user_ratings_projection_stats_and_pagination(shop):
    user_ratings_df = reviewers.project_user_ratings(shop.filter("product_id = 'A'"))
    assert_rows(
        user_ratings_df, [("ann", 5.0, "A"), ("bob", 5.0, "A"), ("bob", 2.0, "A")]
    )
    assert_rows(
        reviewers.user_rating_stats(shop),
        [("ann", 9.0, 3, 3.0), ("bob", 12.0, 3, 4.0), ("cy", 8.0, 2, 4.0)],
    )
    pages = [
        ("ann", 0, "AB"),
        ("ann", 1, "C"),
        ("bob", 0, "AA"),
        ("bob", 1, "B"),
        ("cy", 0, "BC"),
    ]
    assert_rows(
        reviewers.user_product_pages(shop, 2),
        [(user, page, list(product_ids)) for user, page, product_ids in pages],
    )


def test_harshness_compares_with_other_users_only(spark):
    assert_rows(
        reviewers.reviewer_harshness(
            make_df(spark, [*EXAMPLE_REVIEWS, ("D", "di", 1.0, 1), ("D", "di", 5.0, 2)])
        ),
        [
            ("ann", 3, 3, -1.0, 2.0),
            ("bob", 3, 3, -0.5, 1.5),
            ("cy", 2, 2, 1.5, 1.5),
            ("di", 2, 0, None, None),
        ],
    )


def test_monthly_reviewer_cohorts(shop):
    january = date(2021, 1, 1)
    february = date(2021, 2, 1)
    expected = [
        (january, 0, 2, 1.0, 0.5),
        (january, 1, 1, 0.5, -2.0),
        (february, 0, 1, 1.0, 0.0),
    ]
    assert_rows(reviewers.reviewer_cohorts(shop), expected)


def test_tied_ratings_get_same_percentile(shop):
    percentiles = [5 / 6, 1 / 2, 1 / 6, 2 / 3, 1 / 6, 2 / 3, 1 / 2, 1 / 2]
    assert_rows(
        normalization.percentile_ratings(shop),
        [(*row, percentile) for row, percentile in zip(EXAMPLE_REVIEWS, percentiles)],
    )


def test_point_in_time_history_excludes_reviews_with_same_timestamp(shop):
    no_prior = (0, None, None)
    priors = [
        no_prior,
        no_prior,
        (2, 4.0, -3.0),
        no_prior,
        (1, 5.0, -3.0),
        (2, 3.5, 1.5),
        no_prior,
        no_prior,
    ]
    assert_rows(
        normalization.point_in_time_ratings(shop),
        [row + prior for row, prior in zip(EXAMPLE_REVIEWS, priors)],
    )


def test_runner_up_is_best_score_from_different_user(shop):
    assert_rows(
        products.product_score_evidence(shop),
        [
            ("A", 2.0, "ann", 5.0, day(0), 3, 1.0),
            ("B", 1.0, "bob", 5.0, day(33), 3, 0.0),
            ("C", 0.0, "cy", 4.0, day(0), 2, -2.0),
        ],
    )


def test_rating_summary_with_odd_and_even_review_counts(shop):
    assert_rows(
        products.product_rating_summary(shop),
        [
            ("A", 3, 2, 4.0, [0, 1, 0, 0, 2], 1 / 3, -2.0, 1.0, 2.0, sqrt(13 / 3)),
            ("B", 3, 3, 4.0, [0, 0, 1, 1, 1], 1 / 3, 0.0, 0.0, 1.0, sqrt(1 / 3)),
            ("C", 2, 2, 2.5, [1, 0, 0, 1, 0], -1.0, -2.0, -1.0, 0.0, sqrt(2)),
        ],
    )


def test_time_decay_has_one_year_half_life_and_excludes_future_reviews(spark):
    reviews_df = make_df(
        spark,
        [
            ("A", "u", 5.0, day(365)),
            ("B", "u", 2.0, day(0)),
            ("C", "u", 1.0, day(365) + 1),
        ],
    )
    assert_rows(
        products.time_decayed_product_scores(reviews_df, day(365)),
        [("A", 1.0, 1.0), ("B", 0.5, -2.0)],
    )


def test_rollup_groups_unlisted_products_under_null_category(spark, shop):
    toys_stats = (3, 2, 1, 4.0, 2 / 3, 2.0)
    unknown_stats = (5, 3, 2, 17 / 5, 1 / 5, 1.0)
    assert_rows(
        products.category_brand_rollup(
            shop,
            make_catalog_df(
                spark, ["A", "toys", "acme"], ["B"], ["unsold", "toys", "other"]
            ),
        ),
        [
            *[
                ("brand", "toys", "acme", *toys_stats),
                ("category", "toys", None, *toys_stats),
            ],
            *[
                ("brand", None, None, *unknown_stats),
                ("category", None, None, *unknown_stats),
            ],
            ("total", None, None, 8, 3, 3, 29 / 8, 3 / 8, 2.0),
        ],
    )


def test_rolling_window_includes_exactly_89_preceding_days(spark):
    reviews_df = make_df(
        spark,
        [
            ("A", "u", 5.0, day(0)),
            ("A", "u", 3.0, day(90) - 1),
            ("A", "u", 1.0, day(90)),
        ],
    )
    assert_rows(
        timelines.product_rolling_scores(reviews_df).drop("product_id"),
        [
            (date(2021, 1, 1), 1, 5.0, 2.0),
            (date(2021, 3, 31), 2, 4.0, 2.0),
            (date(2021, 4, 1), 2, 2.0, 0.0),
        ],
    )


def test_trend_requires_ten_reviews_and_two_distinct_days(spark):
    rising_rows = [("rising", "u", 2.0, day(0)), ("rising", "u", 5.0, day(730))] * 5
    single_day_rows = [
        ("one day", "v", 2.0, day(0)),
        ("one day", "v", 5.0, day(1) - 1),
    ] * 5
    low_count_rows = [("few", *row[1:]) for row in rising_rows[:9]]
    assert_rows(
        timelines.product_rating_trends(
            make_df(spark, rising_rows + single_day_rows + low_count_rows)
        ),
        [("rising", 10, 1.5)],
    )


def test_change_point_maximizes_split_statistic(spark):
    reviews_df = make_df(
        spark,
        [
            ("A", "u", rating, day(offset))
            for offset, rating in enumerate([5.0] * 3 + [1.0] * 5)
        ],
    )
    expected = [("A", date(2021, 1, 4), 3, 5, 2.5, -1.5, 4 / sqrt(1 / 3 + 1 / 5))]
    assert_rows(timelines.product_change_points(reviews_df, min_reviews=2), expected)


def test_burst_baseline_includes_exactly_28_preceding_days(spark):
    baselines = {"drowned": (45, 28), "just enough": (44, 28), "forgotten": (45, 29)}
    rows = [
        (product, "u", 5.0, day(29 - age_days))
        for product, (count, age_days) in baselines.items()
        for _ in range(count)
    ]
    rows += [(product, "u", 1.0, day(29)) for product in baselines] * 8 + [
        ("too few", "u", 1.0, day(29))
    ] * 7
    bursts_df = (
        timelines.product_review_bursts(make_df(spark, rows))
        .filter("review_day = '2021-01-30'")
        .drop("review_day")
    )
    assert_rows(
        bursts_df, [("just enough", 8, 44, 1.0, 5.0), ("forgotten", 8, 0, 1.0, None)]
    )


def test_shrunk_scores_count_one_vote_per_user(shop):
    expected = [("A", 2, 1.5 / 12, 1), ("B", 3, 1 / 13, 2), ("C", 2, -2 / 12, 3)]
    assert_rows(rankings.shrunk_product_ranking(shop), expected)


def test_community_ranking_deduplicates_members_per_community(spark, shop):
    members = [
        (1, "bob", "x"),
        (2, "bob", "x"),
        (3, "cy", "x"),
        (4, "cy", ""),
        (5, "ann", None),
    ]
    assert_rows(
        rankings.rank_within_communities(
            shop, make_df(spark, members, SCHEMAS["community_members"])
        ),
        [
            *[
                ("x", 1, "A", 2, 1, 1.0),
                ("x", 2, "B", 2, 2, 1.0),
                ("x", 3, "C", 1, 1, 0.0),
            ],
            *[("", 1, "B", 1, 1, 0.0), ("", 2, "C", 1, 1, 0.0)],
        ],
    )


def test_ranking_agreement_uses_average_rank_for_ties(shop):
    expected = [
        ("avg_rating", "avg_score", 1.0),
        ("avg_rating", "mnr", sqrt(0.75)),
        ("avg_score", "mnr", sqrt(0.75)),
    ]
    assert_rows(
        robustness.ranking_agreement(shop, top=2), [(*row, 2) for row in expected]
    )


def test_profile_counts_data_quality_issues(spark):
    rows = [
        ("A", "u", 5.0, day(0)),
        ("A", "u", 4.5, 0),
        (" A", "", 1.0, day(0)),
        *[(None, "u", None, None)] * 3,
    ]
    assert_rows(
        quality.profile_reviews(make_df(spark, rows)), [(6, 3, 1, 1, 1, 2, 2, 2, 1)]
    )


def test_activity_distribution_shares_are_reverse_cumulative(shop):
    expected = [
        (entity_type, *row)
        for entity_type in ("user", "product")
        for row in [(2, 1, 1.0, 1.0), (3, 2, 2 / 3, 6 / 8)]
    ]
    assert_rows(quality.activity_distribution(shop), expected)


def test_latest_review_treats_null_timestamp_as_oldest_and_breaks_ties_by_highest_rating(
    spark,
):
    reviews_df = make_df(
        spark,
        [
            ("A", "u", 5.0, None),
            ("A", "u", 4.0, -1),
            ("A", "u", 3.0, 7),
            ("A", "u", 2.0, 7),
        ],
    )
    assert_rows(
        quality.latest_review_per_pair(reviews_df), [("u", "A", 3.0, 7, 5.0, 4)]
    )


def test_duplicate_files_require_same_multiset_of_lines(spark):
    valid_line = "A,u,5,1"
    lines = [
        ("a", valid_line),
        ("a", "cut"),
        ("b", "cut"),
        ("b", valid_line),
        ("c", valid_line),
        ("c", "cut"),
        ("c", "cut"),
        ("d", valid_line),
    ]
    uploads = [
        (line_id, file_name, to_utc_datetime(0), line)
        for line_id, (file_name, line) in enumerate(lines)
    ]
    assert_rows(
        quality.audit_upload_files(make_df(spark, uploads, SCHEMAS["review_uploads"])),
        [
            ("a", 2, 1, 1, None),
            ("b", 2, 1, 2, "a"),
            ("c", 3, 2, 5, None),
            ("d", 1, 0, None, None),
        ],
    )


def test_unlisted_id_suggestion_requires_unique_catalog_match(spark):
    reviews_df = make_df(
        spark,
        [(product, "u", 3.0, 1) for product in ["AB", '"ab" ', '"ab" ', "Cd", "new"]],
    )
    unlisted_df = quality.unlisted_product_ids(
        reviews_df, make_catalog_df(spark, ["AB"], ["CD"], ["cd"])
    )
    assert_rows(unlisted_df, [('"ab" ', 2, "AB"), ("Cd", 1, None), ("new", 1, None)])


def test_delivery_report_groups_by_arrival_date(spark):
    events = [
        *[(1, 4.0, day(0))] * 3,
        (2, 4.0, day(0) - 1),
        (3, 4.0, day(1) + 1),
        (4, None, day(1)),
    ]
    feed_df = make_df(
        spark,
        [
            (event_id, "A", "u", *rest, to_utc_datetime(day(1)))
            for event_id, *rest in events
        ],
        SCHEMAS["review_feed"],
    )
    assert_rows(
        quality.feed_delivery_report(feed_df), [(date(2021, 1, 2), 4, 2, 1, 1, 1)]
    )


def test_scores_with_and_without_paid_reviewers(spark, shop):
    labels_df = make_df(
        spark,
        [("ann", True, to_utc_datetime(0)), ("bob", None, to_utc_datetime(0))],
        SCHEMAS["reviewer_labels"],
    )
    expected = [
        ("A", 1, 2, 2.0, 1.0, 4.0, 3.5),
        ("B", 1, 2, 1.0, 1.0, 4.0, 4.5),
        ("C", 1, 1, 0.0, 0.0, 2.5, 4.0),
    ]
    assert_rows(collusion.paid_reviewer_impact(shop, labels_df), expected)


def test_ring_targets_compare_member_and_non_member_ratings(spark):
    reviews_df = make_reviews_df(spark, u="A5 B1 C5", v="A4 B1", outsider="A2 C2")
    rings_df = make_df(
        spark, [("u", "u"), ("v", "u")], "user_id string, ring_id string"
    )
    expected = [("u", "A", 2, 4.5, 1, 2.0, 2.5), ("u", "B", 2, 1.0, 0, None, None)]
    assert_rows(collusion.ring_targets(reviews_df, rings_df, min_members=2), expected)


def test_lift_and_preferences_of_co_reviewed_products(spark):
    pairs_df = similarity.co_reviewed_products(
        make_df(spark, [*EXAMPLE_REVIEWS, ("D", "di", 1.0, 1)]), min_common=2
    )
    assert_rows(pairs_df, [("A", "B", 2, 4 / 3, 1, 1), ("B", "C", 2, 4 / 3, 1, 0)])


def test_mean_centred_cosine_similarity_and_neighbour_predictions(spark):
    # The first three users' mean-centred ratings are (1, 1, -2), (1, 0, -1) and (-1, -1, 2).
    reviews_df = make_reviews_df(
        spark, u="A5 B5 C2", v="A5 B4 C3", w="A1 B1 C4", x="A4 Z1"
    )
    expected = [("A", 1, "B", 3, 0.816496581), ("B", 1, "A", 3, 0.816496581)]
    assert_rows(similarity.similar_products(reviews_df, min_common=3), expected)
    expected = [("u", 1, "v", 3, 0.866025404), ("v", 1, "u", 3, 0.866025404)]
    assert_rows(similarity.similar_reviewers(reviews_df, min_common=3), expected)
    predictions_df = similarity.neighbour_rating_predictions(
        reviews_df, make_reviews_df(spark, x="B1 C1", stranger="A1"), min_common=3
    )
    assert_rows(predictions_df, [("x", "B", 1, 4.0), ("x", "C", 0, 2.5)])


def test_audience_jaccard_threshold_is_inclusive(spark):
    audiences = {"A": "abcdef", "B": "cdefgh", "C": "abcdxyz", "small": "cdef"}
    reviews_df = make_df(
        spark,
        [
            (product, user, 3.0, 1)
            for product, users in audiences.items()
            for user in users
        ],
    )
    assert_rows(listings.audience_twins(reviews_df), [("A", "B", 4, 0.5)])


def test_pagerank_single_iteration(shop):
    # All four nodes start with rank 1/4. Ann contributes all of hers to A, and Bob splits his between A and B.
    expected = [("A", 2, 0.15 / 4 + 0.85 * 3 / 8), ("B", 1, 0.15 / 4 + 0.85 / 8)]
    assert_rows(network.product_pagerank(shop, steps=1), expected)
