"""Tests that compare approximate results with exact results."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fairstars.analytics.estimates import (
    PERCENTS,
    approx_heavy_keys,
    approx_score_quantiles,
    approx_user_counts,
)
from fairstars.analytics.robustness import ranking_stability
from fairstars.plans import with_common_tables
from fairstars.sources.tables import as_reviews, read_reviews
from tests.made_up import DAY, START_OF_2021
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    data_dir,
    make_df,
    collect_rows,
)

EXACT_USER_COUNTS_SQL = """
WITH active AS (SELECT DISTINCT date_trunc('month', review_day)::DATE AS month, user_id FROM dated_scores)
SELECT month_start, count(DISTINCT user_id) FILTER (month = month_start) AS users_in_month,
    count(DISTINCT user_id) FILTER (date_diff('month', month, month_start) < 12) AS users_last_12,
    count(DISTINCT user_id) AS users_to_date
FROM (SELECT DISTINCT month AS month_start FROM active) JOIN active ON month <= month_start GROUP BY month_start
"""

EXACT_HEAVY_KEYS_SQL = """
SELECT side, id, count(*) AS est_reviews
FROM (SELECT unnest(['user', 'product']) AS side, unnest([user_id, product_id]) AS id FROM finite)
GROUP BY ALL HAVING count(*) * 200 >= (SELECT count(*) FROM finite)
"""

MEASURE_QUERIES = {
    "user_mean": "SELECT avg(rating) FROM finite GROUP BY user_id",
    "score": "SELECT score FROM finite_scores",
    "mnr": "SELECT max(score) FROM finite_scores GROUP BY product_id",
}


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.01") if request.param == "sample" else awkward_dir


def test_small_user_counts_are_exact(spark, folder):
    assert_matches_sql(
        approx_user_counts(read_reviews(spark, folder)),
        folder,
        with_common_tables(EXACT_USER_COUNTS_SQL),
    )


def test_large_user_counts_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    ts = START_OF_2021 + col("id") % 15 * 31 * DAY
    reviews = as_reviews(
        spark.range(450_000), product=lit("A"), user="id", rating=lit(3), ts=ts
    )
    estimates = sorted(collect_rows(approx_user_counts(reviews)))
    for months, (_, *counts) in enumerate(estimates, start=1):
        assert counts == pytest.approx(
            [30_000, 30_000 * min(months, 12), 30_000 * months], rel=0.03
        )
    assert_rows(approx_user_counts(reviews.union(reviews).repartition(7)), estimates)


def test_heavy_keys_are_independent_of_partitioning_and_order(spark, folder):
    reviews = read_reviews(spark, folder)
    for df in (
        reviews.repartition(9),
        reviews.orderBy("user_id"),
        reviews.repartitionByRange(5, "product_id"),
    ):
        assert_matches_sql(
            approx_heavy_keys(df), folder, with_common_tables(EXACT_HEAVY_KEYS_SQL)
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    estimates = approx_score_quantiles(
        read_reviews(spark, folder).repartition(5)
    ).collect()
    assert sorted(row[:2] for row in estimates) == [
        (measure, pct) for measure in sorted(MEASURE_QUERIES) for pct in PERCENTS
    ]
    with connect_duckdb(folder) as connection:
        values = {
            name: np.ravel(connection.sql(with_common_tables(sql)).fetchall())
            for name, sql in MEASURE_QUERIES.items()
        }
    for measure, pct, n_values, estimate in estimates:
        assert n_values == len(values[measure]) and estimate in values[measure]
        assert 100 * np.mean(values[measure] < estimate) <= pct + 0.5
        assert 100 * np.mean(values[measure] <= estimate) >= pct - 0.5


@pytest.mark.parametrize(
    "estimate",
    [approx_user_counts, approx_heavy_keys, approx_score_quantiles, ranking_stability],
)
def test_empty_input_returns_no_rows(spark, empty_dir, estimate):
    assert estimate(read_reviews(spark, empty_dir)).collect() == []


def test_stability_approximates_exact_share_over_all_user_subsets(spark):
    rng = np.random.default_rng(0)
    users = [f"u{i}" for i in range(9)] + [""]
    reviews = [
        (f"p{rng.integers(12)}", user, float(rng.integers(1, 6)), None)
        for user in users
        for _ in range(5)
    ]
    user_means = {
        user: np.mean([rating for _, author, rating, _ in reviews if author == user])
        for user in users
    }
    exact_counts = Counter()
    for user_subset in (
        subset for size in range(len(users) + 1) for subset in combinations(users, size)
    ):
        max_scores = defaultdict(lambda: -np.inf)
        for product, user, rating, _ in reviews:
            if user in user_subset:
                max_scores[product] = max(
                    max_scores[product], rating - user_means[user]
                )
        exact_counts.update(
            sorted(max_scores, key=lambda product: (-max_scores[product], product))[:3]
        )

    reviews_df = make_df(
        spark, [*reviews, ("p1", None, 5.0, 1), ("p2", "u1", np.nan, 1)]
    )
    shares = dict(collect_rows(ranking_stability(reviews_df, t=3)))
    assert set(shares) <= set(exact_counts)
    assert all(
        abs(shares.get(product, 0) - exact_counts[product] / 2 ** len(users)) < 0.06
        for product in exact_counts
    )
    assert (
        dict(collect_rows(ranking_stability(reviews_df.repartition(3), t=3))) == shares
    )


def test_stability_includes_other_products_when_one_has_all_top_scores(spark):
    ratings = {"hit": 5.0, "flop": 1.0}
    reviews = [
        (product, f"u{user}", rating, 1)
        for user in range(300)
        for product, rating in ratings.items()
    ]
    assert_rows(
        ranking_stability(make_df(spark, reviews), t=2, trials=50),
        [("hit", 1.0), ("flop", 1.0)],
    )
