"""Queries on reviewers, normalized ratings and product scores."""

from pyspark.sql import DataFrame, SparkSession

from fairstars.analytics import normalization, products, reviewers, timelines
from fairstars.sources.tables import read_reviews, read_table

START_OF_2024 = 1_704_067_200


def project_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user, rating and product of each review, dropping the timestamp."""
    return reviewers.project_user_ratings(read_reviews(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, count and mean of each user's ratings."""
    return reviewers.user_rating_stats(read_reviews(spark, data_dir))


def count_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct users with at least one rating."""
    return reviewers.count_users(read_reviews(spark, data_dir))


def user_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sorted list of reviewed products and mean rating."""
    return reviewers.user_product_lists(read_reviews(spark, data_dir))


def user_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each user's sorted list of reviewed products, with 100 products per page."""
    return reviewers.user_product_pages(read_reviews(spark, data_dir))


def explode_user_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened user profiles: one row per product in a user's list, with the user's mean rating."""
    return reviewers.user_product_means(read_reviews(spark, data_dir))


def attach_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each user-product pair and its user mean to the pair's reviews of four stars or more."""
    reviews = read_reviews(spark, data_dir)
    favourable = reviewers.favourable_reviews(reviews)
    means = reviewers.user_product_means(reviews)
    return reviewers.attach_user_mean(
        favourable, means, reviewers.estimate_join_sizes(reviews)
    )


def reviewer_harshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each user's rating bias relative to other reviewers of the same products."""
    return reviewers.reviewer_harshness(read_reviews(spark, data_dir))


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reviewer retention and mean score by cohort month and months since first review."""
    return reviewers.reviewer_cohorts(read_reviews(spark, data_dir))


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each rating by subtracting the user's mean rating."""
    return normalization.normalize_ratings(read_reviews(spark, data_dir))


def standardize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each rating to a z-score within the user's ratings."""
    return normalization.standardize_ratings(read_reviews(spark, data_dir))


def percentile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each rating to a percentile rank within the user's ratings."""
    return normalization.percentile_ratings(read_reviews(spark, data_dir))


def point_in_time_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each rating by subtracting the mean of the user's earlier ratings."""
    return normalization.point_in_time_ratings(read_reviews(spark, data_dir))


def max_normalized_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's max normalized rating (MNR): the maximum of rating minus user mean."""
    return products.product_scores(read_reviews(spark, data_dir))


def product_score_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review that determines each product's MNR, and the highest score from any other user."""
    return products.product_score_evidence(read_reviews(spark, data_dir))


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, a star rating histogram and score statistics for each product."""
    return products.product_rating_summary(read_reviews(spark, data_dir))


def time_decayed_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decayed mean product scores as of the start of 2024, with a one-year half-life."""
    return products.time_decayed_product_scores(
        read_reviews(spark, data_dir), as_of=START_OF_2024
    )


def category_brand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up review volume, reach and scores by brand, by category and overall."""
    return products.category_brand_rollup(
        read_reviews(spark, data_dir), read_table(spark, data_dir, "product_catalog")
    )


def product_rolling_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean rating and MNR over a rolling 90-day window ending on each review date."""
    return timelines.product_rolling_scores(read_reviews(spark, data_dir))


def product_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score trend, as change per year, for each product with enough reviews."""
    return timelines.product_rating_trends(read_reviews(spark, data_dir))


def product_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the strongest change point in scores for each product with enough reviews."""
    return timelines.product_change_points(read_reviews(spark, data_dir))


def product_review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a product's review volume spiked to many times its baseline."""
    return timelines.product_review_bursts(read_reviews(spark, data_dir))
