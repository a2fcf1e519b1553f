"""Data profiling queries covering data quality, skew and distributions."""

from pyspark.sql import DataFrame, SparkSession

from fairstars.analytics import estimates, quality
from fairstars.sources.tables import read_reviews, read_table


def profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, out-of-range ratings, implausible timestamps, malformed IDs and duplicates."""
    return quality.profile_reviews(read_reviews(spark, data_dir))


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of review counts per user and per product, with cumulative shares."""
    return quality.activity_distribution(read_reviews(spark, data_dir))


def latest_review_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and earliest rating for each user-product pair."""
    return quality.latest_review_per_pair(read_reviews(spark, data_dir))


def audit_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify uploaded files that contain malformed lines or duplicate another file."""
    return quality.audit_upload_files(read_table(spark, data_dir, "review_uploads"))


def unlisted_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewed product IDs missing from the catalog, with the most likely catalog match for each."""
    return quality.unlisted_product_ids(
        read_reviews(spark, data_dir), read_table(spark, data_dir, "product_catalog")
    )


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, redelivered, invalid, future-dated and late feed events per day."""
    return quality.feed_delivery_report(read_table(spark, data_dir, "review_feed"))


def approx_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, twelve-month and cumulative distinct reviewer counts using sketches."""
    return estimates.approx_user_counts(read_reviews(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of user means, review scores and product max normalized ratings (MNR) using sketches."""
    return estimates.approx_score_quantiles(read_reviews(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and products that each account for at least 0.5% of all reviews."""
    return estimates.approx_heavy_keys(read_reviews(spark, data_dir))
