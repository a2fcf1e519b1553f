"""Queries that replay the stored feed or uploads through a streaming job and return the job's final tables."""

from pyspark.sql import DataFrame, SparkSession

from fairstars.sources.scratch import new_scratch_path
from fairstars.sources.tables import read_reviews, read_table
from fairstars.streaming.event_time import (
    DailyProductRatings,
    LowRatingAlerts,
    ReviewerSessions,
)
from fairstars.streaming.intake import FeedArchiver, UploadStream
from fairstars.streaming.job import StreamingJob
from fairstars.streaming.scores import LiveNormalization, LiveTopProducts, LiveUserMeans


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploaded lines into a typed table and a quarantine table, and count the rows in each per file."""
    job = UploadStream(spark, new_scratch_path(spark, "upload-stream"))
    return job.replay(read_table(spark, data_dir, "review_uploads"), "received_at")


def stream_append_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table partitioned by arrival date, deduplicating redelivered events."""
    return _replay_feed(FeedArchiver(spark, new_scratch_path(spark, "feed")), data_dir)


def stream_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize user means from historical reviews and update them incrementally from the feed."""
    job = LiveUserMeans(spark, new_scratch_path(spark, "user-means"))
    job.initialize(read_reviews(spark, data_dir))
    return _replay_feed(job, data_dir)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's top ten products by max normalized rating (MNR) after each micro-batch."""
    return _replay_feed(
        LiveTopProducts(spark, new_scratch_path(spark, "top-products")), data_dir
    )


def stream_normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize feed ratings by historical user means and flag those that exceed the product's historical MNR."""
    job = LiveNormalization(spark, new_scratch_path(spark, "scored-feed"))
    job.initialize(read_reviews(spark, data_dir))
    return _replay_feed(job, data_dir)


def stream_daily_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by product and event date, accepting events up to one day late."""
    return _replay_feed(
        DailyProductRatings(spark, new_scratch_path(spark, "daily-ratings")), data_dir
    )


def stream_low_rating_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag six-hour windows in which a product received at least five low ratings and most of its ratings were low."""
    return _replay_feed(
        LowRatingAlerts(spark, new_scratch_path(spark, "alerts")), data_dir
    )


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's reviews by event time, with a maximum gap of 30 minutes."""
    return _replay_feed(
        ReviewerSessions(spark, new_scratch_path(spark, "sessions")), data_dir
    )


def _replay_feed(job: StreamingJob, data_dir: str) -> DataFrame:
    return job.replay(read_table(job.spark, data_dir, "review_feed"), "arrived_at")
