"""Queries that load, export and maintain persisted review tables and return the written data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from fairstars.jobs.archive import ReviewArchive, purge_paid_reviewers
from fairstars.jobs.history import RatingHistory
from fairstars.jobs.incremental import ScoreRefresh
from fairstars.jobs.release import CurrentRanking
from fairstars.jobs.transfer import UploadIntake, export_reviews
from fairstars.operators.ordering import split_by_range
from fairstars.operators.skew import rebalance
from fairstars.sources.scratch import new_scratch_path
from fairstars.sources.tables import read_reviews, read_table

PARTITIONS = 16
BATCHES = 2


def rebalance_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition all reviews evenly into 16 partitions and add a ``partition_id`` column."""
    return rebalance(read_reviews(spark, data_dir), PARTITIONS).withColumn(
        "partition_id", spark_partition_id()
    )


def export_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reviews as text lines, route unserializable ones to a side table, and read both back."""
    return export_reviews(
        read_reviews(spark, data_dir), new_scratch_path(spark, "export")
    )


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route uploaded lines to a typed table or a quarantine table, and return each line's outcome."""
    intake = UploadIntake(spark, new_scratch_path(spark, "uploads"))
    intake.ingest(read_table(spark, data_dir, "review_uploads"))
    return intake.outcomes()


def append_new_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert uploaded reviews that are not yet in the archive, and return the inserted rows."""
    return _create_review_archive(spark, data_dir).insert_uploads(
        read_table(spark, data_dir, "review_uploads")
    )


def apply_review_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log of edits and withdrawals into the archive in batches, and return the updated archive."""
    archive = _create_review_archive(spark, data_dir)
    for changes in split_by_range(
        read_table(spark, data_dir, "review_changes"), col("change_id"), BATCHES
    ):
        archive.apply_changes(changes)
    return archive.read()


def review_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log in batches and return the SCD Type 2 rating history per user and product."""
    history = RatingHistory(spark, new_scratch_path(spark, "rating-history"))
    history.initialize(read_reviews(spark, data_dir))
    for changes in split_by_range(
        read_table(spark, data_dir, "review_changes"), col("change_id"), BATCHES
    ):
        history.merge(changes)
    return history.read()


def publish_current_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply new events, edits, withdrawals and bans, publish the active reviews, and return their ranking."""
    table_names = ["reviews", "review_feed", "review_changes", "reviewer_labels"]
    tables = [read_table(spark, data_dir, name) for name in table_names]
    return CurrentRanking(spark, new_scratch_path(spark, "release")).run(*tables)


def refresh_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the archive's stored scores, and compare each product's mnr and position before and after."""
    refresh = ScoreRefresh(spark, new_scratch_path(spark, "scores"))
    refresh.initialize(read_reviews(spark, data_dir))
    refresh.merge(read_table(spark, data_dir, "review_feed"))
    return refresh.movements()


def rescore_without_shills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews, excluding confirmed paid accounts, and compare the affected products' scores."""
    labels = read_table(spark, data_dir, "reviewer_labels")
    return purge_paid_reviewers(
        read_reviews(spark, data_dir),
        labels,
        new_scratch_path(spark, "reviews-without-shills"),
    )


def _create_review_archive(spark: SparkSession, data_dir: str) -> ReviewArchive:
    archive = ReviewArchive(spark, new_scratch_path(spark, "archive"))
    archive.initialize(read_reviews(spark, data_dir))
    return archive
