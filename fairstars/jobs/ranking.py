"""End-to-end ranking job that computes the top products from review text files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, struct, when

from fairstars.analytics.products import product_scores
from fairstars.analytics.rankings import RANKING_SCHEMA, ranking_report, top_products
from fairstars.analytics.reviewers import count_users
from fairstars.operators.skew import rebalance
from fairstars.sources.published import Release
from fairstars.sources.scratch import checkpoint
from fairstars.sources.text import (
    ACCEPTED,
    parse_reviews,
    scan_review_lines,
    validate_lines,
)

log = logging.getLogger(__name__)


def top_products_from_text(
    spark: SparkSession, path: str, t: int, k: int | None = None, float32: bool = True
) -> DataFrame:
    """Rank the products in review files, print the result and return it.

    ``path`` is a file, folder or glob, plain or compressed. Lines are rebalanced into ``k`` partitions before parsing
    to reduce skew from large gzip files; ``None`` keeps the input splits and avoids that shuffle. A single malformed
    line fails the run. Prints the partition and user counts, then ``t`` lines of ``(product,score)``.
    Scores are 32-bit floats unless ``float32`` is false.
    """
    if t < 0:
        raise ValueError(f"the number of results must not be negative, got {t}")
    lines = scan_review_lines(spark, path)
    reviews = checkpoint(
        parse_reviews(lines if k is None else rebalance(lines, k)).drop("ts")
    )
    print(f"Partitions: {reviews.rdd.getNumPartitions()}")
    print(f"Users: {count_users(reviews).first().n_users}")

    ranking = checkpoint(top_products(product_scores(reviews, float32), t))
    for row in ranking_report(ranking).toLocalIterator():
        print(row.line)
    return ranking


def publish_report(ranking: DataFrame, path: str) -> DataFrame:
    """Write a ranking's ``(product,score)`` lines, in rank order, to a single text file in a new folder."""
    report = checkpoint(ranking_report(ranking))
    report.coalesce(1).sortWithinPartitions("position").select("line").write.text(path)
    return report


@dataclass(frozen=True)
class RankingRun:
    ranking: DataFrame
    quarantine: DataFrame
    n_accepted: int
    n_rejected: int


class UploadRanking:
    """Ranking job for unvalidated files that quarantines invalid lines instead of failing the run.

    Each run publishes the tables ``current/ranking`` and ``current/quarantine`` under ``folder``. The previous run's
    tables are replaced only once the new ones are complete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        quarantine_schema = "file_name string, line string, reason string"
        self.release = Release(
            spark, folder, ranking=RANKING_SCHEMA, quarantine=quarantine_schema
        )

    def run(self, path: str, t: int) -> RankingRun:
        lines = validate_lines(
            scan_review_lines(self.spark, path, with_file_name=True), "value"
        )
        is_rejected = col("status") != ACCEPTED
        source = when(
            is_rejected, struct("file_name", col("value").alias("line"))
        ).alias("source")
        lines = checkpoint(
            lines.select("status", "product_id", "user_id", "rating", source)
        )
        ranking = top_products(product_scores(lines.filter(~is_rejected)), t)

        quarantine = lines.filter(is_rejected).select(
            "source.*", col("status").alias("reason")
        )
        self.release.publish(ranking=ranking, quarantine=quarantine)
        n_accepted, n_rejected = lines.agg(
            count_if(~is_rejected), count_if(is_rejected)
        ).first()
        log.info("accepted %d lines and rejected %d", n_accepted, n_rejected)
        return RankingRun(self.ranking(), self.quarantine(), n_accepted, n_rejected)

    def ranking(self) -> DataFrame:
        """Return the ranking from the last successful run."""
        return self.release.table("ranking").orderBy("position")

    def quarantine(self) -> DataFrame:
        """Return the raw lines rejected by the last successful run, with their file name and rejection reason."""
        return self.release.table("quarantine")


def top_products_from_uploads(
    spark: SparkSession, path: str, t: int, output_folder: str
) -> RankingRun:
    """Rank products from the valid lines at ``path``, then publish the top ``t`` and the rejected lines."""
    return UploadRanking(spark, output_folder).run(path, t)
