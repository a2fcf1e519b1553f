"""Queries that rank products and evaluate the robustness of the ranking."""

from pyspark.sql import DataFrame, SparkSession

from fairstars.analytics import rankings, robustness
from fairstars.analytics.products import product_scores
from fairstars.jobs.backfill import YearlyRankings
from fairstars.jobs.ranking import publish_report
from fairstars.sources.scratch import new_scratch_path
from fairstars.sources.tables import read_reviews, read_table


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by max normalized rating (MNR)."""
    return rankings.top_products(product_scores(read_reviews(spark, data_dir)))


def sort_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products sorted by MNR, with row numbers."""
    return rankings.sort_products(product_scores(read_reviews(spark, data_dir)))


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top ten products to a text file as (product,score) lines."""
    return publish_report(
        top_products(spark, data_dir), new_scratch_path(spark, "ranking-report")
    )


def top_products_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten, including ties, among products with at least five reviewers of five or more reviews each."""
    return rankings.top_products_min_support(read_reviews(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each catalog category."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return rankings.top_products_per_category(read_reviews(spark, data_dir), catalog)


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products for each month, based on that month's reviews."""
    return rankings.top_products_per_month(read_reviews(spark, data_dir))


def top_products_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three products by rating relative to the user's mean."""
    return rankings.top_products_per_user(read_reviews(spark, data_dir))


def rank_within_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products within each forum and club, using only its members' scores."""
    members = read_table(spark, data_dir, "community_members")
    return rankings.rank_within_communities(read_reviews(spark, data_dir), members)


def shrunk_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by mean score, counting each user once and applying shrinkage for small samples."""
    return rankings.shrunk_product_ranking(read_reviews(spark, data_dir))


def backfill_yearly_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a snapshot of the top ten products as of the end of each past year."""
    return YearlyRankings(spark, new_scratch_path(spark, "yearly-rankings")).backfill(
        read_reviews(spark, data_dir)
    )


def ranking_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlation and top-100 overlap between rankings by MNR, mean score and mean rating."""
    return robustness.ranking_agreement(read_reviews(spark, data_dir))


def ranking_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's probability of ranking in the top ten on a random 50% sample of reviewers."""
    return robustness.ranking_stability(read_reviews(spark, data_dir))
