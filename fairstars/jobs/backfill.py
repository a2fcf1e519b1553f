"""Backfill of point-in-time year-end rankings, stored as one snapshot per year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lead,
    sequence,
    struct,
)

from fairstars.analytics.rankings import RANKING_COLUMNS, RANKING_SCHEMA, ranking_order
from fairstars.analytics.reviewers import rating_totals
from fairstars.functions.calendar import utc_date
from fairstars.functions.validity import has_valid_rating_and_time
from fairstars.operators.ordering import top_per_group
from fairstars.operators.skew import join_summary
from fairstars.sources.published import PublishedFolder

SNAPSHOT_SCHEMA = f"as_of_year int, {RANKING_SCHEMA}"


def _with_year(reviews: DataFrame) -> DataFrame:
    return reviews.filter(has_valid_rating_and_time()).withColumn(
        "year", F.year(utc_date(col("ts")))
    )


def rankings_as_of(reviews: DataFrame, years: Sequence[int], t: int = 10) -> DataFrame:
    """Compute the top ``t`` products as of the end of each of ``years``, using point-in-time reviews and user means.

    All years share one join: each user's cumulative means are collected into an array with at most one entry per
    calendar year, and each review is scored against the entries from its own year onwards.
    """
    valid_reviews = _with_year(reviews).filter(col("year") <= max(years))
    cumulative_window = Window.partitionBy("user_id").orderBy("year")
    valid_to_year = lead("year", default=max(years) + 1).over(cumulative_window) - 1
    cumulative_means = rating_totals(valid_reviews, "user_id", "year").select(
        "user_id",
        F.sum("n_reviews").over(cumulative_window).alias("n_reviews"),
        (
            F.sum("rating_sum").over(cumulative_window)
            / F.sum("n_reviews").over(cumulative_window)
        ).alias("user_mean"),
        sequence("year", valid_to_year).alias("years"),
    )
    user_histories = (
        cumulative_means.withColumn("as_of_year", explode("years"))
        .filter(col("as_of_year").isin(list(years)))
        .groupBy("user_id")
        .agg(
            collect_list(struct("as_of_year", "user_mean")).alias("history"),
            F.max("n_reviews").alias("n_reviews"),
        )
    )
    scores = (
        join_summary(valid_reviews, user_histories, ["user_id"], "n_reviews")
        .select("product_id", "rating", "year", inline("history"))
        .filter(col("as_of_year") >= col("year"))
        .groupBy("as_of_year", "product_id")
        .agg(F.max(col("rating") - col("user_mean")).alias("mnr"))
    )
    return top_per_group(scores, ["as_of_year"], ranking_order(), t).select(
        "as_of_year", *RANKING_COLUMNS
    )


class YearlyRankings:
    """A table of year-end rankings partitioned by ``as_of_year``. A rebuild overwrites only the requested years."""

    def __init__(self, spark: SparkSession, folder: str, t: int = 10):
        self.snapshots = PublishedFolder(spark, folder)
        self.t = t

    def backfill(self, reviews: DataFrame) -> DataFrame:
        """Build missing partitions from the first to the last review year, and return all snapshots in that range."""
        first_year, last_year = (
            _with_year(reviews).agg(F.min("year"), F.max("year")).first()
        )
        if first_year is None:
            return self.read().limit(0)
        self.snapshots.recover()
        existing_partitions = self.snapshots.parts()
        self.rebuild(
            reviews,
            [
                year
                for year in range(first_year, last_year + 1)
                if f"as_of_year={year}" not in existing_partitions
            ],
        )
        return self.read().filter(col("as_of_year").between(first_year, last_year))

    def rebuild(self, reviews: DataFrame, years: Sequence[int]) -> None:
        if years:
            self.snapshots.replace_partitions(
                rankings_as_of(reviews, years, self.t), "as_of_year", years
            )

    def read(self) -> DataFrame:
        return self.snapshots.read(SNAPSHOT_SCHEMA)

    def snapshot(self, year: int) -> DataFrame:
        return self.read().filter(col("as_of_year") == year)
