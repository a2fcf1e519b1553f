"""Incrementally update stored user means and product scores from new reviews.

Each table write is versioned by batch id and computed from the state before that batch. Retries are therefore
idempotent: rerunning a failed batch skips the tables it already committed and writes the rest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from fairstars.analytics.rankings import ranking_order
from fairstars.analytics.reviewers import USER_PRODUCT_KEY, rating_totals
from fairstars.functions.delivery import arrival_day, is_late
from fairstars.functions.validity import is_finite
from fairstars.operators.ordering import number_rows
from fairstars.operators.skew import join_summary
from fairstars.sources.scratch import Steps
from fairstars.sources.stored import BatchTable, KeyedTable
from fairstars.sources.tables import REVIEW_SCHEMA

ARCHIVE_BATCH = 0
BEST_RATING_SCHEMA = "user_id string, product_id string, rating double"
SCORE_SCHEMA = "product_id string, mnr double, user_id string"


class EventLog:
    """Deduplicated log of an at-least-once feed, partitioned by the UTC day of each event's first arrival.

    A redelivered event matches the original in every column, including ``arrived_at``, so both have the same arrival
    day regardless of the delay. Deduplication therefore only reads the ids for the days present in a batch.
    ``extra_fields`` lists additional columns to store, with their types.
    """

    def __init__(
        self, spark: SparkSession, path: str, extra_fields: Sequence[str] = ()
    ):
        schema = ", ".join(
            [
                f"event_id bigint, {REVIEW_SCHEMA}, arrival_day date, is_late boolean",
                *extra_fields,
            ]
        )
        self.table = BatchTable(spark, path, schema, partition_by=["arrival_day"])
        self._ids = KeyedTable(
            spark,
            f"{path}/_ids",
            "arrival_day date, event_id bigint",
            ["arrival_day", "event_id"],
        )

    def add(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Store and return the events not seen in earlier batches. ``is_late`` flags a delay of more than a day."""
        events = events.withColumns(
            {"arrival_day": arrival_day(), "is_late": is_late()}
        )
        new_events = events.select(*self.table.columns).dropDuplicates(["event_id"])
        if previous_batch_ids := self.table.batches(before=batch_id):
            for unindexed_batch_id in sorted(
                {*previous_batch_ids} - {*self._ids.versions.batches()}
            ):
                self._ids.upsert(
                    unindexed_batch_id, self.table.read_batch(unindexed_batch_id)
                )
            new_events = new_events.join(
                self._ids.near(events, before=batch_id), "event_id", "left_anti"
            )
        self.table.commit(batch_id, new_events)
        return self.table.read_batch(batch_id)


class UserTotals:
    """Running totals per user: ``n_reviews``, ``rating_sum`` and ``n_new`` (reviews added since the archive load)."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "user_id string, n_reviews bigint, n_new bigint, rating_sum double"
        self.table = KeyedTable(spark, path, schema, ["user_id"])

    def add(self, batch_id: int, reviews: DataFrame) -> None:
        """Add a batch of reviews, upserting totals only for the affected users."""
        batch_totals = rating_totals(reviews.filter(is_finite()), "user_id")
        batch_totals = batch_totals.withColumn(
            "n_new", lit(0) if batch_id == ARCHIVE_BATCH else col("n_reviews")
        )
        previous_totals = self.table.read(
            before=batch_id, keys=batch_totals.select("user_id")
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("n_reviews", "n_new", "rating_sum")
        ]
        self.table.upsert(
            batch_id,
            batch_totals.unionByName(previous_totals)
            .groupBy("user_id")
            .agg(*sum_exprs),
        )

    def read(self, users: DataFrame | None = None) -> DataFrame:
        return self.table.read(keys=users).withColumn(
            "avg_rating", col("rating_sum") / col("n_reviews")
        )


class ProductScores:
    """Per-product mnr scores and the minimal state needed for exact incremental updates.

    A new review changes its user's mean and therefore the scores of all that user's earlier reviews. Only a user's
    highest rating of a product can determine its mnr, so the state consists of those ratings and the user totals. The
    highest ratings are stored twice to support lookups by user and by product.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.users = UserTotals(spark, f"{folder}/users")
        self.by_user, self.by_product = [
            KeyedTable(
                spark,
                f"{folder}/best_by_{key[0]}",
                BEST_RATING_SCHEMA,
                key,
                {"rating": F.max},
            )
            for key in (USER_PRODUCT_KEY, USER_PRODUCT_KEY[::-1])
        ]
        self.table = KeyedTable(spark, f"{folder}/scores", SCORE_SCHEMA, ["product_id"])

    def add(self, batch_id: int, reviews: DataFrame) -> None:
        """Add a batch of reviews and upsert the affected scores."""
        applied_batch_ids = self.table.versions.batches()
        if batch_id in applied_batch_ids:
            return
        self.users.add(batch_id, reviews)
        self.by_user.upsert(
            batch_id,
            reviews.filter(is_finite())
            .groupBy(*USER_PRODUCT_KEY)
            .agg(F.max("rating").alias("rating")),
        )
        self.by_product.upsert(batch_id, self.by_user.changes(batch_id))

        updated_users = self.users.table.changes(batch_id)
        # No need to merge versions: the highest rating gives the highest score, and scoring filters out other users.
        ratings = (
            self.by_user.near(updated_users, before=batch_id + 1)
            if applied_batch_ids
            else self.by_user.read(before=batch_id + 1)
        )
        candidates = _best_scores(ratings, updated_users)
        with Steps() as materialize:
            self.table.upsert(
                batch_id,
                (
                    self._changes(
                        batch_id, materialize(candidates), updated_users, materialize
                    )
                    if applied_batch_ids
                    else candidates
                ),
            )

    def _changes(
        self,
        batch_id: int,
        candidates: DataFrame,
        updated_users: DataFrame,
        materialize: Steps,
    ) -> DataFrame:
        """Compute score updates by comparing each product's stored mnr with its best score from the updated users.

        A candidate that is at least as high replaces the stored mnr. A lower one is ignored unless the stored mnr came
        from an updated user. Only those products are recomputed from all their ratings.
        """
        existing = self.table.read(
            before=batch_id, keys=candidates.select("product_id")
        )
        joined = candidates.join(
            existing.toDF("product_id", "standing_mnr", "holder"), "product_id", "left"
        )
        is_lower = coalesce(col("mnr") < col("standing_mnr"), lit(False))
        previous_top_reviewers = joined.filter(is_lower).select(
            "product_id", col("holder").alias("user_id")
        )
        stale_products = materialize(
            join_summary(
                previous_top_reviewers, updated_users, ["user_id"], "n_reviews"
            ).select("product_id")
        )
        updates = joined.filter(~is_lower).select(*candidates.columns)
        if stale_products.isEmpty():
            return updates
        ratings = materialize(
            self.by_product.near(stale_products, before=batch_id + 1).select(
                *self.by_product.columns
            )
        )
        user_totals = materialize(
            self.users.table.read(
                before=batch_id + 1,
                keys=materialize(ratings.select("user_id").distinct()),
            )
        )
        return updates.unionByName(
            _best_scores(ratings, user_totals).join(
                stale_products, "product_id", "left_semi"
            )
        )

    def read(self, before: int | None = None) -> DataFrame:
        return self.table.read(before).select("product_id", "mnr")


def _best_scores(ratings: DataFrame, user_totals: DataFrame) -> DataFrame:
    """Return each product's highest score among the given users and the ``user_id`` it came from."""
    score = (col("rating") - col("rating_sum") / col("n_reviews")).alias("mnr")
    ratings_with_totals = join_summary(ratings, user_totals, ["user_id"], "n_reviews")
    max_scores = ratings_with_totals.groupBy("product_id").agg(
        F.max(struct(score, "user_id")).alias("best")
    )
    return max_scores.select("product_id", "best.*")


class ScoreRefresh:
    """A batch job that scores the archive once and then merges feed events into the stored scores under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.events = EventLog(spark, f"{folder}/events")
        self.scores = ProductScores(spark, folder)

    def initialize(self, reviews: DataFrame) -> None:
        """Score the archive. This is the only step that reads it, and is a no-op once it has completed."""
        self.scores.add(ARCHIVE_BATCH, reviews)

    def merge(self, events: DataFrame) -> None:
        """Merge a batch of feed events, ignoring those already merged in any earlier batch."""
        if ARCHIVE_BATCH not in self.scores.table.versions.batches():
            raise RuntimeError(
                "initialize the scores from the archive before merging events"
            )
        self.events.add(max(self.events.table.next_batch(), ARCHIVE_BATCH + 1), events)
        self.resume()

    def resume(self) -> None:
        """Apply all pending batches from the event log to the scores, for example after an interrupted run."""
        applied_batch_ids = set(self.scores.table.versions.batches())
        for batch_id in self.events.table.batches():
            if batch_id not in applied_batch_ids:
                self.scores.add(batch_id, self.events.table.read_batch(batch_id))

    def movements(self) -> DataFrame:
        """Return each product's current mnr and position alongside its archive-only values (null for new products)."""
        baseline = number_rows(
            self.scores.read(before=ARCHIVE_BATCH + 1), ranking_order()
        )
        current = number_rows(self.scores.read(), ranking_order())
        baseline = baseline.toDF("product_id", "old_mnr", "old_position")
        current = current.toDF("product_id", "new_mnr", "new_position")
        comparison = current.join(baseline, "product_id", "left")
        return comparison.select(
            "product_id", "old_mnr", "new_mnr", "old_position", "new_position"
        )
