"""Streaming user means, scores and rankings. Each event is counted exactly once, even if late or duplicated."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fairstars.analytics.products import product_scores
from fairstars.analytics.rankings import RANKING_SCHEMA, top_products
from fairstars.functions.validity import is_finite
from fairstars.jobs.incremental import ARCHIVE_BATCH, ProductScores, UserTotals
from fairstars.operators.skew import join_salted
from fairstars.sources.stored import BatchTable, KeyedTable
from fairstars.streaming.intake import FeedArchiver


class LiveUserMeans(FeedArchiver):
    """Incrementally maintain a table of mean ratings per user, bootstrapped from the archive."""

    @cached_property
    def users(self) -> UserTotals:
        return UserTotals(self.spark, f"{self.folder}/users")

    def initialize(self, reviews: DataFrame) -> None:
        """Bootstrap the table from the archive. Call before the first start; a no-op on restart."""
        self.users.add(ARCHIVE_BATCH, reviews)

    def on_new_events(self, batch_id: int, events: DataFrame) -> None:
        self.users.add(batch_id, events)

    def read(self) -> DataFrame:
        return self.users.read()


class LiveTopProducts(FeedArchiver):
    """Publish the top ``t`` products over all events after each batch. A product's mnr can decrease or increase."""

    def __init__(
        self, spark: SparkSession, folder: str, every: str | None = None, t: int = 10
    ):
        super().__init__(spark, folder, every)
        self.t = t
        self.scores = ProductScores(spark, folder)
        self.rankings = BatchTable(spark, f"{folder}/ranking", RANKING_SCHEMA)

    def on_new_events(self, batch_id: int, events: DataFrame) -> None:
        self.scores.add(batch_id, events)
        self.rankings.commit(batch_id, top_products(self._contenders(batch_id), self.t))

    def _contenders(self, batch_id: int) -> DataFrame:
        """Return the candidate products for the top ``t``.

        Use the previous ranking plus the changed products if at least ``t`` of them rank at or above the previous
        cutoff. Otherwise, fall back to all products.
        """
        previous = self.rankings.scan(self.rankings.batches(before=batch_id)[-1:])
        if cutoff := previous.filter(col("position") == self.t).first():
            changed = self.scores.table.changes(batch_id).select("product_id", "mnr")
            candidates = changed.union(
                previous.select("product_id", "mnr").join(
                    changed, "product_id", "left_anti"
                )
            )
            wins_tie = (col("mnr") == cutoff.mnr) & (
                col("product_id") <= cutoff.product_id
            )
            if (
                candidates.filter((col("mnr") > cutoff.mnr) | wins_tie).count()
                >= self.t
            ):
                return candidates
        return self.scores.read(before=batch_id + 1)

    def read(self) -> DataFrame:
        return self.rankings.latest().orderBy("position")


class LiveNormalization(FeedArchiver):
    """Normalize each incoming review against the static archive and flag record-high scores.

    ``norm_rating`` is the rating minus the user's archived mean, or minus the global archive mean for unknown users.
    ``is_record`` is true when it exceeds ``archive_mnr``, the product's highest archived score.
    """

    def __init__(self, spark: SparkSession, folder: str, every: str | None = None):
        super().__init__(spark, folder, every)
        self.users = UserTotals(spark, f"{folder}/archive_users")
        score_schema = "product_id string, archive_mnr double"
        self.records = KeyedTable(
            spark, f"{folder}/archive_scores", score_schema, ["product_id"]
        )
        id_fields = "event_id bigint, product_id string, user_id string"
        result_fields = "known_user boolean, norm_rating double, archive_mnr double, is_record boolean"
        self.scored = BatchTable(
            spark, f"{folder}/scored", f"{id_fields}, {result_fields}"
        )

    def initialize(self, reviews: DataFrame) -> None:
        """Persist the archive's user means and product scores. Call before the first start; a no-op on restart."""
        self.users.add(ARCHIVE_BATCH, reviews)
        self.records.upsert(
            ARCHIVE_BATCH,
            product_scores(reviews.filter(is_finite())).toDF(*self.records.columns),
        )

    @cached_property
    def _archive_mean(self) -> float | None:
        return (
            self.users.read().agg(F.sum("rating_sum") / F.sum("n_reviews")).first()[0]
        )

    def on_new_events(self, batch_id: int, events: DataFrame) -> None:
        user_means = self.users.read(events.select("user_id")).select(
            "user_id", "avg_rating"
        )
        archive_scores = self.records.read(keys=events.select("product_id"))
        events = join_salted(
            events.filter(is_finite()), user_means, ["user_id"], "left"
        )
        events = join_salted(events, archive_scores, ["product_id"], "left")
        norm_rating = col("rating") - coalesce("avg_rating", lit(self._archive_mean))
        result_columns = {
            "known_user": col("avg_rating").isNotNull(),
            "norm_rating": norm_rating,
            "is_record": coalesce(norm_rating > col("archive_mnr"), lit(False)),
        }
        self.scored.commit(batch_id, events.withColumns(result_columns))

    def read(self) -> DataFrame:
        return self.scored.read()
