"""Publish a snapshot of the current reviews, their product ranking and a row count reconciliation."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, when

from fairstars.analytics.products import product_scores
from fairstars.analytics.rankings import ranking_order
from fairstars.analytics.reviewers import USER_PRODUCT_KEY
from fairstars.functions.changes import change_rejection_reason, is_upsert
from fairstars.functions.validity import has_ids, is_finite
from fairstars.operators.ordering import number_rows, top_per_group
from fairstars.operators.skew import join_salted
from fairstars.sources.published import Release
from fairstars.sources.scratch import Steps
from fairstars.sources.tables import REVIEW_COLUMNS, REVIEW_SCHEMA

log = logging.getLogger(__name__)

COUNT_COLUMNS = ["n_read", "n_redelivered", "n_invalid", "n_removed", "n_kept"]


class CurrentRanking:
    """A job that publishes four tables under ``folder/current``. A failed run leaves the previous release in place.

    ``reviews`` holds the current reviews and ``ranking`` ranks their products. ``quarantine`` holds invalid reviews
    and changes with their ``source`` table, event or change ``id`` and rejection ``reason``. ``accounts`` reconciles
    row counts per source: read = redelivered + invalid + removed + kept. A valid change counts as kept if it became a
    current review, and as removed otherwise.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.release = Release(
            spark,
            folder,
            reviews=REVIEW_SCHEMA,
            ranking="position bigint, product_id string, n_reviews bigint, mnr double",
            quarantine=f"source string, id bigint, change_type string, {REVIEW_SCHEMA}, reason string",
            accounts="source string, "
            + ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
        )

    def run(
        self, reviews: DataFrame, feed: DataFrame, changes: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Union the archive and feed, apply the latest change per key, exclude shills, and return the ranking."""
        raw_sources = {
            "reviews": reviews,
            "review_feed": feed,
            "review_changes": changes,
        }
        rejection_reason = (
            when(~has_ids(), "missing_id")
            .when(~is_finite(), "bad_rating")
            .alias("reason")
        )
        validated_sources = {
            "reviews": reviews.select(*REVIEW_COLUMNS, rejection_reason),
            "review_feed": feed.select(
                col("event_id").alias("id"), *REVIEW_COLUMNS, rejection_reason
            ).distinct(),
            "review_changes": changes.select(
                col("change_id").alias("id"),
                "change_type",
                *REVIEW_COLUMNS,
                change_rejection_reason().alias("reason"),
            ).distinct(),
        }
        with Steps() as materialize:
            validated_rows = materialize(_union_with_source(validated_sources))
            snapshot = materialize(
                _current_reviews(
                    validated_rows.filter(col("reason").isNull()), labels, materialize
                )
            )
            review_counts = snapshot.groupBy("product_id").agg(
                count("*").alias("n_reviews")
            )
            self.release.publish(
                reviews=snapshot,
                ranking=number_rows(
                    product_scores(snapshot).join(review_counts, "product_id"),
                    ranking_order(),
                ),
                quarantine=validated_rows.filter(col("reason").isNotNull()),
                accounts=_reconcile_row_counts(raw_sources, validated_rows, snapshot),
            )
        for source_counts in sorted(self.release.table("accounts").collect()):
            log.info(
                "%s: read %d, redelivered %d, invalid %d, removed %d, kept %d",
                *source_counts,
            )
        return self.release.table("ranking")


def _union_with_source(tables: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = [df.withColumn("source", lit(source)) for source, df in tables.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def _current_reviews(
    valid_rows: DataFrame, labels: DataFrame, materialize: Steps
) -> DataFrame:
    """Exclude shills and apply the latest change for each user-product key.

    A change removes the key's reviews whose timestamp is null or at or before its own. An upsert is inserted only if no
    review remains for that key.
    """
    non_shill_rows = join_salted(
        valid_rows,
        labels.filter("is_shill").select("user_id"),
        ["user_id"],
        "left_anti",
    )
    is_change = col("source") == "review_changes"
    latest_changes = materialize(
        top_per_group(
            non_shill_rows.filter(is_change),
            USER_PRODUCT_KEY,
            [desc("ts"), desc("id")],
            1,
        )
    )
    change_times = latest_changes.select(
        *USER_PRODUCT_KEY, col("ts").alias("changed_at")
    )
    reviews = join_salted(
        non_shill_rows.filter(~is_change), change_times, USER_PRODUCT_KEY, "left"
    )
    is_after_change = col("ts") > col("changed_at")
    inserts = latest_changes.filter(is_upsert()).join(
        reviews.filter(is_after_change).select(*USER_PRODUCT_KEY).distinct(),
        USER_PRODUCT_KEY,
        "left_anti",
    )
    retained_reviews = reviews.filter(col("changed_at").isNull() | is_after_change)
    return retained_reviews.select("source", *REVIEW_COLUMNS).union(
        inserts.select("source", *REVIEW_COLUMNS)
    )


def _reconcile_row_counts(
    raw_sources: dict[str, DataFrame], validated_rows: DataFrame, snapshot: DataFrame
) -> DataFrame:
    input_counts = _union_with_source(
        {
            source: df.agg(count("*").alias("n_read"))
            for source, df in raw_sources.items()
        }
    )
    validation_counts = validated_rows.groupBy("source").agg(
        count("*").alias("n_distinct"), count("reason").alias("n_invalid")
    )
    output_counts = snapshot.groupBy("source").agg(count("*").alias("n_kept"))
    derived_counts = {
        "n_redelivered": col("n_read") - col("n_distinct"),
        "n_removed": col("n_distinct") - col("n_invalid") - col("n_kept"),
    }
    return (
        input_counts.join(validation_counts, "source", "left")
        .join(output_counts, "source", "left")
        .fillna(0)
        .withColumns(derived_counts)
    )
