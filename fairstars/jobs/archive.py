"""Review archive maintenance: inserts, upserts, deletes and purging of paid accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct, xxhash64

from fairstars.analytics.collusion import paid_reviewer_impact, exclude_paid_reviewers
from fairstars.analytics.reviewers import USER_PRODUCT_KEY
from fairstars.functions.changes import change_rejection_reason, rating_after_change
from fairstars.operators.ordering import top_per_group
from fairstars.operators.skew import join_salted
from fairstars.sources.scratch import checkpoint, checkpoint_as_table
from fairstars.sources.stored import BatchTable, KeyedTable
from fairstars.sources.tables import REVIEW_COLUMNS, REVIEW_SCHEMA, SCHEMAS
from fairstars.sources.text import ACCEPTED, validate_lines


class ReviewArchive:
    """A merge-on-read review table under ``folder`` that accepts inserts and changes without being rewritten.

    The base review table is append-only. A second table stores the latest change for each user-product key, which
    ``read`` applies to the reviews. Merging changes therefore never touches the base table, regardless of its size.
    Deletes are retained as tombstones, so an older upsert that arrives out of order cannot restore a deleted review.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.reviews = BatchTable(spark, f"{folder}/reviews", REVIEW_SCHEMA)
        self.winners = KeyedTable(
            spark,
            f"{folder}/changes",
            f"change_id bigint, {REVIEW_SCHEMA}",
            USER_PRODUCT_KEY,
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", f"{SCHEMAS['review_changes']}, reason string"
        )

    def initialize(self, reviews: DataFrame) -> None:
        """Load the initial reviews unchanged. This is a no-op if the archive already has reviews."""
        self.reviews.commit(0, reviews)

    def insert_uploads(self, uploads: DataFrame) -> DataFrame:
        """Deduplicate the valid uploaded reviews, then insert and return those not already in the base table."""
        accepted = validate_lines(uploads).filter(col("status") == ACCEPTED)
        incoming = checkpoint_as_table(accepted.select(*REVIEW_COLUMNS).distinct())
        # Pre-filter the archive with a semi join on the row hash. If Spark can broadcast the hashes, this needs only
        # a scan; otherwise it is a shuffle join, whose skewed partitions adaptive query execution can split.
        row_hash = xxhash64(*REVIEW_COLUMNS).alias("digest")
        hash_matches = (
            self.reviews.read()
            .select("*", row_hash)
            .join(incoming.select(row_hash), "digest", "left_semi")
        )
        new_reviews = checkpoint(
            incoming.join(
                hash_matches.drop("digest").distinct(), REVIEW_COLUMNS, "left_anti"
            )
        )
        return (
            new_reviews if new_reviews.isEmpty() else self.reviews.append(new_reviews)
        )

    def apply_changes(self, changes: DataFrame) -> None:
        """Merge a batch of upserts and deletes, and quarantine the invalid ones.

        For each user-product key, the latest change by ``ts`` and then ``change_id`` is kept, so the merge is
        idempotent and independent of arrival order and batching.
        """
        validated = changes.withColumn("reason", change_rejection_reason())
        invalid = validated.filter(col("reason").isNotNull()).distinct()
        invalid = checkpoint(
            invalid.join(self.quarantine.read(), "change_id", "left_anti")
        )
        if not invalid.isEmpty():
            self.quarantine.append(invalid)

        # A delete is stored as a tombstone: a change with a null rating.
        valid = validated.filter(col("reason").isNull()).withColumn(
            "rating", rating_after_change()
        )
        latest_changes = top_per_group(
            valid, USER_PRODUCT_KEY, [desc("ts"), desc("change_id")], 1
        )
        version = struct("ts", "change_id")
        stored_versions = self.winners.read(
            keys=valid.select(*USER_PRODUCT_KEY)
        ).select(*USER_PRODUCT_KEY, version.alias("standing"))
        is_newer = col("standing").isNull() | (version > col("standing"))
        updates = checkpoint(
            latest_changes.join(stored_versions, USER_PRODUCT_KEY, "left").filter(
                is_newer
            )
        )
        if not updates.isEmpty():
            self.winners.upsert(self.winners.versions.next_batch(), updates)

    def read(self) -> DataFrame:
        """Read the archive with all changes applied. ``change_id`` identifies the upsert that added a row, or is null.

        The latest change for a user-product key removes that key's reviews whose ``ts`` is null or not later than the
        change. An upsert also adds its own row, unless a later review exists for the key.
        """
        latest_changes = self.winners.read()
        joined = join_salted(
            self.reviews.read(),
            latest_changes.select(*USER_PRODUCT_KEY, col("ts").alias("changed_at")),
            USER_PRODUCT_KEY,
            "left",
        )
        is_after_change = col("ts") > col("changed_at")
        retained_reviews = joined.filter(
            col("changed_at").isNull() | is_after_change
        ).select(*REVIEW_COLUMNS)
        superseded_keys = (
            joined.filter(is_after_change).select(*USER_PRODUCT_KEY).distinct()
        )
        upserts = latest_changes.filter(col("rating").isNotNull()).join(
            superseded_keys, USER_PRODUCT_KEY, "left_anti"
        )
        return retained_reviews.unionByName(upserts, allowMissingColumns=True)


def purge_paid_reviewers(
    reviews: DataFrame, labels: DataFrame, table_path: str
) -> DataFrame:
    """Write a new review table excluding confirmed paid accounts, and return the impact on the products they rated."""
    exclude_paid_reviewers(reviews, labels).write.parquet(table_path)
    return paid_reviewer_impact(reviews, labels)
