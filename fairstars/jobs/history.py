"""Type 2 slowly changing dimension (SCD) of user-product ratings that handles late and duplicate changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lead, lit, struct

from fairstars.analytics.reviewers import USER_PRODUCT_KEY
from fairstars.functions.changes import change_rejection_reason, rating_after_change
from fairstars.functions.validity import is_finite
from fairstars.jobs.incremental import ARCHIVE_BATCH
from fairstars.operators.ordering import with_lag
from fairstars.operators.skew import split_hot_keys
from fairstars.sources.scratch import Steps
from fairstars.sources.stored import KeyedTable

VERSION_KEY = [*USER_PRODUCT_KEY, "ts"]


class RatingHistory:
    """Rating history tables stored under ``folder``.

    ``entries`` holds one record per user, product and timestamp: the change with the highest id, falling back to the
    highest archived rating. Entries with an unchanged rating are retained because a late change can make them the start
    of a validity interval. ``periods`` holds the derived intervals, and each batch recomputes only the affected keys.
    """

    def __init__(self, spark: SparkSession, folder: str):
        key_schema = "user_id string, product_id string"
        # Struct ordering gives changes precedence: archived entries have a null change id, and nulls sort first.
        entry_type = "struct<change_id bigint, rating double>"
        self.entries = KeyedTable(
            spark,
            f"{folder}/entries",
            f"{key_schema}, ts bigint, entry {entry_type}",
            VERSION_KEY,
        )
        period_schema = (
            f"{key_schema}, valid_from bigint, valid_to bigint, rating double"
        )
        self.periods = KeyedTable(
            spark, f"{folder}/periods", period_schema, [*USER_PRODUCT_KEY, "valid_from"]
        )

    def initialize(self, reviews: DataFrame) -> None:
        """Build the history from the archive. This is a no-op once initialization has completed."""
        entry = struct(
            lit(None).cast("bigint").alias("change_id"), F.max("rating").alias("rating")
        )
        valid_reviews = reviews.filter(is_finite() & col("ts").isNotNull())
        self.entries.upsert(
            ARCHIVE_BATCH, valid_reviews.groupBy(*VERSION_KEY).agg(entry.alias("entry"))
        )
        self.resume()

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of upserts and deletes, ignoring invalid, already merged and superseded changes."""
        if ARCHIVE_BATCH not in self.entries.versions.batches():
            raise RuntimeError(
                "initialize the history from the archive before merging changes"
            )
        latest_entry = F.max(struct("change_id", rating_after_change().alias("rating")))
        with Steps() as materialize:
            incoming = materialize(
                changes.filter(change_rejection_reason().isNull())
                .groupBy(*VERSION_KEY)
                .agg(latest_entry.alias("entry"))
            )
            existing = self.entries.read(
                keys=incoming.select(*VERSION_KEY)
            ).withColumnRenamed("entry", "standing")
            should_upsert = col("standing").isNull() | (col("entry") > col("standing"))
            updates = materialize(
                incoming.join(existing, VERSION_KEY, "left").filter(should_upsert)
            )
            if not updates.isEmpty():
                self.entries.upsert(self.entries.versions.next_batch(), updates)
        self.resume()

    def resume(self) -> None:
        """Build validity intervals for all pending entry batches, for example after an interrupted run."""
        for batch_id in sorted(
            {*self.entries.versions.batches()} - {*self.periods.versions.batches()}
        ):
            if batch_id == ARCHIVE_BATCH:
                self.periods.upsert(
                    batch_id, _build_validity_intervals(self.entries.changes(batch_id))
                )
                continue
            with Steps() as materialize:
                affected_keys = materialize(
                    self.entries.changes(batch_id).select(*USER_PRODUCT_KEY).distinct()
                )
                intervals = materialize(
                    _build_validity_intervals(
                        materialize(
                            self.entries.read(before=batch_id + 1, keys=affected_keys)
                        )
                    )
                )
                # Soft-delete intervals whose start no longer exists by writing a tombstone with a null rating.
                stale_intervals = self.periods.read(
                    before=batch_id, keys=affected_keys
                ).join(intervals, self.periods.key, "left_anti")
                tombstones = stale_intervals.select(*self.periods.key)
                self.periods.upsert(
                    batch_id,
                    intervals.unionByName(tombstones, allowMissingColumns=True),
                )

    def read(self) -> DataFrame:
        """Return each maximal constant-rating interval ``[valid_from, valid_to)``. ``valid_to`` is null if open."""
        return self.periods.read().filter(col("rating").isNotNull())

    def as_of(self, ts: int) -> DataFrame:
        """Return the intervals that were valid at timestamp ``ts``."""
        return self.read().filter(
            (col("valid_from") <= ts) & coalesce(col("valid_to") > ts, lit(True))
        )


def _build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build intervals with a single sort for regular keys. Only hot keys need distributed row numbering and joins."""
    regular_entries, hot_entries = split_hot_keys(
        entries.select(*VERSION_KEY, "entry.rating"), USER_PRODUCT_KEY
    )
    rating_changed = ~col("rating").eqNullSafe(col("earlier_rating"))
    window = Window.partitionBy(*USER_PRODUCT_KEY).orderBy("ts")
    transitions = regular_entries.withColumn(
        "earlier_rating", lag("rating").over(window)
    ).filter(rating_changed)
    intervals = transitions.withColumn("valid_to", lead("ts").over(window))
    if hot_entries is not None:
        transitions = with_lag(
            hot_entries, USER_PRODUCT_KEY, ["ts"], "rating", "earlier_rating"
        ).filter(rating_changed)
        intervals = intervals.unionByName(
            with_lag(transitions, USER_PRODUCT_KEY, [desc("ts")], "ts", "valid_to")
        )
    return intervals.filter(col("rating").isNotNull()).select(
        *USER_PRODUCT_KEY, col("ts").alias("valid_from"), "valid_to", "rating"
    )
