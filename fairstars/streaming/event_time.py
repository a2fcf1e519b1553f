"""Streaming aggregations by event time (when each review was written).

An event is accepted if it is valid and arrived within a day of its event time. This check is stateless, and
redeliveries are deduplicated against the persisted event log instead of using a watermark. Results are therefore
independent of batch boundaries and of the order in which the source delivers its files.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    when,
)

from fairstars.functions.calendar import HOUR, utc_date
from fairstars.functions.delivery import objection
from fairstars.jobs.incremental import EventLog
from fairstars.sources.published import PublishedFolder
from fairstars.sources.scratch import Steps
from fairstars.sources.stored import KeyedTable
from fairstars.streaming.intake import FeedArchiver


class EventTimeJob(FeedArchiver):
    """Base class for jobs whose ``on_new_events`` receives only accepted, deduplicated events."""

    def _store(self, batch_id: int, events: DataFrame) -> None:
        super()._store(batch_id, events.filter(objection().isNull()))


class DailyProductRatings(EventTimeJob):
    """Compute the rating count, mean, min and max per product and UTC day. Rejected events are quarantined."""

    @cached_property
    def days(self) -> KeyedTable:
        stats_schema = (
            "n_reviews bigint, rating_sum double, min_rating double, max_rating double"
        )
        schema = f"product_id string, review_day date, {stats_schema}"
        merge_fns = {
            "n_reviews": F.sum,
            "rating_sum": F.sum,
            "min_rating": F.min,
            "max_rating": F.max,
        }
        return KeyedTable(
            self.spark,
            f"{self.folder}/days",
            schema,
            ["product_id", "review_day"],
            merge_fns,
        )

    @cached_property
    def _rejects(self) -> EventLog:
        return EventLog(
            self.spark,
            f"{self.folder}/set_aside",
            ["arrived_at timestamp", "reason string"],
        )

    def _store(self, batch_id: int, events: DataFrame) -> None:
        self._rejects.add(
            batch_id,
            events.withColumn("reason", objection()).filter(col("reason").isNotNull()),
        )
        super()._store(batch_id, events)

    def on_new_events(self, batch_id: int, events: DataFrame) -> None:
        daily_stats = events.groupBy(
            "product_id", utc_date(col("ts")).alias("review_day")
        ).agg(
            count("*").alias("n_reviews"),
            F.sum("rating").alias("rating_sum"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        self.days.upsert(batch_id, daily_stats)

    def read(self) -> DataFrame:
        avg_rating = (col("rating_sum") / col("n_reviews")).alias("avg_rating")
        return self.days.read().select(
            "product_id",
            "review_day",
            "n_reviews",
            avg_rating,
            "min_rating",
            "max_rating",
        )

    def set_aside(self) -> DataFrame:
        """Return the deduplicated late, future-dated and invalid events with their rejection ``reason``."""
        return self._rejects.table.read()


class LowRatingAlerts(EventTimeJob):
    """Raise one alert per product and window with at least five low ratings that also form the majority.

    Windows are six hours long and slide hourly, starting on the hour. The ``alerts`` directory holds exactly one row
    per active alert, partitioned by start date (``window_day``). An alert is published as soon as its conditions are
    met, and retracted if late-arriving good ratings mean the low ones are no longer the majority.
    """

    window_hours = 6
    low_rating = 2
    min_low = 5
    schema = "product_id string, window_start bigint, n_reviews bigint, n_low bigint, window_day date"

    @cached_property
    def windows(self) -> KeyedTable:
        key_cols = ["window_day", "product_id", "window_start"]
        merge_fns = {"n_reviews": F.sum, "n_low": F.sum}
        return KeyedTable(
            self.spark, f"{self.folder}/_windows", self.schema, key_cols, merge_fns
        )

    @cached_property
    def alerts(self) -> PublishedFolder:
        return PublishedFolder(self.spark, f"{self.folder}/alerts")

    def on_new_events(self, batch_id: int, events: DataFrame) -> None:
        hour_start = floor(col("ts") / HOUR) * HOUR
        window_starts = sequence(
            hour_start - (self.window_hours - 1) * HOUR, hour_start, lit(HOUR)
        )
        window_counts = (
            events.withColumn("window_start", explode(window_starts))
            .groupBy(
                "product_id",
                "window_start",
                utc_date(col("window_start")).alias("window_day"),
            )
            .agg(
                count("*").alias("n_reviews"),
                count_if(col("rating") <= self.low_rating).alias("n_low"),
            )
        )
        self.windows.upsert(batch_id, window_counts)

        affected_windows = self.windows.read(
            before=batch_id + 1,
            keys=self.windows.changes(batch_id).select("window_day"),
        )
        with Steps() as materialize:
            candidates = materialize(
                affected_windows.filter(col("n_low") >= self.min_low)
            )
            if days := candidates.agg(collect_set("window_day")).first()[0]:
                active_alerts = candidates.filter(col("n_low") * 2 > col("n_reviews"))
                self.alerts.replace_partitions(active_alerts, "window_day", days)

    def read(self) -> DataFrame:
        return self.alerts.read(self.schema).drop("window_day")


class ReviewerSessions(EventTimeJob):
    """Sessionize each user's reviews with a maximum gap of 30 minutes, including sessions that are still open.

    Spark emits a session window only after it closes, which never happens for a busy shared account. Session state is
    therefore kept in a table, and each batch is merged into its users' recent sessions. When a late-arriving event
    merges a session into an earlier one, the old row remains as a zero-count tombstone.
    """

    gap = 1_800

    @cached_property
    def sessions(self) -> KeyedTable:
        schema = "user_id string, first_ts bigint, last_ts bigint, n_reviews bigint, rating_sum double"
        return KeyedTable(
            self.spark, f"{self.folder}/sessions", schema, ["user_id", "first_ts"]
        )

    def on_new_events(self, batch_id: int, events: DataFrame) -> None:
        min_ts = events.agg(F.min("ts")).first()[0]
        if min_ts is None:
            return
        # Events in the same gap-sized time bucket share a session, so pre-aggregate to at most 48 rows per user per day.
        time_buckets = events.groupBy(
            "user_id", floor(col("ts") / self.gap).alias("stretch")
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_reviews"),
            F.sum("rating").alias("rating_sum"),
        )
        is_recent = col("last_ts") >= min_ts - self.gap
        stored_sessions = self.sessions.read(
            before=batch_id, keys=time_buckets.select("user_id"), where=is_recent
        )
        stored_sessions = stored_sessions.filter(col("n_reviews") > 0).withColumn(
            "is_stored", lit(True)
        )
        self.sessions.upsert(
            batch_id,
            self._merge(
                time_buckets.unionByName(stored_sessions, allowMissingColumns=True)
            ),
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Assign each session's totals to its first interval, and tombstone its other stored intervals."""
        user_window = Window.partitionBy("user_id").orderBy(
            "first_ts", desc_nulls_last("is_stored")
        )
        prev_max_ts = F.max("last_ts").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        intervals = intervals.withColumn(
            "opens", coalesce(col("first_ts") - prev_max_ts > self.gap, lit(True))
        )
        intervals = intervals.withColumn("session", count_if("opens").over(user_window))
        session_window = Window.partitionBy("user_id", "session")
        totals = {
            name: when(col("opens"), F.sum(name).over(session_window)).otherwise(0)
            for name in ("n_reviews", "rating_sum")
        }
        merged_df = intervals.withColumns(
            {"last_ts": F.max("last_ts").over(session_window), **totals}
        )
        return merged_df.filter(col("opens") | col("is_stored"))

    def read(self) -> DataFrame:
        sessions = self.sessions.read().filter(col("n_reviews") > 0)
        return sessions.withColumn(
            "avg_rating", try_divide("rating_sum", "n_reviews")
        ).drop("rating_sum")
