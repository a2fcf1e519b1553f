"""Streaming ingestion jobs that write each raw line or event to a table exactly once."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fairstars.jobs.incremental import EventLog
from fairstars.jobs.transfer import UploadIntake
from fairstars.sources.text import validate_lines
from fairstars.streaming.job import StreamingJob


class UploadStream(StreamingJob):
    """Append valid uploaded lines to a typed table and quarantine the rest. ``read`` returns both counts per file."""

    @cached_property
    def intake(self) -> UploadIntake:
        return UploadIntake(self.spark, self.folder)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [self._write("uploads", validate_lines(stream), self._store)]

    def _store(self, batch_id: int, validated_df: DataFrame) -> None:
        validated_df.persist()
        try:
            for table, lines in self.intake.route(validated_df):
                table.commit(batch_id, lines)
        finally:
            validated_df.unpersist()

    def read(self) -> DataFrame:
        return self.intake.totals_per_file()


class FeedArchiver(StreamingJob):
    """Deduplicate the at-least-once feed into a table partitioned by arrival day."""

    @cached_property
    def events(self) -> EventLog:
        return EventLog(self.spark, f"{self.folder}/events")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [self._write("feed", stream, self._store)]

    def _store(self, batch_id: int, events: DataFrame) -> None:
        self.on_new_events(batch_id, self.events.add(batch_id, events))

    def on_new_events(self, batch_id: int, events: DataFrame) -> None:
        """Hook called with each batch's new, deduplicated events. Override it to add further processing."""

    def read(self) -> DataFrame:
        return self.events.table.read()
