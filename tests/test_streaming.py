"""Test streaming jobs under restarts, mid-batch failures and redeliveries days later. All events are synthetic."""

from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fairstars import cli
from fairstars.plans import reference_sql
from fairstars.sources.tables import SCHEMAS, read_reviews
from fairstars.streaming.event_time import (
    DailyProductRatings,
    EventTimeJob,
    LowRatingAlerts,
    ReviewerSessions,
)
from fairstars.streaming.intake import FeedArchiver, UploadStream
from fairstars.streaming.scores import LiveNormalization, LiveTopProducts, LiveUserMeans
from tests.made_up import DAY, START_OF_2024, generate_edge_case_tables, to_utc_datetime
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    interrupted_at,
    collect_rows,
)

NOON = START_OF_2024 + DAY // 2

# Maps each query name to its job class and a getter for the last table the job writes in a micro-batch.
JOBS = {
    "stream_ingest_uploads": (UploadStream, lambda job: job.intake.quarantine),
    "stream_append_feed": (FeedArchiver, lambda job: job.events.table),
    "stream_user_means": (LiveUserMeans, lambda job: job.users.table.versions),
    "stream_top_products": (LiveTopProducts, lambda job: job.rankings),
    "stream_normalize_ratings": (LiveNormalization, lambda job: job.scored),
    "stream_daily_product_ratings": (
        DailyProductRatings,
        lambda job: job.days.versions,
    ),
    "stream_low_rating_alerts": (LowRatingAlerts, lambda job: job.alerts),
    "stream_reviewer_sessions": (ReviewerSessions, lambda job: job.sessions.versions),
}


class FileStreamSource:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, folder, table_name="review_feed"):
        self.spark = spark
        self.folder = folder / "source"
        self.schema = SCHEMAS[table_name]
        self.folder.mkdir()

    def deliver(self, rows):
        staging_path = self.folder / "_draft"
        pq.write_table(make_arrow_table(rows, self.schema), staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")
        return self.spark.readStream.schema(self.schema).parquet(str(self.folder))


def make_event(event_id, ts, rating=4.0, product="A", user="u1", arrival=None):
    return (
        event_id,
        product,
        user,
        rating,
        ts,
        to_utc_datetime(ts if arrival is None else arrival),
    )


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_restarts_failures_and_redeliveries(
    spark, awkward_dir, tmp_path, name
):
    job_type, get_last_table = JOBS[name]
    table_name = "review_uploads" if job_type is UploadStream else "review_feed"
    rows = generate_edge_case_tables()[table_name]
    rows = rows if job_type is UploadStream else sorted(rows, key=lambda row: row[-1])
    batch_size = len(rows) // 3
    duplicates = [] if job_type is UploadStream else rows[::3]
    source = FileStreamSource(spark, tmp_path, table_name)

    def restart():
        job = job_type(spark, str(tmp_path / "job"))
        if hasattr(job, "initialize"):
            job.initialize(read_reviews(spark, awkward_dir))
        return job

    restart().run(source.deliver(rows[:batch_size]))
    job = restart()
    with interrupted_at(get_last_table(job)), pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        job.run(source.deliver(rows[batch_size : 2 * batch_size]))
    job = restart()
    job.run(source.deliver(rows[2 * batch_size :] + duplicates))
    assert_matches_sql(job.read(), awkward_dir, reference_sql(name))


@pytest.mark.parametrize(
    "name", [name for name, (job, _) in JOBS.items() if issubclass(job, EventTimeJob)]
)
def test_no_events_are_lost_when_files_arrive_days_out_of_order(
    spark, awkward_dir, tmp_path, name
):
    rows = sorted(generate_edge_case_tables()["review_feed"], key=lambda row: row[-1])
    source = FileStreamSource(spark, tmp_path)
    job = JOBS[name][0](spark, str(tmp_path / "job"))
    job.run(source.deliver(rows[150:]))
    job.run(source.deliver(rows[:200]))
    assert_matches_sql(job.read(), awkward_dir, reference_sql(name))


def test_running_job_publishes_ranking_after_each_batch(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    job = LiveTopProducts(spark, str(tmp_path / "job"), every="100 milliseconds", t=1)
    [query] = job.start(
        source.deliver([make_event(1, NOON, 4.0, "A"), make_event(2, NOON, 1.0, "B")])
    )
    try:
        query.processAllAvailable()
        assert collect_rows(job.read()) == [(1, "A", 1.5)]
        source.deliver([make_event(3, NOON, 4.0, "C")])
        query.processAllAvailable()
        assert collect_rows(job.read()) == [(1, "A", 1.0)]
        source.deliver(
            [make_event(4, NOON, 5.0, "D", "u2"), make_event(5, NOON, 1.0, "E", "u2")]
        )
        with mock.patch.object(
            job.scores,
            "read",
            side_effect=AssertionError("a new leader needs no full ranking"),
        ):
            query.processAllAvailable()
        assert collect_rows(job.read()) == [(1, "D", 2.0)]
    finally:
        query.stop()


def test_cli_stream_command_processes_backlog(spark, awkward_dir, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    job_dir = str(tmp_path / "job")
    source.deliver(generate_edge_case_tables()["review_feed"])
    command = ["stream", "user-means", str(source.folder), job_dir]
    with pytest.raises(SystemExit, match="--archive"):
        cli.main(command)
    cli.main([*command, "--archive", f"{awkward_dir}/reviews.parquet"])
    assert_matches_sql(
        LiveUserMeans(spark, job_dir).read(),
        awkward_dir,
        reference_sql("stream_user_means"),
    )


def test_feed_archive_is_partitioned_by_arrival_day(spark, tmp_path):
    job = FeedArchiver(spark, str(tmp_path / "job"))
    job.run(
        FileStreamSource(spark, tmp_path).deliver(
            [make_event(1, NOON), make_event(2, NOON, arrival=NOON + 2 * DAY)]
        )
    )
    partitions = {
        path.name
        for path in (tmp_path / "job" / "events").glob("batch=*/arrival_day=*")
    }
    assert partitions == {"arrival_day=2024-01-01", "arrival_day=2024-01-03"}


def test_delayed_events_merge_and_extend_stored_sessions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    job = ReviewerSessions(spark, str(tmp_path / "job"))
    job.run(
        source.deliver(
            [
                make_event(1, NOON, 1.0),
                make_event(2, NOON + 3_600, 2.0),
                make_event(3, NOON + 5_401),
            ]
        )
    )
    assert job.read().count() == 3

    arrival_ts = NOON + 9_000
    job.run(
        source.deliver(
            [
                make_event(4, NOON + 1_800, 4.0, arrival=arrival_ts),
                make_event(5, NOON - 1_800, 5.0, arrival=arrival_ts),
            ]
        )
    )
    assert_rows(
        job.read(),
        [
            ("u1", NOON - 1_800, NOON + 3_600, 4, 3.0),
            ("u1", NOON + 5_401, NOON + 5_401, 1, 4.0),
        ],
    )


def test_alert_fires_immediately_and_is_retracted_when_low_rating_share_drops(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path)
    job = LowRatingAlerts(spark, str(tmp_path / "job"))
    job.run(source.deliver([make_event(event_id, NOON, 1.0) for event_id in range(5)]))
    assert_rows(job.read(), [("A", NOON - hours * 3_600, 5, 5) for hours in range(6)])

    job.run(
        source.deliver(
            [
                make_event(event_id, NOON - 1, 5.0, arrival=NOON + 60)
                for event_id in range(5, 10)
            ]
        )
    )
    assert_rows(job.read(), [("A", NOON, 5, 5)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "job" / "alerts")).drop("window_day"),
        [("A", NOON, 5, 5)],
    )


def test_rejected_events_are_quarantined_with_reason(spark, tmp_path):
    events = [
        make_event(1, NOON, arrival=NOON + DAY),
        make_event(2, NOON, arrival=NOON + DAY + 1),
        make_event(3, NOON + 400 * DAY, arrival=NOON),
        make_event(4, NOON, rating=None),
    ]
    job = DailyProductRatings(spark, str(tmp_path / "job"))
    job.run(FileStreamSource(spark, tmp_path).deliver(events * 2))
    assert [row.n_reviews for row in job.read().collect()] == [1]
    assert_rows(
        job.set_aside().select("event_id", "reason"),
        [(2, "late"), (3, "future_dated"), (4, "invalid")],
    )
