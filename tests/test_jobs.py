"""Tests that jobs with persisted outputs are idempotent, independent of batching and resumable after interruption."""

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from fairstars.jobs.archive import ReviewArchive, purge_paid_reviewers
from fairstars.jobs.backfill import YearlyRankings
from fairstars.jobs.history import RatingHistory
from fairstars.jobs.incremental import ScoreRefresh
from fairstars.jobs.ranking import UploadRanking, top_products_from_uploads
from fairstars.jobs.release import CurrentRanking
from fairstars.jobs.transfer import UploadIntake
from fairstars.plans import reference_sql
from fairstars.sources.scratch import get_scratch_root
from fairstars.sources.tables import SCHEMAS, as_reviews, read_reviews, read_table
from tests.made_up import START_OF_2024, to_utc_datetime
from tests.support import (
    Interrupted,
    assert_matches_sql,
    assert_rows,
    configured,
    list_files,
    make_df,
    interrupted_at,
    measured,
    collect_rows,
)


def make_overlapping_batches(df, key_column: str, n_batches: int):
    """Split ``df`` into overlapping, unordered batches by hashing ``key_column``."""
    return [
        df.filter(pmod(xxhash64(key_column), lit(n_batches + 1)).isin(i, n_batches))
        for i in range(n_batches)
    ]


def test_ranking_run_replaces_previous_output_only_on_success(spark, tmp_path):
    # Synthetic uploads, including a header row and a truncated line.
    (tmp_path / "first.csv").write_text(
        "product,user,rating,ts\nA,u1,5,1\nB,u1,3,2\n B,u1 \n"
    )
    (tmp_path / "second.csv").write_text("C,u1,4,1\n")
    output_dir = str(tmp_path / "output")

    run = top_products_from_uploads(spark, str(tmp_path / "first.csv"), 1, output_dir)
    assert (collect_rows(run.ranking), run.n_accepted, run.n_rejected) == (
        [(1, "A", 1.0)],
        2,
        2,
    )
    expected_quarantine = [
        ("product,user,rating,ts", "bad_rating"),
        (" B,u1 ", "too_few_fields"),
    ]
    assert_rows(run.quarantine.drop("file_name"), expected_quarantine)
    assert all(row.file_name.endswith("first.csv") for row in run.quarantine.collect())

    job = UploadRanking(spark, output_dir)
    with interrupted_at(job.release), pytest.raises(Interrupted):
        job.run(str(tmp_path / "second.csv"), 1)
    assert (
        collect_rows(job.ranking()) == [(1, "A", 1.0)] and job.quarantine().count() == 2
    )
    assert collect_rows(spark.read.parquet(f"{output_dir}/current/ranking")) == [
        (1, "A", 1.0)
    ]
    job.run(str(tmp_path / "second.csv"), 1)
    assert collect_rows(job.ranking()) == [(1, "C", 0.0)] and job.quarantine().isEmpty()
    assert collect_rows(spark.read.parquet(f"{output_dir}/current/ranking")) == [
        (1, "C", 0.0)
    ]
    assert spark.read.parquet(f"{output_dir}/current/quarantine").isEmpty()


def test_ingestion_resumes_after_partial_commit_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    uploads = read_table(spark, awkward_dir, "review_uploads")
    intake = UploadIntake(spark, str(tmp_path))
    with interrupted_at(intake.quarantine), pytest.raises(Interrupted):
        intake.ingest(uploads.filter("line_id < 150"))
    intake.ingest(uploads)
    assert_matches_sql(intake.outcomes(), awkward_dir, reference_sql("ingest_uploads"))
    assert (
        intake.quarantine.read()
        .join(uploads, ["line_id", "file_name", "line"], "left_anti")
        .isEmpty()
    )

    files_before = list_files(tmp_path)
    intake.ingest(uploads)
    assert list_files(tmp_path) == files_before


def test_uploads_are_inserted_once_without_modifying_existing_reviews(
    spark, awkward_dir, tmp_path
):
    reviews = read_reviews(spark, awkward_dir)
    uploads = read_table(spark, awkward_dir, "review_uploads")
    archive = ReviewArchive(spark, str(tmp_path))
    archive.initialize(reviews)
    with interrupted_at(archive.reviews), pytest.raises(Interrupted):
        archive.insert_uploads(uploads)

    archive.initialize(reviews)
    inserted = archive.insert_uploads(uploads)
    assert_matches_sql(inserted, awkward_dir, reference_sql("append_new_uploads"))
    assert archive.insert_uploads(uploads).isEmpty()
    assert_rows(
        archive.read().drop("change_id"), collect_rows(reviews) + collect_rows(inserted)
    )


def test_apply_changes_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    changes = read_table(spark, awkward_dir, "review_changes")
    archive = ReviewArchive(spark, str(tmp_path))
    archive.initialize(read_reviews(spark, awkward_dir))
    first_batch, second_batch, third_batch = make_overlapping_batches(
        changes, "change_id", 3
    )
    archive.apply_changes(first_batch)

    rows_before = collect_rows(archive.read())
    with interrupted_at(archive.winners.versions), pytest.raises(Interrupted):
        archive.apply_changes(second_batch)
    assert_rows(archive.read(), rows_before)

    archive.apply_changes(third_batch)
    archive.apply_changes(second_batch)
    files_before = list_files(tmp_path)
    archive.apply_changes(changes)
    assert list_files(tmp_path) == files_before
    assert_matches_sql(
        archive.read(), awkward_dir, reference_sql("apply_review_changes")
    )

    quarantined = archive.quarantine.read().collect()
    assert len(quarantined) == len({row.change_id for row in quarantined})
    assert {row.reason for row in quarantined} == {
        "missing_id",
        "missing_ts",
        "bad_rating",
        "unknown_type",
    }


def test_purging_paid_reviewers_keeps_all_other_rows_even_if_invalid(
    spark, awkward_dir, tmp_path
):
    reviews = read_reviews(spark, awkward_dir)
    labels = read_table(spark, awkward_dir, "reviewer_labels")
    purge_paid_reviewers(reviews, labels, str(tmp_path / "purged"))
    paid_user_ids = {row.user_id for row in labels.collect() if row.is_shill}
    expected = [row for row in reviews.collect() if row.user_id not in paid_user_ids]
    assert_rows(spark.read.parquet(str(tmp_path / "purged")), expected)


def test_score_refresh_is_unaffected_by_batching_interruptions_or_replays(
    spark, awkward_dir, tmp_path
):
    feed = read_table(spark, awkward_dir, "review_feed")
    refresh = ScoreRefresh(spark, str(tmp_path))
    first_batch, second_batch = make_overlapping_batches(feed, "event_id", 2)
    with pytest.raises(RuntimeError, match="initialize"):
        refresh.merge(first_batch)
    refresh.initialize(read_reviews(spark, awkward_dir))
    with interrupted_at(refresh.scores.by_product.versions), pytest.raises(Interrupted):
        refresh.merge(first_batch)

    restarted = ScoreRefresh(spark, str(tmp_path))
    restarted.merge(second_batch)
    restarted.merge(second_batch)
    assert_matches_sql(
        restarted.movements(), awkward_dir, reference_sql("refresh_product_scores")
    )


def test_mnr_falls_back_to_next_highest_score_after_review_of_another_product(
    spark, tmp_path
):
    refresh = ScoreRefresh(spark, str(tmp_path))
    archive = [
        ("A", "u1", 5.0, 1),
        ("B", "u1", 1.0, 1),
        ("A", "u2", 5.0, 1),
        ("B", "u2", 2.0, 1),
    ]
    refresh.initialize(make_df(spark, archive))
    events = [
        (event_id, "C", "u1", 5.0, 1, to_utc_datetime(START_OF_2024))
        for event_id in range(2)
    ]
    refresh.merge(make_df(spark, events, SCHEMAS["review_feed"]))
    assert_rows(
        refresh.movements(),
        [("A", 2.0, 1.5, 1, 1), ("B", -1.5, -1.5, 2, 3), ("C", None, 1.0, None, 2)],
    )


def test_backfill_adds_missing_years_and_rebuilds_only_requested_partitions(
    spark, awkward_dir, tmp_path
):
    reviews = read_reviews(spark, awkward_dir)
    rankings = YearlyRankings(spark, str(tmp_path))
    rankings.rebuild(reviews, [2022])
    files_before = list_files(tmp_path / "as_of_year=2022")
    assert_matches_sql(
        rankings.backfill(reviews),
        awkward_dir,
        reference_sql("backfill_yearly_rankings"),
    )

    rankings.rebuild(reviews.filter("user_id = 'hermit'"), [2023])
    assert collect_rows(rankings.snapshot(2023)) == [(2023, 1, "island", 0.0)]
    assert collect_rows(
        spark.read.parquet(str(tmp_path)).filter("as_of_year = 2023")
    ) == [(1, "island", 0.0, 2023)]
    assert files_before and list_files(tmp_path / "as_of_year=2022") == files_before


def test_single_user_batch_reads_small_fraction_of_state_and_leaves_no_scratch_files(
    spark, tmp_path
):
    archive = spark.range(400_000).selectExpr(
        "id * 7919 % 100003", "id % 100000", "1 + id % 7 % 5", "id"
    )
    refresh = ScoreRefresh(spark, str(tmp_path))
    with configured(spark, {"spark.sql.shuffle.partitions": 1}):
        refresh.initialize(as_reviews(archive.toDF(*"purt"), *"purt"))
    files_before = list_files(get_scratch_root(spark))
    with measured(spark) as metrics:
        refresh.merge(
            make_df(
                spark,
                [(1, "new", "4", 5.0, 1, to_utc_datetime(START_OF_2024))],
                SCHEMAS["review_feed"],
            )
        )
    assert refresh.scores.table.changes(1).count() > 1
    assert (
        metrics["read"] < 0.15 * 1_000_000
        and not list_files(get_scratch_root(spark)) - files_before
    )


def test_late_arriving_change_corrects_stored_periods(spark, tmp_path):
    history = RatingHistory(spark, str(tmp_path))
    history.initialize(
        make_df(
            spark,
            [
                ("A", "u", *version)
                for version in [(4.0, 10), (2.0, 10), (4.0, 30), (5.0, 50)]
            ],
        )
    )
    assert_rows(history.read(), [("u", "A", 10, 50, 4.0), ("u", "A", 50, None, 5.0)])

    changes = [
        (1, "delete", "A", "u", None, 20),
        (3, "upsert", "A", "u", 4.0, 50),
        (2, "upsert", "A", "u", 1.0, 50),
    ]
    history.merge(make_df(spark, changes, SCHEMAS["review_changes"]))
    assert_rows(history.read(), [("u", "A", 10, 20, 4.0), ("u", "A", 30, None, 4.0)])
    assert [history.as_of(ts).count() for ts in (19, 20, 30)] == [1, 0, 1]


def test_history_is_unaffected_by_batching_interruptions_or_replays(
    spark, awkward_dir, tmp_path
):
    changes = read_table(spark, awkward_dir, "review_changes")
    history = RatingHistory(spark, str(tmp_path))
    history.initialize(read_reviews(spark, awkward_dir))
    first_batch, second_batch = make_overlapping_batches(changes, "change_id", 2)
    with interrupted_at(history.periods.versions), pytest.raises(Interrupted):
        history.merge(first_batch)
    history.merge(second_batch)
    files_before = list_files(tmp_path)
    history.merge(changes)
    assert list_files(tmp_path) == files_before
    assert_matches_sql(
        history.read(), awkward_dir, reference_sql("review_version_history")
    )


def test_release_reconciles_row_counts_and_is_replaced_only_on_success(spark, tmp_path):
    archive = [("A", "u", 5.0, 1)] * 2 + [
        ("B", "u", 3.0, None),
        ("B", "paid", 5.0, 1),
        (None, "u", 1.0, 1),
    ]
    events = [(1, "C", "u", 4.0, 9)] * 2 + [(2, "C", "u", None, 9)]
    changes = [(1, "UPSERT", "B", "u", 2.0, 5)] * 2 + [
        (2, "upsert", "C", "u", 1.0, 5),
        (3, "flag", "A", "u", None, 5),
    ]
    inputs = [
        make_df(spark, archive),
        make_df(
            spark,
            [(*event, to_utc_datetime(START_OF_2024)) for event in events],
            SCHEMAS["review_feed"],
        ),
        make_df(spark, changes, SCHEMAS["review_changes"]),
        make_df(
            spark,
            [("paid", True, to_utc_datetime(START_OF_2024))],
            SCHEMAS["reviewer_labels"],
        ),
    ]
    job = CurrentRanking(spark, str(tmp_path))
    empty_inputs = [df.limit(0) for df in inputs]

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "current" / name))

    assert_rows(
        job.run(*inputs), [(1, "A", 2, 1.0), (2, "C", 1, 0.0), (3, "B", 1, -2.0)]
    )
    with interrupted_at(job.release), pytest.raises(Interrupted):
        job.run(*empty_inputs)
    assert_rows(
        read_output("reviews"), [*archive[:2], ("B", "u", 2.0, 5), ("C", "u", 4.0, 9)]
    )
    expected_counts = [
        ("reviews", 5, 0, 1, 2, 2),
        ("review_feed", 3, 1, 1, 0, 1),
        ("review_changes", 4, 1, 1, 1, 1),
    ]
    assert_rows(read_output("accounts"), expected_counts)
    expected_quarantine = [
        ("reviews", None, "missing_id"),
        ("review_feed", 2, "bad_rating"),
    ]
    expected_quarantine += [("review_changes", 3, "unknown_type")]
    assert_rows(
        read_output("quarantine").select("source", "id", "reason"), expected_quarantine
    )

    job.run(*empty_inputs)
    assert all(
        read_output(name).isEmpty() for name in ("reviews", "ranking", "quarantine")
    )
