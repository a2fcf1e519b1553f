"""Command-line interface for ranking review files and running predefined queries and streaming jobs."""

import argparse
import logging
from collections.abc import Sequence

from fairstars.analytics.rankings import ranking_report
from fairstars.jobs.ranking import top_products_from_text, top_products_from_uploads
from fairstars.plans import all_queries
from fairstars.session import build_session
from fairstars.sources.tables import REVIEW_SCHEMA, SCHEMAS
from fairstars.streaming.event_time import (
    DailyProductRatings,
    LowRatingAlerts,
    ReviewerSessions,
)
from fairstars.streaming.intake import FeedArchiver, UploadStream
from fairstars.streaming.scores import LiveNormalization, LiveTopProducts, LiveUserMeans

STREAMING_JOBS = {
    "uploads": UploadStream,
    "feed": FeedArchiver,
    "user-means": LiveUserMeans,
    "top-products": LiveTopProducts,
    "normalize": LiveNormalization,
    "daily-ratings": DailyProductRatings,
    "alerts": LowRatingAlerts,
    "sessions": ReviewerSessions,
}
ARCHIVE_BOOTSTRAP_JOBS = ("user-means", "normalize")


def _rank(args: argparse.Namespace) -> None:
    top_products_from_text(build_session(), args.path, args.t, args.k)


def _rank_uploads(args: argparse.Namespace) -> None:
    result = top_products_from_uploads(build_session(), args.path, args.t, args.output)
    for row in ranking_report(result.ranking).toLocalIterator():
        print(row.line)


def _run_query(args: argparse.Namespace) -> None:
    result = all_queries()[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _run_stream(args: argparse.Namespace) -> None:
    if bool(args.archive) != (args.job in ARCHIVE_BOOTSTRAP_JOBS):
        raise SystemExit(
            f"--archive is needed by {' and '.join(ARCHIVE_BOOTSTRAP_JOBS)}, and taken by no other job"
        )
    spark = build_session()
    job = STREAMING_JOBS[args.job](spark, args.folder, args.every)
    if args.archive:
        job.initialize(spark.read.schema(REVIEW_SCHEMA).parquet(args.archive))
    schema = SCHEMAS[
        "review_uploads" if isinstance(job, UploadStream) else "review_feed"
    ]
    job.run(spark.readStream.schema(schema).parquet(args.source))
    job.read().show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(all_queries().items()):
        print(f"{name}: {query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fairstars", description="Product-review analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    path_help = "a review file, folder or glob, plain or gzip"

    rank = subparsers.add_parser(
        "rank",
        help="print the top products of review files; a malformed line fails the run",
    )
    rank.add_argument("k", type=int, help="number of partitions")
    rank.add_argument("t", type=int, help="number of products")
    rank.add_argument("path", help=path_help)
    rank.set_defaults(command=_rank)

    uploads = subparsers.add_parser(
        "rank-uploads", help="rank unchecked files, setting bad lines aside"
    )
    uploads.add_argument("t", type=int, help="number of products")
    uploads.add_argument("path", help=path_help)
    uploads.add_argument("output", help="folder for the ranking and the quarantine")
    uploads.set_defaults(command=_rank_uploads)

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="see the list command",
    )
    query.add_argument("data_dir", help="folder that holds the input tables")
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    query.set_defaults(command=_run_query)

    stream = subparsers.add_parser("stream", help="start or resume a streaming job")
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "source",
        help="folder in which Parquet files of feed events, or of uploaded lines, appear",
    )
    stream.add_argument("folder", help="folder for the job's tables and checkpoint")
    stream.add_argument(
        "--every",
        help="interval such as '10 minutes'; without it the job catches up and ends",
    )
    stream.add_argument(
        "--archive",
        help="Parquet table of the archived reviews that the job starts from",
    )
    stream.set_defaults(command=_run_stream)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fairstars").setLevel(logging.INFO)
    args.command(args)
