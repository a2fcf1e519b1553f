"""Data quality checks to run on reviews, uploaded files and the feed before ranking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count,
    count_if,
    desc,
    lit,
    nullif,
    stack,
    struct,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from fairstars.analytics.reviewers import USER_PRODUCT_KEY
from fairstars.functions.delivery import arrival_day, objection
from fairstars.functions.validity import STARS, has_ids, has_plausible_time, is_finite
from fairstars.operators.skew import join_summary
from fairstars.sources.scratch import checkpoint
from fairstars.sources.tables import REVIEW_COLUMNS
from fairstars.sources.text import flag_malformed


def unpivot_ids(reviews: DataFrame) -> DataFrame:
    """Unpivot each review into two rows of ``side`` and ``id``: one for its user and one for its product."""
    sides = stack(lit(2), lit("user"), "user_id", lit("product"), "product_id")
    return reviews.select(sides.alias("side", "id"))


def profile_reviews(reviews: DataFrame) -> DataFrame:
    """Return one row of data quality metrics for a review table.

    Counts rows with a null, a rating other than 1 to 5 whole stars, a timestamp outside 1990 to 2099, or an empty or
    space-padded id. Also counts exact duplicates, distinct ids, and user-product pairs that occur more than once.
    """
    checks = {
        "n_rows": lit(True),
        "n_incomplete": ~has_ids() | col("rating").isNull() | col("ts").isNull(),
        "n_off_scale": ~col("rating").isin(*STARS),
        "n_bad_time": ~has_plausible_time(),
        "n_odd_ids": _is_malformed_id(col("product_id"))
        | _is_malformed_id(col("user_id")),
    }
    distinct_rows = reviews.groupBy(*REVIEW_COLUMNS).agg(count("*").alias("copies"))
    row_counts = distinct_rows.agg(
        *[
            F.sum(when(condition, col("copies"))).alias(name)
            for name, condition in checks.items()
        ],
        F.sum(col("copies") - 1).alias("n_exact_repeats"),
    )
    ids = unpivot_ids(reviews).filter(col("id").isNotNull()).distinct()
    id_counts = ids.agg(
        *[
            count_if(col("side") == side).alias(f"n_{side}s")
            for side in ("user", "product")
        ]
    )
    pairs = (
        reviews.filter(has_ids())
        .groupBy(*USER_PRODUCT_KEY)
        .agg(count("*").alias("n_reviews"))
    )
    pair_counts = pairs.agg(count_if(col("n_reviews") > 1).alias("n_repeated_pairs"))
    metrics = row_counts.unionByName(id_counts, allowMissingColumns=True)
    metrics = metrics.unionByName(pair_counts, allowMissingColumns=True)
    return metrics.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in metrics.columns]
    )


def _is_malformed_id(identifier: Column) -> Column:
    return (identifier == "") | identifier.startswith(" ") | identifier.endswith(" ")


def activity_distribution(reviews: DataFrame) -> DataFrame:
    """Count users and products by number of reviews, with the cumulative share of ids and reviews at or above each.

    The windows run over distinct review counts, of which N reviews can produce at most sqrt(2N).
    """
    activity = (
        unpivot_ids(reviews.filter(is_finite()))
        .groupBy("side", "id")
        .agg(count("*").alias("n_reviews"))
    )
    histogram = activity.groupBy("side", "n_reviews").agg(count("*").alias("n_ids"))
    by_side = Window.partitionBy("side")
    cumulative = by_side.orderBy(desc("n_reviews"))
    counts = {"id_share": col("n_ids"), "review_share": col("n_ids") * col("n_reviews")}
    return histogram.withColumns(
        {
            name: F.sum(n).over(cumulative) / F.sum(n).over(by_side)
            for name, n in counts.items()
        }
    )


def latest_review_per_pair(reviews: DataFrame) -> DataFrame:
    """Return the latest review for each user-product pair, with the pair's ``first_rating`` and review count.

    Reviews are ordered by timestamp (nulls first), then by rating.
    """
    review = struct("ts", "rating")
    return (
        reviews.filter(is_finite())
        .groupBy(*USER_PRODUCT_KEY)
        .agg(
            F.max(review).alias("last"),
            F.min(review).alias("first"),
            count("*").alias("n_reviews"),
        )
        .select(
            *USER_PRODUCT_KEY,
            "last.rating",
            "last.ts",
            col("first.rating").alias("first_rating"),
            "n_reviews",
        )
    )


def unlisted_product_ids(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the reviewed product ids that are missing from the catalog, with their ``n_reviews``.

    Ids are matched exactly, so reviews with a mistyped id do not count towards their product. ``suggested_id`` is the
    catalog id that differs only in case and in surrounding spaces or quotes, if there is exactly one.
    """

    def with_normalized_id(products: DataFrame) -> DataFrame:
        return products.withColumn("plain_id", upper(btrim("product_id", lit(" \"'"))))

    review_counts = (
        reviews.filter(is_finite())
        .groupBy("product_id")
        .agg(count("*").alias("n_reviews"))
    )
    unlisted = with_normalized_id(
        review_counts.join(catalog, "product_id", "left_anti")
    )
    unique_match = when(count("*") == 1, F.min("product_id"))
    suggestions = (
        with_normalized_id(catalog)
        .groupBy("plain_id")
        .agg(unique_match.alias("suggested_id"))
    )
    return unlisted.join(suggestions, "plain_id", "left").drop("plain_id")


def feed_delivery_report(feed: DataFrame) -> DataFrame:
    """Count feed events, redeliveries and events that event-time jobs will drop, per UTC arrival day."""
    classified = feed.select(
        "event_id", arrival_day().alias("arrival_day"), objection().alias("objection")
    )
    events = classified.groupBy(*classified.columns).agg(count("*").alias("deliveries"))
    return events.groupBy("arrival_day").agg(
        count("*").alias("n_events"),
        F.sum(col("deliveries") - 1).alias("n_redeliveries"),
        *[
            count_if(col("objection") == reason).alias(f"n_{reason}")
            for reason in ("invalid", "future_dated", "late")
        ],
    )


def audit_upload_files(uploads: DataFrame) -> DataFrame:
    """Report each uploaded file's malformed lines, which would fail the strict ranking job, and flag duplicate files.

    Duplicates contain the same multiset of lines, and ``copy_of`` points to the smallest file name among them. Files
    are fingerprinted by the sums of three 64-bit line hashes, which merge across tasks and are order-independent.
    """
    hashes = [xxhash64(lit(seed), "line").cast("decimal(38,0)") for seed in range(3)]
    files = checkpoint(
        flag_malformed(uploads)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            count_if("is_malformed").alias("n_malformed"),
            F.min(when(col("is_malformed"), col("line_id"))).alias("first_bad_line_id"),
            array(*map(F.sum, hashes)).alias("content"),
        )
    )
    originals = files.groupBy("content").agg(
        F.min("file_name").alias("original"), count("*").alias("n_files")
    )
    return join_summary(files, originals, ["content"], "n_files").select(
        "file_name",
        "n_lines",
        "n_malformed",
        "first_bad_line_id",
        nullif("original", "file_name").alias("copy_of"),
    )
