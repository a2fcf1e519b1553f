"""Detect colluding reviewers and measure the impact of paid reviewers on product scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    least,
    struct,
    when,
    zeroifnull,
)

from fairstars.analytics.reviewers import user_means
from fairstars.functions.calendar import DAY
from fairstars.functions.validity import (
    HIGHEST_RATING,
    LOWEST_RATING,
    has_valid_rating_and_time,
    is_finite,
)
from fairstars.operators.components import connected_components
from fairstars.operators.overlap import find_overlapping_pairs
from fairstars.operators.skew import join_salted, join_summary
from fairstars.sources.scratch import checkpoint


def lockstep_reviewer_pairs(
    reviews: DataFrame, min_products: int = 4, max_gap_seconds: int = 2 * DAY
) -> DataFrame:
    """Find user pairs who gave at least ``min_products`` products the same extreme rating within ``max_gap_seconds``.

    Timestamps are bucketed into periods of that length, keeping the first and last per user, product and rating.
    Reviews in the same period always match; those in adjacent periods match if their nearest timestamps are close
    enough. Each period is therefore exploded into its own bucket and the next, and users are only compared within a
    bucket.
    """
    periods = (
        reviews.filter(
            has_valid_rating_and_time()
            & col("rating").isin(LOWEST_RATING, HIGHEST_RATING)
        )
        .groupBy(
            "user_id",
            "product_id",
            "rating",
            floor(col("ts") / max_gap_seconds).alias("period"),
        )
        .agg(
            struct(F.min("ts").alias("first"), F.max("ts").alias("last")).alias("value")
        )
    )
    entries = periods.select(
        col("user_id").alias("member"),
        col("product_id").alias("item"),
        "rating",
        explode(array("period", col("period") + 1)).alias("period"),
        "value",
    )

    def is_within_gap(left: Column, right: Column) -> Column:
        return (
            greatest(left["first"], right["first"]) - least(left["last"], right["last"])
            <= max_gap_seconds
        )

    return find_overlapping_pairs(
        entries, min_products, slot=["rating", "period"], agree=is_within_gap
    ).select(
        least("member_a", "member_b").alias("user_a"),
        greatest("member_a", "member_b").alias("user_b"),
        col("n_common").alias("n_products"),
    )


def reviewer_rings(lockstep_pairs: DataFrame, min_size: int = 3) -> DataFrame:
    """Return the members of each ring: a connected component of lockstep pairs with at least ``min_size`` users.

    ``ring_id`` is the smallest user id in the ring. ``n_links`` is the member's degree.
    """
    edges = checkpoint(lockstep_pairs.select("user_a", "user_b"))
    rings = connected_components(edges).toDF("user_id", "ring_id", "ring_size")
    endpoints = edges.select(explode(array("user_a", "user_b")).alias("user_id"))
    degrees = endpoints.groupBy("user_id").agg(count("*").alias("n_links"))
    return rings.filter(col("ring_size") >= min_size).join(degrees, "user_id")


def ring_targets(
    reviews: DataFrame, rings: DataFrame, min_members: int = 3
) -> DataFrame:
    """Find products rated by at least ``min_members`` members of one ring, and measure the ring's rating bias.

    ``push`` is the ring's mean rating minus that of the users who belong to no ring, or null if there are none.
    """
    tagged = join_salted(
        reviews.filter(is_finite()),
        rings.select("user_id", "ring_id"),
        ["user_id"],
        "left",
    )
    ring_stats = checkpoint(
        tagged.groupBy("ring_id", "product_id").agg(
            count_distinct("user_id"), avg("rating")
        )
    )
    in_ring = col("ring_id").isNotNull()
    targets = ring_stats.filter(in_ring).toDF(
        "ring_id", "product_id", "n_members", "ring_avg"
    )
    baseline = (
        ring_stats.filter(~in_ring)
        .drop("ring_id")
        .toDF("product_id", "n_outsiders", "outside_avg")
    )
    targets = targets.filter(col("n_members") >= min_members)
    return join_summary(
        targets, baseline, ["product_id"], "n_outsiders", "left"
    ).select(
        *targets.columns,
        zeroifnull("n_outsiders").alias("n_outsiders"),
        "outside_avg",
        (col("ring_avg") - col("outside_avg")).alias("push"),
    )


def exclude_paid_reviewers(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop reviews by users confirmed as paid in ``labels``. All other rows are kept, including invalid ones."""
    paid_users = labels.filter("is_shill").select("user_id")
    return join_salted(reviews, paid_users, ["user_id"], "left_anti").select(
        *reviews.columns
    )


def paid_reviewer_impact(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare mnr and mean rating with and without confirmed paid reviewers, for each product they rated.

    Removing all of a user's reviews does not change other users' means, so one scoring pass covers both cases.
    """
    valid_reviews = reviews.filter(is_finite())
    users = user_means(valid_reviews).join(
        labels.filter("is_shill").select("user_id", "is_shill"), "user_id", "left"
    )
    is_organic = col("is_shill").isNull()
    score = col("rating") - col("user_mean")
    return (
        join_summary(valid_reviews, users, ["user_id"], "user_reviews")
        .groupBy("product_id")
        .agg(
            count_if(~is_organic).alias("n_removed"),
            count_if(is_organic).alias("n_kept"),
            F.max(score).alias("mnr_before"),
            F.max(when(is_organic, score)).alias("mnr_after"),
            avg("rating").alias("avg_before"),
            avg(when(is_organic, col("rating"))).alias("avg_after"),
        )
        .filter(col("n_removed") > 0)
    )
