"""Rating normalizations that correct for reviewer bias. Each returns one row per valid review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    rank,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from fairstars.analytics.reviewers import rating_totals, with_user_mean
from fairstars.functions.validity import has_valid_rating_and_time, is_finite
from fairstars.operators.ordering import with_exclusive_prefix_sums
from fairstars.operators.skew import join_summary, split_hot_keys


def score_reviews(reviews: DataFrame) -> DataFrame:
    """Return every rated review with its mean-centred ``score``, along with ``user_mean`` and ``user_reviews``."""
    return with_user_mean(reviews).withColumn("score", col("rating") - col("user_mean"))


def normalize_ratings(reviews: DataFrame, float32: bool = False) -> DataFrame:
    """Add ``norm_rating``: the rating minus the user's mean rating.

    A user's only review scores 0, and one NaN rating makes all that user's scores NaN. With ``float32`` the rating and
    the mean are both cast to 32-bit floats and subtracted at that precision, matching the text ranking job.
    """
    dtype = "float" if float32 else "double"
    norm_rating = col("rating").cast(dtype) - col("user_mean").cast(dtype)
    return with_user_mean(reviews).select(
        *reviews.columns, norm_rating.alias("norm_rating")
    )


def standardize_ratings(reviews: DataFrame) -> DataFrame:
    """Add ``z_score``: the centred rating divided by the user's population standard deviation, or 0 if that is zero."""
    valid_reviews = reviews.filter(is_finite())
    users = valid_reviews.groupBy("user_id").agg(
        count("*").alias("user_reviews"),
        avg("rating").alias("user_mean"),
        when(F.min("rating") < F.max("rating"), stddev_pop("rating")).alias(
            "user_spread"
        ),
    )
    z_score = zeroifnull(
        try_divide(col("rating") - col("user_mean"), col("user_spread"))
    )
    return join_summary(valid_reviews, users, ["user_id"], "user_reviews").select(
        *reviews.columns, z_score.alias("z_score")
    )


def percentile_ratings(reviews: DataFrame) -> DataFrame:
    """Add ``user_percentile``: the fraction of the user's ratings below this one, with ties counting half.

    The result is rank-based, so an out-of-range rating has no more effect than any other minimum or maximum.
    """
    regular_rows, hot_rows = split_hot_keys(reviews.filter(is_finite()), ["user_id"])
    by_rating = Window.partitionBy("user_id").orderBy("rating")
    n_lower = rank().over(by_rating) - 1
    n_at_or_below = count("*").over(by_rating)
    n_reviews = count("*").over(
        by_rating.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = regular_rows.select(
        *reviews.columns,
        ((n_lower + n_at_or_below) / 2 / n_reviews).alias("user_percentile")
    )
    return (
        ranked if hot_rows is None else ranked.union(_percentiles_from_counts(hot_rows))
    )


def _percentiles_from_counts(reviews: DataFrame) -> DataFrame:
    """Compute ``user_percentile`` from rating counts, for users with too many reviews for one task."""
    histogram = reviews.groupBy("user_id", "rating").agg(count("*").alias("n_equal"))
    histogram = with_exclusive_prefix_sums(
        histogram, ["user_id"], ["rating"], {"n_lower": col("n_equal")}
    )
    users = reviews.groupBy("user_id").agg(count("*").alias("user_reviews"))
    percentile = (col("n_lower") + col("n_equal") / 2) / col("user_reviews")
    histogram = join_summary(histogram, users, ["user_id"], "user_reviews")
    histogram = histogram.select(
        "user_id", "rating", "n_equal", percentile.alias("user_percentile")
    )
    return join_summary(reviews, histogram, ["user_id", "rating"], "n_equal").select(
        *reviews.columns, "user_percentile"
    )


def point_in_time_ratings(reviews: DataFrame) -> DataFrame:
    """Centre each rating on the mean of the user's strictly earlier ratings, so later reviews never change a row.

    Adds ``n_prior``, ``prior_avg`` and ``norm_rating``; the last two are null for a user's first reviews. Reviews
    written in the same second are excluded from each other's history.
    """
    valid_reviews = reviews.filter(has_valid_rating_and_time())
    prior_sums = {"n_prior": col("n_reviews"), "prior_sum": col("rating_sum")}
    history = with_exclusive_prefix_sums(
        rating_totals(valid_reviews, "user_id", "ts"), ["user_id"], ["ts"], prior_sums
    )
    prior_avg = try_divide("prior_sum", "n_prior")
    history = history.select(
        "user_id", "ts", "n_reviews", "n_prior", prior_avg.alias("prior_avg")
    )
    return join_summary(valid_reviews, history, ["user_id", "ts"], "n_reviews").select(
        *reviews.columns,
        "n_prior",
        "prior_avg",
        (col("rating") - col("prior_avg")).alias("norm_rating")
    )
