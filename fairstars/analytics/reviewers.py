"""Reviewer analytics: mean ratings, product profiles, rating bias and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    floor,
    greatest,
    isnan,
    least,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
)

from fairstars.functions.calendar import month_number, utc_month
from fairstars.functions.validity import has_valid_rating_and_time, is_finite, is_rated
from fairstars.operators.ordering import with_exclusive_prefix_sums
from fairstars.operators.skew import join_many_to_many, join_summary

USER_PRODUCT_KEY = ["user_id", "product_id"]


def project_user_ratings(reviews: DataFrame) -> DataFrame:
    """Select the user, rating and product columns without filtering or deduplicating."""
    return reviews.select("user_id", "rating", "product_id")


def rating_totals(reviews: DataFrame, *keys: str) -> DataFrame:
    """Compute ``rating_sum`` and ``n_reviews`` per key, as mergeable partial aggregates of the mean."""
    return reviews.groupBy(*keys).agg(
        F.sum("rating").alias("rating_sum"), count("*").alias("n_reviews")
    )


def mean_rating_per_pair(reviews: DataFrame) -> DataFrame:
    """Return the mean of the finite ratings for each user-product pair as ``vote``."""
    return (
        reviews.filter(is_finite())
        .groupBy(*USER_PRODUCT_KEY)
        .agg(avg("rating").alias("vote"))
    )


def user_rating_stats(reviews: DataFrame) -> DataFrame:
    """Compute each user's rating sum, count and mean, including duplicates. NaN propagates to the sum and mean."""
    totals = rating_totals(reviews.filter(is_rated()), "user_id")
    return totals.withColumn("avg_rating", col("rating_sum") / col("n_reviews"))


def user_means(reviews: DataFrame) -> DataFrame:
    """Return ``user_mean`` and ``user_reviews`` per user, aliased to avoid column collisions when joined to reviews."""
    return user_rating_stats(reviews).select(
        "user_id",
        col("avg_rating").alias("user_mean"),
        col("n_reviews").alias("user_reviews"),
    )


def with_user_mean(reviews: DataFrame) -> DataFrame:
    """Join each rated review to its user's ``user_mean`` and ``user_reviews``."""
    return join_summary(
        reviews.filter(is_rated()), user_means(reviews), ["user_id"], "user_reviews"
    )


def count_users(reviews: DataFrame) -> DataFrame:
    """Return a single row with ``n_users``, the exact distinct count of users with at least one rating."""
    return reviews.filter(is_rated()).agg(count_distinct("user_id").alias("n_users"))


def user_product_lists(reviews: DataFrame) -> DataFrame:
    """Build each user's profile: a sorted array of rated ``products``, including duplicates, and ``avg_rating``.

    Reviews are pre-aggregated per user-product pair, so only distinct products are shuffled. Each profile is still a
    single row and must fit in one task's memory. No other analysis depends on these lists; ``user_product_pages``
    and ``user_product_means`` provide the same data without that limit.
    """
    pair_totals = rating_totals(reviews.filter(is_rated()), *USER_PRODUCT_KEY)
    return pair_totals.groupBy("user_id").agg(
        _sorted_products(times=col("n_reviews")),
        (F.sum("rating_sum") / F.sum("n_reviews")).alias("avg_rating"),
    )


def user_product_pages(reviews: DataFrame, page_size: int = 100) -> DataFrame:
    """Split each user's sorted ``products``, including duplicates, into zero-indexed pages of at most ``page_size``."""
    pair_counts = (
        reviews.filter(is_rated())
        .groupBy(*USER_PRODUCT_KEY)
        .agg(count("*").alias("n_reviews"))
    )
    offsets = with_exclusive_prefix_sums(
        pair_counts, ["user_id"], ["product_id"], {"start": col("n_reviews")}
    )
    start = col("start")
    end = col("start") + col("n_reviews")
    page = col("page")
    pages = sequence(floor(start / page_size), floor((end - 1) / page_size))
    count_on_page = least(end, (page + 1) * page_size) - greatest(
        start, page * page_size
    )
    return (
        offsets.withColumn("page", explode(pages))
        .groupBy("user_id", "page")
        .agg(_sorted_products(count_on_page))
    )


def _sorted_products(times: Column) -> Column:
    """Aggregate product ids into an ascending array, with ``times`` as the repeat count of each id."""
    runs = sort_array(
        collect_list(struct("product_id", times.cast("int").alias("times")))
    )
    return flatten(
        transform(runs, lambda run: array_repeat(run["product_id"], run["times"]))
    ).alias("products")


def explode_user_products(profiles: DataFrame) -> DataFrame:
    """Explode each profile's product list into one row per element, keeping the user's mean rating."""
    return profiles.select(
        "user_id", explode("products").alias("product_id"), "avg_rating"
    )


def user_product_means(reviews: DataFrame) -> DataFrame:
    """Return the same rows as ``explode_user_products(user_product_lists(reviews))`` without building the lists."""
    return with_user_mean(reviews).select(
        *USER_PRODUCT_KEY, col("user_mean").alias("avg_rating")
    )


def attach_user_mean(
    reviews: DataFrame, pair_means: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Left join ``pair_means`` to ``reviews`` on user and product.

    A key with n means and m reviews yields n * m rows, or n rows with null ``rating`` and ``ts`` if m is 0. Skewed keys
    are split across tasks using ``sizes``; pass ``estimate_join_sizes`` of a stored table to avoid an extra scan of
    ``pair_means``.
    """
    sizes = estimate_join_sizes(pair_means) if sizes is None else sizes
    joined = join_many_to_many(
        pair_means,
        reviews.select(*USER_PRODUCT_KEY, "rating", "ts"),
        USER_PRODUCT_KEY,
        sizes,
        "left",
    )
    return joined.select(*USER_PRODUCT_KEY, "rating", "ts", "avg_rating")


def estimate_join_sizes(df: DataFrame) -> DataFrame:
    """Return an upper bound on the self-join output ``size`` for each user-product key: its row count squared."""
    return df.groupBy(*USER_PRODUCT_KEY).agg(F.pow(count("*"), 2).alias("size"))


def favourable_reviews(reviews: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Filter to reviews rated ``min_rating`` or higher. NaN is treated as the highest value, as in all rankings."""
    # Check NaN separately: Parquet statistics exclude it, so predicate pushdown could skip those rows.
    return reviews.filter(
        is_rated() & ((col("rating") >= min_rating) | isnan("rating"))
    )


def reviewer_harshness(reviews: DataFrame) -> DataFrame:
    """Measure each user's rating bias relative to other users who reviewed the same products.

    A review's gap is its rating minus the product's mean rating from all other users, or null if there are no other
    reviewers. ``avg_gap`` measures signed bias (negative is harsher), and ``avg_abs_gap`` measures disagreement.
    """
    valid_reviews = reviews.filter(is_finite())
    product_totals = rating_totals(valid_reviews, "product_id").toDF(
        "product_id", "product_sum", "product_reviews"
    )
    others_sum = col("product_sum") - col("rating_sum")
    others_mean = try_divide(others_sum, col("product_reviews") - col("n_reviews"))
    pairs = join_summary(
        rating_totals(valid_reviews, *USER_PRODUCT_KEY),
        product_totals,
        ["product_id"],
        "product_reviews",
    )
    pairs = pairs.select(
        *USER_PRODUCT_KEY, "n_reviews", others_mean.alias("others_mean")
    )
    gap = col("rating") - col("others_mean")
    return (
        join_summary(valid_reviews, pairs, USER_PRODUCT_KEY, "n_reviews")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_reviews"),
            count(gap).alias("n_compared"),
            avg(gap).alias("avg_gap"),
            avg(F.abs(gap)).alias("avg_abs_gap"),
        )
    )


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """Compute user retention and mean score by cohort (month of first review) and months since that month.

    Reviews are pre-aggregated per user and month, so each window partition has at most one row per calendar month.
    """
    monthly = rating_totals(
        reviews.filter(has_valid_rating_and_time()).withColumn(
            "month", utc_month(col("ts"))
        ),
        "user_id",
        "month",
    )
    user_window = Window.partitionBy("user_id")
    activity = monthly.withColumns(
        {
            "cohort": F.min("month").over(user_window),
            "user_mean": F.sum("rating_sum").over(user_window)
            / F.sum("n_reviews").over(user_window),
        }
    )
    months_since = month_number(col("month")) - month_number(col("cohort"))
    score_sum = col("rating_sum") - col("n_reviews") * col("user_mean")
    cohort_stats = activity.groupBy("cohort", months_since.alias("months_since")).agg(
        count("*").alias("n_users"),
        (F.sum(score_sum) / F.sum("n_reviews")).alias("avg_score"),
    )
    retention = col("n_users") / F.max("n_users").over(Window.partitionBy("cohort"))
    return cohort_stats.select(
        "cohort", "months_since", "n_users", retention.alias("retention"), "avg_score"
    )
