"""Time-series analysis of product ratings: rolling scores, trends, change points and bursts.

Windows run over one row per product and UTC day, so even a hot product's partition is bounded by the number of days
from 1990 to 2099.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, regr_slope, sqrt, zeroifnull

from fairstars.analytics.normalization import score_reviews
from fairstars.analytics.reviewers import rating_totals
from fairstars.functions.calendar import YEAR, date_of_day, epoch_day, utc_date
from fairstars.functions.numbers import round_for_ranking
from fairstars.functions.validity import has_valid_rating_and_time
from fairstars.operators.ordering import top_per_group


def product_rolling_scores(reviews: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute the review count, mean rating and mnr over a trailing window for each product and review day."""
    daily = (
        score_reviews(reviews.filter(has_valid_rating_and_time()))
        .groupBy("product_id", epoch_day(col("ts")).alias("day"))
        .agg(
            count("*").alias("n"),
            F.sum("rating").alias("rating_sum"),
            F.max("score").alias("best"),
        )
    )
    trailing_window = (
        Window.partitionBy("product_id").orderBy("day").rangeBetween(1 - window_days, 0)
    )
    return daily.select(
        "product_id",
        date_of_day(col("day")).alias("review_day"),
        F.sum("n").over(trailing_window).alias("n_reviews"),
        (
            F.sum("rating_sum").over(trailing_window) / F.sum("n").over(trailing_window)
        ).alias("avg_rating"),
        F.max("best").over(trailing_window).alias("mnr"),
    )


def product_rating_trends(reviews: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Compute each product's least-squares slope of score against time, per 365 days.

    Only products with at least ``min_reviews`` reviews, spanning more than one UTC day, are included.
    """
    return (
        score_reviews(reviews.filter(has_valid_rating_and_time()))
        .groupBy("product_id")
        .agg(
            count("*").alias("n_reviews"),
            (regr_slope("score", "ts") * YEAR).alias("slope_per_year"),
            (epoch_day(F.min("ts")) < epoch_day(F.max("ts"))).alias("spans_days"),
        )
        .filter((col("n_reviews") >= min_reviews) & col("spans_days"))
        .drop("spans_days")
    )


def product_change_points(reviews: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Detect the strongest change point in each product's mean score, such as one caused by a change of supplier.

    Candidates are review days with at least ``min_reviews`` reviews both before that day and from it onwards.
    ``strength`` is the absolute difference in mean score divided by its standard error, assuming a standard deviation
    of one star; values above 4 rarely occur by chance.
    """
    daily = (
        score_reviews(reviews.filter(has_valid_rating_and_time()))
        .groupBy("product_id", utc_date(col("ts")).alias("change_day"))
        .agg(count("*").alias("n"), F.sum("score").alias("score_sum"))
    )
    product_window = Window.partitionBy("product_id")
    prior_window = product_window.orderBy("change_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_before = F.sum("n").over(prior_window)
    sum_before = F.sum("score_sum").over(prior_window)
    n_after = F.sum("n").over(product_window) - n_before
    sum_after = F.sum("score_sum").over(product_window) - sum_before
    splits = daily.select(
        "product_id",
        "change_day",
        n_before.alias("n_before"),
        n_after.alias("n_after"),
        (sum_before / n_before).alias("score_before"),
        (sum_after / n_after).alias("score_after"),
    )
    standard_error = sqrt(1 / col("n_before") + 1 / col("n_after"))
    splits = splits.withColumn(
        "strength", F.abs(col("score_after") - col("score_before")) / standard_error
    )
    candidates = splits.filter(least("n_before", "n_after") >= min_reviews)
    strength_order = [round_for_ranking(col("strength")).desc(), "change_day"]
    return top_per_group(candidates, ["product_id"], strength_order, 1).drop("position")


def product_review_bursts(
    reviews: DataFrame,
    min_reviews: int = 8,
    burst_factor: int = 5,
    lookback_days: int = 28,
) -> DataFrame:
    """Find days on which a product had at least ``min_reviews`` reviews and ``burst_factor`` times its baseline volume.

    The baseline is the mean daily review count over the preceding ``lookback_days``. Compare ``avg_rating`` with
    ``prior_avg`` to tell whether a burst was positive or negative. Each day is evaluated independently.
    """
    daily = rating_totals(
        reviews.filter(has_valid_rating_and_time()).withColumn(
            "day", epoch_day(col("ts"))
        ),
        "product_id",
        "day",
    )
    prior_window = (
        Window.partitionBy("product_id").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    with_baseline = daily.select(
        "product_id",
        date_of_day(col("day")).alias("review_day"),
        "n_reviews",
        zeroifnull(F.sum("n_reviews").over(prior_window)).alias("prior_reviews"),
        (col("rating_sum") / col("n_reviews")).alias("avg_rating"),
        (
            F.sum("rating_sum").over(prior_window)
            / F.sum("n_reviews").over(prior_window)
        ).alias("prior_avg"),
    )
    is_burst = col("n_reviews") * lookback_days >= col("prior_reviews") * burst_factor
    return with_baseline.filter((col("n_reviews") >= min_reviews) & is_burst)
