"""Approximate aggregates from mergeable sketches, whose size does not grow with the number of reviews."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from fairstars.analytics.normalization import score_reviews
from fairstars.analytics.quality import unpivot_ids
from fairstars.analytics.reviewers import user_means
from fairstars.functions.calendar import month_number, utc_month
from fairstars.functions.validity import has_valid_rating_and_time, is_finite
from fairstars.sources.scratch import checkpoint

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def approx_user_counts(reviews: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimate distinct reviewers per UTC month, over the trailing twelve months and to date, in one pass.

    Each month gets a theta sketch, and the longer windows are unions over at most one row per calendar month. At the
    default size, counts up to 16,384 are exact and larger ones have a standard error of 0.8%. A sketch depends only on
    the set of users, not on row order or duplicates.
    """
    # Hash the id because sketches ignore empty strings, and an empty id still counts as a user.
    sketch = theta_sketch_agg(xxhash64("user_id"), log2_entries)
    monthly = (
        reviews.filter(has_valid_rating_and_time())
        .groupBy(utc_month(col("ts")).alias("month_start"))
        .agg(sketch.alias("users"))
    )
    by_month = Window.orderBy(month_number(col("month_start")))
    lags = {
        "users_in_month": 0,
        "users_last_12": -11,
        "users_to_date": Window.unboundedPreceding,
    }
    union = theta_union_agg("users", log2_entries)
    counts = {
        name: theta_sketch_estimate(union.over(by_month.rangeBetween(lag, 0)))
        for name, lag in lags.items()
    }
    return monthly.withColumns(counts).drop("users")


def approx_score_quantiles(
    reviews: DataFrame, percents: Sequence[int] = PERCENTS, accuracy: int = 2_000
) -> DataFrame:
    """Estimate percentiles of user means, scores and product mnrs, within a relative rank error of ``1 / accuracy``."""
    valid_reviews = reviews.filter(is_finite())
    scores = score_reviews(valid_reviews)
    measures = {
        "user_mean": user_means(valid_reviews),
        "score": scores,
        "mnr": scores.groupBy("product_id").agg(F.max("score").alias("mnr")),
    }
    sketches = [
        df.agg(
            lit(measure).alias("measure"),
            lit(list(percents)).alias("pct"),
            count("*").alias("n_values"),
            percentile_approx(
                measure, [percent / 100 for percent in percents], accuracy
            ).alias("estimate"),
        )
        for measure, df in measures.items()
    ]
    row_per_percent = inline(arrays_zip("pct", "estimate"))
    quantiles = reduce(DataFrame.union, sketches).select(
        "measure", "n_values", row_per_percent
    )
    return quantiles.select("measure", "pct", "n_values", "estimate")


def approx_heavy_keys(reviews: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the users and products with at least ``min_share`` of all reviews, without shuffling the other ids.

    A frequent-items sketch yields at most ``2 / min_share`` heavy-hitter candidates per side, with no false negatives.
    A second pass counts only the candidates, so the reported counts are exact.
    """
    valid_reviews = reviews.filter(is_finite())
    frequent = valid_reviews.freqItems(["user_id", "product_id"], min_share / 2).toDF(
        "user_id", "product_id"
    )
    candidates = unpivot_ids(frequent).select(
        "side", explode("id").alias("id"), lit(True).alias("is_suspect")
    )
    counts = (
        unpivot_ids(valid_reviews)
        .join(broadcast(checkpoint(candidates)), ["side", "id"], "left")
        .groupBy("side", when(col("is_suspect"), col("id")).alias("id"))
        .agg(count("*").alias("est_reviews"))
    )
    share = col("est_reviews") / F.sum("est_reviews").over(Window.partitionBy("side"))
    heavy_hitters = counts.withColumn("share", share).filter(
        col("id").isNotNull() & (col("share") >= min_share)
    )
    return heavy_hitters.drop("share")
