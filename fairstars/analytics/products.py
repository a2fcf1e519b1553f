"""Per-product scores and summary statistics, with rollups by brand and category."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lit,
    min_by,
    stddev_samp,
    struct,
    when,
)

from fairstars.analytics.normalization import normalize_ratings, score_reviews
from fairstars.functions.calendar import YEAR
from fairstars.functions.numbers import star_counts, weighted_mean
from fairstars.functions.validity import has_valid_rating_and_time, is_finite
from fairstars.operators.ordering import top_per_group, with_exclusive_prefix_sums
from fairstars.operators.skew import join_summary
from fairstars.settings import ROWS_PER_SALT, shuffle_partitions
from fairstars.sources.scratch import Steps, checkpoint, checkpoint_as_table

# Approximate rows per deduplication task, as a multiple of ROWS_PER_SALT.
SALTS_PER_TASK = 10
ROLLUP_COLUMNS = ["category", "brand"]


def max_normalized_rating(normalized: DataFrame) -> DataFrame:
    """Return each product's maximum ``norm_rating`` as ``mnr``. It may be negative, and NaN sorts highest."""
    return normalized.groupBy("product_id").agg(F.max("norm_rating").alias("mnr"))


def product_scores(reviews: DataFrame, float32: bool = False) -> DataFrame:
    """Normalize the ratings in ``reviews`` and return the ``mnr`` for each ``product_id``."""
    return max_normalized_rating(normalize_ratings(reviews, float32))


def product_score_evidence(reviews: DataFrame) -> DataFrame:
    """Return the review that sets each product's mnr, and the highest score from any other user as ``runner_up``.

    Ties are broken by the smallest user id, then the earliest timestamp (nulls last).
    """
    scored = score_reviews(reviews.filter(is_finite()))
    per_user = top_per_group(
        scored,
        ["product_id", "user_id"],
        [desc("score"), asc_nulls_last("ts"), "rating"],
        1,
    )
    top_reviews = top_per_group(per_user, ["product_id"], [desc("score"), "user_id"], 2)
    evidence = struct(
        col("score").alias("mnr"), "user_id", "rating", "ts", "user_reviews"
    )
    return (
        top_reviews.groupBy("product_id")
        .agg(
            min_by(evidence, "position").alias("best"),
            F.max(when(col("position") == 2, col("score"))).alias("runner_up"),
        )
        .select("product_id", "best.*", "runner_up")
    )


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    """Summarize each product: counts, star histogram, and the mean, min, max, exact median and stddev of its scores."""
    scored = checkpoint(
        score_reviews(reviews.filter(is_finite())).select(
            "product_id", "user_id", "rating", "score"
        )
    )
    summary = scored.groupBy("product_id").agg(
        count("*").alias("n_reviews"),
        avg("rating").alias("avg_rating"),
        star_counts(col("rating")).alias("star_counts"),
        avg("score").alias("avg_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("mnr"),
        stddev_samp("score").alias("sd_score"),
    )
    user_counts = scored.groupBy("product_id").agg(
        count_distinct("user_id").alias("n_users")
    )
    rating_columns = ["n_reviews", "n_users", "avg_rating", "star_counts"]
    score_columns = ["avg_score", "min_score", "median_score", "mnr", "sd_score"]
    summary = summary.join(user_counts, "product_id").join(
        _median_scores(scored), "product_id"
    )
    return summary.select("product_id", *rating_columns, *score_columns)


def _median_scores(scored: DataFrame) -> DataFrame:
    """Compute each product's exact median score from cumulative counts.

    Spark's ``median`` would hold all the scores of a heavily reviewed product in one task.
    """
    histogram = scored.groupBy("product_id", "score").agg(count("*").alias("n_equal"))
    histogram = with_exclusive_prefix_sums(
        histogram, ["product_id"], ["score"], {"n_lower": col("n_equal")}
    )
    review_counts = scored.groupBy("product_id").agg(count("*").alias("n_reviews"))
    contains_midpoint = (col("n_reviews") / 2).between(
        col("n_lower"), col("n_lower") + col("n_equal")
    )
    middle_scores = join_summary(
        histogram, review_counts, ["product_id"], "n_reviews"
    ).filter(contains_midpoint)
    return middle_scores.groupBy("product_id").agg(avg("score").alias("median_score"))


def time_decayed_product_scores(
    reviews: DataFrame, as_of: int, half_life: int = YEAR
) -> DataFrame:
    """Compute each product's exponentially decayed mean score at ``as_of``.

    A review's weight halves every ``half_life`` seconds. User means use the same weights.
    """
    weight = F.pow(lit(0.5), (as_of - col("ts")) / half_life)
    weighted = reviews.filter(
        has_valid_rating_and_time() & (col("ts") <= as_of)
    ).withColumn("weight", weight)
    users = weighted.groupBy("user_id").agg(
        count("*").alias("user_reviews"),
        weighted_mean(col("rating"), col("weight")).alias("user_mean"),
    )
    score = col("rating") - col("user_mean")
    return (
        join_summary(weighted, users, ["user_id"], "user_reviews")
        .groupBy("product_id")
        .agg(
            F.sum("weight").alias("weight_sum"),
            weighted_mean(score, col("weight")).alias("decayed_score"),
        )
    )


def category_brand_rollup(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up counts, distinct users and scores at three levels: ``brand`` within category, ``category`` and ``total``.

    Products missing from the catalog have a null category and brand, and nulls form their own group.
    """
    valid_reviews = reviews.filter(is_finite())
    products = checkpoint_as_table(
        score_reviews(valid_reviews)
        .groupBy("product_id")
        .agg(
            count("*").alias("n_reviews"),
            F.sum("rating").alias("rating_sum"),
            count_if(col("score") > 0).alias("n_above"),
            F.max("score").alias("mnr"),
        )
        .join(catalog.select("product_id", "category", "brand"), "product_id", "left")
    )
    totals = _roll_up(
        products,
        F.sum("n_reviews").alias("n_reviews"),
        count("*").alias("n_products"),
        (F.sum("rating_sum") / F.sum("n_reviews")).alias("avg_rating"),
        (F.sum("n_above") / F.sum("n_reviews")).alias("above_mean_share"),
        F.max("mnr").alias("max_score"),
    )
    product_users = join_summary(
        valid_reviews.select("product_id", "user_id"),
        products,
        ["product_id"],
        "n_reviews",
    )
    user_counts = _count_distinct_users(
        product_users, products.agg(F.sum("n_reviews")).first()[0] or 0
    )
    return totals.join(user_counts, "group").select(
        "group.*",
        "n_reviews",
        "n_users",
        "n_products",
        "avg_rating",
        "above_mean_share",
        "max_score",
    )


def _count_distinct_users(df: DataFrame, n_rows: int) -> DataFrame:
    """Count distinct users per rollup ``group``.

    Each level is deduplicated from the next finer level, with the partition count scaled to the number of input rows.
    """
    counts = []
    with Steps() as store:
        for level, key in {
            "brand": ROLLUP_COLUMNS,
            "category": ROLLUP_COLUMNS[:1],
            "total": [],
        }.items():
            n_partitions = max(
                shuffle_partitions(df),
                n_rows // (SALTS_PER_TASK * ROWS_PER_SALT.of(df)),
            )
            df = store(
                df.select("user_id", *key)
                .repartition(n_partitions, "user_id", *key)
                .distinct()
            )
            columns = [
                (col(name) if name in key else lit(None).cast("string")).alias(name)
                for name in ROLLUP_COLUMNS
            ]
            group = struct(lit(level).alias("level"), *columns).alias("group")
            counts.append(
                df.groupBy(*key)
                .agg(count("*").alias("n_users"))
                .select(group, "n_users")
            )
            n_rows = df.count()
        return checkpoint_as_table(
            reduce(lambda acc, level_counts: acc.union(level_counts), counts)
        )


def _roll_up(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate at all three rollup levels. The key is packed into a ``group`` struct so joins on it are null-safe."""
    level = (
        when(grouping("category") == 1, "total")
        .when(grouping("brand") == 1, "category")
        .otherwise("brand")
    )
    key = ["level", "category", "brand"]
    totals = df.rollup("category", "brand").agg(level.alias("level"), *aggregates)
    return totals.withColumn("group", struct(*key)).drop(*key)
