"""Product co-occurrence, product and user similarity, and item-based collaborative filtering.

All results are exact. Hot keys, such as a shared account or a few best sellers, are fully counted but are not used to
generate candidate pairs. Members with many hot items are compared pairwise; see ``fairstars.operators.overlap``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from fairstars.analytics.reviewers import (
    USER_PRODUCT_KEY,
    count_users,
    rating_totals,
    user_means,
    mean_rating_per_pair,
)
from fairstars.functions.numbers import clamp_to_scale, round_for_ranking, weighted_mean
from fairstars.functions.validity import has_ids, is_finite
from fairstars.operators.bipartite import OPPOSITE
from fairstars.operators.ordering import top_per_group
from fairstars.operators.overlap import find_overlapping_pairs
from fairstars.operators.skew import (
    join_salted,
    join_summary,
    apply_bloom_filter,
    split_hot_keys,
)
from fairstars.sources.scratch import checkpoint_as_table


def centred_votes(reviews: DataFrame) -> DataFrame:
    """Return a mean-centred ``value`` per user-product pair: the pair's mean rating minus the user's overall mean."""
    regular_reviews, hot_reviews = split_hot_keys(
        reviews.filter(is_finite()), ["user_id"]
    )
    # For users whose reviews fit in one task, a single shuffle computes both the per-pair means and the user mean.
    totals = rating_totals(regular_reviews.repartition("user_id"), *USER_PRODUCT_KEY)
    user_window = Window.partitionBy("user_id")
    user_mean = F.sum("rating_sum").over(user_window) / F.sum("n_reviews").over(
        user_window
    )
    centred = totals.select(
        *USER_PRODUCT_KEY,
        (col("rating_sum") / col("n_reviews") - user_mean).alias("value"),
    )
    if hot_reviews is None:
        return centred
    with_means = join_summary(
        mean_rating_per_pair(hot_reviews),
        user_means(hot_reviews),
        ["user_id"],
        "user_reviews",
    )
    return centred.union(
        with_means.select(*USER_PRODUCT_KEY, col("vote") - col("user_mean"))
    )


def co_reviewed_products(reviews: DataFrame, min_common: int = 5) -> DataFrame:
    """Find product pairs with at least ``min_common`` common reviewers, listing the smaller id first.

    ``lift`` is the ratio of observed common reviewers to the number expected under independence. ``prefer_a`` and
    ``prefer_b`` count the common reviewers who rated that product above the other.
    """
    entries = (
        mean_rating_per_pair(reviews)
        .select("product_id", "user_id", "vote")
        .toDF("member", "item", "value")
    )
    preferences = {
        "for_a": lambda a, b: (a > b).cast("bigint"),
        "for_b": lambda a, b: (b > a).cast("bigint"),
    }
    pairs = find_overlapping_pairs(entries, min_common, preferences)
    is_ordered = col("member_a") < col("member_b")
    n_users = count_users(reviews.filter(is_finite())).scalar().cast("double")
    return pairs.select(
        least("member_a", "member_b").alias("product_a"),
        greatest("member_a", "member_b").alias("product_b"),
        "n_common",
        (
            col("n_common") * n_users / (col("size_a").cast("double") * col("size_b"))
        ).alias("lift"),
        when(is_ordered, col("for_a")).otherwise(col("for_b")).alias("prefer_a"),
        when(is_ordered, col("for_b")).otherwise(col("for_a")).alias("prefer_b"),
    )


def cosine_similarities(
    centred_ratings: DataFrame, id_col: str, min_common: int
) -> DataFrame:
    """Compute positive cosine similarities between products, or between users, over their shared centred ratings.

    Each pair appears in both directions, keyed by ``id_col`` and ``neighbour_id``. Pairs with a zero vector are
    excluded because their similarity is undefined.
    """
    entries = centred_ratings.select(id_col, OPPOSITE[id_col], "value").toDF(
        "member", "item", "value"
    )
    cosine_terms = {
        "dot": lambda a, b: a * b,
        "square_a": lambda a, _: a * a,
        "square_b": lambda _, b: b * b,
    }
    pairs = find_overlapping_pairs(entries, min_common, cosine_terms)
    cosine = round_for_ranking(
        try_divide(col("dot"), sqrt("square_a") * sqrt("square_b"))
    )
    symmetric_ids = stack(lit(2), "member_a", "member_b", "member_b", "member_a").alias(
        id_col, "neighbour_id"
    )
    similarities = pairs.withColumn("similarity", cosine).filter(col("similarity") > 0)
    return similarities.select(symmetric_ids, "n_common", "similarity")


def similar_products(
    reviews: DataFrame, neighbours: int = 10, min_common: int = 5
) -> DataFrame:
    """Find each product's nearest neighbours by cosine similarity of mean-centred ratings from common reviewers."""
    return _nearest_neighbours(reviews, "product_id", neighbours, min_common)


def similar_reviewers(
    reviews: DataFrame, neighbours: int = 5, min_common: int = 5
) -> DataFrame:
    """Find each user's nearest neighbours by cosine similarity of mean-centred ratings of common products."""
    return _nearest_neighbours(reviews, "user_id", neighbours, min_common)


def _nearest_neighbours(
    reviews: DataFrame, id_col: str, neighbours: int, min_common: int
) -> DataFrame:
    similarities = cosine_similarities(centred_votes(reviews), id_col, min_common)
    nearest = top_per_group(
        similarities, [id_col], [desc("similarity"), "neighbour_id"], neighbours
    )
    return nearest.select(id_col, "position", "neighbour_id", "n_common", "similarity")


def neighbour_rating_predictions(
    reviews: DataFrame, requests: DataFrame, min_common: int = 5
) -> DataFrame:
    """Predict a rating for each distinct user-product pair in ``requests``, skipping users with no finite ratings.

    The prediction is the user's mean plus the similarity-weighted mean of their centred ratings of all products similar
    to the requested one, clamped to the rating scale. ``n_neighbours`` counts those products.
    """
    targets = checkpoint_as_table(
        requests.filter(has_ids()).select(*USER_PRODUCT_KEY).distinct()
    )
    targets = checkpoint_as_table(
        join_salted(targets, user_means(reviews.filter(is_finite())), ["user_id"])
    )

    # Pre-filter the join inputs: only neighbours of requested products that a requested user reviewed can contribute.
    centred_ratings = checkpoint_as_table(centred_votes(reviews))
    similarities = cosine_similarities(centred_ratings, "product_id", min_common).drop(
        "n_common"
    )
    similarities = checkpoint_as_table(
        apply_bloom_filter(similarities, targets.select("product_id"))
    )
    user_ratings = apply_bloom_filter(
        centred_ratings.withColumnRenamed("product_id", "neighbour_id"),
        targets.select("user_id"),
    )
    user_ratings = checkpoint_as_table(
        apply_bloom_filter(user_ratings, similarities.select("neighbour_id"))
    )
    neighbour_counts = similarities.groupBy("product_id").agg(
        count("*").alias("n_alike")
    )
    targets_with_neighbours = checkpoint_as_table(
        join_salted(targets, neighbour_counts, ["product_id"])
    )

    # Each request intersects reviewed and similar products. To limit fan-out, expand the smaller set and probe the other.
    use_user_side = col("user_reviews") <= col("n_alike")
    by_user, by_product = [
        targets_with_neighbours.filter(condition).select(*USER_PRODUCT_KEY)
        for condition in (use_user_side, ~use_user_side)
    ]
    by_user = checkpoint_as_table(
        join_salted(by_user, user_ratings, ["user_id"], fans_out=True)
    )
    by_product = checkpoint_as_table(
        join_salted(by_product, similarities, ["product_id"], fans_out=True)
    )
    neighbour_ratings = join_salted(
        by_user, similarities, ["product_id", "neighbour_id"]
    )
    neighbour_ratings = neighbour_ratings.unionByName(
        join_salted(by_product, user_ratings, ["user_id", "neighbour_id"])
    )
    adjustments = neighbour_ratings.groupBy(*USER_PRODUCT_KEY).agg(
        count("*").alias("n_neighbours"),
        weighted_mean(col("value"), col("similarity")).alias("shift"),
    )
    return targets.join(adjustments, USER_PRODUCT_KEY, "left").select(
        *USER_PRODUCT_KEY,
        zeroifnull("n_neighbours").alias("n_neighbours"),
        clamp_to_scale(col("user_mean") + zeroifnull("shift")).alias("prediction"),
    )
