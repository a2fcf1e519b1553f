"""Product rankings. Scores are compared unrounded, NaN first, and ties are broken by product id in UTF-8 byte order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    greatest,
    lit,
)

from fairstars.analytics.normalization import score_reviews
from fairstars.analytics.products import product_scores
from fairstars.analytics.reviewers import USER_PRODUCT_KEY
from fairstars.functions.calendar import utc_month
from fairstars.functions.numbers import round_for_ranking, shortest_decimal
from fairstars.functions.validity import has_valid_rating_and_time, is_finite
from fairstars.operators.ordering import (
    number_rows,
    top_per_group,
    top_rows,
    with_exclusive_prefix_sums,
)
from fairstars.operators.skew import join_salted, join_summary
from fairstars.sources.scratch import checkpoint

RANKING_COLUMNS = ["position", "product_id", "mnr"]
RANKING_SCHEMA = "position int, product_id string, mnr double"


def ranking_order() -> list[Column]:
    return [desc("mnr"), asc("product_id")]


def sort_products(scores: DataFrame) -> DataFrame:
    """Return all products in rank order, numbered from 1 without gaps."""
    return number_rows(scores, ranking_order()).select(*RANKING_COLUMNS)


def top_products(scores: DataFrame, t: int = 10) -> DataFrame:
    """Return the top ``t`` products by mnr. Ties never extend the result, so it is always a prefix of the top t + 1."""
    return top_rows(scores, ranking_order(), t).select(*RANKING_COLUMNS)


def ranking_report(ranking: DataFrame) -> DataFrame:
    """Format each ``position`` of a ranking as a ``line`` of the form ``(product,score)``."""
    score = shortest_decimal(col("mnr"), dict(ranking.dtypes)["mnr"])
    return ranking.select(
        "position",
        concat(lit("("), "product_id", lit(","), score, lit(")")).alias("line"),
    )


def top_products_min_support(
    reviews: DataFrame, t: int = 10, min_reviews: int = 5, min_users: int = 5
) -> DataFrame:
    """Return the top ``t`` products that meet the minimum support thresholds, including all ties at the cutoff.

    Only users with at least ``min_reviews`` reviews count, and a product needs at least ``min_users`` such users.
    Tied products share a ``score_rank``. Ranks are looked up from the first ``t`` rows, so a tie of any size stays
    distributed.
    """
    eligible_reviews = score_reviews(reviews.filter(is_finite())).filter(
        col("user_reviews") >= min_reviews
    )
    eligible_products = checkpoint(
        eligible_reviews.groupBy("product_id")
        .agg(count_distinct("user_id").alias("n_users"), F.max("score").alias("mnr"))
        .filter(col("n_users") >= min_users)
    )
    ranks = (
        top_products(eligible_products, t)
        .groupBy("mnr")
        .agg(F.min("position").alias("score_rank"))
    )
    return eligible_products.join(broadcast(ranks), "mnr").select(
        "product_id", "n_users", "mnr", "score_rank"
    )


def top_products_per_category(
    reviews: DataFrame, catalog: DataFrame, t: int = 10
) -> DataFrame:
    """Return the top ``t`` products per category.

    User means span all categories, and uncategorized products form their own group.
    """
    products = product_scores(reviews.filter(is_finite())).join(
        catalog, "product_id", "left"
    )
    ranked = top_per_group(products, ["category"], ranking_order(), t)
    return ranked.select("category", "position", "product_id", "title", "mnr")


def top_products_per_month(reviews: DataFrame, t: int = 10) -> DataFrame:
    """Return the top ``t`` products per UTC month, by their highest score that month. User means span all months."""
    monthly = (
        score_reviews(reviews.filter(has_valid_rating_and_time()))
        .groupBy(utc_month(col("ts")).alias("month_start"), "product_id")
        .agg(F.max("score").alias("mnr"), count("*").alias("n_reviews"))
    )
    return top_per_group(monthly, ["month_start"], ranking_order(), t).select(
        "month_start", *RANKING_COLUMNS, "n_reviews"
    )


def top_products_per_user(reviews: DataFrame, t: int = 3) -> DataFrame:
    """Return up to ``t`` products per user, rated furthest above the user's mean, with the most recent first on ties."""
    valid_reviews = reviews.filter(is_finite())
    users = valid_reviews.groupBy("user_id").agg(
        count("*").alias("user_reviews"),
        # Floating-point error can put the mean of equal ratings just below them, giving each a positive score.
        greatest(avg("rating"), F.min("rating")).alias("user_mean"),
    )
    pairs = valid_reviews.groupBy(*USER_PRODUCT_KEY).agg(
        F.max("rating").alias("best_rating"), F.max("ts").alias("last_ts")
    )
    above_mean = (
        join_summary(pairs, users, ["user_id"], "user_reviews")
        .withColumn("best_score", col("best_rating") - col("user_mean"))
        .filter(col("best_score") > 0)
    )
    sort_order = [desc("best_score"), desc_nulls_last("last_ts"), "product_id"]
    ranked = top_per_group(above_mean, ["user_id"], sort_order, t)
    return ranked.select("user_id", "position", "product_id", "best_score", "last_ts")


def shrunk_product_ranking(reviews: DataFrame, prior_weight: int = 10) -> DataFrame:
    """Rank all products by their Bayesian average score, with one vote per user.

    A vote is the user's mean score for the product. Each product also gets ``prior_weight`` votes of zero, which
    shrinks the scores of products with few reviewers towards zero.
    """
    votes = (
        score_reviews(reviews.filter(is_finite()))
        .groupBy(*USER_PRODUCT_KEY)
        .agg(avg("score").alias("vote"))
    )
    products = votes.groupBy("product_id").agg(
        count("*").alias("n_users"),
        (F.sum("vote") / (count("*") + prior_weight)).alias("shrunk_score"),
    )
    return number_rows(
        products, [round_for_ranking(col("shrunk_score")).desc(), "product_id"]
    )


def rank_within_communities(reviews: DataFrame, members: DataFrame) -> DataFrame:
    """Rank all products within each ``community`` of ``members``, by the highest score from that community's members.

    A user's reviews count in full in each of their communities, and are scored against the mean of all their ratings.
    ``n_reviews`` and ``n_users`` count the product's reviews and distinct reviewers within the community.
    """
    pairs = score_reviews(reviews.filter(is_finite())).groupBy(*USER_PRODUCT_KEY)
    pairs = checkpoint(
        pairs.agg(count("*").alias("n_reviews"), F.max("score").alias("mnr"))
    )
    memberships = checkpoint(members.select("user_id", "community").dropna().distinct())
    scores = (
        join_salted(pairs, memberships, ["user_id"], fans_out=True)
        .groupBy("community", "product_id")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            count("*").alias("n_users"),
            F.max("mnr").alias("mnr"),
        )
    )
    ranked = with_exclusive_prefix_sums(
        scores, ["community"], ranking_order(), {"n_ahead": lit(1)}
    )
    position = (col("n_ahead") + 1).alias("position")
    return ranked.select(
        "community", position, "product_id", "n_reviews", "n_users", "mnr"
    )
