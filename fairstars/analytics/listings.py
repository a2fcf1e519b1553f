"""Detect duplicate product listings and listings targeted by the same review campaign."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, struct

from fairstars.analytics.products import product_scores
from fairstars.functions.validity import has_valid_rating_and_time, is_finite
from fairstars.operators.components import connected_components
from fairstars.operators.overlap import deduplicate_entries, find_similar_pairs
from fairstars.operators.skew import join_summary
from fairstars.sources.scratch import checkpoint


def audience_twins(
    reviews: DataFrame, min_jaccard: float = 0.5, min_users: int = 5
) -> DataFrame:
    """Find product pairs whose reviewer sets have a high Jaccard similarity, with the smaller id first.

    Candidate pairs are joined on their least active reviewers (prefix filtering). Unlike MinHash, this has no false
    negatives, and a shared account that has reviewed most of the catalog cannot put those products in one hot bucket.
    """
    product_users = (
        reviews.filter(is_finite())
        .select("product_id", "user_id")
        .distinct()
        .toDF("member", "item")
    )
    return find_similar_pairs(
        product_users, min_size=min_users, min_jaccard=min_jaccard
    ).select(
        least("member_a", "member_b").alias("product_a"),
        greatest("member_a", "member_b").alias("product_b"),
        "n_common",
        (col("n_common") / (col("size_a") + col("size_b") - col("n_common"))).alias(
            "jaccard"
        ),
    )


def merged_listing_scores(
    reviews: DataFrame, min_shared: int = 4, min_containment: float = 0.5
) -> DataFrame:
    """Group listings that share reviews, and return each product with its group's size and highest score.

    Two products are linked if they share at least ``min_shared`` reviews (same user, rating and timestamp) covering at
    least ``min_containment`` of the smaller review set. Groups are connected components, keyed by their smallest id.
    """
    valid_reviews = reviews.filter(has_valid_rating_and_time())
    entries = valid_reviews.select(
        col("product_id").alias("member"),
        struct("user_id", "rating", "ts").alias("item"),
    )
    edges = find_similar_pairs(
        deduplicate_entries(entries),
        min_shared=min_shared,
        min_containment=min_containment,
    )
    components = connected_components(
        edges.select("member_a", "member_b")
    ).withColumnRenamed("node", "product_id")
    products = checkpoint(
        product_scores(valid_reviews)
        .join(components, "product_id", "left")
        .select(
            "product_id", coalesce("component", "product_id").alias("group_id"), "mnr"
        )
    )
    groups = products.groupBy("group_id").agg(
        count("*").alias("n_listings"), F.max("mnr").alias("group_mnr")
    )
    merged = join_summary(products, groups, ["group_id"], "n_listings")
    return merged.select("product_id", "group_id", "n_listings", "group_mnr")
