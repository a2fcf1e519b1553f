"""Ranking robustness: agreement between ranking measures and stability under reviewer subsampling."""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    greatest,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    xxhash64,
)

from fairstars.analytics.normalization import score_reviews
from fairstars.analytics.rankings import ranking_order
from fairstars.analytics.reviewers import USER_PRODUCT_KEY
from fairstars.functions.numbers import integer_array, round_for_ranking
from fairstars.functions.validity import is_finite
from fairstars.operators.ordering import (
    top_per_group,
    top_rows,
    with_exclusive_prefix_sums,
)
from fairstars.operators.skew import join_summary
from fairstars.settings import shuffle_partitions
from fairstars.sources.scratch import checkpoint


def ranking_agreement(reviews: DataFrame, top: int = 100) -> DataFrame:
    """Compare the rankings by mean rating, mean score and mnr, returning one row per pair of measures.

    ``spearman`` is the rank correlation over all products, using average ranks for ties; it is null if a measure has
    fewer than two distinct values. ``top_overlap`` counts the products in the first ``top`` of both rankings.
    """
    measures = {
        "avg_rating": avg("rating"),
        "avg_score": avg("score"),
        "mnr": F.max("score"),
    }
    measure_values = (
        score_reviews(reviews.filter(is_finite()))
        .groupBy("product_id")
        .agg(
            *[
                round_for_ranking(aggregate).alias(name)
                for name, aggregate in measures.items()
            ]
        )
        .unpivot("product_id", list(measures), "measure", "value")
    )
    ordered = checkpoint(
        with_exclusive_prefix_sums(
            measure_values,
            ["measure"],
            [desc("value"), "product_id"],
            {"n_ahead": lit(1)},
        )
    )
    tie_groups = ordered.groupBy("measure", "value").agg(
        avg("n_ahead").alias("rank"), count("*").alias("n_tied")
    )
    ranks = (
        join_summary(ordered, tie_groups, ["measure", "value"], "n_tied")
        .groupBy("product_id")
        .pivot("measure", list(measures))
        .agg(F.max("rank").alias("rank"), F.max("n_ahead").alias("ahead"))
    )
    comparisons = [_compare_ranks(a, b, top) for a, b in combinations(measures, 2)]
    return ranks.agg(array(*comparisons).alias("comparisons")).select(
        inline("comparisons")
    )


def _compare_ranks(measure_a: str, measure_b: str, top: int) -> Column:
    stddev_product = stddev_pop(f"{measure_a}_rank") * stddev_pop(f"{measure_b}_rank")
    return struct(
        lit(measure_a).alias("measure_a"),
        lit(measure_b).alias("measure_b"),
        try_divide(
            covar_pop(f"{measure_a}_rank", f"{measure_b}_rank"), stddev_product
        ).alias("spearman"),
        count_if(greatest(f"{measure_a}_ahead", f"{measure_b}_ahead") < top)
        .cast("int")
        .alias("top_overlap"),
    )


def ranking_stability(
    reviews: DataFrame, t: int = 10, trials: int = 1_024, seed: int = 0
) -> DataFrame:
    """Compute ``top_share``, the fraction of random 50% reviewer samples in which a product ranks in the top ``t``.

    Each trial samples users by hash, so the result is deterministic; its standard error is at most
    ``0.5 / sqrt(trials)``. Scores are read in rank order, and a trial is complete once it has ``t`` products. Pending
    trials are rerun with a larger candidate limit until all are complete or every score has been read.
    """
    if t < 1 or trials < 1:
        raise ValueError(f"t and trials must be at least 1, got {t} and {trials}")
    max_scores = (
        score_reviews(reviews.filter(is_finite()))
        .groupBy(*USER_PRODUCT_KEY)
        .agg(F.max("score").alias("mnr"))
    )
    # Prune to each user's top t products: that user's lower-ranked scores can never place a product in the top t.
    candidates = top_per_group(max_scores, ["user_id"], ranking_order(), t).drop(
        "position"
    )

    pending_trials = set(range(trials))
    candidate_limit = 20 * t
    results = []
    while pending_trials:
        top_candidates = checkpoint(
            top_rows(candidates, [*ranking_order(), "user_id"], candidate_limit)
        )
        rankings = checkpoint(_run_trials(top_candidates, pending_trials, t, seed))
        if top_candidates.count() < candidate_limit:
            pending_trials = set()
        else:
            pending_trials -= {
                row.trial
                for row in rankings.filter(col("position") == t)
                .select("trial")
                .collect()
            }
        results.append(
            rankings.filter(
                ~array_contains(integer_array(pending_trials), col("trial"))
            )
        )
        candidate_limit *= 16
    return (
        reduce(DataFrame.union, results)
        .groupBy("product_id")
        .agg((count("*") / trials).alias("top_share"))
    )


def _run_trials(
    candidates: DataFrame, trials: set[int], t: int, seed: int
) -> DataFrame:
    sampled = (
        candidates.repartition(shuffle_partitions(candidates), "user_id")
        .withColumn("trial", explode(integer_array(trials)))
        .filter(xxhash64(lit(seed), "user_id", "trial") >= 0)
    )
    scores = sampled.groupBy("trial", "product_id").agg(F.max("mnr").alias("mnr"))
    return top_per_group(scores, ["trial"], ranking_order(), t)
