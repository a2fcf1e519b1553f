"""Detect paid reviewers from their rating behaviour, using moderator labels as training data."""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    log1p,
    stddev_pop,
    unix_seconds,
    when,
)

from fairstars.functions.calendar import DAY
from fairstars.functions.numbers import clamp_to_scale
from fairstars.functions.validity import (
    HIGHEST_RATING,
    LOWEST_RATING,
    has_plausible_time,
    is_finite,
)
from fairstars.operators.skew import join_summary
from fairstars.sources.scratch import checkpoint

log = logging.getLogger(__name__)

BURST_WINDOW_SECONDS = 3 * DAY
NEUTRAL_SCORE = 0.5


def build_behaviour_features(reviews: DataFrame) -> DataFrame:
    """Build per-user features for rating extremity, deviation from the product mean and participation in bursts.

    A burst is a group of reviews that give one product the same extreme rating in the same three-day window.
    """
    period = when(
        has_plausible_time(), floor(col("ts") / BURST_WINDOW_SECONDS)
    ).otherwise(-1)
    valid_reviews = reviews.filter(is_finite()).withColumns(
        {"rating": clamp_to_scale(col("rating")), "period": period}
    )
    burst_keys = ["product_id", "rating", "period"]
    bursts = valid_reviews.groupBy(*burst_keys).agg(count("*").alias("wave_size"))
    product_stats = valid_reviews.groupBy("product_id").agg(
        count("*").alias("popularity"), avg("rating").alias("consensus")
    )
    enriched = join_summary(
        join_summary(valid_reviews, bursts, burst_keys, "wave_size"),
        product_stats,
        ["product_id"],
        "popularity",
    )

    in_burst = col("rating").isin(LOWEST_RATING, HIGHEST_RATING) & (col("period") >= 0)
    n_burst_peers = when(in_burst, col("wave_size") - 1).otherwise(0)
    deviation = col("rating") - col("consensus")
    return enriched.groupBy("user_id").agg(
        F.log(count("*")).alias("log_reviews"),
        avg("rating").alias("avg_rating"),
        stddev_pop("rating").alias("rating_spread"),
        avg((col("rating") == LOWEST_RATING).cast("int")).alias("lowest_share"),
        avg((col("rating") == HIGHEST_RATING).cast("int")).alias("highest_share"),
        avg(deviation).alias("avg_gap"),
        avg(F.abs(deviation)).alias("avg_abs_gap"),
        avg(F.log("popularity")).alias("log_popularity"),
        avg(log1p(n_burst_peers)).alias("log_company"),
        avg(n_burst_peers / col("popularity")).alias("wave_share"),
        log1p(count_if(n_burst_peers >= 2)).alias("log_waves"),
    )


def train_shill_model(labelled_features: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the output of ``build_behaviour_features`` with a ``label`` of 0 or 1."""
    assembler = VectorAssembler(
        inputCols=labelled_features.drop("user_id", "label").columns,
        outputCol="features",
    )
    regression = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[assembler, regression]).fit(labelled_features)


def score_accounts(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``shill_score``, the predicted probability that the account is a paid reviewer."""
    return model.transform(features).select(
        *features.columns, vector_to_array("probability")[1].alias("shill_score")
    )


@dataclass(frozen=True)
class ShillDetectionResult:
    scores: DataFrame
    test_auc: float | None


def detect_shill_accounts(
    reviews: DataFrame, labels: DataFrame, test_start_ts: int, model_path: str
) -> ShillDetectionResult:
    """Train on labels assigned before ``test_start_ts`` (epoch seconds), save the model and score every user.

    ``label_use`` is the user's split: ``train``, ``test``, or ``none`` if unlabelled. Without training labels, no
    model is fitted and every user scores 0.5. The ROC AUC is ``None`` unless the test set contains both classes.
    """
    split = when(unix_seconds("checked_at") < test_start_ts, "train").otherwise("test")
    valid_labels = labels.filter(col("is_shill").isNotNull())
    valid_labels = valid_labels.select(
        "user_id",
        col("is_shill").cast("double").alias("label"),
        split.alias("label_use"),
    )
    users = checkpoint(
        build_behaviour_features(reviews)
        .join(valid_labels, "user_id", "left")
        .fillna({"label_use": "none"})
    )

    train_set = users.filter(col("label_use") == "train").drop("label_use")
    if train_set.isEmpty():
        log.warning("no verdicts to train on")
        scored = users.withColumn("shill_score", lit(NEUTRAL_SCORE))
    else:
        train_shill_model(train_set).save(model_path)
        scored = score_accounts(PipelineModel.load(model_path), users)

    test_set = scored.filter(col("label_use") == "test")
    has_both_classes = test_set.agg(F.min("label") < F.max("label")).first()[0]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="shill_score", numBins=0)
    auc = evaluator.evaluate(test_set) if has_both_classes else None
    log.info("area under the ROC curve on the test users: %s", auc)
    return ShillDetectionResult(
        scored.select("user_id", "label_use", "shill_score"), auc
    )
