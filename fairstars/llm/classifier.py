"""Logistic regression on hashed word and character n-grams, with calibrated probabilities."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from fairstars.llm.support.words import (
    Words,
    segment_bounds,
    run_lengths,
    sums,
    window_hashes,
)

BUCKET_BITS = 17
WORD_WIDTHS = (1, 2)
CHARACTER_WIDTHS = (3,)

FOLDS = 4
EPOCHS = 4
LEARNING_RATE = 0.5


class Features(NamedTuple):
    """Sparse L2-normalized feature vectors: the square root of each hash bucket's relative n-gram frequency."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, words: Words) -> "Features":
        code_points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
        )
        character_bounds = segment_bounds(pc.utf8_length(texts).to_numpy())
        word_hashes = words.hashes()
        ngram_specs = [(word_hashes, words.bounds, width) for width in WORD_WIDTHS]
        ngram_specs += [
            (code_points, character_bounds, width) for width in CHARACTER_WIDTHS
        ]

        # Each key packs a row index and a hash bucket into one integer.
        row_base_keys = np.arange(len(texts) + 1) << BUCKET_BITS
        row_base_keys = row_base_keys.astype(np.min_scalar_type(row_base_keys[-1]))
        keys = []
        for spec in ngram_specs:
            hashes, bounds = window_hashes(*spec)
            buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(
                row_base_keys.dtype
            )
            keys.append(np.repeat(row_base_keys[:-1], np.diff(bounds)) + buckets)
        keys = np.sort(np.concatenate(keys))
        counts = run_lengths(keys)
        keys = keys[segment_bounds(counts)[:-1]]
        bounds = np.searchsorted(keys, row_base_keys)
        frequencies = counts / np.repeat(sums(counts, bounds), np.diff(bounds))
        return cls(
            (keys % (1 << BUCKET_BITS)).astype(np.int32),
            np.sqrt(frequencies, dtype=np.float32),
            bounds,
        )


class Example(NamedTuple):
    buckets: np.ndarray
    values: np.ndarray
    positive: bool


class Classifier(NamedTuple):
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "Classifier":
        """Train one model per fold, average them, and calibrate the result on the out-of-fold margins.

        Calibration follows Platt, "Probabilistic outputs for support vector machines" (1999). If either class is
        missing, the model always predicts the smoothed positive rate, which is 0.5 for an empty training set.
        """
        labels = np.array([example.positive for example in examples], bool)
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        if not n_positive or not n_negative:
            return cls(
                np.zeros(1 << BUCKET_BITS, np.float32),
                float(np.log((n_positive + 1) / (n_negative + 1))),
            )
        folds = np.argsort(np.argsort(labels, kind="stable")) % FOLDS
        models = [
            _fit_adagrad(
                [example for example, fold in zip(examples, folds) if fold != k]
            )
            for k in range(FOLDS)
        ]
        held_out_margins = [
            models[fold].margin(example) for example, fold in zip(examples, folds)
        ]
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        slope, intercept = _fit_sigmoid(np.array(held_out_margins), targets)
        weights, bias = (np.mean(params, axis=0) for params in zip(*models))
        return cls(
            (slope * weights).astype(np.float32), float(slope * bias + intercept)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        weights, bias = spark.read.parquet(path).first()
        return cls(np.array(weights, np.float32), bias)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet for consistent scoring of unlabeled corpora. ``path`` must not already exist."""
        rows = [(self.weights.tolist(), self.bias)]
        spark.createDataFrame(rows, "weights array<float>, bias double").write.parquet(
            path
        )

    def margin(self, example: Example) -> float:
        return self.weights[example.buckets] @ example.values + self.bias

    def probabilities(self, features: Features) -> np.ndarray:
        return _sigmoid(
            sums(self.weights[features.buckets] * features.values, features.bounds)
            + self.bias
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _fit_adagrad(examples: Sequence[Example]) -> Classifier:
    """Minimize log loss with AdaGrad, shuffling the examples each epoch with a fixed seed."""
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    grad_sq_sums = np.full(1 << BUCKET_BITS, 0.01, np.float32)
    bias, bias_grad_sq_sum = 0.0, 1.0
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for index in rng.permutation(len(examples)):
            buckets, values, label = examples[index]
            buckets = buckets.astype(np.intp)
            active_weights = weights[buckets]
            error = float(_sigmoid(active_weights @ values + bias)) - label
            gradient = error * values
            grad_sq_sums[buckets] = active_sq_sums = grad_sq_sums[buckets] + gradient**2
            weights[buckets] = active_weights - LEARNING_RATE * gradient / np.sqrt(
                active_sq_sums
            )
            bias_grad_sq_sum += error**2
            bias -= LEARNING_RATE * error / bias_grad_sq_sum**0.5
    return Classifier(weights, bias)


def _fit_sigmoid(margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the slope and intercept that minimize log loss, using damped Newton steps."""
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(100):
        fitted = _sigmoid(design @ coefficients)
        hessian = design.T * (fitted * (1 - fitted)) @ design + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design.T @ (fitted - targets)) / 2
    return coefficients
