"""Text quality filtering: two heuristic rules on exact counts, then a classifier trained on labelled documents."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from fairstars.llm.classifier import Classifier, Example, Features
from fairstars.llm.support.batches import Batches, map_batches, prepare_workers
from fairstars.llm.support.expressions import WORD_PATTERN, doc_id, sanitize_text
from fairstars.llm.support.words import Words, segment_ids, sums, windows

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT_SCHEMA = (
    "".join(f"{name} long, " for name in COUNT_COLUMNS)
    + "base_failed boolean, kept boolean, probability double"
)


class Thresholds(NamedTuple):
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 3000
) -> Classifier:
    """Train the classifier on the full text of at most ``max_examples`` documents, sampled by id hash.

    ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1. Null labels and labels with no matching document are
    ignored, and conflicting labels resolve to the minimum. Only hashed features, not texts, are collected to the driver.
    """
    if max_examples < 1:
        raise ValueError(f"at least 1 example must be allowed, got {max_examples}")

    def featurize(batches: Batches) -> Batches:
        for batch in batches:
            buckets, values, offsets = Features.of(
                batch["text"], Words.of(batch["text"])
            )
            columns = [
                batch["draw"],
                batch["good"],
                *[pa.ListArray.from_arrays(offsets, x) for x in (buckets, values)],
            ]
            yield pa.record_batch(columns, ["draw", "good", "buckets", "values"])

    resolved_labels = (
        labels.groupBy(doc_id())
        .agg((F.min(col("quality").cast("int")) > 0).alias("good"))
        .dropna()
    )
    matched_labels = resolved_labels.join(docs.select(doc_id()), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled_docs = docs.select(doc_id(), sanitize_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.select(
        "text", "good", xxhash64("doc_id", "text").alias("draw")
    )
    features = map_batches(
        examples,
        featurize,
        "draw long, good boolean, buckets array<int>, values array<float>",
    )
    # Apply the limit again because a doc_id may match multiple rows.
    table = features.orderBy("draw").limit(max_examples).toArrow()
    rows = zip(table["buckets"], table["values"], table["good"].to_pylist())
    return Classifier.fit(
        [
            Example(buckets.values.to_numpy(), values.values.to_numpy(), label)
            for buckets, values, label in rows
        ]
    )


def assess_quality(
    docs: DataFrame, model: Classifier, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and filter result, computed on the full text without a shuffle.

    Words are delimited by ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered
    by a repeated word trigram). ``base_failed`` flags texts that are too short or too repetitive. ``kept`` flags the
    remaining texts whose predicted ``probability`` of being high quality meets the threshold.

    A null text is treated as empty and fails. Rows are processed independently, so null ids and duplicates pass through
    and empty input produces empty output.
    """
    return docs.select(
        doc_id(), _verdict(docs, model, thresholds).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, model: Classifier, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Filter to the rows that ``assess_quality`` marks as ``kept``, preserving all columns."""
    return docs.filter(_verdict(docs, model, thresholds)["kept"])


def _verdict(docs: DataFrame, model: Classifier, thresholds: Thresholds) -> Column:
    prepare_workers(docs.sparkSession)

    @arrow_udf(VERDICT_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        n_words = np.diff(words.bounds)
        n_repeat_words = _count_repeated_words(words)
        failed = (n_words < thresholds.min_words) | (
            100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        )
        probability = model.probabilities(Features.of(texts, words))
        columns = {
            "n_words": n_words,
            "word_chars": words.total(pc.utf8_length(words.distinct)),
            "n_symbols": words.total(
                pc.count_substring_regex(words.distinct, f"[{SYMBOLS}]")
            ),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": n_repeat_words,
            "base_failed": failed,
            "kept": ~failed & (probability >= thresholds.min_probability),
            "probability": probability,
        }
        return pa.record_batch(columns).to_struct_array()

    return score_texts(sanitize_text())


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    lines = lines.keep(
        pc.match_substring_regex(lines.distinct, WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    text_indices = segment_ids(lines.bounds)
    _, first_indices = np.unique(
        text_indices * len(lines.distinct) + lines.codes, return_index=True
    )
    return np.diff(lines.bounds) - np.bincount(
        text_indices[first_indices], minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated n-grams per text, extending n-grams word by word and pruning unique ones."""
    starts, offsets = windows(words.bounds, REPEAT_WINDOW)
    ngram_ids = segment_ids(offsets)
    for step in range(REPEAT_WINDOW):
        ngram_keys = ngram_ids * len(words.distinct) + words.codes[starts + step]
        _, ngram_ids, counts = np.unique(
            ngram_keys, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(words.codes), bool)
    for step in range(REPEAT_WINDOW):
        covered[starts + step] = True
    return sums(covered, words.bounds)
