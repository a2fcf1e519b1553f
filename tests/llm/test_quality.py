import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from fairstars.llm import queries
from fairstars.llm.classifier import Classifier, Example, Features
from fairstars.llm.quality import (
    Thresholds,
    assess_quality,
    drop_low_quality,
    train_quality_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    documents,
    generate_text,
    run_reference_query,
)
from tests.support import assert_rows, data_dir, make_df

LABEL_SCHEMA = "doc_id long, quality int"
UNTRAINED_CLASSIFIER = Classifier.fit([])


def expected_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_counts_and_rules_match_brute_force(strained):
    rng = random.Random(0)
    distinct_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        distinct_words[:49],
        distinct_words,
        distinct_words + ["x"] * 50,
        distinct_words + ["x"] * 51,
    ]
    random_texts = [
        "".join(rng.choices(["a", "b", "#", "<>", " ", " ", "\n", "\r"], k=size))
        for size in range(0, 400, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(150_000, 1),
        *map(" ".join, boundary_cases),
        *random_texts,
        "a b c",
        "a b c",
    ]
    rows = [*enumerate(texts), (3, "id again"), (None, "no id")]
    result = assess_quality(documents(strained, rows), UNTRAINED_CLASSIFIER).drop(
        "probability"
    )
    assert_rows(
        result,
        [(doc_id, *expected_quality_metrics(text or "")) for doc_id, text in rows],
    )


def test_classifier_rejects_low_quality_text_that_passes_rules(strained):
    # Every third text is deliberately corrupted for the test.
    texts = [
        (
            generate_text(80, n).upper().replace(" ", "!! ")
            if n % 3 == 0
            else generate_text(80, n)
        )
        for n in range(150)
    ]
    docs = documents(strained, [*enumerate(texts), (1, texts[1]), (200, None)])
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (0, 1),
        (100, None),
        (None, 0),
        (200, 0),
        (999, 0),
    ]
    model = train_quality_model(
        docs, make_df(strained, labels, LABEL_SCHEMA), max_examples=60
    )
    filtered_docs = drop_low_quality(docs, model)
    assert filtered_docs.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_docs.collect()) == [
        1,
        *[n for n in range(150) if n % 3],
    ]
    assert drop_low_quality(docs, model, Thresholds(min_probability=0)).count() == 151


@pytest.mark.parametrize(
    "labels, kept", [([], True), ([(0, 1)], True), ([(0, 0)], False)]
)
def test_falls_back_to_majority_label_when_a_class_is_missing(spark, labels, kept):
    docs = documents(spark, [(0, generate_text(60, 0))])
    assert (
        assess_quality(
            docs, train_quality_model(docs, make_df(spark, labels, LABEL_SCHEMA))
        )
        .first()
        .kept
        == kept
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert assess_quality(
        docs, train_quality_model(docs, make_df(spark, [(0, 1)], LABEL_SCHEMA))
    ).isEmpty()


def test_probabilities_are_calibrated_on_noisy_labels():
    rng = random.Random(0)
    feature_values = np.ones(1, np.float32)
    model = Classifier.fit(
        [
            Example(np.array([n % 2]), feature_values, rng.random() < [0.2, 0.9][n % 2])
            for n in range(2000)
        ]
    )
    features = Features(np.array([0, 1]), np.ones(2, np.float32), np.array([0, 1, 2]))
    assert model.probabilities(features) == pytest.approx([0.2, 0.9], abs=0.04)


def test_predictions_match_labels_on_holdout_set(spark):
    docs, labels = (
        queries.read_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_holdout = col("doc_id") % 2 == 1
    predictions = assess_quality(
        docs.filter(is_holdout), train_quality_model(docs, labels.filter(~is_holdout))
    )
    rows = predictions.join(labels, "doc_id").filter(~col("base_failed")).collect()
    for quality in (0, 1):
        assert (
            np.mean([row.kept == quality for row in rows if row.quality == quality])
            >= 0.98
        )
    assert np.mean([(row.probability - row.quality) ** 2 for row in rows]) < 0.01


def test_sample_corpus_matches_reference_sql(spark):
    result = queries.quality_verdicts(spark, SAMPLE_DIR).drop("kept", "probability")
    assert_rows(result, run_reference_query("quality_counts", "documents"))
