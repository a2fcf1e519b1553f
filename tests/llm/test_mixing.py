import math
import re
from collections import Counter, defaultdict

import pytest

from fairstars.llm import mixing, queries
from fairstars.llm.mixing import cycled_weights, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    generate_text,
    has_no_python_udfs,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_rows


def corpus(spark, rows, n_partitions=3):
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, source string, text string").repartition(
            n_partitions
        )
    )


def weights(spark, source_weights):
    return make_df(spark, list(source_weights.items()), "source string, weight double")


def expected_source_targets(sizes, source_weights):
    """Allocate targets by weight, capping each source at three times its size and redistributing the excess."""
    targets = {}
    while uncapped := [source for source in sizes if source not in targets]:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            source_weights[source] for source in uncapped
        )
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * source_weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: scale * source_weights[source] for source in uncapped
        }
    return targets


def assert_valid_mixture(report, rows, source_weights):
    source_by_doc_id = {doc_id: source for doc_id, source, _ in rows}
    word_counts = [
        (doc_id, len(re.findall(r"[^ \t-\r]+", text or ""))) for doc_id, _, text in rows
    ]
    assert Counter((row.doc_id, row.size) for row in report) == Counter(word_counts)
    rows_by_source = defaultdict(list)
    for row in report:
        rows_by_source[source_by_doc_id[row.doc_id]].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in expected_source_targets(sizes, source_weights).items():
        source_rows, sampling_rate = rows_by_source[source], target / (
            sizes[source] or 1
        )
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate)
            for row in source_rows
        )
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_weights_cycle_through_sources_in_code_point_order(spark):
    docs = corpus(
        spark, [(0, source, "") for source in [None, "é", "a", "B", "", "a", "😀", "￿"]]
    )
    expected = [
        ("", 5.0),
        ("B", 2.0),
        ("a", 1.0),
        ("é", 5.0),
        ("￿", 2.0),
        ("😀", 1.0),
        (None, 5.0),
    ]
    assert_rows(cycled_weights(docs, [5, 2, 1]), expected)


def test_mixes_edge_case_rows_and_redistributes_excess_from_capped_sources(strained):
    source_weights = {
        "tiny": 5.0,
        "small": 2.0,
        "blank": 5.0,
        "big": 1.0,
        None: 1.0,
        "": 0.1,
    }
    rows = [
        (i, None, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 0)])
    ]
    rows += [(100 + i, "big", generate_text(i, i)) for i in range(300)]
    rows += [
        (20, "tiny", "one two"),
        (21, "small", generate_text(7000, 1)),
        (22, "blank", " "),
        (None, "", generate_text(900, 2)),
    ]
    rows += [(23, "", "a repeated row")] * 50
    docs = corpus(strained, rows)
    mix = plan_mix(docs, weights(strained, source_weights))
    report = mix.report().collect()
    assert_valid_mixture(report, rows, source_weights)

    mixed = mix.documents()
    assert mixed.columns == docs.columns and has_no_python_udfs(mixed)
    copies = {row.doc_id: row.copies for row in report}
    assert_rows(
        mixed.select("doc_id", "source", "text"),
        [row for row in rows for _ in range(copies[row[0]])],
    )


def test_deep_sampling_tree_meets_target_without_size_bias(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rows = [(i, "a", "w " * [1, 10][i % 2]) for i in range(6000)]
    report = (
        plan_mix(corpus(spark, rows), weights(spark, {"a": 1.0}), share=0.3)
        .report()
        .collect()
    )
    assert abs(sum(row.taken for row in report) - 0.3 * 33_000) < 10
    for size in (1, 10):
        assert sum(
            row.copies for row in report if row.size == size
        ) / 3000 == pytest.approx(0.3, abs=0.03)


def test_mix_depends_on_seed_but_not_row_order_or_session_config(spark, strained):
    rows = [(i, "ab"[i % 2], generate_text(i % 9, i)) for i in range(200)]

    def collect_report(session, input_rows, seed):
        mix = plan_mix(
            corpus(session, input_rows, 2 + seed),
            weights(session, {"a": 2.0}),
            share=0.7,
            seed=seed,
        )
        return sorted(collect_rows(mix.report()))

    baseline = collect_report(spark, rows, 0)
    assert (
        baseline
        == collect_report(strained, rows[::-1], 0)
        != collect_report(spark, rows, 1)
    )
    assert not any(copies for doc_id, *_, copies in baseline if doc_id % 2)


def test_empty_input_returns_empty_mix(spark):
    mix = queries.weighted_mix(corpus(spark, []))
    assert mix.report().isEmpty() and mix.documents().isEmpty()


def test_sample_corpus_meets_source_targets(spark):
    rows = read_sample_rows("documents", "doc_id", "source", "text")
    source_weights = {
        source: [5, 2, 1][i % 3]
        for i, source in enumerate(sorted({row[1] for row in rows}))
    }
    assert_valid_mixture(
        queries.source_mix(spark, SAMPLE_DIR).collect(), rows, source_weights
    )
