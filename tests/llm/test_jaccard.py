import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from fairstars.llm import jaccard, minhash, queries
from fairstars.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, make_df


def brute_force_clusters(rows):
    """Return (doc_id, class_id, n_links) for each row, using exact pairwise Jaccard similarity of shingle sets."""
    inverted_index, sizes = defaultdict(list), []
    for i, (_, text) in enumerate(rows):
        words = re.findall(r"[^ \t-\r]+", text or "")
        shingles = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
        sizes.append(len(shingles))
        for shingle in shingles:
            inverted_index[shingle].append(i)
    clusters = [{i} for i in range(len(rows))]
    n_links = Counter()
    for (left, right), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if 5 * overlap >= 4 * (sizes[left] + sizes[right] - overlap):
            n_links.update([left, right])
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    member_ids = [
        [rows[member][0] for member in cluster if rows[member][0] is not None]
        for cluster in clusters
    ]
    return [
        (row[0], min(member_ids[i], default=None), n_links[i])
        for i, row in enumerate(rows)
    ]


def mutate_text(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_rows():
    numbered_words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "one two",
        "one  two\n",
        *[generate_text(30, 1)] * 40,
    ]
    texts += [mutate_text(generate_text(150, 2), i % 4, i) for i in range(90)]
    texts += [
        f"{generate_text(60, 3)} {generate_text(i, 100 + i)}" for i in range(1, 50)
    ]
    texts += [
        " ".join(numbered_words[start : start + 100]) for start in range(0, 300, 8)
    ]
    # 40, 50 and 51 shingles: Jaccard similarity is exactly 0.8 for the first two, just below for the first and last.
    texts += [" ".join(f"v{i}" for i in range(size)) for size in (44, 54, 55)]
    texts += [generate_text(60_000, 4), mutate_text(generate_text(60_000, 4), 500, 0)]
    return [
        *enumerate(texts),
        (7, generate_text(40, 5)),
        (7, generate_text(40, 5)),
        (None, generate_text(30, 1)),
        (None, generate_text(20, 6)),
    ]


@pytest.mark.parametrize("block_size", [8, 1024])
def test_link_counts_and_clusters_match_brute_force(strained, block_size):
    rows = make_near_duplicate_rows()
    docs = documents(strained, rows)
    expected = brute_force_clusters(rows)
    result = jaccard_join(docs, block_size=block_size)
    assert_rows(result.classes(), expected)
    assert result.survivors().columns == docs.columns
    canonical_rows = {
        row for row, (doc_id, class_id, _) in zip(rows, expected) if doc_id == class_id
    }
    assert_rows(result.survivors().select("doc_id", "text"), canonical_rows)


def test_deduplication_finds_cross_block_links(strained):
    rows = make_near_duplicate_rows()
    docs = documents(strained, rows)
    deduplicated = drop_near_duplicates(docs, block_size=2)
    canonical_rows = {
        row
        for row, (doc_id, class_id, _) in zip(rows, brute_force_clusters(rows))
        if doc_id == class_id
    }
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id", "text"), canonical_rows)


def test_tiles_cover_all_pairs_except_within_largest_component(spark):
    components = [0] * 30 + [30] * 5 + [None] * 6
    rows = [
        (set_id, 0, 8, 1, jaccard.SHINGLES_PER_SLOT, component)
        for set_id, component in enumerate(components)
    ]
    members = make_df(
        spark,
        rows,
        "set_id long, anchor long, n_blocks long, bands long, load long, component long",
    )
    assignments = jaccard._assign_unmerged_tiles(members, block_size=4).collect()
    assert len(assignments) == len(rows)
    for left, right in combinations(assignments, 2):
        is_compared = (
            left.first_other <= right.block <= left.last_other
            and right.first_other <= left.block <= right.last_other
        )
        assert is_compared == (max(left.set_id, right.set_id) >= 30)


def test_deduplicates_large_cluster_with_bounded_replication(spark, monkeypatch):
    original_verify = jaccard._SimilaritySearch.verify
    candidate_counts = []

    def verify_spy(search, candidates, texts):
        candidate_counts.append(candidates.count())
        return original_verify(search, candidates, texts)

    monkeypatch.setattr(jaccard._SimilaritySearch, "verify", verify_spy)
    text = generate_text(200, 1)
    docs = documents(spark, [(i, f"{text} copy{i}") for i in range(4000)])
    assert_rows(drop_near_duplicates(docs, block_size=64).select("doc_id"), [(0,)])
    # Comparing against all 64 blocks would replicate each text 64 times.
    assert sum(candidate_counts) < 4 * 4000


def test_empty_input_returns_no_rows(spark):
    result = jaccard_join(documents(spark, []))
    assert result.classes().isEmpty() and result.survivors().isEmpty()


def test_rejects_threshold_too_low_for_lsh_bands(spark):
    with pytest.raises(ValueError):
        jaccard_join(documents(spark, []), threshold=0.5)


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**13 * (1 - grid) ** 7
    assert minhash.posterior(13, 20, 0.8) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-4
    )


@pytest.mark.parametrize("shared, own, survivors", [(80, 10, 3000), (40, 30, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_pairs_far_below(
    shared, own, survivors
):
    shingles = np.random.default_rng(0).integers(
        0, 2**64, (3000, own + shared + own), np.uint64
    )
    signatures_by_band = minhash.signatures([*shingles[:, :-own], *shingles[:, own:]]).T
    pairs = np.arange(6000).reshape(2, 3000)
    retained_pairs = minhash.prune_candidates(
        signatures_by_band,
        pairs,
        np.full(3000, 2**32 - 1),
        minhash.min_matches_per_checkpoint(0.8, 1e-7),
    )
    assert retained_pairs.shape[1] == survivors


def test_similarities_are_exact_with_chunked_bitsets(monkeypatch):
    monkeypatch.setattr(minhash, "_BITSET_BYTES", 100)
    rng = random.Random(0)
    sets = [set(rng.sample(range(500), rng.randint(1, 400))) for _ in range(12)]
    pairs = list(combinations(range(12), 2))
    actual = minhash.jaccard_similarities(
        [np.array(sorted(shingles), np.uint64) for shingles in sets], np.array(pairs).T
    )
    assert actual.tolist() == [
        len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in pairs
    ]


def test_sample_corpus_matches_brute_force(spark):
    assert_rows(
        queries.near_duplicate_classes(spark, SAMPLE_DIR),
        brute_force_clusters(read_sample_rows("documents", "doc_id", "text")),
    )
