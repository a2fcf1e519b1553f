import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fairstars.llm import queries
from fairstars.llm.grammar import Grammar, _sorted_pairs
from fairstars.llm.support.words import WordTokenCache
from fairstars.llm.token_store import read_manifest, read_tokens, write_tokens
from fairstars.llm.tokenizing import PLAIN_LETTERS, WordwiseEncoder, load_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows

WORD_TOKENIZER = queries.tokenizer_file(queries.WORD_TOKENIZER)


def reference_token_ids(texts, tokenizer_path=WORD_TOKENIZER):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def expected_store_rows(rows, tokenizer_path=WORD_TOKENIZER):
    """Build the expected token store rows. The input rows must already be sorted."""
    token_ids = reference_token_ids([text for _, text in rows], tokenizer_path)
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=300), st.integers(2, 4), st.data()
)
@settings(deadline=None, max_examples=300)
def test_grammar_expands_any_slice_to_original_ids(ids, min_uses, data):
    grammar = Grammar.of(np.array(ids) * 1000, min_uses)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(start, stop).tolist() == [
        1000 * token_id for token_id in ids[start:stop]
    ]


def test_grammar_prefers_most_frequent_overlapping_pair():
    grammar = Grammar.of(
        np.array([1, 2, 3, 4, 1, 2, 3, 5, 2, 3]), min_uses=2, min_gain=0
    )
    # With five terminals, symbol 5 is the rule "2 3" and symbol 6 is "1" followed by symbol 5.
    assert list(zip(grammar.left, grammar.right, grammar.lengths)) == [
        (1, 2, 2),
        (0, 5, 3),
    ]
    assert grammar.sequence.tolist() == [6, 3, 6, 4, 5]


def test_grammar_repeatedly_halves_run_of_identical_ids():
    grammar = Grammar.of(np.full(4096, 7))
    assert (
        grammar.lengths.tolist() == [2**power for power in range(1, 11)]
        and len(grammar.sequence) == 4
    )


def test_sorts_pairs_when_packing_positions_would_overflow():
    pairs, positions = _sorted_pairs(
        np.array([3, 1, 2, 0, 3], np.int32), np.arange(4), 2**31 - 1
    )
    assert positions.tolist() == [3, 1, 2, 0] and pairs.tolist() == sorted(pairs)


TEXT_FRAGMENTS = st.one_of(
    st.text(PLAIN_LETTERS, max_size=6),
    st.text(" \n\t.,'!<|>-1", max_size=3),
    st.sampled_from(["'s", "'LL", "́", "̌", "Σ", "<|endoftext|>", "endoftext|>"]),
    st.text(max_size=3),
)


@given(st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=4))
@settings(deadline=None, max_examples=400)
def test_wordwise_encoder_matches_reference_tokenizer(texts):
    encoder = load_encoder(WORD_TOKENIZER)
    assert isinstance(encoder, WordwiseEncoder)
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(encoder.encode_one, texts)
    )


def test_word_cache_returns_correct_ids_after_eviction(monkeypatch):
    monkeypatch.setattr(WordTokenCache, "MEMORY_BYTES", 1000)
    cache = WordTokenCache(lambda word: [int(word)])
    for start in range(0, 3000, 30):
        token_ids = [1, *range(start, start + 50), 1]
        assert (
            b"".join(cache(pa.array(map(str, token_ids))).to_pylist())
            == np.array(token_ids, np.int32).tobytes()
        )
    assert len(cache._words) < 200


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_in_order(strained, tmp_path, name):
    tokenizer_path = queries.tokenizer_file(name)
    texts = [*EDGE_CASE_TEXTS, generate_text(60_000, 1), "x" * 20_000]
    rows = [
        (-(2**63), "least"),
        *enumerate(texts),
        (99, "twice"),
        (99, "twice"),
        (None, "no id"),
    ]
    write_tokens(
        documents(strained, rows),
        str(tmp_path / "a b"),
        tokenizer_path,
        2,
        shard_tokens=40,
    )
    assert read_manifest(strained, str(tmp_path / "a b")).count() > 3
    assert_rows(
        read_tokens(strained, str(tmp_path / "a b")),
        expected_store_rows(rows, tokenizer_path),
    )


def test_reads_document_range_from_middle_of_shards(spark, tmp_path):
    rows = [(3 * i, generate_text(40, i % 7)) for i in range(200)]
    write_tokens(
        documents(spark, rows), str(tmp_path), WORD_TOKENIZER, 2, shard_tokens=5000
    )
    assert_rows(
        read_tokens(spark, str(tmp_path), range(100, 250)),
        expected_store_rows(rows)[34:84],
    )
    assert read_tokens(spark, str(tmp_path), range(4, 6)).isEmpty()
    shards = read_manifest(spark, str(tmp_path)).collect()
    assert sum(shard.length for shard in shards) < sum(
        shard.n_tokens for shard in shards
    )
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), str(tmp_path), WORD_TOKENIZER, 2)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), WORD_TOKENIZER, 2)
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_sample_corpus_matches_reference_tokenizer(spark):
    expected = expected_store_rows(
        sorted(read_sample_rows("documents", "doc_id", "text"))
    )
    assert_rows(
        queries.grammar_token_store(spark, SAMPLE_DIR),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )
