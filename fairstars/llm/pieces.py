"""Prefix-table encoding, and decoding, for SentencePiece BPE models.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is *compatible*: running BPE on
the pair's text alone yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
Every prefix of a text therefore has a unique last piece: of the pieces that end at that position, found with an
Aho-Corasick automaton, the one compatible with the last piece of the preceding prefix. Token ids are recovered by
backtracking through this table. Encoding runs in linear time and produces the same ids as the sentencepiece library.
"""

import math
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from fairstars.llm.support import files
from fairstars.llm.support.batches import Batches, map_batches, merge_batches
from fairstars.llm.support.expressions import doc_id, sanitize_text
from fairstars.llm.support.words import WordTokenCache, Words

ENCODED_SCHEMA = "doc_id long, ids array<int>"
DECODED_SCHEMA = f"{ENCODED_SCHEMA}, text string"

SPACE_MARKER = "▁"
NO_MERGE = -math.inf
PAIR_CACHE_SIZE = 1_000_000
# Detects unsupported models: normalization, whitespace trimming or unigram segmentation changes how this text encodes.
VALIDATION_TEXT = "  Unbelievably ﬁne,  the Ａnternationalization of\tmisunderstandings\n\U0001f9ff 1024 "


class MergeState(NamedTuple):
    """One step in a piece's BPE merge sequence: its first and last symbols, and the score of the next merge."""

    first: str
    last: str
    next_score: float


class PrefixTableEncoder:
    """Encoder for a BPE model with byte fallback, no normalization and a dummy prefix space."""

    def __init__(self, model: SentencePieceProcessor):
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._ids = {
            model.id_to_piece(i): i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        }
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._stages = cache(self._merge)
        # Compatibility cache: piece -> {preceding piece: whether the pair is compatible}.
        self._verdicts = {piece: {} for piece in self._ids if len(piece) > 1}
        self._automaton = ahocorasick.Automaton()
        for piece, pair_cache in self._verdicts.items():
            self._automaton.add_word(piece, (piece, len(piece), pair_cache))
        self._automaton.make_automaton()
        self._word_ids = WordTokenCache(
            lambda word: self.encode_word(SPACE_MARKER + word)
        )

        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ids
        )
        if spans_words or self.encode(pa.array([VALIDATION_TEXT])).to_pylist() != [
            model.encode(VALIDATION_TEXT)
        ]:
            raise ValueError(
                "need a BPE model with byte fallback, pieces within words and no normalization"
            )

    def encode(self, texts: pa.Array, suffix_ids: tuple[int, ...] = ()) -> pa.ListArray:
        """Encode non-null texts as token ids. Texts are split after each word, as no piece extends past a word's end."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARKER, " "), 0, 0, " "
        )
        # Keep only the first space of each run as a delimiter. This takes two passes because matches cannot overlap.
        for prev_char in (" ", SPACE_MARKER):
            prefixed = pc.replace_substring(
                prefixed, f"{prev_char} ", f"{prev_char}{SPACE_MARKER}"
            )
        prefixed = pc.if_else(pc.equal(texts, ""), "", prefixed)
        if sum(map(len, self._verdicts.values())) > PAIR_CACHE_SIZE:
            for pair_cache in self._verdicts.values():
                pair_cache.clear()
        words = Words.of_lists(pc.list_slice(pc.split_pattern(prefixed, " "), 1))
        return words.spell(self._word_ids(words.distinct), suffix_ids)

    def encode_word(self, word: str) -> list[int]:
        # Track the last piece of the prefix ending at each character; index -1 is a sentinel for the empty prefix.
        # Each entry defaults to the character itself, the only option when no longer piece is compatible.
        last_pieces, resolved_end = [*word, ""], None
        for end, (piece, length, pair_cache) in self._automaton.iter(word):
            if end != resolved_end:
                prev_piece = last_pieces[end - length]
                if prev_piece not in pair_cache:
                    pair_cache[prev_piece] = self.compatible(prev_piece, piece)
                if pair_cache[prev_piece]:
                    last_pieces[end], resolved_end = piece, end
        ids, end = [], len(word) - 1
        while end >= 0:
            piece = last_pieces[end]
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend([self._byte_ids[byte] for byte in reversed(piece.encode())])
        return ids[::-1]

    def compatible(self, left: str, right: str) -> bool:
        """Return whether BPE reproduces ``right`` after ``left``, which must be a fully merged piece or empty.

        Replays the merges of both pieces, highest score first and leftmost on ties. The pieces are compatible unless
        a merge across their boundary would take priority at some step.
        """
        if self._stages(right)[-1].first != right:
            return False
        if not left:
            return True
        left_states = iter(self._stages(left))
        right_states = iter(self._stages(right))
        left_state = next(left_states)
        right_state = next(right_states)
        while True:
            boundary_score = self._scores.get(
                left_state.last + right_state.first, NO_MERGE
            )
            if (
                boundary_score > left_state.next_score
                and boundary_score >= right_state.next_score
            ):
                return False
            if left_state.next_score == right_state.next_score == NO_MERGE:
                return True
            if left_state.next_score >= right_state.next_score:
                left_state = next(left_states)
            else:
                right_state = next(right_states)

    def _merge(self, piece: str) -> list[MergeState]:
        symbols, states = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, NO_MERGE)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=NO_MERGE)
            states.append(MergeState(symbols[0], symbols[-1], best_score))
            if best_score == NO_MERGE:
                return states
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def encode_pieces(
    docs: DataFrame, model_file: str, add_eos: bool = True, decode: bool = False
) -> DataFrame:
    """Tokenize each row and return its ``doc_id`` and token ``ids``. All executors must be able to read ``model_file``.

    If ``decode`` is set, the same Python worker also adds the ``text`` that ``decode_pieces`` would return.

    Texts are never truncated, and a null or empty text yields only the EOS id, if enabled. Control strings such as
    ``</s>`` are treated as plain text. Rows are processed independently, so null ids and duplicates pass through and
    empty input produces empty output.
    """

    def encode_batches(batches: Batches) -> Batches:
        for batch in merge_batches(batches):
            ids = _load_encoder(model_file).encode(
                batch["text"], (_load_model(model_file).eos_id(),) if add_eos else ()
            )
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            yield _with_decoded_text(encoded, model_file) if decode else encoded

    return map_batches(
        docs.select(doc_id(), sanitize_text()),
        encode_batches,
        DECODED_SCHEMA if decode else ENCODED_SCHEMA,
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text``. Null ``ids`` are treated as an empty array."""
    rows = encoded.select(
        doc_id(), coalesce(col("ids"), array()).cast("array<int>").alias("ids")
    )
    return map_batches(
        rows,
        lambda batches: (_with_decoded_text(batch, model_file) for batch in batches),
        DECODED_SCHEMA,
    )


def _with_decoded_text(encoded: pa.RecordBatch, model_file: str) -> pa.RecordBatch:
    model = _load_model(model_file)
    texts = [
        model.decode(ids.values.drop_null().to_numpy().tolist()) or ""
        for ids in encoded["ids"]
    ]
    return encoded.append_column("text", pa.array(texts, pa.string()))


@cache
def _load_model(model_file: str) -> SentencePieceProcessor:
    with files.open_file(model_file) as file:
        return SentencePieceProcessor(model_proto=file.read())


@cache
def _load_encoder(model_file: str) -> PrefixTableEncoder:
    return PrefixTableEncoder(_load_model(model_file))
