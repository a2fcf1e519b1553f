"""Encode texts with a ``tokenizers`` file, with a fast path for tokenizers that encode each word independently."""

import json
import string
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fairstars.llm.support import files
from fairstars.llm.support.words import WordTokenCache, Words

# Normalizers and pre-tokenizers that lowercase text, drop whitespace and split letters from other characters.
LOWER_CASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Letters that the steps above process independently of adjacent characters.
PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


class TextEncoder:
    """Encodes each text with the full tokenizer pipeline, without truncation, padding or added special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array, suffix_ids: Sequence[int] = ()) -> pa.ListArray:
        """Return the token ids of each text, followed by ``suffix_ids``. Texts must be non-null."""
        return pa.array(
            [[*self.encode_one(text), *suffix_ids] for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    def encode_one(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class WordwiseEncoder(TextEncoder):
    """Produces the same token ids as ``TextEncoder`` about 20x faster by encoding each distinct word once.

    Most words are a stem of ``PLAIN_LETTERS`` with optional trailing punctuation. These stems are lowercased and passed
    directly to the tokenizer's model. The punctuation and all other words go through the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        byte_level_map = {
            ord(char): tokenizer.pre_tokenizer.pre_tokenize_str(char)[0][0]
            for char in PLAIN_LETTERS
        }
        tokenize = tokenizer.model.tokenize

        def encode_stem(stem: str) -> list[int]:
            return [
                token.id
                for token in tokenize(
                    stem if stem.isascii() else stem.translate(byte_level_map)
                )
            ]

        self._stem_ids, self._rest_ids = WordTokenCache(encode_stem), WordTokenCache(
            self.encode_one
        )

    @staticmethod
    def suits(config: dict) -> bool:
        return (
            config["normalizer"]
            == {"type": "Sequence", "normalizers": LOWER_CASE_NORMALIZERS}
            and config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": WORD_SPLITTERS}
            and not config["model"].get("dropout")
            and all(
                token["content"][0] == "<" and token["content"].islower()
                for token in config["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array, suffix_ids: Sequence[int] = ()) -> pa.ListArray:
        words = Words.of(texts.cast(pa.string()))
        stems, remainders = _split_stems(words.distinct)
        packed_ids = pc.binary_join_element_wise(
            self._stem_ids(pc.utf8_lower(stems)), self._rest_ids(remainders), b""
        )
        return words.spell(packed_ids, suffix_ids)


@cache
def load_encoder(tokenizer_file: str) -> TextEncoder:
    """Load the fastest encoder compatible with a tokenizer file, cached per process."""
    with files.open_file(tokenizer_file) as file:
        content = file.read()
    encoder_cls = (
        WordwiseEncoder if WordwiseEncoder.suits(json.loads(content)) else TextEncoder
    )
    return encoder_cls(Tokenizer.from_buffer(content))


def _split_stems(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each word into a stem and a remainder. The stem is empty unless it contains only ``PLAIN_LETTERS``."""
    stems = pc.ascii_rtrim(words, string.punctuation)
    is_plain = pc.match_substring_regex(stems, f"^[{PLAIN_LETTERS}]+$").to_numpy(
        zero_copy_only=False
    )
    _, offsets, data = words.buffers()
    split_offsets = np.repeat(
        np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset), 2
    )[:-1]
    split_offsets[1::2] += is_plain * pc.binary_length(stems).to_numpy()
    parts = pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(split_offsets), data
    )
    return parts.take(np.arange(0, len(parts), 2)), parts.take(
        np.arange(1, len(parts), 2)
    )
