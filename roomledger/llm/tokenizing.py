"""Encode batches of text as token ids, using a `tokenizers` vocabulary file."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from roomledger.llm.batches import (
    ArrayFunction,
    WordCache,
    sizes_to_offsets,
    split_words,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"
ENCODE_CACHE_SIZE = 2**17

# A vocabulary with these steps drops all whitespace, so each word can be tokenized independently.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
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

Encoder = Callable[[str], list[int]]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with the tasks, so only the driver needs the file."""

    definition: str
    by_word: bool
    plain_specials: bool

    @classmethod
    def load(
        cls, path: str | os.PathLike | None = None, *, plain_specials: bool = False
    ) -> "Vocabulary":
        """Load the vocabulary from `path`, defaulting to the word vocabulary in the TOKENIZER_DIR directory.

        With `plain_specials`, special token strings in the input are encoded as ordinary text.
        """
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        config = json.loads(definition)
        normalizer = config["normalizer"] or {}
        pre_tokenizer = config["pre_tokenizer"] or {}
        steps = normalizer.get("normalizers", []) + pre_tokenizer.get(
            "pretokenizers", []
        )
        return cls(definition, steps == WORD_NORMALIZERS, plain_specials)

    def encoder(self) -> ArrayFunction:
        """Build a function that maps texts to token id lists without adding special tokens. Create one per task."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.plain_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        if not self.by_word:
            return _make_array_encoder(encode)
        cached_encode = WordCache(
            _make_array_encoder(_with_latin_fast_path(tokenizer, encode))
        )

        def encode_by_word(texts: pa.Array) -> pa.Array:
            words, offsets = split_words(texts)
            token_ids = cached_encode(words)
            return pa.LargeListArray.from_arrays(
                token_ids.offsets.take(offsets), token_ids.values
            )

        return encode_by_word


def _make_array_encoder(encode: Encoder) -> ArrayFunction:
    def encode_batch(texts: pa.Array) -> pa.Array:
        id_lists = [encode(text or "") for text in texts.to_numpy(zero_copy_only=False)]
        flat_ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets([len(ids) for ids in id_lists]), flat_ids
        )

    return encode_batch


def _with_latin_fast_path(tokenizer: Tokenizer, encode: Encoder) -> Encoder:
    """Pass words of Latin characters directly to the model, which is four times as fast as `encode`.

    These characters are normalized independently, so each one's normalized form is precomputed. Apostrophes and
    characters that may start a special token are context-dependent, so words containing them fall back to `encode`.
    """
    char_map = {}
    pattern = regex.compile(WORD_PATTERN)
    special_prefixes = {
        token.content[0] for token in tokenizer.get_added_tokens_decoder().values()
    }
    for char in set(map(chr, range(0x21, 0x180))) - special_prefixes - {"'"}:
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(char)
        )
        if len(pieces) == 1:
            char_map[char] = pieces[0][0]
    fast_path_chars = frozenset(char_map)
    translation_table = str.maketrans(char_map)
    tokenize = tokenizer.model.tokenize

    @lru_cache(ENCODE_CACHE_SIZE)
    def encode_piece(piece: str) -> tuple[int, ...]:
        return tuple([token.id for token in tokenize(piece)])

    def encode_word(word: str) -> list[int]:
        if not fast_path_chars.issuperset(word):
            return encode(word)
        return [
            token_id
            for piece in pattern.findall(word)
            for token_id in encode_piece(piece.translate(translation_table))
        ]

    return encode_word
