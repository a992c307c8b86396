"""Encode Arrow string arrays with a Hugging Face ``tokenizers`` tokenizer file."""

import os
import string
import unicodedata
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barloom.llm import arrays
from barloom.llm.vocabulary import WordCache

# Cased letters of the Latin, Greek and Cyrillic blocks. No pair composes under normalization.
_LETTERS = [
    char
    for char in map(chr, range(0x530))
    if unicodedata.category(char) in ("Ll", "Lu")
]

_PROBE_TEXT = " It's 12\tsmall  words,\r\nnot one... e.g. a,b\n\n\N{COMBINING ACUTE ACCENT}End.\x0b\x0c"
_CHECK_INTERVAL = 256
_TEXT_BATCH_SIZE = 1024


class TextEncoder:
    """Encodes full texts to token ids, without special tokens, padding or truncation.

    Many tokenizers discard whitespace and never merge across it, or across a boundary from letter
    to punctuation. This allows a fast path: each distinct word is encoded only once, and words
    made up only of letters go directly to the tokenizer's model, after each letter is mapped to
    its normalized, pre-tokenized form.

    A probe text determines whether the fast path is valid. A sample of every batch is also encoded
    with the full pipeline, and any mismatch disables the fast path.
    """

    def __init__(self, description: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._library = Tokenizer.from_buffer(description)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        pre_tokens = {letter: self._pre_tokens(letter) for letter in _LETTERS}
        self._letters = {
            letter for letter, parts in pre_tokens.items() if len(parts) == 1
        }
        self._spelling = {
            ord(letter): pre_tokens[letter][0] for letter in self._letters
        }

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        delimiters = [
            char for char in string.punctuation if char not in "".join(added_tokens)
        ]
        self._is_stop = np.isin(np.arange(256), list(map(ord, delimiters)))

        self._words: WordCache | None = WordCache(self._encode_words)
        probes = [f"{letter}a{letter}." for letter in self._letters]
        probes += [f"a{char}s a{char}{char}" for char in delimiters]
        self.encode(pa.array([" ".join([_PROBE_TEXT, *probes, *added_tokens])]))

    @property
    def encodes_by_word(self) -> bool:
        """Whether the word-level fast path is enabled."""
        return self._words is not None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        if self.encodes_by_word:
            ids = self._words.encode(self._cut_into_words(texts))
            expected_ids = self._encode_whole(arrays.to_list(texts[::_CHECK_INTERVAL]))
            if ids[::_CHECK_INTERVAL] == pa.array(expected_ids, ids.type):
                return ids
            self._words = None
        return pa.array(self._encode_whole(arrays.to_list(texts)), pa.list_(pa.int32()))

    def _cut_into_words(self, texts: pa.Array) -> pa.Array:
        """Split on ASCII whitespace, and between a letter and following ASCII punctuation."""
        offsets, data = arrays.unpack_bytes(texts)
        splits = np.flatnonzero(self._is_stop[data[1:]]) + 1
        lead = data[splits - 2].astype(int)
        last = data[splits - 1]
        two_byte_codes = np.where(
            lead >> 5 == 0b110, (lead & 0x1F) << 6 | last & 0x3F, 0
        )
        splits = splits[
            np.isin(np.where(last < 0x80, last, two_byte_codes), list(self._spelling))
        ]
        offsets = offsets + splits.searchsorted(offsets)
        data = np.insert(data, splits, ord(" "))
        return pc.ascii_split_whitespace(arrays.pack_strings(offsets, data))

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        tokenize = self._library.model.tokenize
        char_map = self._spelling
        alpha_mask = list(map(self._letters.issuperset, words))
        fallback_ids = iter(
            self._encode_whole(
                [w for w, is_alpha in zip(words, alpha_mask) if not is_alpha]
            )
        )
        return (
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if is_alpha
                else next(fallback_ids)
            )
            for word, is_alpha in zip(words, alpha_mask)
        )

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for batch in batched(texts, _TEXT_BATCH_SIZE)
            for encoding in self._library.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
