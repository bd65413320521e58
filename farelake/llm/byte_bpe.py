"""Byte-level BPE encoding with the tokenizers library, using a per-word cache to avoid repeated tokenization."""

from __future__ import annotations

import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from farelake.llm.batches import (
    to_binary_array,
    chunk_ranges,
    dictionary_encode_units,
    flatten_bytes,
    lengths_to_offsets,
    sliding_window_view,
)

# A worker clears its cache once the cached words and token ids exceed this size.
_MEMO_BYTES = 48 << 20
_ENCODE_CALL_BYTES = 4 << 10


def _build_split_table() -> np.ndarray:
    """Build byte-pair lookup tables for whether the byte-level regex always splits before the first or second byte.

    It splits before a space followed by a visible character, before a line feed that follows a visible character,
    and between a letter and punctuation. C2, E1, E2 and E3 are excluded as possible UTF-8 whitespace lead bytes.
    """
    before_first, before_second = splits = np.zeros((2, 256, 256), bool)
    before_first[0x20, np.setdiff1d(range(0x21, 0x100), [0xC2, 0xE1, 0xE2, 0xE3])] = (
        True
    )
    before_second[0x21:0x7F, 0x0A] = True
    before_second[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    return splits.reshape(2, -1)


_SPLITS_BEFORE, _SPLITS_BETWEEN = _build_split_table()


class ByteBpeEncoder:
    """Caching equivalent of ``Tokenizer.encode`` that adds no special tokens and encodes their strings as plain text."""

    def __init__(self, definition: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._words_stand_alone = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        # Each character of a byte-level token represents exactly one input byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = self._word_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. Nulls are treated as empty."""
        if not self._words_stand_alone:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            token_ids = pa.array(
                [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
            )
            return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()
        data, offsets = flatten_bytes(texts)
        byte_pairs = sliding_window_view(data, ">u2").astype(np.uint16)
        is_word_start = _SPLITS_BEFORE[byte_pairs] | np.roll(
            _SPLITS_BETWEEN[byte_pairs], 1
        )
        words, word_indices, text_offsets = dictionary_encode_units(
            data, offsets, is_word_start
        )
        token_ids, word_offsets = flatten_bytes(self._ids_of(words).take(word_indices))
        return token_ids.view(np.uint32), word_offsets[text_offsets] // 4

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as packed uint32 bytes, tokenizing only cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > _MEMO_BYTES:
            self._words = self._word_ids = pa.array([], pa.large_binary())
        # Build the hash table on this batch's words, the smaller side, and probe it with the cached words.
        match_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        chunks = chunk_ranges(
            pc.binary_length(uncached_words).to_numpy(), _ENCODE_CALL_BYTES
        )
        word_ids = pa.concat_arrays(
            [
                self._word_ids,
                *(self._tokenize(uncached_words[start:end]) for start, end in chunks),
            ]
        )
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, uncached_words]),
            word_ids,
        )
        return word_ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words in one call. Words the pre-tokenizer splits anyway stay joined, which is much faster."""
        data, offsets = flatten_bytes(words)
        can_join = _SPLITS_BEFORE[sliding_window_view(data, ">u2")[offsets[1:-1]]] & (
            np.diff(offsets[1:]) > 1
        )
        bounds = [0, *offsets[1:-1][~can_join].tolist(), len(data)]
        raw_bytes = data.tobytes()
        segments = [
            raw_bytes[start:end].decode() for start, end in zip(bounds, bounds[1:])
        ]
        (encoding,) = self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, np.uint32)
        return to_binary_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> ByteBpeEncoder:
    """Return the worker's encoder for a serialized tokenizer. The encoder and its cache are reused across tasks."""
    return ByteBpeEncoder(definition)
