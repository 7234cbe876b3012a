"""Word-level tokenization cache that avoids re-encoding repeated words.

A BPE tokenizer pre-tokenizes text with a regex and then encodes each match independently. Text can
therefore be split wherever that regex is guaranteed to split, and the pieces looked up in a cache.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barwright.llm.arrays import Ragged

# Pre-tokenizer regex for byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of text per batched cache lookup.
BLOCK_BYTES = 4 * 1024**2
_CACHE_BYTES = 64 * 1024**2
_NEW_WORDS_AT_ONCE = 20_000


def find_word_starts(texts: Ragged) -> np.ndarray:
    """Return the byte offset of each word in UTF-8 `texts`, plus the end offset of the last text.

    A word starts at the beginning of a text, at a space followed by a non-whitespace character,
    and where an ASCII letter is followed by an ASCII non-letter.
    """
    data = texts.values
    # Non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    is_non_whitespace = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & is_non_whitespace[1:]
    is_boundary[texts.offsets[1:] - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Encodes texts through an LRU word cache, calling `encode_words` only for cache misses.

    Once the cache exceeds about 64 MiB, the least recently used half of its entries is evicted.
    """

    def __init__(self, encode_words: Callable[[pa.Array], Ragged], dtype):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = Ragged.of_lists([], dtype)
        self._last_used = np.empty(0, np.int32)
        self._calls = 0

    def encode(self, column: pa.Array) -> Ragged:
        """Encode each text to token IDs. Null text produces no tokens."""
        texts = Ragged.of_binary(column)
        starts = find_word_starts(texts)
        words = Ragged(texts.values, starts).binary().dictionary_encode()
        cache_indices = self._places(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices)
        self._shrink()
        # Each call copies the cache, and Arrow's memory pool would otherwise retain the old copies.
        pa.default_memory_pool().release_unused()
        return ids.merged(np.searchsorted(starts, texts.offsets))

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and adding any misses."""
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        new_ids = Ragged.of_lists([], self._ids.values.dtype)
        for start in range(0, len(new_words), _NEW_WORDS_AT_ONCE):
            batch = new_words.slice(start, _NEW_WORDS_AT_ONCE).cast(pa.string())
            new_ids = new_ids.followed_by(self._encode_words(batch))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = self._ids.followed_by(new_ids)
        self._calls += 1
        self._last_used = np.pad(self._last_used, (0, len(misses)))
        self._last_used[cache_indices] = self._calls
        return cache_indices

    def _shrink(self) -> None:
        arrays = (self._words, self._ids.values, self._ids.offsets, self._last_used)
        if sum(array.nbytes for array in arrays) > _CACHE_BYTES:
            recent_indices = np.argsort(self._last_used, kind="stable")[
                (len(self._words) + 1) // 2 :
            ]
            self._words, self._ids = self._words.take(recent_indices), self._ids.take(
                recent_indices
            )
            self._last_used = self._last_used[recent_indices]
