"""Fixed-width word encoding, so that a search for repeated bytes finds repeated word sequences.

Each code is six bytes of the word's hash, then two bytes of the hash of its trailing whitespace.
Regardless of word length, n words and their separators always take ``encoded_width(n)`` bytes.
"""

from typing import NamedTuple

import numpy as np

from shelfpulse.llm.ragged import Ragged, concat_ranges
from shelfpulse.llm.texts import hash_ranges

CODE_BYTES = 8

_GAP_BYTES = 2
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))


class _WordSpans(NamedTuple):
    """Start and end byte positions of each word, and each text's offset into those arrays."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def encoded_width(n_words: int | np.ndarray) -> int | np.ndarray:
    """Return the encoded size of a word sequence in bytes, excluding the trailing separator."""
    return CODE_BYTES * n_words - _GAP_BYTES


def encode_regions(
    texts: Ragged, starts: np.ndarray, ends: np.ndarray, min_words: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Encode the whole words in sorted byte ranges, returning the encoded texts and ranges.

    Overlapping ranges are trimmed to share fewer than ``min_words`` words. Ranges left with fewer
    than ``min_words`` words are dropped, and their words are not hashed.
    """
    words = _find_words(texts)
    start_idx = np.searchsorted(words.starts, starts)
    stop_idx = np.searchsorted(words.ends, ends, side="right")
    start_idx[1:] = np.maximum(start_idx[1:], stop_idx[:-1] - min_words + 1)
    has_min_words = stop_idx - start_idx >= min_words
    start_idx = start_idx[has_min_words]
    stop_idx = stop_idx[has_min_words]

    word_idx = concat_ranges(start_idx, stop_idx - start_idx)
    next_starts = np.append(words.starts, len(texts.values))[word_idx + 1]
    word_hashes = hash_ranges(
        texts.values, words.starts[word_idx], words.ends[word_idx]
    )
    gap_hashes = hash_ranges(texts.values, words.ends[word_idx], next_starts)
    codes = np.zeros(len(words.starts), "<u8")
    codes[word_idx] = word_hashes >> 8 * _GAP_BYTES | gap_hashes << 8 * (
        CODE_BYTES - _GAP_BYTES
    )
    encoded = Ragged(codes.view(np.uint8), CODE_BYTES * words.offsets)
    return encoded, CODE_BYTES * start_idx, encoded_width(stop_idx)


def decode_ranges(
    texts: Ragged, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map ranges of words in the encoded texts back to byte ranges in the original texts."""
    words = _find_words(texts)
    first_idx, last_idx = (
        words.offsets[text_idx] + bound // CODE_BYTES for bound in (starts, ends)
    )
    return (
        words.starts[first_idx] - texts.offsets[text_idx],
        words.ends[last_idx] - texts.offsets[text_idx],
    )


def _find_words(texts: Ragged) -> _WordSpans:
    in_word = np.frombuffer(texts.values.tobytes().translate(_IS_WORD_BYTE), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return _WordSpans(starts, ends, np.searchsorted(starts, texts.offsets))
