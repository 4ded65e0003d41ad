"""Suffix sorting of repetitive text by prefix-free parsing.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A trigger is a short
window whose rolling hash is below a threshold. A phrase runs from one trigger to the end of the
next, so identical passages split into identical phrases regardless of position. No phrase suffix
longer than a trigger is a prefix of another. Two suffixes of the text are therefore ordered by the
remainder of their first phrases, with ties broken by the phrases that follow. This requires one
suffix array over the distinct phrases (the dictionary) and one over the sequence of phrases (the
parse). The more repetitive the text, the smaller both are.
"""

from typing import NamedTuple

import numpy as np

from shelfpulse.llm.ragged import Ragged, is_run_start, encode
from shelfpulse.llm.texts import rolling_hashes

TRIGGER_BYTES = 10
TRIGGER_SPACING = 32


class PrefixFreeParse(NamedTuple):
    """The byte range of each phrase, and the offsets that group the phrases by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def parse(texts: Ragged) -> PrefixFreeParse:
    """Split each text at its triggers. The first and last phrases extend to the text boundaries."""
    hashes = rolling_hashes(texts.values, TRIGGER_BYTES, np.uint32)
    triggers = np.flatnonzero(hashes < 2**32 // TRIGGER_SPACING)
    triggers = triggers[
        triggers + TRIGGER_BYTES <= texts.offsets[texts.owners_at(triggers) + 1]
    ]
    starts = np.sort(np.concatenate([triggers, texts.firsts()]))
    starts = starts[is_run_start(starts)]
    next_starts = np.append(starts, len(texts.values))[1:]
    ends = np.minimum(
        next_starts + TRIGGER_BYTES, texts.offsets[texts.owners_at(starts) + 1]
    )
    return PrefixFreeParse(starts, ends, np.searchsorted(starts, texts.offsets))


def sort_suffixes(texts: Ragged, positions: np.ndarray) -> np.ndarray:
    """Return ``positions`` sorted by suffix. Each suffix stops at the end of its own text."""
    phrases = parse(texts)
    phrase_ids, unique_phrases = encode(
        texts.cut(phrases.starts, phrases.ends).to_arrow()
    )
    dictionary = Ragged.from_arrow(unique_phrases)
    dictionary_starts = dictionary.offsets[phrase_ids]
    dictionary_ranks = compute_suffix_ranks(dictionary)

    sequence = Ragged(dictionary_ranks[dictionary_starts], phrases.offsets)
    parse_ranks = compute_suffix_ranks(sequence)
    # A text's last phrase is followed by the empty suffix, which sorts first.
    parse_ranks[sequence.firsts()] = 0
    next_ranks = np.roll(parse_ranks, -1)

    phrase_indices = np.searchsorted(phrases.starts, positions, side="right") - 1
    head_ranks = dictionary_ranks[
        (dictionary_starts - phrases.starts)[phrase_indices] + positions
    ]
    return positions[
        np.argsort(head_ranks * (len(phrase_ids) + 1) + next_ranks[phrase_indices])
    ]


def compute_suffix_ranks(sequences: Ragged) -> np.ndarray:
    """Return the one-based inverse suffix array of sequences of non-negative integers.

    Equal suffixes of different sequences share a rank. Uses prefix doubling: each pass sorts the
    suffixes that are still tied by the rank of the remainder after their known common prefix.
    """
    size = len(sequences.values)
    tied = np.arange(size)
    suffix_lengths = np.repeat(sequences.offsets[1:], sequences.lengths) - tied
    keys, depth = _pack_prefixes(sequences.values, suffix_lengths)
    ranks = np.append(np.ones(size, np.int64), 0)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_new_key = is_run_start(keys[order])
        old_ranks = ranks[tied]
        ranks[tied] = (
            old_ranks
            + _run_start_indices(is_new_key)
            - _run_start_indices(is_run_start(old_ranks))
        )
        is_unique = is_new_key & np.append(is_new_key[1:], True)
        tied = tied[~is_unique & (suffix_lengths[tied] >= depth)]
        keys = (
            ranks[tied] * (size + 1)
            + ranks[np.where(suffix_lengths[tied] > depth, tied + depth, size)]
        )
        depth *= 2
    return ranks[:size]


def _pack_prefixes(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit into one integer sort key.

    Return the keys and the number of symbols per key.
    """
    shifted = symbols.astype(np.int64) + 1
    bits_per_symbol = int(shifted.max(initial=1)).bit_length()
    depth = 63 // bits_per_symbol
    padded = np.pad(shifted, (0, depth))
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(depth):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + len(symbols)] * (suffix_lengths > offset)
    return keys, depth


def _run_start_indices(is_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_start)) * is_start)
