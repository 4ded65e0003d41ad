"""Byte-level prediction by partial matching (PPM) with static counts.

This is method C with exclusion (Moffat, "Implementing the PPM data compression scheme", 1990). A
byte is coded in the longest context in which it was observed. Each longer context that exists costs
an escape, whose count is the number of distinct bytes observed in that context, and those bytes are
excluded from the next context's total. Below the empty context, all remaining bytes are equally
likely. The probabilities of the 256 byte values sum to exactly 1 in any context.

An n-gram is a context plus the next byte, packed into an integer with that byte least significant.
The context tree is stored level by level as sorted arrays; dropping a context's oldest byte gives
its parent.
"""

from typing import NamedTuple

import numpy as np

from shelfpulse.llm.ragged import Ragged, find, run_offsets

MAX_ORDER = 6


class ContextLevel(NamedTuple):
    """The contexts of one length and the n-grams observed in them."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded_in_parent: np.ndarray


def extract_byte_ngrams(texts: Ragged, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte. Texts are left-padded with 0xFF, unused in UTF-8."""
    ngrams = texts.values.astype("<i8")
    lagged = texts.values
    text_starts = texts.firsts()
    for lag in range(1, order + 1):
        lagged = np.roll(lagged, 1)
        lagged[text_starts] = 0xFF
        ngrams.view(np.uint8)[lag::8] = lagged
    return ngrams


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[ContextLevel]:
    """Build the levels for context lengths 0 to ``order`` from the highest-order n-gram counts."""
    levels = []
    for length in range(order + 1):
        level_ngrams, inverse = np.unique(
            _truncate_ngrams(ngrams, length), return_inverse=True
        )
        level_counts = np.bincount(inverse, counts)
        if levels:
            parent_indices = np.searchsorted(
                levels[-1].grams, _truncate_ngrams(level_ngrams, length - 1)
            )
            parent_counts = levels[-1].counts[parent_indices]
        else:
            parent_counts = np.ones(len(level_ngrams))
        nodes = Ragged(level_ngrams >> 8, run_offsets(level_ngrams >> 8))
        levels.append(
            ContextLevel(
                grams=level_ngrams,
                counts=level_counts,
                contexts=nodes.values[nodes.firsts()],
                totals=nodes.sums(level_counts),
                escapes=nodes.lengths,
                excluded_in_parent=nodes.sums(parent_counts),
            )
        )
    return levels


def compute_code_lengths(tree: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given its context."""
    bits = np.zeros(len(ngrams))
    excluded = np.zeros(len(ngrams))
    is_unmatched = np.ones(len(ngrams), bool)
    for length, level in reversed(list(enumerate(tree))):
        rows = np.flatnonzero(is_unmatched)
        has_context, nodes = find(
            level.contexts, _truncate_ngrams(ngrams[rows], length) >> 8
        )
        rows = rows[has_context]
        has_ngram, ngram_indices = find(
            level.grams, _truncate_ngrams(ngrams[rows], length)
        )
        symbol_counts = level.escapes[nodes].astype(float)
        total_counts = level.totals[nodes] - excluded[rows] + symbol_counts
        symbol_counts[has_ngram] = level.counts[ngram_indices]
        bits[rows] += np.log2(total_counts / symbol_counts)
        excluded[rows] = level.excluded_in_parent[nodes]
        is_unmatched[rows[has_ngram]] = False
    bits[is_unmatched] += np.log2(256 - excluded[is_unmatched])
    return bits


def _truncate_ngrams(ngrams: np.ndarray, context_length: int) -> np.ndarray:
    return ngrams & (256 ** (context_length + 1) - 1)
