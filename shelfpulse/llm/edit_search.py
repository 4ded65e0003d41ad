"""Approximate substring search with pigeonhole filtering.

A pattern with a budget of k edits is split into k + 1 pieces. The edits cannot affect all of them,
so every match contains at least one exact piece, and one Aho-Corasick pass finds all pieces. The
hits are verified with Myers' bit-parallel algorithm in two stages (Navarro and Baeza-Yates, "Very
fast and simple approximate string matching", 1999). The pieces form small groups, and by the same
principle some group of n pieces has fewer than n edits. A group fits in a machine word, so checking
hits against their groups is vectorized. Only the few that pass are verified against the full
pattern.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, islice

import ahocorasick
import numpy as np

from shelfpulse.llm.ragged import lengths_to_offsets, concat_ranges
from shelfpulse.llm.texts import iter_chunks

_WORD_BITS = 63
_GROUP_PIECES = 3
_HIT_BATCH_SIZE = 1 << 13
_PIECE_DTYPE = np.dtype([(field, np.int64) for field in ("item", "start", "group")])
_GROUP_DTYPE = np.dtype([(field, np.int64) for field in ("start", "length", "budget")])

_Bits = int | np.ndarray


def substring_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    if pattern in text:
        return 0
    masks = _places(pattern)
    distances = _iter_myers_distances((masks[byte] for byte in text), len(pattern))
    return min(distances, default=len(pattern))


class EditDistanceIndex:
    """An index of non-empty byte strings, each with an edit budget smaller than its length."""

    def __init__(self, items: Sequence[bytes], budgets: Sequence[int]):
        self._items, self._budgets = items, budgets
        postings = defaultdict(list)
        groups = []
        masks = []
        for item_idx, (item, budget) in enumerate(zip(items, budgets)):
            piece_offsets = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            group_size = max(
                1, min(_GROUP_PIECES, _WORD_BITS // (piece_offsets[1] + 1))
            )
            for members in np.array_split(
                range(budget + 1), -(-(budget + 1) // group_size)
            ):
                bounds = piece_offsets[members[0] : members[-1] + 2]
                for start, end in zip(bounds, bounds[1:]):
                    postings[item[start:end]].append((item_idx, start, len(groups)))
                # Only single-piece groups can be truncated, and their hits are already exact.
                group_pattern = item[bounds[0] : bounds[-1]][:_WORD_BITS]
                groups.append((bounds[0], len(group_pattern), len(members) - 1))
                masks.append(np.array(_places(group_pattern), np.uint64))
        self._groups = np.array(groups, _GROUP_DTYPE)
        self._places = np.concatenate(masks)
        self._pieces = np.array(
            list(chain.from_iterable(postings.values())), _PIECE_DTYPE
        )
        self._uses = lengths_to_offsets([len(entries) for entries in postings.values()])
        self._piece_lengths = np.array([len(piece) for piece in postings])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._automaton.add_word(piece.decode("latin-1"), piece_id)
        self._automaton.make_automaton()

    def search(self, texts: Sequence[bytes]) -> list[tuple[int, int, int]]:
        """Return (text index, item index, edit distance) for each match within its edit budget."""
        joined = b"".join(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        alignments = defaultdict(set)
        for positions, pieces in self._hits(joined):
            is_candidate = self._group_matches(
                np.frombuffer(joined, np.uint8), positions, pieces
            )
            positions = positions[is_candidate]
            pieces = pieces[is_candidate]
            rows = np.searchsorted(offsets, positions, side="right") - 1
            starts = positions - offsets[rows] - pieces["start"]
            for row, item_idx, start in np.column_stack(
                [rows, pieces["item"], starts]
            ).tolist():
                alignments[row, item_idx].add(start)
        candidates = (
            (row, item_idx, self._distance(texts[row], item_idx, sorted(starts)))
            for (row, item_idx), starts in alignments.items()
        )
        return [match for match in candidates if match[2] <= self._budgets[match[1]]]

    def _hits(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and piece records of exact piece matches in bounded batches."""
        flat_hits = chain.from_iterable(self._automaton.iter(text.decode("latin-1")))
        while len(
            batch := np.fromiter(islice(flat_hits, 2 * _HIT_BATCH_SIZE), np.int64)
        ):
            end_positions, piece_ids = batch.reshape(-1, 2).T
            positions = end_positions + 1 - self._piece_lengths[piece_ids]
            posting_starts = self._uses[piece_ids]
            counts = np.diff(self._uses)[piece_ids]
            for chunk in iter_chunks(counts, 2 * _HIT_BATCH_SIZE):
                pieces = self._pieces[
                    concat_ranges(posting_starts[chunk], counts[chunk])
                ]
                yield np.repeat(positions[chunk], counts[chunk]), pieces

    def _group_matches(
        self, data: np.ndarray, positions: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the hits whose group matches within its edit budget.

        Windows may extend into an adjacent text, which can only add false positives.
        """
        groups = self._groups[pieces["group"]]
        bases = pieces["group"] * 256
        starts = positions - pieces["start"] + groups["start"] - groups["budget"]
        steps = range((groups["length"] + 2 * groups["budget"]).max())
        masks = (
            self._places[bases + data.take(starts + step, mode="clip")]
            for step in steps
        )
        distances = _iter_myers_distances(masks, groups["length"].astype(np.uint64))
        return reduce(np.minimum, distances) <= groups["budget"]

    def _distance(self, text: bytes, item_idx: int, starts: list[int]) -> int:
        pattern = self._items[item_idx]
        budget = self._budgets[item_idx]
        windows = []
        for start in starts:
            low, high = max(start - budget, 0), start + len(pattern) + budget
            if windows and low <= windows[-1][1]:
                low = windows.pop()[0]
            windows.append((low, high))
        return min(substring_distance(pattern, text[low:high]) for low, high in windows)


def _places(pattern: bytes) -> list[int]:
    """Return, for each byte value, a bitmask of its positions in the pattern."""
    masks = [0] * 256
    for position, byte in enumerate(pattern):
        masks[byte] |= 1 << position
    return masks


def _iter_myers_distances(
    match_masks: Iterable[_Bits], pattern_length: _Bits
) -> Iterator[_Bits]:
    """Yield the minimum edit distance to a substring ending at each text byte (Myers' algorithm).

    Each match mask marks the positions of one text byte in the pattern. Python integers represent
    one pattern of any length; arrays of machine words represent many short patterns in parallel.
    """
    high_bit = pattern_length - 1
    full_mask = (1 << pattern_length) - 1
    v_pos = full_mask
    v_neg = 0
    distance = pattern_length
    for match_mask in match_masks:
        diagonal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diagonal | v_pos)
        h_neg = v_pos & diagonal
        distance = distance + (h_pos >> high_bit & 1) - (h_neg >> high_bit & 1)
        h_pos, h_neg = h_pos << 1, h_neg << 1
        v_pos = (h_neg | ~(diagonal | h_pos)) & full_mask
        v_neg = h_pos & diagonal & full_mask
        yield distance
