"""Test SimHash fingerprints, covering masks and groups against brute force on synthetic texts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfpulse.llm.simhash import (
    build_covering_masks,
    find_spanning_edges,
    with_near_duplicates,
    remove_near_duplicates,
)
from shelfpulse.schemas import LONG, schema
from tests.llm.corpus import (
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import create_df, rows


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_near_duplicate_pairs(fingerprints) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_every_combination_of_differing_bits(radius):
    masks = np.array(build_covering_masks(radius), np.int64).view(np.uint64)
    bit_combinations = combinations([1 << bit for bit in range(64)], radius)
    uncovered = np.fromiter(map(sum, bit_combinations), np.uint64)
    for mask in masks:
        uncovered = uncovered[uncovered & mask != 0]
    assert len(uncovered) == 0
    assert np.bitwise_count(masks).min() >= 32


def test_second_level_masks_leave_few_unmasked_bits():
    refined_masks = [
        mask | submask
        for mask in build_covering_masks(4)
        for submask in build_covering_masks(4, ~mask)
    ]
    assert max((~mask % 2**64).bit_count() for mask in refined_masks) <= 16


def test_oversized_buckets_preserve_connected_components(spark):
    rng, fingerprints = random.Random(1), set()
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([2, 10, 60])):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 1, 2, 4, 5]))
            )
            fingerprints.add(value - 2**63)
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], schema(fingerprint=LONG)
    )
    edges = find_spanning_edges(fingerprints_df, max_bucket=2).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_near_duplicate_groups_match_all_pairs_comparison(spark):
    words = generate_text(1, 300).split()
    revisions = []
    for i in range(60):
        words[i * 5] = f"edit{i}"
        revisions.append(" ".join(words))
    texts = [
        *revisions,
        "A b",
        " a\tB\n",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        *["copy " * 9] * 50,
    ]
    corpus = [*edge_case_rows(), *enumerate(texts), (None, revisions[0])]
    fingerprints = {text: reference_simhash(text) for _, text in corpus}
    components = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(fingerprints.values())
    )
    actual = with_near_duplicates(documents(spark, corpus)).collect()

    assert max(map(len, components.values())) > 2
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(corpus)
    assert_extra_columns_preserved(actual)
    for row in actual:
        member_ids = {
            doc_id
            for doc_id, text in corpus
            if fingerprints[text] in components[fingerprints[row.text]]
        }
        assert row.fingerprint % 2**64 == fingerprints[row.text]
        assert row.component_id == min(member_ids - {None}, default=None)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    corpus = [
        (3, text),
        (2, text),
        (2, text),
        (None, text),
        (None, other_text),
        (5, ""),
        (4, None),
    ]
    docs = documents(spark, corpus)
    deduped_df = remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (None, other_text),
        (2, text),
        (4, None),
    ]
