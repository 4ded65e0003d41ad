"""Tests for edit-distance matching against a dynamic programming reference. All data is synthetic."""

import random

import numpy as np
import pytest

from shelfpulse.llm.decontamination import (
    MatchConfig,
    with_contamination,
    drop_contaminated,
)
from shelfpulse.llm.edit_search import EditDistanceIndex, substring_distance
from tests.llm.corpus import (
    BENCHMARK_ITEM_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import create_df, rows

QUESTION = generate_text(1, 30, "abcdefgh")[:100].strip()
ANSWER = generate_text(2, 40)


def reference_edit_distance(pattern: bytes, text: bytes) -> int:
    text_bytes = np.frombuffer(text, np.uint8)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for byte in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_bytes != byte))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(rng: random.Random, item: bytes, num_edits: int) -> bytes:
    text = bytearray(item)
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        text[position : position + num_deleted] = rng.choices(
            b"abcd\xc3", k=num_inserted
        )
    return bytes(text)


@pytest.mark.parametrize("rate", [0, 0.01, 0.04, 0.08, 0.3])
def test_search_returns_exactly_the_matches_within_edit_budget(rate):
    rng = random.Random(rate)

    def generate_bytes(length: int) -> bytes:
        return bytes(rng.choices(b"abcd", k=length))

    items = [generate_bytes(length) for length in (5, 26, 63, 64, 65, 130, 210)] + [
        b"ab" * 40
    ]
    budgets = [int(rate * len(item)) for item in items]
    texts = [
        generate_bytes(rng.choice([0, 40]))
        + apply_random_edits(rng, item, budget + extra)
        + generate_bytes(rng.randrange(3))
        for item, budget in zip(items, budgets)
        for extra in (0, 0, 0, 0, 1, 1, 2, 3, 5)
    ]
    texts += [b"", items[5][:70], items[5][70:]]
    expected = {
        (text_index, item_index, distance)
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        if (distance := reference_edit_distance(item, text)) <= budgets[item_index]
    }
    assert set(EditDistanceIndex(items, budgets).search(texts)) == expected
    assert all(
        substring_distance(items[5], text) == reference_edit_distance(items[5], text)
        for text in texts
    )


def test_detects_leaks_despite_case_punctuation_and_edits(spark):
    budget = int(0.08 * len(QUESTION))
    corpus = [
        *edge_case_rows(),
        (1, f"{generate_text(3, 50)} {QUESTION.upper().replace(' ', ',\n')} {ANSWER}"),
        (2, QUESTION[:40] + "z" * budget + QUESTION[40:]),
        (3, QUESTION[:40] + "z" * (budget + 1) + QUESTION[40:]),
        *[(None, generate_text(4, 30_000) + " " + ANSWER)] * 2,
    ]
    items = [
        (7, QUESTION),
        (7, QUESTION),
        (None, ANSWER),
        (8, None),
        (9, ""),
        (10, "one"),
    ]
    config = MatchConfig(block_bytes=150)
    actual = with_contamination(
        documents(spark, corpus), create_df(spark, items, BENCHMARK_ITEM_SCHEMA), config
    ).collect()

    assert len(actual) == len(corpus)
    assert_extra_columns_preserved(actual)
    assert all(row.contaminated == bool(row.leaks) for row in actual)
    assert sorted((row.doc_id or 0, row.leaks) for row in actual if row.leaks) == [
        *[(0, [(0, None)])] * 2,
        (1, [(0, None), (0, 7)]),
        (2, [(budget, 7)]),
    ]


@pytest.mark.parametrize(("items", "kept"), [([(1, ANSWER)], [2, 3]), ([], [1, 2, 3])])
def test_drops_only_contaminated_rows(spark, items, kept):
    docs = documents(spark, [(1, ANSWER), (2, QUESTION), (3, None)])
    clean_df = drop_contaminated(docs, create_df(spark, items, BENCHMARK_ITEM_SCHEMA))
    assert clean_df.columns == docs.columns
    assert [doc_id for (doc_id,) in rows(clean_df, "doc_id")] == kept
