"""Test suffix sorting and repeated span removal against brute force on synthetic texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfpulse.llm.prefix_free import sort_suffixes
from shelfpulse.llm.ragged import Ragged
from shelfpulse.llm.repeated_passages import (
    with_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import rows


def repeated_spans(
    texts: list[str | None], width: int
) -> dict[str | None, list[tuple]]:
    """Find each text's repeated spans by counting every window of ``width`` bytes."""
    encoded = {text: (text or "").encode() for text in texts}
    starts = {text: range(len(encoded[text]) - width + 1) for text in encoded}
    counts = Counter(
        encoded[text][i : i + width] for text in texts for i in starts[text]
    )
    spans_by_text = {text: [] for text in encoded}
    for text, spans in spans_by_text.items():
        for i in (i for i in starts[text] if counts[encoded[text][i : i + width]] > 1):
            spans.append(
                (spans.pop()[0] if spans and i <= spans[-1][1] else i, i + width)
            )
    return spans_by_text


def generate_repetitive_texts(width: int) -> list[str]:
    rng = random.Random(width)
    base = generate_text(1, 1500, "abcdefgh")
    texts = ["x" * width, "y" * (width + 1), "ab" * 5000, "The same line again.\n" * 60]
    for i in range(150):
        start = rng.randrange(len(base) - 2 * width)
        length = width + rng.randint(-2, 2)
        passage = generate_text(i + 200, 200, "ijklmnop")[:length]
        texts.append(
            f"{generate_text(i + 500, i % 9)}{passage}{generate_text(i, i % 7)}"
        )
        texts.append(f"{'<' * (i % 3)}{passage}{'>' * (i % 2)}")
        if i % 5 == 0:
            texts.append(f"{base[start : start + 2 * length]}é{i}{base[:length]}")
    return texts


@pytest.mark.parametrize("seed", range(8))
def test_prefix_free_suffix_sort_matches_naive_sort(seed):
    rng = random.Random(seed)
    base = bytes(rng.choices(b"\x00ab\xff"[: 2 + seed % 3], k=700))
    slice_bounds = (sorted(rng.choices(range(700), k=2)) for _ in range(8))
    texts = [base[a:b] + base[: rng.randrange(90)] for a, b in slice_bounds] + [
        b"",
        base,
        b"ab" * 150,
    ]
    ragged = Ragged.from_arrow(pa.array(texts))
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    suffix_array = sort_suffixes(ragged, np.arange(len(suffixes)))
    assert [suffixes[i] for i in suffix_array] == sorted(suffixes)


@pytest.mark.parametrize(
    ("width", "max_anchor_bytes"),
    [(400, 1 << 20), (90, 300)],
    ids=["sorted", "crowded"],
)
def test_spans_match_brute_force(spark, width, max_anchor_bytes):
    corpus = [*edge_case_rows(), *enumerate(generate_repetitive_texts(width))]
    expected = repeated_spans([text for _, text in corpus], width)
    actual = with_repeated_passages(
        documents(spark, corpus), width, max_anchor_bytes
    ).collect()

    assert Counter((row.doc_id, row.text) for row in actual) == Counter(corpus)
    assert_extra_columns_preserved(actual)
    for row in actual:
        kept_bytes = bytearray((row.text or "").encode())
        for start, end in reversed(expected[row.text]):
            del kept_bytes[start:end]
        assert (row.repeated_spans, row.kept_bytes) == (expected[row.text], kept_bytes)


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    passage = generate_text(2, 100)
    # On each side of the passage, the adjacent characters share one of their two UTF-8 bytes.
    corpus = [
        (1, f"a é{passage}é z"),
        (2, f"b ©{passage}è y"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, corpus)
    deduped_df = remove_repeated_passages(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (1, "a  z"),
        (2, "b  y"),
        (4, None),
        (5, ""),
    ]
