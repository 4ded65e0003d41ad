"""Test detection of repeated word sequences against brute force on synthetic texts."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from shelfpulse.llm.queries import repeated_passage_removal
from shelfpulse.llm.repeated_passages import with_repeated_passages
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import rows


def reference_repeated_spans(
    texts: list[str | None], min_bytes: int, min_words: int
) -> dict:
    def get_windows(raw: bytes) -> set[slice]:
        words = list(re.finditer(rb"\S+", raw))
        ngram_bounds = zip(words, words[min_words - 1 :])
        return {
            *(
                slice(start, start + min_bytes)
                for start in range(len(raw) - min_bytes + 1)
            ),
            *(slice(first.start(), last.end()) for first, last in ngram_bounds),
        }

    encoded = [(text or "").encode() for text in texts]
    counts = Counter(raw[window] for raw in encoded for window in get_windows(raw))
    spans = {}
    for text, raw in zip(texts, encoded):
        repeat_mask = bytearray(len(raw))
        for window in get_windows(raw):
            if counts[raw[window]] > 1:
                repeat_mask[window] = b"x" * (window.stop - window.start)
        spans[text] = [run.span() for run in re.finditer(b"x+", repeat_mask)]
    return spans


def generate_overlapping_texts(min_words: int) -> list[str]:
    """Generate texts sharing runs of about ``min_words`` short or long words in varied contexts."""
    rng = random.Random(min_words)
    sources = [
        generate_text(1, 300).split(),
        [word * 3 for word in generate_text(2, 200).split()],
        rng.choices("abcdefghé", k=300),
    ]

    def sample_passage() -> str:
        words = rng.choice(sources)
        start = rng.randrange(len(words) - min_words)
        return " ".join(
            words[start : start + min_words + rng.choice([-2, -1, 0, 0, 1, 9, 40])]
        )

    texts = []
    for i in range(60):
        parts = [
            generate_text(i + 10, rng.choice([0, 5, 80])),
            sample_passage(),
            sample_passage(),
        ]
        separator = rng.choice([" ", "\n", "", " \t"])
        texts.append(separator.join(rng.sample(parts, rng.randint(1, 3))))
    # A run of one repeated word contains no parse trigger, so it falls within a single phrase.
    word_runs = [
        f"{word} " * (min_words + extra) for extra, word in enumerate("xyz", -1)
    ]
    return texts + [
        f"{generate_text(run, 30)} {run}{generate_text(run * 2, 30)}"
        for run in word_runs
    ]


@pytest.mark.parametrize(
    ("min_bytes", "min_words", "max_anchor_bytes"),
    [(400, 51, 1 << 20), (400, 51, 2000), (90, 7, 1 << 20)],
)
def test_spans_match_brute_force(spark, min_bytes, min_words, max_anchor_bytes):
    corpus = [*enumerate(generate_overlapping_texts(min_words)), *edge_case_rows()]
    expected = reference_repeated_spans(
        [text for _, text in corpus], min_bytes, min_words
    )
    docs = documents(spark, corpus)
    actual = with_repeated_passages(
        docs, min_bytes, max_anchor_bytes, min_words
    ).collect()

    assert len(actual) == len(corpus)
    assert_extra_columns_preserved(actual)
    for row in actual:
        assert row.repeated_spans == expected[row.text]


def test_pipeline_removes_repeats_over_fifty_words_regardless_of_byte_length(spark):
    run_50, run_51 = (
        " ".join(random.Random(size).choices("abcdefgh", k=size)) for size in (50, 51)
    )
    texts = [
        f"A {run_50} B",
        f"C {run_50} D",
        f"E {run_51} F",
        f"G\n{run_51}",
        run_51,
        None,
        "",
    ]
    texts.append(f" {run_51}\n")
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, [*enumerate(texts)]), ""
    )
    expected = [
        (0, texts[0]),
        (1, texts[1]),
        (2, "E  F"),
        (3, "G\n"),
        (5, None),
        (6, ""),
    ]
    assert rows(deduped_df, "doc_id", "text") == expected


def test_query_reports_repeats_over_fifty_words_but_removes_by_byte_length(
    spark, tmp_path
):
    run_50, run_51 = (
        " ".join(random.Random(size).choices("abcdefgh", k=size)) for size in (50, 51)
    )
    long_word = "x" * 400
    passage = generate_text(1, 100, "ijklmnop")
    # Each case: (input text, kept text, spans removed, bytes in byte- or word-level repeats).
    cases = [
        (f"A {run_50} B", f"A {run_50} B", 0, 0),
        (f"C {run_50} D", f"C {run_50} D", 0, 0),
        (f"É {run_51} F", f"É {run_51} F", 0, len(run_51)),
        (run_51, run_51, 0, len(run_51)),
        (f"{run_51} G{long_word}H", f"{run_51} GH", 1, len(run_51) + len(long_word)),
        (long_word, "", 1, len(long_word)),
        (f"I{passage}J", "IJ", 1, len(passage)),
        (passage, "", 1, len(passage)),
        ("", "", 0, 0),
        (None, "", 0, 0),
    ]
    tables_dir = write_corpus(
        tmp_path, [(doc_id, case[0]) for doc_id, case in enumerate(cases)], []
    )
    actual = sorted(repeated_passage_removal(spark, tables_dir).collect())

    for row, (text, kept_text, num_spans, num_repeated) in zip(
        actual, cases, strict=True
    ):
        size, kept_bytes = len((text or "").encode()), kept_text.encode()
        assert row[1:5] == (
            size,
            size - len(kept_bytes),
            num_spans,
            sha256(kept_bytes).hexdigest(),
        )
        assert (row.n_repeated, row.has_repeats) == (num_repeated, num_repeated > 0)
