"""Test text signals against brute force, and boilerplate removal on hand-checked synthetic pages."""

import random
from collections import Counter

import duckdb

from shelfpulse.llm.line_frequency import BoilerplateThresholds, with_boilerplate
from shelfpulse.llm.queries import quality_verdicts
from shelfpulse.llm.queries_sql import QUALITY_VERDICTS_SQL
from shelfpulse.llm.text_signals import with_text_signals
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, rows


def reference_quality_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        num_repeated,
        len(words) < 50 or 100 * num_repeated > 50 * len(words),
    )


def test_text_signals_match_reference(spark):
    rng, fragments = random.Random(1), ["a ", "A ", "é ", "b\n", "\n", " ", "\r", "#|"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        "x " * 30 + generate_text(2, 30),
        "x " * 31 + generate_text(2, 30),
    ]
    corpus = [*edge_case_rows(), *enumerate(texts)]
    actual = with_text_signals(documents(spark, corpus)).collect()
    assert len(actual) == len(corpus)
    assert_extra_columns_preserved(actual)
    assert [row[-6:] for row in actual] == [
        reference_quality_signals(row.text) for row in actual
    ]


def test_removes_frequent_lines_per_host(spark):
    bodies = [generate_text(seed, 8) for seed in range(20)]
    footer = "© 2024 Shop"
    pages_by_host = {
        "big": [
            f"{bodies[0]}\n\n{footer}",
            f"©  1999 SHOP\r\n{bodies[1]}\n{footer}",
            f"two words\n{footer}",
            f"three more words\n{footer}",
            *(f"{text}\nat the limit\nat the limit" for text in bodies[2:5]),
            *bodies[5:9],
        ],
        "other": [f"{bodies[9]}\n{footer}"],
        None: [f"menu\n{text}" for text in bodies[10:13]] + [bodies[13]],
    }
    corpus = [
        (None, text, None, host)
        for host in pages_by_host
        for text in pages_by_host[host]
    ]
    corpus += corpus[4:7] + [(*row, None, "odd") for row in edge_case_rows()]
    thresholds = BoilerplateThresholds(max_documents=3, max_share=0.5, min_documents=3)
    actual = with_boilerplate(documents(spark, corpus), thresholds).collect()

    assert len(actual) == len(corpus)
    assert_extra_columns_preserved(actual)
    assert {row.clean_text: row[-4:-1] for row in actual if row.boilerplate_lines} == {
        f"{bodies[0]}\n": ([2], 8, False),
        bodies[1]: ([0, 2], 8, False),
        "two words": ([1], 2, True),
        "three more words": ([1], 3, False),
        **dict.fromkeys(bodies[10:13], ([0], 8, False)),
    }
    for row in (row for row in actual if not row.boilerplate_lines):
        num_words = len(split_words(row.text))
        assert (row.words_left, row.depleted, row.clean_text) == (
            num_words,
            not num_words,
            row.text or "",
        )


def test_quality_verdicts_match_sql_on_sample_data(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(str(data_dir / "sf0.01" / "documents.parquet")).create_view(
        "documents"
    )
    actual_df = quality_verdicts(spark, data_dir / "sf0.01")
    expected = conn.sql(QUALITY_VERDICTS_SQL)
    assert actual_df.columns == expected.columns
    assert_same_rows(rows(actual_df), expected.fetchall())
