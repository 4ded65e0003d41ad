"""Test for task skew on synthetic hot keys: sources, lines, passages, chats and duplicate groups."""

import pytest
from pyspark.sql.functions import col, expr, floor, lit, when

from shelfpulse.llm import queries
from shelfpulse.llm.chat_audit import compute_chat_digests
from shelfpulse.llm.chat_format import format_chats
from shelfpulse.llm.repeated_passages import with_repeated_passages
from tests.llm.corpus import generate_text, write_corpus
from tests.support import CLUSTER_LIKE_CONF, SMALL_SCALE_SKEW_CONF, session_settings

# The 256 partial results of a salted key end up in one task, so use enough rows to outweigh them.
NUM_ROWS = 9000


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory) -> str:
    """Write a skewed corpus: a third of the texts are identical, another third share a long line."""
    duplicate_text = generate_text(-1, 100)
    passage = generate_text(-2, 80)

    def make_document(doc_id: int) -> tuple:
        texts = [
            duplicate_text,
            f"{generate_text(doc_id, 10)}\n{passage}",
            generate_text(doc_id, 100),
        ]
        return (
            doc_id,
            texts[doc_id % 3],
            "xx",
            "hot" if doc_id < NUM_ROWS / 3 else f"host{doc_id % 97}",
        )

    docs = [make_document(doc_id) for doc_id in range(NUM_ROWS)]
    return write_corpus(tmp_path_factory.mktemp("lopsided"), docs, [(1, passage)])


def passages_in_miniature(spark, tables: str):
    return with_repeated_passages(
        queries.read_corpus_table(spark, tables), max_anchor_bytes=20_000
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.quality_verdicts,
        queries.training_batches,
        queries.benchmark_leaks,
        passages_in_miniature,
    ],
)
def test_hot_keys_do_not_cause_task_skew(spark, lopsided, shuffles, query):
    with session_settings(spark, CLUSTER_LIKE_CONF | SMALL_SCALE_SKEW_CONF):
        assert len(query(spark, lopsided).collect()) == NUM_ROWS
    assert_no_task_skew(shuffles())


@pytest.mark.parametrize("hot_text", ["string(id)", "'again'"])
def test_hot_conversation_without_turn_numbers_does_not_cause_task_skew(
    spark, shuffles, hot_text
):
    is_hot = col("id") % 3 == 0
    turns_df = spark.range(NUM_ROWS, numPartitions=16).select(
        when(is_hot, -1).otherwise(floor(col("id") / 3)).alias("conv_id"),
        when(~is_hot, col("id")).alias("turn"),
        lit("user").alias("role"),
        when(is_hot, expr(hot_text)).otherwise("Hi").alias("text"),
    )
    with session_settings(spark, CLUSTER_LIKE_CONF | SMALL_SCALE_SKEW_CONF):
        assert (
            sum(
                row.n_turns
                for row in compute_chat_digests(format_chats(turns_df)).collect()
            )
            == NUM_ROWS
        )
    assert_no_task_skew(shuffles())


def assert_no_task_skew(stages: list[list[int]]) -> None:
    large_stages = [task_rows for task_rows in stages if sum(task_rows) > NUM_ROWS / 4]
    assert large_stages
    assert [
        task_rows
        for task_rows in large_stages
        if max(task_rows) >= 0.2 * sum(task_rows)
    ] == []
