"""Format conversations as training text with a loss mask, using only native Spark expressions.

The template is::

    <s><|role|>user<|text|>Hi<|more|>Anyone there?<|end|><|role|>assistant<|text|>Yes.<|end|></s>

Adjacent turns with the same role are merged into one message, separated by ``<|more|>`` so the
original turns can be recovered. To prevent control token injection, a backslash is inserted after
the first character of ``<|``, ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``. If backslashes are
already there, one more is added, so escaping is reversible and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    flatten,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from shelfpulse.functions.columns import struct_of
from shelfpulse.llm.steps import checkpoint_to_parquet
from shelfpulse.operators.groups import with_group_totals
from shelfpulse.operators.ordered import with_running_aggregates

SEGMENT_TURNS = 512
MAX_BROADCAST_IDS = 10_000
BEGIN, FINISH = "<s>", "</s>"
ROLE = "<|role|>"
TEXT = "<|text|>"
MORE = "<|more|>"
END = "<|end|>"

_SORT_PREFIX_BYTES = 64
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:\||/?s>|/?INST\]))"
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def format_chats(
    turns: DataFrame, loss_role: str = "assistant", segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Format rows of conv_id, turn, role and text into one row per conversation segment.

    The output columns are conv_id; segment (0-based); the conversation's n_segments; formatted; and
    loss_spans, the 0-based start and length, in code points, of each ``loss_role`` text within
    formatted. Each segment has ``segment_turns`` turns, and the last has the remainder. Most
    conversations fit in one row, while very long ones are split into self-contained segments built
    by separate tasks. Turn numbers are only used for ordering, so gaps or duplicates cannot make a
    segment larger.

    A null text or role is treated as empty. Rows with a null conv_id form one conversation, and
    null turns sort first. Rows with the same turn are all kept, ordered by role and text. Other
    columns are ignored, and empty input produces empty output.
    """
    if segment_turns < 1:
        raise ValueError("segment_turns must be positive")
    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    # Wrap conv_id in a struct to get a null-safe join key.
    keyed_df = turns.select(
        "conv_id",
        struct("conv_id").alias("conversation"),
        struct("turn", *filled_cols).alias("turn"),
    )
    long_conversations = checkpoint_to_parquet(
        keyed_df.groupBy("conversation").count().filter(col("count") > segment_turns)
    )
    if long_conversations.isEmpty():
        return _format_segments(_to_single_segments(keyed_df), loss_role)
    short_df, long_df = _split_short_and_long(keyed_df, long_conversations)
    return _format_segments(
        _to_single_segments(short_df).unionByName(
            _split_into_segments(long_df, segment_turns)
        ),
        loss_role,
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse the role and text of each original turn from the formatted text."""

    def parse_message(message: Column) -> Column:
        role = unescape(substring_index(message, TEXT, 1))
        body = substring_index(substring_index(message, TEXT, -1), END, 1)
        return transform(
            split(body, re.escape(MORE)),
            lambda text: struct_of({"role": role, "text": unescape(text)}),
        )

    messages = F.filter(split(formatted, re.escape(ROLE)), lambda _, index: index > 0)
    return flatten(transform(messages, parse_message))


def extract_loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Concatenate the unescaped text of all loss spans, with no separator."""
    texts = transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span.start + 1, span.length)),
    )
    return array_join(texts, "")


def escape(text: Column | str) -> Column:
    """Escape each control token by inserting a backslash after its first character."""
    return regexp_replace(text, rf"([<\[]){_CONTROL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape(text: Column | str) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, rf"([<\[])\\{_CONTROL_TOKEN_LOOKAHEAD}", "$1")


def _split_short_and_long(
    df: DataFrame, long_conversations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those of short conversations and those of ``long_conversations``.

    The ids of the longest ``MAX_BROADCAST_IDS`` conversations are broadcast to avoid a shuffle. The
    rest may need a shuffle join, but none has a large enough share of the rows to cause skew.
    """

    def split_by_ids(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.join(ids, "conversation", "anti"), df.join(
            ids, "conversation", "semi"
        )

    longest_ids = broadcast(
        checkpoint_to_parquet(
            long_conversations.orderBy(desc("count")).limit(MAX_BROADCAST_IDS)
        )
    )
    unmatched_df, matched_df = split_by_ids(df, longest_ids)
    if long_conversations.count() <= MAX_BROADCAST_IDS:
        return unmatched_df, matched_df
    unmatched_df, remaining_long_df = split_by_ids(unmatched_df, long_conversations)
    return unmatched_df, matched_df.union(remaining_long_df)


def _to_single_segments(df: DataFrame) -> DataFrame:
    """Collect each conversation's turns into a single segment."""
    segment_cols = {
        "segment": lit(0).cast("bigint"),
        "n_segments": lit(1).cast("bigint"),
    }
    return (
        df.groupBy("conv_id")
        .agg(collect_list("turn").alias("turns"))
        .withColumns(segment_cols)
    )


def _split_into_segments(df: DataFrame, size: int) -> DataFrame:
    """Split conversations into segments of ``size`` turns.

    Duplicate rows are shuffled as one row with a count, then expanded within each segment.
    """
    text_prefix = substring(
        col("turn.text").cast("binary"), 1, _SORT_PREFIX_BYTES
    ).alias("opening")
    keyed_df = df.withColumn(
        "place", struct("conv_id", "turn.turn", "turn.role", text_prefix)
    )
    text_window = Window.partitionBy("place").orderBy("turn.text")
    segment_ids = expr(
        f"sequence((beyond - count) div {size}, (beyond - 1) div {size})"
    )
    repeat_count = expr(
        f"least(beyond, (segment + 1) * {size}) - greatest(beyond - count, segment * {size})"
    )
    runs = collect_list(
        struct_of({"turn": col("turn"), "copies": repeat_count.cast("int")})
    )
    turns = flatten(transform(runs, lambda run: array_repeat(run.turn, run.copies)))
    return (
        keyed_df.groupBy("conv_id", "place", "turn")
        .count()
        .join(_compute_turn_offsets(keyed_df), "place")
        .withColumn("beyond", col("offset") + F.sum("count").over(text_window))
        .withColumn("segment", explode(segment_ids))
        .groupBy(
            "conv_id",
            "segment",
            expr(f"(total - 1) div {size} + 1").alias("n_segments"),
        )
        .agg(turns.alias("turns"))
    )


def _compute_turn_offsets(keyed_df: DataFrame) -> DataFrame:
    """Return each sort key's row offset within its conversation and the conversation's row count.

    The sort key (place) holds only a text prefix, which avoids sorting full texts.
    """
    counts = checkpoint_to_parquet(keyed_df.groupBy("conversation", "place").count())
    running_counts = with_running_aggregates(counts, ["place"], {"so_far": "count"})
    global_offset = col("so_far") - col("count")
    totals = with_group_totals(
        running_counts,
        "conversation",
        "so_far",
        {"total": "count"},
        {"first": global_offset},
    )
    return checkpoint_to_parquet(
        totals.select("place", "total", (global_offset - col("first")).alias("offset"))
    )


def _format_segments(segments: DataFrame, loss_role: str) -> DataFrame:
    rendered_turns = transform(
        "pieces", lambda piece: concat(piece.head, piece.body, piece.tail)
    )
    return segments.withColumn(
        "pieces", _pieces(_merge_adjacent_turns(sort_array("turns")))
    ).select(
        "conv_id",
        "segment",
        "n_segments",
        concat(lit(BEGIN), array_join(rendered_turns, ""), lit(FINISH)).alias(
            "formatted"
        ),
        _compute_loss_spans(col("pieces"), loss_role).alias("loss_spans"),
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each with a role and the texts of its adjacent turns."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        new_texts = array(turn.text)
        is_same_role = last_message.role == turn.role
        preceding = when(
            is_same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        texts = when(is_same_role, concat(last_message.texts, new_texts)).otherwise(
            new_texts
        )
        return concat(preceding, array(struct_of({"role": turn.role, "texts": texts})))

    return aggregate(turns, array().cast(_MESSAGES_TYPE), merge_turn)


def _pieces(messages: Column) -> Column:
    """Return each turn's role, escaped text (body) and surrounding control tokens (head, tail)."""

    def build_pieces(message: Column) -> Column:
        header = concat(lit(ROLE), escape(message.role), lit(TEXT))
        return transform(
            message.texts,
            lambda text, index: struct_of(
                {
                    "role": message.role,
                    "head": when(index == 0, header).otherwise(MORE),
                    "body": escape(text),
                    "tail": when(index == F.size(message.texts) - 1, END).otherwise(""),
                }
            ),
        )

    return flatten(transform(messages, build_pieces))


def _compute_loss_spans(pieces: Column, loss_role: str) -> Column:
    def accumulate_spans(state: Column, piece: Column) -> Column:
        start = state.position + F.length(piece.head)
        length = F.length(piece.body)
        updated_spans = concat(
            state.spans, array(struct_of({"start": start, "length": length}))
        )
        return struct_of(
            {
                "position": start + length + F.length(piece.tail),
                "spans": when(piece.role == loss_role, updated_spans).otherwise(
                    state.spans
                ),
            }
        )

    initial_state = struct_of(
        {"position": lit(len(BEGIN)), "spans": array().cast(_SPANS_TYPE)}
    )
    return aggregate(pieces, initial_state, accumulate_spans, lambda state: state.spans)
