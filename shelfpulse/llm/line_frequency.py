"""Boilerplate removal: drop lines common to many documents of a host, such as menus and footers.

Lines are compared by hash after normalization: lowercasing, replacing every digit with 0 and
collapsing whitespace. Only hashes and word counts are shuffled, and counts are partially aggregated
within each task first, so neither a very large host nor a very common line causes task skew.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    make_valid_utf8,
    posexplode,
    sort_array,
    xxhash64,
)

from shelfpulse.functions.columns import coalesce_zero
from shelfpulse.llm.documents import document_key, join_results
from shelfpulse.llm.ragged import Ragged, lists, records
from shelfpulse.llm.steps import CheckpointFn, checkpoint_to_parquet, workspace
from shelfpulse.llm.texts import hash_ranges, split_words, make_text_udf

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")


class BoilerplateThresholds(NamedTuple):
    """Thresholds for flagging lines as boilerplate and documents as depleted.

    A line is removed if it appears in more than ``max_documents`` of a host's documents. To cover
    small hosts, it is also removed if it appears in more than ``max_share`` of them and in at least
    ``min_documents``. ``min_words_left`` is the fraction of its words that a document must retain.
    """

    max_documents: int = 20
    max_share: float = 0.5
    min_documents: int = 4
    min_words_left: float = 0.5


def with_boilerplate(
    docs: DataFrame,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Add boilerplate_lines (zero-based line numbers), words_left, depleted and clean_text.

    Text is split on line feeds, and lines without words are always kept. A document counts once
    toward a line's frequency, even if the line repeats or the row is duplicated. Ids may be null or
    duplicated, and all rows with a null host are treated as one host. A null or empty text has no
    words left, so it is flagged as depleted and its clean_text is empty.
    """
    profile_udf = make_text_udf(
        _profile_lines, "array<struct<line: bigint, words: int>>"
    )
    profiles_df = docs.select(
        document_key(host_col),
        xxhash64(host_col).alias("host"),
        profile_udf(make_valid_utf8("text")).alias("lines"),
    )
    total_words = aggregate(
        "lines.words", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    words_left = col("words") - coalesce_zero("lost")
    with workspace(docs.sparkSession) as save:
        deduped_df = save(profiles_df.dropDuplicates(["key"]))
        boilerplate_df = (
            deduped_df.select(
                "key", "host", posexplode("lines").alias("number", "entry")
            )
            .select("key", "host", "number", "entry.*")
            .join(
                _find_frequent_lines(deduped_df, thresholds, save),
                ["host", "line"],
                "left_semi",
            )
            .groupBy("key")
            .agg(collect_list("number").alias("numbers"), F.sum("words").alias("lost"))
        )
        results_df = checkpoint_to_parquet(
            deduped_df.select("key", total_words.alias("words"))
            .join(boilerplate_df, "key", "left")
            .select(
                "key",
                sort_array(coalesce("numbers", array())).alias("boilerplate_lines"),
                words_left.alias("words_left"),
                (
                    (words_left == 0)
                    | (words_left < thresholds.min_words_left * col("words"))
                ).alias("depleted"),
            )
        )
    remove_lines_udf = make_text_udf(_remove_lines, "string")
    return join_results(docs, results_df, host_col).withColumn(
        "clean_text", remove_lines_udf(make_valid_utf8("text"), "boilerplate_lines")
    )


def _find_frequent_lines(
    profiles_df: DataFrame, thresholds: BoilerplateThresholds, save: CheckpointFn
) -> DataFrame:
    nonblank_hashes = F.filter("lines", lambda entry: entry["words"] > 0)["line"]
    doc_count = col("count")
    candidates_df = (
        profiles_df.select(
            "host", explode(array_distinct(nonblank_hashes)).alias("line")
        )
        .groupBy("host", "line")
        .count()
        .filter(
            (doc_count >= thresholds.min_documents)
            | (doc_count > thresholds.max_documents)
        )
    )
    host_sizes_df = save(profiles_df.groupBy("host").agg(count("*").alias("size")))
    limit = least(lit(thresholds.max_documents), thresholds.max_share * col("size"))
    return save(
        candidates_df.join(host_sizes_df, "host")
        .filter(doc_count > limit)
        .select("host", "line")
    )


def _profile_lines(texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(pc.utf8_lower(texts), "\n")
    words = split_words(lines.values)
    collapsed = Ragged.from_arrow(pc.binary_join(words, " "))
    normalized = np.frombuffer(
        collapsed.values.tobytes().translate(_DIGITS_TO_ZERO), np.uint8
    )
    hashes = hash_ranges(normalized, collapsed.offsets[:-1], collapsed.offsets[1:])
    entries = records(line=hashes.view(np.int64), words=words.value_lengths())
    return lists(entries, lines.offsets.to_numpy())


def _remove_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    cleaned = [
        "\n".join(line for i, line in enumerate(text.split("\n")) if i not in excluded)
        for text, excluded in zip(texts.to_pylist(), map(set, numbers.to_pylist()))
    ]
    return pa.array(cleaned, pa.string())
