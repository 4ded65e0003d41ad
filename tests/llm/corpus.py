"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfpulse.schemas import LONG, STRING, schema
from tests.support import create_arrow_table, create_df

DOCUMENT_SCHEMA = schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
BENCHMARK_ITEM_SCHEMA = schema(item_id=LONG, text=STRING)

# Names of the operators' intermediate columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "document",
    "result",
    "count",
    "spans",
    "kept",
    "root",
    "rank",
    "position",
    "draw",
    "lines",
    "host",
    "token",
    "owner",
    "first",
    "size",
    "carried",
    "ordered_slice",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdeghilmnorstuéß"
) -> str:
    """Generate random words. Texts from different seeds share no long substring."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) pairs with nulls, blanks, special characters, duplicates and a very long text."""
    duplicate_row = (-5, generate_text(-5, 90))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-4, "One"),
        duplicate_row,
        duplicate_row,
        (-6, "Ä b c\x1cd\x00e 😀 <|endoftext|> #*$ it's\r\n\nİ \x85 x"),
        (-6, "another text under the same id"),
        (None, generate_text(-7, 70)),
        (None, None),
        (-8, generate_text(-8, 40_000)),
    ]


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text, ...) rows and add the conflicting columns."""
    return (
        create_df(spark, rows, DOCUMENT_SCHEMA)
        .coalesce(3)
        .select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
    )


def assert_extra_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def write_corpus(output_dir: Path, docs: list[tuple], items: list[tuple]) -> str:
    """Write the documents and benchmark tables as Parquet and return the directory path."""
    pq.write_table(
        create_arrow_table(docs, DOCUMENT_SCHEMA), output_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table(items, BENCHMARK_ITEM_SCHEMA),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)
