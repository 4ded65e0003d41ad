"""Parse counts stored as strings into typed columns, and audit the values that parsing alters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfpulse.functions.columns import evaluate_once, coalesce_zero, struct_of
from shelfpulse.functions.numbers import DecimalText
from shelfpulse.functions.times import parse_window_time
from shelfpulse.operators.scope import Scope

_WINDOW_BOUND_COLUMNS = ("window_start", "window_end")


def parse_counts(raw_counts: DataFrame) -> DataFrame:
    """Parse raw counts, dropping rows with an invalid window start or end.

    view_count is truncated toward zero and defaults to 0 if it is not numeric.
    """
    window_bounds = struct_of(
        {name: parse_window_time(name) for name in _WINDOW_BOUND_COLUMNS}
    )
    count = coalesce_zero(DecimalText("view_count").truncated())
    return (
        raw_counts.withColumns(
            {"edges": evaluate_once(window_bounds), "view_count": count}
        )
        .select(
            "edges.*",
            "product_id",
            "view_count",
            "updated_at",
            lit("hour").alias("grain"),
        )
        .dropna(subset=_WINDOW_BOUND_COLUMNS)
    )


def parse_counts_in_scope(raw_counts: DataFrame, scope: Scope) -> DataFrame:
    """Parse the counts in ``scope``, pushing down a date prefix filter to skip other days."""
    counts = parse_counts(raw_counts)
    if day := scope.day(
        lambda: counts.agg(F.max("window_start").cast("date")).first()[0]
    ):
        counts = parse_counts(
            raw_counts.filter(col("window_start").startswith(day.isoformat()))
        )
    return scope.apply(counts)


def find_invalid_values(raw_counts: DataFrame) -> DataFrame:
    """Return and flag rows that ``parse_counts`` drops or alters, or whose count is negative."""
    start, end = map(parse_window_time, _WINDOW_BOUND_COLUMNS)
    count_text = DecimalText("view_count")
    is_numeric = col("loaded").isNotNull()
    return (
        raw_counts.withColumn("loaded", evaluate_once(count_text.truncated()))
        .select(
            "window_start",
            "product_id",
            "view_count",
            (start.isNull() | end.isNull()).alias("bad_window"),
            (~is_numeric).alias("not_a_number"),
            (is_numeric & count_text.is_fractional()).alias("fractional"),
            (is_numeric & count_text.is_negative()).alias("negative"),
            coalesce_zero("loaded").alias("loaded_count"),
        )
        .filter("bad_window OR not_a_number OR fractional OR negative")
    )
