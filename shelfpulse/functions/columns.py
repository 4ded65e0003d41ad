"""General-purpose column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    explode,
    expr,
    lit,
    min_by,
    named_struct,
    struct,
    try_divide,
)


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row, regardless of downstream filters.

    Spark inlines a projected expression into every filter on its result, but does not push those
    filters past a generator. Like any generator, this cannot be nested in another expression.
    """
    return explode(array(expression))


def leader(value: Column, score: str, tiebreaker: str) -> Column:
    """Aggregate to the ``value`` with the highest integer ``score``, then lowest ``tiebreaker``."""
    # Bitwise NOT reverses the sort order like negation, but cannot overflow.
    return min_by(value, struct(bitwise_not(score), tiebreaker))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator)


def struct_of(columns: Mapping[str, Column]) -> Column:
    """Build a struct from a mapping of field names to columns."""
    return named_struct(
        *(arg for name in columns for arg in (lit(name), columns[name]))
    )


def sum_if(condition: str, value: str = "1") -> Column:
    """Sum ``value`` over the rows matching ``condition``. All other rows contribute 0."""
    return expr(f"sum(if({condition}, {value}, 0))")


def count_by_value(
    column: str, values: Iterable[str], weight: str = "1"
) -> list[Column]:
    """Return an optionally weighted count of matching rows for each value, aliased to that value."""
    return [sum_if(f"{column} = '{value}'", weight).alias(value) for value in values]


def coalesce_zero(column: Column | str) -> Column:
    """Replace a null count, such as one from an outer join or an empty sum, with 0."""
    return coalesce(column, lit(0))
