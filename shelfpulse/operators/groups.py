"""Add group-level aggregates to every row, using salting to handle skewed groups."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

# Each group is salted across this many join keys.
NUM_SALT_BUCKETS = 256

_SALT_COLUMN = "group_lane"


def with_group_totals(
    df: DataFrame,
    group_col: str,
    salt_by: str,
    sums: Mapping[str, Column | str] | None = None,
    minima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add the named sums and minima, computed over all rows with the same non-null ``group_col``.

    A window or a plain join would send all rows of a hot key to one task. Instead, each group is
    salted by hashing ``salt_by``, a column that varies within the group, and only the per-bucket
    partial aggregates are combined. ``df`` is scanned twice.
    """
    aggregates = {name: (F.sum, value) for name, value in (sums or {}).items()}
    aggregates |= {name: (F.min, value) for name, value in (minima or {}).items()}
    salted_df = df.withColumn(
        _SALT_COLUMN, pmod(xxhash64(salt_by), lit(NUM_SALT_BUCKETS))
    )
    group_window = Window.partitionBy(group_col)
    final_aggregates = {
        name: agg_func(name).over(group_window)
        for name, (agg_func, _) in aggregates.items()
    }
    group_totals = (
        salted_df.groupBy(group_col, _SALT_COLUMN)
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        .withColumns(final_aggregates)
    )
    return salted_df.join(group_totals, [group_col, _SALT_COLUMN]).select(
        *df.columns, *aggregates
    )
