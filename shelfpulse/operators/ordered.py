"""Distributed row numbers, running aggregates and lag over a global ordering.

A plain window would send a whole table, or a whole skewed group, through one task. Here the rows
are range-partitioned evenly and each partition is processed independently. A summary table with one
row per partition carries the totals across partition boundaries. Its size is bounded by the number
of shuffle partitions, so it can be sorted in one task and broadcast. Range boundaries are sampled,
so the partitioned data is materialized to make sure both passes see the same partitions.

``order`` must always define a total ordering, with no ties.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from shelfpulse.functions.columns import coalesce_zero, struct_of
from shelfpulse.scratch import materialize

_PARTITION_ID_COLUMN = "ordered_slice"


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1."""
    # The generated ids are consecutive within a partition but have gaps between partitions.
    sorted_df = _range_partition(df, order).sortWithinPartitions(*order)
    partitioned = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    offset = (
        coalesce_zero(F.sum(count("*")).over(_preceding_partitions_window()))
        - F.min(output_col)
        + 1
    )
    return _with_partition_carryover(partitioned, offset).select(
        *df.columns, (col(output_col) + col("carried")).alias(output_col)
    )


def with_running_aggregates(
    df: DataFrame,
    order: Sequence[Column | str],
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running sums and maxima through the current row, named by the mapping keys."""
    preceding_partitions = _preceding_partitions_window()
    carryover = col("carried")
    running_window = (
        Window.partitionBy(_PARTITION_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carryover_exprs, running_exprs = {}, {}
    for name, value in (sums or {}).items():
        carryover_exprs[name] = coalesce_zero(
            F.sum(F.sum(value)).over(preceding_partitions)
        )
        running_exprs[name] = carryover[name] + F.sum(value).over(running_window)
    for name, value in (maxima or {}).items():
        carryover_exprs[name] = F.max(F.max(value)).over(preceding_partitions)
        running_exprs[name] = greatest(
            carryover[name], F.max(value).over(running_window)
        )
    partitioned = _repartition_for_window(df, order, struct_of(carryover_exprs))
    return partitioned.withColumns(running_exprs).select(*df.columns, *running_exprs)


def with_previous_row(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order`` columns (null for the first)."""
    sort_key = struct(*order)
    previous_partition_max = lag(F.max(sort_key)).over(
        Window.orderBy(_PARTITION_ID_COLUMN)
    )
    previous_in_partition = lag(sort_key).over(
        Window.partitionBy(_PARTITION_ID_COLUMN).orderBy(*order)
    )
    return _repartition_for_window(df, order, previous_partition_max).select(
        *df.columns, coalesce(previous_in_partition, "carried").alias("previous")
    )


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    return df.repartitionByRange(*order).withColumn(
        _PARTITION_ID_COLUMN, spark_partition_id()
    )


def _repartition_for_window(
    df: DataFrame, order: Sequence[Column | str], carryover_expr: Column
) -> DataFrame:
    """Range-partition the rows, add ``carried`` and assign each range to its own task.

    Repartitions by id because hash partitioning would send several ranges to the same task.
    """
    observation = Observation()
    partitioned = materialize(
        _range_partition(df, order).observe(
            observation, coalesce_zero(F.max(_PARTITION_ID_COLUMN)).alias("last")
        )
    )
    return _with_partition_carryover(partitioned, carryover_expr).repartitionById(
        observation.get["last"] + 1, _PARTITION_ID_COLUMN
    )


def _preceding_partitions_window() -> WindowSpec:
    return Window.orderBy(_PARTITION_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _with_partition_carryover(
    partitioned: DataFrame, carryover_expr: Column
) -> DataFrame:
    """Add ``carried``, the result of a window function over per-partition aggregates."""
    carryover_df = partitioned.groupBy(_PARTITION_ID_COLUMN).agg(
        carryover_expr.alias("carried")
    )
    return partitioned.join(broadcast(carryover_df), _PARTITION_ID_COLUMN)
