"""Top-N rankings. All rankings sort by descending score and break ties by ascending id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, count_if, desc

TOP_N = 8


def ranking_order(score_col: str, id_col: str = "product_id") -> list[Column]:
    """Return the sort order shared by all rankings: score descending, then id ascending."""
    return [desc(score_col), asc(id_col)]


def top(
    df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task keeps ``n``, avoiding a global sort."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).withColumn(rank_col, row_number.cast("long"))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Filtering directly on ``row_number`` lets Spark limit every group to ``n`` rows per task before
    the shuffle, so even a heavily skewed group shuffles little data.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return (
        df.withColumn(rank_col, row_number)
        .filter(col(rank_col) <= n)
        .withColumn(rank_col, col(rank_col).cast("long"))
    )


def rank_selected_products(
    selected_products: DataFrame,
    all_products: DataFrame,
    group_col: str,
    score_col: str,
) -> DataFrame:
    """Rank the selected products among all products in their group.

    Returns the group column, product_id and place. The rank is one plus the number of products
    that rank higher. Those are counted in parallel, so no group is sorted or shuffled.
    ``group_col`` is an hour or a day with a few selected products each, so ``selected_products``
    is bounded by the time range and can be broadcast.
    """
    selected_scores = broadcast(
        selected_products.select(
            group_col, "product_id", col(score_col).alias("own_score")
        )
    )
    all_scores = all_products.select(
        group_col, col("product_id").alias("rival"), score_col
    )
    ranks_higher = (col(score_col) > col("own_score")) | (
        (col(score_col) == col("own_score")) & (col("rival") < col("product_id"))
    )
    return (
        all_scores.join(selected_scores, group_col)
        .groupBy(group_col, "product_id")
        .agg((count_if(ranks_higher) + 1).alias("place"))
    )
