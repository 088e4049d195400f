"""Top-k per group without gathering a hot group into one task.

A plain ``row_number()`` over ``partitionBy(group)`` sorts every row of a group
in one task, so a group holding a third of the data (one state, one drone)
becomes the whole job. Here each group is first cut into ``spread`` buckets by a
hash of a column that is unique within the ranked rows; each bucket keeps its
own top k, and the final ranking runs over at most ``k * spread`` candidates
per group. The result is exact: a row in a group's top k is also in its
bucket's top k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPREAD = 64


def top_k_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_col: str | Sequence[str],
    rank_col: str = "rank",
    spread: int = DEFAULT_SPREAD,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, ties broken by ``order`` alone.

    ``order`` must make the ranking total within a group (end it with a unique
    column); ``spread_col`` names the column(s) hashed into buckets.
    """
    if k < 1:
        return rows.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
    spread_cols = [spread_col] if isinstance(spread_col, str) else list(spread_col)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(spread))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        rows.withColumn("_bucket", bucket)
        .withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
        .withColumn(rank_col, F.row_number().over(final).cast("int"))
        .where(F.col(rank_col) <= k)
        .drop("_bucket", "_local_rank")
    )


def top_k(rows: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of a total order, ranked 1..k.

    ``orderBy().limit()`` plans as a distributed take-ordered; only the k
    survivors meet in one task to receive their rank.
    """
    ranked = rows.orderBy(*order).limit(k)
    return ranked.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order)).cast("int")
    )
