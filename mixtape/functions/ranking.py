"""Top-k per group.

A row number over a window, filtered by a literal bound. Spark plans this as a
`WindowGroupLimit`, which keeps only the first k rows of each group inside every
map task before the shuffle, so a hot group ships at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first k rows of each group by `order`; number them 1..k in `rank_col` (int)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= F.lit(int(k)))


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows overall, numbered 1..k.

    The limit runs first (a bounded `TakeOrderedAndProject`), so the unpartitioned
    window only sees k rows.
    """
    head = df.orderBy(*order).limit(int(k))
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
