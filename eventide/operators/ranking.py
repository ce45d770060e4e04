"""Top-N per group.

Written as ``row_number`` over a partitioned window plus a rank filter, which Catalyst
turns into a partial ``WindowGroupLimit`` before the shuffle: each map task forwards only
its own top N rows per group, so a group holding a large share of the rows (e.g. one of
two genders) still ships just N rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rn") -> DataFrame:
    """Rows ranked 1..n per group by ``order`` (which must break ties), with the rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
