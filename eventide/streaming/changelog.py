"""Aggregates over change logs as streams.

Change rows only ever arrive, so a signed aggregate (``sources.changelog.signed_group_totals``)
runs as an ordinary update-mode streaming aggregation: each micro-batch updates the totals
of the groups its changes touch, and deletes subtract what inserts added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.changelog import change_rows


def signed_rows_stream(changes: DataFrame, fields: list[str]) -> DataFrame:
    """Change rows with their sign from a stream of change records (each lsn once).

    Redelivered records are dropped by lsn; that state grows with the number of distinct
    records (use the RocksDB state store, or a watermark on op_ts to bound it).
    """
    r = change_rows(changes, fields)
    return r.withColumn("_sign", F.when(F.col("_op").startswith("+"), F.lit(1)).otherwise(F.lit(-1)))


def group_totals_stream(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per-group signed totals (rows, non-NULL count, exact sum) in update mode.

    Groups whose row count falls to zero stay in the output with 0 rows; readers drop them.
    """
    v = F.col(value).cast("decimal(38,18)")
    signed = F.when(F.col("_sign") > 0, v).otherwise(-v)
    return rows.groupBy(*keys).agg(
        F.sum("_sign").alias("rows"),
        F.sum(F.when(v.isNotNull(), F.col("_sign")).otherwise(F.lit(0))).alias("nn"),
        F.sum(signed).alias("amt"))
