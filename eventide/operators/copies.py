"""Drop exact copies of rows without holding much of a table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task compares; larger tables get more tasks.
TASK_ROWS = 200_000


def drop_copies(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one of all equal rows. Copies share ``keys``, by which the rows are dealt out.

    A hash aggregate keeps all rows of its task in memory, since few are copies. So rows are
    dealt out before it runs, not aggregated as they are read, and tasks don't grow with the table.
    """
    if rows.isStreaming:
        return rows.dropDuplicates()
    parts = rows.count() // TASK_ROWS + 1
    # Where their number isn't given, Spark joins partitions by their compressed size, which can
    # put many times TASK_ROWS into one task. Only rows that fit one task are left to that.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    dealt = rows.repartition(max(parts, cores), *keys) if parts > 1 else rows.repartition(*keys)
    return dealt.dropDuplicates()
