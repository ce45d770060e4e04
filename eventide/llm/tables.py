"""Stored intermediate tables and joins that keep whole rows in place."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import shared_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"

# A table of at most this many narrow rows (some ten MB) may be sent to every executor.
BROADCAST_ROWS = 200_000


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once into the shared folder and read it back.

    The copy outlives lost executors, and row numbers in it no longer change.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(table: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``BROADCAST_ROWS`` rows.

    A larger one is left to an ordinary shuffled join.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def packed(docs: DataFrame, *parts: Column) -> DataFrame:
    """All of a row's columns in the one column ``row``, beside ``parts``.

    Names of extra columns then can't clash with those an operator adds.
    """
    return docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), *parts)


def beside(columns: list[str], **results: Column) -> list[Column]:
    """The packed input columns followed by ``results``; a result replaces an input of its name."""
    taken = {name.lower() for name in results}
    kept = [F.col(f"row.`{c}`") for c in columns if c.lower() not in taken]
    return kept + [column.alias(name) for name, column in results.items()]


def without(rows: DataFrame, dropped: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` is not in the stored one-column table ``dropped``."""
    return rows.join(sized(dropped), column, "left_anti")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def drawn(rows: DataFrame, key: str, bound: int, seed: int = 0) -> DataFrame:
    """At most ``bound`` rows, the same ones each time: those with the smallest seeded hash of ``key``."""
    return rows.orderBy(F.xxhash64(F.lit(seed), rows[key]), key).limit(bound)


def thinned(rows: DataFrame, key: str, bound: int, seed: int = 0) -> DataFrame:
    """About twice ``bound`` of the rows, or all if there are fewer: those that ``drawn`` looks at first.

    ``drawn`` sends up to ``bound`` rows of every split to one task. Where rows hold whole texts,
    thin them out before, so that this task's share doesn't grow with the number of splits.
    """
    share = min(1.0, 2 * bound / max(rows.count(), 1))
    return rows.where(F.xxhash64(F.lit(seed), rows[key]) <= min(int(share * 2**64) - 2**63, 2**63 - 1))
