"""User-defined aggregates over Arrow tables whose states can be kept, and price candles.

Rows are folded into one state per group and task before the shuffle; states are merged after
it. Since a state merges with any other, it can also wait for the next batch of a stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class ArrowAggregate:
    """An aggregate with ``inputs`` (columns), a ``state`` schema, and the two steps."""

    inputs: list[str]
    state: str

    def start(self, rows: pa.Table) -> pa.Table:
        """Each row as a state of its own."""
        raise NotImplementedError

    def merge(self, states: pa.Table, keys: list[str]) -> pa.Table:
        """One state per group of ``keys``."""
        raise NotImplementedError


def _schema(df: DataFrame, keys: list[str], aggregate: ArrowAggregate) -> StructType:
    return StructType([*[df.schema[k] for k in keys], *StructType.fromDDL(aggregate.state)])


def partial_states(df: DataFrame, keys: list[str], aggregate: ArrowAggregate) -> DataFrame:
    """States of the rows of each task, one per group."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far = None
        for batch in batches:
            state = aggregate.merge(aggregate.start(pa.Table.from_batches([batch])), keys)
            so_far = state if so_far is None else aggregate.merge(pa.concat_tables([so_far, state]), keys)
        if so_far is not None:
            yield from so_far.to_batches()

    return df.select(*keys, *aggregate.inputs).mapInArrow(fold, _schema(df, keys, aggregate))


def merged_states(states: DataFrame, keys: list[str], aggregate: ArrowAggregate) -> DataFrame:
    """One state per group from any number of them."""
    return states.groupBy(*keys).applyInArrow(lambda table: aggregate.merge(table, keys), _schema(states, keys, aggregate))


class Candles(ArrowAggregate):
    """First, highest, lowest and last price, the exact sum and the number of orders.

    The first order is the one with the smallest (``at``, ``id``), the last the one with the
    largest. ``exact`` and ``rest`` are the price as ``functions.exact`` splits it for sums.
    """

    inputs = ["at", "id", "price", "exact", "rest"]
    state = ("open_at bigint, open_id bigint, open_price double, close_at bigint, close_id bigint, close_price double, "
             "high_price double, low_price double, exact decimal(38,18), rest double, orders bigint")

    def start(self, rows):
        one = pa.array([1] * rows.num_rows, pa.int64())
        price = rows["price"]
        end = {"at": rows["at"], "id": rows["id"], "price": price}
        keys = {name: rows[name] for name in rows.column_names if name not in self.inputs}
        return pa.table({**keys, **{f"open_{k}": v for k, v in end.items()}, **{f"close_{k}": v for k, v in end.items()},
                         "high_price": price, "low_price": price, "exact": rows["exact"], "rest": rows["rest"], "orders": one})

    def merge(self, states, keys):
        def ends(side: str, how: str) -> pa.Table:
            names = [f"{side}_{part}" for part in ("at", "id", "price")]
            rows = states.sort_by([(names[0], "ascending"), (names[1], "ascending")])
            found = rows.group_by(keys, use_threads=False).aggregate([(name, how) for name in names])
            # Groups come in one order on both sides.
            return found.sort_by([(k, "ascending") for k in keys])

        first, last = ends("open", "first"), ends("close", "last")
        sums = {"high_price": "max", "low_price": "min", "exact": "sum", "rest": "sum", "orders": "sum"}
        rest = states.group_by(keys, use_threads=False).aggregate(list(sums.items())).sort_by([(k, "ascending") for k in keys])
        columns = {k: first[k] for k in keys}
        columns |= {f"open_{part}": first[f"open_{part}_first"] for part in ("at", "id", "price")}
        columns |= {f"close_{part}": last[f"close_{part}_last"] for part in ("at", "id", "price")}
        columns |= {name: rest[f"{name}_{how}"].cast(states.schema.field(name).type) for name, how in sums.items()}
        return pa.table(columns)
