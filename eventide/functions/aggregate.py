"""User-defined aggregates written in pandas, run in two phases like a built-in aggregate.

An aggregate supplies ``partial`` (rows of one batch -> one state row per key),
``combine`` (state rows -> one state row per key) and ``emit`` (final state rows -> output
rows, one or more per key, which makes table-valued aggregates possible). The plan is:

1. ``mapInArrow`` (or ``mapInPandas``): every task folds its own rows into one state row
   per key, vectorised over Arrow batches;
2. a shuffle by key of those state rows only (at most one per key per task);
3. ``applyInPandas``: merge the states of a key and emit its result rows.

So a key holding a large share of the rows never sends its rows to one task; only
bounded partial states travel, as with Spark's partial aggregation of built-ins.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Enough digits that sums of decimal(38, 18) values stay exact, so results do not depend
# on the order rows are folded in.
_EXACT = decimal.Context(prec=80)


class PandasAggregate:
    """Base class; subclasses define the state schema and the three steps."""

    inputs: list[str] = []
    state_schema: str = ""
    output_schema: str = ""

    # Set by aggregates whose partial step works on Arrow tables (no pandas conversion).
    arrow_partial = False

    def partial(self, pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def partial_arrow(self, table: pa.Table, keys: list[str]) -> pa.Table:
        raise NotImplementedError

    def combine(self, states: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def emit(self, states: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError


def _schema_ddl(df: DataFrame, cols: list[str]) -> str:
    st = StructType([df.schema[c] for c in cols])
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in st.fields)


def aggregate_by(df: DataFrame, keys: list[str], agg: PandasAggregate) -> DataFrame:
    """Group ``df`` by ``keys`` and apply ``agg``; a NULL key is a group of its own."""
    inp = df.select(*keys, *agg.inputs)
    key_ddl = _schema_ddl(inp, keys)
    state_ddl = f"{key_ddl}, {agg.state_schema}"
    out_ddl = f"{key_ddl}, {agg.output_schema}"

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [agg.partial(pdf, keys) for pdf in batches if len(pdf)]
        if parts:
            yield _null_keys(agg.combine(pd.concat(parts, ignore_index=True), keys), keys)

    def finish(states: pd.DataFrame) -> pd.DataFrame:
        return _null_keys(agg.emit(agg.combine(states, keys), keys), keys)

    def fold_arrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [agg.partial_arrow(pa.Table.from_batches([b]), keys) for b in batches if b.num_rows]
        if parts:
            yield from agg.partial_arrow_merge(pa.concat_tables(parts), keys).to_batches()

    if agg.arrow_partial:
        partial = inp.mapInArrow(fold_arrow, state_ddl)
    else:
        partial = inp.mapInPandas(fold, state_ddl)
    return partial.groupBy(*keys).applyInPandas(finish, out_ddl)


def _null_keys(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    # pandas groups a NULL key as NaN; hand it back to Spark as NULL.
    for k in keys:
        pdf[k] = pdf[k].astype(object).where(pdf[k].notna(), None)
    return pdf


def _exact_sum(values: pd.Series):
    total = decimal.Decimal(0)
    for v in values:
        if v is not None and v == v:
            total = _EXACT.add(total, v if isinstance(v, decimal.Decimal) else decimal.Decimal(v))
    return total


class MeanAggregate(PandasAggregate):
    """Mean from a running count and sums (NULLs skipped).

    ``column`` has the values that a decimal holds exactly, ``rest`` the others as doubles;
    a row has at most one of them (see ``functions.exact``).
    """

    arrow_partial = True

    def __init__(self, column: str, rest: str, scale: int = 18):
        self.inputs = [column, rest]
        self.column, self.rest = column, rest
        self.state_schema = f"cnt bigint, total decimal(38,{scale}), rest double"
        self.output_schema = "avg double"

    def partial_arrow(self, table, keys):
        # Sums and non-NULL counts per key, computed by Arrow.
        g = table.group_by(keys, use_threads=False).aggregate([(c, how) for c in self.inputs for how in ("sum", "count")])
        total = g[f"{self.column}_sum"].fill_null(pa.scalar(decimal.Decimal(0), g[f"{self.column}_sum"].type))
        count = pc.add(g[f"{self.column}_count"], g[f"{self.rest}_count"])
        return pa.table([*[g[k] for k in keys], count, total, g[f"{self.rest}_sum"].fill_null(0.0)], names=[*keys, "cnt", "total", "rest"])

    def partial_arrow_merge(self, table, keys):
        g = table.group_by(keys, use_threads=False).aggregate([("cnt", "sum"), ("total", "sum"), ("rest", "sum")])
        return pa.table([*[g[k] for k in keys], g["cnt_sum"], g["total_sum"], g["rest_sum"]], names=[*keys, "cnt", "total", "rest"])

    def combine(self, states, keys):
        g = states.groupby(keys, dropna=False, sort=False)
        return g.agg(cnt=("cnt", "sum"), total=("total", _exact_sum), rest=("rest", "sum")).reset_index()

    def emit(self, states, keys):
        out = states[keys].copy()
        out["avg"] = [float(_EXACT.divide(t, c)) + r / c if c else None for t, c, r in zip(states["total"], states["cnt"], states["rest"])]
        return out


class TopTwoAggregate(PandasAggregate):
    """Table-valued aggregate: the highest and second-highest value per group, as rows
    ``(rank_num, value_top)``. Equal values fill both places; NULLs are skipped."""

    def __init__(self, column: str):
        self.inputs = [column]
        self.column = column
        self.state_schema = "top1 double, top2 double"
        self.output_schema = "rank_num int, value_top double"

    @staticmethod
    def _best_two(values) -> tuple:
        vals = sorted((v for v in values if v is not None and v == v), reverse=True)[:2]
        vals += [None] * (2 - len(vals))
        return tuple(vals)

    def partial(self, pdf, keys):
        # Vectorised: sort by value, keep the first two rows of each key, spread into columns.
        d = pdf[[*keys, self.column]].dropna(subset=[self.column])
        d = d.sort_values(self.column, ascending=False, kind="stable")
        d = d.assign(_r=d.groupby(keys, dropna=False, sort=False).cumcount())
        first = d[d["_r"] == 0].drop(columns="_r").rename(columns={self.column: "top1"})
        second = d[d["_r"] == 1].drop(columns="_r").rename(columns={self.column: "top2"})
        return first.merge(second, on=keys, how="left")

    def combine(self, states, keys):
        rows = []
        for key, grp in states.groupby(keys, dropna=False, sort=False):
            key = key if isinstance(key, tuple) else (key,)
            rows.append((*key, *self._best_two(grp["top1"].tolist() + grp["top2"].tolist())))
        return pd.DataFrame(rows, columns=[*keys, "top1", "top2"])

    def emit(self, states, keys):
        rows = []
        for rec in states.itertuples(index=False):
            key = tuple(getattr(rec, k) for k in keys)
            if rec.top1 is not None and rec.top1 == rec.top1:
                rows.append((*key, 1, rec.top1))
            if rec.top2 is not None and rec.top2 == rec.top2:
                rows.append((*key, 2, rec.top2))
        return pd.DataFrame(rows, columns=[*keys, "rank_num", "value_top"])
