"""Top-N per group kept current over an append-only stream, with its change log.

Rows are only ever added, so the current top N of a group can only be displaced by new
rows: the N rows held per group are all the state needed. Each micro-batch

1. ranks its own rows per group (partial top-N, which Spark limits before the shuffle),
2. merges them with the stored top N of the previous batch and ranks again,
3. stores the new top N under its batch id and emits the rank changes
   (+I, -U/+U, -D keyed by group and rank).

State and changes are written per batch id with overwrite, so a replayed batch reproduces
the same files; the state of batch n is read from the latest stored batch before n.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.ranking import top_n
from eventide.streaming.loads import stored_batch_ids


def rank_changes(prev: DataFrame, new: DataFrame, group: list[str], identity: list[str],
                 values: list[str]) -> DataFrame:
    """Change rows between two ranked tables keyed by (group, rn)."""
    p = prev.select(*[F.col(c).alias("p_" + c) for c in group + ["rn"] + values], F.lit(True).alias("p_has"))
    n = new.select(*[F.col(c).alias("n_" + c) for c in group + ["rn"] + values], F.lit(True).alias("n_has"))
    cond = [F.col("p_" + c).eqNullSafe(F.col("n_" + c)) for c in group + ["rn"]]
    j = p.join(n, _all(cond), "full")
    same = _all([F.col("p_" + c).eqNullSafe(F.col("n_" + c)) for c in identity])

    def row(prefix: str, op: str) -> Column:
        return F.struct(F.lit(op).alias("_op"), *[F.col(prefix + c).alias(c) for c in group + ["rn"] + values])

    changes = (F.when(F.col("p_has") & F.col("n_has") & ~same, F.array(row("p_", "-U"), row("n_", "+U")))
               .when(F.col("n_has") & F.col("p_has").isNull(), F.array(row("n_", "+I")))
               .when(F.col("p_has") & F.col("n_has").isNull(), F.array(row("p_", "-D"))))
    return j.select(F.explode(changes).alias("c")).select("c.*")


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def start_top_n_stream(rows: DataFrame, group: list[str], order: list[Column], n: int, columns: list[str],
                       identity: list[str], state_path: str, changes_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the top ``n`` rows per group of an append-only stream; write state and changes.

    ``columns`` are the row columns kept (group columns included); ``identity`` tells two
    rows apart (a rank whose row identity changes gets -U/+U).
    """
    values = [c for c in columns if c not in group]

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [b for b in stored_batch_ids(spark, state_path) if b < batch_id]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.select(*columns).schema.fields)
        if earlier:
            prev = spark.read.parquet(os.path.join(state_path, f"batch_id={earlier[-1]}"))
        else:
            prev = spark.createDataFrame([], schema + ", rn int")
        local = top_n(batch.select(*columns), group, order, n).drop("rn")
        ranked = top_n(local.unionByName(prev.drop("rn")), group, order, n)
        ranked.write.mode("overwrite").parquet(os.path.join(state_path, f"batch_id={batch_id}"))
        new = spark.read.parquet(os.path.join(state_path, f"batch_id={batch_id}"))
        (rank_changes(prev, new, group, identity, values).withColumn("_seq", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(os.path.join(changes_path, f"batch_id={batch_id}")))

    w = rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_top_n(spark: SparkSession, state_path: str) -> DataFrame:
    """The latest stored top-N table."""
    batches = stored_batch_ids(spark, state_path)
    return spark.read.parquet(os.path.join(state_path, f"batch_id={batches[-1]}"))
