"""Follow a change log as a stream and give the change rows of a ranking, record by record.

The log must arrive in order of its positions, in batches of any size. A batch stores the last
image of every row it changes and the totals of all groups after it; the next batch starts from
these and reads only the images of rows that it changes itself. Copies of earlier records are
left out by position. A batch that is replayed starts from the same state and replaces its own
files, so a restart neither loses nor repeats change rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.replay import TOTALS, ranking_changes, row_deltas, row_images, total_versions
from eventide.session import cut_lineage
from eventide.streaming.loads import stored_batch_ids


def start_ranking_changes(changes: DataFrame, key: str, keys: list[str], value: str, wanted: Column, columns: dict[str, Column],
                          order: list[Column], n: int, target: str, checkpoint: str) -> StreamingQuery:
    """Rank the groups of ``keys`` within the first of them by the total of ``value``.

    Rows for which ``wanted`` (over the column ``row``) is not true are left out. ``columns``
    are added to each group's totals; they are what ``order`` ranks by and what is returned.
    """
    images, totals, out = (os.path.join(target, name) for name in ("images", "totals", "changes"))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"batch_id={batch_id}"
        earlier = [b for b in stored_batch_ids(spark, totals) if b < batch_id]
        fresh, held, carried, last = row_images(batch, key), None, None, None
        if earlier:
            stored = spark.read.parquet(images).where(F.col("batch_id") < batch_id).drop("batch_id")
            last = stored.agg(F.max("lsn")).first()[0]
            carried = spark.read.parquet(os.path.join(totals, f"batch_id={earlier[-1]}"))
        if last is not None:
            fresh = fresh.where(F.col("lsn") > last)
            held = _latest(stored.join(fresh.select("_key").distinct(), "_key", "left_semi").select(*fresh.columns))
        _latest(fresh).write.mode("overwrite").parquet(os.path.join(images, folder))
        versions = cut_lineage(total_versions(row_deltas(fresh, held).where(wanted), keys, value, carried), "versions")
        (versions.where("next_lsn IS NULL AND cnt > 0").select(*keys, "lsn", *TOTALS)
         .write.mode("overwrite").parquet(os.path.join(totals, folder)))
        times = batch.groupBy(F.col("lsn").alias("_seq")).agg(F.max("op_ts").alias("op_ts"))
        moved = ranking_changes(versions.withColumns(columns), keys[0], list(columns), order, n, after=last)
        moved.join(times, "_seq").write.mode("overwrite").parquet(os.path.join(out, folder))

    return changes.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _latest(images: DataFrame) -> DataFrame:
    rows = images.groupBy("_key").agg(F.max_by(F.struct("lsn", "_alive", "_img"), "lsn").alias("r"))
    return rows.select("r.lsn", "_key", "r._alive", "r._img")


def read_ranking_changes(spark: SparkSession, target: str) -> DataFrame:
    """The change rows so far: _seq, op_ts, _op, the group, rn and the ranking's columns."""
    return spark.read.parquet(os.path.join(target, "changes")).drop("batch_id")
