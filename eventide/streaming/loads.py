"""Incremental, restartable loads with Structured Streaming.

Progress lives in the checkpoint folder: a restarted query resumes after the last
committed micro-batch, and a micro-batch that was started but not committed is replayed
with the same batch id. Each batch is written under ``batch_id=<n>`` with overwrite of
that folder only, so a replay replaces its own output: nothing is lost or repeated.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.lines import spend
from eventide.sources.topic import once_per_record


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed Parquet table ``<data_dir>/<name>.parquet`` (one file or a folder of files)
    read as a file stream: new files appearing there are picked up by later batches."""
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def batch_folder_writer(target: str, fmt: str = "parquet"):
    """``foreachBatch`` function writing each micro-batch to its own folder (idempotent)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(os.path.join(target, f"batch_id={batch_id}"))
    return write


def stored_batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the ``batch_id=<n>`` folders under ``path`` (folder names only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(p)
                  if st.getPath().getName().startswith("batch_id="))


def start_load(rows: DataFrame, target: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Start a checkpointed load of a streaming DataFrame into ``target``."""
    w = rows.writeStream.foreachBatch(batch_folder_writer(target)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
    return w.start()


def load_one_batch(rows: DataFrame, target: str, checkpoint: str) -> None:
    """Start a load, stop it after its first micro-batch, and leave the rest to the next start."""
    query = start_load(rows, target, checkpoint, available_now=False, processing_time="1 day")
    while query.isActive and query.lastProgress is None:
        time.sleep(0.1)
    query.stop()
    if query.exception():
        raise query.exception()


def resumable_spend_load(spark: SparkSession, data_dir: str, target: str, checkpoint: str) -> None:
    """Load parsed spend lines (recv_seq, userid, order_amount, dt, hour) until caught up."""
    rows = spend(table_stream(spark, data_dir, "spend_lines")).select(
        "recv_seq", "userid", "order_amount", "dt", "hour")
    start_load(rows, target, checkpoint).awaitTermination()


def raw_topic_values(envelope_stream: DataFrame) -> DataFrame:
    """Topic values as text with position and record time, once per record.

    On a live topic use ``spark.readStream.format("kafka")`` with
    ``startingOffsets=earliest``: the first run starts at the earliest offset and every
    later run at the offsets committed in the checkpoint.
    """
    e = envelope_stream.select("topic", "partition", "offset", F.col("timestamp").alias("rec_ts"),
                               F.col("value").cast("string").alias("value_text"))
    return e


def load_raw_page_values(spark: SparkSession, data_dir: str, target: str, checkpoint: str) -> None:
    """Copy page-event values as text into ``target`` until caught up (restartable)."""
    start_load(raw_topic_values(table_stream(spark, data_dir, "page_events")), target, checkpoint).awaitTermination()


def read_raw_page_values(spark: SparkSession, target: str) -> DataFrame:
    """The loaded values, one row per distinct record (redelivered copies counted once)."""
    # Without the batch column, a copy that a later batch delivered again is equal to the first.
    loaded = spark.read.parquet(target).select("topic", "partition", "offset", "rec_ts", "value_text")
    return once_per_record(loaded).drop("topic")
