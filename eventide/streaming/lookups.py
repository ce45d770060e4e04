"""Lookups in a table that another stream keeps changing.

Both streams are read as one, in arrival order. Each lookup sees the table as it stands when the
row arrives: the last change of its id before it in the same batch, else the stored table as the
earlier batches left it. Later changes never revise a result. Changes are stored per batch, the
last one of each id, so a batch adds only what it changed, and a replayed batch replaces its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.running import running_aggregate
from eventide.streaming.loads import batch_folder_writer

CHANGES = "id bigint, change struct<gender:string>, recv_seq bigint, batch_id bigint"


def students_before(students: DataFrame, changes: str, batch_id: int) -> DataFrame:
    """The student table as the batches before ``batch_id`` left it; an unknown id was added without a name."""
    log = students.sparkSession.read.schema(CHANGES).parquet(changes).where(F.col("batch_id") < batch_id)
    last = log.groupBy("id").agg(F.max_by("change", F.struct("batch_id", "recv_seq")).alias("change"))
    gender = F.when(F.col("change").isNotNull(), F.col("change.gender")).otherwise(F.col("gender"))
    return students.select("id", "name", "gender").join(last, "id", "full").select("id", "name", gender.alias("gender"))


def start_live_lookup(names: DataFrame, genders: DataFrame, students: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Look up each row of the stream ``names`` among the students that the stream ``genders`` changes.

    A change sets the student's gender, also to NULL, or adds a student without a name. Rows
    arrive by micro-batch, then ``recv_seq``, changes first. Rows with a NULL id change and find nothing.
    """
    found, changes = os.path.join(target, "found"), os.path.join(target, "changes")
    arrivals = genders.select("recv_seq", "id", F.lit(0).alias("side"), F.struct("gender").alias("change"), F.lit(None).cast("string").alias("feed_name"))
    lookups = names.select("recv_seq", "id", F.lit(1).alias("side"), F.lit(None).cast("struct<gender:string>").alias("change"), F.col("name").alias("feed_name"))

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = running_aggregate(batch.where("id IS NOT NULL"), [(F.col("change"), "last", "latest")], [F.col("recv_seq"), F.col("side")], keys=["id"])
        last = rows.where("side = 0").groupBy("id").agg(F.max_by("change", "recv_seq").alias("change"), F.max("recv_seq").alias("recv_seq"))
        batch_folder_writer(changes)(last, batch_id)
        stored = students_before(students, changes, batch_id).withColumn("known", F.lit(True))
        gender = F.when(F.col("latest").isNotNull(), F.col("latest.gender")).otherwise(F.col("gender"))
        met = rows.where("side = 1").join(stored, "id", "left").where("known OR latest IS NOT NULL")
        batch_folder_writer(found)(met.select("recv_seq", "id", "feed_name", "name", gender.alias("gender")), batch_id)

    return (arrivals.unionByName(lookups).writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_lookups(spark: SparkSession, target: str) -> DataFrame:
    """The rows that found a student."""
    return spark.read.parquet(os.path.join(target, "found")).drop("batch_id")
