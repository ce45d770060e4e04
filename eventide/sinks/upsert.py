"""Keyed upsert output: a log of ``key`` / ``value`` text records where the latest record
per key wins and a NULL value deletes the key (the shape of an upsert topic).

Records are written per batch into ``<path>/batch_id=<n>/`` with overwrite of that
folder only, so replaying a batch rewrites the same records instead of adding copies.
Reading back takes the latest record per key by (batch, sequence) with one aggregation
(``max_by``, partial per task), then drops tombstones and decodes the value.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_TOKEN = "\\N"
# Text is kept exactly: no trimming on either side, NULL as its own token. Text that starts with
# a backslash gets one more, so that no text reads as the token.
_OPTS = {"nullValue": NULL_TOKEN, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def encode(rows: DataFrame, cols: list[str], fmt: str) -> Column:
    """Columns of ``rows`` packed into CSV or JSON text."""
    if fmt == "csv":
        texts = [c for c in cols if rows.schema[c].dataType == StringType()]
        return F.to_csv(F.struct(*[
            F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)).alias(c) if c in texts else F.col(c)
            for c in cols]), _OPTS)
    if fmt == "json":
        return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    raise ValueError(fmt)


def decode(records: DataFrame, schemas: dict[str, str], fmt: str) -> DataFrame:
    """Inverse of ``encode``: the fields of the text columns named in ``schemas``, by their DDL schemas."""
    if fmt == "json":
        return records.select(*[F.from_json(c, ddl).alias(c) for c, ddl in schemas.items()]).select(*[f"{c}.*" for c in schemas])
    fields = [(f"{c}.`{f.name}`", f) for c, ddl in schemas.items() for f in StructType.fromDDL(ddl)]
    return records.select(*[F.from_csv(c, ddl, _OPTS).alias(c) for c, ddl in schemas.items()]).select(*[
        (F.regexp_replace(path, r"^\\", "") if f.dataType == StringType() else F.col(path)).alias(f.name) for path, f in fields])


def upsert_records(rows: DataFrame, keys: list[str], values: list[str], fmt: str = "csv",
                   deleted: Column | None = None, seq: Column | None = None) -> DataFrame:
    """Turn result rows (or change rows) into upsert records ``key, value, _seq``.

    ``deleted`` marks rows whose key is removed (value NULL); ``seq`` orders records of one
    key within a batch (later wins).
    """
    value = encode(rows, values, fmt)
    if deleted is not None:
        value = F.when(~deleted, value)
    return rows.select(encode(rows, keys, fmt).alias("key"), value.alias("value"),
                       (seq if seq is not None else F.lit(0)).cast("long").alias("_seq"))


def write_batch(records: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of upsert records; rewriting the same batch replaces it."""
    (records.write.mode("overwrite").format("parquet")
     .save(os.path.join(path, f"batch_id={batch_id}")))


def read_table(spark: SparkSession, path: str, key_schema: str, value_schema: str, fmt: str = "csv",
               order: str = "batch", before_batch: int | None = None) -> DataFrame:
    """The keyed table an upsert log stands for: latest value per key, deletes applied.

    ``order="batch"`` takes the record of the latest batch (then ``_seq``); ``order="seq"``
    takes the highest ``_seq`` whatever the batch, for logs whose ``_seq`` is a global
    position (e.g. a change log's lsn), so a late redelivered old change cannot win.
    ``before_batch`` reads the table as it stood before that batch.
    """
    jp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not jp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jp):
        # Nothing was ever written: the keyed table is empty.
        return spark.createDataFrame([], f"{key_schema}, {value_schema}")
    log = spark.read.schema("key string, value string, _seq long, batch_id long").parquet(path)
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    pos = F.struct("batch_id", "_seq") if order == "batch" else F.struct("_seq", "batch_id")
    last = log.groupBy("key").agg(F.max_by(F.col("value"), pos).alias("value"))
    return decode(last.where(F.col("value").isNotNull()), {"key": key_schema, "value": value_schema}, fmt)
