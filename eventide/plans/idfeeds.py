"""Id-keyed attribute feeds (``gender_feed``, ``name_feed``): latest value per id, joined,
counted and kept in keyed upsert outputs that are read back as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import read_table, run_dir
from eventide.sinks import upsert


def latest_per_id(feed: DataFrame, value: str) -> DataFrame:
    """Current value per non-NULL id: that of its highest recv_seq, even when NULL."""
    return (feed.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max_by(F.col(value), F.col("recv_seq")).alias(value)))


def upsert_round_trip(rows: DataFrame, keys: list[str], values: list[str], key_schema: str,
                      value_schema: str, fmt: str, name: str) -> DataFrame:
    """Write rows as keyed upsert records and read the keyed table back."""
    spark = rows.sparkSession
    path = run_dir(spark, name)
    upsert.write_batch(upsert.upsert_records(rows, keys, values, fmt), path, 0)
    return upsert.read_table(spark, path, key_schema, value_schema, fmt)


def gender_name_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest gender per id left-joined with the latest name per id."""
    g = latest_per_id(read_table(spark, data_dir, "gender_feed"), "gender")
    n = latest_per_id(read_table(spark, data_dir, "name_feed"), "name")
    return g.join(n, "id", "left").select("id", "gender", "name")


def gender_name_upsert_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id-keyed upsert output of the gender/name join, read back as a table."""
    return upsert_round_trip(gender_name_join(spark, data_dir), ["id"], ["gender", "name"],
                             "id bigint", "gender string, name string", "csv", "gender_name_upsert")


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids per non-NULL gender over every feed row (NULL genders dropped, not failed)."""
    g = read_table(spark, data_dir, "gender_feed").where(F.col("gender").isNotNull())
    return g.groupBy("gender").agg(F.count("id").alias("cnt"))


def gender_upsert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-gender counts written to a gender-keyed upsert output and read back."""
    return upsert_round_trip(gender_counts(spark, data_dir), ["gender"], ["cnt"], "gender string",
                             "cnt bigint", "csv", "gender_upsert_count")


# Reference SQL (DuckDB dialect) for the jobs above.
GENDER_NAME_UPSERT_JOIN_SQL = """
WITH g AS (SELECT id, gender FROM gender_feed WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY recv_seq DESC) = 1),
     n AS (SELECT id, name FROM name_feed WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY recv_seq DESC) = 1)
SELECT g.id, g.gender, n.name FROM g LEFT JOIN n ON g.id = n.id
"""

GENDER_UPSERT_COUNT_SQL = """
SELECT gender, count(id) AS cnt FROM gender_feed WHERE gender IS NOT NULL GROUP BY gender
"""
