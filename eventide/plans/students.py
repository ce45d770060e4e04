"""Student jobs: lookup join of a feed against the student table, CSV round trip with a
custom quote, comment lines and a null token, and a SQL-registered scalar function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import read_table, run_dir
from eventide.streaming.loads import table_stream
from eventide.streaming.lookups import read_lookups, start_live_lookup

STUDENT_SCHEMA = "id bigint, name string, gender string"
CSV_QUOTE = "|"
CSV_NULL = "AA"


def _students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_dim")


def lookup_join(probe: DataFrame, dimension: DataFrame, key: str = "id") -> DataFrame:
    """Inner join of a (batch or streaming) probe to a static dimension on ``key``.

    The dimension is read as it stands when the job starts; ``streaming.lookups`` looks rows up in
    a table that keeps changing. The planner broadcasts the dimension only when its measured
    size is under the broadcast threshold.
    """
    return probe.where(F.col(key).isNotNull()).join(dimension, key, "inner")


def student_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name-feed row enriched with the student's stored name and gender."""
    feed = read_table(spark, data_dir, "name_feed").select("recv_seq", "id", F.col("name").alias("feed_name"))
    return lookup_join(feed, _students(spark, data_dir)).select("recv_seq", "id", "feed_name", "name", "gender")


def student_lookup_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name-feed row with its student as stored when the row arrived, while the gender feed changes the students."""
    target = run_dir(spark, "student_lookups")
    start_live_lookup(table_stream(spark, data_dir, "name_feed"), table_stream(spark, data_dir, "gender_feed"),
                      _students(spark, data_dir), target, target + "_checkpoint").awaitTermination()
    return read_lookups(spark, target)


def _quoted(c: str) -> F.Column:
    # Every field between bars; a bar or backslash inside is escaped; NULL is the token.
    body = F.regexp_replace(F.col(c).cast("string"), r"([|\\])", r"\\$1")
    return F.concat(F.lit(CSV_QUOTE), F.coalesce(body, F.lit(CSV_NULL)), F.lit(CSV_QUOTE))


def write_bar_quoted_csv(df: DataFrame, path: str) -> None:
    """Write rows as comma-separated text, fields in bars, NULL as the token.

    Each file starts with a comment line and has another after every thousand rows.
    """
    lines = df.select(F.concat_ws(",", *[_quoted(c) for c in df.columns]).alias("line"),
                      F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"))
    comment = F.when(F.col("place") == 0, "# " + ", ".join(df.columns)).when(F.col("place") % 1000 == 0, "# continued")
    lines.select(F.explode(F.array_compact(F.array(comment, "line"))).alias("value")).write.mode("overwrite").text(path)


def read_bar_quoted_csv(spark: SparkSession, path: str, schema: str = STUDENT_SCHEMA) -> DataFrame:
    """Read it back: bar quotes, ``#`` comments skipped, the token as NULL, bad fields as NULL.

    A quoted field may hold line feeds, so a file is read by one task. A text equal to the
    token can't be told from NULL.
    """
    return (spark.read.schema(schema).option("quote", CSV_QUOTE).option("comment", "#")
            .option("nullValue", CSV_NULL).option("multiLine", True).option("mode", "PERMISSIVE").csv(path))


def student_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students written as bar-quoted CSV text and read back with the declared schema."""
    path = run_dir(spark, "student_csv")
    write_bar_quoted_csv(_students(spark, data_dir).select("id", "name", "gender"), path)
    return read_bar_quoted_csv(spark, path)


NAME_UPPER_FUNCTION = "name_upper"


def register_name_upper(spark: SparkSession, name: str = NAME_UPPER_FUNCTION) -> None:
    """Register a SQL function upper-casing text (full Unicode mapping), callable by name."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN upper(s)")


def student_name_upper_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student names upper-cased by the registered function, called from SQL."""
    register_name_upper(spark)
    return spark.sql(f"SELECT id, {NAME_UPPER_FUNCTION}(name) AS name_upper FROM {{t}}", t=_students(spark, data_dir))


# Reference SQL (DuckDB dialect) for the jobs above.
STUDENT_LOOKUP_JOIN_SQL = """
SELECT f.recv_seq, f.id, f.name AS feed_name, s.name, s.gender
FROM name_feed f JOIN student_dim s ON f.id = s.id
"""

STUDENT_LOOKUP_LIVE_SQL = """
SELECT f.recv_seq, f.id, f.name AS feed_name, s.name, CASE WHEN g.id IS NOT NULL THEN g.gender ELSE s.gender END AS gender
FROM name_feed f ASOF LEFT JOIN (SELECT * FROM gender_feed WHERE id IS NOT NULL) g ON f.id = g.id AND f.recv_seq >= g.recv_seq
LEFT JOIN student_dim s ON s.id = f.id
WHERE g.id IS NOT NULL OR s.id IS NOT NULL
"""

STUDENT_CSV_SCAN_SQL = "SELECT id, name, gender FROM student_dim"
