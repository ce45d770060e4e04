"""Joins of the two keyed streams ``left_feed`` and ``right_feed`` (f0 key, f1 tag, f2 epoch ms).

Keys are compared exactly and NULL keys never match. Regular joins are plain equi-joins
(adaptive execution splits a hot key's partition); time-bounded joins add a time bucket
or window to the equality key so a hot key only meets rows near it in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.joins import band_join, prefixed, window_join, window_not_in_join, window_semi_join
from eventide.session import read_table, run_dir
from eventide.streaming.joins import apply_changes, read_changes, retained_join, start_left_join_changelog
from eventide.streaming.loads import start_load, table_stream
from eventide.streaming.windows import read_strict_windows, start_strict_windows

COLS = ["f0", "f1", "f2"]
TEN_SECONDS_MS = 10_000
OUT = ["l_f0", "l_f1", "l_f2", "r_f0", "r_f1", "r_f2"]


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    left = read_table(spark, data_dir, "left_feed").select(*COLS)
    right = read_table(spark, data_dir, "right_feed").select(*COLS)
    return left, right


def regular_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Equi-join on f0 without a time bound; output l_ and r_ columns."""
    lp, rp = prefixed(left, "l_", COLS), prefixed(right, "r_", COLS)
    return lp.join(rp, F.col("l_f0") == F.col("r_f0"), how).select(*OUT)


def feed_regular_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every left row with every right row of the same key."""
    return regular_join(*_sides(spark, data_dir), "inner")


def feed_regular_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join on key, keeping every left row."""
    return regular_join(*_sides(spark, data_dir), "left")


def _run_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    # Both feeds read as streams until caught up; returns the change log they gave.
    target = run_dir(spark, "feed_left_join")
    start_left_join_changelog(table_stream(spark, data_dir, "left_feed"), table_stream(spark, data_dir, "right_feed"),
                              target, target + "_checkpoint").awaitTermination()
    return read_changes(spark, target)


def feed_left_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the streaming left join leaves once every retraction is applied."""
    return apply_changes(_run_left_join(spark, data_dir))


def feed_left_join_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the streaming left join: padded rows, their withdrawal, and joined rows."""
    return _run_left_join(spark, data_dir)


def feed_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of equal keys with the left time within the two seconds up to the right time."""
    left, right = _sides(spark, data_dir)
    j = band_join(prefixed(left, "l_", COLS), prefixed(right, "r_", COLS), "l_f0", "r_f0", "l_f2", "r_f2",
                  lower=-2000, upper=0)
    return j.select("l_f0", "l_f1", "l_f2", "r_f0", "r_f1")


def feed_join_with_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of both feeds as streams whose rows are forgotten one hour after they arrived."""
    target = run_dir(spark, "feed_retention_join")
    left, right = (table_stream(spark, data_dir, f"{side}_feed") for side in ("left", "right"))
    start_load(retained_join(left, right, 3_600_000), target, target + "_checkpoint").awaitTermination()
    return spark.read.parquet(target).select(*OUT)


def feed_window_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of equal keys in the same ten-second tumbling window."""
    return window_join(*_sides(spark, data_dir), "f0", "f2", TEN_SECONDS_MS, "inner", COLS)


def feed_window_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window join keeping unmatched left rows."""
    return window_join(*_sides(spark, data_dir), "f0", "f2", TEN_SECONDS_MS, "left", COLS)


def feed_window_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window join keeping unmatched right rows."""
    return window_join(*_sides(spark, data_dir), "f0", "f2", TEN_SECONDS_MS, "right", COLS)


def feed_window_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window join keeping unmatched rows of both sides."""
    return window_join(*_sides(spark, data_dir), "f0", "f2", TEN_SECONDS_MS, "full", COLS)


def feed_window_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left rows whose key occurs among the right keys of the same window."""
    return window_semi_join(*_sides(spark, data_dir), "f0", "f2", TEN_SECONDS_MS, COLS)


def feed_window_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left rows whose key is NOT IN the right keys of the same window (SQL NULL rules)."""
    return window_not_in_join(*_sides(spark, data_dir), "f0", "f2", TEN_SECONDS_MS, COLS)


def start_match_windows(left: DataFrame, right: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Count, over two streams, the rows of each key per ten-second window; see ``read_match_hours``.

    A window is emitted once, when a later row closes it.
    """
    side = lambda feed, l, r: feed.select("f0", "f2", F.timestamp_millis("f2").alias("rt"), F.lit(l).alias("l"), F.lit(r).alias("r"))
    rows = side(left, 1, 0).unionByName(side(right, 0, 1)).withColumns({c: F.col(c).cast("long") for c in ("l", "r")})
    return start_strict_windows(rows, "rt", ["f2"], TEN_SECONDS_MS * 1000, 0, ["f0"], {"lefts": F.col("l"), "rights": F.col("r")},
                                target, checkpoint)


def read_match_hours(spark: SparkSession, target: str) -> DataFrame:
    """Left rows per hour whose key is, isn't, or may be among the right keys of their window.

    NOT IN follows SQL: against a window with right rows, a NULL on either side leaves a row
    without an equal key undecided. Keys are counted per window first, so a hot key is one row.
    """
    keys = read_strict_windows(spark, target)
    windows = keys.where("rights > 0").groupBy("window_start").agg(F.max(F.col("f0").isNull()).alias("unknown"))
    answer = (F.when(F.col("unknown").isNull(), "unmatched").when(F.col("f0").isNotNull() & (F.col("rights") > 0), "matched")
              .when(F.col("f0").isNull() | F.col("unknown"), "undecided").otherwise("unmatched"))
    told = keys.where("lefts > 0").join(windows, "window_start", "left").withColumn("answer", answer)
    count = lambda name: F.coalesce(F.sum(F.when(F.col("answer") == name, F.col("lefts"))), F.lit(0)).alias(name)
    return told.groupBy(F.date_trunc("hour", "window_start").alias("hour_start")).agg(
        F.sum("lefts").alias("left_rows"), *[count(name) for name in ("matched", "unmatched", "undecided")])


# Reference SQL (DuckDB dialect) for the jobs above.
_PAIRS = "SELECT l.f0 AS l_f0, l.f1 AS l_f1, l.f2 AS l_f2, r.f0 AS r_f0, r.f1 AS r_f1, r.f2 AS r_f2 "

FEED_REGULAR_INNER_JOIN_SQL = _PAIRS + "FROM left_feed l JOIN right_feed r ON l.f0 = r.f0"
FEED_REGULAR_LEFT_JOIN_SQL = _PAIRS + "FROM left_feed l LEFT JOIN right_feed r ON l.f0 = r.f0"
FEED_LEFT_JOIN_STREAM_SQL = FEED_REGULAR_LEFT_JOIN_SQL

FEED_LEFT_JOIN_CHANGELOG_SQL = """
WITH first_match AS (SELECT f0, min(f2) AS first_f2 FROM right_feed WHERE f0 IS NOT NULL GROUP BY f0),
m AS (SELECT l.f0 AS l_f0, l.f1 AS l_f1, l.f2 AS l_f2, first_f2 FROM left_feed l LEFT JOIN first_match f ON l.f0 = f.f0)
SELECT greatest(l.f2, r.f2) AS _seq, '+I' AS _op, l.f0 AS l_f0, l.f1 AS l_f1, l.f2 AS l_f2,
       r.f0 AS r_f0, r.f1 AS r_f1, r.f2 AS r_f2
FROM left_feed l JOIN right_feed r ON l.f0 = r.f0
UNION ALL SELECT l_f2, '+I', l_f0, l_f1, l_f2, NULL, NULL, NULL FROM m WHERE first_f2 IS NULL OR l_f2 <= first_f2
UNION ALL SELECT first_f2, '-D', l_f0, l_f1, l_f2, NULL, NULL, NULL FROM m WHERE l_f2 <= first_f2
"""

FEED_INTERVAL_JOIN_SQL = """
SELECT l.f0 AS l_f0, l.f1 AS l_f1, l.f2 AS l_f2, r.f0 AS r_f0, r.f1 AS r_f1
FROM left_feed l JOIN right_feed r ON l.f0 = r.f0 AND l.f2 BETWEEN r.f2 - 2000 AND r.f2
"""

FEED_JOIN_WITH_RETENTION_SQL = _PAIRS + """
FROM left_feed l JOIN right_feed r ON l.f0 = r.f0 AND abs(l.f2 - r.f2) < 3600000
"""

_WIN = """
WITH l AS (SELECT *, make_timestamp((f2 - (f2 % 10000 + 10000) % 10000) * 1000) AS ws FROM left_feed),
     r AS (SELECT *, make_timestamp((f2 - (f2 % 10000 + 10000) % 10000) * 1000) AS ws FROM right_feed)
"""

_WIN_SELECT = """
SELECT coalesce(l.ws, r.ws) AS window_start, coalesce(l.ws, r.ws) + INTERVAL 10 SECOND AS window_end,
       l.f0 AS l_f0, l.f1 AS l_f1, l.f2 AS l_f2, r.f0 AS r_f0, r.f1 AS r_f1, r.f2 AS r_f2
"""

FEED_WINDOW_INNER_JOIN_SQL = _WIN + _WIN_SELECT + "FROM l JOIN r ON l.ws = r.ws AND l.f0 = r.f0"
FEED_WINDOW_LEFT_JOIN_SQL = _WIN + _WIN_SELECT + "FROM l LEFT JOIN r ON l.ws = r.ws AND l.f0 = r.f0"
FEED_WINDOW_RIGHT_JOIN_SQL = _WIN + _WIN_SELECT + "FROM l RIGHT JOIN r ON l.ws = r.ws AND l.f0 = r.f0"
FEED_WINDOW_FULL_JOIN_SQL = _WIN + _WIN_SELECT + "FROM l FULL JOIN r ON l.ws = r.ws AND l.f0 = r.f0"

FEED_WINDOW_SEMI_JOIN_SQL = _WIN + """
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, f0, f1, f2 FROM l
WHERE f0 IN (SELECT r.f0 FROM r WHERE r.ws = l.ws)
"""

FEED_WINDOW_ANTI_JOIN_SQL = _WIN + """
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, f0, f1, f2 FROM l
WHERE f0 NOT IN (SELECT r.f0 FROM r WHERE r.ws = l.ws) OR NOT EXISTS (SELECT 1 FROM r WHERE r.ws = l.ws)
"""
