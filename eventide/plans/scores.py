"""Score-table jobs over its change log ``score_changes`` (before/after images keyed by id).

The current table is the last change per id (``sources.changelog.snapshot``); aggregates
over it follow inserts, updates and deletes. The top-two change log replays the result
record by record without a sequential scan: each (gender, name) group's total is a step
function of the log position, built from signed per-record deltas with a chunked running
sum, and the top two per gender before and after every record are found with the
interval top-N operator. Sums are exact decimals, cast to double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.exact import EXACT, exact, exact_sum
from eventide.operators.ranking import top_n
from eventide.operators.replay import ranking_changes, row_deltas, row_images, total, total_versions
from eventide.operators.running import running_aggregate
from eventide.session import cut_lineage, read_table, run_dir
from eventide.sinks import upsert
from eventide.sources.changelog import change_rows, once_per_lsn, row_key, snapshot
from eventide.streaming.replay import read_ranking_changes, start_ranking_changes

FIELDS = ["id", "name", "gender", "score"]


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_changes")


def current_scores(changes: DataFrame) -> DataFrame:
    """The score table after the whole log: id, name, gender, score, lsn, op_ts."""
    return snapshot(changes, "id", FIELDS)


def score_cdc_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of the score table rebuilt from its change log."""
    return current_scores(_changes(spark, data_dir))


def score_cdc_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level change rows (+I, -U, +U, -D) with the log position as ``_seq``."""
    r = change_rows(_changes(spark, data_dir), FIELDS)
    return r.select("_seq", "_op", *FIELDS)


def score_snapshot_db_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score table mirrored by a checkpointed stream that merges each batch's last change
    per id (inserts, updates, deletes) into an id-keyed upsert log, read back."""
    from eventide.streaming.loads import table_stream
    from eventide.streaming.mirror import read_mirror, start_snapshot_mirror

    target = run_dir(spark, "score_mirror")
    start_snapshot_mirror(table_stream(spark, data_dir, "score_changes"), "id", FIELDS, target,
                          target + "_checkpoint").awaitTermination()
    return read_mirror(spark, target, "id bigint", "name string, gender string, score double").select(*FIELDS)


def score_gender_name_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact score sum and row count per (gender, name) over the current rows."""
    s = current_scores(_changes(spark, data_dir))
    return s.groupBy("gender", "name").agg(
        exact_sum(F.col("score")).alias("score_amt"),
        F.count(F.lit(1)).alias("row_cnt"))


def score_gender_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of non-NULL scores per gender over the current rows."""
    s = current_scores(_changes(spark, data_dir))
    n = F.count("score")
    return s.groupBy("gender").agg(
        F.when(n > 0, exact_sum(F.col("score")) / n).alias("avg_score"))


def score_gender_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest score per gender over the current rows."""
    s = current_scores(_changes(spark, data_dir))
    return s.groupBy("gender").agg(F.max("score").alias("max_score"))


def daily_close(changes: DataFrame) -> DataFrame:
    """Rows and mean score per gender in the score table as it stood at the end of every UTC day.

    A day's closing row of an id is the latest change, by log position, among those committed by
    then. It is added on the day from which it counts and taken away on the day from which
    another one does, and sums over the days give each close; no row is copied for each day.
    """
    c = once_per_lsn(changes).withColumn("day", F.to_date("op_ts"))
    last = c.agg(F.max("day")).first()[0]
    key = row_key("id")
    per_day = c.where(key.isNotNull()).groupBy(key.alias("id"), "day").agg(
        F.max("lsn").alias("lsn"), F.max_by(F.struct("op", "after"), "lsn").alias("row"))
    # An id has one row per day at most.
    days = Window.partitionBy("id").orderBy("day")
    before = F.max("lsn").over(days.rowsBetween(Window.unboundedPreceding, -1))
    valid = per_day.withColumn("before", before).where("before IS NULL OR lsn > before").withColumn("until", F.lead("day").over(days))
    score = F.col("row.after.score")
    exact = score.try_cast(EXACT)
    exact = F.when(exact.cast("double") == score, exact)  # others are summed as they are
    one = F.lit(1).cast("long")
    none = F.lit(0).cast("long")
    live = valid.where("row.op <> 'd'").select("day", "until", F.col("row.after.gender").alias("gender"), F.struct(
        one.alias("rows"), F.when(score.isNotNull(), one).otherwise(none).alias("scores"), F.coalesce(exact, F.lit(0).cast(EXACT)).alias("exact"),
        F.when(score.isNotNull() & exact.isNull(), one).otherwise(none).alias("wide"),
        F.when(exact.isNull(), score).otherwise(F.lit(0.0)).alias("rest")).alias("v"))
    parts = ["rows", "scores", "exact", "wide", "rest"]
    added = live.select("gender", "day", *[F.col(f"v.{p}").alias(p) for p in parts])
    taken = live.where("until IS NOT NULL").select("gender", F.col("until").alias("day"), *[(-F.col(f"v.{p}")).alias(p) for p in parts])
    moved = added.union(taken).groupBy("gender", "day").agg(*[F.sum(p).alias(p) for p in parts])
    in_time = Window.partitionBy("gender").orderBy("day")
    closes = moved.select("gender", "day", F.lead("day").over(in_time).alias("until"), *[F.sum(p).over(in_time).alias(p) for p in parts])
    # The last close of a gender holds until the log ends.
    until = F.coalesce(F.date_sub("until", 1), F.lit(last).cast("date"))
    closes = closes.where("rows > 0").withColumn("day", F.explode(F.sequence("day", until)))
    total = F.col("exact").cast("double") + F.when(F.col("wide") > 0, F.col("rest")).otherwise(0.0)
    return closes.select("day", "gender", F.col("rows").alias("row_cnt"), F.when(F.col("scores") > 0, total / F.col("scores")).alias("mean_score"))


def score_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and gender, the rows in the score table at the day's end and their mean score."""
    return daily_close(_changes(spark, data_dir).select("lsn", "op", "op_ts", "before", "after"))


def top_two_order() -> list[Column]:
    """Rank order of (gender, name) totals: score_amt descending, then name, NULLs last."""
    return [F.col("score_amt").desc_nulls_last(), F.col("exact_amt").desc_nulls_last(), F.col("name").asc_nulls_last()]


def top_two_per_gender(scores_table: DataFrame) -> DataFrame:
    """The two (gender, name) groups with the highest exact score totals per gender."""
    s = scores_table.where(F.col("gender").isNotNull())
    g = s.groupBy("gender", "name").agg(
        exact_sum(F.col("score")).alias("score_amt"), F.sum(exact(F.col("score"))).alias("exact_amt"))
    r = top_n(g, ["gender"], top_two_order(), 2)
    return r.select("gender", F.col("rn").cast("long").alias("rn"), "name",
                    "score_amt")


def top_two_from_totals(totals: DataFrame) -> DataFrame:
    """The two highest (gender, name) totals per gender from a totals table (rows, nn, amt)."""
    t = totals.where(F.col("gender").isNotNull() & (F.col("rows") > 0)) \
        .withColumn("exact_amt", F.when(F.col("nn") > 0, F.col("amt"))).withColumn("score_amt", F.col("exact_amt").cast("double"))
    r = top_n(t, ["gender"], top_two_order(), 2)
    return r.select("gender", F.col("rn").cast("long").alias("rn"), "name",
                    "score_amt")


def score_top2_per_gender_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two names with the highest total score per gender, kept by a checkpointed stream
    in a (gender, rn)-keyed upsert table that deletes vacated ranks, read back.

    Each micro-batch re-ranks from the mirrored table (``streaming.mirror.start_ranked_mirror``).
    ``start_ranked_totals`` is the incremental alternative for long-running streams whose
    batches touch few rows of a large table (per-key state, per-group totals).
    """
    from eventide.streaming.loads import table_stream
    from eventide.streaming.mirror import start_ranked_mirror

    base = run_dir(spark, "score_top2")
    start_ranked_mirror(table_stream(spark, data_dir, "score_changes"), "id", FIELDS, "id bigint",
                        "name string, gender string, score double", top_two_per_gender, ["gender", "rn"],
                        ["name", "score_amt"], "gender string, rn bigint", "name string, score_amt double",
                        base + "_mirror", base + "_ranked", base + "_checkpoint").awaitTermination()
    return upsert.read_table(spark, base + "_ranked", "gender string, rn bigint", "name string, score_amt double")


def top_two_columns() -> dict[str, Column]:
    """What a (gender, name) group is ranked by and shows. Totals are compared exactly."""
    return {"score_amt": total(), "exact_amt": F.when(F.col("nn") > 0, F.col("amt")), "name": F.col("name")}


def score_top2_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows of the top-two-per-gender result, applying the log one record at a time."""
    deltas = row_deltas(row_images(_changes(spark, data_dir), "id")).where("row.gender IS NOT NULL")
    # The versions feed both the intervals and the query points: materialise once.
    versions = cut_lineage(total_versions(deltas, ["gender", "name"], "score"))
    columns = top_two_columns()
    moved = ranking_changes(versions.withColumns(columns), "gender", list(columns), top_two_order(), 2)
    return moved.select("_seq", "_op", "gender", "rn", "name", "score_amt")


def start_top_two_changes(changes: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """The top-two change rows as a stream over the change log; see ``read_top_two_changes``."""
    return start_ranking_changes(changes, "id", ["gender", "name"], "score", F.expr("row.gender IS NOT NULL"), top_two_columns(),
                                 top_two_order(), 2, target, checkpoint)


def read_top_two_changes(spark: SparkSession, target: str) -> DataFrame:
    return read_ranking_changes(spark, target).select("_seq", "_op", "gender", "rn", "name", "score_amt")


def start_records(changes: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Follow the highest score per gender, which falls when its row changes or is deleted.

    Rows are counted per gender and score; the best score is the highest one with a row left.
    """
    return start_ranking_changes(changes, "id", ["gender", "score"], "score", F.expr("row.score IS NOT NULL"),
                                 {"score": F.col("score")}, [F.col("score").desc()], 1, target, checkpoint)


def read_record_history(spark: SparkSession, target: str) -> DataFrame:
    """Which score stood as the highest of a gender from when to when."""
    moved = read_ranking_changes(spark, target).where("_op <> '-U'").select("_seq", "_op", "op_ts", "gender", "score")
    ended = running_aggregate(moved, [(F.struct("_seq", "op_ts"), "last", "end")], [F.col("_seq").desc()], keys=["gender"], inclusive=False)
    return ended.where("_op <> '-D'").select(
        "gender", F.col("_seq").alias("from_lsn"), F.col("end._seq").alias("to_lsn"), F.col("op_ts").alias("valid_from"),
        F.col("end.op_ts").alias("valid_to"), F.col("score").alias("best_score"))


# Reference SQL (DuckDB dialect) for the jobs above.
SCORE_SNAPSHOT_SQL = r"""
c AS (SELECT DISTINCT ON (lsn) * FROM score_changes),
k AS (SELECT *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS k FROM c),
l AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY lsn DESC) AS rk FROM k WHERE k IS NOT NULL),
s AS (SELECT after.id AS id, after.name AS name, after.gender AS gender, after.score AS score, lsn, op_ts
      FROM l WHERE rk = 1 AND op <> 'd')
"""

SCORE_CDC_SNAPSHOT_SQL = "WITH " + SCORE_SNAPSHOT_SQL + "SELECT id, name, gender, score, lsn, op_ts FROM s"

SCORE_SNAPSHOT_DB_MIRROR_SQL = "WITH " + SCORE_SNAPSHOT_SQL + "SELECT id, name, gender, score FROM s"

SCORE_CDC_CHANGELOG_SQL = """
WITH c AS (SELECT DISTINCT ON (lsn) * FROM score_changes)
SELECT lsn AS _seq, '+I' AS _op, after.id AS id, after.name AS name, after.gender AS gender, after.score AS score
FROM c WHERE op IN ('r', 'c')
UNION ALL SELECT lsn, '-U', before.id, before.name, before.gender, before.score FROM c WHERE op = 'u'
UNION ALL SELECT lsn, '+U', after.id, after.name, after.gender, after.score FROM c WHERE op = 'u'
UNION ALL SELECT lsn, '-D', before.id, before.name, before.gender, before.score FROM c WHERE op = 'd'
"""

SCORE_GENDER_NAME_SUM_SQL = "WITH " + SCORE_SNAPSHOT_SQL + """
SELECT gender, name, CAST(sum(CAST(score AS DECIMAL(38,18))) AS DOUBLE) AS score_amt, count(*) AS row_cnt
FROM s GROUP BY gender, name
"""

SCORE_GENDER_MEAN_SQL = "WITH " + SCORE_SNAPSHOT_SQL + "SELECT gender, avg(score) AS avg_score FROM s GROUP BY gender"

SCORE_GENDER_MAX_SQL = "WITH " + SCORE_SNAPSHOT_SQL + "SELECT gender, max(score) AS max_score FROM s GROUP BY gender"

SCORE_TOP2_PER_GENDER_JDBC_SQL = "WITH " + SCORE_SNAPSHOT_SQL + """
, g AS (SELECT gender, name, sum(CAST(score AS DECIMAL(38,18))) AS amt FROM s WHERE gender IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY gender ORDER BY amt DESC NULLS LAST, name ASC NULLS LAST) AS rn FROM g)
SELECT gender, rn, name, CAST(amt AS DOUBLE) AS score_amt FROM r WHERE rn <= 2
"""

# Brute force: every id version alive at a point, summed per group, ranked, then diffed.
SCORE_TOP2_CHANGELOG_SQL = r"""
WITH c AS (SELECT DISTINCT ON (lsn) * FROM score_changes),
k AS (SELECT lsn, op, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, after FROM c),
v AS (SELECT *, lead(lsn) OVER (PARTITION BY id ORDER BY lsn) AS next_lsn,
             lag(lsn) OVER (PARTITION BY id ORDER BY lsn) AS prev_lsn FROM k WHERE id IS NOT NULL),
iv AS (SELECT lsn AS vs, next_lsn AS ve, after.gender AS gender, after.name AS name, after.score AS score
       FROM v WHERE op <> 'd'),
pts AS (
  SELECT DISTINCT s, gender FROM (
    SELECT lsn AS s, after.gender AS gender FROM v WHERE op <> 'd'
    UNION ALL
    SELECT v.lsn, p.after.gender FROM v JOIN v p ON p.id = v.id AND p.lsn = v.prev_lsn WHERE p.op <> 'd'
  ) WHERE gender IS NOT NULL),
q AS (SELECT s, gender, s AS t, 'a' AS side FROM pts UNION ALL SELECT s, gender, s - 1, 'b' FROM pts),
g AS (SELECT q.s, q.side, q.gender, iv.name, sum(CAST(iv.score AS DECIMAL(38,18))) AS amt
      FROM q JOIN iv ON iv.gender = q.gender AND iv.vs <= q.t AND (iv.ve IS NULL OR q.t < iv.ve)
      GROUP BY q.s, q.side, q.gender, iv.name),
r AS (SELECT *, row_number() OVER (PARTITION BY s, side, gender ORDER BY amt DESC NULLS LAST, name ASC NULLS LAST) AS rn
      FROM g),
a AS (SELECT * FROM r WHERE rn <= 2 AND side = 'a'),
b AS (SELECT * FROM r WHERE rn <= 2 AND side = 'b'),
j AS (SELECT coalesce(a.s, b.s) AS s, coalesce(a.gender, b.gender) AS gender, coalesce(a.rn, b.rn) AS rn,
             a.rn IS NOT NULL AS a_has, b.rn IS NOT NULL AS b_has,
             a.name AS a_name, a.amt AS a_amt, b.name AS b_name, b.amt AS b_amt
      FROM a FULL JOIN b ON a.s = b.s AND a.gender = b.gender AND a.rn = b.rn)
SELECT s AS _seq, '+I' AS _op, gender, rn, a_name AS name, CAST(a_amt AS DOUBLE) AS score_amt FROM j WHERE a_has AND NOT b_has
UNION ALL SELECT s, '-D', gender, rn, b_name, CAST(b_amt AS DOUBLE) FROM j WHERE b_has AND NOT a_has
UNION ALL SELECT s, '-U', gender, rn, b_name, CAST(b_amt AS DOUBLE) FROM j
  WHERE a_has AND b_has AND (a_name IS DISTINCT FROM b_name OR a_amt IS DISTINCT FROM b_amt)
UNION ALL SELECT s, '+U', gender, rn, a_name, CAST(a_amt AS DOUBLE) FROM j
  WHERE a_has AND b_has AND (a_name IS DISTINCT FROM b_name OR a_amt IS DISTINCT FROM b_amt)
"""

SCORE_DAILY_CLOSE_SQL = """
WITH c AS (SELECT DISTINCT ON (lsn) *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id FROM score_changes),
d AS (SELECT CAST(unnest(generate_series(min(CAST(op_ts AS DATE)), max(CAST(op_ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
last AS (SELECT day, c.id, max_by({'op': op, 'row': after}, lsn) AS w FROM d JOIN c ON CAST(op_ts AS DATE) <= day WHERE c.id IS NOT NULL GROUP BY 1, 2)
SELECT day, w.row.gender AS gender, count(*) AS row_cnt, CAST(sum(CAST(w.row.score AS DECIMAL(38,18))) AS DOUBLE) / count(w.row.score) AS mean_score
FROM last WHERE w.op <> 'd' GROUP BY 1, 2
"""
