"""Page-event jobs over the ``page_events`` topic envelope.

Records are decoded once per (topic, partition, offset) by ``sources.topic``. Arrival
order is record timestamp, then partition, then offset; watermarks and running counts in
that order use the chunked running aggregate, so neither the global order nor the hot
visitor is processed by a single task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.joins import asof_join
from eventide.operators.ranking import top_n
from eventide.operators.running import running_aggregate
from eventide.operators.windows import add_tumble, drop_late, micros
from eventide.plans.persons import DECODED_PERSONS_SQL
from eventide.session import ensure_utc, read_table, run_dir
from eventide.sources.topic import RECORD_ID, decode_page_events, page_events, page_quarantine, person_msgs
from eventide.streaming.loads import table_stream
from eventide.streaming.windows import read_strict_windows, start_strict_windows


# Arrival order of topic records.
ARRIVAL = ["rec_ts", "partition", "offset"]


def arrival_order() -> list[Column]:
    """Arrival order of topic records: record time, then partition, then offset."""
    return [F.col(c) for c in ARRIVAL]


# Relative standard deviation for approximate distinct counts: 3% keeps 99% of estimates
# within 10% (about 3.3 standard deviations) at 2,048 registers per group.
APPROX_RSD = 0.03


def _envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_events")


def with_watermark_trace(events: DataFrame, delay_us: int) -> DataFrame:
    """Add ``wm``: the largest event time among strictly earlier arrivals, minus ``delay``."""
    r = running_aggregate(events, [(F.unix_micros("rt"), "max", "_maxrt")], arrival_order(), inclusive=False)
    return r.withColumn("wm", F.timestamp_micros(F.col("_maxrt") - F.lit(delay_us))).drop("_maxrt")


def page_event_topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded page events with key fields, headers, record time and event time (1 ms watermark)."""
    d = page_events(_envelope(spark, data_dir), with_key=True)
    return (d.select("partition", "offset", "guid", "event_id", "event_time", "page_id", "k1", "k2",
                     "rec_ts", "rt", "h1", "h2")
            .withWatermark("rt", "1 millisecond"))


def page_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-event records whose value does not decode, with partition, offset and raw value."""
    return page_quarantine(_envelope(spark, data_dir))


def page_event_watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded event with the 1 s-delay watermark in force when it arrived."""
    env = _envelope(spark, data_dir)
    d = page_events(env, require_time=True)
    t = with_watermark_trace(d.select(*ARRIVAL, "guid", "event_id", "page_id", "rt"), micros(1, "s"))
    return t.select("partition", "offset", "guid", "event_id", "page_id", "rt", "wm")


def page_event_monotonic_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark 1 ms behind the largest event time seen so far, and whether each event is late."""
    env = _envelope(spark, data_dir)
    d = page_events(env, require_time=True)
    t = with_watermark_trace(d.select(*ARRIVAL, "guid", "rt"), micros(1, "ms"))
    late = F.coalesce(F.col("wm").isNotNull() & (F.col("rt") <= F.col("wm")), F.lit(False))
    return t.select("partition", "offset", "guid", "rt", "wm", late.alias("late"))


def page_event_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded event tagged with the time the job processed it."""
    d = page_events(_envelope(spark, data_dir))
    return d.select("partition", "offset", "guid", "rt", F.current_timestamp().alias("proc_ts"))


def page_event_raw_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record's value as text with its record time, copied by a checkpointed
    stream that starts at the committed position (else the earliest) and read back."""
    from eventide.streaming.loads import load_raw_page_values, read_raw_page_values

    target = run_dir(spark, "page_raw_values")
    load_raw_page_values(spark, data_dir, target, target + "_checkpoint")
    return read_raw_page_values(spark, target)


def page_event_table(envelope: DataFrame, name: str, delay: str) -> None:
    """Register a stream of page events as the table ``name``: each record once, with its event
    time ``rt`` and the watermark on it, which queries of the table inherit."""
    once = envelope.select(*RECORD_ID, "timestamp", "value").dropDuplicates(RECORD_ID)
    events = decode_page_events(once, dedupe=False).where("ok AND rt IS NOT NULL")
    events.withWatermark("rt", delay).createOrReplaceTempView(name)


def strict_minute_counts(envelope: DataFrame, delay_us: int, keys: list[str], target: str) -> DataFrame:
    """Events per minute and ``keys`` that a stream reports which drops late events one by one."""
    spark = envelope.sparkSession
    ensure_utc(spark)
    page_event_table(envelope, "page_event_stream", f"{delay_us} microseconds")
    events = spark.sql("SELECT rec_ts, partition, `offset`, event_id, rt FROM page_event_stream")
    start_strict_windows(events, "rt", ARRIVAL, micros(1, "min"), delay_us, keys,
                         {"cnt": F.lit(1).cast("long")}, target, target + "_checkpoint").awaitTermination()
    return read_strict_windows(spark, target)


def event_type_minute_counts_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event id and minute from a stream with a 1 s watermark, late ones left out."""
    w = strict_minute_counts(table_stream(spark, data_dir, "page_events"), micros(1, "s"), ["event_id"], run_dir(spark, "minute_counts"))
    return w.select("window_start", "window_end", "event_id", "cnt")


def insert_hourly_load(minutes: DataFrame, table: str, location: str) -> None:
    """Insert events per hour and the busiest minute of each into the new table ``table`` at ``location``.

    ``minutes`` has ``window_start`` and ``cnt``. Columns are matched by position, so the names in
    the query need not be the table's.
    """
    spark = minutes.sparkSession
    spark.sql(f"CREATE TABLE {table} (hour_start TIMESTAMP, events BIGINT, peak_minute TIMESTAMP, peak_events BIGINT) "
              f"USING parquet LOCATION '{location}'")
    spark.sql(f"""
        INSERT INTO {table}
        SELECT date_trunc('HOUR', window_start), sum(cnt), min_by(window_start, struct(-cnt, window_start)), max(cnt)
        FROM {{minutes}} GROUP BY 1""", minutes=minutes)


def hourly_peak_load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour and the busiest minute, kept in a table that each run names anew."""
    target = run_dir(spark, "page_load")
    minutes = strict_minute_counts(table_stream(spark, data_dir, "page_events"), micros(1, "ms"), [], target)
    table = os.path.basename(target).replace("-", "_")
    insert_hourly_load(minutes, table, target + "_table")
    return spark.table(table)


def page_event_lateness_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time hour: decoded events, and how many a one-minute window with a 1 s
    watermark drops as late (a monitoring view of how late the feed runs)."""
    env = _envelope(spark, data_dir)
    d = page_events(env, require_time=True)
    t = with_watermark_trace(d.select(*ARRIVAL, "rt"), micros(1, "s"))
    t = add_tumble(t, "rt", micros(1, "min"))
    dropped = F.col("wm").isNotNull() & (F.col("window_end") <= F.col("wm"))
    h = add_tumble(t, "rt", micros(1, "h"), "hour_start", "_he")
    return h.groupBy("hour_start").agg(F.count(F.lit(1)).alias("events"),
                                       F.count(F.when(dropped, F.lit(1))).alias("dropped"))


def _distinct_visitor_counts(rows: DataFrame, group: list[str], count_name: str, visitor_name: str) -> DataFrame:
    # Two-step distinct count: one row per (group, guid) first, so a hot group's distinct
    # set is spread over the shuffle by guid instead of held by one task.
    per_guid = rows.groupBy(*group, "guid").agg(F.count(F.lit(1)).alias("_n"))
    return per_guid.groupBy(*group).agg(F.sum("_n").alias(count_name), F.count("guid").alias(visitor_name))


# Minutes of a visitor's events that one task looks at together.
SPAN = 180


def event_type_counts_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct visitors per event id in ten-minute windows sliding every minute.

    An event in minute m lies in the windows that start in minutes m - 9 to m. Instead of a copy
    per window, it adds to the counts where these begin and takes away where they end; a
    visitor does so only once for events less than ten minutes apart. The events are summed per
    event id and minute before the shuffle, and the running sum of the changes is the count.
    """
    d = page_events(_envelope(spark, data_dir), require_time=True)
    minute = (F.unix_seconds("step") / 60).cast("long")
    events = add_tumble(d, "rt", micros(1, "min"), "step", "_se").select("event_id", "guid", minute.alias("m"))
    # Only events at most nine minutes away matter to an event. So a visitor's events are dealt out
    # by span, and those near its border go to both sides; a busy visitor has many spans.
    span = lambda m: F.floor(m / SPAN)
    near = F.explode(F.array_distinct(F.array(span(F.col("m") - 9), span(F.col("m") + 9))))
    in_span = Window.partitionBy("event_id", "guid", "span").orderBy("m")
    alone = lambda other: F.col("guid").isNotNull() & F.coalesce(F.abs(F.col("m") - other) > 9, F.lit(True))
    events = events.withColumn("span", near).withColumns({
        "comes": alone(F.lag("m").over(in_span)), "goes": alone(F.lead("m").over(in_span))})
    minutes = events.where(F.col("span") == span(F.col("m"))).groupBy("event_id", "m").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("comes").alias("come"), F.count_if("goes").alias("go"))
    # Sent to the running sums before a minute's two changes become rows.
    minutes = minutes.repartition("event_id")
    change = F.explode(F.array(
        F.struct((F.col("m") - 9).alias("at"), F.col("n").alias("events"), F.col("come").alias("visitors")),
        F.struct((F.col("m") + 1).alias("at"), (-F.col("n")).alias("events"), (-F.col("go")).alias("visitors"))))
    changes = minutes.select("event_id", change.alias("c")).select("event_id", "c.*")
    # Two rows per event id and minute at most. They have the same sums, and the last one lasts until the next minute.
    in_time = Window.partitionBy("event_id").orderBy("at")
    counts = changes.select("event_id", "at", F.lead("at").over(in_time).alias("until"),
                            F.sum("events").over(in_time).alias("cnt"), F.sum("visitors").over(in_time).alias("visitors"))
    each = F.explode(F.sequence(F.col("at"), F.col("until") - 1))
    windows = counts.where("cnt > 0 AND until > at").withColumn("at", each).withColumn("window_start", F.timestamp_seconds(F.col("at") * 60))
    return windows.select("window_start", (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("window_end"),
                          "event_id", "cnt", "visitors")


def top_pages_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most viewed pages per ten-minute window, with distinct visitors."""
    d = page_events(_envelope(spark, data_dir), require_time=True).where(F.col("page_id").isNotNull())
    w = add_tumble(d, "rt", micros(10, "min"))
    per = _distinct_visitor_counts(w, ["window_start", "window_end", "page_id"], "views", "visitors")
    ranked = top_n(per, ["window_start"], [F.col("views").desc(), F.col("page_id").asc()], 3)
    return ranked.select("window_start", "window_end", F.col("rn").cast("long").alias("rn"), "page_id",
                         F.col("views").cast("long").alias("views"), "visitors")


def page_hourly_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and approximate distinct visitors per page and event-time hour (HyperLogLog++)."""
    d = page_events(_envelope(spark, data_dir), require_time=True).where(F.col("page_id").isNotNull())
    w = add_tumble(d, "rt", micros(1, "h"))
    return w.groupBy("window_start", "page_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.approx_count_distinct("guid", APPROX_RSD).alias("approx_visitors"))


def page_visitor_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with its visitor's running event count in arrival order."""
    env = _envelope(spark, data_dir)
    d = page_events(env).where(F.col("guid").isNotNull())
    r = running_aggregate(d.select("partition", "offset", "guid", "rec_ts"), [(F.lit(1), "count", "running_cnt")],
                          arrival_order(), keys=["guid"])
    return r.select("partition", "offset", "guid", F.col("running_cnt").cast("long").alias("running_cnt"))


SESSION_GAP = micros(30, "min")


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's sessions, ended by more than 30 minutes without an event.

    The previous event and the session's start are running values in time order, so a very
    active visitor's events are spread over many tasks.
    """
    d = page_events(_envelope(spark, data_dir), require_time=True).where(F.col("guid").isNotNull())
    rt = F.unix_micros("rt")
    d = running_aggregate(d.select("guid", "page_id", "rt"), [(rt, "last", "_before")], [F.col("rt")],
                          keys=["guid"], inclusive=False)
    opens = F.col("_before").isNull() | (rt - F.col("_before") > F.lit(SESSION_GAP))
    d = d.withColumn("_opens", F.when(opens, F.col("rt"))).drop("_before")
    # Of events at one time, the one that opens the session comes first.
    d = running_aggregate(d, [(F.col("_opens"), "max", "session_start")],
                          [F.col("rt"), F.col("_opens").asc_nulls_last()], keys=["guid"])
    per_page = d.groupBy("guid", "session_start", "page_id").agg(F.max("rt").alias("_end"), F.count(F.lit(1)).alias("_n"))
    return per_page.groupBy("guid", "session_start").agg(
        F.max("_end").alias("session_end"), F.sum("_n").alias("views"), F.count("page_id").alias("pages"))


def visitor_daily_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the visitors first seen on a day, how many came back on each later day."""
    d = page_events(_envelope(spark, data_dir), require_time=True).where(F.col("guid").isNotNull())
    days = d.select("guid", F.to_date("rt").alias("day")).distinct()
    # After the distinct a visitor has one row per day at most.
    seen = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("guid")))
    counts = seen.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no")).agg(
        F.count(F.lit(1)).alias("visitors"))
    # The whole cohort is there on its first day.
    return counts.withColumn("cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day")))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which page visitors go on to which next page within 30 minutes, and how many do so."""
    d = page_events(_envelope(spark, data_dir), require_time=True).where("guid IS NOT NULL AND page_id IS NOT NULL")
    order = ["rt", "partition", "offset"]
    steps = running_aggregate(d.select("guid", "page_id", *order), [(F.struct("page_id", "rt"), "last", "_from")],
                              [F.col(c) for c in order], keys=["guid"], inclusive=False)
    near = F.unix_micros("rt") - F.unix_micros("_from.rt") <= SESSION_GAP
    made = steps.where(near).groupBy(F.col("_from.page_id").alias("from_page"), F.col("page_id").alias("to_page"), "guid").agg(
        F.count(F.lit(1)).alias("_n"))
    return made.groupBy("from_page", "to_page").agg(F.sum("_n").alias("transitions"), F.count(F.lit(1)).alias("visitors"))


def page_view_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views and visitors per gender, from each visitor's profile at the time of the view."""
    views = page_events(_envelope(spark, data_dir), require_time=True).where("guid IS NOT NULL").select("guid", "rt")
    people = person_msgs(read_table(spark, data_dir, "person_msgs")).where("id IS NOT NULL")
    # Of a person's records with one time, the last one counts.
    profiles = people.groupBy(F.col("id").alias("guid"), "record_ts").agg(
        F.max_by(F.struct("gender"), F.struct("partition", "offset")).alias("profile"))
    seen = asof_join(views, profiles, "guid", fact_time=F.col("rt"), version_time=F.col("record_ts"), version_order=F.lit(0),
                     payload=F.col("profile"), out="profile")
    each = seen.groupBy(F.to_date("rt").alias("day"), F.col("profile.gender").alias("gender"), "guid").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("profile").isNull()).alias("_none"))
    return each.groupBy("day", "gender").agg(
        F.sum("_n").alias("views"), F.count(F.lit(1)).alias("visitors"), F.sum("_none").alias("unprofiled"))


# Reference SQL (DuckDB dialect) for the jobs above.
DECODED_PAGE_EVENTS_SQL = r"""
e AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM page_events),
v AS (SELECT partition, "offset", timestamp AS rec_ts, headers,
             CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS js,
             CASE WHEN key IS NOT NULL AND json_valid(decode(key)) THEN decode(key) END AS ks
      FROM e),
o AS (SELECT * FROM v WHERE js IS NOT NULL AND json_type(js) = 'OBJECT'),
t AS (
  SELECT partition, "offset", rec_ts, headers,
         json_type(js, '$.guid') AS gt, js->>'$.guid' AS gs,
         json_type(js, '$.eventTime') AS et, js->>'$.eventTime' AS es,
         js->>'$.eventId' AS event_id, js->>'$.pageId' AS page_id,
         CASE WHEN ks IS NOT NULL AND json_type(ks) = 'OBJECT' THEN ks END AS ko
  FROM o),
p AS (
  SELECT partition, "offset", rec_ts, event_id, page_id,
         CASE WHEN gt IN ('BIGINT', 'UBIGINT') OR (gt = 'VARCHAR' AND regexp_full_match(gs, '-?[0-9]+'))
              THEN TRY_CAST(gs AS BIGINT) END AS guid,
         CASE WHEN et IN ('BIGINT', 'UBIGINT') OR (et = 'VARCHAR' AND regexp_full_match(es, '-?[0-9]+'))
              THEN TRY_CAST(es AS BIGINT) END AS event_time,
         (gt IS NULL OR gt = 'NULL' OR ((gt IN ('BIGINT', 'UBIGINT') OR (gt = 'VARCHAR' AND regexp_full_match(gs, '-?[0-9]+'))) AND TRY_CAST(gs AS BIGINT) IS NOT NULL))
         AND (et IS NULL OR et = 'NULL' OR ((et IN ('BIGINT', 'UBIGINT') OR (et = 'VARCHAR' AND regexp_full_match(es, '-?[0-9]+'))) AND TRY_CAST(es AS BIGINT) IS NOT NULL)) AS ok,
         CASE WHEN json_type(ko, '$.k1') IN ('BIGINT', 'UBIGINT') OR (json_type(ko, '$.k1') = 'VARCHAR' AND regexp_full_match(ko->>'$.k1', '-?[0-9]+'))
              THEN TRY_CAST(ko->>'$.k1' AS INTEGER) END AS k1,
         CASE WHEN json_type(ko, '$.k2') IN ('BIGINT', 'UBIGINT') OR (json_type(ko, '$.k2') = 'VARCHAR' AND regexp_full_match(ko->>'$.k2', '-?[0-9]+'))
              THEN TRY_CAST(ko->>'$.k2' AS INTEGER) END AS k2,
         decode(list_filter(headers, lambda h: h.key = 'h1')[-1].value) AS h1,
         decode(list_filter(headers, lambda h: h.key = 'h2')[-1].value) AS h2
  FROM t),
d AS (SELECT *, make_timestamp(event_time * 1000) AS rt FROM p WHERE ok)
"""

PAGE_EVENT_TOPIC_DECODE_SQL = "WITH " + DECODED_PAGE_EVENTS_SQL + """
SELECT partition, "offset", guid, event_id, event_time, page_id, k1, k2, rec_ts, rt, h1, h2 FROM d
"""

_TRACE = """, k AS (SELECT * FROM d WHERE rt IS NOT NULL),
tr AS (SELECT *, max(rt) OVER (ORDER BY rec_ts, partition, "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS maxrt FROM k)
"""

PAGE_EVENT_WATERMARK_TRACE_SQL = "WITH " + DECODED_PAGE_EVENTS_SQL + _TRACE + """
SELECT partition, "offset", guid, event_id, page_id, rt, maxrt - INTERVAL 1 SECOND AS wm FROM tr
"""

PAGE_EVENT_MONOTONIC_WATERMARK_SQL = "WITH " + DECODED_PAGE_EVENTS_SQL + _TRACE + """
SELECT partition, "offset", guid, rt, maxrt - INTERVAL 1 MILLISECOND AS wm,
       coalesce(rt <= maxrt - INTERVAL 1 MILLISECOND, false) AS late FROM tr
"""

PAGE_EVENT_RAW_RESUME_SQL = """
SELECT DISTINCT partition, "offset", timestamp AS rec_ts, decode(value) AS value_text FROM page_events
"""

EVENT_TYPE_MINUTE_COUNTS_LATE_DROP_SQL = "WITH " + DECODED_PAGE_EVENTS_SQL + _TRACE + """
, kept AS (SELECT * FROM tr WHERE maxrt IS NULL
           OR time_bucket(INTERVAL 1 MINUTE, rt) + INTERVAL 1 MINUTE > maxrt - INTERVAL 1 SECOND)
SELECT time_bucket(INTERVAL 1 MINUTE, rt) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, rt) + INTERVAL 1 MINUTE AS window_end, event_id, count(*) AS cnt
FROM kept GROUP BY 1, 2, 3
"""

HOURLY_PEAK_LOAD_TABLE_SQL = "WITH " + DECODED_PAGE_EVENTS_SQL + _TRACE + """
, m AS (SELECT time_bucket(INTERVAL 1 MINUTE, rt) AS minute, count(*) AS cnt FROM tr
        WHERE maxrt IS NULL OR time_bucket(INTERVAL 1 MINUTE, rt) + INTERVAL 1 MINUTE > maxrt - INTERVAL 1 MILLISECOND
        GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY time_bucket(INTERVAL 1 HOUR, minute) ORDER BY cnt DESC, minute) AS rn FROM m)
SELECT time_bucket(INTERVAL 1 HOUR, minute) AS hour_start, sum(cnt) AS events,
       min(minute) FILTER (WHERE rn = 1) AS peak_minute, max(cnt) AS peak_events
FROM r GROUP BY 1
"""

EVENT_TYPE_COUNTS_HOP_SQL = "WITH " + DECODED_PAGE_EVENTS_SQL + """
, w AS (SELECT time_bucket(INTERVAL 1 MINUTE, rt) - INTERVAL 1 MINUTE * k AS window_start, event_id, guid
        FROM d, range(0, 10) t(k) WHERE rt IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, event_id,
       count(*) AS cnt, count(DISTINCT guid) AS visitors
FROM w GROUP BY 1, 2, 3
"""

TOP_PAGES_PER_WINDOW_SQL = "WITH " + DECODED_PAGE_EVENTS_SQL + """
, per AS (SELECT time_bucket(INTERVAL 10 MINUTE, rt) AS window_start, page_id,
                 count(*) AS views, count(DISTINCT guid) AS visitors
          FROM d WHERE rt IS NOT NULL AND page_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, page_id) AS rn FROM per)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, rn, page_id, views, visitors
FROM r WHERE rn <= 3
"""

PAGE_EVENT_LATENESS_BY_HOUR_SQL = "WITH " + DECODED_PAGE_EVENTS_SQL + _TRACE + """
SELECT time_bucket(INTERVAL 1 HOUR, rt) AS hour_start, count(*) AS events,
       count(*) FILTER (WHERE maxrt IS NOT NULL
                        AND time_bucket(INTERVAL 1 MINUTE, rt) + INTERVAL 1 MINUTE <= maxrt - INTERVAL 1 SECOND) AS dropped
FROM tr GROUP BY 1
"""

PAGE_VISITOR_RUNNING_COUNT_SQL = "WITH " + DECODED_PAGE_EVENTS_SQL + """
SELECT partition, "offset", guid,
       count(*) OVER (PARTITION BY guid ORDER BY rec_ts, partition, "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_cnt
FROM d WHERE guid IS NOT NULL
"""

# Exact counts the approximate job is checked against.
PAGE_HOURLY_VISITORS_EXACT_SQL = "WITH " + DECODED_PAGE_EVENTS_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, rt) AS window_start, page_id, count(*) AS views,
       count(DISTINCT guid) AS exact_visitors
FROM d WHERE rt IS NOT NULL AND page_id IS NOT NULL GROUP BY 1, 2
"""

VISITOR_SESSIONS_SQL = "WITH " + DECODED_PAGE_EVENTS_SQL + """
, g AS (SELECT guid, page_id, rt, lag(rt) OVER (PARTITION BY guid ORDER BY rt) AS before
        FROM d WHERE guid IS NOT NULL AND rt IS NOT NULL),
s AS (SELECT guid, page_id, rt, max(CASE WHEN before IS NULL OR rt - before > INTERVAL 30 MINUTE THEN rt END)
             OVER (PARTITION BY guid ORDER BY rt RANGE UNBOUNDED PRECEDING) AS session_start FROM g)
SELECT guid, session_start, max(rt) AS session_end, count(*) AS views, count(DISTINCT page_id) AS pages
FROM s GROUP BY 1, 2
"""

VISITOR_DAILY_RETENTION_SQL = "WITH " + DECODED_PAGE_EVENTS_SQL + """
, days AS (SELECT DISTINCT guid, CAST(rt AS DATE) AS day FROM d WHERE guid IS NOT NULL AND rt IS NOT NULL),
c AS (SELECT guid, min(day) AS cohort_day FROM days GROUP BY guid),
size AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY cohort_day)
SELECT c.cohort_day, CAST(days.day - c.cohort_day AS INTEGER) AS day_no, count(*) AS visitors, any_value(cohort_size) AS cohort_size
FROM days JOIN c USING (guid) JOIN size ON size.cohort_day = c.cohort_day GROUP BY 1, 2
"""

PAGE_TRANSITIONS_SQL = "WITH " + DECODED_PAGE_EVENTS_SQL + """
, g AS (SELECT guid, page_id, rt, lag(rt) OVER w AS before, lag(page_id) OVER w AS from_page
        FROM d WHERE guid IS NOT NULL AND rt IS NOT NULL AND page_id IS NOT NULL
        WINDOW w AS (PARTITION BY guid ORDER BY rt, partition, "offset"))
SELECT from_page, page_id AS to_page, count(*) AS transitions, count(DISTINCT guid) AS visitors
FROM g WHERE rt - before <= INTERVAL 30 MINUTE GROUP BY 1, 2
"""

PAGE_VIEW_AUDIENCE_SQL = "WITH views AS (WITH " + DECODED_PAGE_EVENTS_SQL + """
SELECT guid, rt, "partition", "offset" FROM d WHERE guid IS NOT NULL AND rt IS NOT NULL), people AS (WITH """ + DECODED_PERSONS_SQL + """
SELECT id, gender, record_ts, "partition" AS part, "offset" AS pos FROM d WHERE id IS NOT NULL),
j AS (SELECT v.*, p.id, p.gender FROM views v LEFT JOIN people p ON p.id = v.guid AND p.record_ts <= v.rt
      QUALIFY row_number() OVER (PARTITION BY v."partition", v."offset" ORDER BY record_ts DESC NULLS LAST, part DESC, pos DESC) = 1)
SELECT CAST(rt AS DATE) AS day, gender, count(*) AS views, count(DISTINCT guid) AS visitors, count(*) FILTER (id IS NULL) AS unprofiled
FROM j GROUP BY 1, 2
"""
