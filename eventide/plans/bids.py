"""Bid jobs: typed bids from raw lines, event-time window sums, top suppliers, late-row drops.

Every job reads ``bid_lines`` (``recv_seq``, ``line``), parses it with
``sources.lines.bids`` and works on exact decimal prices, casting to double at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.operators.running import running_aggregate
from eventide.operators.windows import add_tumble, cumulate_from_steps, drop_late, hop_from_steps, micros
from eventide.session import ensure_utc, read_table, run_dir
from eventide.sources.lines import bid_quarantine, bids
from eventide.streaming.loads import table_stream
from eventide.streaming.windows import read_strict_windows, start_strict_windows

TWO_MIN = micros(2, "min")
FIVE_MIN = micros(5, "min")
TEN_MIN = micros(10, "min")
ONE_MIN = micros(1, "min")
ONE_DAY = micros(1, "d")
ONE_SEC = micros(1, "s")


def load_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed bids of ``bid_lines`` (exact decimal prices in ``price_dec``)."""
    return bids(read_table(spark, data_dir, "bid_lines"))


def bid_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bids, one per parsable line; bad lines go to ``bid_line_quarantine``."""
    b = load_bids(spark, data_dir)
    return b.select("recv_seq", "bidtime", F.col("price_dec").cast("double").alias("price"), "item", "supplier_id")


def bid_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse, with their arrival number and raw text."""
    return bid_quarantine(read_table(spark, data_dir, "bid_lines"))


def _window_sums(b: DataFrame, size_us: int) -> DataFrame:
    w = add_tumble(b, "bidtime", size_us)
    return (w.groupBy("window_start", "window_end")
            .agg(F.sum("price_dec").cast("double").alias("price_amt"), F.count(F.lit(1)).alias("bid_cnt")))


def bid_tumble_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price sum and bid count per two-minute tumbling window of bid time."""
    return _window_sums(load_bids(spark, data_dir), TWO_MIN)


def bid_hop_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute, the price sum over the last five minutes (per-minute sums fanned out)."""
    b = load_bids(spark, data_dir)
    steps = (add_tumble(b, "bidtime", ONE_MIN, "step", "_se")
             .groupBy("step").agg(F.sum("price_dec").alias("s")))
    hops = hop_from_steps(steps, "step", ONE_MIN, FIVE_MIN)
    return (hops.groupBy("window_start", "window_end")
            .agg(F.sum("s").cast("double").alias("price_amt")))


def bid_cumulate_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two minutes, the price sum from the start of the UTC day (windows up to 24 h)."""
    b = load_bids(spark, data_dir)
    steps = (add_tumble(b, "bidtime", TWO_MIN, "step", "_se")
             .groupBy("step").agg(F.sum("price_dec").alias("price_amt")))
    cum = cumulate_from_steps(steps, "step", "price_amt", TWO_MIN, ONE_DAY)
    return cum.withColumn("price_amt", F.col("price_amt").cast("double"))


def _top_suppliers(b: DataFrame, n: int = 2) -> DataFrame:
    per = (add_tumble(b, "bidtime", TEN_MIN)
           .groupBy("window_start", "window_end", "supplier_id")
           .agg(F.sum("price_dec").alias("amt"), F.count(F.lit(1)).alias("bid_cnt")))
    return _ranked_suppliers(per, n)


def _ranked_suppliers(per: DataFrame, n: int) -> DataFrame:
    ranked = top_n(per, ["window_start"], [F.col("amt").desc(), F.col("supplier_id").asc()], n)
    return ranked.select("window_start", "window_end", F.col("rn").cast("long").alias("rn"), "supplier_id",
                         F.col("amt").cast("double").alias("price_amt"), "bid_cnt")


def bid_window_top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ten-minute window, the two suppliers with the highest price sum, with bid counts."""
    return _top_suppliers(load_bids(spark, data_dir))


def with_arrival_watermark(b: DataFrame, delay_us: int) -> DataFrame:
    """Add ``wm``: the largest bid time among bids that arrived earlier, minus ``delay``."""
    r = running_aggregate(b, [(F.unix_micros("bidtime"), "max", "_maxt")], [F.col("recv_seq")], inclusive=False)
    return r.withColumn("wm", F.timestamp_micros(F.col("_maxt") - F.lit(delay_us))).drop("_maxt")


def kept_tumble_sums(b: DataFrame) -> DataFrame:
    """Two-minute sums over landed bids, without those a stream with a 1 s watermark drops."""
    k = drop_late(add_tumble(with_arrival_watermark(b, ONE_SEC), "bidtime", TWO_MIN), "window_end", "wm")
    return (k.groupBy("window_start", "window_end")
            .agg(F.sum("price_dec").cast("double").alias("price_amt"), F.count(F.lit(1)).alias("bid_cnt")))


def strict_bid_windows(lines: DataFrame, size_us: int, keys: list[str], target: str) -> DataFrame:
    """Price sums and bid counts per window, from a stream of bid lines with a 1 s watermark."""
    ensure_utc(lines.sparkSession)
    sums = {"amt": F.col("price_dec"), "bid_cnt": F.lit(1).cast("long")}
    start_strict_windows(bids(lines), "bidtime", ["recv_seq"], size_us, ONE_SEC, keys, sums, target,
                         target + "_checkpoint").awaitTermination()
    return read_strict_windows(lines.sparkSession, target)


def bid_tumble_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-minute sums from a stream with a 1 s watermark: each window once, late bids left out."""
    w = strict_bid_windows(table_stream(spark, data_dir, "bid_lines"), TWO_MIN, [], run_dir(spark, "bid_sums"))
    return w.select("window_start", "window_end", F.col("amt").cast("double").alias("price_amt"), "bid_cnt")


def bid_window_top_suppliers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two suppliers with the highest price sum of each ten-minute window that a stream with a
    1 s watermark emitted; a window has all its suppliers by then, so it is ranked once."""
    w = strict_bid_windows(table_stream(spark, data_dir, "bid_lines"), TEN_MIN, ["supplier_id"], run_dir(spark, "supplier_sums"))
    return _ranked_suppliers(w, 2)


def bid_supplier_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bid with its supplier's running price total and bid count in arrival order."""
    b = load_bids(spark, data_dir).select("recv_seq", "supplier_id", "price_dec")
    r = running_aggregate(b, [(F.col("price_dec"), "sum", "amt"), (F.lit(1), "count", "running_cnt")],
                          [F.col("recv_seq")], keys=["supplier_id"])
    return r.select("recv_seq", "supplier_id", F.col("price_dec").cast("double").alias("price"),
                    F.col("amt").cast("double").alias("running_amt"),
                    F.col("running_cnt").cast("long").alias("running_cnt"))


# Reference SQL (DuckDB dialect) for the jobs above, over tables registered under their names.
PARSED_BIDS_SQL = r"""
WITH f AS (
  SELECT recv_seq, string_split(regexp_replace(line, ',+$', ''), ',') AS a FROM bid_lines
)
SELECT recv_seq,
       CASE WHEN regexp_full_match(a[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?')
            THEN TRY_CAST(a[1] AS TIMESTAMP) END AS bidtime,
       TRY_CAST(trim(a[2], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38,18)) AS price,
       a[3] AS item, a[4] AS supplier_id, len(a) AS n
FROM f
"""

_BIDS_CTE = "WITH pb AS (" + PARSED_BIDS_SQL + "), b AS (SELECT * FROM pb WHERE n >= 4 AND bidtime IS NOT NULL AND price IS NOT NULL)\n"

BID_LINE_PARSE_SQL = _BIDS_CTE + "SELECT recv_seq, bidtime, CAST(price AS DOUBLE) AS price, item, supplier_id FROM b"

BID_TUMBLE_SUM_SQL = _BIDS_CTE + """
SELECT time_bucket(INTERVAL 2 MINUTE, bidtime) AS window_start,
       time_bucket(INTERVAL 2 MINUTE, bidtime) + INTERVAL 2 MINUTE AS window_end,
       CAST(sum(price) AS DOUBLE) AS price_amt, count(*) AS bid_cnt
FROM b GROUP BY 1, 2
"""

BID_HOP_SUM_SQL = _BIDS_CTE + """, w AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, bidtime) - INTERVAL 1 MINUTE * k AS window_start, price
  FROM b, range(0, 5) t(k)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, CAST(sum(price) AS DOUBLE) AS price_amt
FROM w GROUP BY 1, 2
"""

BID_CUMULATE_SUM_SQL = _BIDS_CTE + """, d AS (
  SELECT date_trunc('day', bidtime) AS day, min(bidtime) AS first_bid FROM b GROUP BY 1
), ends AS (
  SELECT day, time_bucket(INTERVAL 2 MINUTE, first_bid) + INTERVAL 2 MINUTE * k AS window_end
  FROM d, range(1, 721) t(k)
  WHERE time_bucket(INTERVAL 2 MINUTE, first_bid) + INTERVAL 2 MINUTE * k <= day + INTERVAL 1 DAY
)
SELECT e.day AS window_start, e.window_end, CAST(sum(b.price) AS DOUBLE) AS price_amt
FROM ends e JOIN b ON date_trunc('day', b.bidtime) = e.day AND b.bidtime < e.window_end
GROUP BY 1, 2
"""

_TOP_SUPPLIERS_TAIL = """
, per AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, bidtime) AS window_start, supplier_id,
         sum(price) AS amt, count(*) AS bid_cnt
  FROM kept GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY amt DESC, supplier_id ASC) AS rn FROM per
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, rn, supplier_id,
       CAST(amt AS DOUBLE) AS price_amt, bid_cnt
FROM r WHERE rn <= 2
"""

BID_WINDOW_TOP_SUPPLIERS_SQL = _BIDS_CTE + ", kept AS (SELECT * FROM b)" + _TOP_SUPPLIERS_TAIL

_WM_CTE = """, wm AS (
  SELECT *, max(bidtime) OVER (ORDER BY recv_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 1 SECOND AS wm
  FROM b
)
"""

BID_TUMBLE_LATE_DROP_SQL = _BIDS_CTE + _WM_CTE + """
, kept AS (
  SELECT * FROM wm
  WHERE wm IS NULL OR time_bucket(INTERVAL 2 MINUTE, bidtime) + INTERVAL 2 MINUTE > wm
)
SELECT time_bucket(INTERVAL 2 MINUTE, bidtime) AS window_start,
       time_bucket(INTERVAL 2 MINUTE, bidtime) + INTERVAL 2 MINUTE AS window_end,
       CAST(sum(price) AS DOUBLE) AS price_amt, count(*) AS bid_cnt
FROM kept GROUP BY 1, 2
"""

BID_WINDOW_TOP_SUPPLIERS_STREAM_SQL = _BIDS_CTE + _WM_CTE + """
, kept AS (
  SELECT * FROM wm
  WHERE wm IS NULL OR time_bucket(INTERVAL 10 MINUTE, bidtime) + INTERVAL 10 MINUTE > wm
)""" + _TOP_SUPPLIERS_TAIL

BID_SUPPLIER_RUNNING_TOTAL_SQL = _BIDS_CTE + """
SELECT recv_seq, supplier_id, CAST(price AS DOUBLE) AS price,
       CAST(sum(price) OVER w AS DOUBLE) AS running_amt, count(*) OVER w AS running_cnt
FROM b
WINDOW w AS (PARTITION BY supplier_id ORDER BY recv_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
