"""Small hand-built cases with known answers, run through the jobs end to end."""

import datetime as dt
import json

from pyspark.sql import Row

from eventide.plans import bids, feeds, scores, words


def _bid_lines(spark):
    minutes = [5, 7, 9, 11, 13, 17, 19, 21, 23, 25, 27]
    prices = [4, 2, 5, 3, 1, 6, 2, 5, 3, 1, 6]
    items = "CADBEFGHEQR"
    sups = [1, 1, 2, 2, 1, 2, 3, 1, 3, 3, 2]
    rows = [(i + 1, f"2020-04-15 08:{m:02d}:00.000,{p},{it},supplier{s}")
            for i, (m, p, it, s) in enumerate(zip(minutes, prices, items, sups))]
    return spark.createDataFrame(rows, "recv_seq bigint, line string")


def _at(h, m):
    return dt.datetime(2020, 4, 15, h, m)


def test_bid_windows(spark, tables):
    d = tables(bid_lines=_bid_lines(spark))
    tumble = bids.bid_tumble_sum(spark, d).orderBy("window_start").collect()
    assert len(tumble) == 11 and tumble[0].window_start == _at(8, 4) and tumble[-1].window_start == _at(8, 26)
    assert _at(8, 14) not in {r.window_start for r in tumble}
    hop = [r.price_amt for r in bids.bid_hop_sum(spark, d).orderBy("window_start").collect()]
    assert hop == [4, 4, 6, 6, 11, 7, 10, 8, 9, 4, 4, 1, 7, 6, 8, 8, 13, 7, 10, 8, 9, 4, 10, 7, 7, 6, 6]
    cum = bids.bid_cumulate_sum(spark, d).orderBy("window_end").collect()
    assert len(cum) == 478 and {r.window_start for r in cum} == {dt.datetime(2020, 4, 15)}
    assert [r.price_amt for r in cum[:12]] == [4, 6, 11, 14, 15, 15, 21, 23, 28, 31, 32, 38]
    assert {r.price_amt for r in cum[12:]} == {38}
    top = bids.bid_window_top_suppliers(spark, d).orderBy("window_start", "rn").collect()
    got = [(r.supplier_id, r.price_amt, r.bid_cnt) for r in top]
    assert got == [("supplier1", 6, 2), ("supplier2", 5, 1), ("supplier2", 9, 2), ("supplier3", 2, 1),
                   ("supplier2", 6, 1), ("supplier1", 5, 1)]


def test_bid_line_rules(spark, tables):
    # Made-up lines covering the parse rules: decimal comma, short line, bad date, spaces, n/a.
    lines = ["2026-03-04 14:31:00.000,2,44,K42,sup-00012", "2026-03-04 14:31:00,3.5,A1", "2026-0304 14:31:00,1,A,s",
             "2026-03-04 14:31:00.5, 1.25 ,A, s ", "2026-03-04 14:31:00,n/a,A,s", "", "   ",
             "2026-03-04 14:31:00,1,A,s,,,", "2026-03-04 14:31:00,1,A,,"]
    d = tables(bid_lines=spark.createDataFrame(list(enumerate(lines, 1)), "recv_seq bigint, line string"))
    got = {r.recv_seq: r for r in bids.bid_line_parse(spark, d).collect()}
    assert set(got) == {1, 4, 8}
    assert (got[1].price, got[1].item, got[1].supplier_id) == (2.0, "44", "K42")
    assert (got[4].price, got[4].supplier_id, got[4].bidtime) == (1.25, " s ", dt.datetime(2026, 3, 4, 14, 31, 0, 500000))
    assert {r.recv_seq for r in bids.bid_line_quarantine(spark, d).collect()} == {2, 3, 5, 6, 7, 9}


def _feed(spark, rows):
    return spark.createDataFrame(rows, "f0 string, f1 string, f2 bigint")


def test_window_not_in_join_null_rules(spark, tables):
    left = _feed(spark, [("1", "a", 1), ("2", "b", 2), (None, "c", 3), ("3", "d", 10_001), (None, "e", 20_001),
                         ("4", "f", 20_002)])
    right = _feed(spark, [("1", "x", 5), ("1", "y", 6), (None, "z", 10_005)])
    d = tables(left_feed=left, right_feed=right)
    got = sorted((r.f2, r.f0) for r in feeds.feed_window_anti_join(spark, d).collect())
    assert got == [(2, "2"), (20_001, None), (20_002, "4")]


def test_interval_and_window_bounds(spark, tables):
    left = _feed(spark, [("1", "a", 1000)])
    right = _feed(spark, [("1", "p", 999), ("1", "q", 3000), ("1", "r", 3001), ("1", "s", 10_000)])
    d = tables(left_feed=left, right_feed=right)
    assert [r.r_f1 for r in feeds.feed_interval_join(spark, d).collect()] == ["q"]
    assert sorted(r.r_f1 for r in feeds.feed_window_inner_join(spark, d).collect()) == ["p", "q", "r"]
    assert len(feeds.feed_regular_inner_join(spark, d).collect()) == 4
    padded = [r for r in feeds.feed_window_right_join(spark, d).collect() if r.l_f0 is None]
    assert [r.r_f1 for r in padded] == ["s"]


def test_score_changes_follow_updates_and_deletes(spark, tables):
    g = "m"
    rec = [(1, "c", None, (1, "p", g, 90.0)), (2, "c", None, (2, "q", g, 80.0)), (3, "c", None, (3, "r", g, 70.0)),
           (4, "c", None, (4, "r", g, 26.0)), (5, "u", (1, "p", g, 90.0), (1, "p", g, 60.0)),
           (6, "d", (2, "q", g, 80.0), None), (7, "d", (1, "p", g, 60.0), None),
           (8, "d", (3, "r", g, 70.0), None), (9, "d", (4, "r", g, 26.0), None)]
    schema = ("lsn bigint, op string, op_ts timestamp, before struct<id:bigint,name:string,gender:string,score:double>, "
              "after struct<id:bigint,name:string,gender:string,score:double>")
    df = spark.createDataFrame([(lsn, op, dt.datetime(2026, 3, 2), b, a) for lsn, op, b, a in rec], schema)
    d = tables(score_changes=df)
    log = scores.score_top2_changelog(spark, d).orderBy("_seq", "rn", "_op").collect()
    got = [(r._seq, r._op, r.rn, r.name, r.score_amt) for r in log]
    assert got == [
        (1, "+I", 1, "p", 90.0), (2, "+I", 2, "q", 80.0),
        (4, "+U", 1, "r", 96.0), (4, "-U", 1, "p", 90.0), (4, "+U", 2, "p", 90.0), (4, "-U", 2, "q", 80.0),
        (5, "+U", 2, "q", 80.0), (5, "-U", 2, "p", 90.0),
        (6, "+U", 2, "p", 60.0), (6, "-U", 2, "q", 80.0),
        (7, "-D", 2, "p", 60.0),
        (8, "+U", 1, "r", 26.0), (8, "-U", 1, "r", 96.0),
        (9, "-D", 1, "r", 26.0)]
    assert scores.score_cdc_snapshot(spark, d).count() == 0


def test_score_aggregates_after_prefix(spark, tmp_path):
    g = "m"
    rec = [(1, "c", None, (1, "p", g, 90.0)), (2, "c", None, (2, "q", g, 80.0)), (3, "c", None, (3, "r", g, 70.0)),
           (4, "c", None, (4, "r", g, 26.0)), (5, "u", (1, "p", g, 90.0), (1, "p", g, 60.0)),
           (6, "d", (2, "q", g, 80.0), None)]
    schema = ("lsn bigint, op string, op_ts timestamp, before struct<id:bigint,name:string,gender:string,score:double>, "
              "after struct<id:bigint,name:string,gender:string,score:double>")
    spark.createDataFrame([(lsn, op, dt.datetime(2026, 3, 2), b, a) for lsn, op, b, a in rec], schema) \
        .write.parquet(str(tmp_path / "score_changes.parquet"))
    d = str(tmp_path)
    assert scores.score_gender_max(spark, d).collect()[0].max_score == 70.0
    assert scores.score_gender_mean(spark, d).collect()[0].avg_score == 52.0
    top = scores.score_top2_per_gender_jdbc(spark, d).orderBy("rn").collect()
    assert [(r.name, r.score_amt) for r in top] == [("r", 96.0), ("p", 60.0)]


def _envelope(spark, topic, values):
    rows = [Row(topic=topic, partition=0, offset=i, timestamp=dt.datetime(2026, 3, 2, 0, 0, i),
                key=None, value=None if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                       "key binary, value binary")


def test_tokenizer_rule(spark):
    df = spark.createDataFrame([(" a b ",), ("",), ("  ",), ("x\ty",), (" z",)], "line string")
    from pyspark.sql import functions as F
    got = [r.w for r in df.select(words.line_words(F.col("line")).alias("w")).collect()]
    assert got == [["", "a", "b"], [""], [], ["x", "y"], [" z"]]


def test_name_upper_uses_full_unicode_mapping(spark, tables):
    from eventide.plans import students
    # Made-up names: a sharp s becomes two letters, CJK has no case, spaces are kept.
    names = [(1, "straße "), (2, "zoë"), (3, "石远兰"), (4, None), (5, " ǆemal")]
    d = tables(student_dim=spark.createDataFrame([(i, n, "male") for i, n in names], "id bigint, name string, gender string"))
    got = {r.id: r.name_upper for r in students.student_name_upper_udf(spark, d).collect()}
    assert got == {i: (n.upper() if n is not None else None) for i, n in names}
    assert got[1] == "STRASSE "
