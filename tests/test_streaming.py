"""Streaming forms: the final state of a stream equals the batch job, and restarts or
replayed micro-batches neither lose nor repeat rows."""

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.plans import bids, feeds, words
from eventide.sinks import upsert
from eventide.streaming import joins as sjoins
from eventide.streaming import loads, lookups, windows
from eventide.streaming.words import word_count_stream
from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir

ODD = data_dir("odd")


def _split(spark, name, src_dir, out_dir, parts, order_col):
    """Write a table as ``parts`` Parquet files, each one micro-batch, in ``order_col`` order."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    os.makedirs(out_dir, exist_ok=True)
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    for b in range(1, parts + 1):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(out_dir, f"part{b}"))
    return df.schema


def _file_stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true") \
        .parquet(folder)


def _run_to_parquet(df, target, checkpoint, mode="append"):
    q = (df.writeStream.outputMode(mode).foreachBatch(loads.batch_folder_writer(target))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def test_left_join_changes_over_batches_settle_to_the_batch_join(spark, tmp_path):
    ls = _split(spark, "left_feed", ODD, str(tmp_path / "l"), 3, "f2")
    rs = _split(spark, "right_feed", ODD, str(tmp_path / "r"), 3, "f2")
    sjoins.start_left_join_changelog(_file_stream(spark, ls, str(tmp_path / "l")),
                                     _file_stream(spark, rs, str(tmp_path / "r")),
                                     str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    log = sjoins.read_changes(spark, str(tmp_path / "out"))
    assert log.where("_op = '-D'").count() > 0
    final = sjoins.apply_changes(log)
    cols = ["l_f0", "l_f1", "l_f2", "r_f0", "r_f1", "r_f2"]
    ok, msg = same_rows(spark_rows(final, cols), spark_rows(feeds.feed_regular_left_join(spark, ODD), cols))
    assert ok, msg


def test_time_bounded_join_stream_equals_batch(spark, tmp_path):
    ls = _split(spark, "left_feed", ODD, str(tmp_path / "l"), 2, "f2")
    rs = _split(spark, "right_feed", ODD, str(tmp_path / "r"), 2, "f2")
    j = sjoins.time_bounded_join(_file_stream(spark, ls, str(tmp_path / "l")),
                                 _file_stream(spark, rs, str(tmp_path / "r")), -2000, 0, "3650 days")
    _run_to_parquet(j, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "out")).select("l_f0", "l_f1", "l_f2", "r_f0", "r_f1")
    cols = got.columns
    ok, msg = same_rows(spark_rows(got, cols), spark_rows(feeds.feed_interval_join(spark, ODD), cols))
    assert ok, msg


def test_word_count_stream_final_state_equals_batch(spark, tmp_path):
    schema = _split(spark, "documents", ODD, str(tmp_path / "d"), 3, "doc_id")
    counts = word_count_stream(_file_stream(spark, schema, str(tmp_path / "d")))
    _run_to_parquet(counts, str(tmp_path / "out"), str(tmp_path / "ck"), mode="update")
    final = spark.read.parquet(str(tmp_path / "out")).groupBy("word").agg(F.max("cnt").alias("cnt"))
    ok, msg = same_rows(spark_rows(final, ["word", "cnt"]), spark_rows(words.word_running_count(spark, ODD),
                                                                       ["word", "cnt"]))
    assert ok, msg


def test_resumable_load_neither_loses_nor_repeats(spark, tmp_path):
    src = str(tmp_path / "src")
    schema = _split(spark, "spend_lines", ODD, src, 3, "recv_seq")
    held = str(tmp_path / "held")
    shutil.move(os.path.join(src, "part3"), held)
    target, ck = str(tmp_path / "target"), str(tmp_path / "ck")

    def run():
        rows = loads.spend(_file_stream(spark, schema, src)).select("recv_seq", "userid", "order_amount", "dt", "hour")
        loads.start_load(rows, target, ck).awaitTermination()

    run()
    shutil.move(held, os.path.join(src, "part3"))
    run()
    # Forget the last commit, as if the job stopped after writing but before committing:
    # the restart replays that batch under the same id.
    commits = sorted(int(f) for f in os.listdir(os.path.join(ck, "commits")) if f.isdigit())
    os.remove(os.path.join(ck, "commits", str(commits[-1])))
    crc = os.path.join(ck, "commits", f".{commits[-1]}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()
    got = spark.read.parquet(target)
    assert got.count() == got.select("recv_seq").distinct().count()
    want = loads.spend(spark.read.parquet(os.path.join(ODD, "spend_lines.parquet")))
    assert sorted(r.recv_seq for r in got.select("recv_seq").collect()) == \
        sorted(r.recv_seq for r in want.select("recv_seq").collect())


def test_retention_join_stream_equals_batch(spark, tmp_path):
    ls = _split(spark, "left_feed", ODD, str(tmp_path / "l"), 2, "f2")
    rs = _split(spark, "right_feed", ODD, str(tmp_path / "r"), 2, "f2")
    hour = 3_600_000
    j = sjoins.time_bounded_join(_file_stream(spark, ls, str(tmp_path / "l")),
                                 _file_stream(spark, rs, str(tmp_path / "r")), -hour, hour, "3650 days", strict=True)
    _run_to_parquet(j, str(tmp_path / "out"), str(tmp_path / "ck"))
    cols = ["l_f0", "l_f1", "l_f2", "r_f0", "r_f1", "r_f2"]
    got = spark.read.parquet(str(tmp_path / "out")).select(*cols)
    ok, msg = same_rows(spark_rows(got, cols), spark_rows(feeds.feed_join_with_retention(spark, ODD), cols))
    assert ok, msg


def test_window_join_streams_equal_batch(spark, tmp_path):
    cols = ["window_start", "window_end", "l_f0", "l_f1", "l_f2", "r_f0", "r_f1", "r_f2"]
    for how, batch_job in (("inner", feeds.feed_window_inner_join), ("left", feeds.feed_window_left_join)):
        base = tmp_path / how
        ls = _split(spark, "left_feed", ODD, str(base / "l"), 2, "f2")
        rs = _split(spark, "right_feed", ODD, str(base / "r"), 2, "f2")
        # A far-future row on each side moves the watermark past every real window (made-up rows).
        far = spark.createDataFrame([("zz-end", "x", 4_102_444_800_000)], "f0 string, f1 string, f2 bigint")
        far.write.parquet(str(base / "l" / "end"))
        far.write.parquet(str(base / "r" / "end"))
        j = sjoins.window_join_stream(_file_stream(spark, ls, str(base / "l")), _file_stream(spark, rs, str(base / "r")),
                                      "10 seconds", "1 millisecond" if how == "inner" else "0 seconds", how)
        _run_to_parquet(j, str(base / "out"), str(base / "ck"))
        got = spark.read.parquet(str(base / "out")).select(*cols).where("coalesce(l_f0, r_f0) IS NULL "
                                                                         "OR coalesce(l_f0, r_f0) <> 'zz-end'")
        ok, msg = same_rows(spark_rows(got, cols), spark_rows(batch_job(spark, ODD), cols))
        assert ok, (how, msg)


def test_mirrors_follow_the_change_log_across_batches(spark, tmp_path):
    from eventide.plans.scores import FIELDS, current_scores, top_two_per_gender
    from eventide.streaming.mirror import read_mirror, start_ranked_mirror, start_snapshot_mirror

    src = str(tmp_path / "src")
    schema = _split(spark, "score_changes", ODD, src, 3, "lsn")
    # Redeliver the first part after the others: old changes must not win.
    spark.read.parquet(os.path.join(src, "part1")).coalesce(1).write.parquet(os.path.join(src, "part9"))
    base = str(tmp_path / "m")
    start_snapshot_mirror(_file_stream(spark, schema, src), "id", FIELDS, base + "_snap",
                          base + "_ck1").awaitTermination()
    got = read_mirror(spark, base + "_snap", "id bigint", "name string, gender string, score double")
    truth = current_scores(spark.read.parquet(os.path.join(ODD, "score_changes.parquet")))
    ok, msg = same_rows(spark_rows(got, FIELDS), spark_rows(truth, FIELDS))
    assert ok, msg
    start_ranked_mirror(_file_stream(spark, schema, src), "id", FIELDS, "id bigint",
                        "name string, gender string, score double", top_two_per_gender, ["gender", "rn"],
                        ["name", "score_amt"], "gender string, rn bigint", "name string, score_amt double",
                        base + "_mirror", base + "_ranked", base + "_ck2").awaitTermination()
    ranked = upsert.read_table(spark, base + "_ranked", "gender string, rn bigint", "name string, score_amt double")
    cols = ["gender", "rn", "name", "score_amt"]
    ok, msg = same_rows(spark_rows(ranked, cols), spark_rows(top_two_per_gender(truth), cols))
    assert ok, msg


def test_ranked_totals_stream_matches_batch_ranking(spark, tmp_path):
    from eventide.plans.scores import current_scores, top_two_from_totals, top_two_per_gender
    from eventide.streaming.mirror import start_ranked_totals

    src = str(tmp_path / "src")
    schema = _split(spark, "score_changes", ODD, src, 3, "lsn")
    # Redelivered old changes arrive last and must be ignored.
    spark.read.parquet(os.path.join(src, "part1")).coalesce(1).write.parquet(os.path.join(src, "part9"))
    base = str(tmp_path / "t")
    start_ranked_totals(_file_stream(spark, schema, src), "id", top_two_from_totals, ["gender", "rn"],
                        ["name", "score_amt"], "gender string, rn bigint", "name string, score_amt double",
                        base + "_totals", base + "_ranked", base + "_ck").awaitTermination()
    got = upsert.read_table(spark, base + "_ranked", "gender string, rn bigint", "name string, score_amt double")
    truth = top_two_per_gender(current_scores(spark.read.parquet(os.path.join(ODD, "score_changes.parquet"))))
    cols = ["gender", "rn", "name", "score_amt"]
    ok, msg = same_rows(spark_rows(got, cols), spark_rows(truth, cols))
    assert ok, msg


def test_event_minute_counts_stream_equals_batch_without_late_rows(spark, tmp_path):
    from eventide.sources.topic import page_events

    env = spark.read.parquet(os.path.join(ODD, "page_events.parquet"))
    d = page_events(env, require_time=True).select("topic", "partition", "offset", "rt")
    # Records in event-time order over three files, so none is late; two made-up far-future
    # records close every real window.
    ordered = env.join(d, ["topic", "partition", "offset"]).withColumn(
        "_p", F.ntile(3).over(Window.orderBy("rt", "partition", "offset"))).drop("rt")
    folder = str(tmp_path / "env")
    for i in range(1, 4):
        ordered.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"p{i}"))
    far = env.limit(1).select("topic", F.lit(99).alias("partition"), F.lit(10**12).alias("offset"), "timestamp", "key",
                              F.lit('{"guid":1,"eventId":"zz","eventTime":4102444800000}').cast("binary").alias("value"),
                              "headers")
    far.write.parquet(os.path.join(folder, "p9"))
    got_df = windows.event_minute_counts_stream(_file_stream(spark, env.schema, folder))
    _run_to_parquet(got_df, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "out")).where("event_id IS NULL OR event_id <> 'zz'")
    # Delivered in event-time order nothing is late, so every decoded event counts.
    from eventide.operators.windows import add_tumble, micros
    want = add_tumble(d, "rt", micros(1, "min")).join(page_events(env, require_time=True).select(
        "topic", "partition", "offset", "event_id"), ["topic", "partition", "offset"]) \
        .groupBy("window_start", "window_end", "event_id").agg(F.count(F.lit(1)).alias("cnt"))
    cols = ["window_start", "window_end", "event_id", "cnt"]
    ok, msg = same_rows(spark_rows(got, cols), spark_rows(want, cols))
    assert ok, msg


def test_late_bids_over_several_batches_are_dropped_one_by_one(spark, tmp_path):
    schema = _split(spark, "bid_lines", ODD, str(tmp_path / "bids"), 4, "recv_seq")
    stream = _file_stream(spark, schema, str(tmp_path / "bids"))
    got = bids.strict_bid_windows(stream, bids.TWO_MIN, [], str(tmp_path / "out")).select(
        "window_start", "window_end", F.col("amt").cast("double").alias("price_amt"), "bid_cnt")
    want = bids.kept_tumble_sums(bids.load_bids(spark, ODD))
    assert want.agg(F.sum("bid_cnt")).first()[0] < bids.load_bids(spark, ODD).count()
    ok, msg = same_rows(spark_rows(got, want.columns), spark_rows(want, want.columns))
    assert ok, msg
    closed = windows.read_strict_windows(spark, str(tmp_path / "out"), still_open=False)
    assert closed.count() == closed.select("window_start").distinct().count() > 0


def test_lookups_see_students_as_they_stand(spark, tmp_path):
    """Made-up students: one changes between two lookups, one is added later, one loses the gender."""
    def feed(name, column, batches):
        for i, rows in enumerate(batches):
            spark.createDataFrame(rows, f"recv_seq bigint, id bigint, {column} string").coalesce(1).write.parquet(str(tmp_path / name / f"p{i}"))
        return _file_stream(spark, f"recv_seq bigint, id bigint, {column} string", str(tmp_path / name))

    students = spark.createDataFrame([(1, "Ann", "female"), (2, "Bo", "male")], "id bigint, name string, gender string")
    names = feed("names", "name", [[(1, 1, "a"), (3, 1, "b"), (4, 3, "c"), (5, None, "d")], [(11, 1, "e"), (13, 3, "f"), (14, 2, "g"), (15, 9, "h")]])
    genders = feed("genders", "gender", [[(2, 1, "male"), (3, 1, None), (6, 3, "female")], [(12, 3, "male"), (14, 2, None), (16, 9, "male"), (17, None, "male")]])
    lookups.start_live_lookup(names, genders, students, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    got = sorted(tuple(r) for r in lookups.read_lookups(spark, str(tmp_path / "out")).collect())
    assert got == [(1, 1, "a", "Ann", "female"), (3, 1, "b", "Ann", None), (11, 1, "e", "Ann", None), (13, 3, "f", None, "male"), (14, 2, "g", "Bo", None)]


def test_rows_wait_an_hour_for_their_match(spark, tmp_path):
    """Both feeds in three batches by time of arrival, and made-up rows that arrive much later and empty the state."""
    for name in ("left_feed", "right_feed"):
        schema = _split(spark, name, ODD, str(tmp_path / name), 3, "f2")
        late = spark.createDataFrame([("none", "x", 10**13 + i) for i in range(2)], schema)
        for i in range(2):
            late.where(F.col("f2") == 10**13 + i).coalesce(1).write.parquet(str(tmp_path / name / f"part{8 + i}"))
    left, right = (_file_stream(spark, schema, str(tmp_path / name)) for name in ("left_feed", "right_feed"))
    query = loads.start_load(sjoins.retained_join(left, right, 3_600_000), str(tmp_path / "out"), str(tmp_path / "ck"))
    query.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out")).where("l_f0 <> 'none'")
    whole = feeds.regular_join(*(spark.read.parquet(os.path.join(ODD, f"{n}_feed.parquet")) for n in ("left", "right")), "inner")
    ok, msg = same_rows(spark_rows(got, feeds.OUT), spark_rows(whole.where("abs(l_f2 - r_f2) < 3600000"), feeds.OUT))
    assert ok, msg
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < 10
