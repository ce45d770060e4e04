"""Topic records that must not decode, or must not stop a job. All records are made up."""

import datetime as dt

from eventide.plans import pages
from eventide.streaming.loads import load_raw_page_values, read_raw_page_values

PAGE = ("topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, "
        "headers array<struct<key:string,value:binary>>")
PERSON = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
AT = dt.datetime(2026, 3, 2)


def page_rows(*values):
    return [("page-events", 0, i, AT, None, v.encode(), None) for i, v in enumerate(values)]


def person_rows(*values):
    return [("person-info", 0, i, AT, None, v.encode()) for i, v in enumerate(values)]


BAD = ["{'guid':1}", '{"guid":2} trailing', '{"guid":3} {"guid":4}', '{"guid":5},{"guid":6}', '{"guid":7', "7", "", "[]", "null"]


def test_only_one_json_object_decodes(spark, tables):
    data = tables(page_events=spark.createDataFrame(page_rows('{"guid":1}', *BAD), PAGE))
    assert [r["guid"] for r in pages.page_event_topic_decode(spark, data).collect()] == [1]
    left = pages.page_event_quarantine(spark, data).collect()
    assert sorted(bytes(r["value"]).decode() if isinstance(r["value"], (bytes, bytearray)) else r["value"] for r in left) == sorted(BAD)


def test_far_event_time_has_no_timestamp(spark, tables):
    data = tables(page_events=spark.createDataFrame(page_rows('{"guid":1,"eventTime":"99999999999999999"}'), PAGE))
    row = pages.page_event_topic_decode(spark, data).first()
    assert (row["event_time"], row["rt"]) == (99999999999999999, None)


def test_copy_delivered_after_a_restart_counts_once(spark, tmp_path):
    source, target, checkpoint = (str(tmp_path / n) for n in ("in", "out", "chk"))
    for _ in range(2):
        spark.createDataFrame(page_rows("a", "b"), PAGE).coalesce(1).write.mode("append").parquet(f"{source}/page_events.parquet")
        load_raw_page_values(spark, source, target, checkpoint)
    assert sorted(r["value_text"] for r in read_raw_page_values(spark, target).collect()) == ["a", "b"]
