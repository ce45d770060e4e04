"""Jobs whose result is a property rather than fixed rows: approximate counts, the
processing-time tag, sized output files."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from eventide.plans import pages, students
from eventide.plans.pages import PAGE_HOURLY_VISITORS_EXACT_SQL
from tests.compare import duckdb_views
from tests.conftest import data_dir


def _within(approx, exact):
    return abs(approx - exact) <= (0.1 * exact if exact >= 100 else 5)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_approximate_visitors_within_error(spark, name):
    d = data_dir(name)
    got = {(r.window_start, r.page_id): (r.views, r.approx_visitors)
           for r in pages.page_hourly_visitors_approx(spark, d).collect()}
    exact = duckdb_views(d).execute(PAGE_HOURLY_VISITORS_EXACT_SQL).fetchall()
    want = {(ws, p): (v, e) for ws, p, v, e in exact}
    assert set(got) == set(want)
    assert all(got[k][0] == want[k][0] for k in want)
    ok = sum(_within(got[k][1], want[k][1]) for k in want)
    assert ok >= 0.99 * len(want)


def test_processing_time_is_one_batch_clock(spark):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    rows = pages.page_event_processing_time(spark, data_dir("odd")).collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    stamps = {r.proc_ts for r in rows}
    assert rows and len(stamps) == 1 and None not in stamps
    assert start <= next(iter(stamps)) <= end
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)


def test_upper_function_is_callable_from_sql(spark):
    students.register_name_upper(spark)
    assert spark.sql("SELECT name_upper('straße') AS u").first().u == "STRASSE"


def test_sliding_counts_equal_brute_force_around_span_borders(spark, tables):
    """Made-up events, many at one minute or just ten minutes apart, some without visitor or event id."""
    r = random.Random(3)
    minutes = [k * pages.SPAN + d for k in (-1, 0, 1, 2) for d in (-19, -10, -9, -1, 0, 1, 9, 10, 11)]
    events = [(r.choice([None, 1, 2, 3]), r.choice([None, "a", "b"]), r.choice(minutes)) for _ in range(150)]
    value = lambda guid, event, m: json.dumps({"guid": guid, "eventId": event, "eventTime": m * 60_000 + r.randrange(60_000)}).encode()
    records = [("t", 0, i, dt.datetime(2024, 1, 1), None, value(*e), None) for i, e in enumerate(events)]
    data = tables(page_events=spark.createDataFrame(
        records + records[:20], "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, "
        "headers array<struct<key:string,value:binary>>"))
    windows = defaultdict(list)
    for guid, event, m in events:
        for start in range(m - 9, m + 1):
            windows[start, event].append(guid)
    found = pages.event_type_counts_hop(spark, data).selectExpr("unix_seconds(window_start) div 60 AS m", "event_id", "cnt", "visitors").collect()
    assert len(found) == len(windows)
    assert {(x.m, x.event_id): (x.cnt, x.visitors) for x in found} == {k: (len(v), len({*v} - {None})) for k, v in windows.items()}
