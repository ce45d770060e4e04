"""Plan shape: no all-pairs joins, pruned scans, and time buckets as equi-join keys."""

import importlib
import inspect
import re

import pytest

from tests.conftest import data_dir

MODULES = ["bids", "pages", "persons", "scores", "orders", "feeds", "students", "idfeeds", "spend", "words"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_jobs_read_key_and_headers_only_when_decoding_them(spark):
    from eventide.plans import pages
    trace = _plan(pages.page_event_watermark_trace(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*(?:>[^>]*)*)>", trace)
    assert schemas and not any("headers:" in s or re.search(r"(^|,)key:", s) for s in schemas)
    decode = _plan(pages.page_event_topic_decode(spark, data_dir("sf0.001")))
    assert "key:binary" in decode


def test_band_join_uses_time_bucket_key(spark):
    from eventide.plans import feeds
    plan = _plan(feeds.feed_interval_join(spark, data_dir("sf0.001")))
    assert re.search(r"Join \[l_f0#\d+, _lb#\d+L?\], \[r_f0#\d+, _rb#\d+L?\], Inner", plan), plan


def test_rows_are_dealt_out_before_copies_are_dropped(spark):
    from eventide.plans import pages, scores
    for job, table in ((pages.page_event_topic_decode, "page_events"), (scores.score_cdc_changelog, "score_changes")):
        plan = _plan(job(spark, data_dir("sf0.001")))
        # Children follow their parents: nothing below the shuffle collects rows.
        assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange hashpartitioning"):].split("FileScan")[0], table


def test_sliding_counts_deal_visitors_out_once(spark):
    from eventide.plans import pages
    plan = _plan(pages.event_type_counts_hop(spark, data_dir("sf0.001")))
    assert len(re.findall(r"Exchange hashpartitioning\(event_id#\d+, guid#", plan)) == 1
