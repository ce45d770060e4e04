"""Randomised brute-force checks of the join and window operators (inputs made up by the test,
with NULL keys, a hot key, repeated rows and negative times)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from eventide.operators.joins import asof_join, band_join, prefixed, window_not_in_join
from eventide.operators.windows import cumulate_from_steps

COLS = ["f0", "f1", "f2"]


def _feed(rnd, n):
    keys = ["hot"] * 5 + ["a", "b", "c", None]
    return [(rnd.choice(keys), f"t{i}", rnd.randint(-30_000, 30_000)) for i in range(n)]


def test_band_join_equals_brute_force(spark):
    rnd = random.Random(11)
    left, right = _feed(rnd, 150), _feed(rnd, 150)
    right += right[:10]
    ldf = spark.createDataFrame(left, "f0 string, f1 string, f2 bigint")
    rdf = spark.createDataFrame(right, "f0 string, f1 string, f2 bigint")
    for lower, upper, strict in [(-2000, 0, False), (-3600, 3600, True), (-7, 13, False)]:
        j = band_join(prefixed(ldf, "l_", COLS), prefixed(rdf, "r_", COLS), "l_f0", "r_f0", "l_f2", "r_f2",
                      lower, upper, strict)
        got = sorted((r.l_f1, r.r_f1) for r in j.collect())
        want = sorted((l[1], r[1]) for l in left for r in right if l[0] is not None and l[0] == r[0] and (
            (r[2] + lower < l[2] < r[2] + upper) if strict else (r[2] + lower <= l[2] <= r[2] + upper)))
        assert got == want, (lower, upper, strict)


def test_window_not_in_join_equals_brute_force(spark):
    rnd = random.Random(5)
    left, right = _feed(rnd, 200), _feed(rnd, 60)
    ldf = spark.createDataFrame(left, "f0 string, f1 string, f2 bigint")
    rdf = spark.createDataFrame(right, "f0 string, f1 string, f2 bigint")
    got = sorted(r.f1 for r in window_not_in_join(ldf, rdf, "f0", "f2", 10_000, COLS).collect())
    want = []
    for l in left:
        w = l[2] // 10_000
        keys = [r[0] for r in right if r[2] // 10_000 == w]
        if not keys or (l[0] is not None and None not in keys and l[0] not in keys):
            want.append(l[1])
    assert got == sorted(want)


def test_asof_join_equals_brute_force_across_chunks(spark):
    rnd = random.Random(9)
    base = dt.datetime(2026, 3, 2)
    versions = [(rnd.choice(["hot", "hot", "x", "y"]), i, base + dt.timedelta(seconds=rnd.randint(0, 500)),
                 rnd.random() < 0.15, rnd.choice([None, float(rnd.randint(1, 9))])) for i in range(80)]
    facts = [(i, rnd.choice(["hot", "hot", "x", "y", "z", None]), base + dt.timedelta(seconds=rnd.randint(-20, 520)))
             for i in range(300)]
    vdf = spark.createDataFrame(versions, "k string, lsn bigint, t timestamp, gone boolean, v double")
    fdf = spark.createDataFrame(facts, "id bigint, k string, ft timestamp")
    j = asof_join(fdf, vdf, "k", F.col("ft"), F.col("t"), F.col("lsn"), F.struct("gone", "v"), out="p",
                  chunks=17)
    got = {r.id: (None if r.p is None or r.p.gone else r.p.v) for r in j.collect()}
    want = {}
    for i, k, ft in facts:
        cands = [v for v in versions if k is not None and v[0] == k and v[2] <= ft]
        best = max(cands, key=lambda v: (v[2], v[1])) if cands else None
        want[i] = None if best is None or best[3] else best[4]
    assert got == want


def test_cumulate_equals_brute_force(spark):
    rnd = random.Random(4)
    day = 86_400_000_000
    step = 120_000_000
    rows = [(rnd.randint(0, 3 * day), rnd.randint(1, 5)) for _ in range(60)]
    df = spark.createDataFrame([(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=t), v) for t, v in rows],
                               "ts timestamp, v long")
    steps = df.withColumn("s", F.timestamp_micros(F.unix_micros("ts") - F.unix_micros("ts") % step)) \
        .groupBy("s").agg(F.sum("v").alias("v"))
    got = {(r.window_start, r.window_end): r.v for r in cumulate_from_steps(steps, "s", "v", step, day).collect()}
    want = {}
    epoch = dt.datetime(1970, 1, 1)
    for d0 in {t // day for t, _ in rows}:
        first = min(t for t, _ in rows if t // day == d0)
        end = (first // step + 1) * step
        while end <= (d0 + 1) * day:
            want[(epoch + dt.timedelta(microseconds=d0 * day), epoch + dt.timedelta(microseconds=end))] = \
                sum(v for t, v in rows if t // day == d0 and t < end)
            end += step
    assert got == want
