"""Custom operators against brute-force versions, with many small chunks and a hot key."""

import random

from pyspark.sql import functions as F

from eventide.operators import copies
from eventide.operators.intervals import levels_for, stab_top_n
from eventide.operators.running import in_order, running_aggregate


def _rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else f"k{rnd.randint(0, 9)}")
        pos = rnd.randint(0, 60)  # repeated positions: ties broken by the second order column
        val = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        rows.append((i, key, pos, val))
    return rows


def _brute(rows, how, keyed, inclusive):
    out = {}
    for r in rows:
        earlier = [x for x in rows if (not keyed or x[1] == r[1]) and ((x[2], x[0]) < (r[2], r[0])
                                                                       or (inclusive and x[0] == r[0]))]
        vals = [x[3] for x in sorted(earlier, key=lambda x: (x[2], x[0])) if x[3] is not None]
        if how == "sum":
            out[r[0]] = sum(vals) if vals else None
        elif how == "count":
            out[r[0]] = len(vals)
        elif how == "max":
            out[r[0]] = max(vals) if vals else None
        else:
            out[r[0]] = vals[-1] if vals else None
    return out


def test_chunked_running_aggregate_equals_brute_force(spark):
    rows = _rows(300, 7)
    df = spark.createDataFrame(rows, "id long, k string, pos long, v long")
    for how in ["sum", "count", "max", "last"]:
        for keyed in (False, True):
            for inclusive in (True, False):
                r = running_aggregate(df, [(F.col("v"), how, "o")], [F.col("pos"), F.col("id")],
                                      keys=["k"] if keyed else None, inclusive=inclusive, chunks=23)
                got = {x.id: x.o for x in r.collect()}
                assert got == _brute(rows, how, keyed, inclusive), (how, keyed, inclusive)


def test_chunks_stay_balanced_with_a_stray_time_and_a_shared_one(spark):
    # One position far below the others, and one that 4,000 of 10,000 rows share.
    df = spark.range(10_000).selectExpr("id", "CASE WHEN id = 0 THEN -1000000000000 WHEN id < 4000 THEN 5 ELSE id END AS pos")
    sizes = [r["count"] for r in in_order(df, [F.col("pos"), F.col("id")], 10).groupBy("_chunk").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 2_000


def test_running_aggregate_reads_its_input_once_and_sorts_no_table_in_one_task(spark, tables):
    source = tables(t=spark.range(100).selectExpr("id", "id % 7 AS k"))
    df = spark.read.parquet(source + "/t.parquet")
    r = running_aggregate(df, [(F.col("k"), "sum", "o")], [F.col("id")])
    plan = r._jdf.queryExecution().executedPlan().toString()
    assert source not in plan and "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    assert [x.o for x in r.orderBy("id").collect()][:4] == [0, 1, 3, 6]


def test_stab_top_n_equals_brute_force(spark):
    rnd = random.Random(3)
    intervals = []
    for i in range(200):
        g = rnd.choice(["a", "b", None])
        s = rnd.randint(0, 90)
        e = s + rnd.randint(1, 40)
        intervals.append((g, f"n{i % 37}", s, e, rnd.choice([None, rnd.randint(0, 20)])))
    points = [(q, rnd.choice(["a", "b", None]), rnd.randint(-1, 130)) for q in range(120)]
    iv = spark.createDataFrame(intervals, "g string, name string, s long, e long, v long")
    pt = spark.createDataFrame(points, "q long, g string, p long")
    order = [F.col("v").desc_nulls_last(), F.col("name").asc_nulls_last(), F.col("s").asc()]
    res = stab_top_n(iv, pt, ["g"], "s", "e", "p", order, 2, levels_for(140), ["name", "v", "s"], ["q"])
    got = {}
    for r in res.collect():
        got.setdefault(r.q, []).append((r.rn, r.name, r.v, r.s))
    for q, g, p in points:
        cover = [x for x in intervals if x[0] == g and x[2] <= p < x[3]]
        cover.sort(key=lambda x: (x[4] is None, -(x[4] or 0), x[1], x[2]))
        want = [(i + 1, x[1], x[4], x[2]) for i, x in enumerate(cover[:2])]
        assert sorted(got.get(q, [])) == want, (q, g, p)


def test_drop_copies_makes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(copies, "TASK_ROWS", 50)
    rows = spark.range(1_000).selectExpr("id % 900 AS k", "CAST(NULL AS STRING) AS v")
    once = copies.drop_copies(rows, ["k"])
    assert once.rdd.getNumPartitions() == 21
    assert sorted(r.k for r in once.collect()) == list(range(900))


def test_drop_copies_keeps_tasks_small_with_many_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(copies, "TASK_ROWS", 50)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        once = copies.drop_copies(spark.range(1_000).selectExpr("id % 900 AS k"), ["k"])
        assert once.rdd.getNumPartitions() == 21
        assert once.count() == 900
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
