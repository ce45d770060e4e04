"""Rankings that follow a change log as a stream equal a plain replay, record by record."""

import datetime as dt
import random

import pytest

from eventide.operators import replay
from eventide.plans import feeds, scores

SCHEMA = ("lsn long, op string, op_ts timestamp, before struct<id:long,name:string,gender:string,score:double>, "
          "after struct<id:long,name:string,gender:string,score:double>")
START = dt.datetime(2026, 3, 2)


def change(lsn, op, before=None, after=None):
    return lsn, op, START + dt.timedelta(seconds=lsn), before, after


# Made-up changes: ties, a NULL gender, name and score, a row that comes back, a score of 1e21.
LOG = [
    change(1, "r", after=(1, "ann", "f", 5.0)), change(2, "r", after=(2, "bea", "f", 5.0)),
    change(3, "c", after=(3, None, "f", None)), change(4, "c", after=(4, "cy", None, 7.0)),
    change(5, "u", (1, "ann", "f", 5.0), (1, "ann", "f", 1e21)), change(6, "u", (1, "ann", "f", 1e21), (1, "ann", "f", 0.1)),
    change(7, "d", (2, "bea", "f", 5.0)), change(8, "u", (3, None, "f", None), (3, None, "f", 0.1)),
    change(9, "c", after=(2, "bea", "m", 1e-20)), change(10, "d", (4, "cy", None, 7.0)), change(11, "d", None),
    change(12, "d", (1, "ann", "f", 0.1)), change(14, "c", after=(5, "ann", "f", 0.2)),
]


def tables_after_each(log):
    rows = {}
    for lsn, op, at, before, after in log:
        image = before if op == "d" else after
        if image is not None:
            rows.pop(image[0], None)
            if op != "d":
                rows[image[0]] = image
        yield lsn, at, list(rows.values())


def top_two(rows):
    sums = {}
    for _, name, gender, score in rows:
        if gender is not None:
            sums.setdefault((gender, name), []).extend([] if score is None else [score])
    ranked = sorted(((g, n, sum(v) if v else None) for (g, n), v in sums.items()),
                    key=lambda t: (t[0], t[2] is None, -(t[2] or 0), t[1] is None, t[1] or ""))
    out = {}
    for gender, name, amount in ranked:
        rank = sum(g == gender for g, _ in out) + 1
        if rank <= 2:
            out[gender, rank] = (name, amount)
    return out


def follow(spark, tmp_path, batches, start):
    """Land each batch, then run the stream until caught up."""
    landed, target = str(tmp_path / "landed"), str(tmp_path / "target")
    for batch in batches:
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(landed)
        start(spark.readStream.schema(SCHEMA).parquet(landed), target, target + "_checkpoint").awaitTermination()
    return target


def top_two_changes(log):
    want, old = {}, {}
    for lsn, _, rows in tables_after_each(log):
        new = top_two(rows)
        for key in old.keys() | new.keys():
            if key not in old:
                want[lsn, "+I", *key] = new[key]
            elif key not in new:
                want[lsn, "-D", *key] = old[key]
            elif old[key] != new[key]:
                want[lsn, "-U", *key], want[lsn, "+U", *key] = old[key], new[key]
        old = new
    return want


def by_key(changes):
    return {(r["_seq"], r["_op"], r["gender"], r["rn"]): (r["name"], r["score_amt"]) for r in changes.collect()}


@pytest.mark.parametrize("cuts", [[0, 20], [0, 5, 9, 20]])
def test_top_two_changes(spark, tmp_path, cuts):
    # Each batch after the first brings a copy of the record before it.
    batches = [LOG[max(a - 1, 0):b] for a, b in zip(cuts, cuts[1:])]
    target = follow(spark, tmp_path, batches, scores.start_top_two_changes)
    assert by_key(scores.read_top_two_changes(spark, target)) == top_two_changes(LOG)


def made_up_log(records):
    """Random changes of 40 rows with 25 names; most names stand unchanged for long."""
    rnd, rows, log = random.Random(5), {}, []
    for lsn in range(1, records + 1):
        key = rnd.randint(1, 40)
        if key in rows and rnd.random() < 0.3:
            log.append(change(3 * lsn, "d", before=rows.pop(key)))
            continue
        new = (key, f"n{rnd.randint(1, 25)}", rnd.choice(["f", "m", None]), rnd.choice([None, 1.0, 2.0, 5.5, 9.0]))
        log.append(change(3 * lsn, "u" if key in rows else "c", rows.get(key), new))
        rows[key] = new
    return log


@pytest.fixture
def asked(monkeypatch):
    """Replay in slices of 20 versions; lists how many rankings were looked up from all versions."""
    counts, look_up = [], replay.stab_top_n
    monkeypatch.setattr(replay, "SLICE", 20, raising=False)
    monkeypatch.setattr(replay, "stab_top_n", lambda versions, points, **kw: (counts.append(points.count()), look_up(versions, points, **kw))[1])
    return counts


def test_rankings_are_looked_up_per_slice_not_per_record(spark, tables, asked):
    log = made_up_log(300)
    found = scores.score_top2_changelog(spark, tables(score_changes=spark.createDataFrame(log, SCHEMA)))
    assert by_key(found) == top_two_changes(log)
    assert 0 < asked[0] < len(log) / 3


def test_stream_looks_up_rankings_per_slice(spark, tmp_path, asked):
    log = made_up_log(300)
    target = follow(spark, tmp_path, [log[:150], log[140:]], scores.start_top_two_changes)
    assert by_key(scores.read_top_two_changes(spark, target)) == top_two_changes(log)
    assert len(asked) == 2 and 0 < sum(asked) < len(log) / 3


def test_record_history(spark, tmp_path):
    target = follow(spark, tmp_path, [LOG[:6], LOG[5:]], scores.start_records)
    found = {(r["gender"], r["from_lsn"]): (r["to_lsn"], r["best_score"], r["valid_from"], r["valid_to"])
             for r in scores.read_record_history(spark, target).collect()}
    want, stands = {}, {}
    for lsn, at, rows in tables_after_each(LOG):
        for gender in ("f", "m", None):
            best = max((r[3] for r in rows if r[2] == gender and r[3] is not None), default=None)
            begun, score, since = stands.get(gender, (None, None, None))
            if best != score:
                if score is not None:
                    want[gender, begun] = (lsn, score, since, at)
                stands[gender] = (lsn, best, at)
    want |= {(gender, begun): (None, score, since, None) for gender, (begun, score, since) in stands.items() if score is not None}
    assert found == want


def test_sums_take_any_score(spark, tables):
    folder = tables(score_changes=spark.createDataFrame(
        [change(1, "r", after=(1, "a", "f", 1e21)), change(2, "r", after=(2, "a", "f", 1e-20)), change(3, "r", after=(3, "b", "m", 1e-20))], SCHEMA))
    assert {r["name"]: r["score_amt"] for r in scores.score_gender_name_sum(spark, folder).collect()} == {"a": 1e21, "b": 1e-20}
    assert {r["gender"]: r["avg_score"] for r in scores.score_gender_mean(spark, folder).collect()} == {"f": 5e20, "m": 1e-20}


def test_matches_decided_once_per_window(spark, tmp_path):
    schema = "f0 string, f1 string, f2 long"
    left = [("a", "x", 1), ("b", "x", 2), (None, "x", 3), ("b", "x", 10_001), ("a", "x", 10_002), (None, "x", 20_000), ("a", "x", 30_000)]
    right = [("a", "y", 9_999), (None, "y", 10_000), ("a", "y", 10_001), ("b", "y", 30_001)]
    folders = [str(tmp_path / side) for side in ("left", "right")]
    target = str(tmp_path / "target")
    for low, high in ((0, 5_000), (5_000, 10_002), (10_002, 99_999)):
        for rows, folder in zip((left, right), folders):
            spark.createDataFrame([r for r in rows if low <= r[2] < high], schema).write.mode("append").parquet(folder)
        feeds.start_match_windows(*[spark.readStream.schema(schema).parquet(f) for f in folders], target, target + "_checkpoint").awaitTermination()
    row = feeds.read_match_hours(spark, target).first()
    # a; b; NULL against {a}: yes, no, open. b; a against {NULL, a}: open, yes. NULL against none: no. a against {b}: no.
    assert tuple(row)[1:] == (7, 2, 3, 2)
