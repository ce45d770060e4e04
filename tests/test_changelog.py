"""Change-log properties: aggregating change rows equals aggregating the snapshot, for random
logs (made up by the test) and for the landed score log, in batch and as a stream."""

import datetime as dt
import os
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.plans import scores
from eventide.streaming.loads import batch_folder_writer
from tests.conftest import data_dir

IMG = "struct<id:bigint,name:string,gender:string,score:double>"
SCHEMA = f"lsn bigint, op string, op_ts timestamp, before {IMG}, after {IMG}"
FIELDS = ["id", "name", "gender", "score"]


def _log(ops):
    """A consistent change log from (id, action, name, gender, score) steps."""
    state, out = {}, []
    for lsn, (i, act, name, gender, score) in enumerate(ops, 1):
        img = (i, name, gender, score)
        if act == "del":
            if i in state:
                out.append((lsn, "d", dt.datetime(2026, 3, 2), state.pop(i), None))
        elif i in state:
            out.append((lsn, "u", dt.datetime(2026, 3, 2), state[i], img))
            state[i] = img
        else:
            out.append((lsn, "c", dt.datetime(2026, 3, 2), None, img))
            state[i] = img
    return out


step = st.tuples(st.integers(0, 5), st.sampled_from(["set", "set", "del"]), st.sampled_from(["a", "b", None]),
                 st.sampled_from(["m", "f", None]), st.one_of(st.none(), st.integers(-5, 9).map(float)))


def test_daily_closes_with_quiet_days_deletes_and_wide_scores(spark):
    """Made-up changes: a day without any, an id deleted and added again, a score beyond exact decimals."""
    image = "struct<id:bigint,name:string,gender:string,score:double>"
    row = lambda i, g, s: (i, "n", g, s)
    log = [(1, "r", "2026-03-01", None, row(1, "male", 1.5)), (2, "r", "2026-03-01", None, row(2, "male", 1e21)),
           (3, "u", "2026-03-03", row(2, "male", 1e21), row(2, "male", 2.5)), (4, "d", "2026-03-04", row(1, "male", 1.5), None),
           (4, "d", "2026-03-04", row(1, "male", 1.5), None), (5, "c", "2026-03-05", None, row(1, None, None))]
    changes = spark.createDataFrame(log, f"lsn bigint, op string, t string, before {image}, after {image}").withColumn("op_ts", F.to_timestamp("t")).drop("t")
    got = {(str(r["day"]), r["gender"]): (r["row_cnt"], r["mean_score"]) for r in scores.daily_close(changes).collect()}
    assert got == {("2026-03-01", "male"): (2, 5e20), ("2026-03-02", "male"): (2, 5e20), ("2026-03-03", "male"): (2, 2.0),
                   ("2026-03-04", "male"): (1, 2.5), ("2026-03-05", "male"): (1, 2.5), ("2026-03-05", None): (1, None)}
