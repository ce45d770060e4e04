"""Values of any size and texts of any content pass through jobs unchanged."""

import pytest
from eventide.plans.students import student_csv_scan
from eventide.sinks import upsert

TEXTS = ["\\N", "\\\\N", "\\", "", " a ", "a\nb", "a\r\nb", "# no comment\n# nor this", "x|y\\", 'q"', "x,y", None]


def test_students_keep_line_feeds_and_quotes_in_csv(spark, tables):
    rows = [(i, t, "f") for i, t in enumerate(TEXTS)] + [(i, f"name {i}", None) for i in range(100, 2500)]
    found = student_csv_scan(spark, tables(student_dim=spark.createDataFrame(rows, "id long, name string, gender string")))
    assert sorted(map(tuple, found.collect())) == rows


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_upsert_log_keeps_any_text(spark, tmp_path, fmt):
    rows = [(f"key {t}", i, t) for i, t in enumerate(TEXTS)]
    records = upsert.upsert_records(spark.createDataFrame(rows, "k string, n long, v string"), ["k"], ["n", "v"], fmt)
    upsert.write_batch(records, str(tmp_path), 0)
    found = upsert.read_table(spark, str(tmp_path), "k string", "n long, v string", fmt)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == rows
