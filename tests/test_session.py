"""Shared-folder handling: jobs write under the session's checkpoint folder."""

from eventide.session import cut_lineage, run_dir, shared_dir


def test_run_dirs_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b
    assert a.startswith(base.replace("file:", ""))


def test_cut_lineage_reads_back_the_same_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = cut_lineage(df, "t")
    assert sorted(tuple(r) for r in cut.collect()) == sorted(tuple(r) for r in df.collect())
    assert "Scan parquet" in cut._jdf.queryExecution().executedPlan().toString()
