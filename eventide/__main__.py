"""Run one job by name: ``python -m eventide JOB DATA_DIR [--out PATH] [--show N]``.

Jobs are the functions of ``eventide.plans`` that take ``(spark, data_dir)``. With
``--out`` the result is written as Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import eventide.plans
from eventide.session import build_session


def jobs() -> dict:
    """Every job function by name."""
    out = {}
    for info in pkgutil.iter_modules(eventide.plans.__path__):
        mod = importlib.import_module(f"eventide.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main() -> None:
    """Parse the command line and run (or list) jobs."""
    p = argparse.ArgumentParser(prog="python -m eventide", description="Run an eventide job.")
    p.add_argument("job", nargs="?", help="job name; omit to list the jobs")
    p.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    p.add_argument("--out", help="write the result as Parquet to this path")
    p.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    p.add_argument("--master", default="local[*]")
    a = p.parse_args()
    all_jobs = jobs()
    if not a.job:
        print("\n".join(sorted(all_jobs)))
        return
    if a.job not in all_jobs or not a.data_dir:
        p.error(f"unknown job or missing data_dir; jobs: {', '.join(sorted(all_jobs))}")
    spark = build_session(a.master)
    df = all_jobs[a.job](spark, a.data_dir)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
