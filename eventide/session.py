"""Session set-up and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, ANSI arithmetic, adaptive execution with
# skew-join splitting so a hot join key is split across tasks at run time, and coalescing
# of small shuffle partitions. (On a large cluster also set
# spark.sql.adaptive.coalescePartitions.parallelismFirst=false so partitions are sized by
# spark.sql.adaptive.advisoryPartitionSizeInBytes rather than by core count.)
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "eventide",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Event times are UTC epoch values; render them in UTC whatever the caller's default."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a private folder of its own, created here and recorded in the session.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    d = tempfile.mkdtemp(prefix="eventide-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    The result survives executor loss and its plan starts at the table. Unlike an RDD
    checkpoint of an uncached plan, the plan runs once.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet``.

    Event times in these tables are UTC, and the jobs render and bucket them in UTC, so the
    session zone is set to UTC here.
    """
    ensure_utc(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
