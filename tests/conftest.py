import os
import tempfile

import pytest

from eventide.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A data set under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventide-tests-")
    s = build_session("local[4]", app="eventide-tests", shuffle_partitions=4,
                      extra={"spark.local.dir": scratch})
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture
def tables(tmp_path, spark):
    """Write small named tables as Parquet into a fresh folder and return the folder."""
    def write(**frames):
        for name, df in frames.items():
            df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write
