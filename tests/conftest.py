import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from vialtrack.session import configure


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 snapshots (and odd/)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("vialtrack-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-"))
    configure(session)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
