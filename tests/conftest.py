import os
import tempfile
import time

# Timestamps built and read back in tests are UTC wall-clock values.
os.environ["TZ"] = "UTC"
time.tzset()

import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "eventide-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Tiny scan pieces, so the tests run every bucket and chunk hand-off.
        "eventide.scan.rowsPerBucket": "40",
        "eventide.scan.rowsPerChunk": "300",
        "spark.driver.memory": "4g",
    })
    sc = s.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
