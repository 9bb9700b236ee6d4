import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from crankline.operators import ordered
from crankline.session import CHECKPOINT_DIR_KEY, build_session
from crankline.sources import files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "crankline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            CHECKPOINT_DIR_KEY: str(temp_dir / "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Reduce the block size to four offsets so that small inputs cross many block boundaries."""
    monkeypatch.setattr(ordered, "BLOCK_BITS", 2)


@pytest.fixture
def settings(spark):
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """Run `check(**parameters)` concurrently for all selected cases and return the current case's result.

    The test's first case runs them all. Small Spark jobs mostly wait on planning and scheduling, so this saves minutes.
    """

    def get_result(check):
        if request.node.nodeid not in finished_cases:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                finished_cases.update(
                    {
                        case.nodeid: pool.submit(check, **case.callspec.params)
                        for case in cases
                    }
                )
        return finished_cases[request.node.nodeid].result()

    return get_result


class CommitFaultInjector:
    """Fails the next commit to a table, simulating a job crash just before or just after the commit."""

    def __init__(self, publish_text):
        self._publish_text, self._armed = publish_text, {}

    def add(self, table_path, after_commit=False):
        self._armed[table_path] = after_commit

    def publish_text(self, spark, path, text):
        table_path = path.rpartition("/_versions/")[0]
        if table_path not in self._armed:
            return self._publish_text(spark, path, text)
        if self._armed.pop(table_path):
            self._publish_text(spark, path, text)
        raise OSError("stopped by the test")


@pytest.fixture
def stops(monkeypatch):
    injector = CommitFaultInjector(files.publish_text)
    monkeypatch.setattr(files, "publish_text", injector.publish_text)
    return injector
