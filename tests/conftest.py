import pytest

from roadrisk.session import create_session
from roadrisk.sources import scratch
from tests import made_up
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "2g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so run the tests in an unusual one.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return made_up.write_dataset(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return made_up.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(
    params=[scratch.BROADCAST_ROW_LIMIT, 10, 0], ids=["broadcast", "hashed", "sorted"]
)
def any_join(request, monkeypatch) -> None:
    """Run the test with each join strategy for a lookup table of about twenty rows."""
    monkeypatch.setattr(scratch, "BROADCAST_ROW_LIMIT", request.param)
