import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tallyworks.session import local_session, session_settings
from tallyworks.storage.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session with task retries and a DST time zone, which must not affect results."""
    settings = {
        "spark.master": "local[4, 2]",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"),
        raw_votes=made_up.make_edge_case_votes(seed=1, count=4000),
        incoming_votes=made_up.make_edge_case_batch(),
        vote_files=made_up.make_malformed_files(),
        vote_archives=made_up.make_edge_case_archives(),
        run_log=made_up.make_edge_case_log(),
        section_electorate=made_up.make_edge_case_register(),
    )


@pytest.fixture(params=["small_data", "odd_data"])
def data(request) -> str:
    """Parametrize over two data directories: the sample election and synthetic edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Provide a function that overrides session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the warehouse"))
