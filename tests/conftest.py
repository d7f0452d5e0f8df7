import pytest

from tests.messy import generate_messy_tables
from tests.support import write_raw_tables, sample_dir
from tillhouse.session import open_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "3g",
        # Disable the optimising JIT compiler: the tests run thousands of tiny plans that do not benefit from it.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = open_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Raw tables with edge-case rows that can still be published."""
    return write_raw_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def broken(tmp_path_factory):
    """Raw tables with edge-case rows, plus load errors in every source that can have them."""
    return write_raw_tables(
        tmp_path_factory.mktemp("broken"),
        **generate_messy_tables(seed=2, load_errors=True)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "broken", "empty"])
def any_shop(request):
    return request.getfixturevalue(request.param)
