import pytest

from storeline.session import build_session
from tests.support import Inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC to catch time-zone-dependent results."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Use a dedicated directory so that other sessions' staged tables aren't counted as orphaned.
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", conf)


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    return Inputs(tmp_path / "in")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
