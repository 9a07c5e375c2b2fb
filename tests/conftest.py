import pytest
from pyspark.sql import SparkSession

from matchlake.session import SPARK_CONF
from matchlake.storage.lake import Lake
from tests import odd_export
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # Retry failed tasks, as a cluster would.
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config(map=SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.stream.error.file={temp_dir}/derby.log",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), buckets=4)


@pytest.fixture(scope="session")
def sample():
    """The sample export used for end-to-end job tests."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """A small export of edge cases: nulls, duplicates, ties and malformed files."""
    return odd_export.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample", "odd"])
def export(request):
    return request.getfixturevalue(request.param)
