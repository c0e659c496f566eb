import os
from pathlib import Path

import pytest

from tests.support import product, store, write_export
from tillhouse.catalog import QUERIES
from tillhouse.session import get_spark_session
from tillhouse.sources.lake import open_lake


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR that whole queries run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        # Tests run many different short jobs, so the JVM's optimizing JIT compiler is not worth its overhead.
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
        f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
    ]
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return get_spark_session("local[*,2]", settings)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, request):
    return str(data_root / request.config.getoption("--tables"))


@pytest.fixture
def lake(spark, tmp_path):
    """Yield an empty lake with two shuffle partitions, as small inputs need at most two state stores or files."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield open_lake(spark, str(tmp_path / "lake"), incremental=True)
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on a few synthetic bronze rows."""

    def run(
        name,
        sales=(),
        products=(product("P1"),),
        stores=(store("S1"), store("S2", None)),
        files=(),
        **options,
    ):
        export = write_export(
            tmp_path,
            pos_transactions=sales,
            products=products,
            stores=stores,
            pos_files=files,
        )
        return QUERIES[name](spark, export, **options)

    return run
