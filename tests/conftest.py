import os
from collections.abc import Callable, Iterator

import pytest
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession

from placetally.session import build_session
from placetally.sources.lists import inline_table
from placetally.sources.register import Register
from placetally.sources.schemas import SCHEMAS
from tests.messy import generate_messy_tables
from tests.support import write_register

settings.register_profile(
    "spark", max_examples=12, deadline=None, database=None, derandomize=True
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a DST time zone to expose code that applies a zone to the register's timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_register(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_register(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def messy(spark: SparkSession, messy_dir: str) -> Register:
    return Register.from_folder(spark, messy_dir)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a source table name or schema."""
    return lambda rows, schema: inline_table(spark, rows, SCHEMAS.get(schema, schema))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def shuffled(configure: Callable[[str, str], None]) -> Callable[[DataFrame], list[int]]:
    """Return a function that runs a query and reports the rows written by each shuffle.

    Automatic broadcast joins and AQE are disabled to mimic execution on large tables.
    """
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")

    def collect_shuffle_counts(node) -> list[int]:
        children = node.children()
        counts = [
            count
            for i in range(children.size())
            for count in collect_shuffle_counts(children.apply(i))
        ]
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        return counts

    def measure_shuffles(df: DataFrame) -> list[int]:
        df.collect()
        return collect_shuffle_counts(df._jdf.queryExecution().executedPlan())

    return measure_shuffles


@pytest.fixture
def shuffled_within(shuffled: Callable, monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a function that patches a module's ``materialize`` to record shuffle row counts."""

    def track_shuffles(module) -> list[int]:
        counts = []
        original_materialize = module.materialize

        def materialize_spy(df: DataFrame) -> DataFrame:
            counts.extend(shuffled(df))
            return original_materialize(df)

        monkeypatch.setattr(module, "materialize", materialize_spy)
        return counts

    return track_shuffles
