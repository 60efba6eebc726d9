import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.datasets import physical_plan, write_empty_copy, write_dirty_copy
from tests.inputs import InputTableBuilder
from tests.random_tables import write_random_tables
from tillproof.sources.publishing import ManifestStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session in a time zone with midnight DST transitions, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_data(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_copy(data_root / "sf0.001", tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def random_data(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_random_tables(data_root / "sf0.001", tmp_path_factory.mktemp("random"))


@pytest.fixture(scope="session")
def empty_data(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_copy(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inputs(spark: SparkSession, tmp_path: Path) -> InputTableBuilder:
    return InputTableBuilder(spark, str(tmp_path / "data"))


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[SparkSession]:
    """Configure Spark to shuffle and partition small inputs as it would large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def watching_writes() -> Callable:
    """``with watching_writes(callback):`` passes each write's physical plan to ``callback``."""

    @contextmanager
    def capture_write_plans(callback: Callable[[str], None]) -> Iterator[None]:
        def wrap_write(write: Callable) -> Callable:
            def wrapper(
                writer: DataFrameWriter, *args: object, **options: object
            ) -> None:
                callback(physical_plan(writer._df))
                write(writer, *args, **options)

            return wrapper

        with pytest.MonkeyPatch.context() as patch:
            for name in ("parquet", "csv"):
                patch.setattr(
                    DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
                )
            yield

    return capture_write_plans


@pytest.fixture
def stopping() -> Callable:
    """``with stopping(n):`` injects a failure at the n-th publish and expects the block to fail."""

    @contextmanager
    def inject_failure(at: int, once_published: bool = False) -> Iterator[None]:
        original_publish = ManifestStore.publish
        calls = []

        def publish_or_fail(store: ManifestStore, manifest: dict) -> None:
            calls.append(manifest)
            if len(calls) < at or (len(calls) == at and once_published):
                original_publish(store, manifest)
            if len(calls) >= at:
                raise RuntimeError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(ManifestStore, "publish", publish_or_fail)
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_failure
