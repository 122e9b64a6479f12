"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from millwatch.session import build_session
from millwatch.sources.tables import DEFAULT_THRESHOLDS, SCHEMAS
from tests import awkward, build


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session that is deliberately not in UTC, since no result may depend on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def captures() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def capture_dir(captures: str) -> str:
    return os.path.join(captures, "sf0.01")


@pytest.fixture(scope="session")
def small_capture_dir(captures: str) -> str:
    return os.path.join(captures, "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return build.write_data_folder(
        tmp_path_factory.mktemp("awkward"), files=3, **awkward.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return build.write_data_folder(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="session")
def thresholds(spark: SparkSession) -> DataFrame:
    rows = [
        {"sensor_type": name, "threshold": threshold}
        for name, threshold in DEFAULT_THRESHOLDS.items()
    ]
    return build.table(spark, "thresholds", rows)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def at_scale() -> Iterator[None]:
    with build.tiny_limits():
        yield


@pytest.fixture
def stage_counts(spark: SparkSession) -> Callable[[str], list[int]]:
    """Return a function that reads a Spark metric, such as ``inputRecords``, for each stage of the test so far."""
    scala_context = spark._jsc.sc()

    def get_stage_metrics(metric_name: str) -> list[int]:
        scala_context.listenerBus().waitUntilEmpty()
        stage_ids = range(first_stage_id, scala_context.dagScheduler().nextStageId())
        tracked_ids = (
            stage_id
            for stage_id in stage_ids
            if spark.sparkContext.statusTracker().getStageInfo(stage_id)
        )
        return [
            getattr(
                scala_context.statusStore().lastStageAttempt(stage_id), metric_name
            )()
            for stage_id in tracked_ids
        ]

    first_stage_id = scala_context.dagScheduler().nextStageId()
    return get_stage_metrics


@pytest.fixture
def shuffle_sizes(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[Callable[[], list[int]]]:
    """Yield a function that returns the bytes on disk for each shuffle in the test, as of the last Parquet write."""
    local_dirs = [
        Path(name)
        for name in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ]
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_write = DataFrameWriter.parquet

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def write_and_record(writer: DataFrameWriter, *args, **options) -> None:
        original_write(writer, *args, **options)
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                sizes[file.name] = file.stat().st_size

    def get_shuffle_sizes() -> list[int]:
        return list(
            sum(
                (Counter({name.split("_")[1]: size}) for name, size in sizes.items()),
                Counter(),
            ).values()
        )

    existing_files, sizes = list_shuffle_files(), {}
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    spark.conf.set(cleanup_key, "false")
    yield get_shuffle_sizes
    spark.conf.unset(cleanup_key)
