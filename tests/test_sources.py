"""Tests for streaming sinks, Kafka record mapping and the shared workspace directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from millwatch import workspace
from millwatch.sources.batches import BatchTable, UpsertTable
from millwatch.sources.kafka import KafkaTopic, messages_to_records, records_to_messages
from millwatch.sources.tables import build_default_thresholds, read_table, write_table
from tests.build import time_at
from tests.compare import assert_rows_equal

SCHEMA = "name STRING, amount INT"


def make_df(spark, values_sql):
    return spark.sql(
        f"SELECT string(name) AS name, int(amount) AS amount FROM VALUES {values_sql} AS t(name, amount)"
    )


def make_failing_df(spark):
    return spark.range(8).selectExpr(
        "IF(id = 7, raise_error('made-up failure'), 'a') AS name", "1 AS amount"
    )


def test_committed_batch_is_immutable(spark, folder):
    table = BatchTable(spark, folder, SCHEMA)
    assert table.read().isEmpty() and table.batch_ids() == []
    for batch_id, amount in ((0, 1), (0, 2), (10, 3)):
        table.append(batch_id, make_df(spark, f"('a', {amount})"))
    assert_rows_equal(table.history(), [("a", 1, 0), ("a", 3, 10)])


def test_failed_write_commits_nothing(spark, folder):
    table = BatchTable(spark, folder, SCHEMA)
    with pytest.raises(PySparkException, match="made-up failure"):
        table.append(0, make_failing_df(spark))
    assert table.read().isEmpty()
    table.append(0, make_df(spark, "('a', 1)"))
    assert_rows_equal(table.read(), [("a", 1)])


def test_overwrite_archives_previous_output_and_failed_write_keeps_current(
    spark, folder
):
    write_table(make_df(spark, "('a', 1)"), folder, "part/table")
    write_table(make_df(spark, "('a', 2)"), folder, "part/table")
    with pytest.raises(PySparkException, match="made-up failure"):
        write_table(make_failing_df(spark), folder, "part/table")
    assert_rows_equal(spark.read.parquet(f"{folder}/part/table"), [("a", 2)])
    (archived_path,) = Path(folder).glob("_superseded/*/part/table")
    assert_rows_equal(spark.read.parquet(str(archived_path)), [("a", 1)])


def test_later_batches_upsert_rows_before_and_after_compaction(spark, folder):
    table = UpsertTable(spark, folder, SCHEMA, ["name"])
    table.compact()
    table.append(0, make_df(spark, "('a', 1), ('b', 1), (NULL, 1)"))
    table.append(1, make_df(spark, "('a', NULL), (NULL, 2)"))
    for _ in range(2):
        assert_rows_equal(table.read(), [("a", None), ("b", 1), (None, 2)])
        table.compact()
    table.append(2, make_df(spark, "('b', 3)"))
    assert_rows_equal(table.read(), [("a", None), ("b", 3), (None, 2)])
    assert not [name for name in table.read().inputFiles() if "batch_id=0" in name]


def test_kafka_records_round_trip_through_messages(spark):
    records = spark.range(3).selectExpr(
        "IF(id = 0, NULL, binary('Kühl')) AS key",
        "binary('{}') AS value",
        "int(pmod(id, 2)) AS partition",
        "id DIV 2 AS offset",
        "TIMESTAMP'2025-03-01 12:00:00Z' AS timestamp",
    )
    messages = records_to_messages(records)
    assert_rows_equal(
        messages,
        [
            (0, None, "{}", time_at()),
            (1, "Kühl", "{}", time_at()),
            (65_536, "Kühl", "{}", time_at()),
        ],
    )
    assert_rows_equal(messages_to_records(messages), records.select("key", "value"))


def test_kafka_topic_passes_starting_position_and_options_to_connector():
    session, messages = Mock(), Mock()
    topic = KafkaTopic(
        session, "broker.invalid:9092", "raw", {"maxOffsetsPerTrigger": "9"}
    )
    options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "maxOffsetsPerTrigger": "9",
    }
    for from_latest, starting_offsets in ((False, "earliest"), (True, "latest")):
        topic.follow(from_latest)
        session.readStream.load.assert_called_with(
            **options, subscribe="raw", startingOffsets=starting_offsets
        )
    topic.read(since=time_at())
    assert session.read.load.call_args.kwargs["startingTimestamp"] == "1740830400000"
    topic.append(0, messages)
    messages.selectExpr().write.save.assert_called_once_with(
        **options, topic="raw", mode="append"
    )


def test_scratch_tables_are_deleted_on_context_exit_without_changing_config(spark):
    original_conf = spark.conf.getAll
    with workspace.scratch(spark) as store:
        scratch_df = store(spark.range(3))
        stored_df = workspace.stored(scratch_df)
        files = scratch_df.inputFiles()
    assert stored_df.count() == 3 and not any(
        Path(name.removeprefix("file://")).exists() for name in files
    )
    assert spark.conf.getAll == original_conf


def test_default_thresholds_match_capture_dataset(spark, capture_dir):
    assert_rows_equal(
        build_default_thresholds(spark), read_table(spark, capture_dir, "thresholds")
    )


def test_intermediate_results_are_checkpointed_to_shared_folder(spark):
    shared_dir = spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    checkpoints_before = set(Path(shared_dir).glob("*/rdd-*"))
    materialized_df = workspace.materialize(spark.range(3))
    assert (
        set(Path(shared_dir).glob("*/rdd-*")) - checkpoints_before
        and materialized_df.count() == 3
    )
    assert shared_dir in workspace.new_folder(spark, "job")


def test_small_cached_shuffle_writes_single_file_without_changing_config(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 50)
    original_conf = session.conf.getAll
    with workspace.cached(
        session.range(500).selectExpr("id DIV 2 AS id").distinct()
    ) as cached_df:
        assert len(write_table(cached_df, folder, "few").inputFiles()) == 1
    assert session.conf.getAll == original_conf


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_cluster_session(None))
    session = make_cluster_session("hdfs:///shared")
    workspace.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
