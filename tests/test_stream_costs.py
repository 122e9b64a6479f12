"""Check that micro-batches are bounded and ordered, and that per-batch reads do not grow with stream history."""

import pytest
from pyspark.errors import StreamingQueryException

from millwatch.functions.clock import MINUTE
from millwatch.sources.tables import stream_table
from millwatch.streaming import hourly, state
from millwatch.streaming.alerts import AlertThrottle, Notifier
from millwatch.streaming.dashboards import ActiveSensors
from millwatch.streaming.dedup import Deduplicator
from millwatch.streaming.exports import Exporter
from millwatch.streaming.features import FeatureEnricher, FeatureStream
from millwatch.streaming.hourly import HourlyTable, to_hour_index
from millwatch.streaming.silence import SilenceMonitor
from tests import awkward
from tests.build import (
    IncrementalSource,
    time_at,
    make_message_rows,
    payload,
    make_reading_rows,
    readings,
)
from tests.compare import assert_rows_equal


def make_hourly_sums_table(spark, folder):
    return HourlyTable(
        spark,
        folder,
        "event_time TIMESTAMP_NTZ, value DOUBLE",
        ["event_time"],
        ["sum(value) AS value"],
    )


def test_unordered_table_is_streamed_in_ordered_batches_and_read_once(
    spark, folder, awkward_dir, at_scale
):
    job = Deduplicator(spark, folder)
    query = job.start(stream_table(spark, awkward_dir, "readings", job.order))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        awkward.tables()["readings"]
    )
    batch_ids = [
        row.batch_id for row in job.passed.history().orderBy("received_at").collect()
    ]
    assert batch_ids == sorted(batch_ids) and batch_ids[-1] >= 2


def test_batch_reads_dedup_state_once(spark, folder, stage_counts):
    rows = make_reading_rows(
        *({"event_time": time_at(step % 1990)} for step in range(2000))
    )
    job = Deduplicator(spark, folder)
    source = IncrementalSource(spark, folder, "readings")
    job.catch_up(source.send(rows[:1000]))
    stream = source.send(rows[1000:])
    prior_stage_count = len(stage_counts("inputRecords"))
    job.catch_up(stream)
    assert 2000 <= sum(stage_counts("inputRecords")[prior_stage_count:]) < 2100
    assert (job.passed.read().count(), job.resends.read().count()) == (1990, 10)


def test_deduplicator_handles_duplicates_nulls_and_empty_batches(spark, folder):
    original, null_sensor, late, null_event_time, null_received_at, tied = (
        make_reading_rows(
            {"value": None},
            {"sensor_id": None},
            {"event_time": time_at(days=-2)},
            {"event_time": None},
            {"received_at": None},
            {"event_time": time_at(), "received_at": time_at(), "value": -1.0},
        )
    )
    job = Deduplicator(spark, folder)
    source = IncrementalSource(spark, folder, "readings")
    for batch in (
        [],
        2 * [tied, original, null_sensor, late, null_event_time, null_received_at],
        [],
        3 * [null_sensor],
    ):
        job.catch_up(source.send(batch))
    assert_rows_equal(
        job.passed.read().select("reading_id", "sensor_id", "value"),
        [(1, "a", None), (2, None, 20.0)],
    )
    assert_rows_equal(job.too_late.read().select("reading_id"), [(3,), (3,)])
    assert_rows_equal(
        job.resends.read(),
        [(time_at(), "a", 3), (time_at(1), None, 1), (time_at(1), None, 3)],
    )


@pytest.mark.parametrize(
    ("make_job", "table"),
    [
        (FeatureStream, "readings"),
        (Deduplicator, "readings"),
        (SilenceMonitor, "readings"),
        (lambda spark, folder: Exporter(spark, folder, MINUTE), "readings"),
        (FeatureEnricher, "processed_messages"),
        (AlertThrottle, "alert_messages"),
    ],
)
def test_out_of_order_batch_fails_job(spark, folder, make_job, table):
    early, late = (
        make_reading_rows({}, {})
        if table == "readings"
        else make_message_rows(payload(), payload())
    )
    job = make_job(spark, folder)
    source = IncrementalSource(spark, folder, table)
    job.catch_up(source.send([{**late, "received_at": time_at(days=5)}]))
    with pytest.raises(StreamingQueryException, match="goes back in"):
        job.catch_up(source.send([early]))


def test_rows_read_per_batch_stay_bounded_across_restart(spark, folder, monkeypatch):
    monkeypatch.setattr(hourly, "MAX_PIECES", 3)
    files_per_batch = []
    for batch_id in range(20):
        if batch_id in (0, 10):
            table = make_hourly_sums_table(spark, folder)
        # Each batch has one current reading and one late-arriving reading for the first hour.
        batch_df = readings(
            spark, {"value": 1.0}, {"event_time": time_at(hours=7 * batch_id + 1)}
        ).coalesce(1)
        merged_df = table.merge(batch_id, batch_df, ["event_time"])
        assert_rows_equal(
            table.fold(merged_df).select("value"), [(batch_id + 1.0,), (20.0,)]
        )
        files_per_batch.append(merged_df.inputFiles())
    rows_read = [spark.read.parquet(*paths).count() for paths in files_per_batch[1:]]
    assert max(rows_read[10:]) == max(rows_read[:6]) == 7


def test_keyed_state_survives_full_snapshots_replays_and_restart(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "FULL_VERSION_EVERY", 3)
    keys_per_batch = ["ab", "a", "", "c", "a", "", "a", "c"]
    for step, batch_id in enumerate((0, 1, 2, 3, 3, 4, 4, 5, 6, 7)):
        if step in (0, 7):
            state_table = state.KeyedStateTable(
                spark, str(tmp_path), "name STRING, version INT", "name"
            )
        latest_versions = {
            key: version
            for version, keys in enumerate(keys_per_batch[:batch_id])
            for key in keys
        }
        assert_rows_equal(
            state_table.before(batch_id), 2 * list(latest_versions.items())
        )
        keys = f"explode(regexp_extract_all('{2 * keys_per_batch[batch_id]}', '.', 0))"
        state_table.hand_on(
            batch_id, spark.sql(f"SELECT {keys} AS name, {batch_id} AS version")
        )
    assert min(path.name for path in tmp_path.glob("batch_id=*")) == "batch_id=3"


def test_idle_sensor_window_state_is_retained_without_rewrite(spark, folder):
    rows = make_reading_rows(
        *(
            {"sensor_id": name, "value": value}
            for name, value in zip("aaba", (1.0, 2.0, 50.0, 6.0))
        )
    )
    job = FeatureStream(spark, folder)
    source = IncrementalSource(spark, folder, "readings")
    for batch in (rows[:2], rows[2:3], rows[3:]):
        job.catch_up(source.send(batch))
    assert_rows_equal(
        spark.read.parquet(f"{folder}/windows/batch_id=1").select("sensor_id"), [("b",)]
    )
    assert_rows_equal(
        job.features.read()
        .filter("window_count > 0")
        .select("sensor_id", "mean_value"),
        [("a", 3.0)],
    )


def test_expired_hours_are_deleted_without_breaking_replay(spark, tmp_path):
    table = make_hourly_sums_table(spark, str(tmp_path))
    for batch_id in (0, 1, 2, 3, 3):
        hour = to_hour_index(time_at(days=batch_id))
        table.add(
            batch_id,
            readings(spark, {"event_time": time_at(days=batch_id)}),
            forget_before=hour,
        )
        assert table.read(batch_id - 1, [hour - 24]).count() == min(batch_id, 1)
        assert table.read(batch_id, range(hour - 100, hour + 1)).count() == 1
    assert sorted(path.name for path in tmp_path.glob("batch_id=*")) == [
        "batch_id=2",
        "batch_id=3",
    ]


@pytest.mark.parametrize(
    ("job_type", "table"), [(Notifier, "alert_messages"), (ActiveSensors, "readings")]
)
def test_starting_from_latest_skips_backlog(spark, folder, tmp_path, job_type, table):
    old, new = (
        make_reading_rows({}, {})
        if table == "readings"
        else make_message_rows(payload(), payload())
    )
    job = job_type(spark, folder)
    source = IncrementalSource(spark, folder, table)
    source.send([old])
    for file in tmp_path.glob("out/feed/*/*.parquet"):
        file.write_bytes(
            b"Damage made up for the test: any attempt to read this file fails."
        )
    job.catch_up(source.stream(), from_latest=True)
    job.catch_up(source.send([new]), from_latest=True)
    (row,) = (job.notices if job_type is Notifier else job.board).read().collect()
    assert row.message_id == 2 if job_type is Notifier else row.readings == 1
