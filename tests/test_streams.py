"""Test that streaming results are independent of batch boundaries, job restarts and batch replays."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from operator import itemgetter
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from millwatch.functions.clock import HOUR, MINUTE, timestamp, utc_now
from millwatch.models.baselines import fit_baselines
from millwatch.operators import points, sketches
from millwatch.operators.detection import parse_published_verdicts
from millwatch.operators.messages import accepted
from millwatch.plans import (
    HISTORY_END,
    alerting_sql,
    detection_sql,
    feed_sql,
    learning_sql,
    live_sql,
    storage_sql,
)
from millwatch.sources.store import PointStore
from millwatch.sources.tables import read_table
from millwatch.streaming.alerts import (
    AlertCounter,
    AlertThrottle,
    IncidentTracker,
    Notifier,
)
from millwatch.streaming.dashboards import DailySketches, MinuteStats, SensorStates
from millwatch.streaming.dedup import Deduplicator
from millwatch.streaming.detector import Detector
from millwatch.streaming.exports import Exporter
from millwatch.streaming.features import FeatureEnricher, FeatureStream
from millwatch.streaming.hourly import to_hour_index
from millwatch.streaming.live import LiveAnalyser, StreamingHistograms
from millwatch.streaming.scoring import BaselineScorer
from millwatch.streaming.silence import SilenceMonitor
from millwatch.streaming.state import VersionedStateTable, MessageDeduplicator
from millwatch.streaming.store_writer import StoreWriter
from millwatch.streaming.system import MonitoringSystem
from tests import awkward, build
from tests.build import (
    IncrementalSource,
    time_at,
    make_message_rows,
    payload,
    make_reading_rows,
)
from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb

TABLES = awkward.tables()
ARRIVAL_ORDER = ("received_at", "reading_id")
TRIGGER_INTERVAL = timedelta(milliseconds=100)


def split_into_thirds(rows: list[dict]) -> list[list[dict]]:
    size = len(rows) // 3 + 1
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def crash_before_commit(job, stream_df) -> None:
    """Fail the job after it writes its next batch but before the commit, so that Spark replays the batch."""
    original_write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        raise RuntimeError("made-up failure")

    job.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.catch_up(stream_df)


def limits(spark):
    return build.table(spark, "thresholds", TABLES["thresholds"])


def detected(job):
    alert_levels_df = parse_published_verdicts(job.alerts.read()).select(
        "message_id", "alert_level"
    )
    return (
        parse_published_verdicts(job.processed.read())
        .drop("alert_level")
        .join(alert_levels_df, "message_id", "left")
    )


def finished_ledger(job):
    job.finish()
    return job.ledger()


def baseline_scorer(spark, folder):
    history_df = build.table(spark, "readings", TABLES["readings"]).filter(
        f"received_at < {timestamp(HISTORY_END)}"
    )
    fit_baselines(history_df, f"{folder}/model")
    return BaselineScorer(spark, folder, f"{folder}/model")


class StreamCase(NamedTuple):
    table: str
    make_job: Callable
    result: Callable
    sql: str
    order: tuple[str, ...] = ()
    streamed: Callable = bool


STREAM_CASES = {
    "detector": StreamCase(
        "raw_messages",
        lambda spark, folder: Detector(spark, folder, limits(spark)),
        detected,
        detection_sql.DETECT_STREAM,
    ),
    "store_writer": StreamCase(
        "processed_messages",
        lambda spark, folder: StoreWriter(
            spark, folder, PointStore(spark, f"{folder}/store")
        ),
        lambda job: points.get_latest_fields(job.store.read()),
        storage_sql.STORE_POINTS_STREAM,
    ),
    "notifier": StreamCase(
        "alert_messages",
        Notifier,
        lambda job: job.notices.read(),
        alerting_sql.ALERT_NOTICES_STREAM,
    ),
    "alert_counter": StreamCase(
        "alert_messages",
        AlertCounter,
        lambda job: job.counts.read(),
        alerting_sql.ALERT_COUNTS_STREAM,
    ),
    "incidents": StreamCase(
        "alert_messages",
        IncidentTracker,
        IncidentTracker.incidents,
        alerting_sql.ALERT_INCIDENTS_STREAM,
    ),
    "detector_journal": StreamCase(
        "raw_messages",
        lambda spark, folder: Detector(spark, folder, limits(spark)),
        lambda job: job.journal.read(),
        f"FROM ({detection_sql.OPERATIONS_JOURNAL_STREAM}) WHERE entry_kind = 'detected'",
    ),
    "writer_journal": StreamCase(
        "processed_messages",
        lambda spark, folder: StoreWriter(
            spark, folder, PointStore(spark, f"{folder}/store")
        ),
        lambda job: job.journal.read(),
        f"FROM ({detection_sql.OPERATIONS_JOURNAL_STREAM}) WHERE entry_kind != 'detected'",
        ("message_id",),
    ),
    "throttle": StreamCase(
        "alert_messages",
        AlertThrottle,
        lambda job: job.decisions.read(),
        alerting_sql.ALERT_THROTTLE_STREAM,
        ("message_id",),
    ),
    "features": StreamCase(
        "readings",
        FeatureStream,
        lambda job: job.features.read(),
        detection_sql.SLIDING_FEATURES_STREAM,
        ("reading_id",),
    ),
    "enricher": StreamCase(
        "processed_messages",
        FeatureEnricher,
        lambda job: points.flatten_features(
            accepted(points.screen_writes(job.enriched.read()))
        ),
        storage_sql.ENRICH_FEATURES_STREAM,
        ("message_id",),
    ),
    "dedup": StreamCase(
        "readings",
        Deduplicator,
        lambda job: job.passed.read(),
        feed_sql.DEDUP_STREAM,
        ARRIVAL_ORDER,
    ),
    "silence": StreamCase(
        "readings",
        SilenceMonitor,
        lambda job: job.silences.read(),
        feed_sql.SENSOR_SILENCE_STREAM,
        ARRIVAL_ORDER,
    ),
    "minute_stats": StreamCase(
        "readings",
        MinuteStats,
        lambda job: job.board.read(),
        live_sql.MINUTE_STATS_STREAM,
    ),
    "sensor_states": StreamCase(
        "readings",
        lambda spark, folder: SensorStates(spark, folder, limits(spark)),
        lambda job: job.board.read(),
        live_sql.SENSOR_STATE_STREAM,
    ),
    "histograms": StreamCase(
        "readings",
        StreamingHistograms,
        StreamingHistograms.histograms,
        live_sql.LIVE_HISTOGRAM_STREAM,
    ),
    "live_cycles": StreamCase(
        "raw_messages",
        lambda spark, folder: LiveAnalyser(spark, folder, save_interval=None),
        lambda job: job.cycles.read(),
        live_sql.LIVE_ANALYSIS_STREAM,
    ),
    "final_export": StreamCase(
        "raw_messages",
        lambda spark, folder: LiveAnalyser(spark, folder, save_interval=None),
        lambda job: job.exporter.read_export(job.exporter.finish()),
        live_sql.LIVE_FINAL_EXPORT,
    ),
    "periodic_exports": StreamCase(
        "readings",
        lambda spark, folder: Exporter(spark, folder, 6 * HOUR),
        finished_ledger,
        live_sql.LIVE_PERIODIC_EXPORTS,
        ARRIVAL_ORDER,
    ),
    "baselines": StreamCase(
        "readings",
        baseline_scorer,
        lambda job: job.flagged.read(),
        learning_sql.BASELINE_SCORING_STREAM,
        streamed=lambda row: row["received_at"] >= HISTORY_END,
    ),
}


@pytest.fixture(scope="module")
def interrupted_runs(
    request, spark, awkward_dir, tmp_path_factory
) -> dict[str, Future]:
    """Run the selected cases concurrently, creating a new job instance for each third of the input."""

    def run_case(case: StreamCase, folder: str) -> None:
        rows = list(filter(case.streamed, TABLES[case.table]))
        first, second, third = split_into_thirds(
            sorted(rows, key=itemgetter(*case.order)) if case.order else rows
        )
        source = IncrementalSource(spark, folder, case.table)
        case.make_job(spark, folder).catch_up(source.send(first))
        crash_before_commit(case.make_job(spark, folder), source.send(second))
        job = case.make_job(spark, folder)
        job.catch_up(source.send(third))
        columns = connect_duckdb(awkward_dir).sql(case.sql).columns
        assert_matches_sql(case.result(job).select(*columns), case.sql, awkward_dir)

    selected_tests = (
        item
        for item in request.session.items
        if "interrupted_runs" in item.fixturenames
    )
    folders = {
        name: str(tmp_path_factory.mktemp(name))
        for name in (item.callspec.params["name"] for item in selected_tests)
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_case, STREAM_CASES[name], folder)
            for name, folder in folders.items()
        }


@pytest.mark.parametrize("name", STREAM_CASES)
def test_results_match_sql_across_batches_restarts_and_replays(interrupted_runs, name):
    interrupted_runs[name].result()


def test_from_latest_skips_backlog_only_on_first_start(spark, folder, thresholds):
    source = IncrementalSource(spark, folder, "raw_messages")
    message_rows = make_message_rows(*[payload()] * 3, "link down", payload())
    query = Detector(spark, folder, thresholds).start(
        source.send(message_rows[:2]), TRIGGER_INTERVAL, from_latest=True
    )
    source.send(message_rows[2:3])
    query.processAllAvailable()
    query.stop()

    restarted_job = Detector(spark, folder, thresholds)
    restarted_job.catch_up(source.send(message_rows[3:]), from_latest=True)
    published_df = parse_published_verdicts(restarted_job.processed.read())
    assert_rows_equal(
        published_df.select("message_id", "message_key"), [(3, "key"), (5, "key")]
    )
    assert abs(published_df.first().processed_at - utc_now()) < 10 * MINUTE
    assert_rows_equal(
        restarted_job.quarantine.read().select("message_id", "payload", "reason"),
        [(4, "link down", "not_json_object")],
    )


def test_first_start_on_empty_source_persists_starting_offset(spark, folder):
    source = IncrementalSource(spark, folder, "alert_messages")
    Notifier(spark, folder).catch_up(source.stream(), from_latest=True)
    restarted_job = Notifier(spark, folder)
    restarted_job.catch_up(source.send(make_message_rows(payload())), from_latest=True)
    assert restarted_job.notices.read().count() == 1


def test_notifier_can_start_from_latest_message(spark, folder):
    source = IncrementalSource(spark, folder, "alert_messages")
    message_rows = make_message_rows(payload(), payload())
    notifier = Notifier(spark, folder)
    notifier.catch_up(source.send(message_rows[:1]), from_latest=True)
    notifier.catch_up(source.send(message_rows[1:]), from_latest=True)
    assert_rows_equal(notifier.notices.read().select("message_id"), [(2,)])


@pytest.mark.parametrize(
    ("job_type", "output"), [(Deduplicator, "passed"), (MinuteStats, "board")]
)
def test_stateful_job_can_start_from_latest_reading(spark, folder, job_type, output):
    job = job_type(spark, folder)
    source = IncrementalSource(spark, folder, "readings")
    for row in make_reading_rows({}, {"event_time": time_at(minutes=1)}):
        job.catch_up(source.send([row]), from_latest=True)
    (output_row,) = getattr(job, output).read().collect()
    assert time_at(minutes=1) in output_row.asDict().values()


def test_new_writer_rejects_store_written_by_another_job(spark, folder):
    store = PointStore(spark, f"{folder}/store")
    source = IncrementalSource(spark, folder, "processed_messages")
    store.write_snapshot(build.make_fields_df(spark, {}))
    StoreWriter(spark, f"{folder}/first", store).catch_up(
        source.send(make_message_rows(payload()))
    )
    with pytest.raises(ValueError, match="another job"):
        StoreWriter(spark, f"{folder}/second", store).catch_up(source.stream())


def test_running_scorer_reloads_refitted_baselines(spark, folder):
    rows = make_reading_rows({"value": 100.0}, {"value": 100.0}, {"value": 0.0})
    source = IncrementalSource(spark, folder, "readings")
    job = BaselineScorer(spark, folder, f"{folder}/model")
    query = job.start(source.stream(), TRIGGER_INTERVAL)
    try:
        for baseline, batch_rows in ((0.0, rows[:1]), (100.0, rows[1:])):
            fit_baselines(
                build.values(spark, *[baseline, baseline + 1] * 5), f"{folder}/model"
            )
            source.send(batch_rows)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.flagged.read().select("reading_id"), [(1,), (3,)])


def test_system_stops_gracefully_and_each_stage_resumes(spark, folder, awkward_dir):
    source = IncrementalSource(spark, folder, "raw_messages")
    thresholds_df = read_table(spark, awkward_dir, "thresholds")
    first, second, third = split_into_thirds(TABLES["raw_messages"])
    system = MonitoringSystem(spark, folder, thresholds_df)
    system.start(source.send(first), TRIGGER_INTERVAL)
    queries = list(system.queries)
    source.send(second)
    queries[0].processAllAvailable()
    system.stop()
    assert len(queries) == 3 and not any(
        query.isActive or query.exception() for query in queries
    )
    totals = system.writer.totals()
    assert (
        totals.written_points + totals.errors
        == system.detector.processed.read().count()
    )

    resumed_system = MonitoringSystem(spark, folder, thresholds_df)
    resumed_system.catch_up(source.send(third))
    assert_matches_sql(
        resumed_system.deliveries(), detection_sql.MONITORING_END_TO_END, awkward_dir
    )
    handled_count = (
        resumed_system.detector.processed.read().count()
        + resumed_system.detector.quarantine.read().count()
    )
    assert handled_count == len(TABLES["raw_messages"])


def test_writer_warns_when_error_count_exceeds_ten(spark, folder, caplog):
    source = IncrementalSource(spark, folder, "processed_messages")
    message_rows = make_message_rows(payload(), *["link down"] * 11)

    def write_and_capture_warnings(rows):
        caplog.clear()
        writer = StoreWriter(spark, folder, PointStore(spark, f"{folder}/store"))
        writer.catch_up(source.send(rows))
        return writer, [
            record.getMessage()
            for record in caplog.records
            if record.levelno == logging.WARNING
        ]

    assert write_and_capture_warnings(message_rows[:11])[1] == []
    writer, (warning,) = write_and_capture_warnings(message_rows[11:])
    totals = writer.totals()
    assert warning.startswith("11 errors") and (
        totals.written_points,
        totals.errors,
    ) == (1, 11)
    assert abs(totals.last_write - utc_now()) < 10 * MINUTE


def count_state_rows(job, stream_df) -> int:
    query = job.start(stream_df)
    query.awaitTermination()
    hours = range(to_hour_index(time_at(days=-1)), to_hour_index(time_at(days=31)))
    return job.instants.read(query.lastProgress.batchId, hours).distinct().count()


def test_deduplicator_evicts_expired_state_but_retains_future_event_times(
    spark, folder
):
    def make_timestamps(event_days, received_days):
        return {
            "event_time": time_at(days=event_days),
            "received_at": time_at(days=received_days),
        }

    rows = make_reading_rows(
        make_timestamps(0, 0),
        make_timestamps(30, 0),
        make_timestamps(0.5, 0.5),
        make_timestamps(0, 1),
        make_timestamps(0.1, 1),
        make_timestamps(9, 9),
        make_timestamps(0, 9),
        make_timestamps(30, 10),
    )
    job = Deduplicator(spark, folder)
    source = IncrementalSource(spark, folder, "readings")
    state_row_counts = [
        count_state_rows(job, source.send(rows[start:end]))
        for start, end in ((0, 2), (2, 3), (3, 6), (6, 7), (7, 8))
    ]
    assert state_row_counts == [2, 3, 2, 2, 2]
    assert_rows_equal(
        job.passed.read().select("reading_id"), [(1,), (2,), (3,), (5,), (6,)]
    )
    assert_rows_equal(job.too_late.read().select("reading_id"), [(7,)])
    assert_rows_equal(
        job.resends.read(), [(time_at(), "a", 1), (time_at(days=30), "a", 1)]
    )


def test_deduplicator_accounts_for_every_reading_in_out_of_order_input(spark, folder):
    job = Deduplicator(spark, folder)
    source = IncrementalSource(spark, folder, "readings")
    job.allow_disorder = True
    for batch_rows in split_into_thirds(TABLES["readings"]):
        job.catch_up(source.send(batch_rows))
    deduplicated_df = job.passed.read()
    late_df = job.too_late.read()
    duplicate_count = job.resends.read().selectExpr("sum(dropped)").first()[0]
    assert deduplicated_df.count() + duplicate_count + late_df.count() == len(
        TABLES["readings"]
    )
    assert (
        deduplicated_df.count()
        == deduplicated_df.select("sensor_id", "event_time").distinct().count()
    )
    assert not late_df.filter("received_at < event_time + INTERVAL 1 MINUTE").isEmpty()


def make_daily_alerts(num_days: int) -> list[dict]:
    return [
        {**row, "received_at": time_at(days=day)}
        for day, row in enumerate(make_message_rows(*[payload()] * num_days))
    ]


def test_notifier_delivers_late_alerts_without_state_operators(spark, folder, caplog):
    alert_rows = make_daily_alerts(4)
    job = Notifier(spark, folder)
    source = IncrementalSource(spark, folder, "alert_messages")
    with caplog.at_level(logging.INFO, "millwatch"):
        for batch_rows in (alert_rows[1:3], alert_rows[2:], alert_rows[:2]):
            query = job.start(source.send(batch_rows))
            query.awaitTermination()
            assert not query.lastProgress.stateOperators
    assert_rows_equal(job.notices.read().select("message_id"), [(1,), (2,), (3,), (4,)])
    assert caplog.messages == [
        f"{count} new notices in {folder}/notices/batch_id={batch_id}"
        for batch_id, count in enumerate((2, 1, 1))
    ]


def test_redelivery_lookup_prunes_batches_by_time_range(spark, folder):
    alert_rows = make_daily_alerts(3)
    deduplicator = MessageDeduplicator(spark, folder)
    for batch_id, row in enumerate([*alert_rows, alert_rows[1]]):
        new_messages_df = deduplicator.admit(
            batch_id, build.table(spark, "alert_messages", [row])
        )
    assert new_messages_df.isEmpty() and {
        path.split("/")[-2] for path in new_messages_df.inputFiles()
    } == {"batch_id=1"}


def test_versioned_state_removes_only_its_own_old_versions(spark, tmp_path):
    for batch_ids in (range(2), range(2, 6)):
        state = VersionedStateTable(spark, str(tmp_path), "id BIGINT")
        for batch_id in batch_ids:
            state.hand_on(batch_id, state.before(batch_id).union(spark.range(1)))
    assert state.before(6).count() == 6
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"batch_id={version}" for version in (0, 1, 4, 5)
    ]


def test_enricher_merges_features_and_preserves_other_fields(spark, folder):
    existing_features = {"Peak Hz": 7.5, "mean": "old", "moving_avg_5": 1, "note": None}
    payloads = [
        payload(value=1, features=existing_features),
        "link down",
        payload(value="2"),
        payload(value=9, features=7),
    ]
    last_payload = payload(value=3, features=existing_features, diag={"a": None})
    job = FeatureEnricher(spark, folder)
    job.catch_up(
        IncrementalSource(spark, folder, "processed_messages").send(
            make_message_rows(*payloads, last_payload)
        )
    )
    *unchanged_rows, enriched_row = job.enriched.read().orderBy("message_id").collect()
    assert [
        row.payload for row in unchanged_rows
    ] == payloads and enriched_row.message_key == "key"
    computed_features = {
        "count": 3,
        "mean": 2,
        "min": 1,
        "max": 3,
        "range": 2,
        "std": 1,
        "variance": 1,
        "rate_of_change": 0.5,
    }
    assert json.loads(enriched_row.payload) == {
        **json.loads(last_payload),
        "features": {
            **existing_features,
            **computed_features,
            "window_complete": False,
        },
    }


def test_enricher_preserves_feature_fields_and_rejection_reasons(spark, folder):
    job = FeatureEnricher(spark, folder)
    message_rows = TABLES["processed_messages"]
    job.catch_up(
        IncrementalSource(spark, folder, "processed_messages").send(message_rows)
    )
    original_df, enriched_df = map(
        points.screen_writes,
        (build.table(spark, "processed_messages", message_rows), job.enriched.read()),
    )
    assert_rows_equal(
        enriched_df.select("message_id", "reason"),
        original_df.select("message_id", "reason"),
    )
    original_fields_df, enriched_fields_df = (
        points.flatten_features(accepted(df)).drop("field_value")
        for df in (original_df, enriched_df)
    )
    assert (
        not original_fields_df.isEmpty()
        and original_fields_df.exceptAll(enriched_fields_df).isEmpty()
    )


def test_late_alert_merges_two_long_incidents(spark, folder):
    message_rows = make_message_rows(
        *(payload(sensor_id=sensor_id) for sensor_id in "ab" * 50)
    )
    alert_rows = [
        {**row, "received_at": time_at(minutes=5 * step)}
        for step, row in enumerate(message_rows)
    ]
    job = IncidentTracker(spark, folder)
    source = IncrementalSource(spark, folder, "alert_messages")
    job.catch_up(source.send(alert_rows[:51] + alert_rows[52:]))
    assert_rows_equal(
        job.incidents().select("first_sensor_id", "alerts"), [("a", 51), ("a", 48)]
    )
    job.catch_up(source.send(alert_rows[51:53]))
    assert_rows_equal(
        job.incidents(),
        [(1, "unknown", "a", time_at(), time_at(minutes=495), 100, 0, 2)],
    )


def test_throttle_writes_each_sent_alert_to_outbox_once(spark, folder):
    alert_rows = [
        {**row, "received_at": time_at(seconds)}
        for seconds, row in zip((0, 299, 300, 599), make_message_rows(*[payload()] * 4))
    ]
    source = IncrementalSource(spark, folder, "alert_messages")
    for batch_rows in (alert_rows[:2], [], alert_rows):
        job = AlertThrottle(spark, folder)
        job.catch_up(source.send(batch_rows))
    assert_rows_equal(job.outbox.read().select("message_id"), [(1,), (3,)])
    assert_rows_equal(
        job.decisions.read().select("message_id", "covered_by"),
        [(1, 1), (2, 1), (3, 3), (4, 3)],
    )


def test_out_of_order_alert_is_suppressed_by_already_sent_alert(spark, folder):
    alert_rows = make_daily_alerts(3)
    job = AlertThrottle(spark, folder)
    source = IncrementalSource(spark, folder, "alert_messages")
    job.allow_disorder = True
    for batch_rows in (alert_rows[1:2], alert_rows):
        job.catch_up(source.send(batch_rows))
    decisions_df = job.decisions.read().select("message_id", "is_sent", "covered_by")
    assert_rows_equal(decisions_df, [(1, False, 2), (2, True, 2), (3, True, 3)])


def test_daily_sketches_include_late_readings_across_restarts(spark, folder):
    source = IncrementalSource(spark, folder, "readings")
    for batch_rows in split_into_thirds(TABLES["readings"]):
        job = DailySketches(spark, folder)
        job.catch_up(source.send(batch_rows))
    # The input is small enough for the sketches to retain every value, so both results are exact.
    batch_sketches_df = sketches.daily_sketches(
        build.table(spark, "readings", TABLES["readings"])
    )
    assert_rows_equal(
        job.percentiles(), sketches.estimate_rolling_percentiles(batch_sketches_df)
    )


def test_live_series_can_start_at_given_cycle(spark, folder):
    job = LiveAnalyser(spark, folder, save_interval=None)
    job.catch_up(
        IncrementalSource(spark, folder, "raw_messages").send(
            make_message_rows(*[payload()] * 61)
        )
    )
    assert_rows_equal(
        job.series(since=time_at(90)).select("reading_id", "series_position"),
        [(60, 1), (61, 2)],
    )


def test_silence_monitor_reports_ongoing_silence(spark, folder):
    arrivals = (("a", 0), (None, 6), (None, 7), ("a", 8))
    rows = make_reading_rows(
        *(
            {"sensor_id": sensor_id, "received_at": time_at(hours=hour)}
            for sensor_id, hour in arrivals
        )
    )
    job = SilenceMonitor(spark, folder)
    source = IncrementalSource(spark, folder, "readings")
    steps = [
        (rows[:2], []),
        (rows[2:3], [("a", time_at(), None, 25200.0)]),
        (rows[3:], [("a", time_at(), time_at(hours=8), 28800.0)]),
    ]
    for batch_rows, expected in steps:
        job.catch_up(source.send(batch_rows))
        assert_rows_equal(job.silences.read(), expected)


def test_custom_size_feature_window_keeps_state_across_empty_batch(spark, folder):
    rows = make_reading_rows(*({"value": float(value)} for value in range(4)))
    source = IncrementalSource(spark, folder, "readings")
    job = FeatureStream(spark, folder, window_size=3)
    for batch_rows in (rows[:3], [], rows[3:]):
        job.catch_up(source.send(batch_rows))
    assert_rows_equal(
        job.features.read().select("reading_id", "mean_value"),
        [(1, None), (2, None), (3, 1.0), (4, 2.0)],
    )


def test_exports_are_written_once_at_end_of_cycle(spark, folder, tmp_path):
    rows = make_reading_rows(
        *({"received_at": time_at(minutes=minute)} for minute in (0, 1, 1.5, 4, 5))
    )
    source = IncrementalSource(spark, folder, "readings")

    def run_exporter(batch_rows):
        job = Exporter(spark, folder, MINUTE, save_interval=2)
        job.catch_up(source.send(batch_rows))
        return job, sorted(tmp_path.glob("out/exports/cycle_*/*.csv"))

    paused_job, files = run_exporter(rows[:2])
    paused_job.finish(for_good=False)
    assert files == []
    _, files = run_exporter(rows[2:4])
    job, later_files = run_exporter(rows[4:])
    assert later_files == files and {file.parent.name for file in files} == {"cycle_2"}
    assert job.finish() == job.finish()
    ledger_df = job.ledger().select("export_kind", "cycle_number", "records")
    assert_rows_equal(
        ledger_df, [("final", 2, 2), ("cycle", 2, 3), ("cycle", 6, 5), ("final", 6, 5)]
    )
    assert [
        job.read_export(name).count() for name in ("cycle_2", "cycle_6", job.finish())
    ] == [3, 5, 5]
