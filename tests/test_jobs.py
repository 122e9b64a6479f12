"""Tests for batch job outputs and idempotency."""

import csv
import json
import math
import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from millwatch.jobs import backfill, maintenance, report, retention
from millwatch.jobs.export import export_clean_csv, export_points
from millwatch.jobs.rollup import DashboardRollup
from millwatch.operators.points import TAGS, get_latest_fields, fields_to_readings
from millwatch.plans import storage, storage_sql
from millwatch.sources.csv_files import read_csv
from millwatch.sources.store import PointStore, TimeRange
from millwatch.sources.tables import read_table, stream_table
from millwatch.streaming.store_writer import StoreWriter
from tests.build import (
    time_at,
    write_data_folder,
    make_fields_df,
    make_message_rows,
    messages,
    payload,
    readings,
    table,
    values,
)
from tests.compare import assert_rows_equal, connect_duckdb


@pytest.fixture
def stores(spark, folder):
    return PointStore(spark, f"{folder}/first"), PointStore(spark, f"{folder}/second")


def content(store):
    return store.read().select("measurement", "event_time", "field_name", "field_value")


def test_backfill_overwrites_previous_output(spark, folder, thresholds):
    for _ in range(2):
        backfill.backfill_verdicts(values(spark, 20.0, 90.0), thresholds, folder)
    assert [
        spark.read.parquet(f"{folder}/{name}").count()
        for name in ("enriched", "alerts")
    ] == [2, 1]


def test_alerts_are_written_as_json_lines_with_message_keys(spark, folder, thresholds):
    backfill.rebuild_alerts(messages(spark, payload(value=90)), thresholds, folder)
    (line,) = (
        line
        for file in Path(folder).glob("*/*.json")
        for line in file.read_text("utf-8").splitlines()
    )
    record = json.loads(line)
    assert (
        record["message_key"] == "key"
        and json.loads(record["alert_json"])["unit"] == "°C"
    )


def test_csv_export_is_sorted_by_time_across_part_files(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    readings_df = readings(
        session,
        *({"event_time": time_at(second * 37 % 200 + 0.25)} for second in range(200)),
    )
    assert export_clean_csv(readings_df, folder) == (
        200,
        time_at(0.25),
        time_at(199.25),
    )
    parts = [
        list(csv.reader(file.read_text("utf-8").splitlines()))
        for file in sorted(Path(folder).glob("*/*.csv"))
    ]
    assert len(parts) > 1
    assert {",".join(part[0]) for part in parts} == {
        "time,sensor_id,sensor_type,location,value,unit,is_anomaly"
    }
    assert [line[0] for part in parts for line in part[1:]] == [
        str(time_at(second)) for second in range(200)
    ]


def test_csv_export_round_trips_special_characters(spark, folder):
    locations = ['yard, "north"', " outer ", "a\nb", "a\r\nb", "a\rb", "\r"]
    locations += ["back\\", '\\"', '""', "#1", "倉庫", "null", "\t"]
    export_clean_csv(
        readings(spark, *({"location": location} for location in [*locations, ""])),
        folder,
    )
    assert_rows_equal(
        read_csv(spark, folder, "cleaned").select("location"),
        [(location,) for location in [*locations, None]],
    )
    (file,) = Path(folder).glob("*/*.csv")
    with file.open(encoding="utf-8", newline="") as lines:
        assert [row["location"] for row in csv.DictReader(lines)] == [*locations, ""]


def test_csv_export_writes_nothing_for_empty_input(spark, folder):
    assert (
        export_clean_csv(readings(spark), folder).records == 0
        and not Path(folder).exists()
    )


def parse_line_protocol(line: str) -> tuple:
    """Parse a line protocol record into a point store row."""

    def split_unescaped(text: str, separator: str) -> list[str]:
        return re.findall(rf"(?:\\.|[^\\{separator}])+", text)

    def unescape(text: str) -> str:
        return re.sub(
            r"\\(.)", lambda match: {"n": "\n", "r": "\r"}.get(match[1], match[1]), text
        )

    series_key, field, nanoseconds = split_unescaped(line, " ")
    measurement, *tag_pairs = split_unescaped(series_key, ",")
    tags, (name, value) = dict(
        map(unescape, split_unescaped(pair, "=")) for pair in tag_pairs
    ), split_unescaped(field, "=")
    event_time = datetime(1970, 1, 1) + timedelta(microseconds=int(nanoseconds) // 1000)
    return (
        unescape(measurement),
        *map(tags.get, TAGS),
        event_time,
        unescape(name),
        float(json.loads(value)),
    )


@pytest.mark.parametrize("source", ["small_capture_dir", "awkward_dir", "empty_dir"])
def test_store_round_trips_through_line_protocol(spark, request, source):
    data_dir = request.getfixturevalue(source)
    tag_columns = ", ".join(TAGS)
    expected = connect_duckdb(data_dir).sql(
        f"""SELECT measurement, {tag_columns}, event_time, field_name,
                   IF(field_name IN ('is_anomaly', 'potential_anomaly'), (field_value = 1)::DOUBLE, field_value)
            FROM ({storage_sql.COMPACT_STORE}) WHERE isfinite(field_value) AND NOT list_contains([{tag_columns}], '')"""
    )
    lines = storage.export_line_protocol(spark, data_dir).collect()
    assert_rows_equal(
        [parse_line_protocol(line) for (line,) in lines], expected.fetchall()
    )


def test_line_protocol_export_quarantines_unwritable_rows(spark, folder):
    flag_row = {
        "field_name": "is_anomaly",
        "field_value": 1.0,
        "location": "yard, a=b",
        "machine_id": None,
    }
    unwritable_rows = (
        {"field_value": math.nan},
        {"field_name": ""},
        {"event_time": datetime(9000, 1, 1)},
        {"machine_id": ""},
    )
    stored_df = make_fields_df(spark, flag_row, *unwritable_rows)
    series_key = (
        r"sensor_measurement,location=yard\,\ a\=b,sensor_id=a,sensor_type=temperature"
    )
    assert_rows_equal(
        export_points(stored_df, folder),
        [(f"{series_key} is_anomaly=true 1740830400000000000",)],
    )
    assert spark.read.parquet(f"{folder}/unwritable").count() == 4


def test_report_writes_text_summary(spark, folder):
    readings_df = readings(
        spark,
        {"value": 1.0},
        {"value": 2.0, "is_anomaly": True},
        {"sensor_type": "gas", "value": None},
    )
    report.analyse_readings(readings_df, folder)
    text = "".join(
        file.read_text("utf-8")
        for file in sorted(Path(folder).glob("report/text/*.txt"))
    )
    assert text.splitlines() == [
        "3 readings of 1 sensors in 2 types, from 2025-03-01 12:00:00 to 2025-03-01 12:00:02; "
        "1 labelled anomalies (33.33 %)",
        "GAS: 1 readings, 0 anomalies; mean -, deviation -, range - to -, quartiles - / - / -; "
        "highest in hour - (-), busiest in hour - (- values)",
        "TEMPERATURE: 2 readings, 1 anomalies; mean 1.50, deviation 0.71, range 1.00 to 2.00, "
        "quartiles 1.25 / 1.50 / 1.75; highest in hour 12 (1.50), busiest in hour 12 (2 values)",
        "Anomalies at hall: 1",
    ]


def test_hourly_averages_include_all_sensor_types(spark, folder):
    report.analyse_range(
        make_fields_df(spark, {"sensor_type": "flow"}), folder, now=time_at(1)
    )
    assert_rows_equal(
        spark.read.parquet(f"{folder}/report/hourly_averages"), [("flow", 12, 20.0)]
    )


def test_report_writes_all_tables(spark, folder, small_capture_dir):
    report.analyse_log(read_table(spark, small_capture_dir, "raw_messages"), folder)
    expected = {
        "report": [
            "overview",
            "statistics_by_type",
            "hourly_statistics",
            "hourly_averages",
            "peak_hours",
            "summary",
        ],
        "charts": [
            "series",
            "histograms",
            "box_plots",
            "box_outliers",
            "type_correlations",
            "first_pair_scatter",
        ],
        "anomalies": ["by_location", "by_hour", "by_type", "values"],
    }
    for section, table_names in expected.items():
        assert not [
            name
            for name in table_names
            if spark.read.parquet(f"{folder}/{section}/{name}").isEmpty()
        ]
    parsed_count = spark.read.parquet(f"{folder}/report/overview").first().readings
    quarantined_count = spark.read.parquet(f"{folder}/quarantine").count()
    assert (
        parsed_count + quarantined_count
        == read_table(spark, small_capture_dir, "raw_messages").count()
    )
    assert 0 < read_csv(spark, folder, "cleaned").count() < parsed_count


def test_log_without_valid_readings_writes_quarantine_but_no_report(spark, folder):
    assert report.analyse_log(messages(spark, "link down"), folder).isEmpty()
    assert {path.name for path in Path(folder).iterdir()} == {"screened", "quarantine"}


def test_range_report_requires_readings_or_store(spark, folder):
    assert (
        report.range_report(folder, readings=values(spark, 1.0, 3.0)).first().mean_value
        == 2.0
    )
    stored_df = make_fields_df(
        spark,
        *({"event_time": time_at(minutes=minute)} for minute in (-61, -60, -1, 0)),
    )
    assert (
        report.range_report(folder, store=stored_df, now=time_at()).first().points == 2
    )
    with pytest.raises(ValueError, match="either"):
        report.range_report(folder)


def test_time_ranges():
    assert TimeRange.last(now=time_at()) == TimeRange(time_at(hours=-1), time_at())
    assert TimeRange.last(2, 30, time_at()).start == time_at(minutes=-150)
    with pytest.raises(ValueError):
        TimeRange.last(-1)


def test_compaction_keeps_latest_write_per_field_and_is_idempotent(
    spark, stores, folder
):
    fields_df = make_fields_df(
        spark,
        {"field_name": "is_anomaly", "field_value": 1.0},
        {},
        {"field_value": 21.0},
        {"event_time": time_at(days=1)},
    )
    for _ in range(2):
        maintenance.compact(fields_df, stores[0])
    assert_rows_equal(
        stores[0].read().select("field_value", "versions"),
        [(1.0, 1), (21.0, 2), (20.0, 1)],
    )
    assert spark.read.parquet(f"{folder}/first/*/event_date=2025-03-02").count() == 1
    maintenance.compact(stores[0].read(), stores[1])
    assert_rows_equal(content(stores[1]), content(stores[0]))


def test_maintenance_jobs_refuse_to_overwrite_input_store(spark, stores):
    maintenance.compact(make_fields_df(spark, {}), stores[0])
    for job in (maintenance.compact, maintenance.backfill_features):
        with pytest.raises(ValueError, match="own input"):
            job(stores[0].read(), stores[0])
    assert stores[0].read().count() == 1


def test_replay_upserts_fields_and_preserves_unmatched_rows(spark, stores, folder):
    stored_df = make_fields_df(
        spark,
        {"write_id": 10**9},
        {"field_name": "signal_dbm"},
        {"measurement": "gateway_health"},
    )
    messages_df = messages(spark, payload(value=1), payload(value=2), "link down")
    changes_df = maintenance.replay_log(messages_df, stored_df, stores[0], folder)
    assert_rows_equal(
        changes_df.select("old_value", "new_value", "outcome"), [(20.0, 2.0, "updated")]
    )
    assert stores[0].read().filter("field_value = 20").count() == 2
    assert spark.read.parquet(f"{folder}/quarantine").count() == 1
    assert (
        maintenance.replay_log(messages_df, stores[0].read(), stores[1], folder)
        .first()
        .outcome
        == "unchanged"
    )
    assert_rows_equal(content(stores[1]), content(stores[0]))


def test_streamed_correction_overrides_snapshot_with_higher_write_ids_and_updates_rollup(
    spark, stores, tmp_path
):
    maintenance.compact(
        make_fields_df(spark, {"write_id": 1000}, {"event_time": time_at(hours=5)}),
        stores[0],
    )
    incremental_rollup, rebuilt_rollup = (
        DashboardRollup(spark, str(tmp_path / name)) for name in ("rollup", "rebuilt")
    )
    incremental_rollup.catch_up(stores[0])
    message_rows = make_message_rows(
        payload(value=99), payload(timestamp=time_at(days=-3).isoformat())
    )
    stream_df = stream_table(
        spark,
        write_data_folder(tmp_path, processed_messages=message_rows),
        "processed_messages",
    )
    StoreWriter(spark, str(tmp_path / "writer"), stores[0]).catch_up(stream_df)

    maintenance.compact(stores[0].read(), stores[1])
    for store in stores:
        assert_rows_equal(
            fields_to_readings(store.read()).select("value"),
            [(99.0,), (20.0,), (20.5,)],
        )
    assert (
        get_latest_fields(stores[0].read()).filter("versions = 2").first().write_id == 1
    )
    for rollup in (incremental_rollup, incremental_rollup, rebuilt_rollup):
        rollup.catch_up(stores[0])
    assert_rows_equal(incremental_rollup.read(), rebuilt_rollup.read())
    assert_rows_equal(
        incremental_rollup.read().filter("tier = 'day'").select("max_value"),
        [(99.0,), (20.5,)],
    )


def test_feature_backfill_is_idempotent(spark, stores):
    stale_feature = {
        "event_time": time_at(2),
        "field_name": "feature_mean",
        "field_value": -1.0,
        "write_id": 99,
    }
    stored_df = make_fields_df(
        spark,
        *(
            {"event_time": time_at(step), "field_value": float(step)}
            for step in range(3)
        ),
        stale_feature,
    )
    maintenance.backfill_features(stored_df, stores[0])
    assert_rows_equal(
        stores[0].read().filter("field_name = 'feature_mean'").select("field_value"),
        [(1.0,)],
    )
    maintenance.backfill_features(stores[0].read(), stores[1])
    assert stores[1].read().count() == 3 + 7
    assert_rows_equal(content(stores[1]), content(stores[0]))


def test_rescore_is_idempotent(spark, stores, thresholds):
    stored_df = make_fields_df(
        spark,
        {},
        {"field_name": "potential_anomaly", "field_value": 1.0},
        {"event_time": time_at(1), "field_value": 90.0},
    )
    corrections_df = maintenance.rescore(stored_df, thresholds, stores[0])
    assert_rows_equal(
        corrections_df.select("old_flag", "new_flag"), [(True, False), (None, True)]
    )
    assert (
        maintenance.rescore(stores[0].read(), thresholds, stores[1]).isEmpty()
        and stores[1].read().count() == 4
    )


def test_probe_overwrites_stored_value_without_duplicates(spark, stores):
    tags = {
        "sensor_id": "sensor_1",
        "sensor_type": None,
        "machine_id": None,
        "location": None,
    }
    conflicting_row = {
        **tags,
        "measurement": "temperature_sensor",
        "field_name": "temperature",
        "event_time": time_at(-1),
        "write_id": 99,
    }
    for _ in range(2):
        result_df = maintenance.probe(
            make_fields_df(spark, conflicting_row), stores[0], now=time_at()
        )
        assert_rows_equal(
            result_df.select("field_name", "field_value"), [("temperature", 25.6)]
        )


def test_rollup_refresh_excludes_overwritten_values(spark, folder):
    initial_rows = [
        {"field_value": -5.0},
        {"event_time": time_at(hours=1)},
        {"event_time": time_at(hours=2)},
    ]
    corrections = [
        {"field_value": 30.0},
        {"event_time": time_at(hours=1), "field_value": math.nan},
    ]
    all_writes_df = make_fields_df(
        spark,
        *initial_rows,
        *({**row, "written_at": time_at(days=1)} for row in corrections),
    )
    rollup = DashboardRollup(spark, folder)
    rollup.refresh(make_fields_df(spark, *initial_rows))
    for _ in range(2):
        rollup.refresh(all_writes_df, written_since=time_at(days=1))
        assert_rows_equal(
            rollup.read().select(
                "tier", "period_start", "points", "mean_value", "min_value"
            ),
            [
                ("hour", time_at(), 1, 30.0, 30.0),
                ("hour", time_at(hours=2), 1, 20.0, 20.0),
                ("day", time_at(hours=-12), 2, 25.0, 20.0),
            ],
        )


def test_rollup_refresh_handles_extreme_timestamps_and_no_new_writes(
    spark, stores, folder
):
    times = (
        datetime(1, 1, 2),
        datetime(1582, 10, 10),
        time_at(),
        datetime(9999, 12, 30),
    )
    stores[0].append(
        0, make_fields_df(spark, *({"event_time": time} for time in times))
    )
    rollup = DashboardRollup(spark, f"{folder}/rollup")
    for since in (time_at(), time_at(days=1)):
        rollup.refresh(stores[0].read(), written_since=since)
        assert_rows_equal(
            rollup.read().filter("tier = 'hour'").select("period_start"),
            [(time,) for time in times],
        )


def test_retention_sweep_is_idempotent(spark, folder):
    times = (time_at(-1, days=-7), time_at(days=-7), time_at(days=1))
    rows = [
        {**row, "received_at": time}
        for row, time in zip(make_message_rows(payload(), None, "link down"), times)
    ]
    retention.sweep(
        {"raw_messages": table(spark, "raw_messages", rows)},
        f"{folder}/once",
        time_at(),
    )
    retained_df = read_table(spark, f"{folder}/once", "raw_messages")
    assert_rows_equal(retained_df, [row.values() for row in rows[1:]])
    rerun_summary_df = retention.sweep(
        {"raw_messages": retained_df}, f"{folder}/twice", time_at()
    )
    assert {row.expired_rows for row in rerun_summary_df.collect()} == {0}
    with pytest.raises(ValueError, match="own input"):
        retention.sweep({"raw_messages": retained_df}, f"{folder}/once", time_at())


def test_retention_sweep_rewrites_only_changed_date_partitions(spark, folder):
    rows = [
        {**row, "received_at": time_at(days=-day)}
        for day, row in enumerate(make_message_rows(*[payload()] * 7))
    ]
    files_per_run = []
    for now in (time_at(), time_at(days=2)):
        retention.sweep(
            {"raw_messages": table(spark, "raw_messages", rows)}, folder, now
        )
        files_per_run.append(
            set(read_table(spark, folder, "raw_messages").inputFiles())
        )
    assert files_per_run[1] < files_per_run[0]
    assert_rows_equal(
        read_table(spark, folder, "raw_messages"), [row.values() for row in rows[:6]]
    )
