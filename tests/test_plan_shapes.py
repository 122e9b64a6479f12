"""Tests for the physical plan properties that determine whether a job scales."""

import io
import re
from contextlib import redirect_stdout

from millwatch.jobs.maintenance import compact
from millwatch.operators import detection, lookup, messages, points
from millwatch.operators.features import compute_sliding_features
from millwatch.plans import CAPTURE_END, alerting, analysis, charts, feed, storage
from millwatch.sources.store import PointStore, TimeRange
from millwatch.sources.tables import read_table


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_aggregation_uses_column_pruning_and_predicate_pushdown(spark, capture_dir):
    plan = get_query_plan(analysis.anomalies_by_location(spark, capture_dir))
    assert (
        "ReadSchema: struct<location:string,is_anomaly:boolean>" in plan
        and "EqualTo(is_anomaly,true)" in plan
    )
    assert "partial_sum" in plan and shuffles(plan) == 1


def test_detection_uses_broadcast_join_without_shuffle(spark, capture_dir, thresholds):
    plan = get_query_plan(
        detection.detect_messages(
            read_table(spark, capture_dir, "raw_messages"), thresholds
        )
    )
    assert "BroadcastHashJoin" in plan and shuffles(plan) == 0


def test_lookup_above_broadcast_threshold_uses_salted_join(
    spark, capture_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    readings, sensors = (
        read_table(spark, capture_dir, name) for name in ("readings", "sensors")
    )
    plan = get_query_plan(
        lookup.lookup(readings, sensors.select("sensor_id", "normal_high"), "sensor_id")
    )
    assert "Broadcast" not in plan and re.search(
        r"hashpartitioning\(sensor_id#\d+, _salt", plan
    )


def test_each_payload_is_parsed_once(spark, capture_dir):
    messages_df = read_table(spark, capture_dir, "processed_messages")
    for validated_df in (
        messages.validate_readings(messages_df),
        points.screen_writes(messages_df),
    ):
        assert (
            get_query_plan(messages.accepted(validated_df).where("value > 0")).count(
                "parseJson"
            )
            == 1
        )


def test_dedup_uses_partial_aggregation_before_single_shuffle(spark, capture_dir):
    plan = get_query_plan(feed.dedup_exact(spark, capture_dir))
    assert "partial_min_by" in plan and shuffles(plan) == 1


def test_window_features_avoid_python_udfs_and_partition_by_block(
    spark, capture_dir, at_scale
):
    plan = get_query_plan(
        compute_sliding_features(read_table(spark, capture_dir, "readings"))
    )
    assert "Python" not in plan and "Pandas" not in plan
    assert re.search(
        r"collect_list\(value#\d+, 0, 0\) windowspecdefinition\([^)]*_block", plan
    )


def test_splitting_skewed_groups_keeps_plan_size_bounded(spark, capture_dir, at_scale):
    assert (
        len(
            get_query_plan(
                compute_sliding_features(read_table(spark, capture_dir, "readings"))
            )
        )
        < 50_000
    )


def test_daily_ranking_applies_limit_before_shuffle(spark, capture_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(alerting.top_alerting_sensors(spark, capture_dir)),
    )


def test_time_range_uses_predicate_pushdown_and_partition_pruning(
    spark, capture_dir, folder
):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time",
        get_query_plan(storage.recent_readings(spark, capture_dir)),
    )
    store = PointStore(spark, folder)
    compact(read_table(spark, capture_dir, "point_fields"), store)
    last_hour = TimeRange.last(now=CAPTURE_END).select(store.read())
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ >= 2025-03-11", get_query_plan(last_hour)
    )


def test_type_correlation_avoids_python_udfs(spark, small_capture_dir):
    assert not re.search(
        "Python|Pandas|Arrow",
        get_query_plan(charts.type_correlation(spark, small_capture_dir)),
    )
