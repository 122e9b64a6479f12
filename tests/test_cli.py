"""End-to-end tests for the CLI commands, from arguments to written output."""

import os
import re
import signal
import threading
import time
from pathlib import Path

import pytest

from millwatch.cli import main
from millwatch.models.catalog import MODELS
from millwatch.plans import detection_sql, feed_sql
from millwatch.streaming.silence import SilenceMonitor
from millwatch.streaming.system import MonitoringSystem
from tests.compare import assert_matches_sql


@pytest.fixture
def run(spark, small_capture_dir, folder):
    def run_command(command_line: str) -> None:
        main(
            [
                arg.format(data=small_capture_dir, out=folder)
                for arg in command_line.split()
            ]
        )

    return run_command


@pytest.fixture
def count(spark, folder):
    formats = {"cleaned": "csv", "lines": "text"}
    return lambda name: spark.read.load(
        f"{folder}/{name}", formats.get(name, "parquet")
    ).count()


def test_commands_chain_through_output_directories(run, count):
    run(
        "detect --source {data}/raw_messages.parquet --output {out}/detector --alerts {out}/alerts"
    )
    run("notify --source {out}/alerts --output {out}/notifier")
    run(
        "write-store --source {out}/detector/processed --output {out}/writer --store {out}/store"
    )
    run("compact --store {out}/store --target {out}/compacted")
    run(
        "report --store {out}/compacted --output {out} --now 2025-03-11T12:00:00Z --hours 240"
    )
    assert (
        count("notifier/notices") + count("notifier/quarantine") == count("alerts") > 0
    )
    assert 0 < count("compacted") < count("store") and count("range_report") > 0
    assert all(
        count(name)
        for name in (
            "report/hourly_averages",
            "charts/histograms",
            "anomalies/by_location",
        )
    )


def test_batch_size_does_not_affect_results_for_unordered_files(
    run, spark, folder, awkward_dir, request
):
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, False)
    request.addfinalizer(lambda: spark.conf.unset(coalesce_conf_key))
    run(
        f"silences --source {awkward_dir}/readings.parquet --output {{out}} --batch-mb 0.000001"
    )
    silences = SilenceMonitor(spark, folder).silences
    assert len(silences.batch_ids()) > 2
    assert_matches_sql(silences.read(), feed_sql.SENSOR_SILENCE_STREAM, awkward_dir)


def test_monitor_shuts_down_gracefully_on_sigterm(
    run, spark, folder, thresholds, small_capture_dir
):
    def interrupt_after_first_batch():
        deadline = time.monotonic() + 120
        commit_file = Path(folder, "detector/checkpoint/commits/0")
        while time.monotonic() < deadline:
            if commit_file.exists() and callable(signal.getsignal(signal.SIGTERM)):
                os.kill(os.getpid(), signal.SIGTERM)
                return
            time.sleep(0.1)

    threading.Thread(target=interrupt_after_first_batch, daemon=True).start()
    run("monitor --source {data}/raw_messages.parquet --output {out} --every 0.5")
    assert not spark.streams.active
    deliveries_df = MonitoringSystem(spark, folder, thresholds).deliveries()
    assert_matches_sql(
        deliveries_df, detection_sql.MONITORING_END_TO_END, small_capture_dir
    )


def test_live_analyser_logs_cycles_and_exports_on_shutdown(run, folder, caplog):
    run(
        "live --source {data}/raw_messages.parquet --output {out} --cycle 432000 --save-interval 2 --final"
    )
    assert {path.name for path in Path(folder, "exports").iterdir()} == {
        "cycle_2",
        "final_0",
    }
    assert re.search(
        r"Cycle 2025-03-\d\d 00:00:00: \d+ readings, \d+ anomalies, stamped \d",
        caplog.text,
    )


def test_analyse_respects_max_messages(run, spark, folder):
    run(
        "analyse --source {data}/raw_messages.parquet --output {out} --since 2025-03-04 --max-messages 50"
    )
    assert spark.read.parquet(f"{folder}/report/overview").first().readings == 50


@pytest.mark.parametrize(
    ("line", "output"),
    [
        ("query peak_hours --data {data} --output {out}", "peak_hours"),
        (
            "features --source {data}/readings.parquet --output {out} --window-size 4",
            "features",
        ),
        (
            "sensor-states --source {data}/readings.parquet --output {out} --thresholds {data}/thresholds.parquet",
            "board",
        ),
        ("probe --store {data}/point_fields.parquet --output {out}", ""),
        ("rescore --store {data}/point_fields.parquet --target {out}", ""),
        ("backfill-features --store {data}/point_fields.parquet --target {out}", ""),
        ("rollup --store {data}/point_fields.parquet --output {out}", ""),
        (
            "sweep --data {data} --output {out} --now 2025-03-11",
            "alert_messages.parquet",
        ),
        (
            "enrich --source {data}/processed_messages.parquet --output {out}/job --enriched {out}/log",
            "log",
        ),
        ("export-csv --readings {data}/readings.parquet --output {out}", "cleaned"),
        ("export-points --store {data}/point_fields.parquet --output {out}", "lines"),
    ],
)
def test_command_writes_output(run, count, line, output):
    run(line)
    assert count(output) > 0


@pytest.mark.parametrize("kind", MODELS)
def test_score_command_uses_saved_model(run, count, kind):
    run(f"fit {kind} --readings {{data}}/readings.parquet --model {{out}}/model")
    run(
        f"score {kind} --readings {{data}}/readings.parquet --model {{out}}/model --output {{out}}"
    )
    assert count("scores") > 0
