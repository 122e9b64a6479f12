"""Exports due in the same batch share one deduplication and sort, and each matches a standalone export."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millwatch.functions.clock import MINUTE
from millwatch.jobs.export import export_clean_csv
from millwatch.operators import dedup
from millwatch.plans import live
from millwatch.sources.tables import ARRIVAL_ORDER, stream_table
from millwatch.streaming.exports import Exporter
from tests.build import (
    IncrementalSource,
    time_at,
    write_data_folder,
    make_reading_rows,
    table,
)
from tests.compare import assert_rows_equal


def generate_out_of_order_readings(count, cycles, seconds):
    """Generate readings whose IDs, arrival times and quarter-second event times are ordered independently."""
    rng = random.Random(6)
    return make_reading_rows(
        *(
            {
                "sensor_id": rng.choice(["a", "A", None]),
                "value": rng.random(),
                "event_time": time_at(rng.randrange(4 * seconds) / 4),
                "received_at": time_at(minutes=rng.randrange(cycles)),
            }
            for _ in range(count)
        )
    )


def run_export_job(spark, folder, rows):
    job = Exporter(spark, folder, MINUTE, save_interval=1)
    job.catch_up(IncrementalSource(spark, folder, "readings").send(rows))
    job.finish()
    return job


def records(folder):
    return [
        line
        for file in sorted(Path(folder).glob("*.csv"))
        for line in file.read_bytes().splitlines()[1:]
    ]


@pytest.mark.parametrize("crowded_rows", [1, 1000])
def test_late_reading_replaces_duplicate_only_in_later_exports(
    spark, folder, monkeypatch, crowded_rows
):
    monkeypatch.setattr(dedup, "CROWDED_ROWS", crowded_rows)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = generate_out_of_order_readings(300, cycles=3, seconds=20)
    expected = []
    job = run_export_job(session, folder, rows)
    for cycle in (1, 2, 3):
        received_rows = [
            row for row in rows if row["received_at"] < time_at(minutes=cycle)
        ]
        summary = export_clean_csv(
            table(spark, "readings", received_rows), folder, f"alone_{cycle}"
        )
        assert records(f"{folder}/exports/cycle_{cycle}") == records(
            f"{folder}/alone_{cycle}"
        )
        distinct_keys = {(row["sensor_id"], row["event_time"]) for row in received_rows}
        expected.append(
            ("cycle", cycle, len(received_rows), len(distinct_keys), *summary)
        )
    assert_rows_equal(
        job.ledger().drop("export_name"), [*expected, ("final", *expected[-1][1:])]
    )


def test_shuffle_bytes_do_not_grow_with_export_count(spark, folder, shuffle_sizes):
    rows = generate_out_of_order_readings(10_000, cycles=6, seconds=5000)
    assert run_export_job(spark, folder, rows).ledger().count() == 7
    assert sum(shuffle_sizes()) < 2.2 * max(shuffle_sizes())


def test_periodic_exports_are_compressed_and_match_plain_csv(
    spark, folder, monkeypatch
):
    readings = table(
        spark, "readings", generate_out_of_order_readings(2000, cycles=2, seconds=1000)
    )
    readings.write.parquet(f"{folder}/readings.parquet")
    summary = export_clean_csv(readings, folder, "plain")
    monkeypatch.setattr(live, "new_folder", lambda spark, label: f"{folder}/job")
    assert (
        live.live_periodic_exports(spark, folder, MINUTE, save_interval=2).count() == 2
    )
    plain_lines = records(f"{folder}/plain")
    for name in ("cycle_2", "final_0"):
        files = sorted(Path(folder, "job/exports", name).glob("part-*"))
        assert (
            sum(file.stat().st_size for file in files) < sum(map(len, plain_lines)) / 3
        )
        parts = [gzip.decompress(file.read_bytes()).splitlines() for file in files]
        assert {part[0] for part in parts} == {
            b"time,sensor_id,sensor_type,location,value,unit,is_anomaly"
        }
        assert [line for part in parts for line in part[1:]] == plain_lines
        assert (
            Exporter(spark, f"{folder}/job").read_export(name).count()
            == summary.records
        )


def test_periodic_and_final_exports_share_scans_and_shuffle(
    spark, tmp_path, stage_counts
):
    rows = generate_out_of_order_readings(2000, cycles=5, seconds=1000)
    assert (
        live.live_periodic_exports(
            spark, write_data_folder(tmp_path, readings=rows), MINUTE, save_interval=2
        ).count()
        == 3
    )
    assert sum(stage_counts("inputRecords")) < 5.5 * len(rows)
    assert len(rows) <= sum(stage_counts("shuffleReadRecords")) < 1.1 * len(rows)


def test_cleaned_readings_are_unpersisted_by_next_batch_or_end_of_run(
    spark, folder, tmp_path, at_scale
):
    rows = make_reading_rows(
        *(
            {"received_at": time_at(minutes=minute)}
            for minute in (0, 1, 2, 2.1, 2.2, 2.3, 2.4, 2.5)
        )
    )
    job = Exporter(spark, folder, MINUTE, save_interval=2)
    cached_before = set(spark._jsc.getPersistentRDDs())
    name = job.catch_up_and_finish(
        stream_table(
            spark, write_data_folder(tmp_path, readings=rows), "readings", ARRIVAL_ORDER
        )
    )
    assert len(job.accumulated.batch_ids()) > 2 and job.read_export(name).count() == 8
    assert_rows_equal(
        job.ledger().select("export_kind", "cycle_number", "records"),
        [("cycle", 2, 2), ("final", 3, 8)],
    )
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before


def test_cycles_start_at_first_arrival_despite_duplicates_nulls_and_empty_batches(
    spark, folder
):
    rows = make_reading_rows(
        *(
            {"received_at": time_at(second)}
            for second in (30.5, 90.499999, 150.5, 210.499999, 210.5, 331)
        )
    )
    edge_cases = [
        rows[0],
        {**rows[0], "sensor_id": None},
        {**rows[0], "event_time": None},
        {**rows[0], "received_at": None},
    ]
    job = Exporter(spark, folder, MINUTE, save_interval=1)
    source = IncrementalSource(spark, folder, "readings")
    for batch in ([], [*rows, *edge_cases], []):
        job.catch_up(source.send(batch))
    job.finish()
    cycle_stats = [(1, 5, 4, 4), (3, 7, 6, 6), (4, 8, 7, 7), (6, 9, 8, 8)]
    expected = [*(("cycle", *row) for row in cycle_stats), ("final", *cycle_stats[-1])]
    assert_rows_equal(
        job.ledger().drop("first_time", "last_time", "export_name"), expected
    )


def test_finish_recovers_exports_from_failed_batch(spark, folder, monkeypatch):
    def fail(*args, **kwargs):
        raise OSError("A failure made up for the test.")

    rows = make_reading_rows(
        *({"received_at": time_at(minutes=minute)} for minute in (0, 1, 2))
    )
    job = Exporter(spark, folder, MINUTE, save_interval=2)
    cached_before = set(spark._jsc.getPersistentRDDs())
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr("millwatch.jobs.export.write_ordered_csv", fail)
        job.catch_up_and_finish(IncrementalSource(spark, folder, "readings").send(rows))
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before
    job.finish()
    assert_rows_equal(
        job.ledger().select("export_kind", "cycle_number", "records"),
        [("cycle", 2, 2), ("final", 3, 3)],
    )
