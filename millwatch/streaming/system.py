"""Orchestration of the detector, store writer and notifier streaming queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions import exprs
from millwatch.functions.clock import SECOND
from millwatch.operators.dedup import union_batches
from millwatch.operators.detection import parse_published_verdicts
from millwatch.operators.points import get_latest_points, filter_sensor_fields
from millwatch.sources.store import PointStore
from millwatch.streaming.alerts import Notifier
from millwatch.streaming.detector import Detector
from millwatch.streaming.store_writer import StoreWriter

_OUTPUT_NAMES = (
    "processed",
    "alerts",
    "critical_alerts",
    "notices",
    "written",
    "points",
)


class MonitoringSystem:
    """Run three streaming queries under ``folder``. The writer and notifier consume the detector's output.

    Each stage has its own checkpoint and quarantine, so one can lag or fail without blocking the others.
    """

    def __init__(self, spark: SparkSession, folder: str, thresholds: DataFrame):
        self.store = PointStore(spark, f"{folder}/store")
        self.detector = Detector(spark, f"{folder}/detector", thresholds)
        self.writer = StoreWriter(spark, f"{folder}/writer", self.store)
        self.notifier = Notifier(spark, f"{folder}/notifier")
        self.queries: list[StreamingQuery] = []

    def start(
        self,
        raw_df: DataFrame,
        trigger_interval: timedelta = SECOND,
        *,
        from_latest: bool = False,
    ) -> None:
        """Start all stages, which run until ``stop`` is called. If any fails to start, stop the others."""
        try:
            self.queries.append(
                self.detector.start(raw_df, trigger_interval, from_latest=from_latest)
            )
            self._start_followers(trigger_interval)
        except BaseException:
            self.stop(drain=False)
            raise

    def stop(self, drain: bool = True) -> None:
        """Stop all stages. With ``drain``, the writer and notifier first process any pending detector output."""
        queries, self.queries = self.queries, []
        try:
            for query in queries[:1]:
                query.stop()
            for query in queries[1:] if drain else ():
                query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
            self.writer.on_stop()

    def catch_up(self, raw_df: DataFrame, *, from_latest: bool = False) -> None:
        """Process all currently available source data through every stage, then return."""
        try:
            self.detector.catch_up(raw_df, from_latest=from_latest)
            self._start_followers(None)
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop(drain=False)

    def deliveries(self) -> DataFrame:
        """Return each stage's delivered record counts per sensor type, based on its stored output."""
        notices_df = self.notifier.notices.read().selectExpr(
            "message_id", "1L AS notices"
        )
        alerts_df = parse_published_verdicts(self.detector.alerts.read()).selectExpr(
            "message_id",
            "sensor_type",
            "1L AS alerts",
            "bigint(alert_level = 'CRITICAL') AS critical_alerts",
        )
        write_counts_df = self.writer.counters.read().filter("written_points > 0")
        outputs = [
            parse_published_verdicts(self.detector.processed.read()).selectExpr(
                "sensor_type", "1L AS processed"
            ),
            alerts_df.join(notices_df, "message_id", "left"),
            write_counts_df.selectExpr("sensor_type", "written_points AS written"),
            get_latest_points(
                filter_sensor_fields(self.store.read(), "value")
            ).selectExpr("sensor_type", "1L AS points"),
        ]
        return (
            union_batches(*outputs)
            .groupBy("sensor_type")
            .agg(
                *exprs(
                    *(f"coalesce(sum({name}), 0L) AS {name}" for name in _OUTPUT_NAMES)
                )
            )
        )

    def _start_followers(self, trigger_interval: timedelta | None) -> None:
        self.queries.append(
            self.writer.start(self.detector.processed.follow(), trigger_interval)
        )
        self.queries.append(
            self.notifier.start(self.detector.alerts.follow(), trigger_interval)
        )
