"""Jobs that consume the alert stream, which has at-least-once delivery."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions import exprs
from millwatch.functions.clock import HOUR, MINUTE, interval
from millwatch.operators.alerts import (
    SLOT_KEY,
    SLOT_AGGREGATES,
    SLOT_SCHEMA,
    aggregate_incidents,
    parse_alerts,
    screen_notices,
    count_alerts_by_sliding_window,
    count_alerts_by_slot,
    assign_slots_to_incidents,
)
from millwatch.operators.lookup import lookup
from millwatch.operators.messages import accepted, get_rejected_messages
from millwatch.operators.throttle import THROTTLE_KEY, throttle
from millwatch.sources.tables import REJECTS_SCHEMA
from millwatch.streaming.hourly import HourlyTable, hour_index_sql
from millwatch.streaming.job import StreamJob
from millwatch.streaming.state import VersionedStateTable, MessageDeduplicator
from millwatch.workspace import cached

log = logging.getLogger(__name__)

_COUNTS_SCHEMA = "alerts BIGINT, critical_alerts BIGINT"


def _open_slot_table(spark: SparkSession, folder: str) -> HourlyTable:
    return HourlyTable(spark, f"{folder}/slots", SLOT_SCHEMA, SLOT_KEY, SLOT_AGGREGATES)


class Notifier(StreamJob):
    """Appends one human-readable notice per unique alert to ``notices`` and routes invalid alerts to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = MessageDeduplicator(spark, f"{folder}/seen")
        notice_schema = "message_id BIGINT, alert_level STRING, notice STRING, received_at TIMESTAMP_NTZ"
        self.notices = self.table("notices", notice_schema)
        self.quarantine = self.table("quarantine", REJECTS_SCHEMA)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(screen_notices(batch.distinct())) as validated:
            new_alerts = self._seen.admit(batch_id, validated)
            self.notices.append(batch_id, accepted(new_alerts))
            self.quarantine.append(batch_id, get_rejected_messages(new_alerts))
        if log.isEnabledFor(logging.INFO):
            count = self.notices.history([batch_id]).count()
            log.info("%d new notices in %s", count, self.notices.batch_folder(batch_id))


class AlertCounter(StreamJob):
    """Maintains sliding-window ``counts`` of alerts and alerting sensors per location."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: timedelta = HOUR,
        slide: timedelta = 15 * MINUTE,
    ):
        if window < slide or window % slide:
            raise ValueError("A window must last a whole number of slides.")
        super().__init__(spark, folder)
        self._window, self._slide = window, slide
        self._seen = MessageDeduplicator(spark, f"{folder}/seen")
        self._slots = _open_slot_table(spark, folder)
        schema = f"window_start TIMESTAMP_NTZ, location STRING, {_COUNTS_SCHEMA}, sensors BIGINT"
        self.counts = self.upsert_table("counts", schema, "window_start", "location")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_alerts(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as alerts:
            with cached(
                count_alerts_by_slot(self._seen.admit(batch_id, alerts), self._slide)
            ) as updates:
                slots = self._slots.read(
                    batch_id,
                    _get_neighbouring_hours(
                        self._slots.add(batch_id, updates), self._window - self._slide
                    ),
                )
                counts, changed_windows = (
                    count_alerts_by_sliding_window(df, self._slide, self._window)
                    for df in (slots, updates)
                )
                self.counts.append(
                    batch_id, counts.join(changed_windows, self.counts.key, "semi")
                )


class IncidentTracker(StreamJob):
    """Sessionizes each location's alerts into ``incidents``, splitting on gaps longer than ``max_gap``.

    Alerts may arrive out of order: a late alert can extend an incident or merge two incidents.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: timedelta = 5 * MINUTE
    ):
        super().__init__(spark, folder)
        self._max_gap = max_gap
        self._seen = MessageDeduplicator(spark, f"{folder}/seen")
        self._slots = _open_slot_table(spark, folder)
        schema = f"""first_message_id BIGINT, location STRING, first_sensor_id STRING, started_at TIMESTAMP_NTZ,
            ended_at TIMESTAMP_NTZ, {_COUNTS_SCHEMA}, sensors BIGINT, first_slot TIMESTAMP_NTZ"""
        self._incidents = self.upsert_table(
            "incidents", schema, "location", "first_slot"
        )

    def incidents(self) -> DataFrame:
        """Return one row per incident, including open ones, with the alert and sensor that started it."""
        return self._incidents.read().filter("alerts IS NOT NULL").drop("first_slot")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_alerts(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as alerts:
            with cached(
                count_alerts_by_slot(self._seen.admit(batch_id, alerts), self._max_gap)
            ) as updates:
                hours, margin = self._slots.add(batch_id, updates), HOUR
                while not self._update(
                    batch_id, updates, _get_neighbouring_hours(hours, margin)
                ):
                    margin *= 4

    def _update(self, batch_id: int, updates: DataFrame, hours: set[int]) -> bool:
        """Upsert incidents affected by ``updates``. Return False without writing if any may extend beyond ``hours``."""
        slots = self._slots.read(batch_id, hours)
        join_key = self._incidents.key
        incident_slots = assign_slots_to_incidents(slots, self._max_gap)
        changed_keys = (
            incident_slots.join(updates, ["location", "slot_start"], "semi")
            .select(*join_key)
            .distinct()
        )
        with cached(
            incident_slots.join(changed_keys, join_key, "semi")
        ) as incident_slots:
            bounds = (
                hour_index_sql(f"slot_start + {offset} * {interval(self._max_gap)}")
                for offset in (-1, 2)
            )
            required_hours = (
                incident_slots.selectExpr(f"explode(sequence({', '.join(bounds)}))")
                .distinct()
                .collect()
            )
            if not hours.issuperset(hour for (hour,) in required_hours):
                return False
            # Any slot after the first may previously have started its own incident. A tombstone row retracts it.
            tombstones = incident_slots.filter("slot_start != first_slot").selectExpr(
                "location", "slot_start AS first_slot"
            )
            upserts = aggregate_incidents(slots, incident_slots).unionByName(
                tombstones, allowMissingColumns=True
            )
            self._incidents.append(batch_id, upserts)
        return True


def _get_neighbouring_hours(hours: Iterable[int], margin: timedelta) -> set[int]:
    margin_hours = -(-margin // HOUR)
    return {
        neighbour
        for hour in hours
        for neighbour in range(hour - margin_hours, hour + margin_hours + 1)
    }


class AlertThrottle(StreamJob):
    """Writes at most one alert per sensor, level and ``cooldown`` to ``outbox``, and every decision to ``decisions``.

    Alerts are processed in ``message_id`` order, and the state is the last sent alert per sensor and level. If
    out-of-order input is allowed, an alert that arrives after a newer one was sent is suppressed, with ``covered_by``
    set to the newer alert's ID.
    """

    order = ("message_id",)

    def __init__(
        self, spark: SparkSession, folder: str, cooldown: timedelta = 5 * MINUTE
    ):
        super().__init__(spark, folder)
        self._wait = cooldown
        alert_schema = "message_id BIGINT, sensor_id STRING, alert_level STRING, received_at TIMESTAMP_NTZ"
        self._seen = MessageDeduplicator(spark, f"{folder}/seen")
        self._last_sent = VersionedStateTable(
            spark, f"{folder}/last_sent", alert_schema
        )
        self.outbox = self.table("outbox", alert_schema)
        self.decisions = self.table(
            "decisions", f"{alert_schema}, is_sent BOOLEAN, covered_by BIGINT"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_alerts(stream).drop("location")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        last_sent = self._last_sent.before(batch_id)
        last_sent_ids = last_sent.selectExpr(*THROTTLE_KEY, "message_id AS covered_by")
        with cached(batch.distinct()) as alerts:
            new_alerts = lookup(
                self._seen.admit(batch_id, alerts), last_sent_ids, *THROTTLE_KEY
            )
            out_of_order = new_alerts.filter("message_id < covered_by").selectExpr(
                "*", "false AS is_sent"
            )
            if batch_id and not out_of_order.isEmpty():
                self.went_back(batch_id)
            in_order = new_alerts.filter("(message_id < covered_by) IS NOT TRUE").drop(
                "covered_by"
            )
            with cached(
                throttle(in_order.unionByName(last_sent), self._wait)
            ) as decisions:
                # The last sent alert per key is only included to restore the cooldown; an earlier batch emitted it.
                new_decisions = decisions.join(last_sent, "message_id", "anti")
                self.outbox.append(batch_id, new_decisions.filter("is_sent"))
                self.decisions.append(batch_id, new_decisions.unionByName(out_of_order))
                latest_aggs = exprs(
                    "max(message_id) AS message_id", "max(received_at) AS received_at"
                )
                self._last_sent.hand_on(
                    batch_id,
                    decisions.filter("is_sent")
                    .groupBy(*THROTTLE_KEY)
                    .agg(*latest_aggs),
                )
