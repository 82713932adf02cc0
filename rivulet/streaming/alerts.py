"""Rising-level alerts as a stream: the batch job's transition classes on rows in event-time order.

Readings that the watermark has passed are dropped before they reach the
operator, so its delay must cover the disorder of the input.  The end of input
is marked by any reading far in the future; give it a key of its own and leave
that out of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators import alerts
from rivulet.operators.alerts import RisingEach, RisingSingle
from rivulet.streaming.keyed import InEventOrder, processed


class RisingAlerts(InEventOrder):
    """Per-sensor rising-level detector with one timer, or with one for each rise."""

    ROW = "seq:long, vc:int"
    STATE = "last int, newest long, pending array<long>"
    OUTPUT = alerts.ALERT_SCHEMA

    def __init__(self, policy: str, delay: int):
        self.single, self.delay = policy == "single", delay

    def _detector(self, kept):
        last, newest, pending = kept or (None, None, [])
        if self.single:
            detector = RisingSingle(self.delay, last)
            detector.armed = pending[0] if pending else None
        else:
            detector = RisingEach(self.delay)
            detector.last, detector.newest, detector.pending = last, newest, set(pending)
        return detector

    def _saved(self, detector, fired: list[int]):
        if self.single:
            kept = (detector.last, None, [] if detector.armed is None else [detector.armed])
        else:
            kept = (detector.last, detector.newest, sorted(detector.pending))
        return kept, [(time,) for time in fired]

    def step(self, kept, time, row):
        detector = self._detector(kept)
        return self._saved(detector, detector.feed(time, row[1]))

    def due(self, kept, until):
        detector = self._detector(kept)
        return self._saved(detector, detector.due(until))

    def deadlines(self, kept):
        return list(kept[2]) if kept else []


def rising_alerts_stream(readings: DataFrame, policy: str = "single", delay: int = 5000,
                         watermark_delay: str = "15 minutes") -> DataFrame:
    """Streaming alerts (id, alert_ts) of the rising-level detector over a reading stream."""
    rows = (readings.where(F.col("vc").isNotNull())
            .select("id", F.col("ts").alias("time"), "vc", "seq", F.timestamp_millis("ts").alias("at"))
            .withWatermark("at", watermark_delay))
    return processed(rows, "id", RisingAlerts(policy, delay), "EventTime", alerts)
