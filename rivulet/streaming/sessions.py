"""Sessions of a stream whose rows set their own gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def own_gap_sessions(readings: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Processing-time sessions per sensor where each reading keeps its session open for ``ts`` ms.

    Spark merges the sessions in its state store and emits one once the
    watermark has passed its end.  Its windows are half-open and need a length,
    so each is a microsecond longer here: readings that just touch a session
    join it, and one with a gap of zero has a session too.
    """
    gap = F.make_interval(secs=(F.col("ts") / 1000).cast("decimal(18,6)") + F.lit("0.000001").cast("decimal(18,6)"))
    return (readings.select("id", "ts", "arrived_at").withWatermark("arrived_at", delay)
            .groupBy("id", F.session_window("arrived_at", gap).alias("session"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("id", F.col("session.start").alias("session_start"),
                    (F.col("session.end") - F.expr("INTERVAL '0.000001' SECOND")).alias("session_end"), "row_count"))
