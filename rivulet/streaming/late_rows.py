"""Rows that arrive too late for all their windows, told by the stream's own watermark."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

OUTPUT = "seq long, id string, ts long, vc int, wm long"


def with_lateness(readings: DataFrame, size: int, slide: int, delay: int, allowed: int) -> DataFrame:
    """Readings of a stream with the watermark that they met (``wm``, ms) and ``output``: on_time or late.

    Spark drops late rows before a windowed aggregate, but hands them to a
    keyed function without a timeout.  A reading is late if the watermark has
    passed the end of its last window by ``allowed`` ms.
    """
    def tag(key: tuple, frames: Iterator, state: GroupState) -> Iterator:
        watermark = state.getCurrentWatermarkMs()
        for frame in frames:
            yield frame[["seq", "id", "ts", "vc"]].assign(wm=watermark)

    timed = (readings.select("seq", "id", "ts", "vc", F.timestamp_millis("ts").alias("at"))
             .withWatermark("at", f"{delay} milliseconds"))
    tagged = timed.groupBy("id").applyInPandasWithState(tag, OUTPUT, "seen boolean", "append", "NoTimeout")
    last_end = F.col("ts") - F.pmod("ts", F.lit(slide)) + size
    return tagged.withColumn("output", F.when(F.col("wm") >= last_end + allowed - 1, "late").otherwise("on_time"))
