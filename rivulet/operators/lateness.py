"""Watermarks, allowed lateness and late-row side outputs, replayed in batch.

A bounded-disorder watermark after a row is the largest event time seen so
far over all keys, minus the delay, minus 1 ms.  The watermark a row *meets*
is the one left by the rows before it in arrival order, so it is an exclusive
running maximum over the global arrival order.  ``Scan`` computes it without
putting the table into one task.

Window firings (for a window ending at ``e``, times in ms):

* on time: watermark null or ``wm < e - 1`` -> counted in the first firing;
* accepted late: ``e - 1 <= wm < e - 1 + lateness`` -> one more firing that
  counts every row accepted so far;
* otherwise dropped from that window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import Scan
from rivulet.operators.windows import assign_windows


def with_watermark(df: DataFrame, time_col: str, seq_col: str, delay_ms: int,
                   out: str = "wm", segments: int | None = None) -> DataFrame:
    """Add the watermark in force when each row arrives (null for the first row)."""
    built = (Scan(df, [], [seq_col], segments)
             .max("_maxts", F.col(time_col).cast("long"), inclusive=False).build())
    return built.withColumn(out, F.col("_maxts") - F.lit(delay_ms + 1)).drop("_maxts")


def behind_watermark(time_col: str, wm: str = "wm"):
    """True when the row's time is at or behind the watermark it met."""
    return F.coalesce(F.col(time_col) <= F.col(wm), F.lit(False))


def window_firings(df: DataFrame, keys: list[str], time_col: str, seq_col: str,
                   size: int, slide: int | None, delay_ms: int, lateness_ms: int,
                   segments: int | None = None) -> DataFrame:
    """Every firing of every keyed event-time window, with allowed lateness.

    One row per firing: keys, window_start, window_end, firing (1, 2, ... per
    window), row_count.  A window with on-time rows fires once with their
    count; every accepted-late row then fires it again, in arrival order,
    with the count of all rows accepted so far.
    """
    rows = with_watermark(df.select(*keys, time_col, seq_col), time_col, seq_col, delay_ms, "wm", segments)
    return firings(rows, keys, time_col, size, slide, lateness_ms)


def firings(rows: DataFrame, keys: list[str], time_col: str, size: int, slide: int | None,
            lateness_ms: int) -> DataFrame:
    """``window_firings`` of rows that carry their watermark ``wm``."""
    w = assign_windows(rows, time_col, size, slide)
    edge = F.col("window_end") - 1
    on_time = F.col("wm").isNull() | (F.col("wm") < edge)
    accepted = (F.col("wm") >= edge) & (F.col("wm") < edge + F.lit(lateness_ms))
    # A firing is told apart by its count alone, so two counts per window say all.
    counts = w.groupBy(*keys, "window_start", "window_end").agg(
        F.count_if(on_time).alias("_on"), F.count_if(~on_time & accepted).alias("_late"))
    fired = F.when(F.col("_on") > 0, 1).otherwise(0)
    fires = counts.where("_on + _late > 0").withColumn(
        "_late_no", F.explode(F.sequence((1 - fired).cast("long"), F.col("_late"))))
    return fires.select(*keys, "window_start", "window_end", (F.col("_late_no") + fired).cast("int").alias("firing"),
                          (F.col("_on") + F.col("_late_no")).alias("row_count"))


def late_side_output(df: DataFrame, time_col: str, seq_col: str, size: int,
                     slide: int | None, delay_ms: int, lateness_ms: int,
                     segments: int | None = None) -> DataFrame:
    """Rows too late for every window they belong to (adds ``wm``)."""
    return too_late(with_watermark(df, time_col, seq_col, delay_ms, "wm", segments), time_col, size, slide, lateness_ms)


def too_late(rows: DataFrame, time_col: str, size: int, slide: int | None, lateness_ms: int) -> DataFrame:
    """Those of the rows, which carry their watermark ``wm``, that are too late for all their windows.

    The latest-ending window of a row ends at ``last_start + size``; a row
    rejected by that window is rejected by all the earlier-ending ones too.
    """
    slide = slide or size
    t = F.col(time_col).cast("long")
    last_end = t - F.pmod(t, F.lit(slide)) + F.lit(size)
    return rows.where(F.col("wm") >= last_end - 1 + F.lit(lateness_ms))
