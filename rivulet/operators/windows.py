"""Time, session and count windows.

Time windows are half-open ``[start, start + size)`` and aligned to the
epoch; empty windows produce nothing.  Epoch-millisecond windows are computed
with integer arithmetic so that results are exact and independent of the
session time zone.  Timestamp windows use Spark's own ``window``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import KEY, SEG, Scan, column_stats, spread


def window_starts(t: Column, size: int, slide: int | None = None) -> Column:
    """array<bigint> of the starts of every window of ``size`` (every ``slide``) holding ``t``.

    ``t`` is an integer time; starts are multiples of ``slide`` since the epoch.
    """
    slide = slide or size
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    last = t - F.pmod(t, F.lit(slide))
    n = size // slide
    return F.array(*[last - F.lit(k * slide) for k in range(n - 1, -1, -1)])


def assign_windows(df: DataFrame, time_col: str, size: int, slide: int | None = None,
                   start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per (row, window it belongs to) with integer window bounds."""
    t = F.col(time_col).cast("long")
    return (df.withColumn(start, F.explode(window_starts(t, size, slide)))
              .withColumn(end, F.col(start) + F.lit(size)))


def windowed_agg(df: DataFrame, keys: Sequence[str], time_col: str, size: int,
                 aggs: Sequence[Column], slide: int | None = None) -> DataFrame:
    """Grouped aggregate per key and integer-time window (tumbling or sliding)."""
    w = assign_windows(df, time_col, size, slide)
    return w.groupBy(*keys, "window_start", "window_end").agg(*aggs)


def timestamp_windowed_agg(df: DataFrame, keys: Sequence[str], time_col: str, size: str,
                           aggs: Sequence[Column], slide: str | None = None) -> DataFrame:
    """Grouped aggregate per key and timestamp window, with start and end columns."""
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (df.groupBy(*keys, win.alias("_w")).agg(*aggs)
              .withColumn("window_start", F.col("_w.start"))
              .withColumn("window_end", F.col("_w.end")).drop("_w"))


def gap_sessions(df: DataFrame, keys: Sequence[str], time_col: str, tie: str | Sequence[str],
                 gap: int, session: str = "session_no", segments: int | None = None) -> DataFrame:
    """Number each key's rows into gap sessions of an integer time.

    Rows are taken in (time, tie) order; a row starts a new session when it
    comes more than ``gap`` after the previous row (exactly ``gap`` joins).
    The session number is the running count of starts, so sessions that
    span segment boundaries are still numbered correctly.
    """
    order = [time_col, *([tie] if isinstance(tie, str) else tie)]
    prev = (Scan(df, list(keys), order, segments)
            .prev("_pt", F.struct(F.col(time_col).alias("v"))).build(chain=True))
    starts = prev.withColumn(
        "_start", (F.col("_pt").isNull() | ((F.col(time_col) - F.col("_pt.v")) > gap)).cast("long"))
    numbered = Scan(starts.drop("_pt"), list(keys), order, segments).sum(session, F.col("_start")).build()
    return numbered.drop("_start")


def interval_sessions(df: DataFrame, keys: Sequence[str], start_col: str, end_col: str,
                      tie: str, session: str = "session_no",
                      segments: int | None = None, chain: bool = False) -> DataFrame:
    """Merge each key's closed intervals ``[start, end]`` that overlap or touch.

    In (start, tie) order a row opens a new session when its start lies after
    the largest end of all earlier rows of the key.  Adds ``session``.  With
    ``chain`` the rows keep their segment, as in ``Scan.build``.
    """
    reach = (Scan(df, list(keys), [start_col, tie], segments)
             .max("_reach", F.col(end_col), inclusive=False).build(chain=True))
    starts = reach.withColumn(
        "_opens", (F.col("_reach").isNull() | (F.col(start_col) > F.col("_reach"))).cast("long"))
    numbered = (Scan(starts.drop("_reach"), list(keys), [start_col, tie], segments)
                .sum(session, F.col("_opens")).build(chain))
    return numbered.drop("_opens")


def interval_session_members(df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, tie: str,
                             segments: int | None = None) -> DataFrame:
    """Every row with the bounds of its session (``session_start``, ``session_end``).

    Bounds are first taken per segment and then over a session's segments, so
    a session that holds most of the table is not brought into one task.
    """
    rows = interval_sessions(df, keys, start_col, end_col, tie, "_session", segments, chain=True)
    place = [KEY, "_session", SEG]
    whole = Window.partitionBy(KEY, "_session")
    bounds = (rows.groupBy(*place).agg(F.min(start_col).alias("_from"), F.max(end_col).alias("_to"))
              .select(*place, F.min("_from").over(whole).alias("session_start"),
                      F.max("_to").over(whole).alias("session_end")))
    return (spread(rows, column_stats(df, start_col)[0], *place).join(bounds, place)
            .drop(KEY, "_session", SEG))


def count_windows(df: DataFrame, keys: Sequence[str], order_col: str, size: int,
                  slide: int | None = None, segments: int | None = None) -> DataFrame:
    """Count windows per key in ``order_col`` order.

    Tumbling (``slide`` None): one row per complete window of ``size`` rows:
    window_no, last_seq (order value of its last row), total = size.
    Sliding: every ``slide`` rows, the number of rows among the last ``size``
    (min(n, size)): emission_no, last_seq, total.  Incomplete tails emit
    nothing.  Only a running row number is needed, so hot keys stay parallel.
    """
    numbered = Scan(df, list(keys), [order_col], segments).count("_n").build()
    if slide is None:
        return (numbered.where(F.col("_n") % size == 0)
                        .select(*keys, (F.col("_n") / size).cast("long").alias("window_no"),
                                F.col(order_col).alias("last_seq"),
                                F.lit(size).cast("long").alias("total")))
    return (numbered.where(F.col("_n") % slide == 0)
                    .select(*keys, (F.col("_n") / slide).cast("long").alias("emission_no"),
                            F.col(order_col).alias("last_seq"),
                            F.least(F.col("_n"), F.lit(size)).cast("long").alias("total")))
