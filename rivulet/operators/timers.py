"""Per-key timer notices: every row sets a timer at ``time + delay``.

Timers with equal (key, time) are one, and the end of input fires them all,
so the fired timers are the distinct (key, time + delay) pairs - a grouped
``distinct`` with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def timer_notices(df: DataFrame, key: str, seq: str, time: Column, delay: Column | int,
                  row_kind: str, fired_kind: str) -> DataFrame:
    """Rows ``(kind, seq, id, at)``: one echo per row and one per distinct timer."""
    echoed = df.select(F.lit(row_kind).alias("kind"), F.col(seq).alias("seq"),
                       F.col(key).alias("id"), time.alias("at"))
    fire_at = time + (delay if isinstance(delay, Column) else F.lit(delay))
    fired = (df.select(F.col(key).alias("id"), fire_at.alias("at")).distinct()
               .select(F.lit(fired_kind).alias("kind"), F.lit(None).cast("long").alias("seq"), "id", "at"))
    return echoed.unionByName(fired)
