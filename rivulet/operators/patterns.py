"""Two-event sequence patterns, matched in event-time order.

Every pattern here spans two adjacent events: "A directly followed by B",
optionally within a time bound.  In batch that is the next row in (time, seq)
order, obtained with ``Scan.next`` so that neither a hot key nor an unkeyed
pattern lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import Scan


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
              out: str = "next", segments: int | None = None) -> DataFrame:
    """Add ``out``: a struct of ``carry`` columns of the next row (null on the last)."""
    nxt = F.struct(*[F.col(c).alias(c) for c in carry])
    return Scan(df, list(keys), list(order), segments).next(out, nxt).build()


def next_pairs(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
               first_when: Column, second_when, within: int | None = None,
               time_col: str | None = None, segments: int | None = None) -> DataFrame:
    """Rows matching ``first_when`` whose next row satisfies ``second_when(next)``.

    ``second_when`` receives the next-row struct column.  With ``within``,
    the next row's ``time_col`` must be less than ``within`` later.
    """
    nexted = with_next(df, keys, order, carry, "next", segments)
    cond = first_when & F.col("next").isNotNull() & second_when(F.col("next"))
    if within is not None:
        cond = cond & ((F.col("next")[time_col] - F.col(time_col)) < within)
    return nexted.where(cond)


def followed_or_timeout(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                        time_col: str, start_when: Column, end_when, within: int,
                        segments: int | None = None) -> DataFrame:
    """Classify each start row: 'matched', 'timeout' or 'other'.

    matched: the next row satisfies ``end_when`` and comes less than
    ``within`` later.  timeout: no next row, or it comes ``within`` or more
    later (the end of input fires every pending timeout).  other: any other
    next row within the bound, which discards the partial match.
    Adds ``status`` and the ``next`` struct.
    """
    carry = [c for c in df.columns]
    nexted = with_next(df, keys, order, carry, "next", segments).where(start_when)
    nxt = F.col("next")
    gap = nxt[time_col] - F.col(time_col)
    status = (F.when(nxt.isNull() | (gap >= within), F.lit("timeout"))
               .when(end_when(nxt), F.lit("matched"))
               .otherwise(F.lit("other")))
    return nexted.withColumn("status", status)
