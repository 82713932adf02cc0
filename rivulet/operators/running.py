"""Keyed running aggregates: one result per input row, in arrival order.

Each function is the per-row ("trace") form of a keyed streaming aggregate:
the result after a row is what a stream would emit right after that row.
``order`` lists the ordering columns (normally ``["seq"]``); ``keys`` may be
empty for one global counter.  All of them go through ``Scan`` and so stay
parallel when a key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import Scan


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  out: str = "count", segments: int | None = None) -> DataFrame:
    """Rows so far per key, the current one included (1, 2, 3 ...)."""
    return Scan(df, list(keys), list(order), segments).count(out).build()


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                out: str, segments: int | None = None, peers: bool = False) -> DataFrame:
    """Sum of ``value`` so far per key, as bigint (nulls skipped).

    With ``peers``, rows that are equal in ``order`` share the sum after the last of them.
    """
    expr = F.col(value).cast("long")
    return Scan(df, list(keys), list(order), segments).sum(out, expr, peers=peers).build()


def running_avg(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                out: str, segments: int | None = None) -> DataFrame:
    """Mean of ``value`` so far per key, as double."""
    present = F.col(value).isNotNull().cast("long")
    built = (Scan(df, list(keys), list(order), segments)
             .sum("_rs", F.col(value).cast("long")).sum("_rn", present).build())
    return built.withColumn(out, F.col("_rs").cast("double") / F.col("_rn")).drop("_rs", "_rn")


def running_max_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                           value: str, keep: Sequence[str],
                           segments: int | None = None) -> DataFrame:
    """Running maximum of ``value``; the ``keep`` columns come from the key's first row.

    This is the keyed ``max(field)`` aggregation of stream processors, which
    updates only the aggregated field of the first record it saw.  A fold that
    keeps the first record and the largest value gives the same result.
    """
    scan = Scan(df, list(keys), list(order), segments).max("_rmax", F.col(value))
    for c in keep:
        scan.first(f"_first_{c}", F.col(c))
    built = scan.build().withColumn(value, F.col("_rmax"))
    for c in keep:
        built = built.withColumn(c, F.col(f"_first_{c}"))
    return built.drop("_rmax", *[f"_first_{c}" for c in keep])


def running_max_row(df: DataFrame, keys: Sequence[str], order_col: str, value: str,
                    carry: Sequence[str], prefix: str = "max_", ties: str = "first",
                    segments: int | None = None) -> DataFrame:
    """Whole row holding the largest ``value`` so far, per key.

    ``ties='first'`` keeps the earliest such row, ``'last'`` the latest.  The
    comparison key is the struct (value, +-order), so the choice is one
    running ``max`` of a struct; the carried row fields follow it.
    """
    if ties not in ("first", "last"):
        raise ValueError("ties must be 'first' or 'last'")
    tiebreak = -F.col(order_col) if ties == "first" else F.col(order_col)
    best = F.struct(F.col(value).alias("k1"), tiebreak.alias("k2"),
                    *[F.col(c).alias(c) for c in carry])
    built = (Scan(df, list(keys), [order_col], segments)
             .max("_best", F.when(F.col(value).isNotNull(), best)).build())
    for c in carry:
        built = built.withColumn(prefix + c, F.col("_best")[c])
    return built.drop("_best")


def running_top3(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                 out: str = "top3", segments: int | None = None) -> DataFrame:
    """The three largest ``value`` so far per key, descending, duplicates kept."""
    return Scan(df, list(keys), list(order), segments).top3(out, F.col(value)).build()


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   out: str = "previous", default: Column | None = None,
                   segments: int | None = None) -> DataFrame:
    """``value`` of the key's previous row (``default`` for its first row)."""
    built = (Scan(df, list(keys), list(order), segments)
             .prev("_prev", F.struct(F.col(value).alias("v"))).build())
    prev = F.col("_prev")["v"]
    if default is not None:
        prev = F.when(F.col("_prev").isNull(), default).otherwise(prev)
    return built.withColumn(out, prev).drop("_prev")


def jump_alerts(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                threshold: int = 10, initial: int = 0,
                segments: int | None = None) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous one by more than ``threshold``.

    The first row of a key is compared with ``initial``, so a large first
    reading alerts.  Adds ``previous``.  The difference is taken in bigint.
    """
    with_prev = previous_value(df, keys, order, value, "previous",
                               F.lit(initial).cast(df.schema[value].dataType), segments)
    diff = F.abs(F.col(value).cast("long") - F.col("previous").cast("long"))
    return with_prev.where(diff > threshold)


def first_per_value(df: DataFrame, keys: Sequence[str], value: str, order_col: str,
                    carry: Sequence[str]) -> DataFrame:
    """First row (smallest ``order_col``) of every distinct (keys, value).

    A grouped ``min`` of a struct: partial aggregation collapses repeated
    values on the map side, so a hot key costs no more than a cold one.
    """
    first = F.min(F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in carry]))
    return (df.groupBy(*keys, value).agg(first.alias("_f"))
              .select(*keys, value, *[F.col("_f")[c].alias(c) for c in [order_col, *carry]]))


def retract_changelog(df: DataFrame, keys: Sequence[str], order_col: str, value: str,
                      out: str = "total", segments: int | None = None) -> DataFrame:
    """Changelog of a running per-key sum, as a retracting stream delivers it.

    The key's first row adds its total; a row that changes the total retracts
    the old total (step 1) and adds the new one (step 2); a row that leaves
    it unchanged emits nothing.  Columns: keys, ``order_col``, step, is_add,
    ``out``.
    """
    built = (Scan(df, list(keys), [order_col], segments)
             .sum("_new", F.col(value).cast("long"))
             .sum("_old", F.col(value).cast("long"), inclusive=False)
             .count("_n").build())
    first = F.col("_n") == 1
    changes = F.when(first, F.array(F.struct(F.lit(1).alias("step"), F.lit(True).alias("is_add"),
                                              F.col("_new").alias(out))))
    changes = changes.when(
        F.col("_new") != F.col("_old"),
        F.array(F.struct(F.lit(1).alias("step"), F.lit(False).alias("is_add"), F.col("_old").alias(out)),
                F.struct(F.lit(2).alias("step"), F.lit(True).alias("is_add"), F.col("_new").alias(out))))
    return (built.select(*keys, order_col, F.explode(changes).alias("_c"))
                 .select(*keys, order_col, "_c.step", "_c.is_add", f"_c.{out}"))


def first_seen_running_distinct(df: DataFrame, order_col: str, item: str,
                                out: str, segments: int | None = None) -> DataFrame:
    """Exact running count of distinct ``item`` over all rows in ``order_col`` order.

    A row adds one when it is the first occurrence of its item.  First
    occurrences come from a grouped ``min`` (partial aggregation, so a hot
    item is cheap) and meet their rows by position, which no two rows share;
    then one global running sum gives the count.
    """
    firsts = (df.where(F.col(item).isNotNull()).groupBy(item).agg(F.min(order_col).alias(order_col))
              .select(order_col, F.lit(1).alias("_new")))
    flagged = df.join(firsts, order_col, "left")
    return Scan(flagged, [], [order_col], segments).sum(out, F.coalesce("_new", F.lit(0))).build().drop("_new")
