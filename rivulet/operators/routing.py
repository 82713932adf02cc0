"""Stateless routing: side outputs, key partitioning, rebalancing, unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_route(df: DataFrame, routes: Sequence[tuple[str, Column]], default: str,
              out: str = "route") -> DataFrame:
    """Tag every row with the first route whose condition holds, else ``default``."""
    expr = None
    for name, cond in routes:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out, expr)


def split_routes(df: DataFrame, route_col: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """One DataFrame per route, each a filter of the tagged input."""
    return {n: df.where(F.col(route_col) == n) for n in names}


def partition_by_key(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition so that every row of a key sits in one partition; values unchanged."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *[F.col(k) for k in keys])


def rebalance(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin repartition: partition sizes differ by at most one row per input task."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_routes(df: DataFrame, route_col: str, path: str) -> dict[str, str]:
    """Write every route to its own output folder in one pass (``<path>/<route_col>=<name>``).

    A single ``partitionBy`` write scans the input once however many routes
    there are; each folder is a separate output that can be read on its own.
    """
    df.write.mode("overwrite").partitionBy(route_col).parquet(path)
    return {"_all": path}
