"""User-defined functions: scalar, table, aggregate, and flat-map with setup.

Each has a built-in equivalent that the library's own jobs prefer; these are
the entry points for users' own functions.  All are Arrow-batched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import udtf

from rivulet.session import ship_package


@F.pandas_udf(T.IntegerType())
def string_length(s: pd.Series) -> pd.Series:
    """Number of characters (code points) of each string; null stays null."""
    return s.str.len().astype("Int32")


def java_split(value: str | None, sep: str) -> list[str]:
    """Split at every ``sep``, keeping inner and leading empties, dropping trailing ones."""
    if value is None:
        return []
    parts = value.split(sep)
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if len(parts) == 1 and parts[0] == "" and value != "":
        return []
    return parts


@udtf(returnType=T.StructType([T.StructField("word", T.StringType())]), useArrow=True)
class SplitParts:
    """Table function: one row per underscore-separated part of its argument."""

    def eval(self, value: str):
        for part in java_split(value, "_"):
            yield (part,)


@F.pandas_udf(T.DoubleType())
def weighted_mean(values: pd.Series, weights: pd.Series) -> float:
    """Mean of ``values`` each counted ``weights`` times (accumulate + finish of an average).

    Taking a weight lets callers pre-aggregate with a built-in
    ``count(*) ... GROUP BY key, value`` so each key reaches Python with one
    row per distinct value, however many rows the key has.
    """
    w = weights.astype("int64")
    total = int((values.astype("int64") * w).sum())
    n = int(w.sum())
    return total / n if n else None


def register_functions(spark: SparkSession) -> None:
    """Register the user functions for SQL under their public names."""
    ship_package(spark)
    spark.udf.register("id_length", string_length)
    spark.udf.register("weighted_mean", weighted_mean)
    spark.udtf.register("split_parts", SplitParts)


def flat_map_with_setup(df: DataFrame, fn: Callable[[pd.DataFrame, object], pd.DataFrame],
                        schema: str, setup: Callable[[], object],
                        teardown: Callable[[object], None]) -> DataFrame:
    """Flat-map partitions with a setup before a task's first row and a teardown after its last.

    ``setup()`` returns a resource handed to every ``fn(batch, resource)``
    call; ``teardown(resource)`` runs once when the task's input ends, also
    on failure.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for batch in batches:
                yield fn(batch, resource)
        finally:
            teardown(resource)
    return df.mapInPandas(run, schema)
