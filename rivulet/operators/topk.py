"""Top-k per key as a table aggregate: up to k labelled rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABELS = ["first", "second", "third"]       # later places are labelled by their number


def top_n_labelled(df: DataFrame, keys: Sequence[str], value: str, n: int = 2,
                   value_out: str = "first", label_out: str = "top_n") -> DataFrame:
    """The ``n`` largest ``value`` per key, one row each, labelled first, second, ...

    Equal values may fill several places.  ``row_number() <= n`` is planned
    as a group limit applied before the shuffle, so each task ships at most
    ``n`` rows per key however hot the key is.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    ranked = df.select(*keys, value).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    label = F.coalesce(F.get(F.array(*map(F.lit, LABELS)), F.col("_r") - 1), F.col("_r").cast("string"))
    return ranked.select(*keys, F.col(value).alias(value_out), label.alias(label_out))
