"""Text-file sinks: JSON lines and delimited lines without quoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import csv_field


def json_lines(df: DataFrame, fields: Sequence[str], out: str = "json") -> DataFrame:
    """Compact JSON object per row with ``fields`` in order; null fields are omitted."""
    return df.select(F.to_json(F.struct(*[F.col(f) for f in fields])).alias(out))


def delimited_lines(df: DataFrame, fields: Sequence[str], sep: str = "|", out: str = "line") -> DataFrame:
    """Fields joined by ``sep`` with no quoting; a null field is written empty."""
    cols: list[Column] = [csv_field(F.col(f)) for f in fields]
    return df.select(F.concat_ws(sep, *cols).alias(out))


def write_lines(df: DataFrame, path: str, column: str) -> None:
    """Write one string column as text files, one line per row (``\\n`` separated)."""
    df.select(column).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_lines(spark, path: str, column: str) -> DataFrame:
    """Read text files back as one string column, one row per line."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", column)
