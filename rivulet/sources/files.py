"""File sources: text lines and headerless CSV with a declared schema, batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_scan(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One ``value`` string per line (``\\n`` separated)."""
    reader = spark.readStream if stream else spark.read
    return reader.option("lineSep", "\n").text(path)


def csv_scan(spark: SparkSession, path: str, schema: str, stream: bool = False) -> DataFrame:
    """Headerless, unquoted-as-written CSV with a declared schema; whitespace kept."""
    reader = spark.readStream if stream else spark.read
    return (reader.schema(schema).option("header", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
