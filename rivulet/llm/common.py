"""Table access and small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rivulet.session import fresh_path, ship_package

# Rows that Spark hands to Python at once.  Rows with whole texts are large, and
# each executor core has a batch of them in its JVM and another in Python.
BATCH_ROWS = 1_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def prepare(spark: SparkSession) -> None:
    """Let the session's executors run this package on rows with whole texts."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and continue from the written table.

    Later steps re-read it instead of computing it again, also after an
    executor is lost, and Spark knows its size when it plans a join.
    """
    spark, path = df.sparkSession, fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(texts: pa.Array, size: int = 2_000_000) -> Iterator[list]:
    """The values of an Arrow array of strings or binaries, in lists of about ``size`` in all.

    Null values come as empty ones.  Python objects then take memory for a
    few texts at a time, however large the batch.
    """
    empty = "" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b""
    part, total = [], 0
    for value in texts:
        part.append(value.as_py() or empty)
        total += len(part[-1])
        if total >= size:
            yield part
            part, total = [], 0
    if part:
        yield part


def schema_with(df: DataFrame, column: str, ddl: str) -> StructType:
    """A schema of one column of ``df`` as it is there, followed by the fields in ``ddl``."""
    return StructType([df.schema[column], *StructType.fromDDL(ddl).fields])
