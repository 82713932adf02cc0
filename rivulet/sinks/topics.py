"""Message-topic sinks: plain strings, JSON with round-robin partitions, CSV.

The frames built here have the columns a Kafka sink reads (``value`` and
optionally ``partition``).  ``publish`` writes them with Spark's Kafka
connector, which must be on the classpath
(``org.apache.spark:spark-sql-kafka-0-10``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import csv_field

_ROW_BITS = (1 << 33) - 1


def text_messages(df: DataFrame, fields: Sequence[str], sep: str = ",") -> DataFrame:
    """``value`` = fields joined by ``sep`` (null written empty); no key."""
    return df.select(F.concat_ws(sep, *[csv_field(F.col(f)) for f in fields]).alias("value"))


def json_messages_round_robin(df: DataFrame, fields: Sequence[str], partitions: int) -> DataFrame:
    """``value`` = compact JSON of ``fields``; ``partition`` used in turn within each writer.

    Each task numbers its rows consecutively and starts at its own offset,
    so per writer the partitions' message counts differ by at most one.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))
    part = F.pmod(row_in_task + F.spark_partition_id(), F.lit(partitions)).cast("int")
    return df.select(F.to_json(F.struct(*[F.col(f) for f in fields])).alias("value"), part.alias("partition"))


# By default Spark trims the fields that it writes, which would make 's1 ' the id 's1'.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_record(*fields: str) -> Column:
    """The fields as one CSV record (quoted only where CSV needs it), spaces included."""
    return F.to_csv(F.struct(*[F.col(f) for f in fields]), KEEP_SPACES)


def csv_messages(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``value`` = the fields as one CSV record."""
    return df.select(*fields, csv_record(*fields).alias("value"))


def publish(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write a message frame to a topic (batch)."""
    (messages.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save())


def publish_stream(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Continuously write a streaming message frame to a topic."""
    return (messages.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())
