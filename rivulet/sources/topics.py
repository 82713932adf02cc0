"""Message-topic sources: strings, JSON and CSV records.

``kafka_stream`` subscribes with a consumer group and a starting offset
through Spark's Kafka connector (``spark-sql-kafka-0-10`` on the classpath).
The decoders take any frame with a ``value`` column, so the same job runs on
a topic or on a replayable folder of captured messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


SERVERS = "spark.rivulet.topicServers"       # brokers of the session's topics, host:port with commas between


def subscription(bootstrap_servers: str, topic: str, group_id: str, starting_offsets: str = "latest") -> dict[str, str]:
    """Reader options that subscribe to ``topic`` under consumer group ``group_id``."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "kafka.group.id": group_id, "startingOffsets": starting_offsets}


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, group_id: str,
                 starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to ``topic`` under consumer group ``group_id``; messages as Kafka rows."""
    return (spark.readStream.format("kafka")
            .options(**subscription(bootstrap_servers, topic, group_id, starting_offsets)).load())


def topic_stream(spark: SparkSession, topic: str, group_id: str, captured: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of ``topic`` from the session's brokers, or from a folder of captured ones if it names none."""
    servers = spark.conf.get(SERVERS, None)
    if servers:
        return kafka_stream(spark, servers, topic, group_id)
    return captured_messages(spark, captured, max_files_per_trigger)


def captured_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A replayable folder of captured messages (parquet with a ``value`` column), as a stream."""
    reader = spark.readStream.schema("value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def as_text(messages: DataFrame) -> DataFrame:
    """Message payloads as strings (``value``)."""
    return messages.select(F.col("value").cast("string").alias("value"))


def decode_json(messages: DataFrame, schema: str) -> DataFrame:
    """Typed rows from JSON payloads."""
    return as_text(messages).select(F.from_json("value", schema).alias("r")).select("r.*")


def decode_csv(messages: DataFrame, schema: str) -> DataFrame:
    """Typed rows from CSV payloads (whitespace kept)."""
    opts = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return as_text(messages).select(F.from_csv("value", schema, opts).alias("r")).select("r.*")
