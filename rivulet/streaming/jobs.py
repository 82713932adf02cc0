"""Structured Streaming jobs over topics and replayable message folders.

Every job writes through ``foreachBatch`` into ``<out>/batch_id=<n>`` with
overwrite, so a micro-batch replayed after a restart rewrites the same folder
instead of adding rows: together with the checkpoint this gives
exactly-once results.  Updating aggregates are written in ``update`` mode
(only changed keys per batch); ``latest_per_key`` reads the final table.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.text import split_tokens
from rivulet.schemas import SENSOR_RECORD_DDL
from rivulet.session import DEFAULT_CONF
from rivulet.sinks.topics import csv_messages, publish
from rivulet.sources.topics import SERVERS, as_text, decode_csv, decode_json


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _batch_writer(out_dir: str, routes: list[str],
                  each: Callable[[DataFrame], DataFrame] | None) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (each(batch) if each else batch).write.mode("overwrite").partitionBy(*routes).parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def start(frame: DataFrame, out_dir: str, checkpoint: str, mode: str = "update",
          trigger: dict | None = None, name: str | None = None, route: str | None = None,
          each: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start ``frame`` into ``out_dir`` with per-batch idempotent writes.

    With ``route``, rows go to an output of their own for each value of that column.
    ``each`` is applied to every micro-batch before it is written, for work that also reads tables that grow.

    ``trigger`` defaults to ``{"availableNow": True}`` (consume what is there,
    then stop); pass ``{"processingTime": "5 seconds"}`` to run continuously
    with a checkpoint every five seconds.
    """
    writer = (frame.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(out_dir, [route] if route else [], each))
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    # A stream keeps the state store that is set when it starts; the session's own setting stays as it is.
    conf = frame.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    try:
        return writer.start()
    finally:
        if before is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, before)


def topic_trigger(spark: SparkSession) -> dict:
    """Topic jobs run on while messages come from brokers, and end with a folder of captured ones."""
    return {"processingTime": "1 second"} if spark.conf.get(SERVERS, None) else {"availableNow": True}


def start_topic_job(frame: DataFrame, out_dir: str, checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Start a job on topic messages; with brokers it runs until it is stopped."""
    return start(frame, out_dir, checkpoint, mode, topic_trigger(frame.sparkSession))


def settle(spark: SparkSession, query: StreamingQuery) -> None:
    """Wait until a topic job has ended, or, if it runs on, until it has written what has arrived so far."""
    if spark.conf.get(SERVERS, None):
        query.processAllAvailable()
    else:
        run_to_end(query)


def run_to_end(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query; with a time limit, stop it and raise when that passes."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_until_quiet(query: StreamingQuery, quiet_s: float) -> None:
    """Let a stream with wall-clock timers run until a trigger ``quiet_s`` after its last input has ended; stop it."""
    try:
        last_input = time.time()
        while query.isActive:
            done = query.lastProgress
            if done is None or done["numInputRows"]:
                last_input = time.time()
            elif datetime.fromisoformat(done["timestamp"]).timestamp() > last_input + quiet_s:
                break
            time.sleep(0.1)
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Let a continuously triggered query process everything available, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str], value: str) -> DataFrame:
    """Final table of an updating aggregate: the latest batch's value per key."""
    written = spark.read.parquet(out_dir)
    return written.groupBy(*keys).agg(F.max_by(F.col(value), F.col("batch_id")).alias(value))


def appended(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    """All rows of an append-only output."""
    return spark.read.parquet(out_dir).select(*columns)


# -- jobs -------------------------------------------------------------------------

def id_counts_from_json(messages: DataFrame) -> DataFrame:
    """Updating count of sensor messages per id from JSON payloads (declared schema)."""
    return decode_json(messages, SENSOR_RECORD_DDL).groupBy("id").agg(F.count("id").alias("id_count"))


def start_csv_relay(messages: DataFrame, sink: str, out_dir: str, checkpoint: str, topic: str = "sensor-s1",
                    trigger: dict | None = None) -> StreamingQuery:
    """Insert CSV sensor messages with id 's1' into the table ``sink`` by SQL, as a stream.

    ``sink`` is declared over ``out_dir`` with the records and the CSV messages
    made from them.  Each micro-batch overwrites its own partition, so a
    repeated one adds nothing.  If the session names brokers, the messages
    also go to ``topic``.
    """
    spark = messages.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {sink} ({SENSOR_RECORD_DDL}, value string, batch_id bigint) "
              f"USING parquet PARTITIONED BY (batch_id) LOCATION '{out_dir}'")
    servers = spark.conf.get(SERVERS, None)

    def insert(batch: DataFrame, batch_id: int) -> None:
        records = csv_messages(decode_csv(batch, SENSOR_RECORD_DDL), ["id", "ts", "vc"])
        batch.sparkSession.sql(f"INSERT OVERWRITE {sink} PARTITION (batch_id = {batch_id}) "
                               "SELECT id, ts, vc, value FROM {source} WHERE id = 's1'", source=records)
        if servers:
            publish(batch.sparkSession.table(sink).where(F.col("batch_id") == batch_id).select("value"), servers, topic)

    return (messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(insert)
            .trigger(**(trigger or topic_trigger(spark))).start())


def message_values(messages: DataFrame) -> DataFrame:
    """Message payloads as strings, unchanged."""
    return as_text(messages)


def word_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Updating count per word of a line stream."""
    return (lines.select(F.explode(split_tokens(text_col)).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
