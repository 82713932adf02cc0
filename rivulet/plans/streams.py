"""Jobs over the logs read as file streams: SQL with insert-only output, and live item lists.

Each job writes its result with a checkpoint and per-batch idempotent files,
and returns what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans.sql_jobs import sensor_1_rows
from rivulet.session import fresh_path
from rivulet.sources.tables import stream_table
from rivulet.streaming import jobs
from rivulet.streaming.hot_items import latest_lists, start_hot_items

SENSOR_COLUMNS = ["seq", "id", "ts", "vc"]
FILES_PER_RENEWAL = 1000       # log files that arrive between two renewals of the live lists


def _run_append(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    out, ckpt = fresh_path(spark, f"{name}-out"), fresh_path(spark, f"{name}-ckpt")
    jobs.run_to_end(jobs.start(frame, out, ckpt, "append"))
    return jobs.appended(spark, out, SENSOR_COLUMNS)


def sensor_1_rows_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """sensor_1 readings by SQL over the unregistered reading stream, as an insert-only stream."""
    return _run_append(spark, sensor_1_rows(stream_table(spark, base_dir, "water_readings")), "sensor-1-rows")


def readings_named_view_stream(spark: SparkSession, base_dir: str, view: str = "water_readings_stream") -> DataFrame:
    """The reading stream registered as a named view and selected whole by SQL."""
    stream_table(spark, base_dir, "water_readings").createOrReplaceTempView(view)
    return _run_append(spark, spark.sql(f"SELECT seq, id, ts, vc FROM {view}"), "named-view")


def hot_items_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most viewed items of every hour, renewed each five minutes while the log arrives."""
    out, ckpt = fresh_path(spark, "hot-items-out"), fresh_path(spark, "hot-items-ckpt")
    behavior = stream_table(spark, base_dir, "user_behavior", max_files_per_trigger=FILES_PER_RENEWAL)
    jobs.run_to_end(start_hot_items(behavior, out, ckpt))
    return latest_lists(spark, out)
