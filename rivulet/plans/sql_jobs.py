"""SQL over event logs: named views, inline frames, time-window SQL, user functions."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.udfs import register_functions
from rivulet.schemas import SENSOR_RECORD_DDL
from rivulet.sources.files import csv_scan
from rivulet.operators.table_aggregate import table_aggregate
from rivulet.sources.tables import read_table

READINGS_VIEW = "readings"


def register_readings(spark: SparkSession, base_dir: str, name: str = READINGS_VIEW) -> None:
    """Register the sensor readings, with ``et`` as event-time timestamp, as a view."""
    (read_table(spark, base_dir, "water_readings")
        .select("seq", "id", "ts", "vc", F.timestamp_millis("ts").alias("et"))
        .createOrReplaceTempView(name))


def sql_tumble_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level sums per sensor and 2 s event-time window, in SQL, bounds not returned."""
    register_readings(spark, base_dir)
    return spark.sql(f"""
        SELECT id, sum(CAST(vc AS BIGINT)) AS vc_sum
        FROM {READINGS_VIEW}
        GROUP BY window(et, '2 seconds'), id""")


def sql_hop_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level sums per sensor over 4 s event-time windows sliding every 2 s, in SQL."""
    register_readings(spark, base_dir)
    return spark.sql(f"""
        SELECT id, sum(CAST(vc AS BIGINT)) AS vc_sum
        FROM {READINGS_VIEW}
        GROUP BY window(et, '4 seconds', '2 seconds'), id""")


def readings_named_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """All readings selected by SQL from a registered view."""
    read_table(spark, base_dir, "water_readings").createOrReplaceTempView("water_readings_view")
    return spark.sql("SELECT seq, id, ts, vc FROM water_readings_view")


def sensor_1_rows(readings: DataFrame) -> DataFrame:
    """sensor_1 readings selected by SQL over a frame that has no registered name.

    Works the same on a streaming frame, whose result is insert-only.
    """
    return readings.sparkSession.sql(
        "SELECT seq, id, ts, vc FROM {r} WHERE id = 'sensor_1'", r=readings)


def sensor_1_rows_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """sensor_1 readings by SQL over the unregistered reading log (batch form)."""
    return sensor_1_rows(read_table(spark, base_dir, "water_readings"))


def scalar_function_id_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of every sensor id by a registered scalar user function called from SQL."""
    register_functions(spark)
    return spark.sql("SELECT seq, id, id_length(id) AS id_length FROM {r}",
                     r=read_table(spark, base_dir, "water_readings"))


def split_ids_udtf(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per underscore-separated id part, by a table function registered for SQL.

    Written as ``JOIN LATERAL ... ON TRUE`` so that Catalyst decorrelates it:
    the function runs once per distinct id and the parts are joined back.
    """
    register_functions(spark)
    return spark.sql("SELECT r.seq, r.id, p.word FROM {r} AS r JOIN LATERAL split_parts(r.id) AS p ON TRUE",
                     r=read_table(spark, base_dir, "water_readings"))


def split_ids_lateral(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left lateral join of each reading to its id parts; no part gives one row with null word."""
    register_functions(spark)
    return spark.sql(
        "SELECT r.seq, r.id, p.word FROM {r} AS r LEFT JOIN LATERAL split_parts(r.id) AS p ON TRUE",
        r=read_table(spark, base_dir, "water_readings"))


def avg_level_udaf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean level per sensor by a user aggregate function called from SQL.

    The built-in ``GROUP BY id, vc`` first collapses each sensor to one row
    per distinct level with its count (map-side combined), so the Python
    aggregate sees a bounded number of rows per sensor however hot it is.
    """
    register_functions(spark)
    return spark.sql("""
        SELECT id, weighted_mean(vc, n) AS avg_vc
        FROM (SELECT id, vc, count(*) AS n FROM {r} WHERE vc IS NOT NULL GROUP BY id, vc)
        GROUP BY id""", r=read_table(spark, base_dir, "water_readings"))


def count_by_id_from_csv(spark: SparkSession, path: str, view: str = "sensor_file") -> DataFrame:
    """Read a headerless sensor CSV with its declared schema, register it and count per id by SQL.

    Whitespace is kept as written, so ids with spaces stay distinct.
    """
    csv_scan(spark, path, SENSOR_RECORD_DDL).createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, count(id) AS id_count FROM {view} GROUP BY id")


def _two_largest(kept: dict, levels) -> dict:
    return {"levels": heapq.nlargest(2, [*kept["levels"], *levels])}


def top2_levels_by_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two highest levels per sensor by a user-written table aggregate, labelled first and second."""
    levels = read_table(spark, base_dir, "water_readings").where("vc is not null").select("id", "vc")
    return table_aggregate(
        levels, ["id"], create=lambda: {"levels": []},
        accumulate=lambda kept, rows: _two_largest(kept, rows["vc"].tolist()),
        merge=lambda kept, other: _two_largest(kept, other["levels"]),
        emit=lambda kept: [{"first": v, "top_n": n} for v, n in zip(kept["levels"], ("first", "second"), strict=False)],
        acc_schema="levels array<int>", out_schema="id string, first int, top_n string")
