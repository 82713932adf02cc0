"""Water-level sensor jobs: windows, watermarks, running state, alerts, patterns.

Readings are ``seq, id, ts (event ms), vc (level), arrived_at (processing
time)``.  Sensor ids are compared exactly: case and spaces make different
sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import java_string
from rivulet.operators import alerts, lateness, patterns, running, windows
from rivulet.operators.joins import label_by_latest_control
from rivulet.operators.routing import add_route, partition_by_key, rebalance, write_routes
from rivulet.operators.timers import timer_notices
from rivulet.operators.topk import top_n_labelled
from rivulet.session import fresh_path
from rivulet.sources.tables import read_table

SECOND = 1000


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "water_readings")


def leveled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that carry a level."""
    return readings(spark, base_dir).where(F.col("vc").isNotNull())


# -- processing-time windows -------------------------------------------------

def arrival_window_level_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of levels per sensor and 5 s processing-time window (incremental sum)."""
    out = windows.timestamp_windowed_agg(
        leveled(spark, base_dir), ["id"], "arrived_at", "5 seconds",
        [F.sum(F.col("vc").cast("long")).alias("vc_sum")])
    return out.select("id", "window_start", "window_end", "vc_sum")


def arrival_window_integer_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer mean level (truncated) per sensor and 10 s processing-time window."""
    out = windows.timestamp_windowed_agg(
        leveled(spark, base_dir), ["id"], "arrived_at", "10 seconds",
        [F.sum(F.col("vc").cast("long")).alias("_s"), F.count(F.lit(1)).alias("_n")])
    return out.select("id", "window_start", "window_end",
                      F.expr("_s div _n").cast("long").alias("mean_vc"))


def processing_time_timer_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Echo each reading and a notice 1 s of processing time later (one per sensor and time)."""
    r = readings(spark, base_dir)
    notices = timer_notices(r, "id", "seq", F.unix_millis("arrived_at"), SECOND, "row", "notice")
    return notices.withColumn("at", F.timestamp_millis("at"))


def event_time_timer_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 'set' row per reading and a 'fired' row per distinct (sensor, ts + 5 s) timer."""
    return timer_notices(readings(spark, base_dir), "id", "seq", F.col("ts"), 5 * SECOND, "set", "fired")


# -- partitioning ---------------------------------------------------------------

def partition_readings_by_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading, hash-partitioned so that each sensor sits in one partition."""
    return partition_by_key(readings(spark, base_dir), ["id"])


def rebalance_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading, spread round-robin over partitions whatever its sensor."""
    return rebalance(readings(spark, base_dir))


# -- time columns and watermarks --------------------------------------------------

def event_time_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with ``et``, the event time as a timestamp, declared with a 2 s watermark."""
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc", F.timestamp_millis("ts").alias("et"))
    return r.withWatermark("et", "2 seconds")


def processing_time_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with ``pt``, the wall-clock time at which they are processed."""
    return readings(spark, base_dir).select("seq", "id", "ts", "vc", F.current_timestamp().alias("pt"))


def _watermarks(spark: SparkSession, base_dir: str, delay: int) -> DataFrame:
    r = readings(spark, base_dir).select("seq", "id", "ts")
    w = lateness.with_watermark(r, "ts", "seq", delay)
    return w.withColumn("behind", lateness.behind_watermark("ts"))


def bounded_watermarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watermark met by each reading with 2 s of tolerated disorder, and whether it is behind."""
    return _watermarks(spark, base_dir, 2 * SECOND)


def monotonic_watermarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watermark met by each reading assuming rising timestamps (no tolerated disorder)."""
    return _watermarks(spark, base_dir, 0)


def tumbling_counts_with_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firings of 5 s event-time windows per sensor: 2 s delay, 3 s allowed lateness."""
    return lateness.window_firings(readings(spark, base_dir), ["id"], "ts", "seq",
                                   5 * SECOND, None, 2 * SECOND, 3 * SECOND)


def sliding_counts_with_lateness(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Firings of 6 s windows sliding by 2 s per sensor: 2 s delay, 2 s allowed lateness.

    Readings too late for all their windows go to ``<out_dir>/late``.  Both
    outputs come from one watermark pass, written to ``<out_dir>/readings``.
    """
    out_dir = out_dir or fresh_path(spark, "sliding-counts")
    marked = lateness.with_watermark(readings(spark, base_dir).select("seq", "id", "ts", "vc"), "ts", "seq", 2 * SECOND)
    marked.write.parquet(f"{out_dir}/readings")
    marked = spark.read.schema(marked.schema).parquet(f"{out_dir}/readings")
    lateness.too_late(marked, "ts", 6 * SECOND, 2 * SECOND, 2 * SECOND).write.parquet(f"{out_dir}/late")
    return lateness.firings(marked, ["id"], "ts", 6 * SECOND, 2 * SECOND, 2 * SECOND)


def late_rows_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings too late for all three of their sliding windows (2 s delay, 2 s lateness)."""
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return lateness.late_side_output(r, "ts", "seq", 6 * SECOND, 2 * SECOND, 2 * SECOND, 2 * SECOND)


# -- event-time windows -------------------------------------------------------------

def event_time_tumbling_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor and 5 s event-time window (ms bounds)."""
    return windows.windowed_agg(readings(spark, base_dir), ["id"], "ts", 5 * SECOND,
                                [F.count(F.lit(1)).alias("row_count")])


def event_time_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor and 6 s event-time window sliding every 2 s (ms bounds)."""
    return windows.windowed_agg(readings(spark, base_dir), ["id"], "ts", 6 * SECOND,
                                [F.count(F.lit(1)).alias("row_count")], 2 * SECOND)


def event_time_session_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor session closed by 5 s of event-time silence."""
    r = readings(spark, base_dir).select("id", "ts", "seq")
    s = windows.gap_sessions(r, ["id"], "ts", "seq", 5 * SECOND)
    return (s.groupBy("id", "session_no")
             .agg(F.min("ts").alias("session_start"), (F.max("ts") + 5 * SECOND).alias("session_end"),
                  F.count(F.lit(1)).alias("row_count"))
             .drop("session_no"))


def table_tumble_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of levels per sensor and 5 s event-time window, with timestamp bounds."""
    r = readings(spark, base_dir).withColumn("et", F.timestamp_millis("ts"))
    out = windows.timestamp_windowed_agg(r, ["id"], "et", "5 seconds",
                                         [F.sum(F.col("vc").cast("long")).alias("vc_sum")])
    return out.select("id", "window_start", "window_end", "vc_sum")


def dynamic_gap_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processing-time sessions where each reading's gap is its own ts in ms; every member listed."""
    arrived = F.unix_micros("arrived_at")
    r = readings(spark, base_dir).select("seq", "id", arrived.alias("_start"),
                                         (arrived + F.col("ts") * 1000).alias("_end"))
    s = windows.interval_session_members(r, ["id"], "_start", "_end", "seq")
    return s.select("seq", "id", F.timestamp_micros("session_start").alias("session_start"),
                    F.timestamp_micros("session_end").alias("session_end"))


# -- running per-sensor state ---------------------------------------------------------

def running_max_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum level per sensor; ts stays that of the sensor's first reading."""
    r = leveled(spark, base_dir).select("seq", "id", "ts", "vc")
    return running.running_max_keep_first(r, ["id"], ["seq"], "vc", ["ts"]).select("seq", "id", "ts", "vc")


def running_reduce_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running fold per sensor keeping the first reading's id and ts and the largest level."""
    return running_max_level(spark, base_dir)


def _running_max_row(spark: SparkSession, base_dir: str, ties: str) -> DataFrame:
    r = leveled(spark, base_dir).select("seq", "id", "ts", "vc")
    out = running.running_max_row(r, ["id"], "seq", "vc", ["seq", "ts", "vc"], "max_", ties)
    return out.select("seq", "id", "max_seq", "max_ts", "max_vc")


def running_max_row_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running reading with the highest level per sensor; the earliest wins ties."""
    return _running_max_row(spark, base_dir, "first")


def running_max_row_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running reading with the highest level per sensor; the latest wins ties."""
    return _running_max_row(spark, base_dir, "last")


def running_level_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with its level replaced by the sensor's sum of levels so far."""
    r = leveled(spark, base_dir).select("seq", "id", "ts", "vc")
    return running.running_sum(r, ["id"], ["seq"], "vc", "vc_sum").select("seq", "id", "ts", "vc_sum")


def running_level_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sensor's mean level so far after every reading."""
    r = leveled(spark, base_dir).select("seq", "id", "vc")
    return running.running_avg(r, ["id"], ["seq"], "vc", "avg_vc").select("seq", "id", "avg_vc")


def running_top3_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sensor's three highest levels so far after every reading, descending."""
    r = leveled(spark, base_dir).select("seq", "id", "vc")
    return running.running_top3(r, ["id"], ["seq"], "vc", "top3").select("seq", "id", "top3")


def first_of_each_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """First reading of every distinct level per sensor."""
    return running.first_per_value(leveled(spark, base_dir), ["id"], "vc", "seq", ["ts"]) \
        .select("id", "vc", "seq", "ts")


def level_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose level moved more than 10 from the sensor's previous one (first compared with 0)."""
    r = leveled(spark, base_dir).select("seq", "id", "ts", "vc")
    return running.jump_alerts(r, ["id"], ["seq"], "vc", 10, 0).select("seq", "id", "ts", "vc", "previous")


def sum_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total level per sensor (null when all its levels are null)."""
    return readings(spark, base_dir).groupBy("id").agg(F.sum(F.col("vc").cast("long")).alias("vc_sum"))


def sum_by_id_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-sensor total delivered as a retracting changelog."""
    r = leveled(spark, base_dir).select("seq", "id", "vc")
    return running.retract_changelog(r, ["id"], "seq", "vc", "vc_sum").select("id", "seq", "step", "is_add", "vc_sum")


def cumulative_level_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative level per sensor in event-time order; equal times share one value.

    Readings without a sensor or time have no place in that order and are left out.
    """
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc").where("id is not null and ts is not null")
    return running.running_sum(r, ["id"], ["ts"], "vc", "cum_sum", peers=True).select("seq", "id", "ts", "cum_sum")


def top2_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two highest levels per sensor, labelled 'first' and 'second'."""
    return top_n_labelled(leveled(spark, base_dir), ["id"], "vc")


# -- alerts and routes ---------------------------------------------------------------

def _alerts_beside_readings(spark: SparkSession, base_dir: str, policy: str, out_dir: str | None) -> DataFrame:
    """Every reading unchanged to ``<out_dir>/readings``, alerts to ``<out_dir>/alerts``; returns the alerts."""
    out_dir = out_dir or fresh_path(spark, "rising-alerts")
    log = readings(spark, base_dir)
    log.write.parquet(f"{out_dir}/readings")
    found = alerts.rising_alerts(log, policy, 5 * SECOND)
    found.write.parquet(f"{out_dir}/alerts")
    return spark.read.schema(found.schema).parquet(f"{out_dir}/alerts")


def rising_level_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts when a sensor's level keeps rising for 5 s of event time (one timer per sensor), beside all readings."""
    return _alerts_beside_readings(spark, base_dir, "single", out_dir)


def rising_level_alerts_each(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts of the variant where every rise arms its own 5 s timer, beside all readings."""
    return _alerts_beside_readings(spark, base_dir, "each", out_dir)


def level_routes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings routed to 'main' (level at most 5) or 'warning', each route written as its own output.

    The outputs are ``<out_dir>/route=main`` and ``<out_dir>/route=warning``.
    Returns both read back, each row with its route.
    """
    r = leveled(spark, base_dir).select("seq", "id", "ts", "vc")
    path = out_dir or fresh_path(spark, "routes")
    write_routes(add_route(r, [("main", F.col("vc") <= 5)], "warning"), "route", path)
    return spark.read.parquet(path).select("seq", "id", "ts", "vc", "route")


def control_labelled_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading labelled with the configuration set by the latest earlier control message."""
    data = readings(spark, base_dir).select("seq", "id")
    ctl = read_table(spark, base_dir, "control_messages").select("seq", "value")
    return switched_config(label_by_latest_control(data, ctl, "seq", "value"))


def switched_config(labelled: DataFrame) -> DataFrame:
    """The configuration that the ``switch`` of each reading stands for."""
    config = (F.when(F.col("switch") == "1", "config_1")
               .when(F.col("switch") == "2", "config_2").otherwise("config_other"))
    return labelled.select("seq", "id", F.coalesce(config, F.lit("config_other")).alias("config"))


# -- event-sequence patterns -------------------------------------------------------------

def sensor_pair_repeat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor_1 reading paired with the next sensor_1 reading in event-time order."""
    r = readings(spark, base_dir).where(F.col("id") == "sensor_1").select("seq", "ts", "vc")
    p = patterns.next_pairs(r, [], ["ts", "seq"], ["seq", "ts", "vc"], F.lit(True), lambda n: F.lit(True))
    return p.select(F.col("seq").alias("first_seq"), F.col("next.seq").alias("second_seq"),
                    F.col("ts").alias("first_ts"), F.col("next.ts").alias("second_ts"),
                    F.col("vc").alias("first_vc"), F.col("next.vc").alias("second_vc"))


def sensor_pair_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """sensor_1 readings whose very next reading over all sensors (event-time order) is sensor_2."""
    r = readings(spark, base_dir).select("seq", "id", "ts")
    p = patterns.next_pairs(r, [], ["ts", "seq"], ["seq", "id", "ts"],
                            F.col("id") == "sensor_1", lambda n: n["id"] == "sensor_2")
    return p.select(F.col("seq").alias("first_seq"), F.col("next.seq").alias("second_seq"),
                    F.col("ts").alias("first_ts"), F.col("next.ts").alias("second_ts"))


def tagged_two_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and control messages mapped each by its own mapper into tagged strings."""
    a = readings(spark, base_dir).select("seq", F.concat(F.lit("source1:"), java_string(F.col("vc"))).alias("message"))
    b = read_table(spark, base_dir, "control_messages").select(
        "seq", F.concat(F.lit("source2:"), java_string(F.col("value"))).alias("message"))
    return a.unionByName(b)


# -- even series -------------------------------------------------------------

def sensor_minute_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """One level per sensor and minute from its first reading to its last; a gap keeps the level before it.

    Ids are taken without case and outer spaces, and a redelivered reading
    counts once.  Only one row per sensor and minute with readings is put in
    order, so a busy sensor costs no more than a quiet one there.
    """
    minute = F.col("ts") - F.pmod("ts", F.lit(60 * SECOND))
    once = (leveled(spark, base_dir).groupBy(F.trim(F.lower("id")).alias("sensor"), "ts", "vc")
            .agg(F.min("seq").alias("seq")))
    minutes = once.groupBy("sensor", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.max_by("vc", F.struct("ts", "seq")).alias("level"))
    following = F.lead("minute").over(Window.partitionBy("sensor").orderBy("minute"))
    until = F.coalesce(following - 60 * SECOND, F.col("minute"))
    return (minutes.withColumn("until", until)
            .withColumn("minute_start", F.explode(F.sequence("minute", "until", F.lit(60 * SECOND).cast("long"))))
            .select("sensor", "minute_start",
                    F.when(F.col("minute_start") == F.col("minute"), F.col("n")).otherwise(0).alias("readings"), "level"))
