"""Shop and marketing metrics: page views, visitors, channel counts, ad clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.running import first_seen_running_distinct, running_count, running_sum
from rivulet.operators.routing import union_all
from rivulet.sources.tables import read_table

HOUR = 3600


def page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour rows whose behaviour is exactly 'pv' (other spellings are not views)."""
    return read_table(spark, base_dir, "user_behavior").where(F.col("behavior") == "pv")


def _hour_start(ts_seconds: str):
    t = F.col(ts_seconds)
    return F.timestamp_seconds(t - F.pmod(t, F.lit(HOUR)))


def hourly_page_views_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and exact distinct visitors per UTC event-time hour."""
    return (page_views(spark, base_dir)
            .groupBy(_hour_start("ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("page_views"), F.countDistinct("user_id").alias("visitors")))


def hourly_visitors_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per hour (1% relative standard deviation).

    Each hour keeps a fixed-size sketch instead of a visitor set, so memory
    stays bounded however many visitors an hour has.
    """
    return (page_views(spark, base_dir)
            .groupBy(_hour_start("ts").alias("hour_start"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors_estimate")))


def page_views_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global running count of page views after every page-view row, in arrival order."""
    return running_count(page_views(spark, base_dir).select("seq"), [], ["seq"], "pv_count")


def unique_visitors_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact running count of distinct visitors after every page-view row."""
    pv = page_views(spark, base_dir).select("seq", "user_id")
    return first_seen_running_distinct(pv, "seq", "user_id", "uv_count").select("seq", "user_id", "uv_count")


def visitors_so_far(flagged: DataFrame) -> DataFrame:
    """Running count of visitors from page views that say whether they are their user's first."""
    return running_sum(flagged, [], ["seq"], "is_first", "uv_count").select("seq", "user_id", "uv_count")


def channel_behavior_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events per (channel, behaviour); a null channel is its own group."""
    return read_table(spark, base_dir, "marketing_events").groupBy("channel", "behavior").count()


def behavior_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events per behaviour over all channels."""
    return read_table(spark, base_dir, "marketing_events").groupBy("behavior").count()


def marketing_counts_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events per (channel, behaviour) and per behaviour over all channels, in one scan.

    ``GROUPING SETS`` expands each row once per level before one shared
    aggregation; ``all_channels`` marks the per-behaviour rows (where channel
    is null by construction, unlike a null channel group of the detailed level).
    """
    events = read_table(spark, base_dir, "marketing_events")
    return spark.sql("""
        SELECT channel, behavior, grouping(channel) = 1 AS all_channels, count(*) AS count
        FROM {m}
        GROUP BY GROUPING SETS ((channel, behavior), (behavior))""", m=events)


def ad_clicks_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad clicks per (province, ad) as stored; repeated clicks count again."""
    return read_table(spark, base_dir, "ad_clicks").groupBy("province", "ad_id").count()


def user_activity_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour, marketing and ad-click rows merged into one activity stream (duplicates kept)."""
    behavior = read_table(spark, base_dir, "user_behavior").select(
        "user_id", F.col("ts").alias("ts_s"), F.lit("behavior").alias("source"), F.col("behavior").alias("action"))
    marketing = read_table(spark, base_dir, "marketing_events").select(
        "user_id", F.floor(F.col("ts") / 1000).cast("long").alias("ts_s"),
        F.lit("marketing").alias("source"), F.col("behavior").alias("action"))
    clicks = read_table(spark, base_dir, "ad_clicks").select(
        "user_id", F.col("ts").alias("ts_s"), F.lit("ad_click").alias("source"), F.lit("click").alias("action"))
    return union_all([behavior, marketing, clicks])
