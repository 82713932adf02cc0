"""The most viewed items of the last hour, kept up to date by a stream.

Spark's state store holds the views per window and item.  Each micro-batch
ranks the items that it has new views of together with the list before it:
counts only grow, so no other item can enter a list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.windows import window_starts

HOUR, RENEWED = 3600, 300
PLACES = 3
LIST_DDL = "window_start bigint, place int, item_id bigint, views bigint, batch_id bigint"


def views_per_window(behavior: DataFrame) -> DataFrame:
    """Updating page views per hour window (a new one every five minutes) and item.

    A view lies in twelve windows, but these start in only two clock hours.  The
    windows of a clock hour are counted side by side in one row per item, and
    become rows of their own after the counts have been shuffled and kept.
    """
    ts, hour = F.col("ts"), F.col("hour")
    starts = {f"views_{after}": hour + after for after in range(0, HOUR, RENEWED)}
    counted = [F.count_if((ts >= start) & (ts < start + HOUR)).alias(name) for name, start in starts.items()]
    # A view without a time is in no known window.  It counts for as many unknown ones, half of them in either hour.
    starts["views_unknown"] = F.lit(None).cast("long")
    counted.append((F.count_if(ts.isNull()) * (HOUR // RENEWED // 2)).alias("views_unknown"))
    counts = (behavior.where(F.col("behavior") == "pv")
              .select(F.explode(window_starts(ts, 2 * HOUR, HOUR)).alias("hour"), "ts", "item_id")
              .groupBy("hour", "item_id").agg(*counted))
    windows = F.array(*[F.struct(start.alias("window_start"), F.col(name).alias("views")) for name, start in starts.items()])
    return counts.select("item_id", F.inline(windows)).where("views > 0").select("window_start", "item_id", "views")


def latest_lists(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The newest list of every window, of all micro-batches or of those ``before`` one."""
    written = spark.read.schema(LIST_DDL).parquet(out_dir)
    if before is not None:
        written = written.where(F.col("batch_id") < before)
    newest = F.max("batch_id").over(Window.partitionBy("window_start"))
    return (written.withColumn("newest", newest).where("batch_id = newest")
            .select("window_start", "place", "item_id", "views"))


def _lists(items: DataFrame) -> DataFrame:
    """The most viewed items of every window, with their places."""
    order = Window.partitionBy("window_start").orderBy(F.desc("views"), "item_id")
    return items.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PLACES)


def list_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Writes the lists that a micro-batch changes to its own folder; a repeated batch replaces it."""
    def save(lists: DataFrame, batch_id: int) -> None:
        lists.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    def write(changed: DataFrame, batch_id: int) -> None:
        new = _lists(changed.select("window_start", "item_id", "views"))
        if batch_id == 0:
            save(new, batch_id)
            return
        # Only the first of the changed items can enter a list, so just these few meet the lists before.
        new.persist()      # used twice, and the state is to be read and written once
        try:
            before = latest_lists(changed.sparkSession, out_dir, batch_id).join(new, "window_start", "left_semi")
            both = new.unionByName(before).groupBy("window_start", "item_id").agg(F.max("views").alias("views"))
            save(_lists(both), batch_id)
        finally:
            new.unpersist()
    return write


def start_hot_items(behavior: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start or resume the lists of a behaviour stream."""
    return (views_per_window(behavior).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(list_writer(out_dir))
            .trigger(**(trigger or {"availableNow": True})).start())
