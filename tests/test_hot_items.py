"""The live item lists are the same however the stream is cut, and a repeated batch changes nothing."""

import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from conftest import data_dir
from rivulet.operators.windows import window_starts
from rivulet.schemas import USER_BEHAVIOR
from rivulet.sources.tables import read_table
from rivulet.streaming.hot_items import latest_lists, list_writer, start_hot_items, views_per_window


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_lists_survive_a_stop_and_grow_while_input_arrives(spark):
    log = read_table(spark, data_dir("sf0.001"), "user_behavior")
    feed, out, ckpt = (tempfile.mkdtemp(prefix="rivulet-case-") for _ in range(3))
    lists = []
    for part in range(3):
        log.where(F.pmod("seq", F.lit(3)) == part).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(USER_BEHAVIOR).parquet(feed)
        start_hot_items(stream, out, ckpt).awaitTermination()
        lists.append(rows(latest_lists(spark, out)))

    whole, ckpt = (tempfile.mkdtemp(prefix="rivulet-case-") for _ in range(2))
    start_hot_items(spark.readStream.schema(USER_BEHAVIOR).parquet(feed), whole, ckpt).awaitTermination()
    assert lists[0] != lists[1] != lists[2] == rows(latest_lists(spark, whole))


def test_a_repeated_batch_replaces_its_lists(spark):
    out = tempfile.mkdtemp(prefix="rivulet-case-")
    write = list_writer(out)

    def counts(*found):
        return spark.createDataFrame([(0, item, n) for item, n in found], "window_start long, item_id long, views long")

    write(counts((1, 5), (2, 4), (3, 3), (4, 2)), 0)
    for _ in range(2):
        write(counts((4, 4)), 1)
    assert rows(latest_lists(spark, out)) == [(0, 1, 1, 5), (0, 2, 2, 4), (0, 3, 4, 4)]


def test_lists_hold_the_most_viewed_items_after_every_batch(spark):
    out, rng, views = tempfile.mkdtemp(prefix="rivulet-case-"), random.Random(3), Counter()
    write = list_writer(out)
    for batch in range(5):
        seen = Counter((rng.choice([0, 300, 600]), rng.randrange(9)) for _ in range(12))
        views += seen
        made = [(*key, views[key]) for key in seen]
        read = spark.sparkContext.accumulator(0)
        counted = spark.sparkContext.parallelize(made, 2).map(lambda row, read=read: read.add(1) or row)
        write(spark.createDataFrame(counted, "window_start long, item_id long, views long"), batch)
        assert read.value == len(made)      # each batch is computed once
        wanted = []
        for start in sorted({start for start, _ in views}):
            items = sorted((-n, item) for (at, item), n in views.items() if at == start)
            wanted += [(start, place, item, -n) for place, (n, item) in enumerate(items[:3], 1)]
        assert rows(latest_lists(spark, out)) == wanted


def behavior(spark, *views):
    """Page views of (item, time)."""
    made = [(i, 1, item, 1, "pv", ts) for i, (item, ts) in enumerate(views)]
    return spark.createDataFrame(made, USER_BEHAVIOR)


def test_views_are_counted_in_each_of_their_windows(spark):
    # Views made up for the test: at the edges of windows and hours, repeated, and without an item or a time.
    times = [0, 1, 299, 300, 3299, 3300, 3599, 3600, 3600, 3600, 7199, 7200, -1, -300, 10**10, None, None]
    log = behavior(spark, *[(item, ts) for item in (5, 6, None) for ts in times], (5, 0), (6, None))
    each = log.select(F.explode(window_starts(F.col("ts"), 3600, 300)).alias("window_start"), "item_id")
    wanted = each.groupBy("window_start", "item_id").count()
    assert sorted(map(str, views_per_window(log).collect())) == sorted(
        map(str, wanted.withColumnRenamed("count", "views").collect()))
    assert views_per_window(log.where("false")).count() == 0


def test_a_view_is_kept_in_two_rows_of_the_state(spark):
    feed, out, ckpt = (tempfile.mkdtemp(prefix="rivulet-case-") for _ in range(3))
    behavior(spark, (5, 4000)).write.mode("append").parquet(feed)
    query = start_hot_items(spark.readStream.schema(USER_BEHAVIOR).parquet(feed), out, ckpt)
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 2
    assert rows(latest_lists(spark, out)) == [(start, 1, 5, 1) for start in range(600, 4000, 300)]
