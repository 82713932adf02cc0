"""What jobs leave behind beside their result: second outputs, files of sinks, published messages."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from rivulet.functions.udfs import flat_map_with_setup
from rivulet.plans import ingest, sensors
from rivulet.sinks import keyed
from rivulet.sinks.writer import PartitionWriter, write_partitions
from rivulet.sources.tables import read_table
from rivulet.sources.topics import SERVERS, captured_messages, subscription
from rivulet.streaming import jobs

BASE = data_dir("sf0.001")


def folder():
    return os.path.join(tempfile.mkdtemp(prefix="rivulet-case-"), "out")


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job", [sensors.rising_level_alerts, sensors.rising_level_alerts_each])
def test_alerts_leave_every_reading_on_the_main_output(spark, job):
    out = folder()
    found = job(spark, BASE, out)
    assert bag(spark.read.parquet(f"{out}/readings")) == bag(read_table(spark, BASE, "water_readings"))
    assert bag(spark.read.parquet(f"{out}/alerts")) == bag(found) != []


def test_sliding_counts_put_late_readings_aside(spark):
    out = folder()
    sensors.sliding_counts_with_lateness(spark, BASE, out)
    assert bag(spark.read.parquet(f"{out}/late")) == bag(sensors.late_rows_side_output(spark, BASE)) != []


def test_relay_inserts_exactly_the_matching_messages(spark):
    topic, out = folder(), folder()
    values = ["s1,1,5", "s1 ,2,5", " s1,3,5", "s1,4,", "sensor_1,5,5"]
    spark.createDataFrame([(v,) for v in values], "value string").write.parquet(topic)
    sink = "relay_case_" + os.path.basename(os.path.dirname(out)).replace("-", "_")
    jobs.run_to_end(jobs.start_csv_relay(captured_messages(spark, topic), sink, out, folder()))
    assert bag(spark.table(sink).drop("batch_id")) == [("s1", 1, 5, "s1,1,5"), ("s1", 4, None, "s1,4,")]
    spark.sql(f"DROP TABLE {sink}")


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_key_value_files_on_any_folder_name(spark, scheme):
    out = scheme + folder()
    first = spark.createDataFrame([("a", "1"), ("b", "ü")], "id string, value string")
    later = spark.createDataFrame([("b", "line\nbreak"), ("c", "3")], "id string, value string")
    for rows, batch_id in ((first, 0), (first, 0), (later, 1)):
        keyed.write_keyed(rows, "id", "value", folder=out, batch_id=batch_id)
    assert bag(keyed.read_keyed(spark, out)) == [("a", "1"), ("b", "line\nbreak"), ("c", "3")]


def test_a_failed_task_publishes_no_file(spark):
    out = folder()

    class Failing(keyed.LineClient):
        def put_many(self, items):
            if ("z", "1") in items:
                raise ValueError("connection lost")
            return super().put_many(items)

    rows = spark.createDataFrame([("a", "1"), ("z", "1")], "id string, value string").coalesce(1)
    with pytest.raises(Exception, match="connection lost"):
        keyed.write_keyed(rows, "id", "value", Failing, batch_size=1, folder=out)
    assert not [name for _, _, names in os.walk(out) for name in names if name.startswith("part")]


def test_a_writer_opens_and_closes_once_per_task(spark):
    log = folder()
    os.mkdir(log)

    class Noting(PartitionWriter):
        def open(self, partition_id, epoch_id):
            tempfile.mkstemp(prefix="open-", dir=log)
            return True

        def process(self, row):
            assert row.id >= 0

        def close(self, error):
            tempfile.mkstemp(prefix=f"close-{error}-", dir=log)

    write_partitions(spark.range(3000, numPartitions=3), Noting())
    noted = os.listdir(log)
    assert sum(n.startswith("open") for n in noted) == sum(n.startswith("close-None") for n in noted) == 3


def test_rebalanced_partitions_are_even(spark):
    sizes = [r[0] for r in sensors.rebalance_readings(spark, BASE).groupBy(F.spark_partition_id()).count()
             .select("count").collect()]
    assert len(sizes) > 1 and max(sizes) - min(sizes) <= 8


@pytest.mark.parametrize("servers", [None, "broker:9092"])
def test_topic_jobs_run_on_where_brokers_are_named(spark, servers):
    source, out, checkpoint = folder(), folder(), folder()
    messages = spark.createDataFrame([("a",)], "value string")
    messages.write.parquet(source)
    if servers:
        spark.conf.set(SERVERS, servers)
    try:
        query = jobs.start_topic_job(captured_messages(spark, source), out, checkpoint)
        jobs.settle(spark, query)
        assert query.isActive == bool(servers)
        messages.write.mode("append").parquet(source)
        if servers:
            jobs.settle(spark, query)
        assert spark.read.parquet(out).count() == (2 if servers else 1)
        query.stop()
    finally:
        spark.conf.unset(SERVERS)


def test_subscription_names_its_group_and_starts_at_the_latest_offset():
    options = subscription("broker:9092", "lines", "readers")
    assert (options["subscribe"], options["kafka.group.id"], options["startingOffsets"]) == ("lines", "readers", "latest")


def test_a_sensor_stays_in_one_partition(spark):
    placed = sensors.partition_readings_by_sensor(spark, BASE).withColumn("part", F.spark_partition_id())
    assert placed.groupBy("id").agg(F.countDistinct("part").alias("n")).where("n > 1").isEmpty()


def test_each_route_is_an_output_of_its_own(spark):
    out = folder()
    sensors.level_routes(spark, BASE, out)
    assert spark.read.parquet(f"{out}/route=main").agg(F.max("vc")).first()[0] <= 5
    assert spark.read.parquet(f"{out}/route=warning").agg(F.min("vc")).first()[0] > 5


def test_ingestion_writes_typed_tables_and_a_quarantine(spark):
    raw = spark.createDataFrame([("f", 1, "sensor", "s1,10,5"), ("f", 1, "sensor", "s1,10,5"), ("f", 2, "sensor", "s1,x,5"),
                                 ("f", 3, "order", "7,pay"), ("f", 4, "order", "7,pay,t,9,extra")],
                                "file_name string, line_no bigint, source string, line string")
    paths = ingest.ingest(raw, folder())
    assert bag(spark.read.parquet(paths["sensor"])) == [("f", 1, "s1", 10, 5)]
    assert bag(spark.read.parquet(paths["order"])) == [("f", 4, 7, "pay", "t", 9)]
    assert bag(spark.read.parquet(paths["quarantine"]).select("line_no", "status")) == [(2, "bad_number"), (3, "short")]


def test_setup_and_teardown_run_once_per_task(spark):
    log = folder()
    os.mkdir(log)

    def note(what):
        tempfile.mkstemp(prefix=f"{what}-", dir=log)

    rows = spark.range(3000, numPartitions=3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        n = flat_map_with_setup(rows, lambda batch, _: batch, "id long", lambda: note("setup"),
                                lambda _: note("teardown")).agg(F.count("id")).first()[0]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    done = [name.split("-")[0] for name in os.listdir(log)]
    assert (n, done.count("setup"), done.count("teardown")) == (3000, 3, 3)
