"""Streams stopped and resumed from their checkpoints equal one batch run."""

import datetime as dt
import os
import tempfile
import tracemalloc

import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from conftest import data_dir
from rivulet.plans import orders, sensors, shop, words
from rivulet.schemas import ORDER_EVENTS, RECEIPT_EVENTS, TABLES, TEXT_LINES, WATER_READINGS
from rivulet.sources.tables import read_table
from rivulet.streaming import jobs, keyed
from rivulet.streaming.alerts import RisingAlerts
from rivulet.streaming.controls import labelled_as_of
from rivulet.streaming.late_rows import with_lateness
from rivulet.streaming.sessions import own_gap_sessions

BASE = data_dir("sf0.001")


def feed_in_two_steps(spark, tables, run):
    """Write each table's rows below/above the median seq in two steps; call run() after each."""
    folders = {name: tempfile.mkdtemp(prefix=f"src-{name}-") for name in tables}
    cut = spark.read.parquet(f"{BASE}/water_readings.parquet").approxQuantile("seq", [0.5], 0.0)[0]
    for step in (F.col("seq") < cut, F.col("seq") >= cut):
        for name in tables:
            read_table(spark, BASE, name).where(step).write.mode("append").parquet(folders[name])
        run(folders)
    return folders


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def resumed(spark, table, job, columns, route=None):
    """Rows that ``job`` writes when its stream is stopped after half of the input and resumed."""
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()

    def run(folders):
        stream = spark.readStream.schema(TABLES[table]).parquet(folders[table])
        jobs.run_to_end(jobs.start(job(stream), out, ckpt, "append", route=route))

    feed_in_two_steps(spark, [table], run)
    return jobs.appended(spark, out, columns)


def test_reconciliation_stream_survives_restart(spark):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()

    def run(folders):
        pays = spark.readStream.schema(ORDER_EVENTS).parquet(folders["order_events"])
        recs = spark.readStream.schema(RECEIPT_EVENTS).parquet(folders["receipt_events"])
        jobs.run_to_end(jobs.start(keyed.reconciled(pays, recs), out, ckpt, "append"))

    feed_in_two_steps(spark, ["order_events", "receipt_events"], run)
    wanted = orders.payment_reconciliation(spark, BASE)
    assert rows(jobs.appended(spark, out, wanted.columns)) == rows(wanted)


def test_repeated_and_incomplete_payments_are_matched_once(spark):
    # Transactions made up for the test: repeated, without an order or a channel, and without an id.
    steps = [([(1, 2**60 + 1, "pay", "a", 10), (2, None, "pay", "a", 11), (3, 7, "pay", "", 12), (4, 8, "pay", None, 13),
               (5, 9, "pay", "b", 14)], [(6, "c", None, 15), (7, "", "x", 15)]),
             ([(8, 2**60 + 1, "pay", "c", 16), (9, 9, "pay", "b", 17)],
              [(10, "a", None, 18), (11, "a", "x", 19), (12, "b", "y", None), (13, "b", "y", 20)])]
    out, ckpt, pays, recs = (tempfile.mkdtemp() for _ in range(4))
    for new_pays, new_recs in steps:
        spark.createDataFrame(new_pays, ORDER_EVENTS).write.mode("append").parquet(pays)
        spark.createDataFrame(new_recs, RECEIPT_EVENTS).write.mode("append").parquet(recs)
        both = keyed.reconciled(spark.readStream.schema(ORDER_EVENTS).parquet(pays),
                                spark.readStream.schema(RECEIPT_EVENTS).parquet(recs))
        jobs.run_to_end(jobs.start(both, out, ckpt, "append"))
    found = jobs.appended(spark, out, ["tx_id", "order_id", "order_seq", "order_time", "receipt_seq", "pay_channel",
                                       "receipt_time"])
    assert rows(found) == [("a", None, 2, 11, 10, None, 18), ("b", 9, 9, 17, 12, "y", None),
                           ("c", 2**60 + 1, 8, 16, 6, None, 15)]


@pytest.mark.parametrize("table, job, batch", [
    ("water_readings", keyed.first_of_each_level, sensors.first_of_each_level),
    ("water_readings", keyed.level_jumps, sensors.level_jump_alerts),
    ("water_readings", keyed.sum_changes, sensors.sum_by_id_changelog)])
def test_keyed_stream_survives_restart(spark, table, job, batch):
    wanted = batch(spark, BASE)
    assert rows(resumed(spark, table, job, wanted.columns)) == rows(wanted)


def test_running_visitors_stream_survives_restart(spark):
    flagged = resumed(spark, "user_behavior", keyed.flagged_visits, ["seq", "user_id", "is_first"])
    assert rows(shop.visitors_so_far(flagged)) == rows(shop.unique_visitors_running(spark, BASE))


@pytest.mark.parametrize("table, job, batches", [
    ("order_events", keyed.order_outcomes, {"paid": orders.orders_paid_in_time, "timeout": orders.order_timeouts}),
    ("login_events", keyed.login_failures, {None: orders.login_failure_pairs})])
def test_patterns_on_a_disordered_stream_equal_batch(spark, table, job, batches):
    out, ckpt, folder = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    log = read_table(spark, BASE, table)
    cut = log.approxQuantile("seq", [0.5], 0.0)[0]
    # A row far in the future of a key of its own ends the input (made up for the test).
    last = log.limit(1).withColumn("seq", F.lit(2**62)).withColumn("event_time", F.lit(4102444800)).withColumn(
        log.columns[1], F.lit(-1).cast("long")).withColumn("event_type", F.lit("end"))
    for step in (log.where(F.col("seq") < cut), log.where(F.col("seq") >= cut), last):
        step.write.mode("append").parquet(folder)
        stream = spark.readStream.schema(TABLES[table]).parquet(folder)
        jobs.run_to_end(jobs.start(job(stream), out, ckpt, "append", route="status" if len(batches) > 1 else None))
    for status, batch in batches.items():
        found = spark.read.parquet(out)
        wanted = batch(spark, BASE)
        assert rows((found.where(F.col("status") == status) if status else found).select(wanted.columns)) == rows(wanted)


def fed(spark, schema, steps, job, **options):
    """What ``job`` writes for rows that arrive in steps, its stream stopped after each; a step may be a call."""
    out, ckpt, folder = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    for step in steps:
        if callable(step):
            step()
            continue
        spark.createDataFrame(step, schema).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        jobs.run_to_end(jobs.start(job(stream), out, ckpt, "append", **options))
    return spark.read.parquet(out).drop("batch_id")


def test_sliding_count_windows_go_on_after_a_restart(spark):
    lines = [(i, "a b" if i % 2 else None, None) for i in range(32)]
    found = fed(spark, TEXT_LINES, [lines[:14], lines[14:]], keyed.recent_line_counts)
    for line, last in (("a b", 1), (None, 0)):
        got = sorted((r.emission_no, r.last_seq, r.total) for r in found.collect() if r.line == line)
        assert got == [(n, 2 * (3 * n - 1) + last, min(3 * n, 10)) for n in range(1, 6)]


def test_a_control_message_changes_later_labels_only(spark):
    table = tempfile.mkdtemp()

    def send(*messages):
        return lambda: spark.createDataFrame(messages, "seq long, value string").write.mode("append").parquet(table)

    label = labelled_as_of(lambda: spark.read.schema("seq long, value string").parquet(table), sensors.switched_config)
    found = fed(spark, "seq long, id string", [
        send(), [(1, "a"), (2, "b")], send((3, "1")), [(4, "a"), (6, None)],
        send((7, "2"), (9, None)), [(8, "a"), (9, "b"), (10, "a")]], lambda r: r, each=label)
    assert rows(found.select("seq", "config")) == [
        (1, "config_other"), (2, "config_other"), (4, "config_1"), (6, "config_1"), (8, "config_2"),
        (9, "config_2"), (10, "config_other")]


def test_sessions_with_a_gap_per_row_touch_and_may_have_no_gap(spark):
    def at(ms):
        return dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)

    # Sensor, gap in ms, arrival in ms; the last row ends the input (made up for the test).
    first = [("a", 500, 0), ("a", 100, 500), ("a", 0, 601), ("b", 0, 10), ("b", 0, 10)]
    second = [("a", 10, 2000), ("a", 5000, 2005), ("a", 1, 7005), ("end", 0, 10**9)]
    made = [[(i, key, gap, 1, at(ms)) for i, (key, gap, ms) in enumerate(step)] for step in (first, second)]
    found = fed(spark, WATER_READINGS, made, own_gap_sessions).where("id != 'end'").select(
        "id", F.unix_millis("session_start") - int(at(0).timestamp() * 1000),
        F.unix_millis("session_end") - int(at(0).timestamp() * 1000), "row_count")
    assert rows(found) == [("a", 0, 600, 2), ("a", 601, 601, 1), ("a", 2000, 7006, 3), ("b", 10, 10, 2)]


def test_wall_clock_notices_need_no_further_input(spark):
    out, ckpt, folder = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "seq long, id string").write.mode("append").parquet(folder)
    stream = spark.readStream.schema("seq long, id string").parquet(folder)
    jobs.run_until_quiet(jobs.start(keyed.wall_clock_notices(stream), out, ckpt, "append",
                                    trigger={"processingTime": "200 milliseconds"}), 2)
    found = spark.read.parquet(out).collect()
    echoed = {r.id: r.at for r in found if r.kind == "row"}
    assert sorted(r.seq for r in found if r.kind == "row") == [1, 2, 3]
    assert {r.id: r.at - echoed[r.id] for r in found if r.kind == "notice"} == dict.fromkeys("ab", dt.timedelta(seconds=1))
    assert len(found) == 5


def test_state_store_setting_of_the_session_stays(spark):
    before = spark.conf.get(jobs.STATE_STORE, None)
    resumed(spark, "water_readings", lambda r: r.select("seq"), ["seq"])
    assert spark.conf.get(jobs.STATE_STORE, None) == before


def test_word_count_stream_survives_restart(spark):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()

    def run(folders):
        lines = spark.readStream.schema(TEXT_LINES).option("maxFilesPerTrigger", 1).parquet(folders["text_lines"])
        jobs.run_to_end(jobs.start(jobs.word_counts(lines, "line"), out, ckpt, "update"))

    feed_in_two_steps(spark, ["text_lines"], run)
    got = rows(jobs.latest_per_key(spark, out, ["word"], "count"))
    assert got == rows(words.batch_word_count_table(spark, BASE))


@pytest.mark.skipif(not os.path.isdir(BASE), reason="no tables")
def test_json_messages_count_equals_batch(spark):
    msgs = tempfile.mkdtemp()
    read_table(spark, BASE, "water_readings").select(
        F.to_json(F.struct("id", "ts", "vc")).alias("value")).write.mode("overwrite").parquet(msgs)
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    stream = spark.readStream.schema("value string").parquet(msgs)
    jobs.run_to_end(jobs.start(jobs.id_counts_from_json(stream), out, ckpt, "update"))
    got = rows(jobs.latest_per_key(spark, out, ["id"], "id_count"))
    want = rows(read_table(spark, BASE, "water_readings").groupBy("id").agg(F.count("id")))
    assert got == want


def test_sql_over_unregistered_stream_is_insert_only(spark):
    from rivulet.plans.sql_jobs import sensor_1_rows

    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()

    def run(folders):
        r = spark.readStream.schema(WATER_READINGS).parquet(folders["water_readings"])
        jobs.run_to_end(jobs.start(sensor_1_rows(r), out, ckpt, "append"))

    feed_in_two_steps(spark, ["water_readings"], run)
    got = rows(jobs.appended(spark, out, ["seq", "id", "ts", "vc"]))
    assert got == rows(read_table(spark, BASE, "water_readings").where("id = 'sensor_1'").select("seq", "id", "ts", "vc"))


def test_processing_time_windows_on_a_stream_equal_batch(spark):
    from rivulet.operators.windows import timestamp_windowed_agg

    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()

    def run(folders):
        r = spark.readStream.schema(WATER_READINGS).parquet(folders["water_readings"])
        agg = timestamp_windowed_agg(r.where("vc is not null"), ["id"], "arrived_at", "5 seconds",
                                     [F.sum(F.col("vc").cast("long")).alias("vc_sum")])
        jobs.run_to_end(jobs.start(agg, out, ckpt, "update"))

    feed_in_two_steps(spark, ["water_readings"], run)
    got = rows(jobs.latest_per_key(spark, out, ["id", "window_start", "window_end"], "vc_sum"))
    assert got == rows(sensors.arrival_window_level_sums(spark, BASE))


@pytest.mark.parametrize("policy,job", [("single", sensors.rising_level_alerts),
                                        ("each", sensors.rising_level_alerts_each)])
def test_rising_alerts_stream_equals_batch(spark, policy, job):
    import datetime as dt

    from rivulet.streaming.alerts import rising_alerts_stream

    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    seen = {}

    def run(folders):
        seen.update(folders)
        r = spark.readStream.schema(WATER_READINGS).parquet(folders["water_readings"])
        jobs.run_to_end(jobs.start(rising_alerts_stream(r, policy), out, ckpt, "append"))

    feed_in_two_steps(spark, ["water_readings"], run)
    # A row far in the future of a key of its own ends the input (made up for the test).
    spark.createDataFrame([(2**62, "end", 4102444800000, 0, dt.datetime(2100, 1, 1))], WATER_READINGS) \
        .write.mode("append").parquet(seen["water_readings"])
    run(seen)
    got = rows(spark.read.parquet(out).where("id != 'end'").select("id", "alert_ts"))
    assert got == rows(job(spark, BASE))


@pytest.mark.parametrize("kind", ["tumbling", "session"])
def test_event_time_windows_on_a_stream_equal_batch(spark, kind):
    import datetime as dt

    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    seen = {}

    def run(folders):
        seen.update(folders)
        r = (spark.readStream.schema(WATER_READINGS).parquet(folders["water_readings"])
             .withColumn("et", F.timestamp_millis("ts")).withWatermark("et", "1 hour"))
        win = F.window("et", "5 seconds") if kind == "tumbling" else F.session_window("et", "5 seconds")
        agg = (r.groupBy("id", win.alias("w")).agg(F.count(F.lit(1)).alias("row_count"))
                .select("id", F.unix_millis("w.start").alias("window_start"),
                        F.unix_millis("w.end").alias("window_end"), "row_count"))
        jobs.run_to_end(jobs.start(agg, out, ckpt, "append"))

    feed_in_two_steps(spark, ["water_readings"], run)
    # A far-future row closes every open window (made up for the test).
    spark.createDataFrame([(2**62, "end", 4102444800000, 0, dt.datetime(2100, 1, 1))], WATER_READINGS) \
        .write.mode("append").parquet(seen["water_readings"])
    run(seen)
    run(seen)
    got = rows(spark.read.parquet(out).where("id != 'end'").drop("batch_id"))
    want = sensors.event_time_tumbling_counts(spark, BASE) if kind == "tumbling" \
        else sensors.event_time_session_counts(spark, BASE)
    assert got == rows(want)


def test_late_rows_reach_their_own_output(spark):
    """A reading is late if half of the input before it has moved the watermark past its last window."""
    found = resumed(spark, "water_readings", lambda r: with_lateness(r, 6000, 2000, 2000, 2000),
                    ["seq", "ts", "wm", "output"], route="output").collect()
    log = {r.seq: r.ts for r in read_table(spark, BASE, "water_readings").collect()}
    cut = read_table(spark, BASE, "water_readings").approxQuantile("seq", [0.5], 0.0)[0]
    watermark = max(ts for seq, ts in log.items() if seq < cut) - 2000
    late = {seq for seq, ts in log.items() if seq >= cut and watermark >= ts - ts % 2000 + 6000 + 1999}
    assert {r.seq for r in found if r.output == "late"} == late and late
    assert sorted(r.seq for r in found) == sorted(log)


def test_sql_stream_plans_equal_their_batch_forms(spark):
    from rivulet.plans import sql_jobs, streams

    assert rows(streams.sensor_1_rows_stream(spark, BASE)) == rows(sql_jobs.sensor_1_rows_sql(spark, BASE))
    assert rows(streams.readings_named_view_stream(spark, BASE)) == rows(sql_jobs.readings_named_view(spark, BASE))


class Kept:
    """Stands in for the state and the timers that Spark hands to a processor."""

    value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def registerTimer(self, at):
        pass

    def getCurrentProcessingTimeInMs(self):
        return 1000


def test_rows_of_a_busy_sensor_leave_before_all_have_come():
    processor, taken = keyed.WallClockNotices(1000), []
    processor.init(Kept())
    frames = (taken.append(i) or pd.DataFrame({"id": "s", "seq": [2 * i, 2 * i + 1]}) for i in range(5))
    first = next(iter(processor.handleInputRows(("s",), frames, Kept())))
    assert taken == [0] and first["seq"].tolist() == [0, 1]


def test_jumps_of_a_busy_sensor_leave_in_portions():
    processor, n = keyed.LevelJumps(10), 25_000
    processor.kept = Kept()
    frames = [pd.DataFrame({"id": "s", "vc": [50 * (i % 2) + 20 for i in part], "seq": part, "ts": part})
              for part in (range(n // 2, n), range(n // 2))]
    found = list(processor.handleInputRows(("s",), iter(frames), None))
    assert max(map(len, found)) <= 10_000
    assert pd.concat(found)["seq"].tolist() == list(range(n))
    assert processor.kept.value == (70,)


class Store:
    """Stands in for the states and timers of one group of keys, and counts how often they are asked."""

    def __init__(self, watermark):
        self.watermark, self.asked, self.map, self.timers = watermark, 0, {}, []

    def getValueState(self, name, schema):
        return Kept()

    def getMapState(self, name, key, value):
        return self

    def keys(self):
        self.asked += 1
        return iter(list(self.map))

    def getValue(self, place):
        self.asked += 1
        return self.map.get(place)

    def updateValue(self, place, value):
        self.asked += 1
        self.map[place] = value

    def removeKey(self, place):
        self.asked += 1
        del self.map[place]

    def registerTimer(self, at):
        self.timers.append(at)

    def getCurrentWatermarkInMs(self):
        return self.watermark


def in_event_order(processor, made, watermark):
    """What a processor makes of rows of many keys once the watermark has passed, and its store."""
    store = Store(watermark)
    processor.init(store)
    made = pd.DataFrame([r.asDict() for r in made])
    frames = (made[at:at + 10_000] for at in range(0, len(made), 10_000))
    assert list(processor.handleInputRows((0,), frames, store)) == []
    found = processor.handleExpiredTimer((0,), store, None)
    return [r for frame in found for r in frame.itertuples(index=False, name=None)], store


def test_many_transactions_are_matched_in_one_call():
    processor, store, n = keyed.MatchOnce(), Store(None), 3000
    processor.init(store)
    receipts = [Row(tx_id=f"t{i}", seq=n + i, side="receipt", order_id=None, pay_channel="x", event_time=2, share=0)
                for i in range(n)]
    payments = [Row(tx_id=f"t{i}", seq=i, side="order", order_id=i, pay_channel=None, event_time=1, share=0)
                for i in range(n + 1)]
    found = list(processor.handleInputRows((0,), iter(receipts + payments), None))
    assert sorted((r.order_id, r.order_seq, r.receipt_seq) for r in found) == [(i, i, n + i) for i in range(n)]
    assert store.map == {(f"t{n}",): (n, "order", n, None, 1)}


def order_rows(orders, second):
    """Each order is created at its number's second and has a second event of the given kind 10 s later."""
    for i in range(orders):
        yield Row(order_id=i, time=(i + 10) * 1000, seq=2 * i + 1, event_type=second, tx_id=f"t{i}")
        yield Row(order_id=i, time=i * 1000, seq=2 * i, event_type="create", tx_id="")


def test_many_paid_orders_share_a_few_states():
    found, store = in_event_order(keyed.OrderOutcomes(900_000), order_rows(3000, "pay"), 10**9)
    assert sorted(found) == [(i, 2 * i, i * 1000, "paid", 2 * i + 1, (i + 10) * 1000, f"t{i}") for i in range(3000)]
    assert store.asked < 10 and not store.map


def test_many_timed_out_orders_share_a_few_states():
    found, store = in_event_order(keyed.OrderOutcomes(5000), order_rows(3000, "pay"), 10**9)
    assert sorted(found) == [(i, 2 * i, i * 1000, "timeout", None, None, None) for i in range(3000)]
    assert store.asked < 10 and not store.map


def test_many_rising_sensors_share_a_few_states_and_come_in_portions():
    detector = RisingAlerts("single", 5000)
    made = [Row(id=f"s{i}", time=1000 * t, seq=10 * i + t, vc=t) for i in range(7000) for t in (2, 1, 0)]
    found, store = in_event_order(detector, made, 10**6)
    assert sorted(found) == sorted((f"s{i}", 5000) for i in range(7000))
    assert store.asked < 20 and not store.map


def test_rows_of_a_busy_sensor_are_held_as_numbers():
    processor, n = keyed.LevelJumps(10), 100_000
    processor.kept = Kept()
    frames = (pd.DataFrame({"id": [f"sensor_{i}"[:6] for i in part], "vc": 5, "seq": part, "ts": part})
              for part in (range(start, start + 10_000) for start in range(0, n, 10_000)))
    tracemalloc.start()
    try:
        assert not list(processor.handleInputRows(("s",), frames, None))
        assert tracemalloc.get_traced_memory()[1] < 90 * n
    finally:
        tracemalloc.stop()
