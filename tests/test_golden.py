"""Small hand-made cases with known answers, including boundary cases."""

from rivulet.functions.text import split_tokens
from rivulet.functions.udfs import java_split
from rivulet.operators.joins import reconcile
from rivulet.plans import orders, sensors, words
from tables import at, write_tables


def readings(rows):
    """rows: (ts_ms, vc) for one sensor; seq follows the list order."""
    return [(i + 1, "s", ts, vc, at(i)) for i, (ts, vc) in enumerate(rows)]


def test_split_rules(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("a\tb ",), ("x,\r",)], "s string")
    got = [r[0] for r in df.select(split_tokens("s")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb"], ["x,\r"]]
    commas = [r[0] for r in df.select(split_tokens("s", ",")).collect()]
    assert commas[4] == ["x", "\r"]
    assert java_split(" a  b  ", " ") == ["", "a", "", "b"]
    assert java_split("", "_") == [""] and java_split("__", "_") == [] and java_split("a_", "_") == ["a"]


def test_running_max_variants(spark):
    base = write_tables(spark, water_readings=readings([(1, 10), (2, 30), (3, 30), (4, 20)]))

    def last(df):
        return df.orderBy("seq").collect()[-1]

    final = last(sensors.running_max_level(spark, base))
    assert (final.ts, final.vc) == (1, 30)
    assert last(sensors.running_max_row_first(spark, base)).max_ts == 2
    assert last(sensors.running_max_row_last(spark, base)).max_ts == 3


def test_cumulative_sum_shares_equal_times(spark):
    base = write_tables(spark, water_readings=readings([(1, 10), (1, 20), (2, 5)]))
    got = [r.cum_sum for r in sensors.cumulative_level_sum(spark, base).orderBy("seq").collect()]
    assert got == [30, 30, 35]


def test_cumulative_sum_of_missing_levels_and_repeated_readings(spark):
    # Readings made up for the test: without a level, sensor or time, and one that comes twice.
    rows = [(1, "a", 5, None, at(0)), (2, "a", 7, 3, at(1)), (3, "a", 7, None, at(2)), (4, "a", 6, None, at(3)),
            (5, "a", 9, 4, at(4)), (5, "a", 9, 4, at(4)), (6, None, 1, 8, at(5)), (7, "a", None, 8, at(6)),
            (8, "A", 8, 2**31 - 1, at(7)), (9, "A", 9, 2**31 - 1, at(8)), (10, "b", 9, None, at(9))]
    base = write_tables(spark, water_readings=rows)
    got = [(r.seq, r.cum_sum) for r in sensors.cumulative_level_sum(spark, base).orderBy("seq").collect()]
    assert got == [(1, None), (2, 3), (3, 3), (4, None), (5, 11), (5, 11), (8, 2**31 - 1), (9, 2**32 - 2), (10, None)]


def test_running_top3(spark):
    base = write_tables(spark, water_readings=readings([(1, 5), (2, 9), (3, 9), (4, 1), (5, 7)]))
    got = [r.top3 for r in sensors.running_top3_levels(spark, base).orderBy("seq").collect()]
    assert got == [[5], [9, 5], [9, 9, 5], [9, 9, 5], [9, 9, 7]]


def test_count_windows(spark):
    rows = [(i + 1, "same line", at(i)) for i in range(16)]
    base = write_tables(spark, text_lines=rows)
    assert [r.total for r in words.line_count_windows(spark, base).orderBy("window_no").collect()] == [3] * 5
    assert [r.total for r in words.line_count_sliding_windows(spark, base).orderBy("emission_no").collect()] \
        == [3, 6, 9, 10, 10]


def test_integer_mean_truncates_toward_zero(spark):
    base = write_tables(spark, water_readings=[(1, "s", 1, -3, at(0.1)), (2, "s", 2, -4, at(0.2))])
    assert [r.mean_vc for r in sensors.arrival_window_integer_mean(spark, base).collect()] == [-3]


def test_event_time_sessions_join_at_exact_gap(spark):
    base = write_tables(spark, water_readings=readings([(1000, 1), (6000, 1), (12000, 1)]))
    got = sorted(tuple(r) for r in sensors.event_time_session_counts(spark, base).collect())
    assert got == [("s", 1000, 11000, 2), ("s", 12000, 17000, 1)]


def test_tumbling_lateness_refires_and_rejects(spark):
    base = write_tables(spark, water_readings=readings([(1000, 1), (7000, 1), (2000, 1), (10000, 1), (3000, 1)]))
    got = sorted(tuple(r) for r in sensors.tumbling_counts_with_lateness(spark, base).collect())
    assert got == [("s", 0, 5000, 1, 1), ("s", 0, 5000, 2, 2), ("s", 5000, 10000, 1, 1), ("s", 10000, 15000, 1, 1)]


def test_sliding_lateness_side_output(spark):
    base = write_tables(spark, water_readings=readings([(1000, 1), (10000, 1), (1000, 1), (3000, 1)]))
    late = [r.seq for r in sensors.late_rows_side_output(spark, base).collect()]
    assert late == [3]
    firings = sensors.sliding_counts_with_lateness(spark, base)
    # The late row at 3 s is accepted only by [2 s, 8 s), which had no on-time rows.
    assert [tuple(r) for r in firings.where("window_start = 2000").select("firing", "row_count").collect()] == [(1, 1)]
    assert [tuple(r) for r in firings.where("window_start = 0").select("firing", "row_count").collect()] == [(1, 1)]


def test_reconcile_consumes_once(spark):
    left = spark.createDataFrame([(1, "t"), (2, "t")], "seq long, tx_id string")
    right = spark.createDataFrame([(3, "t"), (4, "t")], "seq long, tx_id string")
    out = {r.seq: r.status for r in reconcile(left, right, "tx_id").collect()}
    assert out == {1: "replaced", 2: "opened", 3: "closed", 4: "waiting"}


def test_rising_alert_policies(spark):
    base = write_tables(spark, water_readings=readings([(1000, 10), (3000, 20), (7000, 30), (8000, 5)]))
    assert [r.alert_ts for r in sensors.rising_level_alerts(spark, base).collect()] == [6000]
    base = write_tables(spark, water_readings=readings([(1000, 10), (2000, 20), (3000, 5)]))
    assert sensors.rising_level_alerts(spark, base).count() == 0
    assert [r.alert_ts for r in sensors.rising_level_alerts_each(spark, base).collect()] == [6000]


def test_login_pairs_need_less_than_bound(spark):
    base = write_tables(spark, login_events=[(1, 7, "10.0.0.1", "fail", 0), (2, 7, "10.0.0.1", "fail", 2)])
    assert orders.login_failure_pairs(spark, base).count() == 0


def test_create_followed_by_cancel_is_neither(spark):
    base = write_tables(spark, order_events=[(1, 5, "create", "", 0), (2, 5, "cancel", "", 10)])
    assert orders.orders_paid_in_time(spark, base).count() == 0
    assert orders.order_timeouts(spark, base).count() == 0
    assert [r.status for r in orders.order_pay_outcomes(spark, base).collect()] == ["other"]


def test_control_labels(spark):
    base = write_tables(
        spark,
        water_readings=[(1, "s", 1, 1, at(0)), (3, "s", 2, 1, at(1)), (5, "s", 3, 1, at(2)), (7, "s", 4, 1, at(3))],
        control_messages=[(2, "1", at(0)), (4, " 1", at(1)), (6, "2", at(2))])
    got = [r.config for r in sensors.control_labelled_readings(spark, base).orderBy("seq").collect()]
    assert got == ["config_other", "config_1", "config_other", "config_2"]


def test_keyed_fold_matches_running_max(spark):
    from rivulet.operators.fold import keyed_fold

    base = write_tables(spark, water_readings=readings([(1, 10), (2, 30), (3, 30), (4, 20)]))
    r = sensors.readings(spark, base).select("seq", "id", "ts", "vc")

    def keep_first_and_max(acc, row):
        if acc is None:
            return {"seq": row["seq"], "id": row["id"], "ts": row["ts"], "vc": row["vc"]}
        return {"seq": row["seq"], "id": acc["id"], "ts": acc["ts"], "vc": max(acc["vc"], row["vc"])}

    folded = keyed_fold(r, ["id"], ["seq"], keep_first_and_max, "seq long, id string, ts long, vc int")
    assert sorted(tuple(x) for x in folded.collect()) == \
        sorted(tuple(x) for x in sensors.running_max_level(spark, base).collect())


def test_routes_are_separate_outputs(spark):
    base = write_tables(spark, water_readings=readings([(1, 3), (2, 30)]))
    got = {r.seq: r.route for r in sensors.level_routes(spark, base).collect()}
    assert got == {1: "main", 2: "warning"}


def test_user_table_aggregate_top_two_matches_built_in(spark):
    import math

    from conftest import data_dir
    from rivulet.operators.table_aggregate import table_aggregate

    def create():
        return {"first": None, "second": None}

    def add(acc, value):
        a, b = acc["first"], acc["second"]
        if a is None or value > a:
            return {"first": value, "second": a}
        if b is None or value > b:
            return {"first": a, "second": value}
        return acc

    def accumulate(acc, rows):
        for v in rows["vc"].tolist():
            acc = add(acc, int(v))
        return acc

    def merge(acc, other):
        for v in (other["first"], other["second"]):
            if v is not None and not (isinstance(v, float) and math.isnan(v)):
                acc = add(acc, int(v))
        return acc

    def emit(acc):
        return [{"first": v, "top_n": label} for v, label in ((acc["first"], "first"), (acc["second"], "second"))
                if v is not None]

    base = data_dir("sf0.01")
    levels = sensors.leveled(spark, base).select("id", "vc")
    got = table_aggregate(levels, ["id"], create, accumulate, merge, emit,
                          "first int, second int", "id string, first int, top_n string")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in sensors.top2_levels(spark, base).collect())
