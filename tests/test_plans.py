"""Physical plans: built-in jobs stay in the JVM, filters and projections reach the scan,
and global scans do not put raw rows into one partition."""

import re

import pytest

from conftest import data_dir
from rivulet.operators.windows import gap_sessions
from rivulet.plans import orders, sensors, shop, words

BASE = data_dir("sf0.01")

BUILT_IN = [sensors.running_level_sum, sensors.bounded_watermarks, sensors.tumbling_counts_with_lateness,
            sensors.control_labelled_readings, sensors.sensor_pair_next, sensors.cumulative_level_sum,
            sensors.running_top3_levels, words.running_word_count, words.arrival_word_sessions,
            shop.unique_visitors_running, orders.payment_reconciliation, orders.order_pay_outcomes]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BUILT_IN, ids=lambda j: j.__name__)
def test_built_in_jobs_have_no_python(spark, job):
    text = plan(job(spark, BASE))
    assert not re.search(r"Python|ArrowEval|MapInPandas|FlatMapGroupsInPandas", text), text


def test_filter_and_projection_reach_the_scan(spark):
    text = plan(sensors.sensor_pair_repeat(spark, BASE))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,sensor_1)]" in text
    assert "ReadSchema: struct<seq:bigint,id:string,ts:bigint,vc:int>" in text
    text = plan(sensors.sum_by_id(spark, BASE))
    assert "ReadSchema: struct<id:string,vc:int>" in text
    text = plan(shop.hourly_page_views_visitors(spark, BASE))
    assert "EqualTo(behavior,pv)" in text


@pytest.mark.parametrize("job", [sensors.bounded_watermarks, sensors.control_labelled_readings,
                                 shop.page_views_running, sensors.sensor_pair_next],
                         ids=lambda j: j.__name__)
def test_global_scans_keep_raw_rows_partitioned(segmented, job):
    df = job(segmented, BASE)
    text = df._jdf.queryExecution().executedPlan().treeString()
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the per-segment summary (an aggregate) may go to one partition.
            below = next(x for x in lines[i + 1:] if not re.search(r"\b(Project|Sort|Filter) \[", x))
            assert re.search(r"(Hash|SortAggregate|ObjectHash)Aggregate|SortAggregate", below), text
    assert "Exchange hashpartitioning(_seg" in text, text


def test_cumulative_sum_shuffles_readings_once(spark):
    text = plan(sensors.cumulative_level_sum(spark, BASE))
    # One shuffle of the readings, the others of one row per sensor and segment.
    assert "Exchange hashpartitioning(ts" not in text and "Exchange hashpartitioning(id" not in text, text
    assert text.count("REPARTITION_BY_COL") == 1 and text.count("Exchange") <= 4, text


def test_csv_messages_keep_spaces_in_ids(spark):
    from rivulet.sinks.topics import csv_messages

    rows = spark.createDataFrame([("s1",), ("s1 ",), (" s1",)], "id string")
    assert [r.value for r in csv_messages(rows, ["id"]).collect()] == ["s1", "s1 ", " s1"]


def test_places_after_the_third_are_labelled_by_number(spark):
    from rivulet.operators.topk import top_n_labelled

    rows = spark.createDataFrame([("a", v) for v in (1, 2, 3, 4, 5)], "k string, v int")
    found = top_n_labelled(rows, ["k"], "v", n=4).collect()
    assert {(r["first"], r.top_n) for r in found} == {(5, "first"), (4, "second"), (3, "third"), (2, "4")}


def test_chained_scans_shuffle_rows_once_and_carry_null_keys(spark):
    rows = [(key, 10 * i, i) for i in range(40) for key in ("a", None)]
    df = spark.createDataFrame(rows, "id string, ts long, seq long")
    sessions = gap_sessions(df, ["id"], "ts", "seq", 5, segments=4)
    assert sorted((r.id or "", r.seq, r.session_no) for r in sessions.collect()) == sorted(
        (key or "", seq, seq + 1) for key, _, seq in rows)
    assert "ReusedExchange" in sessions._jdf.queryExecution().executedPlan().toString()
