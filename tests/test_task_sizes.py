"""No task sorts more of a table than its share, even if one key has all rows."""

import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators import alerts, windows
from rivulet.plans import customers, sensors
from models import rising_alerts_model
from tables import at, write_tables

ROWS = 6000


@pytest.fixture()
def small_tasks(spark):
    names = ("spark.rivulet.scan.rowsPerTask", "spark.rivulet.scan.rowsPerSegment")
    for name in names:
        spark.conf.set(name, "300")
    yield spark
    for name in names:
        spark.conf.unset(name)


def largest_share(df):
    tasks = df.groupBy(F.spark_partition_id()).count()
    return tasks.agg(F.max("count") / F.sum("count")).first()[0]


JOBS = {
    "rising_level_alerts": lambda spark, base: alerts.rising_alerts(sensors.readings(spark, base), "single"),
    "dynamic_gap_sessions": sensors.dynamic_gap_sessions,
    "rising_level_alerts_each": lambda spark, base: alerts.rising_alerts(sensors.readings(spark, base), "each"),
    "event_time_session_counts": lambda spark, base: windows.gap_sessions(sensors.readings(spark, base), ["id"], "ts", "seq", 5000),
    "running_max_row_first": sensors.running_max_row_first,
    "running_max_row_last": sensors.running_max_row_last,
    "running_level_avg": sensors.running_level_avg,
    "running_level_sum": sensors.running_level_sum,
    "running_top3_levels": sensors.running_top3_levels,
    "level_jump_alerts": sensors.level_jump_alerts,
    "cumulative_level_sum": sensors.cumulative_level_sum,
    "shop_visits": lambda spark, base: windows.gap_sessions(sensors.readings(spark, base), ["id"], "ts", "seq", customers.VISIT_GAP),
    "running_max_level": sensors.running_max_level,
    "running_reduce_levels": sensors.running_reduce_levels,
    "sum_by_id_changelog": sensors.sum_by_id_changelog,
}


@pytest.mark.parametrize("name", JOBS)
def test_rows_of_one_sensor_are_dealt_to_many_tasks(small_tasks, name):
    base = write_tables(small_tasks, water_readings=[(i, "s", i * 10_000, 20 * (i % 2) + 1, at(i)) for i in range(ROWS)])
    found = JOBS[name](small_tasks, base)
    assert largest_share(found) < 1 / 3


LEVELS = {
    "any": lambda i, rng: rng.randrange(1000),
    "slow": lambda i, rng: 500 + i // 40 % 9 + rng.randrange(3),
    "flicker": lambda i, rng: i % 2,
}


@pytest.mark.parametrize("levels", LEVELS)
def test_a_sensor_that_never_pauses_is_dealt_to_many_tasks(small_tasks, monkeypatch, levels):
    deal, dealt = alerts._dealt, []
    monkeypatch.setattr(alerts, "_dealt", lambda *args: dealt.append(deal(*args)) or dealt[0])
    rng = random.Random(5)
    rows = [(i, "s", i // 3 * 900, LEVELS[levels](i, rng), at(i)) for i in range(ROWS)]
    base = write_tables(small_tasks, water_readings=rows)
    found = alerts.rising_alerts(sensors.readings(small_tasks, base), "each")
    assert sorted(map(tuple, found.collect())) == rising_alerts_model([(i, ts, vc, seq) for seq, i, ts, vc, _ in rows], "each")
    if levels != "flicker":        # its alerts depend on all earlier ones
        assert largest_share(dealt[0]) < 1 / 3
