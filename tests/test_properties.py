"""Random small inputs against row-by-row models, with scans cut into several segments."""

import datetime as dt

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import data_dir
from models import reconcile_model, rising_alerts_model
from rivulet.operators.joins import reconcile
from rivulet.operators.running import running_top3
from rivulet.operators.scan import Scan
from rivulet.plans import shop, sensors
from tables import write_tables, at

SETTINGS = settings(max_examples=12, deadline=None)

events = st.lists(st.tuples(st.sampled_from(["order", "receipt"]), st.sampled_from(["a", "b", "c"])),
                  min_size=1, max_size=30)


@SETTINGS
@given(events)
def test_reconcile_matches_model(spark, rows):
    seqs = [(side, i + 1, tx, None) for i, (side, tx) in enumerate(rows)]
    left = spark.createDataFrame([(s, tx) for side, s, tx, _ in seqs if side == "order"] or [(0, "z")],
                                 "seq long, tx_id string").where("seq > 0")
    right = spark.createDataFrame([(s, tx) for side, s, tx, _ in seqs if side == "receipt"] or [(0, "z")],
                                  "seq long, tx_id string").where("seq > 0")
    out = reconcile(left, right, "tx_id", "seq", segments=3).collect()
    matches = sorted((r.seq, r.partner.seq) if r.side == "order" else (r.partner.seq, r.seq)
                     for r in out if r.status == "closed")
    unmatched = sorted((r.side, r.seq, r.status) for r in out if r.status in ("waiting", "replaced"))
    want_matches, want_unmatched = reconcile_model(seqs)
    assert (matches, unmatched) == (want_matches, want_unmatched)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 20)), min_size=1, max_size=40))
def test_running_top3_matches_sort(spark, rows):
    df = spark.createDataFrame([(i + 1, k, v) for i, (k, v) in enumerate(rows)], "seq long, k string, v int")
    got = {r.seq: r.top3 for r in running_top3(df, ["k"], ["seq"], "v", "top3", segments=4).collect()}
    seen = {}
    for i, (k, v) in enumerate(rows):
        seen.setdefault(k, []).append(v)
        assert got[i + 1] == sorted(seen[k], reverse=True)[:3]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 9)), min_size=1, max_size=40))
def test_rising_alerts_match_model(spark, rows):
    readings = [(i + 1, "s", ts * 1000, vc, at(i)) for i, (ts, vc) in enumerate(rows)]
    base = write_tables(spark, water_readings=readings)
    model_rows = [("s", ts, vc, seq) for seq, _, ts, vc, _ in readings]
    for policy, job in [("single", sensors.rising_level_alerts), ("each", sensors.rising_level_alerts_each)]:
        got = sorted(tuple(r) for r in job(spark, base).collect())
        assert got == rising_alerts_model(model_rows, policy)


@SETTINGS
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=50))
def test_scan_prev_next_and_sums_match_python(spark, values):
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "seq long, v int")
    out = (Scan(df, [], ["seq"], segments=5)
           .sum("s", df.v.cast("long")).count("n").prev("p", df.v).next("q", df.v)
           .max("m", df.v).build().orderBy("seq").collect())
    for i, r in enumerate(out):
        assert r.s == sum(values[:i + 1]) and r.n == i + 1 and r.m == max(values[:i + 1])
        assert r.p == (values[i - 1] if i else None)
        assert r.q == (values[i + 1] if i + 1 < len(values) else None)


def test_approximate_visitors_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = dict(duckdb.sql(
        f"select to_timestamp(ts - ts % 3600) at time zone 'UTC', count(distinct user_id) "
        f"from '{base}/user_behavior.parquet' where behavior = 'pv' group by 1").fetchall())
    got = {r.hour_start: r.visitors_estimate for r in shop.hourly_visitors_approx(spark, base).collect()}
    assert len(got) == len(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n


def test_processing_time_lies_within_the_job(spark):
    base = data_dir("sf0.001")
    start = dt.datetime.now()
    rows = sensors.processing_time_column(spark, base).select("pt").distinct().collect()
    end = dt.datetime.now()
    assert all(start - dt.timedelta(seconds=1) <= r.pt <= end + dt.timedelta(seconds=1) for r in rows)


def test_segments_split_a_key_that_arrives_in_a_burst(spark):
    from rivulet.operators.scan import SEG, with_segments

    # Made-up layout: one key sends 2,000 rows in a narrow arrival range,
    # 2,000 other rows are spread thinly over a range a million times wider.
    hot = [(i, "hot") for i in range(2000)]
    cold = [(10_000 + i * 1_000_000, f"k{i}") for i in range(2000)]
    df = spark.createDataFrame(hot + cold, "seq long, k string")
    segmented, n = with_segments(df, "seq", segments=8)
    parts = segmented.where("k = 'hot'").select(SEG).distinct().count()
    assert n >= 4 and parts >= 3
    # Segments keep the arrival order.
    rows = segmented.orderBy("seq").select(SEG).collect()
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 120), st.integers(0, 3)), min_size=1, max_size=40),
       st.integers(1, 4))
def test_timer_per_rise_chunks_resolve_like_one_pass(spark, rows, segments):
    from rivulet.operators.alerts import rising_alerts

    readings = [(i + 1, "s", ts * 1000, vc, at(i)) for i, (ts, vc) in enumerate(rows)]
    df = spark.createDataFrame(readings, "seq long, id string, ts long, vc int, arrived_at timestamp")
    got = sorted(tuple(r) for r in rising_alerts(df, "each", segments=segments).collect())
    model_rows = [("s", ts, vc, seq) for seq, _, ts, vc, _ in readings]
    assert got == rising_alerts_model(model_rows, "each")
