"""Order-dependent jobs against row-by-row models written from their specs."""

import duckdb
import pytest

from conftest import data_dir
from models import reconcile_model, rising_alerts_model
from rivulet.plans import orders, sensors


@pytest.mark.parametrize("policy,job", [("single", sensors.rising_level_alerts),
                                        ("each", sensors.rising_level_alerts_each)])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_rising_alerts_match_model(spark, policy, job, where):
    base = data_dir(where)
    rows = duckdb.sql(f"select id, ts, vc, seq from '{base}/water_readings.parquet' where vc is not null").fetchall()
    got = sorted(tuple(r) for r in job(spark, base).collect())
    assert got == rising_alerts_model(rows, policy)


def test_rising_alerts_segmented_match_model(segmented):
    base = data_dir("sf0.001")
    rows = duckdb.sql(f"select id, ts, vc, seq from '{base}/water_readings.parquet' where vc is not null").fetchall()
    for policy, job in [("single", sensors.rising_level_alerts), ("each", sensors.rising_level_alerts_each)]:
        assert sorted(tuple(r) for r in job(segmented, base).collect()) == rising_alerts_model(rows, policy)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_reconciliation_matches_model(spark, where):
    base = data_dir(where)
    pays = duckdb.sql(f"select 'order', seq, tx_id, null from '{base}/order_events.parquet' "
                      "where tx_id is not null and tx_id <> ''").fetchall()
    recs = duckdb.sql(f"select 'receipt', seq, tx_id, null from '{base}/receipt_events.parquet' "
                      "where tx_id is not null and tx_id <> ''").fetchall()
    want_matches, want_unmatched = reconcile_model(pays + recs)
    got_matches = sorted((r.order_seq, r.receipt_seq) for r in orders.payment_reconciliation(spark, base).collect())
    got_unmatched = sorted((r.side, r.seq, r.status) for r in orders.unmatched_payments(spark, base).collect())
    assert got_matches == want_matches
    assert got_unmatched == want_unmatched
