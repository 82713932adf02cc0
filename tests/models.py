"""Row-by-row models of the order-dependent jobs, written from their specs."""

from __future__ import annotations

from collections import defaultdict


def rising_alerts_model(rows, policy: str, delay: int = 5000):
    """rows: iterable of (id, ts, vc, seq) with vc not null.  Returns sorted [(id, alert_ts)]."""
    by_id = defaultdict(list)
    for r in rows:
        by_id[r[0]].append(r)
    out = []
    for key, rs in by_id.items():
        rs.sort(key=lambda r: (r[1], r[3]))
        last = None
        timers = []          # armed deadlines
        newest = None
        for _, ts, vc, _ in rs:
            # fire every deadline strictly before this row's time
            for d in sorted(t for t in timers if t < ts):
                out.append((key, d))
                timers.remove(d)
                if policy == "each":
                    last = None
                    if newest == d:
                        newest = None
            rising = last is None or vc > last
            if policy == "single":
                if rising:
                    if not timers:
                        timers.append(ts + delay)
                else:
                    timers.clear()
            else:
                if rising:
                    d = ts + delay
                    if d not in timers:
                        timers.append(d)
                    newest = d
                else:
                    if newest is not None and newest in timers:
                        timers.remove(newest)
                    newest = None
            last = vc
        for d in sorted(timers):
            out.append((key, d))
    return sorted(out)


def reconcile_model(events):
    """events: list of (side, seq, tx_id, payload) in any order.

    Returns (matches, unmatched): matches as (order_seq, receipt_seq) pairs,
    unmatched as (side, seq, status).
    """
    waiting = {}          # (tx_id, side) -> seq
    matches, replaced = [], []
    for side, seq, tx, _ in sorted(events, key=lambda e: e[1]):
        other = "receipt" if side == "order" else "order"
        if (tx, other) in waiting:
            o = waiting.pop((tx, other))
            matches.append((seq, o) if side == "order" else (o, seq))
        else:
            if (tx, side) in waiting:
                replaced.append((side, waiting[(tx, side)], "replaced"))
            waiting[(tx, side)] = seq
    unmatched = replaced + [(side, seq, "waiting") for (tx, side), seq in waiting.items()]
    return sorted(matches), sorted(unmatched)
