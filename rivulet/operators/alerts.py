"""Rising-level alerts driven by event-time timers.

Both policies walk a key's readings in (time, seq) order with a little state
and deadlines ``time + delay``.  A deadline ``D`` fires after every row with
time <= D and before any row with time > D; the end of input fires whatever
is still armed.

* ``single`` - one timer per key.  A rise (or the key's first row) arms a
  deadline unless one is armed; any other row disarms.  Firing keeps the
  last value.
* ``each`` - every rise arms its own deadline (equal deadlines are one); a
  non-rise cancels only the newest one; a firing clears the last value, so
  the next row counts as a rise.

The transition functions are plain Python over one key's rows, written once.
They run per *chunk*: a stretch of a key's rows whose entering state is known
without looking further back, found with window scans.  So no task ever holds
a whole hot key.

* ``single``: a new chunk starts after every non-rising row (it disarmed and
  set the last value) and after every gap longer than the delay (the armed
  deadline fired).  A chunk is a strictly rising run, so its length is bounded
  by the number of distinct levels.
* ``each``: a new chunk starts after every gap longer than the delay: all
  pending deadlines fire in the gap, so the state entering the next chunk is
  either fresh (something fired, which clears the last value) or just the
  previous row's level.  Each chunk is run for both entering states; its
  effect on the next chunk's entering state is then constant, identity or a
  swap, and the actual entering states follow from a running count of swaps
  and the last constant - two scans over one summary row per chunk.
  A busy sensor may never pause that long, so its rows are also cut inside a
  stretch without a gap, before a rising row at which the pending deadlines are
  known whatever came before the scan segment (see ``_cut_finder``).  Levels that
  never show such a row, as in an endless regular flicker, stay one chunk.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import KEY, SEG, Scan, column_stats, spread
from rivulet.session import cut_lineage, ship_package

ALERT_SCHEMA = "id string, alert_ts long"

class RisingSingle:
    """One-timer policy for one key.  ``feed`` returns deadlines fired before the row."""

    def __init__(self, delay: int, last: int | None = None):
        self.delay, self.last, self.armed = delay, last, None

    def feed(self, t: int, v: int) -> list[int]:
        fired = []
        if self.armed is not None and t > self.armed:
            fired.append(self.armed)
            self.armed = None
        if self.last is None or v > self.last:
            if self.armed is None:
                self.armed = t + self.delay
        else:
            self.armed = None
        self.last = v
        return fired

    def due(self, watermark: int) -> list[int]:
        """Deadlines at or behind ``watermark`` (fire them, keep the rest)."""
        if self.armed is not None and self.armed <= watermark:
            fired, self.armed = [self.armed], None
            return fired
        return []

    def finish(self) -> list[int]:
        fired = [] if self.armed is None else [self.armed]
        self.armed = None
        return fired

class RisingEach:
    """Timer-per-rise policy for one key.  ``feed`` returns deadlines fired before the row."""

    def __init__(self, delay: int):
        self.delay, self.last, self.pending, self.newest = delay, None, set(), None

    def _fire(self, deadlines: list[int]) -> list[int]:
        for d in deadlines:
            self.pending.discard(d)
            self.last = None
            if self.newest == d:
                self.newest = None
        return deadlines

    def feed(self, t: int, v: int) -> list[int]:
        fired = self._fire(sorted(d for d in self.pending if d < t))
        if self.last is None or v > self.last:
            self.newest = t + self.delay
            self.pending.add(self.newest)
        else:
            if self.newest is not None:
                self.pending.discard(self.newest)
            self.newest = None
        self.last = v
        return fired

    def due(self, watermark: int) -> list[int]:
        return self._fire(sorted(d for d in self.pending if d <= watermark))

    def finish(self) -> list[int]:
        return self._fire(sorted(self.pending))

def _chunk_runner(policy: str, delay: int):
    """mapInPandas body: rows arrive clustered by (id, chunk) and sorted by time."""
    def run(batches):
        key, machine, out_id, out_ts = None, None, [], []

        def close():
            if machine is not None:
                fired = machine.finish()
                out_id.extend([key[0]] * len(fired))
                out_ts.extend(fired)

        for pdf in batches:
            cols = zip(pdf["id"].tolist(), pdf["chunk"].tolist(), pdf["ts"].tolist(),
                       pdf["vc"].tolist(), pdf["prev_vc"].tolist())
            for id_, chunk, t, v, prev in cols:
                if (id_, chunk) != key:
                    close()
                    key = (id_, chunk)
                    if policy == "single":
                        machine = RisingSingle(delay, None if prev is None or prev != prev else int(prev))
                    else:
                        machine = RisingEach(delay)
                fired = machine.feed(int(t), int(v))
                out_id.extend([id_] * len(fired))
                out_ts.extend(fired)
            if len(out_id) >= 10_000:
                yield _alerts_frame(out_id, out_ts)
                out_id, out_ts = [], []
        close()
        if out_id:
            yield _alerts_frame(out_id, out_ts)
    return run


# The deadlines are a text, since a column of arrays comes to Python slowly even where nearly all are null.
CUT_SCHEMA = "cut_id string, cut_ts long, due string"


def _cut_finder(delay: int):
    """mapInPandas body: one row per (id, segment) before which its chunk can be cut, and the deadlines pending there.

    More firings before a segment can only lead to more rises and more pending
    deadlines in it.  So of two detectors, one starts as if no earlier deadline
    were pending and one as if they fired before every row until all are past.
    Once both wait for the same deadlines, so does the true one.  The row after
    the cut rises, so it cancels none of them.
    """
    def run(batches):
        part, found = None, []
        for pdf in batches:
            cols = zip(pdf["id"].tolist(), pdf["segment"].tolist(), pdf["ts"].tolist(),
                       pdf["vc"].tolist(), pdf["prev_vc"].tolist())
            for id_, segment, t, v, prev in cols:
                if (id_, segment) != part:
                    part, before, past, done = (id_, segment), t, t + delay, False
                    fewest, most = RisingEach(delay), RisingEach(delay)
                    fewest.last = None if prev is None or prev != prev else int(prev)
                if done:
                    continue
                if before > past and t > before and v > prev and fewest.pending == most.pending:
                    found.append((id_, t, " ".join(map(str, most.pending))))
                    done = True
                    continue
                if before <= past:
                    most.last = None
                fewest.feed(t, v)
                most.feed(t, v)
                before = t
        yield pd.DataFrame(found, columns=["cut_id", "cut_ts", "due"])
    return run


def _with_cuts(rows: DataFrame, delay: int) -> DataFrame:
    """``rows`` of a chained scan with ``due``, the pending deadlines, on those that begin a chunk without a gap."""
    part = Window.partitionBy(KEY, SEG)
    unbroken = (rows.withColumn("_pauses", F.max("_gap").over(part)).where(~F.col("_pauses"))
                    .sortWithinPartitions(KEY, SEG, "ts", "seq")
                    .select("id", F.col(SEG).alias("segment"), "ts", "vc", "prev_vc"))
    # At most one row per sensor and segment.
    cuts = F.broadcast(cut_lineage(unbroken.mapInPandas(_cut_finder(delay), CUT_SCHEMA)))
    first_at_its_time = F.col("ts") > F.col("prev_ts")
    return rows.join(cuts, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("ts") == F.col("cut_ts"))
                     & first_at_its_time, "left").drop("cut_id", "cut_ts")


EACH_SCHEMA = "id string, chunk long, fresh_entry boolean, alert_ts long, exit_fresh boolean, exit_carry boolean"


def _two_entry_runner(delay: int):
    """mapInPandas body for the timer-per-rise policy: every chunk run from both entering states.

    Emits the alerts of each entering state (``fresh_entry`` true / false)
    and one summary row per chunk (``alert_ts`` null) telling, for each
    entering state, whether the chunk ends with a firing (next chunk fresh).
    A chunk that begins without a gap has one entering state, with deadlines
    pending (``due``); the chunk before it has their alerts.
    """
    def run(batches):
        key, machines, own, out = None, None, 0, []

        def close():
            if machines is None:
                return
            exits = []
            for fresh, m in zip((True, False), machines):
                fired = m.finish()
                out.extend((key[0], key[1], fresh, d, None, None) for d in fired if d >= own)
                exits.append(bool(fired))
            out.append((key[0], key[1], None, None, exits[0], exits[1]))

        for pdf in batches:
            cols = zip(pdf["id"].tolist(), pdf["chunk"].tolist(), pdf["ts"].tolist(),
                       pdf["vc"].tolist(), pdf["prev_vc"].tolist(), pdf["due"].tolist())
            for id_, chunk, t, v, prev, due in cols:
                if (id_, chunk) != key:
                    close()
                    key, own = (id_, chunk), int(t) + delay
                    machines = (RisingEach(delay), RisingEach(delay))
                    machines[1].last = None if prev is None or prev != prev else int(prev)
                    if isinstance(due, str):
                        machines[0].last = machines[1].last
                        for m in machines:
                            m.pending = set(map(int, due.split()))
                for fresh, m in zip((True, False), machines):
                    out.extend((id_, chunk, fresh, d, None, None) for d in m.feed(int(t), int(v)) if d >= own)
            if len(out) >= 10_000:
                yield _each_frame(out)
                out = []
        close()
        if out:
            yield _each_frame(out)
    return run


def _each_frame(rows: list) -> pd.DataFrame:
    cols = list(zip(*rows))
    return pd.DataFrame({
        "id": pd.Series(cols[0], dtype="object"),
        "chunk": pd.Series(cols[1], dtype="int64"),
        "fresh_entry": pd.Series(cols[2], dtype="object"),
        "alert_ts": pd.Series(cols[3], dtype="Int64"),
        "exit_fresh": pd.Series(cols[4], dtype="object"),
        "exit_carry": pd.Series(cols[5], dtype="object"),
    })


def _entering_states(summary: DataFrame, segments: int | None) -> DataFrame:
    """Entering state (fresh or not) of every chunk from its predecessors' effects.

    A chunk maps its entering state to the next chunk's: fresh -> exit_fresh,
    carry -> exit_carry (true = fresh).  Equal exits make the effect a
    constant; otherwise it is the identity or a swap.  The entering state of
    chunk k is the last constant before k, flipped once per swap after it
    (the key's first chunk enters fresh).
    """
    const = F.when(F.col("exit_fresh") == F.col("exit_carry"), F.col("exit_fresh"))
    swap = ((F.col("exit_fresh") != F.col("exit_carry")) & ~F.col("exit_fresh")).cast("long")
    counted = (Scan(summary.withColumn("_swap", swap).withColumn("_const", const), ["id"], ["chunk"], segments)
               .sum("_swaps_before", F.col("_swap"), inclusive=False).build(chain=True)
               .withColumn("_swaps_before", F.coalesce(F.col("_swaps_before"), F.lit(0))))
    marked = (Scan(counted, ["id"], ["chunk"], segments)
              .last_present("_last_const", F.when(F.col("_const").isNotNull(),
                                                  F.struct(F.col("_const").alias("v"),
                                                           F.col("_swaps_before").alias("s"))),
                            inclusive=False)
              .build())
    # Swaps strictly between the last constant (exclusive) and this chunk.
    base = F.coalesce(F.col("_last_const.v"), F.lit(True))
    after = F.when(F.col("_last_const").isNull(), F.col("_swaps_before")) \
             .otherwise(F.col("_swaps_before") - F.col("_last_const.s"))
    fresh = F.when(after % 2 == 0, base).otherwise(~base)
    return marked.select("id", "chunk", fresh.alias("enters_fresh"))


def _alerts_frame(ids: list, times: list) -> pd.DataFrame:
    return pd.DataFrame({"id": pd.Series(ids, dtype="object"), "alert_ts": pd.Series(times, dtype="int64")})


def _dealt(numbered: DataFrame, chunk: Column, rows: int, *more: str) -> DataFrame:
    """Every chunk in one task, its rows in order."""
    chunked = numbered.select("id", "ts", "vc", "seq", "prev_vc", chunk.alias("chunk"), *more)
    return spread(chunked, rows, "id", "chunk").sortWithinPartitions("id", "chunk", "ts", "seq")


def rising_alerts(readings: DataFrame, policy: str = "single", delay: int = 5000,
                  key: str = "id", time_col: str = "ts", value: str = "vc", seq: str = "seq",
                  segments: int | None = None) -> DataFrame:
    """Alerts (key, alert_ts) of the rising-level detector; see the module doc."""
    ship_package(readings.sparkSession)
    rows = (readings.where(F.col(value).isNotNull())
                    .select(F.col(key).alias("id"), F.col(time_col).alias("ts"),
                            F.col(value).alias("vc"), F.col(seq).alias("seq")))
    order = ["ts", "seq"]
    step1 = (Scan(rows, ["id"], order, segments)
             .prev("_p", F.struct(F.col("ts").alias("ts"), F.col("vc").alias("vc"))).build(chain=True))
    rising = F.col("_p").isNull() | (F.col("vc") > F.col("_p.vc"))
    gap = F.col("_p").isNotNull() & ((F.col("ts") - F.col("_p.ts")) > delay)
    step1 = (step1.withColumn("_rise", rising).withColumn("_gap", gap)
                  .withColumn("prev_vc", F.col("_p.vc")).withColumn("prev_ts", F.col("_p.ts")).drop("_p"))
    if policy == "single":
        step2 = (Scan(step1, ["id"], order, segments)
                 .sum("_after_fall", (~F.col("_rise")).cast("long"), inclusive=False)
                 .sum("_gaps", F.col("_gap").cast("long")).build())
        chunk = F.coalesce(F.col("_after_fall"), F.lit(0)) + F.col("_gaps")
    elif policy == "each":
        begins = F.col("_gap") | F.col("due").isNotNull()
        step2 = (Scan(_with_cuts(step1, delay), ["id"], order, segments)
                 .sum("_chunk", begins.cast("long")).build())
        chunked = _dealt(step2, F.col("_chunk"), column_stats(rows, "ts")[0], "due")
        runs = chunked.mapInPandas(_two_entry_runner(delay), EACH_SCHEMA)
        runs = cut_lineage(runs)
        summary = runs.where(F.col("alert_ts").isNull()).select("id", "chunk", "exit_fresh", "exit_carry")
        entering = _entering_states(summary, segments)
        alerts_ = runs.where(F.col("alert_ts").isNotNull()).select("id", "chunk", "fresh_entry", "alert_ts")
        return (spread(alerts_, column_stats(rows, "ts")[0], "id", "chunk").join(entering, ["id", "chunk"])
                       .where(F.col("fresh_entry") == F.col("enters_fresh"))
                       .select("id", "alert_ts"))
    else:
        raise ValueError("policy must be 'single' or 'each'")
    chunked = _dealt(step2, chunk, column_stats(rows, "ts")[0])
    return chunked.mapInPandas(_chunk_runner(policy, delay), ALERT_SCHEMA)
