"""Keyed streams whose state lives in Spark's state store and outlasts a stop.

``InArrivalOrder`` carries one small state per key through the key's rows as
they arrive, many keys at a time.  ``InEventOrder`` first holds rows back until
no earlier one can come, and wakes up at deadlines that later rows may cancel.
A key's new rows of one micro-batch are sorted in memory, so the source's limit
per trigger bounds them; everything older is in the state store.  Where one key may have a large
part of all rows, as a busy sensor has, rows come and go as frames: they are held
as columns, and results leave in portions.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from types import ModuleType

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rivulet.session import ship_package


class InArrivalOrder(StatefulProcessor):
    """Calls ``step(kept, key, row)`` for a key's rows by ``seq``; it returns the new state and the rows to emit.

    Keys are dealt to ``SHARES`` groups, and one call serves all new rows of a
    group: with few rows per key, a call for each key would take longer than its
    rows.  Every key has an entry of its own in the group's map, so that only the
    states of keys with new rows are read and written, however many there are.

    Rows hold the key, ``seq`` and what ``step`` needs.  It gets them from ``seq``
    on, by position: looking up the fields by name would take most of the time.
    """

    STATE: str
    SHARES = 4096

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getMapState("kept", "key string", self.STATE)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new = defaultdict(list)
        for who, *row, _ in rows:      # the last field is the group
            new[who].append(tuple(row))
        for who, arrived in new.items():
            saved = self.kept.getValue((who,))
            before = kept = None if saved is None else tuple(saved)
            for row in sorted(arrived, key=itemgetter(0)):
                kept, out = self.step(kept, who, row)
                yield from out
            if kept is None and before is not None:
                self.kept.removeKey((who,))
            elif kept != before:
                self.kept.updateValue((who,), kept)

    def close(self) -> None:
        pass


class FramesInArrivalOrder(StatefulProcessor):
    """Calls ``step(kept, row)`` for a key's rows by ``seq``, with the rows in frames, for keys with very many.

    Their columns hold no nulls.
    """

    STATE: str
    OUTPUT: str
    AT_ONCE = 10_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getValueState("kept", self.STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        saved = self.kept.get()
        before = kept = None if saved is None else tuple(saved)
        held = []
        for frame in rows:
            # The first column is the key, the same in all rows: only the others are held.
            name = frame.columns[0]
            held.append(frame.drop(columns=name))
        new = pd.concat(held, ignore_index=True)
        del held
        order = new["seq"].to_numpy().argsort(kind="stable")
        names = [field.split()[0] for field in self.OUTPUT.split(",")]
        for start in range(0, len(order), self.AT_ONCE):
            found = []
            portion = new.take(order[start:start + self.AT_ONCE]).assign(**{name: key[0]})
            for row in portion.itertuples(index=False):
                kept, out = self.step(kept, row)
                found += out
            if found:
                yield pd.DataFrame(found, columns=names)
        if kept != before:
            self.kept.update(kept)

    def close(self) -> None:
        pass


class MatchOnce(InArrivalOrder):
    """A payment and a receipt of one transaction, each used once; the latest unmatched row waits."""

    STATE = "seq long, side string, order_id long, pay_channel string, event_time long"
    OUTPUT = ("tx_id string, order_id long, order_seq long, order_time long, receipt_seq long, "
              "pay_channel string, receipt_time long")

    def step(self, kept, tx_id, row):
        if kept is None or kept[1] == row[1]:
            return row, []
        order, receipt = (kept, row) if row[1] == "receipt" else (row, kept)
        return None, [Row(tx_id=tx_id, order_id=order[2], order_seq=order[0], order_time=order[4],
                          receipt_seq=receipt[0], pay_channel=receipt[3], receipt_time=receipt[4])]


class LevelJumps(FramesInArrivalOrder):
    """Readings that differ from the sensor's previous level by more than ``threshold``."""

    STATE = "vc int"
    OUTPUT = "seq long, id string, ts long, vc int, previous int"

    def __init__(self, threshold: int):
        self.threshold = threshold

    def step(self, kept, row):
        previous = 0 if kept is None else kept[0]
        jumped = abs(row.vc - previous) > self.threshold
        return (row.vc,), [Row(seq=row.seq, id=row.id, ts=row.ts, vc=row.vc, previous=previous)] * jumped


class RetractingSum(FramesInArrivalOrder):
    """Changes of a key's total: the old one is retracted, the new one added."""

    STATE = "total long"
    OUTPUT = "id string, seq long, step int, is_add boolean, vc_sum long"

    def step(self, kept, row):
        total = row.vc + (0 if kept is None else kept[0])
        if kept == (total,):
            return kept, []
        old = [] if kept is None else [Row(id=row.id, seq=row.seq, step=1, is_add=False, vc_sum=kept[0])]
        return (total,), [*old, Row(id=row.id, seq=row.seq, step=len(old) + 1, is_add=True, vc_sum=total)]


class RecentCounts(FramesInArrivalOrder):
    """After every ``slide`` rows of a line, the sum over its last ``size`` rows, each counting one."""

    STATE = "seen long, latest array<int>"
    OUTPUT = "line string, emission_no long, last_seq long, total long"

    def __init__(self, size: int, slide: int):
        self.size, self.slide = size, slide

    def step(self, kept, row):
        seen, latest = (0, []) if kept is None else kept
        seen, latest = seen + 1, [*latest, 1][-self.size:]
        out = [Row(line=row.line, emission_no=seen // self.slide, last_seq=row.seq, total=sum(latest))]
        return (seen, latest), out if seen % self.slide == 0 else []


class WallClockNotices(StatefulProcessor):
    """Every row with the wall-clock time it was processed at, and a notice ``delay_ms`` later.

    Rows of a key that are processed at the same millisecond share a notice.
    They come and go as frames, one at a time, however many a key has.
    """

    OUTPUT = "kind string, seq long, id string, at_ms long"

    def __init__(self, delay_ms: int):
        self.delay = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        self.handle.registerTimer(now + self.delay)
        for frame in rows:
            yield pd.DataFrame({"kind": "row", "seq": frame["seq"], "id": key[0], "at_ms": now})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"kind": ["notice"], "seq": pd.array([None], "Int64"), "id": [key[0]],
                            "at_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


class FirstVisits(StatefulProcessor):
    """Every page view, flagged if it is its user's first; of a user's rows only one is held at a time."""

    OUTPUT = "seq long, user_id long, is_first int"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seq long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known, first = self.seen.get() is not None, None
        for row in rows:
            seq = row.seq
            if not known:
                if first is None:
                    first = seq
                    continue
                first, seq = min(first, seq), max(first, seq)
            yield Row(seq=seq, user_id=key[0], is_first=0)
        if first is not None:
            self.seen.update((first,))
            yield Row(seq=first, user_id=key[0], is_first=1)

    def close(self) -> None:
        pass


class FirstOfEachLevel(StatefulProcessor):
    """The first reading of every level of a sensor, by a map of the levels seen.

    An entry holds the levels of one range, so a micro-batch reads and writes few.
    """

    OUTPUT = "id string, vc int, seq long, ts long"
    RANGE = 1024

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("levels", "range int", "levels array<int>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        first: dict[int, dict[int, Row]] = defaultdict(dict)
        for row in rows:
            levels = first[row.vc // self.RANGE]
            if row.vc not in levels or row.seq < levels[row.vc].seq:
                levels[row.vc] = row
        for place, levels in first.items():
            seen = set(self.seen.getValue((place,))[0]) if self.seen.containsKey((place,)) else set()
            new = levels.keys() - seen
            if new:
                self.seen.updateValue((place,), (sorted(seen | new),))
            yield from (Row(id=r.id, vc=level, seq=r.seq, ts=r.ts) for level, r in levels.items() if level in new)

    def close(self) -> None:
        pass


class InEventOrder(StatefulProcessor):
    """Calls ``step`` for a key's rows by ``time`` (ms) and ``seq``, and ``due`` for deadlines without a later row.

    Keys are dealt to ``SHARES`` groups, and one state serves all keys of a
    group: a stream of very many keys with few rows each would else spend its
    time on reading and writing their states.

    Rows wait in a map by the hour of their time, in parts as they came.  A timer
    goes off once the watermark has passed the earliest; just the hours with rows
    that are due are then read, one after another.  ``step(kept, time, row)`` and
    ``due(kept, until)`` return the key's new state and the rows to emit;
    ``deadlines(kept)`` are the times at which ``due`` has something to do.  A
    deadline that a row has cancelled does nothing.  The first column of ``OUTPUT``
    is the key, as a string: in frames, numbers beside nulls would not stay exact.
    """

    ROW: str
    STATE: str
    OUTPUT: str
    SHARES = 256
    HOUR = 3_600_000
    AT_ONCE = 10_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        fields = [field.split() for field in self.OUTPUT.split(",")]
        columns = [["time", "long"], fields[0], *(field.strip().split(":") for field in self.ROW.split(","))]
        self.names = [name for name, _ in columns]
        self.waiting = handle.getMapState("waiting", "hour long, part long",
                                          ", ".join(f"{name} array<{kind}>" for name, kind in columns))
        self.parts = handle.getValueState("parts", "n long")
        self.kept = handle.getValueState("kept", f"keys array<{fields[0][1]}>, states array<struct<{self.STATE}>>")
        self.columns = [name for name, _ in fields]

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        part, first = (self.parts.get() or (0,))[0], []
        for frame in rows:
            for hour, added in frame.groupby(frame["time"] // self.HOUR):
                self.waiting.updateValue((int(hour), part), tuple(added[name].tolist() for name in self.names))
            first.append(int(frame["time"].min()))
            part += 1
        self.parts.update((part,))
        self.handle.registerTimer(min(first))
        return iter([])

    def _put(self, place: tuple[int, int], rows: list[tuple]) -> None:
        self.waiting.updateValue(place, tuple(map(list, zip(*rows, strict=True))))

    def _released(self, until: int) -> Iterator[tuple]:
        """Take the rows that are due out of the map, in order, and set a timer for the next one."""
        places = sorted(tuple(place) for place in self.waiting.keys())
        for hour, parts in groupby(places, itemgetter(0)):
            if hour * self.HOUR > until:
                self.handle.registerTimer(hour * self.HOUR)
                return
            released, wake = [], []
            for place in parts:
                rows = list(zip(*self.waiting.getValue(place), strict=True))
                later = [r for r in rows if r[0] > until]
                if not later:
                    self.waiting.removeKey(place)
                elif len(later) < len(rows):
                    self._put(place, later)
                released += [r for r in rows if r[0] <= until] if later else rows
                wake += [r[0] for r in later]
            yield from sorted(released, key=itemgetter(0, 2))
            if wake:
                self.handle.registerTimer(min(wake))
                return

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        until = timerValues.getCurrentWatermarkInMs()
        saved = self.kept.get()
        kept = {} if saved is None else dict(zip(saved[0], map(tuple, saved[1]), strict=True))
        before, found = dict(kept), []
        for time, who, *row in self._released(until):
            kept[who], out = self.step(kept.get(who), time, row)
            found += [(who, *values) for values in out]
            if len(found) >= self.AT_ONCE:
                yield self._frame(found)
                found = []
        wake = []
        for who, state in kept.items():
            ahead = self.deadlines(state)
            if ahead and min(ahead) <= until:
                kept[who], out = self.due(state, until)
                found += [(who, *values) for values in out]
                ahead = self.deadlines(kept[who])
            wake += ahead
        if wake:
            self.handle.registerTimer(min(wake))
        kept = {who: state for who, state in kept.items() if state is not None}
        if kept != before:
            self.kept.update((list(kept), list(kept.values())))
        if found:
            yield self._frame(found)

    def _frame(self, found: list[tuple]) -> pd.DataFrame:
        # As objects, so that whole numbers beside nulls stay exact.
        return pd.DataFrame(found, columns=self.columns, dtype="object")

    def due(self, kept, until: int):
        return kept, []

    def deadlines(self, kept) -> list[int]:
        return []

    def close(self) -> None:
        pass


class OrderOutcomes(InEventOrder):
    """What becomes of each created order: paid by its next event, or timed out without one."""

    ROW = "seq:long, event_type:string, tx_id:string"
    STATE = "seq long, time long"
    OUTPUT = "order_id string, create_seq long, create_ms long, status string, pay_seq long, pay_ms long, tx_id string"

    def __init__(self, within_ms: int):
        self.within = within_ms

    def step(self, kept, time, row):
        seq, event, tx_id = row
        out = []
        if kept is not None and time - kept[1] >= self.within:
            out = [(*kept, "timeout", None, None, None)]
        elif kept is not None and event == "pay":
            out = [(*kept, "paid", seq, time, tx_id)]
        return ((seq, time) if event == "create" else None), out

    def due(self, kept, until):
        if kept is None or kept[1] + self.within > until:
            return kept, []
        return None, [(*kept, "timeout", None, None, None)]

    def deadlines(self, kept):
        return [] if kept is None else [kept[1] + self.within]


class RepeatedFailures(InEventOrder):
    """Two failed logins of a user in a row, less than ``within_ms`` apart."""

    ROW = "seq:long, event_type:string"
    STATE = "seq long, time long"
    OUTPUT = "user_id string, first_seq long, second_seq long, first_ms long, second_ms long"

    def __init__(self, within_ms: int):
        self.within = within_ms

    def step(self, kept, time, row):
        seq, event = row
        if event != "fail":
            return None, []
        pair = kept is not None and time - kept[1] < self.within
        return (seq, time), [(kept[0], seq, kept[1], time)] if pair else []


def processed(rows: DataFrame, key: str, processor: StatefulProcessor, time_mode: str = "None",
              *used: ModuleType) -> DataFrame:
    """What a processor makes of a stream by ``key``; ``used`` are modules of this package that its own one calls."""
    ship_package(rows.sparkSession)
    # Spark also starts the processor beside the driver, where shipped packages are not seen: its code goes along.
    for module in {sys.modules[__name__], sys.modules[type(processor).__module__], *used}:
        cloudpickle.register_pickle_by_value(module)
    if isinstance(processor, (InArrivalOrder, InEventOrder)):
        share = F.pmod(F.xxhash64(key), F.lit(processor.SHARES))
        grouped = rows.withColumn("share", share).withColumn(key, F.col(key).cast("string")).groupBy("share")
    else:
        grouped = rows.groupBy(key)
    if isinstance(processor, (FramesInArrivalOrder, WallClockNotices, InEventOrder)):
        return grouped.transformWithStateInPandas(processor, processor.OUTPUT, "Append", time_mode)
    return grouped.transformWithState(processor, processor.OUTPUT, "Append", time_mode)


def reconciled(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Matches of two streams by transaction id; rows without one are left out."""
    valid = F.col("tx_id").isNotNull() & (F.col("tx_id") != "")
    both = (payments.where(valid).select("tx_id", "seq", F.lit("order").alias("side"), "order_id",
                                         F.lit(None).cast("string").alias("pay_channel"), "event_time")
            .unionByName(receipts.where(valid).select("tx_id", "seq", F.lit("receipt").alias("side"),
                                                      F.lit(None).cast("long").alias("order_id"),
                                                      "pay_channel", "event_time")))
    return processed(both, "tx_id", MatchOnce())


def first_of_each_level(readings: DataFrame) -> DataFrame:
    """The first reading of each level per sensor of a stream of readings."""
    return processed(readings.where("vc is not null").select("id", "vc", "seq", "ts"), "id", FirstOfEachLevel())


def level_jumps(readings: DataFrame, threshold: int = 10) -> DataFrame:
    """Readings of a stream that jump by more than ``threshold`` from the sensor's previous one."""
    return processed(readings.where("vc is not null").select("id", "vc", "seq", "ts"), "id", LevelJumps(threshold))


def sum_changes(readings: DataFrame) -> DataFrame:
    """The retracting changelog of each sensor's total level."""
    return processed(readings.where("vc is not null").select("id", "vc", "seq"), "id", RetractingSum())


def recent_line_counts(lines: DataFrame, size: int = 10, slide: int = 3) -> DataFrame:
    """Sliding count windows of a stream of lines: every ``slide`` rows of a line, how many of its last ``size``."""
    return processed(lines.select("line", "seq"), "line", RecentCounts(size, slide))


def wall_clock_notices(readings: DataFrame, delay_ms: int = 1000) -> DataFrame:
    """Readings of a stream as they are processed, and a notice per sensor ``delay_ms`` later.

    Notices need no further input, but a trigger that keeps running.
    """
    found = processed(readings.select("id", "seq"), "id", WallClockNotices(delay_ms), "ProcessingTime")
    return found.select("kind", "seq", "id", F.timestamp_millis("at_ms").alias("at"))


def flagged_visits(behavior: DataFrame) -> DataFrame:
    """Page views of a stream with ``is_first`` on each user's first; its running sum counts the visitors."""
    return processed(behavior.where("behavior = 'pv'").select("user_id", "seq"), "user_id", FirstVisits())


def _timed(rows: DataFrame, delay: str) -> DataFrame:
    """Rows with their event time in ms and a watermark; ``delay`` must cover the disorder of the stream."""
    return (rows.withColumn("time", F.col("event_time") * 1000).withColumn("at", F.timestamp_seconds("event_time"))
            .drop("event_time").withWatermark("at", delay))


def order_outcomes(orders: DataFrame, within: int = 900, delay: str = "1 hour") -> DataFrame:
    """Orders of a stream that were paid by their next event, and those without one in time (seconds)."""
    rows = _timed(orders.select("order_id", "seq", "event_type", "tx_id", "event_time"), delay)
    found = processed(rows, "order_id", OrderOutcomes(within * 1000), "EventTime")
    create = F.expr("create_ms div 1000")
    return found.select(F.col("order_id").cast("long").alias("order_id"), "create_seq", create.alias("create_time"), "status", "pay_seq",
                        F.expr("pay_ms div 1000").alias("pay_time"), "tx_id",
                        F.when(F.col("status") == "timeout", create + within).alias("timeout_at"))


def login_failures(logins: DataFrame, within: int = 2, delay: str = "1 hour") -> DataFrame:
    """Pairs of adjacent failed logins of a user in a stream, less than ``within`` seconds apart."""
    rows = _timed(logins.select("user_id", "seq", "event_type", "event_time"), delay)
    found = processed(rows, "user_id", RepeatedFailures(within * 1000), "EventTime")
    return found.select(F.col("user_id").cast("long").alias("user_id"), "first_seq", "second_seq", F.expr("first_ms div 1000").alias("first_time"),
                        F.expr("second_ms div 1000").alias("second_time"))
