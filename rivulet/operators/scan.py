"""Order-dependent scans that stay parallel on hot keys and on global order.

A running aggregate ``over (partition by key order by seq)`` puts every row of
a key into one task, and an unkeyed one puts the whole table into one task.
When one key holds a third of all rows that task holds a third of the data.

``Scan`` cuts each key's rows into *segments*: ranges of the leading order
column between approximate quantiles, the same ranges for every key.  It then

1. aggregates every (key, segment) into one small row (partial aggregation,
   so hot keys are combined map-side before the shuffle),
2. runs the prefix over those small rows per key (a key has at most
   ``segments`` of them),
3. joins the carried values back on (key, segment), and
4. finishes with a window partitioned by (key, segment), so each task sees one
   segment of one key.

The plan is the same at every size; only the number of segments follows the row
count, by ``spark.rivulet.scan.rowsPerSegment`` (default 500,000) and without
an upper limit.  So does the number of tasks that sort the rows (``spread``): what
one task holds in memory does not grow with the table.  Passing ``segments=`` overrides it.  ``segments=1`` is a plain
window without steps 1-3, for keys that never have many rows (an order, a payment).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import cut_lineage, int_conf

SEG = "_seg"
KEY = "_key"        # all keys as one struct: it is never null, so rows with a null key are joined like others
ROWS_PER_SEGMENT_KEY = "spark.rivulet.scan.rowsPerSegment"
LEAST_SEGMENTS = 4
ROWS_PER_TASK_KEY = "spark.rivulet.scan.rowsPerTask"
FEW_TASKS = 8


_STATS: dict[tuple[int, str], tuple[int, int, int]] = {}


def column_stats(df: DataFrame, lead_col: str) -> tuple[int, int, int]:
    """(rows, low, high) of ``lead_col``: one aggregate over one column.

    Remembered per (plan, column), so several scans over the same input (or
    inputs that differ only in added columns) read the column once.
    """
    key = (df.select(lead_col).semanticHash(), lead_col)
    if key not in _STATS:
        row = df.agg(F.count(F.lit(1)).alias("n"), F.min(lead_col).alias("lo"),
                     F.max(lead_col).alias("hi")).first()
        if row is None or row["n"] == 0 or row["lo"] is None:
            _STATS[key] = (0, 0, 0)
        else:
            _STATS[key] = (int(row["n"]), int(row["lo"]), int(row["hi"]))
    return _STATS[key]


def choose_segments(df: DataFrame, lead_col: str) -> tuple[int, int, int]:
    """(segments, low, high) for ``lead_col`` from the row count and the settings."""
    spark = df.sparkSession
    per_segment = max(1, int_conf(spark, ROWS_PER_SEGMENT_KEY, 500_000))
    n, lo, hi = column_stats(df, lead_col)
    if n == 0:
        return 1, 0, 0
    return max(LEAST_SEGMENTS, -(-n // per_segment)), lo, hi


def spread(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """``df`` dealt by the columns ``by`` to as many tasks as its number of rows asks for.

    Left to itself, Spark merges shuffled partitions by their compressed size,
    and then one task sorts millions of rows.  Small tables are left to it.
    """
    spark = df.sparkSession
    tasks = -(-rows // max(1, int_conf(spark, ROWS_PER_TASK_KEY, 250_000)))
    if tasks <= FEW_TASKS:
        return df.repartition(*by)
    # Fewer than the session's own number would be dealt again for a join.
    return df.repartition(max(tasks, int_conf(spark, "spark.sql.shuffle.partitions", 200)), *by)


_SPLITS: dict[tuple[int, str, int], list[float]] = {}


def segment_plan(df: DataFrame, lead_col: str, segments: int | None = None) -> tuple[int, list[float]]:
    """(segments, split points) for ``lead_col``.

    Split points are approximate quantiles, so each segment holds about the
    same number of rows wherever rows are dense: a key that arrives in a
    burst dominates the density there and is split by it.  At most
    ``segments - 1`` numbers come back to the driver.
    """
    chosen, lo, hi = choose_segments(df, lead_col)
    n = max(1, chosen if segments is None else segments)
    if n <= 1 or hi <= lo:
        return 1, []
    key = (df.select(lead_col).semanticHash(), lead_col, n)
    if key not in _SPLITS:
        probs = [i / n for i in range(1, n)]
        cuts = df.approxQuantile(lead_col, probs, 1.0 / (4 * n))
        _SPLITS[key] = sorted(set(float(c) for c in cuts if c is not None))
    return n, _SPLITS[key]


def with_segments(df: DataFrame, lead_col: str, segments: int | None = None,
                  plan: tuple[int, list[float]] | None = None) -> tuple[DataFrame, int]:
    """Add the segment number ``_seg``: the quantile range of ``lead_col`` holding the row.

    The mapping is monotone in ``lead_col`` (a binary search over the split
    points in Spark's ``Bucketizer``), so segments keep the row order.
    """
    if plan is None:
        plan = (1, []) if segments is not None and segments <= 1 else segment_plan(df, lead_col, segments)
    n, cuts = plan
    if n <= 1 or not cuts:
        return df.withColumn(SEG, F.lit(0)), 1
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf"), *cuts, float("inf")]
    keyed = df.withColumn("_seg_key", F.col(lead_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_seg_key", outputCol="_seg_d",
                          handleInvalid="keep").transform(keyed)
    return (bucketed.withColumn(SEG, F.coalesce(F.col("_seg_d").cast("int"), F.lit(-1))).drop("_seg_key", "_seg_d"),
            len(splits) - 1)


@dataclass
class _Spec:
    name: str
    kind: str
    expr: Column | None
    inclusive: bool = True
    peers: bool = False


@dataclass
class Scan:
    """Collects running computations over ``keys`` in ``order``; ``build()`` adds them.

    ``order[0]`` must be numeric: it drives the segments.  Rows with equal
    ``order`` values are not ordered further, so callers pass a unique tail
    such as ``seq``, or ask for a sum that such rows share.
    """

    df: DataFrame
    keys: list[str]
    order: list[str]
    segments: int | None = None
    specs: list[_Spec] = field(default_factory=list)

    # -- requests ---------------------------------------------------------
    def sum(self, name: str, expr: Column, inclusive: bool = True, peers: bool = False) -> "Scan":
        """Running sum; with ``peers`` it includes all rows that are equal in ``order``, so they share one value."""
        self.specs.append(_Spec(name, "sum", expr, inclusive, peers))
        return self

    def count(self, name: str, inclusive: bool = True) -> "Scan":
        """Row number within the key (1-based when inclusive)."""
        self.specs.append(_Spec(name, "count", F.lit(1), inclusive))
        return self

    def max(self, name: str, expr: Column, inclusive: bool = True) -> "Scan":
        """Running maximum; structs compare field by field."""
        self.specs.append(_Spec(name, "max", expr, inclusive))
        return self

    def min(self, name: str, expr: Column, inclusive: bool = True) -> "Scan":
        self.specs.append(_Spec(name, "min", expr, inclusive))
        return self

    def prev(self, name: str, expr: Column) -> "Scan":
        """Value of ``expr`` on the key's previous row (null on its first)."""
        self.specs.append(_Spec(name, "prev", expr))
        return self

    def next(self, name: str, expr: Column) -> "Scan":
        """Value of ``expr`` on the key's next row (null on its last)."""
        self.specs.append(_Spec(name, "next", expr))
        return self

    def first(self, name: str, expr: Column) -> "Scan":
        """Value of ``expr`` on the key's first row."""
        self.specs.append(_Spec(name, "first", expr))
        return self

    def last_present(self, name: str, expr: Column, inclusive: bool = True) -> "Scan":
        """Latest non-null value of ``expr`` at or before (or strictly before) the row."""
        self.specs.append(_Spec(name, "last", expr, inclusive))
        return self

    def top3(self, name: str, expr: Column) -> "Scan":
        """Three largest non-null values so far, descending, duplicates kept."""
        self.specs.append(_Spec(name, "top3", expr))
        return self

    # -- evaluation -------------------------------------------------------
    def build(self, chain: bool = False) -> DataFrame:
        """The input with the requested columns.

        With ``chain`` its rows keep their segment, for another scan over the
        same keys and order: that one needs no statistics and uses the
        partitioning that is there, so the rows are shuffled once for both.
        """
        source = self.df
        single = self.segments is not None and self.segments <= 1
        rows = 0
        if SEG in source.columns:
            df, n = source, 1 if single else 2
        else:
            plan = (1, []) if single else segment_plan(source, self.order[0], self.segments)
            if plan[0] > 1 and _computed(source):
                # Split into segments, the input is read twice more (per-segment
                # summary and main pass); save a computed input once instead of
                # recomputing its whole lineage each time.
                source = cut_lineage(source)
            df, n = with_segments(source, self.order[0], plan=plan)
            if self.keys:
                df = df.withColumn(KEY, F.struct(*self.keys))
            rows = column_stats(self.df, self.order[0])[0] if n > 1 else 0
        local = Window.partitionBy(*self._group()).orderBy(*self.order)
        if n > 1:
            df = self._join_carries(df, rows)
        out = df
        for i, spec in enumerate(self.specs):
            if spec.kind == "top3":
                carry = F.col(f"_carry_{i}") if n > 1 else None
                out = _with_running_top3(out, spec.name, spec.expr, local, carry)
            else:
                out = out.withColumn(spec.name, self._local(spec, local, n > 1))
        if self.keys:
            # Above the shuffle the keys come from the struct, so that rows carry them once.
            out = out.withColumns({k: F.col(KEY)[k] for k in self.keys})
        drop = [KEY, SEG] * (not chain) + [c for c in out.columns if c.startswith("_carry_")]
        return out.drop(*drop)

    def _group(self) -> list[str]:
        return [KEY, SEG] if self.keys else [SEG]

    def _order_struct(self) -> Column:
        return F.struct(*[F.col(c) for c in self.order])

    def _join_carries(self, df: DataFrame, rows: int) -> DataFrame:
        group = self._group()
        aggs: list[Column] = []
        for i, s in enumerate(self.specs):
            tag = f"_p{i}"
            if s.kind in ("sum", "count"):
                aggs.append(F.sum(s.expr).alias(tag))
            elif s.kind == "max":
                aggs.append(F.max(s.expr).alias(tag))
            elif s.kind == "min":
                aggs.append(F.min(s.expr).alias(tag))
            elif s.kind == "prev":
                aggs.append(F.max_by(F.struct(s.expr.alias("v")), self._order_struct()).alias(tag))
            elif s.kind in ("next", "first"):
                aggs.append(F.min_by(F.struct(s.expr.alias("v")), self._order_struct()).alias(tag))
            elif s.kind == "last":
                present = F.when(s.expr.isNotNull(), self._order_struct())
                aggs.append(F.max_by(F.struct(s.expr.alias("v")), present).alias(tag))
        # One summary row per non-empty (key, segment).
        parts = df.groupBy(*group).agg(*aggs) if aggs else df.select(*group).distinct()
        for i, s in enumerate(self.specs):
            if s.kind == "top3":
                # Top three per segment come from a group limit, not an aggregate.
                parts = parts.join(self._segment_top3(df, s, f"_p{i}"), group, "left")
        pw = Window.partitionBy(*group[:-1]).orderBy(SEG)
        before = pw.rowsBetween(Window.unboundedPreceding, -1)
        carries: list[Column] = []
        for i, s in enumerate(self.specs):
            tag, out = f"_p{i}", f"_carry_{i}"
            if s.kind in ("sum", "count"):
                carries.append(F.sum(tag).over(before).alias(out))
            elif s.kind == "max":
                carries.append(F.max(tag).over(before).alias(out))
            elif s.kind == "min":
                carries.append(F.min(tag).over(before).alias(out))
            elif s.kind == "prev":
                carries.append(F.lag(tag).over(pw).alias(out))
            elif s.kind == "next":
                carries.append(F.lead(tag).over(pw).alias(out))
            elif s.kind == "first":
                carries.append(F.first(tag).over(pw.rowsBetween(Window.unboundedPreceding, 0)).alias(out))
            elif s.kind == "last":
                carries.append(F.last(F.when(F.col(tag + ".v").isNotNull(), F.col(tag)),
                                      ignorenulls=True).over(before).alias(out))
            elif s.kind == "top3":
                # At most three values per earlier segment of the key.
                carries.append(_top3_of(F.flatten(F.collect_list(tag).over(before))).alias(out))
        carried = parts.select(*group, *carries)
        if not self.keys:
            # One row per non-empty segment: bounded by the segment count.
            carried = F.broadcast(carried)
        return (spread(df, rows, *group) if rows else df).join(carried, group, "left")

    def _segment_top3(self, df: DataFrame, s: _Spec, tag: str) -> DataFrame:
        group = self._group()
        w = Window.partitionBy(*group).orderBy(F.col("_v").desc())
        # row_number <= 3 is planned as a per-partition group limit before the shuffle.
        top = (df.where(s.expr.isNotNull())
                 .select(*group, s.expr.alias("_v"))
                 .withColumn("_r", F.row_number().over(w))
                 .where("_r <= 3"))
        return top.groupBy(*group).agg(
            F.sort_array(F.collect_list("_v"), asc=False).alias(tag))

    def _local(self, s: _Spec, local: Window, carried: bool) -> Column:
        run = local.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        if s.peers:
            run = local.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        carry = F.col(f"_carry_{self.specs.index(s)}") if carried else None
        if s.kind in ("sum", "count"):
            mine = F.sum(s.expr).over(run)
            if s.kind == "count":
                mine = F.coalesce(mine, F.lit(0)).cast("long")
            if carry is None:
                return mine
            return F.coalesce(carry + mine, carry, mine)
        if s.kind == "max":
            mine = F.max(s.expr).over(run)
            return mine if carry is None else F.greatest(carry, mine)
        if s.kind == "min":
            mine = F.min(s.expr).over(run)
            return mine if carry is None else F.least(carry, mine)
        if s.kind == "prev":
            mine = F.lag(s.expr).over(local)
            if carry is None:
                return mine
            is_first = F.row_number().over(local) == 1
            return F.when(is_first, carry["v"]).otherwise(mine)
        if s.kind == "next":
            mine = F.lead(s.expr).over(local)
            if carry is None:
                return mine
            is_last = F.lead(F.lit(1)).over(local).isNull()
            return F.when(is_last, carry["v"]).otherwise(mine)
        if s.kind == "first":
            mine = F.first(s.expr).over(local.rowsBetween(Window.unboundedPreceding, 0))
            return mine if carry is None else carry["v"]
        if s.kind == "last":
            mine = F.last(s.expr, ignorenulls=True).over(run)
            return mine if carry is None else F.coalesce(mine, carry["v"])
        raise ValueError(s.kind)


_COMPUTED = ("Window", "Aggregate", "Join", "MapInPandas", "Expand", "Generate", "Union")


def _computed(df: DataFrame) -> bool:
    """True when the optimized plan does more than scan, filter and project.

    Sessions without JVM access (Spark Connect) cannot show the plan here;
    their inputs are treated as computed and saved once.
    """
    jdf = getattr(df, "_jdf", None)
    if jdf is None:
        return True
    plan = jdf.queryExecution().optimizedPlan().toString()
    return any(node in plan for node in _COMPUTED)


def _top3_of(arr: Column) -> Column:
    """The three largest elements of an array, descending (nulls dropped)."""
    return F.slice(F.sort_array(F.filter(arr, lambda x: x.isNotNull()), asc=False), 1, 3)


def _merge_top3(carry: Column, mine: Column) -> Column:
    return F.when(carry.isNull(), mine).otherwise(_top3_of(F.concat(carry, mine)))


def _with_running_top3(df: DataFrame, name: str, expr: Column, local: Window,
                       carry: Column | None) -> DataFrame:
    """Running top three by stacked running maxima.

    m1 is the running maximum.  The j-th largest value of a prefix equals the
    running maximum of least(v, (j-1)-th largest of the rows strictly before),
    so each level needs only the level above, one row back.  Spark's ``least``
    skips nulls, so it is guarded to stay null until the level above exists.
    All levels share one partitioning and ordering: no extra shuffle or sort.
    """
    run = local.rowsBetween(Window.unboundedPreceding, 0)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    t = f"_t_{name}"
    df = (df.withColumn(t + "v", expr)
            .withColumn(t + "m1", F.max(t + "v").over(run))
            .withColumn(t + "p1", F.max(t + "v").over(before)))
    for level in (2, 3):
        above = F.col(f"{t}p{level - 1}")
        v = F.col(t + "v")
        step = F.when(above.isNotNull() & v.isNotNull(), F.least(v, above))
        df = df.withColumn(f"{t}s{level}", step).withColumn(f"{t}m{level}", F.max(f"{t}s{level}").over(run))
        if level == 2:
            df = df.withColumn(f"{t}p2", F.max(f"{t}s2").over(before))
    mine = F.filter(F.array(F.col(t + "m1"), F.col(t + "m2"), F.col(t + "m3")), lambda x: x.isNotNull())
    result = mine if carry is None else _merge_top3(carry, mine)
    helpers = [c for c in df.columns if c.startswith(t)]
    return df.withColumn(name, result).drop(*helpers)
