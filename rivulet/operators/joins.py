"""Two-stream joins: consume-once reconciliation and the latest-control as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import Scan


def reconcile(left: DataFrame, right: DataFrame, key: str, seq: str = "seq",
              left_name: str = "order", right_name: str = "receipt",
              segments: int | None = None) -> DataFrame:
    """Consume-once matching of two streams on ``key``, whichever side comes first.

    Per key, in ``seq`` order, each side keeps at most one waiting row.  A row
    matches the other side's waiting row and both are consumed; otherwise it
    becomes its side's waiting row and replaces an earlier one.

    The state machine reduces to runs: a new run starts whenever a row has the
    same side as the row before it (the earlier one was replaced or matched),
    and inside a run the sides alternate, so the run's 1st row waits, the 2nd
    matches it, the 3rd waits, and so on.  A row *opens* a pair exactly when
    its side equals the side of its run's first row.

    Returns every eligible row with: side, ``seq``, key, ``partner`` (struct of
    the other row for a closing row), and status in ('opened', 'closed',
    'waiting', 'replaced').  'opened' rows were matched by the next row.
    """
    both = (left.withColumn("_side", F.lit(left_name))
                .unionByName(right.withColumn("_side", F.lit(right_name)), allowMissingColumns=True))
    row = F.struct(*[F.col(c).alias(c) for c in both.columns])
    step1 = (Scan(both, [key], [seq], segments)
             .prev("_prev", row)
             .next("_next_side", F.struct(F.col("_side").alias("s")))
             .build())
    new_run = F.col("_prev").isNull() | (F.col("_prev._side") == F.col("_side"))
    step1 = step1.withColumn("_new_run", new_run)
    step2 = (Scan(step1, [key], [seq], segments)
             .last_present("_run_side", F.when(F.col("_new_run"), F.col("_side")))
             .build())
    opener = F.col("_side") == F.col("_run_side")
    run_ends = F.col("_next_side").isNull() | (F.col("_next_side.s") == F.col("_side"))
    status = (F.when(~opener, F.lit("closed"))
               .when(~run_ends, F.lit("opened"))
               .when(F.col("_next_side").isNull(), F.lit("waiting"))
               .otherwise(F.lit("replaced")))
    return (step2.withColumn("status", status)
                 .withColumn("partner", F.when(~opener, F.col("_prev")))
                 .withColumnRenamed("_side", "side")
                 .drop("_prev", "_next_side", "_new_run", "_run_side"))


def label_by_latest_control(data: DataFrame, controls: DataFrame, seq: str, value: str,
                            out: str = "switch", segments: int | None = None) -> DataFrame:
    """Attach to each data row the latest control ``value`` with a smaller ``seq``.

    Controls are unkeyed and apply to every data row that arrives after them.
    The two streams are merged on their shared arrival clock and the latest
    control is carried forward with a global running "last present" value,
    which ``Scan`` computes segment by segment - no assumption on how many
    control messages there are.  Adds ``out`` (null when no control yet) and
    ``has_control``.
    """
    ctl_type = f"struct<v:{controls.schema[value].dataType.simpleString()}>"
    tagged_data = (data.withColumn("_ctl", F.lit(None).cast(ctl_type))
                       .withColumn("_order", F.lit(0)))
    ctl_rows = controls.select(F.col(seq), F.struct(F.col(value).alias("v")).alias("_ctl"),
                               F.lit(1).alias("_order"))
    merged = tagged_data.unionByName(ctl_rows, allowMissingColumns=True)
    # At equal seq a control sorts after the data row, so only strictly
    # earlier controls apply.
    carried = (Scan(merged, [], [seq, "_order"], segments)
               .last_present("_switch", F.col("_ctl")).build()
               .where(F.col("_order") == 0))
    return (carried.withColumn("has_control", F.col("_switch").isNotNull())
                   .withColumn(out, F.col("_switch.v"))
                   .drop("_ctl", "_order", "_switch"))
