"""Streams steered by a table of control messages that grows while they run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.joins import label_by_latest_control


def labelled_as_of(read_controls: Callable[[], DataFrame],
                   config: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """For each micro-batch: its rows with the control in force when they arrived, made into a result by ``config``.

    ``read_controls`` reads the control table (``seq``, ``value``) anew, so a
    message counts from the next micro-batch on, for rows with a larger ``seq``.
    Of older messages only the last before the batch is read further.
    """
    def label(batch: DataFrame) -> DataFrame:
        first, last = batch.agg(F.min("seq"), F.max("seq")).first()
        controls = read_controls().select("seq", "value")
        if first is not None:
            before = controls.where(F.col("seq") < first).agg(F.max("seq")).first()[0]
            controls = controls.where(F.col("seq").between(first if before is None else before, last))
        return config(label_by_latest_control(batch, controls, "seq", "value"))

    return label
