"""Write tiny event logs, built by a test, as a table folder the jobs can read."""

from __future__ import annotations

import datetime as dt
import tempfile

from rivulet.schemas import TABLES

EPOCH = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def write_tables(spark, **tables) -> str:
    """tables: name -> list of tuples in schema order.  Returns the folder."""
    folder = tempfile.mkdtemp(prefix="rivulet-case-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def at(seconds: float) -> dt.datetime:
    """A processing time ``seconds`` after a fixed instant."""
    return EPOCH + dt.timedelta(seconds=seconds)
