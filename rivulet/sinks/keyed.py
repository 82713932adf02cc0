"""Keyed upsert sinks: one hash field or one index document per key, last write wins.

Rows are first reduced to the latest row per key (``max_by`` on the arrival
order, partially aggregated so a hot key costs one row per task), so each
key is written once per batch and replays write the same content.  Writing
goes through a client made once per task by ``client_factory``; clients must
offer ``put_many(items)`` and ``close(error)``, where ``error`` is None after
success.  A Redis ``HSET`` or a search-index bulk client fits these methods;
``LineClient`` returns its items as lines for a folder of any file system.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rivulet.sinks.writer import PartitionWriter, write_partitions


def latest_per_key(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """(key, value) of the row with the greatest ``order`` per key."""
    return df.groupBy(key).agg(F.max_by(F.col(value), F.col(order)).alias(value))


class LineClient:
    """Keeps (key, value) pairs as lines of JSON."""

    def put_many(self, items: Iterable[tuple[str, str]]) -> list[str]:
        return [json.dumps({"key": k, "value": v}, ensure_ascii=False) for k, v in items]

    def close(self, error: BaseException | None) -> None:
        pass


class KeyedWriter(PartitionWriter):
    """Hands a task's rows to one client, ``batch_size`` at a time."""

    def __init__(self, client_factory: Callable[[], object], batch_size: int):
        self.client_factory, self.batch_size = client_factory, batch_size

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.client, self.items = self.client_factory(), []
        return True

    def process(self, row: Row) -> Iterable[str] | None:
        self.items.append(tuple(row))
        return self.finish() if len(self.items) == self.batch_size else None

    def finish(self) -> Iterable[str] | None:
        items, self.items = self.items, []
        return self.client.put_many(items) if items else None

    def close(self, error: BaseException | None) -> None:
        self.client.close(error)


def write_keyed(df: DataFrame, key: str, value: str, client_factory: Callable[[], object] = LineClient,
                batch_size: int = 1000, folder: str | None = None, batch_id: int = 0) -> None:
    """Upsert (key, value) rows through a client opened once per task.

    Lines that the client returns go to ``folder``; there a later ``batch_id``
    overwrites the keys of earlier ones, and a repeated one replaces itself.
    """
    write_partitions(df.select(key, value), KeyedWriter(client_factory, batch_size), folder, batch_id)


def read_keyed(spark, folder: str, key: str = "id", value: str = "value") -> DataFrame:
    """Content of a folder of keyed lines; the latest batch of each key wins."""
    raw = spark.read.schema("key string, value string, batch_id bigint").json(folder)
    return raw.groupBy(F.col("key").alias(key)).agg(F.max_by("value", "batch_id").alias(value))
