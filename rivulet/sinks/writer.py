"""User-written sink: open a connection per task, write every row, close.

``PartitionWriter`` has the shape of Spark's ``ForeachWriter``
(``open(partition_id, epoch_id)``, ``process(row)``, ``close(error)``), so one
class serves batch jobs (``write_partitions``) and streams
(``writeStream.foreach(writer)``).  A writer may also return lines of text.
Spark then writes them to a folder as it writes any output: on every file system
it knows, and with a commit per task, so that a failed attempt leaves nothing.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row

from rivulet.session import ship_package

LINES_AT_ONCE = 10_000


class PartitionWriter:
    """Base class: subclass and implement what the target needs."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row: Row) -> Iterable[str] | None:
        raise NotImplementedError

    def finish(self) -> Iterable[str] | None:
        """Called after the task's last row, before ``close``; writes what is still held back."""

    def close(self, error: BaseException | None) -> None:
        pass


class JsonLines(PartitionWriter):
    """Each row's ``fields`` as a line of JSON."""

    def __init__(self, fields: list[str]):
        self.fields = fields

    def process(self, row: Row) -> list[str]:
        return [json.dumps({f: row[f] for f in self.fields}, ensure_ascii=False)]


def _written(writer: PartitionWriter, batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    for batch in batches:
        for values in batch.to_pylist():
            yield from writer.process(Row(**values)) or ()
    yield from writer.finish() or ()


def write_partitions(df: DataFrame, writer: PartitionWriter, folder: str | None = None, epoch_id: int = 0) -> None:
    """Run ``writer`` over every partition of a batch frame: open, process rows, finish, close.

    The lines it returns go to ``folder``/batch_id=``epoch_id``, in place of
    those of an earlier run with that number; without a folder they are dropped.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not writer.open(TaskContext.get().partitionId(), epoch_id):
            return
        error, lines = None, []
        try:
            for line in _written(writer, batches):
                lines.append(line)
                if len(lines) == LINES_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])
                    lines = []
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])
        except Exception as e:
            error = e
            raise
        finally:
            writer.close(error)

    lines = df.mapInArrow(run, "value string").write.mode("overwrite")
    if folder is None:
        lines.format("noop").save()
    else:
        lines.text(f"{folder}/batch_id={epoch_id}")
