"""Packing of tokenized documents into as few fixed-length training sequences as possible.

How pieces fill sequences depends on their lengths alone, and there are at
most ``capacity`` lengths.  So the pieces are counted by length, the counts are
packed on the driver (first the sets that the Martello-Toth dominance rules fix
for good, then best fit on what is left), and every piece takes the place that
its number among the pieces of its length points to.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import prepare, read_table, saved, schema_with, text_slices
from rivulet.llm.word_tokens import WordModel, text_ids, word_tokenizer

WORD_MODEL = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0

Pattern = tuple[tuple[int, ...], int]      # lengths in one sequence, and how many such sequences


def dominant_sets(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Fix every set of one or two pieces that dominates all other companions of its longer piece.

    ``counts[n]`` is the number of pieces of length n; fixed pieces are taken
    out of it.  A piece goes alone if nothing fits beside it.  With its best
    companion it dominates if that fills the sequence exactly, if no two
    pieces fit beside it, or if at most two do and the best two are together
    no longer than that companion.
    """
    fixed: list[Pattern] = []
    for size in range(capacity, 0, -1):
        while counts[size]:
            room = capacity - size
            counts[size] -= 1                  # its companions are looked for among the others
            others = np.flatnonzero(counts[:room + 1])
            best = int(others[-1]) if len(others) else 0
            alone = not len(others)
            smallest = np.repeat(others[:3], np.minimum(counts[others[:3]], 3))[:3]
            fit = int(np.sum(np.cumsum(smallest) <= room))
            ok = alone or best == room or fit == 1 or (
                fit == 2 and best >= _best_two(others, counts, room))
            counts[size] += 1
            if not ok:
                break
            if alone:
                times = int(counts[size])
                fixed.append(((size,), times))
            else:
                times = int(counts[size] // 2 if best == size else min(counts[size], counts[best]))
                fixed.append(((size, best), times))
                counts[best] -= times
            counts[size] -= times
    return fixed


def _best_two(others: np.ndarray, counts: np.ndarray, room: int) -> int:
    """The largest sum of two pieces that fit into ``room`` together, or 0."""
    at = np.searchsorted(others, room - others, "right") - 1
    same = (at == np.arange(len(others))) & (counts[others] < 2)
    at = np.where(same, at - 1, at)
    return int((others + others[at])[at >= 0].max(initial=0))


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best fit in falling order of length, for all pieces of a length and all like sequences at once."""
    by_room: list[list[Pattern]] = [[] for _ in range(capacity + 1)]

    def fill(lengths: tuple[int, ...], times: int, room: int, size: int, left: int) -> int:
        """Put up to ``left`` pieces into ``times`` sequences with ``room``; returns how many stay over."""
        # A sequence that has just taken a piece has the least room, so it goes on until it is full.
        each = room // size
        full = min(times, left // each)
        if full:
            by_room[room - each * size].append((lengths + (size,) * each, full))
            left, times = left - full * each, times - full
        if times and left:
            by_room[room - left * size].append((lengths + (size,) * left, 1))
            left, times = 0, times - 1
        if times and lengths:
            by_room[room].append((lengths, times))
        return left

    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        for room in range(size, capacity):
            while left and by_room[room]:
                lengths, times = by_room[room].pop()
                left = fill(lengths, times, room, size, left)
            if not left:
                break
        if left:
            fill((), left, capacity, size, left)
    return [pattern for group in by_room for pattern in group]


class Places:
    """Sequence and offset of each piece, by its length and its number among pieces of that length."""

    def __init__(self, patterns: list[Pattern]):
        taken: dict[int, int] = {}
        rows, sequence = [], 0
        for lengths, times in patterns:
            offset = 0
            for size in lengths:
                first = taken.get(size, 0)
                rows.append(((size << 48) | first, first, sequence, offset))
                taken[size] = first + times
                offset += size
            sequence += times
        rows.sort()
        self.key, self.first, self.sequence, self.offset = (
            np.array(c, np.int64) for c in zip(*rows, strict=True)) if rows else [np.zeros(0, np.int64)] * 4

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, (length << 48) | number, "right") - 1
        return self.sequence[at] + number - self.first[at], self.offset[at]


def _pieces(docs: DataFrame, model: WordModel, capacity: int, keep_ids: bool) -> DataFrame:
    """Every document's pieces, each numbered among the task's pieces of its length."""
    schema = schema_with(docs, "doc_id", "piece int, start long, length long, ids_crc32 long, task long, "
                         "nth long" + ", ids array<int>" * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen = word_tokenizer(model), np.zeros(capacity + 1, np.int64).tolist()
        task, end, step = TaskContext.get().partitionId(), END_ID.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1).cast(pa.large_binary()), 500_000):
                doc, rows, kept = [], [], []
                for i, ids in enumerate(text_ids(texts, tokenizer)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), step)):
                        part = ids[start:start + step]
                        length = len(part) // 4
                        doc.append(at + i)
                        rows.append((piece, start // 4, length, zlib.crc32(part), task, seen[length]))
                        seen[length] += 1
                        if keep_ids:
                            kept.append(np.frombuffer(part, "<i4"))
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                columns[0] = columns[0].cast(pa.int32())
                if keep_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc, pa.int64())), *columns], schema.names)
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _placed(places: Places, length: Column, number: Column) -> Column:
    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        found = places.find(length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    return place(length, number)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is its token ids and an end id.  Only a document longer than a
    sequence is cut, into full pieces and a last one that may be shorter.
    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset, and with ``keep_ids`` the ids themselves.  A null or empty text is
    the end id alone; repeated rows and null doc_ids are packed like any other;
    an empty table gives no pieces.
    """
    spark = docs.sparkSession
    prepare(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        pieces = saved(_pieces(docs, WordModel(file.read()), capacity, keep_ids), "pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    # One row for each length: at most ``capacity`` rows come to the driver.
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = Places(dominant_sets(counts, capacity) + best_fit(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = (pieces.join(before, ["task", "length"])
              .withColumn("place", _placed(places, F.col("length"), F.col("before") + F.col("nth"))))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id",
                         "place.offset", *(["ids"] if keep_ids else []))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_MODEL)
    return pack_documents(read_table(spark, base_dir, "documents"), path)
