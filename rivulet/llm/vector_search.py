"""Exact top-k search by inner product with a bit-sliced index.

Vectors are quantised to integers.  A block of them is stored by slices: one
bitmap over the block's rows for each bit of each attribute.  A query's scores
are formed for all rows at once by adding, with bitmap arithmetic, the slices
that its own bits select.  The sum is again a list of slices, and the best rows
are found by going through it from the most significant slice down.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import prepare, read_table, saved

LEVELS = 256                   # a component x becomes floor(256 * x)
BEST = 5
QUERY_STEP = 50                # rows whose id is divisible by this are queries
BLOCK_ROWS = 16_384            # rows in one index block
QUERY_ROWS = 4_096             # queries that meet a block together


def _summed(slices: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Add bitmaps of equal weight in threes (sum and carry) until one is left for each weight."""
    result, weight = [], 0
    while weight < len(slices):
        stack = np.concatenate(slices[weight]) if slices[weight] else None
        while stack is not None and len(stack) > 1:
            if len(stack) == 2:
                a, b = stack[:1], stack[1:]
                stack, carry = a ^ b, a & b
            else:
                n = len(stack) // 3
                a, b, c = stack[:n], stack[n:2 * n], stack[2 * n:3 * n]
                half = a ^ b
                carry = (a & b) | (half & c)
                stack = np.concatenate([half ^ c, stack[3 * n:]])
            if weight + 1 == len(slices):
                slices.append([])
            slices[weight + 1].append(carry)
        result.append(stack[0] if stack is not None else None)
        weight += 1
    return result


class SlicedBlock:
    """Bit slices of the attributes of up to a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")         # so that equal scores go by id
        self.ids, self.vectors = ids[order], vectors[order]
        self.low = self.vectors.min(axis=0)
        above = self.vectors - self.low
        self.bits = max(1, int(above.max()).bit_length())
        self.words = -(-len(ids) // 64)
        padded = np.zeros((self.words * 64, vectors.shape[1]), np.int64)
        padded[:len(ids)] = above
        bits = (padded[:, :, None] >> np.arange(self.bits)) & 1
        packed = np.packbits(bits.astype(np.uint8).transpose(1, 2, 0), axis=2, bitorder="little")
        self.slices = np.ascontiguousarray(packed).view(np.uint64)           # attribute, bit, word of 64 rows
        self.all = np.packbits(np.arange(self.words * 64) < len(ids), bitorder="little").view(np.uint64)

    def best(self, query: np.ndarray, k: int, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but the query's own, ties to smaller ids."""
        size = np.abs(query)
        # A negative factor times x is the positive one times the complement of x, less a constant.
        weights: list[list[np.ndarray]] = [[] for _ in range(int(size.max()).bit_length() + self.bits)]
        for shift in range(int(size.max()).bit_length()):
            chosen = (size >> shift & 1).astype(bool)
            plus, minus = self.slices[chosen & (query > 0)], self.slices[chosen & (query < 0)]
            for bit in range(self.bits):
                weights[shift + bit] += [plus[:, bit], ~minus[:, bit]]
        weights = [[x for x in row if len(x)] for row in weights]
        left = self.all.copy()
        own = np.searchsorted(self.ids, [own_id, own_id + 1])
        for row in range(*own.tolist()):
            left[row >> 6] &= ~np.uint64(1 << (row & 63))
        rows = self._top(_summed(weights), left, k)
        scores = self.vectors[rows] @ query            # also orders the rows found
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][order], scores[order]

    @staticmethod
    def _top(total: list[np.ndarray], tied: np.ndarray, k: int) -> np.ndarray:
        """Rows of the k largest sums; of those that tie for the last places, the first."""
        sure = np.zeros_like(tied)
        for bitmap in reversed(total):
            if bitmap is None:
                continue
            ones = tied & bitmap
            n = int(np.bitwise_count(sure | ones).sum())
            if n > k:
                tied = ones
            else:
                sure, tied = sure | ones, tied & ~bitmap
                if n == k:
                    tied = np.zeros_like(tied)
                    break
        found = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, tied)]
        return np.r_[found[0], found[1][:k - len(found[0])]]


def top_matches(vectors: DataFrame, k: int = BEST, query_step: int = QUERY_STEP) -> DataFrame:
    """The k rows with the highest inner product for every query row, over all other rows.

    ``vectors`` has vec_id and embedding.  Queries are the rows whose vec_id is
    divisible by ``query_step``.  Returns query_id, rank (from 1), vec_id and
    score; equal scores go to the smaller vec_id; with fewer than k other rows
    all of them are returned.  A vector that is null or empty, has no vec_id or
    holds a null or non-finite component takes no part; vectors are compared
    with those of the same length.  Rows that repeat a vec_id are rows of
    their own, except that a query never meets its own vec_id.
    """
    spark = vectors.sparkSession
    prepare(spark)
    component = F.col("embedding")
    sound = vectors.where("vec_id is not null and size(embedding) > 0").where(
        F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    levels = saved(sound.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("width"),
        F.transform(component, lambda x: F.floor(x.cast("double") * LEVELS).cast("long")).alias("levels")),
        "levels")
    queries = levels.where(F.col("vec_id") % query_step == 0)
    blocks = 1 + levels.count() // BLOCK_ROWS
    query_blocks = 1 + queries.count() // QUERY_ROWS
    # The query set meets all rows block by block: every pair of blocks is one task's work.
    mixed = F.xxhash64("vec_id")
    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    rows = levels.withColumns({"block": F.pmod(mixed, F.lit(blocks)), "queries": all_of(query_blocks)})
    asked = queries.withColumns({"queries": F.pmod(mixed, F.lit(query_blocks)), "block": all_of(blocks)})

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(rows) and len(asked):
            ids, matrix = _matrix(rows)
            block, parts = SlicedBlock(ids, matrix), []
            for query_id, query in zip(*_matrix(asked), strict=True):
                best, scores = block.best(query, k, int(query_id))
                parts.append((np.full(len(best), query_id), best, scores))
            found = [np.concatenate(c) for c in zip(*parts, strict=True)]
        return pa.table(found, ["query_id", "vec_id", "score"])

    keys = ("width", "block", "queries")
    near = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = np.concatenate([c.flatten().to_numpy() for c in table["levels"].chunks])
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def embedding_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding among all embeddings."""
    return top_matches(read_table(spark, base_dir, "embeddings"))
