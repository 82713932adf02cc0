"""Fill-in-the-middle training texts: a text's middle moves behind its suffix.

A text is cut before two of its units (characters or words) into prefix, middle
and suffix.  A Fenwick tree over fixed blocks of the text holds how many units
and code points start in each; binary lifting finds the block of a cut, and only
that block is then searched.  Everything but the search is DataFrame functions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import prepare, read_table, text_slices

BLOCK = 4096               # bytes of text per leaf of the tree
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
MOVED_PERCENT = 90         # texts that are cut at all
SUFFIX_FIRST_PERCENT = 20  # of those, how many begin with their suffix
CHARACTERS, WORDS = "characters", "words"


class BlockTree:
    """Fenwick tree over the blocks of one text, to find where its k-th unit starts.

    ``units`` and ``points`` mark the bytes at which a unit and a code point start.
    """

    def __init__(self, units: np.ndarray, points: np.ndarray):
        self.units, self.points = units, points
        self.n_units, self.n_points = int(np.count_nonzero(units)), int(np.count_nonzero(points))
        starts = np.arange(0, len(units), BLOCK)
        node = np.arange(1, len(starts) + 1)
        self.sums = []
        for marks in (units, points):
            total = np.zeros(len(starts) + 1, np.int64)
            if len(starts):
                np.cumsum(np.add.reduceat(marks, starts, dtype=np.int64), out=total[1:])
            # A node sums the blocks since the one that its lowest bit takes it back to.
            self.sums.append([0, *(total[node] - total[node & (node - 1)]).tolist()])

    def code_points_before(self, unit: int) -> int:
        """How many code points lie before a unit; all of them before the unit after the last."""
        if unit >= self.n_units:
            return self.n_points
        units, points = self.sums
        block, before, step = 0, 0, 1 << (len(units) - 1).bit_length()
        while step:
            ahead = block + step
            if ahead < len(units) and units[ahead] <= unit:
                block, unit, before = ahead, unit - units[ahead], before + points[ahead]
            step >>= 1
        inside = slice(block * BLOCK, (block + 1) * BLOCK)
        at = np.flatnonzero(self.units[inside])[unit]
        return before + int(np.count_nonzero(self.points[inside][:at]))


def _unit_starts(data: np.ndarray, points: np.ndarray, unit: str) -> np.ndarray:
    """Where units start; a word goes on to the next one, and the first also has what stands before it."""
    if unit == CHARACTERS:
        return points
    space = (data == 0x20) | ((data >= 9) & (data <= 13))
    starts = ~space
    starts[1:] &= space[:-1]
    starts[int(np.argmax(starts)) if starts.any() else 0] = False
    starts[0] = True
    return starts


def _cuts(unit: str):
    """A column function: number of units, and code points in prefix and middle, for two random numbers."""

    @F.arrow_udf("struct<n: long, prefix_chars: long, middle_chars: long>")
    def cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        drawn = zip(one.to_pylist(), other.to_pylist(), strict=True)
        rows = []
        for part in text_slices(texts.cast(pa.large_binary())):
            for text in part:
                data = np.frombuffer(text, np.uint8)
                points = (data & 0xC0) != 0x80
                tree = BlockTree(_unit_starts(data, points, unit) if len(data) else points, points)
                first, last = sorted(x % (tree.n_units + 1) for x in next(drawn))
                prefix = tree.code_points_before(first)
                rows.append((tree.n_units, prefix, tree.code_points_before(last) - prefix))
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[], [], []])]
        return pa.StructArray.from_arrays(columns, ["n", "prefix_chars", "middle_chars"])

    return cut


def with_moved_middle(docs: DataFrame, unit: str = CHARACTERS, seed: int = 1) -> DataFrame:
    """Every document with a random middle part moved to its end.

    Returns doc_id, n (units), form, prefix_chars, middle_chars (code points)
    and output, the training text: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle,
    or with the suffix before the prefix.  A text that is empty or null, holds
    one of the marks or is drawn to stay whole is ``plain``: its output is the
    text, and it has no parts.  What is drawn depends on seed and doc_id alone,
    so repeated rows are cut alike; a null doc_id draws like an empty one.
    """
    prepare(docs.sparkSession)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.sha2(key, 256).alias("drawn"))
    draws = [F.conv(F.substring("drawn", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (draws[2] % 100 >= MOVED_PERCENT), PLAIN)
            .when(draws[3] % 100 < SUFFIX_FIRST_PERCENT, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    rows = rows.select("doc_id", "text", form.alias("form"), _cuts(unit)(text, draws[0], draws[1]).alias("cut"))
    first, size = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, size)
    suffix = F.substring("text", first + size + 1, F.length("text"))
    moved = F.col("form") != PLAIN
    output = (F.when(F.col("form") == PREFIX_FIRST, F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix,
                                                             F.lit(MIDDLE), middle))
              .when(F.col("form") == SUFFIX_FIRST, F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix,
                                                            F.lit(MIDDLE), middle)).otherwise(F.col("text")))
    return rows.select("doc_id", "cut.n", "form", F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
                       F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that a training text was made from."""
    part = F.split(output, "|".join(MARKS), -1)
    return (F.when(form == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
            .when(form == SUFFIX_FIRST, F.concat(part[2], part[3], part[1])).otherwise(output))


def document_infills(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle texts: parts, and digests of the output and of the text it restores."""
    moved = with_moved_middle(read_table(spark, base_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
