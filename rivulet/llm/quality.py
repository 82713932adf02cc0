"""Quality rules on whole texts, with an isolation forest over the rules' statistics.

Fixed rules reject texts that are very short or mostly repeat themselves.  The
forest finds what they miss: it is grown on the statistics of all documents that
people labelled good, and a document that random splits isolate sooner than
nearly all of these is an anomaly.  The cut-off comes from the scores of all of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import prepare, read_table, saved, schema_with, text_slices

TREES = 128
TREE_ROWS = 256                # rows that each tree has at least, if there are as many
DEPTH = 8
SCORE_STEPS = 10_000           # the cut-off is exact to one of these steps between 0 and 1
GOOD_KEPT = 0.999              # share of labelled good documents that the cut-off keeps
MARGIN = 0.01                  # added to the cut-off, for good documents unlike the labelled ones
FEWEST_WORDS = 10
REPEATED_PERCENT = 20
_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\x0c\r"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_REPEAT = 5


def statistics(text: bytes) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The rules' counts (words, their characters, symbols, repeated lines and words) and their ratios."""
    words = text.split()
    n = len(words)
    joined = text.translate(None, _SPACES)
    chars = len(joined.decode())
    bare = text.translate(None, _SYMBOLS)
    symbols = len(text) - len(bare)
    lines = [line for line in text.split(b"\n") if line.strip()]
    again = len(lines) - len(set(lines))
    repeated = _repeated_words(words)
    size, count = max(chars, 1), max(n, 1)
    signs = 1 - len(bare.split()) / count          # words of nothing but symbols
    ratios = (chars / count, symbols / size, signs if n else 0.0, again / max(len(lines), 1),
              repeated / count, (len(joined) - len(joined.translate(None, _UPPER))) / size,
              (len(joined) - len(joined.translate(None, _DIGITS))) / size)
    return (n, chars, symbols, again, repeated), ratios


def _repeated_words(words: list[bytes]) -> int:
    """Words in windows of five that the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(_REPEAT)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered[i:i + _REPEAT] = b"\1" * _REPEAT
    return sum(covered)


def _path(n: np.ndarray | int):
    """Mean depth at which a random tree isolates one of n rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


def _grow(rows: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tree of random splits: the column, the split and the path length of every node."""
    random, nodes = np.random.default_rng(seed), 2 ** (DEPTH + 1)
    column, lengths = np.zeros(nodes, np.int64), np.zeros(nodes)
    splits = np.full(nodes, np.inf)                # an unsplit node sends all to its left child
    lowest = rows.min(axis=0)

    def grow(node: int, depth: int, rows: np.ndarray) -> None:
        # Splits are drawn from a range wider than the rows', so that values
        # beyond all of them are cut off early too.
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (lowest, lowest)
        reach = 0.5 * (high - low) + 0.02 * (1 + np.abs(high))
        if depth == DEPTH or len(rows) <= 1:
            while node < nodes:
                lengths[node] = depth + float(_path(len(rows)))
                node *= 2
            return
        chosen = int(random.integers(rows.shape[1]))
        at = random.uniform(low[chosen] - reach[chosen], high[chosen] + reach[chosen])
        column[node], splits[node] = chosen, at
        left = rows[:, chosen] < at
        grow(2 * node, depth + 1, rows[left])
        grow(2 * node + 1, depth + 1, rows[~left])

    grow(1, 0, rows)
    return column, splits, lengths / (float(_path(len(rows))) or 1.0)


class IsolationForest:
    """Trees of random splits as arrays; scores lie between 0 and 1, high for anomalies."""

    def __init__(self, trees: list[tuple]):
        self.trees = [tuple(np.array(part) for part in tree) for tree in trees]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for column, split, length in self.trees:
            node = np.ones(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + (rows[each, column[node]] >= split[node])
            total += length[node]
        return 2.0 ** (-total / len(self.trees))


def _matrix(ratios: pa.Array) -> np.ndarray:
    return ratios.flatten().to_numpy(zero_copy_only=False).reshape(len(ratios), -1)


def fit_forest(measured: DataFrame, labels: DataFrame):
    """A forest on all labelled good documents and the score from which a document is an anomaly.

    ``measured`` has doc_id, base_failed and ratios.  Rows are dealt to the
    trees, each to one tree, or to several if there are few.  Returns None
    without a good document.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    rows = saved(measured.where("not base_failed").join(good, "doc_id", "left_semi").select("doc_id", "ratios"),
                 "good-documents")
    n = rows.count()
    if not n:
        return None
    turns = min(TREES, -(-TREES * TREE_ROWS // n))
    turn = F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))
    tree = F.col("turn") if turns == TREES else F.pmod(F.xxhash64("doc_id", "turn"), F.lit(TREES)).cast("int")

    def grow(key: tuple, table: pa.Table) -> pa.Table:
        values = _matrix(table.column("ratios").combine_chunks())
        values = values[np.lexsort(values.T)]
        return pa.table({name: pa.array([part.tolist()]) for name, part
                         in zip(("columns", "splits", "lengths"), _grow(values, key[0].as_py()), strict=True)})

    grown = (rows.withColumn("turn", turn).select(tree.alias("tree"), "ratios").groupBy("tree")
             .applyInArrow(grow, "columns array<long>, splits array<double>, lengths array<double>"))
    forest = IsolationForest(sorted(tuple(map(tuple, r)) for r in grown.collect()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.floor(forest.scores(_matrix(batch.column(0))) * SCORE_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps)], ["step"])

    steps = sorted(rows.select("ratios").mapInArrow(score, "step long").groupBy("step").count().collect())
    reached = np.cumsum([r[1] for r in steps])
    last = steps[int(np.searchsorted(reached, GOOD_KEPT * n))][0]
    return forest, (last + 1) / SCORE_STEPS + MARGIN


def _fails(counts: tuple[int, ...]) -> bool:
    return counts[0] < FEWEST_WORDS or 100 * counts[4] > REPEATED_PERCENT * counts[0]


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rules' counts for every document, and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (a fixed rule rejects it), anomaly (the
    forest's score) and kept.  A null text has no words and fails; without
    labelled good documents only the fixed rules decide and the score is null;
    null ids and repeated rows are judged like others.
    """
    prepare(docs.sparkSession)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counts = ", ".join(f"{n} long" for n in names) + ", base_failed boolean"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(t) for part in text_slices(batch.column(1).cast(pa.large_binary()))
                     for t in part]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*(c for c, _ in found), strict=True)),
                     pa.array([_fails(c) for c, _ in found]), pa.array([list(r) for _, r in found])],
                    ["doc_id", *names, "base_failed", "ratios"])

    measured = saved(docs.select("doc_id", "text").mapInArrow(
        measure, schema_with(docs, "doc_id", counts + ", ratios array<double>")), "text-statistics")
    fitted = fit_forest(measured, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, failed, ratios = batch.columns
            scores, kept = pa.nulls(len(batch), pa.float64()), ~failed.to_numpy(zero_copy_only=False).astype(bool)
            if fitted:
                forest, cut = fitted
                values = forest.scores(_matrix(ratios))
                scores, kept = pa.array(values), kept & (values <= cut)
            yield pa.RecordBatch.from_arrays([*columns, failed, scores, pa.array(kept)],
                                             ["doc_id", *names, "base_failed", "anomaly", "kept"])

    return measured.mapInArrow(judge, schema_with(docs, "doc_id", counts + ", anomaly double, kept boolean"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality verdict on all documents, calibrated on the labelled ones."""
    return judged(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
