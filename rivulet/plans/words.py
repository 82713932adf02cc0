"""Word jobs over text lines: tokenizing, word counts, windows and sessions.

Lines are ``seq, line, arrived_at``.  Tokens follow the split rule of
``rivulet.functions.text.split_tokens``: every single space separates, inner
and leading empty tokens are kept, trailing ones dropped.  Words compare
exactly (case, tabs and Unicode kept).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import split_tokens, tokens_with_pos
from rivulet.functions.udfs import flat_map_with_setup, java_split
from rivulet.operators import windows
from rivulet.operators.scan import Scan
from rivulet.sources.tables import read_table

THREE_SECONDS_US = 3_000_000


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def tokens(df: DataFrame) -> DataFrame:
    """One row per token: every input column but ``line``, plus pos (int) and word."""
    return tokens_with_pos(df, "line")


def word_counts(line_df: DataFrame, text_col: str = "line") -> DataFrame:
    """Occurrences per distinct token over all lines (map-side combined)."""
    return (line_df.select(F.explode(split_tokens(text_col)).alias("word"))
                   .groupBy("word").count())


def word_count_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Word count of a text file (or folder) read as one string per line.

    The file is read with ``\\n`` as the only line separator so that a
    carriage return stays inside its line, as written.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    return word_counts(text, "value")


def batch_word_count_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count over the text-line log itself (no file round trip)."""
    return word_counts(lines(spark, base_dir))


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token: seq, pos, word."""
    return tokens(lines(spark, base_dir).select("seq", "line")).select("seq", "pos", "word")


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count so far of each token's word after every token, in (seq, pos) order."""
    t = tokens(lines(spark, base_dir).select("seq", "line"))
    return Scan(t, ["word"], ["seq", "pos"]).count("count").build().select("seq", "pos", "word", "count")


def arrival_word_count_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count per 3 s processing-time window."""
    t = tokens(lines(spark, base_dir).select("line", "arrived_at"))
    out = windows.timestamp_windowed_agg(t, ["word"], "arrived_at", "3 seconds", [F.count(F.lit(1)).alias("count")])
    return out.select("window_start", "window_end", "word", "count")


def arrival_word_count_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count per 6 s processing-time window sliding every 2 s."""
    t = tokens(lines(spark, base_dir).select("line", "arrived_at"))
    out = windows.timestamp_windowed_agg(t, ["word"], "arrived_at", "6 seconds",
                                         [F.count(F.lit(1)).alias("count")], "2 seconds")
    return out.select("window_start", "window_end", "word", "count")


def arrival_word_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count per processing-time session of each word (closed after 3 s without it)."""
    t = (tokens(lines(spark, base_dir).select("seq", "line", "arrived_at"))
         .withColumn("_t", F.unix_micros("arrived_at")))
    s = windows.gap_sessions(t, ["word"], "_t", ["seq", "pos"], THREE_SECONDS_US)
    return (s.groupBy("word", "session_no")
             .agg(F.min("_t").alias("_s"), F.max("_t").alias("_e"), F.count(F.lit(1)).alias("count"))
             .select("word", F.timestamp_micros("_s").alias("session_start"),
                     F.timestamp_micros(F.col("_e") + THREE_SECONDS_US).alias("session_end"), "count"))


def line_count_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tumbling count windows of 3 rows keyed by the whole line."""
    return windows.count_windows(lines(spark, base_dir).select("seq", "line"), ["line"], "seq", 3)


def line_count_sliding_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every 3rd row of a line, the number of its rows among the last 10."""
    return windows.count_windows(lines(spark, base_dir).select("seq", "line"), ["line"], "seq", 10, 3)


class _Splitter:
    """Per-task tokenizer resource: set up once before the task's first row."""

    def __init__(self, sep: str):
        self.sep = sep
        self.batches = 0

    def split(self, batch: pd.DataFrame) -> pd.DataFrame:
        self.batches += 1
        seqs, poss, words = [], [], []
        for seq, line in zip(batch["seq"].tolist(), batch["line"].tolist()):
            for i, w in enumerate(java_split(line, self.sep)):
                seqs.append(seq)
                poss.append(i)
                words.append(w)
        return pd.DataFrame({"seq": pd.Series(seqs, dtype="int64"),
                             "pos": pd.Series(poss, dtype="int32"),
                             "word": pd.Series(words, dtype="object")})


def tokenize_with_setup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens produced by a flat-map that sets up a splitter per task and tears it down after."""
    return flat_map_with_setup(
        lines(spark, base_dir).select("seq", "line"),
        lambda batch, splitter: splitter.split(batch),
        "seq long, pos int, word string",
        setup=lambda: _Splitter(" "),
        teardown=lambda splitter: None)
