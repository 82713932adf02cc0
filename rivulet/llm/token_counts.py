"""Exact token counts of whole texts for a SentencePiece BPE model.

No piece of such a model continues past a space or a line break, so a text
falls apart into pre-tokens: a word with the spaces before it, the spaces at a
line's end, or a line break.  Distinct pre-tokens are merged in batches by
rank-synchronous array merging (``merging``) and their counts summed per text.
A pre-token is merged in parts, cut between characters that no piece has side by
side, so that a paragraph written without spaces takes no more rounds than a word.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import prepare, read_table, text_slices
from rivulet.llm.merging import MergeTable, merge_all, spread

PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

_PRE_TOKEN = re.compile(r" *[^ \n]+| +|\n")
_SPACE = "\u2581"          # how the model's pieces write a space
_CACHED = 300_000         # distinct pre-tokens remembered per Python worker
_BATCH_SYMBOLS = 500_000


class PieceCounter:
    """Counts the tokens of pre-tokens for one SentencePiece BPE model."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        pieces, scores = {}, {}
        for i in range(size):
            if not (library.is_control(i) or library.is_unknown(i)
                    or library.is_byte(i) or library.is_unused(i)):
                pieces[library.id_to_piece(i)] = i
                scores[i] = library.get_score(i)
        if any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in pieces):
            raise ValueError("the model has pieces that go on past a space or a line break")
        # A character outside the vocabulary is a symbol of its own that never
        # merges and is written as its UTF-8 bytes.
        self.known = size
        self.cache: dict[str, int] = {}
        self.symbol_of = np.arange(0x110000, dtype=np.int64) + size
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        self.symbol_of[ord(" ")] = self.symbol_of[ord(_SPACE)]
        rank_of = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        rows = []
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = (pieces.get(x, self.symbol_of[ord(x)] if len(x) == 1 else None)
                               for x in (piece[:cut], piece[cut:]))
                if left is not None and right is not None:
                    rows.append((left, right, rank_of[scores[i]], i))
        self.table = MergeTable(*(zip(*rows, strict=True) if rows else ([], [], [], [])))
        neighbours = {(a, b) for piece in pieces for a, b in pairwise(piece)}
        self.neighbours = np.array(sorted((int(self.symbol_of[ord(a)]) << 32) | int(self.symbol_of[ord(b)])
                                          for a, b in neighbours), np.int64)

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        counts = np.zeros(len(pre_tokens), np.int64)
        for start, stop in spread(sizes, _BATCH_SYMBOLS):
            flat = "".join(pre_tokens[start:stop]).encode("utf-32-le")
            symbols = self.symbol_of[np.frombuffer(flat, np.uint32)]
            ends = np.cumsum(sizes[start:stop])
            cut = np.ones(len(symbols), bool)
            cut[1:] = ~np.isin((symbols[:-1] << 32) | symbols[1:], self.neighbours)
            cut[ends[:-1]] = True
            parts = np.flatnonzero(cut)
            symbols, lengths = merge_all(symbols, np.diff(np.r_[parts, len(symbols)]), self.table)
            code = symbols - self.known
            tokens = 1 + np.where(code >= 0, (code >= 0x80).astype(np.int64) + (code >= 0x800)
                                  + (code >= 0x10000), 0)
            pre_token = np.searchsorted(ends, parts, "right")
            counts[start:stop] = np.bincount(np.repeat(pre_token, lengths), tokens, stop - start)
        return counts


@functools.lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(model: bytes):
    """A column function: tokens of each text under the model; a null text has none."""

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(model)
        cache = counter.cache
        for texts in batches:
            totals = []
            for part in text_slices(texts):
                split = [_PRE_TOKEN.findall(" " + t.replace(_SPACE, " ")) if t else [] for t in part]
                if len(cache) > _CACHED:
                    cache.clear()
                new = list(set(chain.from_iterable(split)).difference(cache))
                cache.update(zip(new, counter.count(new).tolist(), strict=True))
                totals += [sum(map(cache.__getitem__, words)) for words in split]
            yield pa.array(totals, pa.int64())

    return tokens


def with_token_counts(docs: DataFrame, model_path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens of every document's whole text, and whether it exceeds ``limit`` tokens.

    A null text counts as empty (0 bytes, 0 tokens); a null doc_id is kept as
    it is; repeated rows each give a row; other columns are ignored.
    """
    prepare(docs.sparkSession)
    with open(model_path, "rb") as file:
        tokens = count_tokens(file.read())
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
                          .alias("n_bytes"), tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, to find those that exceed the model's context."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return with_token_counts(read_table(spark, base_dir, "documents"), path)
