"""Encoding and decoding of whole texts with a merge-type SentencePiece vocabulary.

Adjacent symbols whose union is a piece wait in an agenda, best score first and
leftmost among equals; the top pair merges and offers its new neighbours.  No
piece goes on past a space that follows other characters, nor past a line break,
so a text is encoded word by word and each worker remembers the words it has met.
The new words of every batch are compared with the library's own result.
"""

from __future__ import annotations

import codecs
import functools
import os
import re
import struct
from heapq import heapify, heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rivulet.llm.common import prepare, read_table, text_slices

PIECE_MODEL = "piece_bpe_32k.model"

_WORD = re.compile("▁*[^▁\n]+|▁+|\n")
_SPACE = "▁"               # how pieces write a space
_UNKNOWN = " ⁇ "           # how the library writes an unknown piece
_KEPT = 200_000                 # words met of late that a worker remembers, beside as many older ones


def _replaced(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("rivulet-each-byte", _replaced)


class PieceCodec:
    """Ids of texts and texts of ids, for one model with single characters, merges and bytes."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(library.vocab_size())
        self.surface = [library.id_to_piece(i).replace(_SPACE, " ") for i in numbers]
        self.byte_of = {i: int(library.id_to_piece(i)[3:-1], 16) for i in numbers if library.is_byte(i)}
        self.id_of_byte = {b: i for i, b in self.byte_of.items()}
        for i in numbers:
            if library.is_control(i):
                self.surface[i] = ""
            elif library.is_unknown(i):
                self.surface[i] = _UNKNOWN
        special = {i for i in numbers if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)}
        self.id_of = {library.id_to_piece(i): i for i in numbers if i not in special and i not in self.byte_of}
        if len(self.id_of_byte) != 256 or any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in self.id_of):
            raise ValueError("not a merge-type model with bytes whose pieces end at a space or line break")
        self.cost = {p: -library.get_score(i) for p, i in self.id_of.items()}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.differing: set[str] = set()
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (library.bos_id(), library.eos_id()))

    def pieces(self, word: str) -> list[str]:
        """Merge the characters of a word until no two neighbours make a piece."""
        cost, symbols, n = self.cost, list(word), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(cost[pair], i, pair) for i in range(n - 1) if (pair := word[i:i + 2]) in cost]
        heapify(agenda)
        while agenda:
            _, left, merged = heappop(agenda)
            right = after[left]
            # One of the two may have merged with another symbol since.
            if not symbols[left] or right == n or symbols[left] + symbols[right] != merged:
                continue
            symbols[left], symbols[right] = merged, ""
            after[left] = end = after[right]
            if end < n:
                before[end] = left
                if (pair := merged + symbols[end]) in cost:
                    heappush(agenda, (cost[pair], left, pair))
            start = before[left]
            if start >= 0 and (pair := symbols[start] + merged) in cost:
                heappush(agenda, (cost[pair], start, pair))
        return [s for s in symbols if s]

    def _learn(self, words: list[str]) -> None:
        """Encode words that have not been met of late, and compare with what the library makes of them."""
        older, id_of, fresh = self.older, self.id_of, []
        for word in words:
            if word in older:
                self.words[word] = older[word]
            else:
                fresh.append(word)
        # A word stands behind a line break there: at the start of a text the library puts a space before it.
        for word, wanted in zip(fresh, self.library.encode(["\n" + w for w in fresh], num_threads=1), strict=True):
            ids: list[int] = []
            for piece in self.pieces(word):
                known = id_of.get(piece)
                ids += [known] if known is not None else [self.id_of_byte[b] for b in piece.encode()]
            if ids != wanted[2:]:
                self.differing.add(word)
            self.words[word] = struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """Each text's ids between begin and end id, 32 bits each, and whether the library has the same for its words."""
        split = [_WORD.findall(_SPACE + t.replace(" ", _SPACE)) if t else [] for t in texts]
        if len(self.words) > _KEPT:
            self.words, self.older = {}, self.words
        self._learn(list(set().union(*split).difference(self.words)))
        found = [b"".join([self.begin, *map(self.words.__getitem__, words), self.end]) for words in split]
        return found, [not self.differing or self.differing.isdisjoint(words) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        if self.byte_of.keys().isdisjoint(ids):
            text = "".join(map(self.surface.__getitem__, ids))
        else:
            text = "".join(
                bytes(self.byte_of[i] for i in run).decode("utf-8", "rivulet-each-byte") if are_bytes
                else "".join(self.surface[i] for i in run)
                for are_bytes, run in groupby(ids, self.byte_of.__contains__))
        first = next((i for i in ids if self.surface[i]), None)
        # The space that encoding puts before a text; one written as a byte or an unknown piece is not it.
        outer = text.startswith(" ") and first not in self.byte_of and not self.library.is_unknown(first)
        return text[1:] if outer else text


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _lists(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encoder(model: bytes):
    """A column function: ids of each text, and whether the library gives the same."""

    @F.arrow_udf("struct<ids: array<int>, agrees: boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        codec, found, agrees = _codec(model), [], []
        for part in text_slices(texts):
            ids, same = codec.encode(part)
            found += ids
            agrees += same
        return pa.StructArray.from_arrays([_lists(found), pa.array(agrees, pa.bool_())], ["ids", "agrees"])

    return encode


def decoder(model: bytes):
    """A column function: the text of each array of ids; null for null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec, ends = _codec(model), ids.offsets.to_pylist()
        return pa.array([codec.decode(ids.values[a:b].to_numpy().tolist()) if known else None for a, b, known
                         in zip(ends, ends[1:], ids.is_valid().to_pylist(), strict=False)], pa.string())

    return decode


@F.arrow_udf(BinaryType())
def id_bytes(ids: pa.Array) -> pa.Array:
    """Arrays of ids as little-endian unsigned 32-bit integers."""
    ends = ids.offsets.to_pylist()
    return pa.array([ids.values[a:b].to_numpy().astype("<u4").tobytes() if known else None for a, b, known
                     in zip(ends, ends[1:], ids.is_valid().to_pylist(), strict=False)], pa.binary())


def with_piece_ids(docs: DataFrame, model_path: str) -> DataFrame:
    """Ids of every document's whole text, with begin and end id: doc_id, ids and agrees.

    ``agrees`` tells whether the library gives the same ids for all its words.  A null text counts
    as empty and has the two outer ids alone; null doc_ids and repeated rows are
    kept as they are; other columns are ignored.
    """
    prepare(docs.sparkSession)
    with open(model_path, "rb") as file:
        encode = encoder(file.read())
    return docs.select("doc_id", encode("text").alias("encoded")).select("doc_id", "encoded.ids", "encoded.agrees")


def text_of(ids: Column, model_path: str) -> Column:
    """The text that ids stand for."""
    with open(model_path, "rb") as file:
        return decoder(file.read())(ids)


def document_pieces(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents encoded and decoded again: number of ids, and digests of ids and decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = with_piece_ids(read_table(spark, base_dir, "documents"), path)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(id_bytes("ids"), 256).alias("ids_sha256"),
                          F.sha2(text_of(F.col("ids"), path), 256).alias("decoded_sha256"), "agrees")
