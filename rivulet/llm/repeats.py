"""Removal of passages that occur more than once in a corpus.

A passage is found through its windows of consecutive words.  Each window has
an anchor, the short phrase in it with the smallest hash, so equal windows have
equal anchors, and neighbouring windows mostly share one:

1. Anchors are counted over all documents.  Those that recur set bits in a
   bitmap of fixed size; a bit set by chance only costs work.
2. Windows with such an anchor are compared, grouped by anchor; windows that
   occur twice are confirmed.  The documents are split into shards by a hash,
   and each shard learns one place of every confirmed window that it holds.
3. Each shard compiles the passages at these places into an Aho-Corasick
   automaton over numbered words and streams all its documents through it.  The
   automaton finds every other occurrence, whole or in part, and compares it
   word by word; what an occurrence of a window or more covers is removed.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, compress, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rivulet.llm.common import prepare, read_table, saved, schema_with, text_slices

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
BITMAP_BITS = 1 << 28          # 32 MB, whatever the size of the corpus
HOT_SHARE = 10_000             # an anchor with more than one in so many occurrences is hot
_TOGETHER = 1_000_000          # candidate windows that a task looks at together
_BUCKET_WINDOWS = 200_000      # windows compared in one group, about
_SHARD_BYTES = 4_000_000       # text in one shard, at most about
_MANY_COPIES = 1_000           # rows alike in number and text that need not share a shard
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FLIP = bytes([1, 0]) + bytes(254)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _phrase_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on."""
    n = max(0, len(words) - size + 1)
    result = np.zeros(n, np.uint64)
    for i in range(size):
        result *= _BASE
        result += words[i:i + n]
    return _mixed(result)


def _first_smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Index of the first smallest of the ``size`` values from each place on."""
    best, length = np.arange(len(values)), 1
    while length < size:
        step = min(length, size - length)
        now, later = best[:-step], best[step:]
        best = np.where(values[later] < values[now], later, now)
        length += step
    return best


def hashed_windows(texts: list[bytes], window: int, anchor: int):
    """All windows of some texts: text number, first word, anchor's place, anchor hash, window hash."""
    split = [t.split() for t in texts]
    hashes = {w: xxh64_intdigest(w) for w in set().union(*split)}
    sizes = np.array([len(w) for w in split], np.int64)
    words = np.fromiter(map(hashes.__getitem__, chain.from_iterable(split)), np.uint64, int(sizes.sum()))
    if len(words) < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    text = np.repeat(np.arange(len(texts)), sizes)
    start = np.arange(len(words)) - (np.cumsum(sizes) - sizes)[text]
    rows = np.flatnonzero(start + window <= sizes[text])
    phrases = _phrase_hashes(words, anchor)
    place = _first_smallest(phrases, window - anchor + 1)[rows]
    return text[rows], start[rows], place, phrases[place], _phrase_hashes(words, window)[rows]


def _recurring_anchors(docs: DataFrame, window: int, anchor: int):
    """Bitmap of the anchors that occur twice or more, the hot ones, and how often all these occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0).cast(pa.large_binary())):
                _, _, place, anchors, _ = hashed_windows(texts, window, anchor)
                _, once = np.unique(place, return_index=True)
                found, n = np.unique(anchors[once].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["anchor", "n"])

    counted = (docs.select("text").mapInArrow(count, "anchor long, n long")
               .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"))
    counted = saved(counted, "anchors")
    total = counted.agg(F.sum("n")).first()[0] or 0
    hot = [r[0] for r in counted.where(F.col("n") * HOT_SHARE > total).select("anchor").collect()]
    bit = F.pmod("anchor", F.lit(BITMAP_BITS))
    parts = counted.groupBy(F.shiftright(bit, 15).alias("part")).agg(
        F.bitmap_construct_agg(bit.bitwiseAND(F.lit(32767))).alias("bits"))
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        bitmap[part * 4096:(part + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return bitmap, np.sort(np.array(hot, np.int64)), total


def _candidates(docs: DataFrame, window: int, anchor: int, shift: int) -> DataFrame:
    """Windows with a recurring anchor, as lists by bucket.

    Windows that occur twice among those a task has at hand are confirmed there
    (bucket -1), with one place for each shard; for the others of the corpus to
    meet, one copy without a place (start -1) goes on.  So a window of a passage that a third of all documents
    share is one entry for very many documents.  Buckets follow the anchor, or for a hot anchor
    the window itself.
    """
    bitmap, hot, total = _recurring_anchors(docs, window, anchor)
    buckets = 1 + total * (window - anchor) // 2 // _BUCKET_WINDOWS
    shared = docs.sparkSession.sparkContext.broadcast((bitmap, hot))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, hot = shared.value
        parts, size = [], 0
        for batch in batches:
            keys, copied, at = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False), 0
            for texts in text_slices(batch.column(1).cast(pa.large_binary())):
                text, start, _, anchors, windows = hashed_windows(texts, window, anchor)
                bit = anchors.view(np.int64) % BITMAP_BITS
                rows = np.flatnonzero(bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                spread = np.where(np.isin(anchors[rows].view(np.int64), hot), windows[rows], anchors[rows])
                parts.append((_mixed(spread) % np.uint64(buckets), windows[rows], keys[at + text[rows]],
                              np.where(copied[at + text[rows]], -1, start[rows])))
                at += len(texts)
                size += len(rows)
                if size >= _TOGETHER:
                    yield _once_each(parts, shift)
                    parts, size = [], 0
        if parts:
            yield _once_each(parts, shift)

    return docs.select("key", "text", "copied").mapInArrow(
        find, "bucket long, windows array<long>, keys array<long>, starts array<long>")


def _one_a_shard(windows: np.ndarray, keys: np.ndarray, starts: np.ndarray, shift: int) -> np.ndarray:
    """Index of the first place of each window in each shard; the places come sorted by window and key."""
    rows = np.flatnonzero(starts >= 0)
    shard, window = keys[rows].view(np.uint64) >> np.uint64(shift), windows[rows]
    return rows[np.r_[True, (shard[1:] != shard[:-1]) | (window[1:] != window[:-1])][:len(rows)]]


def _once_each(parts: list[tuple[np.ndarray, ...]], shift: int) -> pa.RecordBatch:
    """Places of the windows that these parts hold twice, and one entry for every distinct window."""
    bucket, windows, key, start = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.lexsort((key, windows))
    bucket, windows, key, start = bucket[order], windows[order], key[order], start[order]
    first = np.flatnonzero(np.r_[True, windows[1:] != windows[:-1]][:len(windows)])
    n = np.diff(np.r_[first, len(windows)])
    again = np.flatnonzero(np.repeat(n > 1, n))
    twice = again[_one_a_shard(windows[again], key[again], start[again], shift)]
    place = np.where(n > 1, -1, start[first])
    order = np.argsort(bucket[first], kind="stable")
    place, first = place[order], first[order]
    return _lists(np.r_[np.full(len(twice), -1), bucket[first].astype(np.int64)],
                  np.r_[windows[twice], windows[first]].view(np.int64),
                  np.r_[key[twice], key[first]], np.r_[start[twice], place])


def _lists(group: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each run of equal group numbers, with its part of every column as a list."""
    begin = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][:len(group)])
    offsets = pa.array(np.r_[begin, len(group)].astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(group[begin]), *lists],
                                      ["bucket", "windows", "keys", "starts"])


def _runs(keys: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Windows that begin at consecutive words of a text as (key, first, last)."""
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + 1)][:len(keys)]
    end = np.r_[new[1:], True][:len(keys)]
    return [keys[new], starts[new], starts[end]]


def _confirmed(candidates: DataFrame, shift: int) -> DataFrame:
    """Runs of windows that occur at least twice, each once or more in every shard: key, first and last start word."""
    schema = "key long, first long, last long"
    names = ["key", "first", "last"]

    def compare(bucket: pa.Table) -> pa.Table:
        windows, keys, starts = (np.concatenate([c.values.to_numpy() for c in bucket[x].combine_chunks()])
                                 for x in ("windows", "keys", "starts"))
        order = np.lexsort((keys, windows))
        same = windows[order][1:] == windows[order][:-1]
        rows = order[np.r_[False, same] | np.r_[same, False]]
        rows = rows[_one_a_shard(windows[rows], keys[rows], starts[rows], shift)]
        return pa.table(_runs(keys[rows], starts[rows]), names)

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, starts in zip(batch.column(0), batch.column(1), strict=True):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in _runs(keys.values.to_numpy(), starts.values.to_numpy())], names)

    across = candidates.where("bucket >= 0").groupBy("bucket").applyInArrow(compare, schema)
    within = candidates.where("bucket < 0").select("keys", "starts").mapInArrow(join_up, schema)
    return across.union(within)


def _alike(one: np.ndarray, other: np.ndarray) -> int:
    """How many words two texts of the same length have in common from their start on."""
    at, step = 0, 64
    while at < len(one):
        differ = one[at:at + step] != other[at:at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 4 * step
    return len(one)


def _joined(runs: Iterable[tuple[int, int, int]]) -> dict[int, list[list[int]]]:
    """First and last start word by key, of windows whose runs overlap or follow on each other as one run."""
    joined: dict[int, list[list[int]]] = defaultdict(list)
    for key, first, last in sorted(runs):
        spans = joined[key]
        if spans and first <= spans[-1][1] + 1:
            spans[-1][1] = max(last, spans[-1][1])
        else:
            spans.append([first, last])
    return joined


class PassageFinder:
    """Finds where texts share at least a window of words with any of some passages.

    The automaton holds the passages in blocks of half a window, one after
    another: a window of a passage always holds a whole block.  From each block
    found, the text is compared with the passage in both directions.

    A word is written as two letters, the first from ``LOW`` on and the second
    below.  A state of the automaton looks through its next letters one by one,
    and with a letter for each word the first state would have thousands.
    """

    LOW = 256
    UNKNOWN = "\0\0"

    def __init__(self, passages: list[list[bytes]], window: int):
        self.window, self.block = window, (window + 1) // 2
        self.letters = {word: chr(self.LOW + i // self.LOW) + chr(i % self.LOW)
                        for i, word in enumerate(dict.fromkeys(chain.from_iterable(passages)))}
        spelled = dict.fromkeys("".join(map(self.letters.__getitem__, words)) for words in passages)
        places: dict[str, list[tuple[int, int]]] = {}
        for i, passage in enumerate(spelled):
            for at in range(0, len(passage) // 2 - self.block + 1, self.block):
                places.setdefault(passage[2 * at:2 * (at + self.block)], []).append((i, at))
        self.passages = [self._numbers(passage) for passage in spelled]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for block, where in places.items():
            self.automaton.add_word(block, where)
        self.automaton.make_automaton()

    @staticmethod
    def _numbers(spelled: str) -> np.ndarray:
        """One number for the two letters of each word."""
        return np.frombuffer(spelled.encode("utf-32-le", "surrogatepass"), np.uint64)

    def covered(self, words: list[bytes]) -> bytearray:
        """A flag for every word of a text: 1 if it lies in such a shared stretch."""
        flags = bytearray(len(words))
        if not self.passages or len(words) < self.window:
            return flags
        spelled = "".join(map(self.letters.get, words, repeat(self.UNKNOWN)))
        text = self._numbers(spelled)
        compared: dict[tuple[int, int], int] = {}
        for end, places in self.automaton.iter(spelled):
            start = end // 2 - self.block + 1
            for i, at in places:
                passage = self.passages[i]
                before, after = min(start, at), min(len(text) - start, len(passage) - at)
                if (flags.find(0, start - before, start + after) < 0
                        or compared.get((i, start - at), 0) > start):
                    continue
                first = start - _alike(text[start - before:start][::-1], passage[at - before:at][::-1])
                last = start + _alike(text[start:start + after], passage[at:at + after])
                compared[i, start - at] = last
                if last - first >= self.window:
                    flags[first:last] = b"\1" * (last - first)
        return flags


def _with_shards(docs: DataFrame) -> tuple[DataFrame, int]:
    """Documents with key, shard and copied, and by how many bits a key is shifted to give its shard.

    ``copied`` marks rows of which there are very many alike.  All their words
    occur elsewhere, so they need no shard, and no shard has to hold them all.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    sizes = saved(docs.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("size")),
                  "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shift = 64 - max(1, (total // _SHARD_BYTES).bit_length())
    # Written, so that Spark sees how few these are and need not shuffle the texts to mark them.
    many = saved(sizes.where(F.col("n") >= _MANY_COPIES).select("key", F.lit(True).alias("copied")), "copied")
    return docs.join(many, "key", "left").select(
        "doc_id", "text", "key", F.shiftrightunsigned("key", shift).alias("shard"),
        F.coalesce("copied", F.lit(False)).alias("copied")), shift


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS,
                    keep_text: bool = True) -> DataFrame:
    """Every document without the words of passages that also occur elsewhere.

    A word goes if a window of ``window`` consecutive words covers it whose
    words also start at any other place, in the same document or another.
    Returns doc_id, n_words, n_removed, kept_sha256 and, with ``keep_text``,
    kept_text (the words that stay, joined by a space).  A null text has no words; a null doc_id is
    kept; a repeated row counts as another place, so both lose its windows.
    """
    prepare(docs.sparkSession)
    docs, shift = _with_shards(docs)
    runs = _confirmed(saved(_candidates(docs, window, anchor, shift), "windows"), shift)
    runs = runs.withColumn("shard", F.shiftrightunsigned("key", shift))
    schema = schema_with(docs, "doc_id", "n_words long, n_removed long, kept_sha256 string"
                         + ", kept_text string" * keep_text)
    names = schema.names

    def rows(ids: pa.Array, split: list[list[bytes]], flags: list[bytearray]) -> pa.RecordBatch:
        kept = [b" ".join(compress(w, f.translate(_FLIP))) for w, f in zip(split, flags, strict=True)]
        columns = [ids, pa.array([len(w) for w in split], pa.int64()), pa.array([sum(f) for f in flags], pa.int64()),
                   pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())]
        if keep_text:
            columns.append(pa.array(kept, pa.binary()).cast(pa.string()))
        return pa.RecordBatch.from_arrays(columns, names)

    def cut(shard: pa.Table, runs: pa.Table) -> pa.Table:
        passages = _joined(zip(*(runs[c].to_pylist() for c in ("key", "first", "last")), strict=True))
        texts, words = shard["text"].cast(pa.large_binary()), []
        for i, key in enumerate(shard["key"].to_pylist()):
            if spans := passages.pop(key, None):
                split = texts[i].as_py().split()
                words += [split[first:last + window] for first, last in spans]
        finder, found, at = PassageFinder(words, window), [], 0
        for part in text_slices(texts):
            split = [t.split() for t in part]
            ids = shard["doc_id"].slice(at, len(part)).combine_chunks()
            found.append(rows(ids, split, [finder.covered(w) for w in split]))
            at += len(part)
        return pa.Table.from_batches(found) if found else pa.table([[]] * len(names), names)

    def cut_copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1).cast(pa.large_binary())):
                split = [t.split() for t in part]
                flags = [bytearray([len(w) >= window]) * len(w) for w in split]
                yield rows(batch.column(0).slice(at, len(part)), split, flags)
                at += len(part)

    sharded = (docs.where("not copied").select("shard", "key", "doc_id", "text").groupBy("shard")
               .cogroup(runs.groupBy("shard")).applyInArrow(cut, schema))
    return sharded.union(docs.where("copied").select("doc_id", "text").mapInArrow(cut_copied, schema))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words, removed words and a digest of what stays, for every document."""
    return without_repeats(read_table(spark, base_dir, "documents"), keep_text=False)
