"""Near-duplicate documents by SimHash fingerprints in a Gray-ordered hierarchical index.

Fingerprints that differ in few bits agree in whole stretches of bits.  The
upper nodes of the index are such shared patterns (a mask and the bits under
it); a node with too many fingerprints gets child nodes with wider masks.  In a
leaf the fingerprints lie in Gray order, in small groups whose own shared bits
rule out most groups before any of their members are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rivulet.llm.common import prepare, read_table, saved, text_slices
from rivulet.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
LEAF_FINGERPRINTS = 1024       # a node with more is divided further
_GROUP = 32                    # neighbours in Gray order that share one pattern


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; 0 without words."""
    words = text.lower().split()           # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    n = len(words) - size + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit integer; a null text counts as empty."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of(t, shingle_words)
                 for part in text_slices(texts.cast(pa.large_binary())) for t in part]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return hashed(text)


def leaf_links(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of a leaf, the index of the first one that links lead to."""
    gray = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):     # rank in Gray order
        gray ^= gray >> np.uint64(shift)
    order = np.argsort(gray)
    f = prints[order]
    starts = np.arange(0, len(f), _GROUP)
    sizes = np.diff(np.r_[starts, len(f)])
    ones = np.bitwise_and.reduceat(f, starts)
    shared = ones | np.bitwise_and.reduceat(~f, starts)
    root, waiting = np.arange(len(f)), np.ones(len(f), bool)
    for seed in range(len(f)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached:
            own = f[reached.pop()]
            # A group goes as a whole if its shared bits already differ too often.
            near = np.bitwise_count((own ^ ones) & shared) <= max_bits
            rows = np.flatnonzero(np.repeat(near, sizes) & waiting)
            rows = rows[np.bitwise_count(f[rows] ^ own) <= max_bits]
            waiting[rows] = False
            root[rows] = seed
            reached.extend(rows.tolist())
    result = np.empty(len(f), np.int64)
    result[order] = order[root]
    return result


def _bits(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _parts(bits: list[int], n: int) -> list[int]:
    """Divide bit positions into n runs of about equal length, each as a mask."""
    edges = [len(bits) * i // n for i in range(n + 1)]
    return [sum(1 << b for b in bits[i:j]) for i, j in zip(edges, edges[1:], strict=False)]


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints (columns print, node) that join up whatever is near.

    With d differing bits allowed, two near fingerprints agree on at least two
    of d + 2 stretches of bits, so they meet in the node of such a pair.  Of the
    free bits of an overfull node they again agree on one of d + 1 stretches.
    """
    stretches = _parts(list(range(64)), max_bits + 2)
    masks = {0: [a | b for a, b in combinations(stretches, 2)]}
    members, found = prints.select(F.lit(0).cast("long").alias("mask"), "print", "node"), []
    while True:
        children = F.create_map(*[column for mask, wider in masks.items()
                                  for column in (_bits(mask), F.array(*map(_bits, wider)))])[F.col("mask")]
        members = members.select(F.explode(children).alias("mask"), "print", "node").withColumn(
            "pattern", F.col("mask").bitwiseAND(F.col("print")))
        nodes = saved(members.groupBy("mask", "pattern").agg(F.count("*").alias("n")).where("n > 1"), "nodes")
        leaves = nodes.where(F.col("n") <= LEAF_FINGERPRINTS).drop("n")
        found.append(_within(members.join(leaves, ["mask", "pattern"]), max_bits))
        full = nodes.where(F.col("n") > LEAF_FINGERPRINTS).drop("n")
        if full.isEmpty():
            break
        members = saved(members.join(full, ["mask", "pattern"]).select("mask", "print", "node"), "members")
        masks = {m: [m | p for p in _parts([b for b in range(64) if not m >> b & 1], max_bits + 1)]
                 for m in {x for row in masks.values() for x in row}}
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def _within(members: DataFrame, max_bits: int) -> DataFrame:
    @F.arrow_udf("array<struct<a: long, b: long>>")
    def linked(leaves: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in leaves:
            rows = []
            for leaf in batch:
                prints, nodes = (x.to_numpy(zero_copy_only=False) for x in leaf.values.flatten())
                root = leaf_links(prints.view(np.uint64), max_bits)
                moved = np.flatnonzero(root != np.arange(len(root)))
                rows.append([{"a": a, "b": b} for a, b in
                             zip(nodes[moved].tolist(), nodes[root[moved]].tolist(), strict=True)])
            yield pa.array(rows, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    leaves = members.groupBy("mask", "pattern").agg(F.collect_list(F.struct("print", "node")).alias("leaf"))
    return leaves.select(F.explode(linked("leaf")).alias("l")).select("l.a", "l.b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint, component_id.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest doc_id that links lead
    to.  Texts without words, null ones included, have fingerprint zero and are
    linked like others.  Rows with the same doc_id are one document that links
    all their fingerprints.  A null doc_id takes no part and gets a null
    component_id.
    """
    prepare(docs.sparkSession)
    hashed = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "prints")
    known = hashed.where("doc_id is not null")
    # Equal fingerprints are one: its node is the smallest doc_id that has it.
    prints = saved(known.groupBy("print").agg(F.min("doc_id").cast("long").alias("node"),
                                              F.count("*").alias("n")), "distinct")
    links = _links(prints, max_bits)
    repeated = known.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    same_id = known.join(repeated, "doc_id", "left_semi").join(prints, "print").select("doc_id", "node")
    roots = components(links.union(same_id))
    grouped = saved(prints.join(roots, "node", "left").where("n > 1 or root is not null")
                    .select("print", F.coalesce("root", "node").alias("component_id")), "groups")
    return hashed.join(grouped, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
