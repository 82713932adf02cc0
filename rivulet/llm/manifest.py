"""A dataset's Merkle manifest: one root digest, and for each row a proof that it belongs to it.

The rows of each group (a language) are the leaves of a tree in order, and the
groups' roots are those of one tree above.  The trees are worked through by
time-forward processing.  Nodes have labels in which children come before their
parents, and a priority queue ordered by label delivers every child's digest to
its parent.  A sweep in reversed order then delivers to each child the rest of
its proof.  Within a block of neighbouring leaves the queue is a heap; between
blocks it is Spark's shuffle by tree and position, so it may exceed any memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.common import prepare, read_table, saved

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 10                # tree levels within a block, so 1,024 leaves
_BLOCK = 1 << LEVELS
_PROOF = "proof array<struct<before: string, after: string>>, roots array<string>"


def field_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row's values, each with its size in bytes; a null is a dash."""
    def part(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


class Block:
    """Up to ``levels`` tree levels over a run of neighbouring nodes, labelled level by level."""

    def __init__(self, leaves: int, levels: int):
        self.first, self.sizes = [0], [leaves]
        for _ in range(levels):
            self.first.append(self.first[-1] + self.sizes[-1])
            self.sizes.append((self.sizes[-1] + 1) // 2)

    def digests(self, leaves: list[str]) -> list[str]:
        """Digest of every node by label; the last is that of the block."""
        found, level, queue = list(leaves), 0, []
        if len(self.first) > 1:
            queue = [(self.first[1] + i // 2, i, digest) for i, digest in enumerate(leaves)]    # sorted, so a heap
        while queue:
            label, received = queue[0][0], []
            while queue and queue[0][0] == label:
                received.append(heappop(queue)[2])
            digest = sha256("".join(received).encode()).hexdigest()
            found.append(digest)
            while level + 1 < len(self.first) and label >= self.first[level + 1]:
                level += 1
            if level + 1 < len(self.first):
                parent = self.first[level + 1] + (label - self.first[level]) // 2
                heappush(queue, (parent, label, digest))
        return found

    def proofs(self, digests: list[str], above: list[dict]) -> list[list[dict]]:
        """For each leaf the digests beside its way up, ending with the way from the block upwards."""
        found: list[list[dict]] = [[]] * self.sizes[0]
        level = len(self.first) - 1
        queue = [(-self.first[level], above)]
        while queue:
            label, rest = heappop(queue)
            label = -label
            while label < self.first[level]:
                level -= 1
            at = label - self.first[level]
            if level == 0:
                found[at] = rest
                continue
            left = self.first[level - 1] + 2 * at
            if 2 * at + 1 == self.sizes[level - 1]:
                heappush(queue, (-left, [{"before": "", "after": ""}, *rest]))
            else:
                heappush(queue, (-left, [{"before": "", "after": digests[left + 1]}, *rest]))
                heappush(queue, (-left - 1, [{"before": digests[left], "after": ""}, *rest]))
        return found


def _block(nodes: pa.Table) -> tuple[pa.Table, Block, list[str]]:
    """A block's nodes in order, its levels and all its digests."""
    nodes = nodes.sort_by("position")
    size = nodes["n"][0].as_py()
    block = Block(len(nodes), min(LEVELS, (size - 1).bit_length()))
    return nodes, block, block.digests(nodes["digest"].to_pylist())


def _raised(nodes: DataFrame) -> DataFrame:
    """One node for each block of ``nodes`` (tree, position, n: the tree's nodes, digest)."""
    schema = nodes.select("tree", "position", "n", "digest").schema

    def up(key: tuple, rows: pa.Table) -> pa.Table:
        _, _, digests = _block(rows)
        blocks = -(-rows["n"][0].as_py() // _BLOCK)
        return pa.table([[key[0].as_py()], [key[1].as_py()], [blocks], [digests[-1]]], names=schema.names)

    return (nodes.select("tree", "position", "n", "digest")
            .groupBy("tree", F.shiftright("position", LEVELS).alias("block")).applyInArrow(up, schema))


def _lowered(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their proofs, from those of their blocks (tree, position, proof, roots)."""
    schema = StructType([*nodes.schema.fields, *StructType.fromDDL(_PROOF).fields])

    def down(rows: pa.Table, tops: pa.Table) -> pa.Table:
        rows, block, digests = _block(rows)
        top = tops.slice(0, 1).to_pylist()[0]
        proofs = pa.array(block.proofs(digests, top["proof"]), tops.schema.field("proof").type)
        roots = pa.array([top["roots"]] * len(rows), tops.schema.field("roots").type)
        return rows.append_column("proof", proofs).append_column("roots", roots)

    return (nodes.groupBy("tree", F.shiftright("position", LEVELS).alias("block"))
            .cogroup(above.groupBy("tree", F.col("position").alias("block"))).applyInArrow(down, schema))


def _proved(nodes: DataFrame, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with their proofs; ``top`` gives those of the trees' roots."""
    blocks = saved(_raised(nodes), "manifest-blocks")
    whole = blocks.where("n > 1").isEmpty()
    return _lowered(nodes, saved(top(blocks) if whole else _proved(blocks, top), "manifest-proofs"))


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with their position in their tree and its size n.

    Sorted ranges are written with a running id.  Only the ranges' sizes are then
    added up, so no tree passes through one task.
    """
    by = [F.col("tree"), *map(F.col, order)]
    ranged = saved(leaves.repartitionByRange(*by).sortWithinPartitions(*by)
                   .withColumn("running", F.monotonically_increasing_id()), "manifest-leaves")
    ranged = ranged.withColumn("range", F.shiftright("running", 33))
    sizes = ranged.groupBy("tree", "range").agg(F.min("running").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    until = F.sum("size").over(tree.orderBy("range"))
    shifts = saved(sizes.select("tree", "range", (until - F.col("size") - F.col("first")).alias("shift"),
                                F.sum("size").over(tree).alias("n")), "manifest-ranges")
    return (ranged.join(shifts, ["tree", "range"]).withColumn("position", F.col("running") + F.col("shift"))
            .drop("range", "running", "shift"))


def _root_of_roots(roots: DataFrame) -> DataFrame:
    """Proofs of the groups' roots: they are the leaves of one more tree, in the order of the groups."""
    leaves = _numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    proved = _proved(leaves, lambda root: root.select(
        "tree", "position", F.array().cast("array<struct<before: string, after: string>>").alias("proof"),
        F.array("digest").alias("roots")))
    return proved.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "proof",
                         F.concat(F.array("digest"), "roots").alias("roots"))


def with_proofs(docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS, group: str = "lang",
                carried: dict[str, Column] | None = None) -> DataFrame:
    """Leaf digest, group root, root and proof of every row: doc_id, leaf, subroot, root and proof.

    Leaves are in the order of doc_id within their group and groups in that of
    their names, null first; rows with the same doc_id are in the order of their
    digests.  Repeated rows are leaves of their own, and an empty table has no
    rows.  ``carried`` names further columns of the result, computed from
    ``docs``; other columns are ignored.
    """
    prepare(docs.sparkSession)
    extra = carried or {}
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                         "doc_id", field_digest([F.col(f) for f in fields]).alias("digest"),
                         F.struct(F.lit(0).alias(""), *[c.alias(name) for name, c in extra.items()]).alias("extra"))
    # Cutting into ranges reads its input twice, so whole texts are hashed before it.
    leaves = saved(leaves, "manifest-digests")
    proved = _proved(_numbered(leaves, ["doc_id", "digest"]), _root_of_roots)
    return proved.select("doc_id", F.col("digest").alias("leaf"), F.col("roots")[0].alias("subroot"),
                         F.col("roots")[1].alias("root"), "proof", *[F.col("extra")[name].alias(name) for name in extra])


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of all documents, and a trial of it: one row in seven is altered and must fail its proof."""
    docs = read_table(spark, base_dir, "documents")
    altered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    fields = [F.col(f) + 1 if f == "n_chars" else F.col(f) for f in DOCUMENT_FIELDS]
    proved = with_proofs(docs, carried={"altered": F.when(altered, field_digest(fields))})
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    found = folded(F.coalesce("altered", "leaf"), F.col("proof"))
    return (proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          found.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
