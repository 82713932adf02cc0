"""Mixing a corpus to target weights along a tree of domain, language and source.

A token budget is handed down the tree by weight.  A node can take no more than
its documents give in the allowed number of epochs; what it cannot take goes to
its siblings first, and only what they cannot take either to other branches.
Every leaf then repeats whole epochs of its documents and fills the rest with a
prefix of the next epoch's seeded order.  Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import read_table, saved

LEVELS = ("domain", "language", "branch")
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
EXPONENT = 0.7                 # siblings without given weights: tokens to this power
EPOCHS = 4                     # times that a document may be used
BUDGET = 1.0                   # tokens of the mixture per token of the corpus
SEED = 7
NONE = "(none)"

_DIGITS = 12                   # bits of the seeded order that one step looks at


def _tree(docs: DataFrame) -> DataFrame:
    """Documents with their place in the tree: a source's name without its number is its domain."""
    place = {"domain": F.regexp_replace("source", r"\d+$", ""), "language": F.col("lang"), "branch": F.col("source")}
    return docs.select(F.struct("*").alias("row"), *[F.coalesce(c, F.lit(NONE)).alias(n) for n, c in place.items()])


def _tokens(text: Column) -> Column:
    """Words of a text, the unit of the budget."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _order(doc_id: Column, epoch: Column) -> Column:
    """A document's place in the seeded order of an epoch, from 0 to 2**60."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(SEED), epoch), 4)


def allotted(leaves: DataFrame, weights: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """Leaves (the levels and their ``size`` in tokens) with their ``budget`` of tokens.

    ``weights`` gives the target weights of a level's values among siblings; a
    value that it lacks has the smallest of them.
    """
    nodes = leaves.groupBy(F.lit(0).alias("root")).agg((F.sum("size") * budget).alias("budget"))
    above: list[str] = ["root"]
    for level in LEVELS:
        path = [*above, level]
        children = leaves.withColumn("root", F.lit(0)).groupBy(*path).agg(F.sum("size").alias("size"))
        given = weights.get(level)
        named = F.create_map(*[F.lit(x) for pair in given.items() for x in pair])[F.col(level)] if given else None
        weight = F.coalesce(named, F.lit(min(given.values()))) if given else F.pow("size", F.lit(EXPONENT))
        children = (children.where("size > 0").withColumns({"most": F.col("size") * float(EPOCHS), "weight": weight})
                    .join(nodes, above))
        # In rising order of room for its weight, a child is filled to the brim
        # as long as its room is less than its share of what the ones before leave.
        siblings = Window.partitionBy(*above)
        before = siblings.orderBy(F.col("most") / F.col("weight"), level).rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
        rest = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        children = children.withColumn("share", left / rest)
        full = F.col("most") <= F.col("weight") * F.col("share")
        children = children.withColumn("common", F.max(F.when(~full, F.col("share"))).over(siblings))
        nodes = children.select(*path, F.when(full, F.col("most")).otherwise(F.col("weight") * F.col("common"))
                                .alias("budget"))
        above = path
    return leaves.join(nodes.drop("root"), list(LEVELS), "left").fillna(0.0, ["budget"])


def leaf_plans(sized: DataFrame, weights: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """For each leaf the whole epochs it repeats, and up to which place the next one is used.

    ``sized`` has doc_id, the levels and tokens.  The place is found digit by
    digit from sums over stretches of the seeded order, so no task sorts a
    leaf's documents.
    """
    leaves = sized.groupBy(*LEVELS).agg(F.sum("tokens").alias("size"))
    plans = saved(allotted(leaves, weights, budget).select(
        *LEVELS, F.when(F.col("size") > 0, F.floor(F.col("budget") / F.col("size"))).otherwise(1).alias("epochs"),
        F.when(F.col("size") > 0, F.floor(F.col("budget")) % F.col("size")).otherwise(0).cast("long").alias("rest")),
        "plans")
    docs = sized.join(plans, list(LEVELS)).select(
        *LEVELS, "tokens", "rest", _order(F.col("doc_id"), F.col("epochs")).alias("place"))
    path = Window.partitionBy(*LEVELS).orderBy("part")
    for shift in (60 - _DIGITS, 60 - 2 * _DIGITS):
        part = F.shiftright("place", shift)
        sums = docs.groupBy(*LEVELS, "rest", part.alias("part")).agg(F.sum("tokens").alias("n"))
        sums = sums.withColumn("to", F.sum("n").over(path))
        # The first stretch that no longer fits whole is looked at more closely.
        cut = saved(sums.where("to > rest").groupBy(*LEVELS).agg(
            F.min("part").alias("part"), F.min_by(F.col("rest") - F.col("to") + F.col("n"), "part").alias("left")), "cuts")
        docs = docs.withColumn("part", part).join(cut, [*LEVELS, "part"]).select(
            *LEVELS, "tokens", F.col("left").alias("rest"), "place")
    last = docs.withColumn("to", F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("place")))
    last = last.groupBy(*LEVELS).agg(F.coalesce(F.max(F.when(F.col("to") <= F.col("rest"), F.col("place"))),
                                                F.min("place") - 1).alias("until"))
    return saved(plans.join(last, list(LEVELS), "left").select(*LEVELS, "epochs", F.coalesce("until", F.lit(-1))
                                                               .alias("until")), "plans")


def drawn(placed: DataFrame, plans: DataFrame, doc_id: Column) -> DataFrame:
    """One row for every use of a document, with its ``epoch`` from 0."""
    chosen = placed.join(plans, list(LEVELS))
    uses = F.col("epochs") + (_order(doc_id, F.col("epochs")) <= F.col("until")).cast("long")
    return chosen.where(uses > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), uses - 1))).drop(
        "epochs", "until")


def mixture_plans(docs: DataFrame, weights: dict[str, float], budget: float) -> tuple[DataFrame, DataFrame]:
    """Documents with their leaf and tokens but without their text, and the plans of all leaves."""
    sized = saved(_tree(docs).select("row.doc_id", *LEVELS, _tokens(F.col("row.text")).alias("tokens")), "sized")
    return sized, leaf_plans(sized, {"language": weights}, budget)


def mixed(docs: DataFrame, weights: dict[str, float] = LANGUAGE_WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """The documents of the mixture with their own columns, one row for every use.

    A null language or source is a value of its own.  A document without words
    costs nothing and is used as often as its leaf's whole epochs; rows with the
    same doc_id are used alike; an empty table gives an empty mixture.
    """
    plans = mixture_plans(docs, weights, budget)[1]
    return drawn(_tree(docs), plans, F.col("row.doc_id")).select("row.*")


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mixture of all documents: doc_id, domain, language, source, epoch and tokens."""
    sized, plans = mixture_plans(read_table(spark, base_dir, "documents"), LANGUAGE_WEIGHTS, BUDGET)
    return drawn(sized, plans, F.col("doc_id")).select(
        "doc_id", "domain", "language", F.col("branch").alias("source"), "epoch", "tokens")
