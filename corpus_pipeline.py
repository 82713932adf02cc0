"""Corpus pipeline: from crawled documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and returns the documents that go on,
with the columns of ``documents``; the last returns the packed pieces with their
token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import read_table, saved
from rivulet.llm.language import with_document_language
from rivulet.llm.mixing import mixed
from rivulet.llm.packing import WORD_MODEL, pack_documents
from rivulet.llm.secret_scan import redacted
from rivulet.llm.simhash import near_duplicates


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose text is in no known language."""
    return with_document_language(docs, "found language").where(F.col("found language.kept")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows with the same doc_id one stays; rows without a doc_id all stay.
    """
    groups = saved(near_duplicates(docs), "near-duplicates")
    dropped = groups.where("doc_id != component_id").select("doc_id")
    again = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti")
    if not again.isEmpty():
        kept = kept.join(again, "doc_id", "left_anti").unionByName(
            kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put a placeholder in the place of every secret."""
    return redacted(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draw the training mixture."""
    return mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the mixture into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_MODEL), keep_ids=True)


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mixture", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
