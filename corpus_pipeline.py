"""From raw documents to token ids: five stages, each written to the shared folder before the next one reads it.

``run`` applies all stages to the ``documents`` table of a folder. Every stage
takes (session, documents, tables folder); all but the last return documents
with the same columns, further ones included. Documents without text have no
quality and go in the first stage; an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.bpe import encode_column
from changelake.llm.contamination import find_contamination, remove_spans
from changelake.llm.line_quality import GOOD, fit_quality
from changelake.llm.line_templates import drop_recurring_lines
from changelake.llm.near_duplicates import near_duplicate_groups
from changelake.llm.tables import read, stored


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date with the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = fit_quality(docs, read(spark, tables_dir, "labels")).score(docs)
    return scored.where(F.col("__quality") >= GOOD).drop("__quality")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents."""
    return _measured(drop_recurring_lines(docs).drop("__dropped"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, and those without an id."""
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _measured(remove_spans(find_contamination(docs, read(spark, tables_dir, "benchmark"))))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its token ids (little-endian 32-bit integers) and their number.

    Columns ``ids`` and ``n_tokens`` that the documents already have are replaced.
    """
    encoded = encode_column(docs.drop("ids", "n_tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), out="ids")
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
