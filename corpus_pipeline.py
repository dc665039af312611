"""From raw documents to packed training sequences.

Bad documents go first, then lines that repeat elsewhere, then near-duplicates.
What is left is mixed to the target weights and packed. Each stage reads what the
one before it has stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.line_dedup import drop_repeated_lines
from daybook.llm.line_quality import kept_good, trained
from daybook.llm.mixing import corpus_mixture, mixed
from daybook.llm.packing import pack
from daybook.llm.simhash_dedup import keep_one_of_each
from daybook.llm.tables import stored, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good.

    Texts without a word fare like most documents that the labels cover.
    """
    return kept_good(docs, trained(docs, table(spark, sf_dir, "labels")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one; a text may become empty, but its row stays."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; all texts without a word are one group."""
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the weights of their sources, some of them twice."""
    return mixed(docs, corpus_mixture())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens into training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table ``documents`` of a folder.

    All columns that the documents have pass through the stages up to the mixing. Null texts stay null until they are
    packed as empty ones. An empty table gives no pieces.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
