"""From raw documents to token files: rules, duplicates, benchmark passages, mixture, tokens.

Each stage gets the documents that the stage before it kept, written as Parquet and read again, so that a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridforce.llm.decontamination import contamination
from gridforce.llm.jobs import tokenizer_definition
from gridforce.llm.mixing import mixture
from gridforce.llm.near_duplicates import near_duplicates
from gridforce.llm.quality import measured
from gridforce.llm.token_files import token_report
from gridforce.session import read_table, stage_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    # Stored first: a filter on the verdict would be pushed into its expressions and repeat them many times.
    return stage_table(measured(docs).select(*docs.columns, "kept"), "judged").where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the table `benchmark` in the folder."""
    found = contamination(docs, read_table(spark, folder, "benchmark")).where("n_hit > 0").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture takes them."""
    return docs.join(mixture(docs).select("doc_id"), "doc_id").select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token files."""
    return token_report(docs, tokenizer_definition())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixture", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents` in the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
