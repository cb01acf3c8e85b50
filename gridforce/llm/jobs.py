"""One job for each corpus operator, over the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridforce.llm import decontamination, html_text, language_model, lexical_search, license_scan, mixing, near_duplicates, quality, repeated_bytes, repeated_passages, sharding, token_files
from gridforce.session import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_definition(folder: str | None = None) -> str:
    """JSON text of the tokenizer in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that also start elsewhere."""
    return repeated_bytes.repeated_bytes(read_table(spark, folder, "documents"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share passages with others, and which of these to remove."""
    return repeated_passages.repeated_passages(read_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of each document, and the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mixture by source weights takes each document."""
    return mixing.mixture_report(read_table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a language model learnt from nine tenths of them."""
    return language_model.scores(read_table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that also stand in a benchmark item."""
    return decontamination.contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of each document, and whether to keep it."""
    return quality.quality_report(read_table(spark, folder, "documents"))


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of each document, equal texts together."""
    return sharding.shard_report(read_table(spark, folder, "documents"))


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, as read back from the files they were written to."""
    return token_files.token_report(read_table(spark, folder, "documents"), tokenizer_definition())


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_scan.license_report(read_table(spark, folder, "documents"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
