"""From raw documents to token files for training.

Each stage takes what the one before kept, written to shared storage in between:
drop texts of low quality, keep one document of each group of similar ones, drop
documents that hold benchmark items, mix the sources, and write token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vialtrack.llm import decontamination, quality_model, similar_documents, source_mix, token_files
from vialtrack.llm.staging import staged
from vialtrack.session import new_run_id, work_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return quality_model.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return similar_documents.distinct_documents(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source up to its share, some more than once."""
    return source_mix.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids and return them as the files have them."""
    path = work_path(spark, "llm", f"corpus-{new_run_id()}")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality", keep_good),
    ("similar documents", keep_distinct),
    ("benchmarks", keep_clean),
    ("mix", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over ``documents``; the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return docs
