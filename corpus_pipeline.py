"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes a session, the documents that its predecessor kept, and the
folder that holds the other tables.  Its result is written before the next stage
reads it, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.llm import decontamination, language_id, line_dedup, packing, simhash_dedup
from sessionlens.llm.documents import saved
from sessionlens.llm.token_ids import tokenizer_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language_id.drop_unidentified(docs, language_id.train(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut blocks of lines that an earlier document holds, and drop documents of which nothing is left."""
    return line_dedup.deduplicate_lines(docs)


def deduplicate_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language ID", identify_language),
    ("line dedup", deduplicate_lines),
    ("SimHash near-dedup", deduplicate_documents),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, saved(docs, "pipeline") if i else docs, data_dir)
    return docs
