"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. Its result is
written as a table and read again, so that a stage never recomputes another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.llm import exact_dedup, mixing, near_dedup, packing, quality, queries
from adledger.llm.frames import held_out, settled
from adledger.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).filter(~held_out("doc_id"))
    model = quality.fit_quality(docs, labels)
    return quality.keep_good(docs, model, queries.QUALITY_THRESHOLD)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target mix asks for; one used in several epochs comes several times."""
    return mixing.mix(docs, queries.mix_columns(), queries.MIX_WEIGHTS).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their place in sequences of 4096, ids included."""
    return packing.pack_documents(docs, packing.default_tokenizer(), keep_ids=True)


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the last one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
