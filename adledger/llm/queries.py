"""The corpus operators with production settings, on a folder of tables.

Each function takes a session and the folder, reads whole tables and returns
one row per document, page, conversation or neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm import (
    chat_format, collocations, exact_dedup, language, language_model, main_text, mixing, near_dedup, packing, quality, repeated_text, top_k, whitening,
)
from adledger.llm.frames import held_out
from adledger.sources.tables import table_path

QUALITY_THRESHOLD = 0.3

# The mix: broad web sources against a smaller curated set, languages by weight.
# Documents in other languages or without one have a small share.
MIX_WEIGHTS = {
    "domain": {"web": 0.6, "curated": 0.4},
    "language": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, mixing.NONE: 0.01, mixing.OTHERS: 0.01},
}
CURATED_SOURCES = ["src1", "src2", "src3", "src4", "src5"]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def repeated_text_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere too."""
    found = repeated_text.remove_repeated_text(_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("spans").isNull(), 0).otherwise(F.size("spans")).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), packing.default_tokenizer())


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Counts and digests of all conversations, read back from their formatted texts."""
    return chat_format.conversation_digests(chat_format.format_conversations(turns))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For each document the one that stays for its text."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    return main_text.extract_main_text(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def mix_columns() -> dict[str, Column]:
    """How a document's nodes in the mix are found."""
    domain = F.when(F.col("source").isin(CURATED_SOURCES), "curated").otherwise("web")
    return {"domain": domain, "language": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the mix, once for each epoch they are used in."""
    return mixing.mix(_table(spark, root, "documents"), mix_columns(), MIX_WEIGHTS)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = _table(spark, root, "embeddings").select("vec_id", top_k.whole_components(F.col("embedding")).alias("vector"))
    return top_k.top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs = _table(spark, root, "documents")
    model = quality.fit_quality(docs, _table(spark, root, "labels").filter(~held_out("doc_id")))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, root, "documents")
    model = language.fit_languages(docs.filter(~held_out("doc_id")))
    return language.identify_language(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For each document the group of near-duplicates it belongs to."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among those that occur at least 100 times."""
    return collocations.find_collocations(_table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's four strongest components, uncorrelated and with variance one."""
    vectors = _table(spark, root, "embeddings").select("vec_id", top_k.whole_components(F.col("embedding")).alias("vector"))
    return whitening.whiten(vectors)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is to a language model that learned from four fifths of them."""
    docs = _table(spark, root, "documents")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = language_model.fit_language_model(docs.filter(~unseen))
    return language_model.score_texts(docs, model).select(
        "doc_id", unseen.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
