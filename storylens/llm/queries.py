"""Ready-to-run corpus jobs: ``(spark, root) -> DataFrame`` over the tables under a warehouse root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.llm import (
    fill_in_middle, importance, language_id, line_quality, main_text, packing, pseudonyms, quality_rules,
    simhash_dedup, source_mixing, toxicity, vector_dedup)
from storylens.llm.common import checkpointed, word_count
from storylens.tables import read_table

# Pass your own key to ``pseudonyms.pseudonymise``: whoever knows it can reverse the pseudonyms.
SAMPLE_KEY = "sample key"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Per document: base counts, and whether its characters and words look like its language."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = quality_rules.assess(docs)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "closest", "char_distance", "word_distance")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words a mix at the sources' target weights takes."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    return source_mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its text with personal values replaced by pseudonyms of the same format."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, SAMPLE_KEY)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a tokenised document: its place in training sequences of 2048 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SimHash fingerprint and its group of near duplicates."""
    docs = read_table(spark, root, "documents")
    prints = checkpointed(docs.select("doc_id", simhash_dedup.fingerprint(F.col("text"), 4).alias("fp")))
    return simhash_dedup.near_duplicates(prints, max_bits=4).select("doc_id", "fingerprint", "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the probability that it is good, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, root, "labels").where(~held_out & F.col("quality").isNotNull())
    model = line_quality.fit_sample(docs, labels)
    return line_quality.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the probability of each kind of abuse and whether it is toxic."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    chain = toxicity.fit_sample(docs, read_table(spark, root, "labels"))
    return toxicity.classify(docs, chain).select("doc_id", *toxicity.CHAIN, "is_toxic")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its language by compression, learned from three quarters of the documents."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("closest").alias("lang_pred"),
        "score")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per vector: how many others have a cosine of 0.95 or more with it, and its group."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return vector_dedup.near_duplicates(vectors).select("vec_id", "n_links", "component_id", "kept")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per web page: its main text without menus, adverts and other boilerplate."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).select("page_id", "url", "text", "n_chars")


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how it is arranged for learning to fill in the middle, and digests of output and round trip."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = fill_in_middle.rearrange(docs)
    back = fill_in_middle.restored("output", "form")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                        F.sha2(back, 256).alias("restored_sha256"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its weight and score by likeness to the benchmark texts, and its rank if it is drawn."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = importance.resample(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
