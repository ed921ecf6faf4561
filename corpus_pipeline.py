"""From raw documents to packed training sequences, one stage at a time.

Each stage takes ``(spark, docs, root)`` and works on everything its predecessor kept.  ``run`` writes
each stage's result as Parquet under the session's shared checkpoint folder and reads it back for the
next, so a stage that fails never repeats the ones before it.

The pseudonyms depend on the session setting ``spark.storylens.pseudonymSecret``.  Set it to get the same ones
in every session, or to reverse them later.  Where it is unset, a random secret is drawn for the session.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens import session
from storylens.llm import packing, pseudonyms, quality_rules, queries, simhash_dedup, source_mixing
from storylens.llm.common import word_count
from storylens.tables import read_table

KEY_SETTING = "spark.storylens.pseudonymSecret"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_sound(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.assess(docs).where("kept").select(*COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs, shingle=4, max_bits=4).select(*COLUMNS)


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret for pseudonyms; drawn now if none is set."""
    if not spark.conf.get(KEY_SETTING, ""):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def hide_personal_values(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal values in the texts by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark)).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    sized = docs.withColumn("size", word_count(F.col("text")))
    mixed = source_mixing.apply_mix(source_mixing.mix(sized))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.training_sequences(docs, queries.tokenizer_file())


STAGES = [
    ("quality rules", keep_sound),
    ("near duplicates", drop_copies),
    ("personal values", hide_personal_values),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a warehouse root; returns the training sequences."""
    docs = read_table(spark, root, "documents")
    folder = session.new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
