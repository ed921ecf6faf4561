"""Every document operator on NULL, blank, very long and repeated texts, clashing columns and no rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storylens.llm import (
    fill_in_middle, importance, language_id, line_quality, main_text, packing, pseudonyms, quality_rules,
    simhash_dedup, source_mixing, toxicity)
from storylens.llm.common import word_count

LONG = "the long text of a very patient writer goes on and on, " * 2000
ROWS = [(1, None, None), (2, "", "a"), (3, " \n\t ", "a"), (4, LONG, "b"), (5, "same words here", None),
        (5, "same words here", None), (None, "no id", "b"), (8, "ünï © 漢字 \U0001f600 done", "a")]
MODEL = line_quality.Model(weights=line_quality.np.zeros(28), moves=line_quality.np.zeros((2, 2)))

OPERATORS = {
    "quality rules": (quality_rules.assess, "kept"),
    "mixing": (lambda d: source_mixing.mix(d.withColumn("size", word_count(F.col("text")))), "taken"),
    "pseudonyms": (lambda d: pseudonyms.pseudonymise(d, "k"), "n_replaced"),
    "simhash": (lambda d: simhash_dedup.near_duplicates(
        d.withColumn("fp", simhash_dedup.fingerprint(F.col("text")))), "component_id"),
    "packing": (lambda d: packing.pack_documents(
        d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).where("piece = 0"), "sequence_id"),
    "language": (lambda d: language_id.identify(d, {"en": b"the of and words here", "fr": b"le la les et"}), "score"),
    "line quality": (lambda d: line_quality.score(d, MODEL), "score"),
    "toxicity": (lambda d: toxicity.classify(d, None), "toxic"),
    "fill in middle": (fill_in_middle.rearrange, "output"),
    "resampling": (lambda d: importance.resample(d, d), "score"),
    "main text": (lambda d: main_text.extract(d.withColumnRenamed("text", "html")), "n_chars"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(spark, name):
    operator, column = OPERATORS[name]
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumn(
        column, F.lit("old value")).withColumn("doc", F.lit(1))
    out = operator(docs)
    assert len(set(out.columns)) == len(out.columns) and "doc" in out.columns
    rows = out.collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(r[0]) for r in ROWS)
    assert all(r[column] is not None and r[column] != "old value" for r in rows if r["doc_id"] is not None)


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows_give_no_rows(spark, name):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert OPERATORS[name][0](docs).collect() == []


@pytest.mark.parametrize("rows", [[], [(a, b, None, c, None) for a, b, c in ROWS]])
def test_pipeline_stages_run_on_odd_documents(spark, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, spark.createDataFrame(rows, schema), "")
        out.collect()
        if name != "packing":
            assert out.columns == corpus_pipeline.COLUMNS
