"""Every operator over empty tables, nulls, repeated rows, long texts and clashing names.

All texts here are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from tablewright.llm.decontaminate import benchmark_matches, drop_contaminated
from tablewright.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from tablewright.llm.language_model import score_documents
from tablewright.llm.lines import drop_repeated_lines
from tablewright.llm.near_dedup import drop_near_duplicates, near_groups
from tablewright.llm.packing import pack_documents
from tablewright.llm.passages import drop_repeated_passages
from tablewright.llm.quality import drop_low_quality, fit_quality, score_quality
from tablewright.llm.sharding import assign_shards
from tablewright.llm.token_matrices import token_matrices

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LONG = " ".join(f"word{i % 977} x{i}" for i in range(60_000))
ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "no id"), (4, "same text here"), (4, "same text here"), (4, "other text"), (5, LONG), (6, "a" * 100_000), (7, "é　<|endoftext|> ß"), (None, None)]
ITEMS = "item_id long, text string"


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def operators(spark):
    bench = spark.createDataFrame([(1, None), (2, "too short"), (3, "one two three four five six"), (3, "one two three four five six")], ITEMS)
    model = lambda d: fit_quality(d, labels(spark, [(4, 1), (5, 0), (None, 1), (9, None), (99, 1)]))
    return {
        "quality": lambda d: score_quality(d, model(d)),
        "exact": duplicate_groups,
        "shards": lambda d: assign_shards(d, 1000),
        "passages": drop_repeated_passages,
        "lines": drop_repeated_lines,
        "near": near_groups,
        "scores": lambda d: score_documents(d, F.col("doc_id") % 2 == 0),
    }, {
        "quality": lambda d: drop_low_quality(d, model(d)),
        "exact": drop_exact_duplicates,
        "near": drop_near_duplicates,
        "decontaminate": lambda d: drop_contaminated(d, bench),
    }, {
        "matches": lambda d: benchmark_matches(d, bench),
        "pack": lambda d: pack_documents(d, TOKENIZER),
        "matrices": lambda d: token_matrices(d, TOKENIZER),
    }


@pytest.mark.parametrize("name", ["quality", "exact", "shards", "passages", "lines", "near", "scores"])
def test_one_row_for_each_row(spark, docs, name):
    operator = operators(spark)[0][name]
    assert operator(docs([])).count() == 0
    found = operator(docs(ODD)).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(i) for i, _ in ODD)
    assert operator(docs([(1, None)])).count() == 1


@pytest.mark.parametrize("name", ["quality", "exact", "near", "decontaminate"])
def test_filters_keep_columns(spark, docs, name):
    operator = operators(spark)[1][name]
    extra = docs(ODD).withColumn("print", F.lit(1)).withColumn("row", F.lit("x")).withColumn("score", F.lit(2)).withColumn("keep_id", F.lit(3))
    extra = extra.withColumn("__id", F.lit(4)).withColumn("__key", F.lit("y")).withColumn("kept", F.lit(False)).withColumn("text_key", F.lit(5))
    kept = operator(extra)
    assert kept.columns == extra.columns
    assert set(kept.collect()) <= set(extra.collect())
    assert operator(docs([])).count() == 0


def test_filters_leave_one_of_repeated_rows(docs):
    rows = [(4, "same text here"), (4, "same text here"), (4, "quite another one"), (None, None), (None, ""), (3, "same text here")]
    exact = sorted(((r.doc_id, r.text or "") for r in drop_exact_duplicates(docs(rows)).collect()), key=str)
    assert exact == [(4, "quite another one"), (4, "same text here"), (None, "")]
    near = sorted(((r.doc_id, r.text or "") for r in drop_near_duplicates(docs(rows)).collect()), key=str)
    assert (3, "same text here") in near and (4, "quite another one") in near and (4, "same text here") not in near


@pytest.mark.parametrize("name", ["matches", "pack", "matrices"])
def test_other_results(spark, docs, name):
    operator = operators(spark)[2][name]
    assert operator(docs([])).count() == 0
    assert (operator(docs(ODD)).count() > 0) == (name != "matches")
