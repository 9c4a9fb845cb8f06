"""The corpus pipeline and the jobs of its operators over a folder of tables. All texts are made up for the tests."""

import hashlib
import random
import zlib

import corpus_pipeline
import pytest

from tablewright.llm import exact_dedup, language_model, near_dedup, packing, passages, quality


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good texts of known words, bad ones of noise, with copies and one benchmark item."""
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter", "no") for b in ("sul", "ben", "dor", "fi", "gra", "vel")]
    good = lambda: " ".join(rng.choices(words, k=120)).capitalize() + "."
    bad = lambda: " ".join(rng.choices(["$$$", "!!!", "CLICK", "123", "http", "#"], k=120))
    item = " ".join(f"question{i}" for i in range(30))
    texts = {i: good() if i % 4 else bad() for i in range(400)}
    texts |= {500: texts[1], 501: texts[1], 502: texts[2].replace(" ", "  ", 3), 503: f"{good()} {item} {good()}"}
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_pipeline_keeps_clean_documents(spark, tables):
    folder, texts = tables
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    clean = {i for i in range(3, 400) if i % 4}
    # The last of equal texts stays, and the first of near ones.
    assert packed == clean | {501, 2}


def test_jobs_use_their_folds_and_lengths(spark, tables):
    folder, texts = tables
    crc = lambda i: zlib.crc32(str(i).encode())
    for r in quality.document_quality(spark, folder).collect():
        assert r.held_out == (crc(r.doc_id) % 5 == 0) and r.predicted == (r.score >= 0.3)
        assert r.doc_id >= 400 or r.predicted == (r.doc_id % 4 > 0)
    scores = language_model.document_scores(spark, folder).collect()
    assert all(r.held_out == (crc(r.doc_id) % 10 == 0) and r.n_tokens == len(texts[r.doc_id].split()) + 1 for r in scores)
    assert {r.train_tokens for r in scores} == {sum(len(t.split()) + 1 for i, t in texts.items() if crc(i) % 10)}
    removed = {r.doc_id: (r.n_removed, r.kept_sha256) for r in passages.remove_repeated_passages(spark, folder).collect()}
    assert removed[500] == (120, hashlib.sha256(b"").hexdigest()) and removed[1][0] == 0
    kept = {r.doc_id: r.keep_id for r in exact_dedup.exact_duplicates(spark, folder).collect()}
    assert kept == {i: 501 if i in (1, 500) else i for i in texts}
    near = {r.doc_id: (len(r.fingerprint), r.component_id) for r in near_dedup.near_duplicate_groups(spark, folder).collect()}
    assert near[501] == (16, 1) and near[502] == (16, 2)
    assert {r.length <= 2048 for r in packing.packed_sequences(spark, folder).collect()} == {True}
