"""Phrase mining against counts by plain Python. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import collocations
from tablewright.llm.collocations import count_pairs, mine_phrases


def plain(rows, longest, least, most):
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covers = {}
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    covers[p[k : k + size]] = max(covers.get(p[k : k + size], 0), a)
        found = []
        for p, a in frequent.items():
            if 100 * covers.get(p, 0) < 50 * a:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)] + ["The", "é", "z z", "😀", "it's"]
    weights = [1 / (i + 1) for i in range(len(words))]
    phrases = ["new york city", "New York", "in order to", "ad hoc"]
    text = lambda n: "".join(rng.choice([x, x, x, *phrases]) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for x in rng.choices(words, weights, k=n))
    rows = [(text(rng.choice([0, 1, 5, 60, 300])), rng.choice(["en", "en", "en", "de", None, "und"])) for _ in range(200)]
    return [*rows, (None, "fr"), ("", None), (" ,.\n", "en"), ("same words here " * 3000, "en")]


@pytest.mark.parametrize("longest, most, tile", [(3, 2000, 1024), (3, 7, 8), (2, 50, 8), (5, 2000, 8)])
def test_mined_phrases(spark, texts, monkeypatch, longest, most, tile):
    monkeypatch.setattr(collocations, "TILE", tile)
    rows = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(texts)], "doc_id long, text string, lang string, n int").repartition(5)
    assert sorted(map(tuple, mine_phrases(rows, longest, most=most).collect())) == plain(texts, longest, 10, most)


def test_nothing_frequent(spark):
    schema = "text string, lang string"
    for rows in ([], [(None, None)], [("a b c", "en")] * 9):
        assert mine_phrases(spark.createDataFrame(rows, schema)).count() == 0
    assert [r.phrase for r in mine_phrases(spark.createDataFrame([("a b c", "en")] * 10, schema)).collect()] == ["a b c"]


def test_pairs_in_dense_and_sparse_tiles():
    rng = np.random.default_rng(3)
    left, right = (rng.zipf(1.3, 600_000) % 5000 for _ in range(2))
    expected = Counter(zip(left.tolist(), right.tolist()))
    assert dict(zip(zip(*(x.tolist() for x in count_pairs(left, right)[:2])), count_pairs(left, right)[2].tolist())) == expected
