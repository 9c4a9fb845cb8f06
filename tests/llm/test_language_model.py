"""Scores of whole documents against the model written out byte by byte."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablewright.llm import language_model
from tablewright.llm.language_model import ORDER, score_documents


def tokens(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode())
    return [bytes(b + 32 if 65 <= b <= 90 else b for b in w) + b" " for w in words] + [b"\n"]


def plain_scores(texts, training):
    """log10 probability of every text by a dictionary of contexts and a document cache."""
    counts = defaultdict(Counter)
    for text in training:
        running = b"\n" * ORDER + b"".join(tokens(text))
        for at in range(ORDER, len(running)):
            for size in range(ORDER + 1):
                counts[running[at - size : at]][running[at]] += 1

    def byte_chance(context, byte):
        p, out = 1.0, set()
        for size in range(ORDER, -1, -1):
            own = {b: n for b, n in counts.get(context[len(context) - size :], {}).items() if b not in out}
            if own:
                whole = 2 * sum(own.values())
                if byte in own:
                    return p * (2 * own[byte] - 1) / whole
                p *= len(own) / whole
                out |= set(own)
        return p / (256 - len(out))

    def document(text, by_use, by_last):
        used, followed, last, before, result = Counter(), Counter(), None, b"\n" * ORDER, 0.0
        for place, token in enumerate(tokens(text)):
            log = 0.0
            for byte in token:
                log += math.log10(byte_chance(before, byte))
                before = before[1:] + bytes([byte])
            trust = 0.0
            # The last word counts as used where it stands; only earlier uses had a next word.
            if last is not None and used[last] > 1:
                trust = (used[last] - 1) / (used[last] + 1)
            kept = (1 - by_use * (place > 0)) * (1 - by_last * trust)
            gained = by_use * used[token] / max(place, 1) * (1 - by_last * trust)
            if trust:
                gained += by_last * trust * followed[last, token] / (used[last] - 1)
            result += math.log10(kept * 10**log + gained) if gained else math.log10(kept) + log
            if last is not None:
                followed[last, token] += 1
            used[token] += 1
            last = token
        return result

    weights = list(itertools.product(language_model._USED, language_model._FOLLOWED))
    for text in texts:
        logs = [document(text, *w) for w in weights]
        yield max(logs) + math.log10(sum(10 ** (x - max(logs)) for x in logs) / len(logs))


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_scores_equal_the_plain_model(docs, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "PRICED_KEYS", 100)
    rng = random.Random(8)
    words = ["Ana", "banana", "band", "É", "x" * 700, "bandana", "an", "nab,"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(30)]
    texts += [None, "", " \t\n", "new words only", "zq" * 600, texts[0], "ana ana\vana"]
    rows = score_documents(docs(list(enumerate(texts))), F.col("doc_id") % 3 == 0, block_bytes).collect()
    got = {r.doc_id: r.score for r in rows}
    expected = plain_scores(texts, [t for i, t in enumerate(texts) if i % 3])
    assert len(rows) == len(texts)
    assert [got[i] for i in range(len(texts))] == pytest.approx(list(expected), rel=1e-9)


def test_without_training_documents(docs):
    rows = score_documents(docs([(1, "ab"), (None, None), (None, None)]), F.lit(True)).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 2]
    assert {r.n_known for r in rows} == {0} == {r.train_tokens for r in rows}
    assert max(r.score for r in rows) == pytest.approx(-math.log10(256))
    assert score_documents(docs([]), F.lit(True)).count() == 0
