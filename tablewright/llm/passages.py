"""Delete long passages that an earlier document already holds.

Anchors are placed by a difference cover: of every ``period`` positions only a
few are hashed, and they are chosen so that for any shift between two documents
some anchor falls on the same place of both. A passage of ``size`` words thus
shares an anchor of ``size - period + 1`` words, wherever it stands.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.documents import read_documents
from tablewright.llm.repeated_runs import Runs, drop_repeated_runs
from tablewright.llm.words import Words, find_words, window_hashes

# Perfect difference sets: every nonzero remainder is a difference of two members.
COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}


def repeated_passages(size: int) -> Runs:
    """Runs of ``size`` words, anchored on a difference cover."""
    period = max(p for p in COVERS if 3 * p <= 2 * size or p == 1)
    length = size - period + 1
    covered = np.isin(np.arange(period), COVERS[period])

    def anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = words.first
        prints, at = window_hashes(hashes, first, length)
        document = np.searchsorted(first, at, "right") - 1
        # A document shorter than a passage can't hold one.
        use = covered[(at - first[document]) % period] & (np.diff(first)[document] >= size)
        return prints[use], at[use]

    return Runs(find_words, (size,), anchors, length, b" ", False)


def drop_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove every word in a run of ``size`` words that a document with a smaller id holds.

    Returns ``doc_id``, ``n_items`` (words), ``n_removed`` and ``text``, the
    remaining words joined by one space, for every row; see
    :func:`~tablewright.llm.repeated_runs.drop_repeated_runs` for odd rows.
    """
    return drop_repeated_runs(docs, repeated_passages(size))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of 50 words seen earlier: word counts and a digest of the rest."""
    rest = drop_repeated_passages(read_documents(spark, tables_dir))
    return rest.select("doc_id", F.col("n_items").alias("n_words"), "n_removed", F.sha2("text", 256).alias("kept_sha256"))
