"""Delete runs of lines that were already seen.

Lines are hashed whole and fingerprinted by winnowing: the smallest hash of every
run of lines is kept, so two equal runs always keep the same line.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.documents import read_documents
from tablewright.llm.repeated_runs import Runs, drop_repeated_runs
from tablewright.llm.words import Words, find_words

#: Words that make fewer than three lines a run: "All rights reserved." has as many.
LEAST_WORDS = 3


def find_lines(data: np.ndarray, offsets: np.ndarray) -> Words:
    ends = np.flatnonzero(data == 10)
    starts = np.append(0, ends[:-1] + 1)[: len(ends)]
    return Words(data, starts, ends, np.searchsorted(ends, offsets))


def _count_words(lines: Words) -> np.ndarray:
    """Running sum of the words in all lines, from zero."""
    starts = find_words(lines.data, np.zeros(1, np.int64)).starts
    return np.append(0, np.cumsum(np.searchsorted(starts, lines.ends) - np.searchsorted(starts, lines.starts)))


def repeated_lines(size: int, least_words: int) -> Runs:
    """Runs of ``size`` lines, and shorter ones of ``least_words`` words.

    They are anchored on the smallest line hash of every run that is compared.
    """

    def chosen(lines: Words, length: int, at: np.ndarray) -> np.ndarray:
        """Runs that count, but for those made up of shorter ones that do."""
        words = _count_words(lines)
        counts = (words[at + length] - words[at] >= least_words) | (length == size)
        shorter = np.minimum(words[at + length - 1] - words[at], words[at + length] - words[at + 1])
        return counts & (shorter < least_words)

    def anchors(lines: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keep = np.zeros(len(hashes), bool)
        document = np.repeat(np.arange(len(lines.first) - 1), np.diff(lines.first))
        for length in range(1, min(size, len(hashes)) + 1):
            at = np.flatnonzero(document[: len(document) - length + 1] == document[length - 1 :])
            at = at[chosen(lines, length, at)]
            windows = np.lib.stride_tricks.sliding_window_view(hashes, length)
            keep[at + windows[at].argmin(axis=1)] = True
        return hashes[keep], np.flatnonzero(keep)

    return Runs(find_lines, tuple(range(1, size + 1)), anchors, 1, b"\n", True, chosen)


def drop_repeated_lines(docs: DataFrame, size: int = 3, least_words: int = LEAST_WORDS) -> DataFrame:
    """Remove every line in a run that was seen before.

    A run is ``size`` lines, or fewer that have ``least_words`` words together; a
    single line of so many words is a run of its own. "Before" means in a document
    with a smaller id or earlier in the same one, so the first copy of a run stays.
    Returns ``doc_id``, ``n_items`` (lines), ``n_removed`` and the remaining
    ``text`` for every row; see
    :func:`~tablewright.llm.repeated_runs.drop_repeated_runs` for odd rows.
    """
    return drop_repeated_runs(docs, repeated_lines(size, least_words))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without lines seen earlier, but for short ones on their own, with line counts."""
    return drop_repeated_lines(read_documents(spark, tables_dir)).withColumnRenamed("n_items", "n_lines")
