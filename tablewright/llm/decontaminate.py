"""Find benchmark items that training documents hold, copied or edited.

Items are looked up by n-grams so short that every copy to be found holds one unchanged.
Around every hit that has enough words of the item, the item is aligned with the document
by Smith-Waterman, word by word. Case and ASCII punctuation don't matter.

The test items are a stated query set: they go to every task, in blocks of bounded
size, and every document is read against each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.documents import read_documents
from tablewright.llm.words import Words, chunks, find_words, hash_words, mix, window_hashes

#: Text of test items that tasks hold at a time.
BLOCK_BYTES = 16 << 20
#: Items with this share of words in place are found.
SIMILARITY = 0.8
#: Longest seeds. At the similarity above, an item of over ten words always keeps as many in a row.
SEED_WORDS = 3
#: Items of fewer words match nothing.
LEAST_WORDS = 4
#: Places of items looked at together.
PLACES = 1_000_000

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32


class Items(NamedTuple):
    """Test items: word hashes with bounds, their seeds sorted by hash, and how often each has each word."""

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    lengths: list[int]
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray
    own: np.ndarray
    own_count: np.ndarray


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    words = find_words(_PLAIN[data], offsets)
    return words, hash_words(words)


def _extra_words(size: np.ndarray, similarity: float) -> np.ndarray:
    """How many extra words a copy of so many words may have; no other edit is as cheap."""
    return np.floor(2 * (1 - similarity) * size + 1e-9).astype(np.int64)


def _own_words(item: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One hash for an item and a word."""
    return mix(words ^ mix(item.astype(np.uint64) + np.uint64(1)))


def _read_items(table: pa.Table, similarity: float) -> Items:
    parts = []
    for batch in table.combine_chunks().to_batches():
        for rows, data, offsets in chunks(batch, fold_case=True):
            words, hashes = _words(data, offsets)
            parts.append((rows.column("item_id").to_numpy(zero_copy_only=False), hashes, np.diff(words.first)))
    ids, words, sizes = (np.concatenate(x) for x in zip(*parts))
    first = np.append(0, np.cumsum(sizes))
    # Extra words cut a copy into at most one more piece each; the longest piece holds a seed.
    longest = np.minimum(-(-sizes // (_extra_words(sizes, similarity) + 1)), SEED_WORDS)
    longest[sizes < LEAST_WORDS] = 0
    lengths = [n for n in range(1, SEED_WORDS + 1) if (longest == n).any()]
    seeds, at, length = _seeds(words, first, lengths)
    item = np.searchsorted(first, at, "right") - 1
    use = np.flatnonzero(longest[item] == length)
    order = use[np.argsort(seeds[use], kind="stable")]
    own, own_count = np.unique(_own_words(np.repeat(np.arange(len(sizes)), sizes), words), return_counts=True)
    return Items(ids, words, first, lengths, seeds[order], item[order], (at - first[item])[order], own, own_count)


def _seeds(hashes: np.ndarray, first: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of these lengths, where each starts, and its length."""
    found = [(*window_hashes(hashes, first, n), n) for n in lengths]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    prints, at, _ = zip(*found)
    return np.concatenate(prints), np.concatenate(at), np.repeat(lengths, [len(x) for x in at])


def _hits(seeds: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which of ``prints`` are in the sorted ``seeds``; most are ruled out by a table of low bits."""
    bits = np.uint64((1 << 22) - 1)
    possible = np.zeros(1 << 22, bool)
    possible[seeds & bits] = True
    maybe = np.flatnonzero(possible[prints & bits])
    at = np.minimum(np.searchsorted(seeds, prints[maybe]), len(seeds) - 1)
    return maybe[seeds[at] == prints[maybe]]


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of each item (a row) with its passage.

    A word in place scores 1; a changed, missing or extra word costs 1. Zeros in
    ``items`` and ones in ``passages`` pad shorter rows and match nothing.
    """
    place = np.arange(passages.shape[1] + 1, dtype=np.int32)
    score = np.zeros((len(items), len(place)), np.int32)
    best = np.zeros(len(items), np.int32)
    for word in items.T:
        step = np.where(passages == word[:, None], 1, -1)
        new = np.maximum(score - 1, 0)
        np.maximum(new[:, 1:], score[:, :-1] + step, out=new[:, 1:])
        # Extra words: the best score further left, less one for each word skipped.
        score = np.maximum.accumulate(new + place, axis=1) - place
        np.maximum(best, score.max(axis=1), out=best)
    return best


def _shared_words(items: Items, item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """How many words each item has in common with its passage, in any order."""
    prints = _own_words(item[:, None], passages).ravel()
    hit = _hits(items.own, prints)
    pairs, n = np.unique(hit // passages.shape[1] * len(items.own) + np.searchsorted(items.own, prints[hit]), return_counts=True)
    return np.bincount(pairs // len(items.own), np.minimum(n, items.own_count[pairs % len(items.own)]), len(item))


def _places(items: Items, words: Words, hashes: np.ndarray, similarity: float) -> Iterator[pd.DataFrame]:
    """Where documents may hold an item: all places that share a seed, some at a time."""
    prints, at, _ = _seeds(hashes, words.first, items.lengths)
    hit = _hits(items.seeds, prints) if len(items.seeds) else np.zeros(0, np.int64)
    low, high = (np.searchsorted(items.seeds, prints[hit], side) for side in ("left", "right"))
    cuts = np.flatnonzero(np.diff(np.cumsum(high - low) // PLACES)) + 1
    for here, a, n in zip(*(np.split(x, cuts) for x in (at[hit], low, high - low))):
        seed = np.repeat(a - np.append(0, np.cumsum(n))[:-1], n) + np.arange(n.sum())
        here = np.repeat(here, n)
        document = np.searchsorted(words.first, here, "right") - 1
        item = items.seed_item[seed]
        size = np.diff(items.first)[item]
        # Hits that place the item almost alike need one alignment.
        slack = _extra_words(size, similarity) + 1
        begin = (here - words.first[document] - items.seed_at[seed]) // slack
        yield pd.DataFrame({"size": size, "document": document, "item": item, "begin": begin, "slack": slack}).drop_duplicates().sort_values("size")


def _matches(items: Items, words: Words, hashes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, item, similarity)`` of every item that a document holds."""
    found = []
    for tries in _places(items, words, hashes, similarity):
        while len(tries):
            # Alignments of like size go together, within a few million cells.
            part = tries.iloc[: max(1, 4_000_000 // (3 * int(tries["size"].iloc[min(len(tries), 20_000) - 1]) + 8))].iloc[:20_000]
            tries = tries.iloc[len(part) :]
            document, item, size, slack, begin = (part[c].to_numpy() for c in ("document", "item", "size", "slack", "begin"))
            columns = np.arange(int((size + 3 * slack).max()))
            place = words.first[document][:, None] + (begin[:, None] - 1) * slack[:, None] + columns
            inside = (place >= words.first[document][:, None]) & (place < words.first[document + 1][:, None])
            right = np.where(inside, hashes[np.clip(place, 0, len(hashes) - 1)], 1)
            # The score is at most the number of words in common.
            near = (size + _shared_words(items, item, right)) / (2 * size) >= similarity
            if not near.any():
                continue
            document, item, size, right = document[near], item[near], size[near], right[near]
            rows = np.arange(size.max())
            left = np.where(rows < size[:, None], items.words[np.minimum(items.first[item][:, None] + rows, len(items.words) - 1)], 0)
            like = (size + align(left, right)) / (2 * size)
            good = like >= similarity
            found.append((document[good], item[good], like[good]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    best = pd.DataFrame(dict(zip("dis", map(np.concatenate, zip(*found))))).groupby(["d", "i"], as_index=False)["s"].max()
    return best["d"].to_numpy(), best["i"].to_numpy(), best["s"].to_numpy()


def _blocks(benchmark: DataFrame, similarity: float) -> Iterator[Items]:
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        if len(table):
            yield _read_items(table, similarity)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id`` and ``similarity`` of every benchmark item that a document holds.

    ``benchmark`` has ``item_id`` and ``text``. The similarity is 1 for a copy and
    falls by ``1 / words`` for each word changed or missing, and by half as much for an extra one. Null texts, and items
    of fewer than four words, match nothing. Repeated items or rows match each.
    """
    kinds = [f"{name} {frame.schema[name].dataType.simpleString()}" for frame, name in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = ", ".join([*kinds, "similarity double"])

    def search(items: Items) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, data, offsets in chunks(batch, fold_case=True):
                    document, item, like = _matches(items, *_words(data, offsets), similarity)
                    columns = [rows.column("doc_id").take(pa.array(document)), pa.array(items.ids[item]), pa.array(like)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "similarity"])

        return run

    found = [docs.select("doc_id", "text").mapInArrow(search(items), schema) for items in _blocks(benchmark, similarity)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""

    def clean(items: Items) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, data, offsets in chunks(batch, fold_case=True):
                    document, _, _ = _matches(items, *_words(data, offsets), similarity)
                    yield rows.filter(pa.array(~np.isin(np.arange(len(rows)), document)))

        return run

    for items in list(_blocks(benchmark, similarity)):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in any document, copied or with up to a fifth of the words edited."""
    return benchmark_matches(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
