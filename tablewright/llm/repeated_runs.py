"""Find and delete runs of words or lines that an earlier document already holds.

A run is a fixed number of consecutive items (words or lines). The search works
in two exchanges, both of packed NumPy arrays:

1. every document sends the hashes of a few anchors, chosen so that any two
   equal runs share at least one anchor at the same place, and learns which of
   them another document, or another place of its own, has too;
2. only runs around such anchors are hashed whole, with two independent hashes,
   and compared; a run goes when an earlier document holds it.

Both exchanges pre-aggregate: within a few megabytes of text only one document
speaks for a run that many of them share, so a passage that a third of the
corpus repeats sends a few hashes per task and never gathers its documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import Words, chunks, hash_words, window_hashes

#: Text whose hashes one task compares at a time.
OWNER_BYTES = 64 << 20

_MESSAGE = "owner int, prints binary, checks binary, document binary, place binary, ids binary, row_keys binary"
_NO_ID = np.iinfo(np.int64).max


class Runs(NamedTuple):
    """How texts are cut into items, and which runs of items count as repeated.

    ``split`` finds the items, ``sizes`` are the lengths of runs, ``anchors``
    returns ``(hashes, first items)`` of the anchors, each ``anchor_size`` items
    long. With ``within`` a run also goes when its own document holds it earlier.
    ``chosen`` tells which runs of a length, given by their first items, to compare.
    """

    split: Callable[[np.ndarray, np.ndarray], Words]
    sizes: tuple[int, ...]
    anchors: Callable[[Words, np.ndarray], tuple[np.ndarray, np.ndarray]]
    anchor_size: int
    separator: bytes
    within: bool
    chosen: Callable[[Words, int, np.ndarray], np.ndarray] = lambda items, size, at: np.ones(len(at), bool)


def drop_repeated_runs(docs: DataFrame, runs: Runs) -> DataFrame:
    """``doc_id``, ``n_items``, ``n_removed`` and the remaining ``text`` of every row.

    Documents are ordered by ``doc_id``; rows without one come last, as one
    document. Rows that repeat an id and a text share their result. A null text
    has no words and is one empty line.
    """
    # An id may repeat with another text, so rows are matched by both.
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    owners = size // OWNER_BYTES + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = itertools.count()
        for rows, items in _items(batches, runs):
            prints, at = runs.anchors(items, hash_words(items))
            yield _messages(rows, items.first, prints, None, at, np.zeros(len(at), np.int64), 1, owners, next(turn), runs.within)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = itertools.count()
        for rows, items in _items(batches, runs):
            hashes, others = hash_words(items), hash_words(items, 1)
            parts = []
            for kind, size in enumerate(runs.sizes):
                prints, at = window_hashes(hashes, items.first, size)
                near = _cover(rows, items.first, runs.anchor_size - size, 1)[at] & runs.chosen(items, size, at)
                checks, _ = window_hashes(others, items.first, size, 1)
                parts.append((prints[near], checks[near], at[near], np.full(near.sum(), kind)))
            yield _messages(rows, items.first, *map(np.concatenate, zip(*parts)), len(runs.sizes), owners, next(turn), runs.within)

    def repeats(table: pa.Table) -> pa.Table:
        return _answers(table, runs.within)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, items in _items(batches, runs):
            gone = np.zeros(items.first[-1], bool)
            for kind, size in enumerate(runs.sizes):
                gone |= _cover(rows, items.first, 0, size, kind, len(runs.sizes))
            yield _remaining(rows, items, gone, runs.separator)

    def found(messages: DataFrame, answer: Callable[[pa.Table], pa.Table]) -> DataFrame:
        places = messages.groupBy("owner").applyInArrow(answer, "row_key long, place int")
        return places.groupBy("row_key").agg(F.collect_list("place").alias("places"))

    near = texts.join(found(texts.mapInArrow(anchors, _MESSAGE), repeats), "row_key")
    repeated = found(near.mapInArrow(windows, _MESSAGE), repeats)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(repeated, "row_key", "left").mapInArrow(remove, f"doc_id {kind}, n_items long, n_removed long, text string")


def _items(batches: Iterator[pa.RecordBatch], runs: Runs) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for rows, data, offsets in chunks(batch):
            yield rows, runs.split(data, offsets)


def _cover(rows: pa.RecordBatch, first: np.ndarray, low: int, high: int, kind: int = 0, kinds: int = 1) -> np.ndarray:
    """Which items lie from ``low`` to below ``high`` of a place of this kind found in their document."""
    marks = np.zeros(first[-1] + 1, np.int32)
    places = rows.column("places")
    at = places.flatten().to_numpy().view(np.uint32).astype(np.int64)
    row = np.repeat(np.arange(len(places)), pc.fill_null(pc.list_value_length(places), 0).to_numpy())
    row, at = row[at % kinds == kind], at[at % kinds == kind] // kinds
    np.add.at(marks, np.maximum(at + first[row] + low, first[row]), 1)
    np.add.at(marks, np.minimum(at + first[row] + high, first[row + 1]), -1)
    return np.cumsum(marks[:-1]) > 0


def _judge(prints: np.ndarray, checks: np.ndarray | None, ids: np.ndarray, at: np.ndarray, within: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order entries by hash; tell which are repeated, and which speak for their hash.

    Without ``checks`` the entries are anchors: all that two documents share are
    repeated, and ``within`` a document all that stand at two of its places. With
    them they are runs: those after the first are.
    """
    order = np.lexsort((at, ids, prints) if checks is None else (at, ids, checks, prints))
    prints, ids, at = prints[order], ids[order], at[order]
    new = np.ones(len(order), bool)
    new[1:] = prints[1:] != prints[:-1]
    if checks is not None:
        new[1:] |= checks[order][1:] != checks[order][:-1]
    starts = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    lead = ids == ids[starts][group]
    if within:
        lead &= at == at[starts][group]
    if checks is None:
        alone = np.logical_and.reduceat(lead, starts) if len(starts) else lead
        return order, ~alone[group], lead
    return order, ~lead, lead


def _messages(rows: pa.RecordBatch, first: np.ndarray, prints: np.ndarray, checks: np.ndarray | None, at: np.ndarray, kind: np.ndarray, kinds: int, owners: int, turn: int, within: bool) -> pa.RecordBatch:
    """What a chunk of documents sends: one row per owner, and one of settled places.

    A place is sent as its number in the document times ``kinds``, plus its kind.
    """
    ids = rows.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
    keys = rows.column("row_key").to_numpy(zero_copy_only=False)
    document = np.searchsorted(first, at, "right") - 1
    fresh = np.zeros(len(keys), bool)
    fresh[np.unique(keys, return_index=True)[1]] = True
    use = fresh[document]
    prints, at, kind, document = prints[use], at[use], kind[use], document[use]
    checks = None if checks is None else checks[use]
    order, repeated, lead = _judge(prints, checks, ids[document], at, within)
    out = []

    def add(owner: int, chosen: np.ndarray, hashed: bool) -> None:
        if len(chosen):
            here, index = np.unique(document[chosen], return_inverse=True)
            place = ((at[chosen] - first[document[chosen]]) * kinds + kind[chosen]).astype(np.uint32)
            hashes = [prints[chosen].tobytes(), None if checks is None else checks[chosen].tobytes()] if hashed else [None, None]
            out.append([owner, *hashes, index.astype(np.uint32).tobytes(), place.tobytes(), ids[here].tobytes(), keys[here].tobytes()])

    add(turn % owners, order[repeated], False)
    speak = order[lead]
    owner = (prints[speak] % np.uint64(owners)).astype(np.int64)
    by_owner = speak[np.argsort(owner, kind="stable")]
    for number, part in enumerate(np.split(by_owner, np.cumsum(np.bincount(owner, minlength=owners))[:-1])):
        add(number, part, True)
    columns = list(zip(*out)) or [[]] * 7
    kinds = [pa.int32()] + [pa.binary()] * 6
    names = [x.split()[0] for x in _MESSAGE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _answers(table: pa.Table, within: bool) -> pa.Table:
    """The repeated places among what one owner was sent, a row for each."""
    keys, places, asked = [], [], []
    for batch in table.select(["prints", "checks", "document", "place", "ids", "row_keys"]).to_batches():
        for prints, checks, document, place, ids, row_keys in zip(*([x.as_buffer() for x in column] for column in batch.columns)):
            document = np.frombuffer(document, np.uint32)
            key, at = np.frombuffer(row_keys, np.int64)[document], np.frombuffer(place, np.uint32)
            if prints is None:
                keys.append(key)
                places.append(at)
            else:
                checks = checks and np.frombuffer(checks, np.uint64)
                asked.append((np.frombuffer(prints, np.uint64), checks, np.frombuffer(ids, np.int64)[document], at, key))
    if asked:
        prints, checks, ids, at, key = (None if x[0] is None else np.concatenate(x) for x in zip(*asked))
        order, repeated, _ = _judge(prints, checks, ids, at, within)
        keys.append(key[order[repeated]])
        places.append(at[order[repeated]])
    key, at = np.concatenate(keys), np.concatenate(places)
    # Places of one document lie together, where they compress well.
    order = np.argsort(key, kind="stable")
    return pa.table({"row_key": key[order], "place": at[order].view(np.int32)})


def _remaining(rows: pa.RecordBatch, items: Words, gone: np.ndarray, separator: bytes) -> pa.RecordBatch:
    removed = np.add.reduceat(np.append(gone, False).astype(np.int64), items.first[:-1]) * (np.diff(items.first) > 0)
    texts = []
    for row, (a, b) in enumerate(itertools.pairwise(items.first.tolist())):
        if a == b:
            texts.append(b"")
            continue
        text = items.data[items.starts[a] : items.ends[b - 1]].tobytes()
        parts = text.split(separator if separator != b" " else None)
        texts.append(separator.join(itertools.compress(parts, ~gone[a:b]) if removed[row] else parts))
    columns = [rows.column("doc_id"), pa.array(np.diff(items.first)), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_items", "n_removed", "text"])
