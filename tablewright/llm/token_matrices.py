"""Token ids of documents as packed matrices for a training loader.

Documents are packed best-fit-decreasing: longest first, each into the open row
with the least room that still holds it. A segment tree over the amounts of room
finds that row in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.documents import read_documents
from tablewright.llm.tokenizing import TextEncoder, default_tokenizer
from tablewright.llm.words import chunks


class RoomTree:
    """Open rows by the room they have left, with search for the tightest fit."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node //= 2

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return ``(row, room)`` with the least room of at least ``size``."""
        node = size + self.leaves
        while not self.count[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Rows of ``(document, start, length)``; longer documents are split without loss."""
    rows: list[list[tuple[int, int, int]]] = []
    for document in np.flatnonzero(lengths >= capacity).tolist():
        rows += [[(document, start, capacity)] for start in range(0, int(lengths[document]) - capacity + 1, capacity)]
    rest, tree = lengths % capacity, RoomTree(capacity)
    for document in np.argsort(-rest, kind="stable").tolist():
        size = int(rest[document])
        if not size:
            break
        row, room = tree.take(size) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append((document, int(lengths[document]) - size, size))
        if room > size:
            tree.put(row, room - size)
    return rows


def token_matrices(docs: DataFrame, tokenizer: str, capacity: int = 2048, height: int = 32, end_id: int = 1, pad_id: int = 0, pool_ids: int = 1 << 21) -> DataFrame:
    """Matrices of up to ``height`` rows of ``capacity`` ids, holding every document whole.

    Columns: ``matrix_id``; ``n_rows``; ``ids``, the matrix row by row as
    little-endian 32-bit numbers; ``positions``, of the same shape, starting again
    from 0 with every segment; ``cumulative_lengths``, the bounds of all segments in
    the flattened matrix; and ``doc_ids`` and ``doc_starts``, one entry for each
    segment: its document and that document's ids before it. Padding at the end of
    a row is a segment that starts at -1. Each document ends in ``end_id``; a
    null or empty text has only that. A task packs about ``pool_ids`` ids at a time.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, matrix = TextEncoder(tokenizer), TaskContext.get().partitionId() << 33
        names, texts, held = [], [], 0
        for batch in batches:
            for part, data, offsets in chunks(batch):
                ids, bounds = encoder.encode(data, offsets)
                names += part.column("doc_id").to_pylist()
                texts += [np.append(ids[a:b], np.uint32(end_id)) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
                held += len(ids) + part.num_rows
                if held >= pool_ids:
                    yield from matrices(names, texts, matrix, batch.schema.field("doc_id").type)
                    matrix, names, texts, held = matrix + held, [], [], 0
        if texts:
            yield from matrices(names, texts, matrix, batch.schema.field("doc_id").type)

    def matrices(names: list, texts: list[np.ndarray], number: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(id_type), pa.list_(pa.int64())]
        packed = best_fit_decreasing(np.fromiter(map(len, texts), np.int64, len(texts)), capacity)
        for begin in range(0, len(packed), height):
            rows = packed[begin : begin + height]
            segments = []
            for row in rows:
                room = capacity - sum(length for _, _, length in row)
                segments += row + [(-1, -1, room)] * (room > 0)
            padding = np.full(capacity, pad_id, np.uint32)
            ids = np.concatenate([padding[:n] if d < 0 else texts[d][s : s + n] for d, s, n in segments])
            lengths = np.array([n for _, _, n in segments])
            ends = np.cumsum(lengths)
            positions = (np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)).astype(np.uint32)
            values = {
                "matrix_id": number + begin // height,
                "n_rows": len(rows),
                "ids": ids.tobytes(),
                "positions": positions.tobytes(),
                "cumulative_lengths": [0, *ends.tolist()],
                "doc_ids": [None if d < 0 else names[d] for d, _, _ in segments],
                "doc_starts": [s for _, s, _ in segments],
            }
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values.values(), kinds)], list(values))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"matrix_id long, n_rows int, ids binary, positions binary, cumulative_lengths array<int>, doc_ids array<{kind}>, doc_starts array<long>"
    return docs.select("doc_id", "text").mapInArrow(build, schema)


def document_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as matrices of 32 sequences of 2,048 ids."""
    return token_matrices(read_documents(spark, tables_dir), default_tokenizer())
