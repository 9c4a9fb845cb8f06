"""Pack documents into token sequences of a fixed size with little padding.

Placement is online and follows the sum-of-squares rule: a document goes to the
fill level that leaves the smallest sum of squared counts of partly filled
sequences, so no level piles up and most documents find a gap that they fill.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.documents import read_documents
from tablewright.llm.tokenizing import TextEncoder, default_tokenizer
from tablewright.llm.words import chunks

#: (document, start in the document, length, sequence, offset in the sequence)
Piece = tuple[int, int, int, int, int]


class SquaresPacker:
    """Partly filled sequences, kept by fill level.

    ``levels[h]`` counts the open sequences filled up to ``h``. Pieces are handed
    out when their sequence is full or when the packer is closed.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self.open: list[list[list[tuple[int, int, int]]]] = [[] for _ in range(capacity)]
        self.sequences = 0

    def _emit(self, parts: list[tuple[int, int, int]]) -> Iterator[Piece]:
        offset = 0
        for document, start, length in parts:
            yield document, start, length, self.sequences, offset
            offset += length
        self.sequences += 1

    def add(self, document: int, length: int) -> Iterator[Piece]:
        """Place ``length`` ids; what exceeds whole sequences competes for a gap."""
        start = 0
        while length - start >= self.capacity:
            yield from self._emit([(document, start, self.capacity)])
            start += self.capacity
        size = length - start
        if not size:
            return
        # How the sum of squares changes when a sequence moves from level h to h + size;
        # a new sequence leaves no level and a full one enters none.
        change = 2 * (self.levels[size:] - self.levels[: self.capacity + 1 - size]) + 2
        change[[0, -1]] -= 1
        change[1:][self.levels[1 : self.capacity + 1 - size] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        parts = self.open[level].pop() if level else []
        parts.append((document, start, size))
        self.levels[level] -= level > 0
        if level + size == self.capacity:
            yield from self._emit(parts)
        else:
            self.open[level + size].append(parts)
            self.levels[level + size] += 1

    def close(self) -> Iterator[Piece]:
        """Join what is left into whole sequences, cutting documents where one ends.

        The last ids form sequences whose lengths are powers of two.
        """
        left = [part for level in reversed(self.open) for parts in level for part in parts]
        total = sum(length for _, _, length in left)
        sizes = [self.capacity] * (total // self.capacity)
        sizes += [1 << b for b in reversed(range(self.capacity.bit_length())) if total % self.capacity >> b & 1]
        parts: list[tuple[int, int, int]] = []
        room = sizes.pop(0) if sizes else 0
        for document, start, length in left:
            while length:
                take = min(length, room)
                parts.append((document, start, take))
                start, length, room = start + take, length - take, room - take
                if not room:
                    yield from self._emit(parts)
                    parts, room = [], sizes.pop(0) if sizes else 0


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Place every document's token ids, ended by ``end_id``, in sequences of ``capacity``.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id``, ``offset`` and, if asked for, ``ids``. Only documents longer
    than a sequence, and some of the last ones of a task, are cut. Sequences are
    filled within a task, so nothing is shuffled. A null or empty text has just
    its end; rows that repeat are packed each.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TextEncoder(tokenizer), SquaresPacker(capacity)
        first_sequence = TaskContext.get().partitionId() << 33
        # Ids of documents that still have a piece in an open sequence.
        held: dict[int, tuple[object, np.ndarray, int]] = {}
        number = 0

        def rows(pieces: list[Piece]) -> pa.RecordBatch:
            out = []
            for document, start, length, sequence, offset in pieces:
                doc_id, ids, placed = held[document]
                part = ids[start : start + length].tobytes()
                out.append((doc_id, start, length, zlib.crc32(part), len(ids), first_sequence + sequence, offset, *[part] * with_ids))
                if placed + length == len(ids):
                    del held[document]
                else:
                    held[document] = doc_id, ids, placed + length
            columns = list(zip(*out)) or [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

        schema = None
        for batch in batches:
            kinds = [batch.schema.field("doc_id").type, *[pa.int64()] * 6, *[pa.binary()] * with_ids]
            schema = pa.schema(list(zip(names, kinds)))
            for part, data, offsets in chunks(batch):
                ids, bounds = encoder.encode(data, offsets)
                pieces: list[Piece] = []
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                    held[number] = doc_id, np.append(ids[a:b], np.uint32(end_id)), 0
                    pieces += packer.add(number, b - a + 1)
                    number += 1
                yield rows(pieces)
        if schema:
            yield rows(list(packer.close()))

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"`{x}` long" for x in names[1:7])
    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, {counts}" + ", ids binary" * with_ids)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 ids, with a checksum."""
    return pack_documents(read_documents(spark, tables_dir), default_tokenizer(), with_ids=False)
