"""Exact duplicates found by exchanging compressed fingerprints.

Blocks of rows send the sorted 64-bit fingerprints of their texts, Golomb-coded,
to the owners of fingerprint classes. An owner answers each block with a bitmap of
the fingerprints that other blocks hold too. Only documents behind those, and
behind fingerprints repeated within a block, are compared byte by byte. A filter of
limited size picks them where they are read, so no other text is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import keep_documents
from tablewright.llm.documents import read_documents
from tablewright.session import materialize

#: Rows whose fingerprints travel together; also the mean number an owner compares.
BLOCK_ROWS = 1 << 19
#: Parts into which the copies of one text are dealt for joins.
PARTS = 16
#: Bits of the filter for repeated fingerprints: half a million rows of 64 bits at most, however many there are.
FILTER_BITS = 1 << 25


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code sorted distinct 64-bit values by their gaps.

    Returns the remainder width, the quotients in unary and the remainders.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), bool)
    unary[np.cumsum(quotients + 1) - 1] = True
    bits = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return width, np.packbits(unary).tobytes(), np.packbits(bits[:, 64 - width :]).tobytes()


def golomb_decode(count: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))
    gaps = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    bits = np.zeros((count, 64), np.uint8)
    bits[:, 64 - width :] = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * width).reshape(count, width)
    rest = np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)
    return np.cumsum((gaps << np.uint64(width)) + rest, dtype=np.uint64)


def _suspects(prints: DataFrame, blocks: int) -> DataFrame:
    """``(block, print)`` of every fingerprint that more than one row has."""

    def send(table: pa.Table) -> pa.Table:
        values, counts = np.unique(table.column("print").to_numpy().view(np.uint64), return_counts=True)
        block = table.column("block")[0].as_py()
        owner, rows = values % np.uint64(blocks), []
        for number in np.unique(owner).tolist():
            own = owner == number
            coded = golomb_encode(values[own] // np.uint64(blocks))
            rows.append([block, number, int(own.sum()), *coded, np.packbits(counts[own] > 1).tobytes()])
        return pa.Table.from_pylist([dict(zip(message.names, r)) for r in rows], schema=message)

    def answer(table: pa.Table) -> pa.Table:
        sent = [golomb_decode(*(row[c] for c in coded)) for row in table.select(coded).to_pylist()]
        values, counts = np.unique(np.concatenate(sent), return_counts=True)
        common = values[counts > 1]
        elsewhere = [np.packbits(np.isin(x, common, assume_unique=True)).tobytes() for x in sent]
        return table.select(["block", "owner"]).append_column("elsewhere", pa.array(elsewhere, pa.binary()))

    def pick(batches):
        for batch in batches:
            for row in batch.to_pylist():
                repeated = np.frombuffer(row["within"], np.uint8) | np.frombuffer(row["elsewhere"], np.uint8)
                values = golomb_decode(*(row[c] for c in coded)) * np.uint64(blocks) + np.uint64(row["owner"])
                values = values[np.unpackbits(repeated, count=row["n"]).astype(bool)].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), row["block"], np.int64)), pa.array(values)], ["block", "print"])

    coded = ["n", "width", "quotients", "remainders"]
    kinds = [pa.int64()] * 4 + [pa.binary()] * 3
    message = pa.schema(list(zip(["block", "owner", *coded, "within"], kinds)))
    messages = materialize(prints.groupBy("block").applyInArrow(send, "block long, owner long, n long, width long, quotients binary, remainders binary, within binary"))
    answers = messages.groupBy("owner").applyInArrow(answer, "block long, owner long, elsewhere binary")
    return messages.join(answers, ["block", "owner"]).mapInArrow(pick, "block long, print long")


def _filter(found: DataFrame) -> DataFrame:
    """``word`` and ``bits``: which remainders the fingerprints in ``found`` leave, 64 to a row."""
    places = found.select(F.pmod("print", F.lit(FILTER_BITS)).alias("place"))
    return places.groupBy(F.expr("place div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))


def _marked(df: DataFrame, known: DataFrame) -> DataFrame:
    """``df`` with ``suspect``: true if its ``print`` went into the filter ``known``, and for a few others."""
    place = F.pmod("print", F.lit(FILTER_BITS))
    marked = df.withColumn("word", F.floor(place / 64)).join(F.broadcast(known), "word", "left")
    return marked.withColumn("suspect", F.coalesce(F.getbit("bits", place % 64) == 1, F.lit(False))).drop("word", "bits")


def duplicate_groups(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and whether it stays.

    Columns: ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. A null text equals an empty one. An absent id is
    smaller than any other; of rows that repeat the largest id one stays.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64(text).alias("print"), F.sha2(text, 256).alias("text_sha256")))
    blocks = rows.count() // block_rows + 1
    part = F.pmod(F.xxhash64("row"), F.lit(blocks * PARTS))
    rows = rows.withColumn("part", part).withColumn("block", F.col("part") % blocks)
    known = materialize(_filter(_suspects(rows.select("block", "print"), blocks)))

    # Grouping by the text itself compares the bytes; a text that the filter let through by chance is alone.
    texts = _marked(docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("print")), known)
    equal = texts.where("suspect").groupBy("print", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    equal = materialize(equal.where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))

    rows = _marked(rows, known)
    members = rows.where("suspect")
    stays = members.groupBy("text_sha256").agg(F.coalesce(F.max_by("row", "doc_id"), F.max("row")).alias("keep_row"))
    # Each part of the rows gets its own answer, so a large group is joined in many tasks.
    answers = members.select("part", "text_sha256").distinct().join(equal.join(stays, "text_sha256"), "text_sha256")
    groups = members.join(answers, ["part", "text_sha256"], "left").unionByName(rows.where("not suspect"), allowMissingColumns=True)
    return groups.select(
        "doc_id",
        F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all columns: one for each distinct text."""
    groups = duplicate_groups(docs).withColumnRenamed("text_sha256", "text_key")
    return keep_documents(docs, groups, F.sha2(F.coalesce("text", F.lit("")), 256))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts among all documents; the largest id of each stays."""
    return duplicate_groups(read_documents(spark, tables_dir))
