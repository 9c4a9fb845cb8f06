"""Near-duplicate documents by SimHash and multi-index hashing.

Every document gets a 64-bit fingerprint of its word shingles. Two fingerprints
that differ in few bits agree closely in at least one of their segments, so each
fingerprint looks up a small Hamming ball around each of its segments in tables
keyed by segment value, and the full distance of every match is then checked.
The search is exact: no link within the distance is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import components, keep_documents
from tablewright.llm.documents import read_documents
from tablewright.llm.groups import join_groups
from tablewright.llm.words import chunks, find_words, lower
from tablewright.session import materialize

BITS = 64
#: A lead is the smallest fingerprint after these bits are flipped, so each picks another one.
_LEADS = [xxhash.xxh64_intdigest(bytes([i])) >> 1 for i in range(8)]


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, a ``text_key`` and the signed 64-bit ``fingerprint`` of every row's whole text.

    ASCII letters are lower-cased, words are split at ASCII white space, and
    shingles are ``shingle_words`` words joined by one space, repeats included.
    A text with fewer words is one shingle; a text without words, or a null
    text, has fingerprint zero.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                prints = _fingerprint(lower(data), offsets, shingle_words)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_key"), pa.array(prints.view(np.int64))], ["doc_id", "text_key", "fingerprint"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, fingerprint long"
    return docs.select("doc_id", "text", _text_key().alias("text_key")).mapInArrow(encode, schema)


def _fingerprint(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    words = find_words(data, offsets)
    joined = b" ".join(data.tobytes().split())
    ends = np.cumsum(words.ends - words.starts + 1) - 1
    starts = ends - (words.ends - words.starts)
    count = np.diff(words.first)
    last = np.repeat(words.first[1:], count) - 1
    begin = np.arange(len(starts))
    whole = (begin + size - 1 <= last) | (begin == np.repeat(words.first[:-1], count))
    begin = begin[whole]
    stop = np.minimum(begin + size - 1, last[whole])
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[begin].tolist(), ends[stop].tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, len(begin))
    return _majority(hashes, np.where(count, np.maximum(count - size + 1, 1), 0))


def _majority(hashes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Per document, the bits set in more than half of its hashes."""
    result = np.zeros(len(count), np.uint64)
    full = np.flatnonzero(count)
    if not len(full):
        return result
    starts = np.cumsum(count[full]) - count[full]
    # Four 16-bit counters share one word, so no run may exceed 65,535 hashes.
    cuts = np.union1d(starts, np.arange(0, len(hashes), 65535))
    piece = np.searchsorted(cuts, starts)
    for shift in range(16):
        lanes = (hashes >> np.uint64(shift)) & np.uint64(0x0001000100010001)
        sums = np.add.reduceat(lanes, cuts).view(np.uint16).reshape(-1, 4).astype(np.int64)
        ones = np.add.reduceat(sums, piece, axis=0)
        for lane in range(4):
            over = 2 * ones[:, lane] > count[full]
            result[full] |= over.astype(np.uint64) << np.uint64(16 * lane + shift)
    return result


def _segments(distinct: int, max_bits: int) -> list[tuple[int, int, int]]:
    """``(first bit, width, ball radius)`` of each segment.

    With ``m`` segments and ``max_bits = m * r + a``, a pair within the distance
    differs by at most ``r`` bits in one of the first ``a + 1`` segments or by at
    most ``r - 1`` in another one. More segments need fewer lookups but match
    more rows by chance; the count with the least expected work is taken.
    """

    def layout(m: int) -> list[tuple[int, int, int]]:
        r, a = divmod(max_bits, m)
        cuts = [BITS * i // m for i in range(m + 1)]
        return [(lo, hi - lo, r - (i > a)) for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if r - (i > a) >= 0]

    def work(m: int) -> float:
        return sum(sum(math.comb(w, k) for k in range(r + 1)) * (20 + distinct / 2**w) for _, w, r in layout(m))

    return min((layout(m) for m in range(2, max(max_bits, 2) + 1)), key=lambda x: work(len(x)))


def _ball(segment: int, key: Column, width: int, radius: int) -> Column:
    """All keys of a segment that differ from ``key`` in at most ``radius`` bits."""
    flips = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(width), k)]
    masks = F.array(*[F.lit(x).cast("long") for x in flips])
    return F.transform(masks, lambda mask: F.struct(F.lit(segment).alias("segment"), key.bitwiseXOR(mask).alias("key")))


def _tables(distinct: int, max_bits: int) -> tuple[Column, Column]:
    """Rows ``(segment, key)`` under which a fingerprint is listed, and those it looks up."""
    tables, balls = [], []
    for number, (low, width, radius) in enumerate(_segments(distinct, max_bits)):
        key = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))
        tables.append(F.struct(F.lit(number).alias("segment"), key.alias("key")))
        balls.append(_ball(number, key, width, radius))
    return F.inline(F.array(*tables)), F.inline(F.flatten(F.array(*balls)))


def lead_links(prints: DataFrame, max_bits: int, distinct: int) -> DataFrame:
    """Some of the links: from each fingerprint to a few leads among those that share a segment.

    Their number grows with the rows alone, and they hold most of a large group of near
    copies together.
    """
    table = prints.select("fingerprint", _tables(distinct, max_bits)[0])
    leads = F.array_distinct(F.array(*[F.min(F.col("fingerprint").bitwiseXOR(F.lit(x))).bitwiseXOR(F.lit(x)) for x in _LEADS]))
    leads = table.groupBy("segment", "key").agg(leads.alias("leads"), F.count("*").alias("n")).where("n > 1").drop("n")
    near = F.filter("leads", lambda x: (x != F.col("fingerprint")) & (F.bit_count(x.bitwiseXOR(F.col("fingerprint"))) <= max_bits))
    return table.join(leads, ["segment", "key"]).select(F.col("fingerprint").alias("a"), F.explode(near).alias("b"))


def links(prints: DataFrame, max_bits: int, distinct: int) -> DataFrame:
    """Pairs ``(a, b)`` of groups that hold fingerprints at most ``max_bits`` bits apart.

    ``prints`` has distinct fingerprints and the ``root`` of the group each is known to
    belong to. Pairs within a group are not made.
    """
    listed, looked_up = _tables(distinct, max_bits)
    table = prints.select(F.col("fingerprint").alias("there"), F.col("root").alias("b"), listed)
    probe = prints.select(F.col("fingerprint").alias("here"), F.col("root").alias("a"), looked_up)
    # Each pair is looked up from its smaller fingerprint.
    wanted = (F.col("here") < F.col("there")) & (F.col("a") != F.col("b")) & (F.bit_count(F.col("here").bitwiseXOR(F.col("there"))) <= max_bits)
    return probe.join(table, ["segment", "key"]).where(wanted).select("a", "b")


def _rooted(prints: DataFrame, stars: DataFrame, node: str) -> DataFrame:
    """``prints`` with the ``root`` that ``stars`` gives to column ``node``, or else that column."""
    found = stars.select(F.col("node").alias(node), F.col("root").alias("found"))
    return prints.join(found, node, "left").withColumn("root", F.coalesce("found", node)).drop("found")


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Every row's fingerprint with the ``lead`` of its group: the row with the smallest id."""
    prints = materialize(fingerprints(docs, shingle_words))
    row = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(row).alias("lead")))
    count = max(distinct.count(), 1)
    # Large groups are joined by few links first, so the full search links only what is still apart.
    rooted = materialize(_rooted(distinct, components(materialize(lead_links(distinct, max_bits, count))), "fingerprint"))
    between = components(materialize(links(rooted, max_bits, count).distinct()))
    groups = rooted.groupBy("root").agg(F.min("lead").alias("lead"), F.count("*").alias("copies"))
    groups = _rooted(groups.withColumnRenamed("root", "part"), between, "part")
    whole = groups.groupBy("root").agg(F.min("lead").alias("lead"))
    groups = materialize(groups.drop("lead").join(whole, "root").select(F.col("part").alias("root"), "lead", "copies"))
    leads = join_groups(rooted.select("fingerprint", "root"), groups, "root", F.col("fingerprint"))
    return prints.join(leads.select("fingerprint", F.col("group.lead").alias("lead")), "fingerprint")


def near_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links reach. Equal
    fingerprints are collapsed before the search, so a large group of copies
    costs one lookup. Rows without an id have a null ``component_id`` unless a
    linked document has one; an empty table gives an empty result.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fingerprint", F.col("lead.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``.

    All columns are kept. Of rows that repeat both id and text one stays.
    """
    lead = F.col("doc_id").eqNullSafe(F.col("lead.doc_id")) & (F.col("text_key") == F.col("lead.text_key"))
    groups = _grouped(docs, shingle_words, max_bits).select("doc_id", "text_key", lead.alias("kept"))
    return keep_documents(docs, groups, _text_key())


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, up to 4 differing bits."""
    groups = near_groups(read_documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
