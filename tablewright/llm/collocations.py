"""Phrases whose words stand together more often than each of them would suggest.

Phrases grow by one word a pass: a phrase is two phrases that overlap in all but their
outer words, and it can only be frequent if both are. Frequent ones are known to the
tasks by a bitmap of fixed size, which may let rare ones pass but never holds back a
frequent one; exact counts decide.

Within a few megabytes of text, phrases are numbered by their frequency and the pairs
to count are dealt to square tiles of those numbers. The frequent ones meet in few
tiles, which are counted by direct address; what falls into sparse tiles is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.documents import read_documents
from tablewright.llm.words import Words, chunks, hash_words, lower, mix, word_texts
from tablewright.session import materialize

#: Numbers on each side of a tile, and the cells per pair from which a tile is sparse.
TILE = 1024
SPARSE = 16
#: Size of the bitmap of frequent phrases: 2**26 bits are 8 MB.
BITMAP_BITS = 26
#: Distinct phrases a task gathers before it sends their counts on.
GATHERED = 1 << 20
#: Parts in which a language's phrases are ranked before the best of each are compared.
PARTS = 64

_BREAK = np.zeros(256, np.uint8)
_BREAK[[*b".,;:!?", *range(10, 14)]] = 1
_GAP = _BREAK.astype(bool)
_GAP[[32, 9]] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of a chunk, and whether each stands in one piece of text with the next."""
    gap = np.ones(len(data) + 1, bool)
    gap[1:] = _GAP[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts = edges[::2]
    piece = np.cumsum(_BREAK[data], dtype=np.int64)[starts]
    return Words(data, starts, edges[1::2], np.searchsorted(starts, offsets)), np.append(piece[1:] == piece[:-1], False)[: len(starts)]


def _join(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The id of the phrase made of two overlapping ones."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _holds(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slot = ids & np.uint64((1 << BITMAP_BITS) - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's number in order of frequency, and the distinct keys in that order."""
    codes, distinct = pd.factorize(keys)
    order = np.argsort(-np.bincount(codes, minlength=len(distinct)), kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank[codes], distinct[order]


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs ``(left, right)`` of numbers, and how often each occurs."""
    if not len(left):
        return left, right, left
    width = int(right.max()) // TILE + 1
    tiles = left // TILE * width + right // TILE
    sizes = np.bincount(tiles)
    dense = sizes * SPARSE >= TILE * TILE
    found = []
    for tile in np.flatnonzero(dense):
        inside = tiles == tile
        cells = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE, minlength=TILE * TILE)
        cell = np.flatnonzero(cells)
        found.append((tile // width * TILE + cell // TILE, tile % width * TILE + cell % TILE, cells[cell]))
    rest, span = ~dense[tiles], width * TILE
    pairs = np.sort(left[rest] * span + right[rest])
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    found.append((pairs[starts] // span, pairs[starts] % span, np.diff(starts, append=len(pairs))))
    return tuple(np.concatenate(x) for x in zip(*found))


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk: its rows and words, each word's document, its id (unlike in each language), and whether the next joins it."""
    for batch in batches:
        for rows, data, offsets in chunks(batch):
            words, joined = _words(lower(data), offsets)
            document = np.repeat(np.arange(len(rows)), np.diff(words.first))
            language = rows.column("language").to_numpy().view(np.uint64)
            yield rows, words, document, mix(hash_words(words) ^ language[document]), joined


def _single(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``id`` and count ``n`` of every word."""

    def send(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(held)
        codes, ids = pd.factorize(table["id"].to_numpy())
        first = np.zeros(len(ids), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        n = np.bincount(codes, table["n"].to_numpy(), len(ids)).astype(np.int64)
        for at in range(0, len(ids), 1 << 16):
            part = slice(at, at + (1 << 16))
            texts = table.select(["lang", "phrase"]).take(pa.array(first[part]))
            yield pa.RecordBatch.from_arrays([*(texts[c].combine_chunks().cast(pa.string()) for c in ("lang", "phrase")), pa.array(ids[part]), pa.array(n[part])], ["lang", "phrase", "id", "n"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for rows, words, document, ids, _ in _ids(batches):
            codes, distinct = pd.factorize(ids)
            seen = np.zeros(len(distinct), np.int64)
            seen[codes[::-1]] = np.arange(len(codes))[::-1]
            lang = rows.column("lang").cast(pa.large_string()).take(pa.array(document[seen]))
            held.append(pa.table({"lang": lang, "phrase": word_texts(words, seen), "id": distinct.view(np.int64), "n": np.bincount(codes, minlength=len(distinct))}))
            if sum(map(len, held)) > GATHERED:
                yield from send(held)
                held = []
        if held:
            yield from send(held)

    return docs.mapInArrow(gather, "lang string, phrase string, id long, n long").groupBy("lang", "phrase", "id").agg(F.sum("n").alias("n"))


def _longer(docs: DataFrame, known: list, least: int) -> DataFrame:
    """``id``, ``first``, ``second`` and ``n`` of the frequent phrases one word longer than the last in ``known``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, ids, joined in _ids(batches):
            there = np.ones(len(ids), bool)
            for bitmap in known:
                there &= _holds(bitmap.value, ids)
                there = there & joined & np.append(there[1:], False)[: len(there)]
                pairs = ids, np.append(ids[1:], ids[:1])
                ids = _join(*pairs)
            (left, lefts), (right, rights) = (_ranked(x[there]) for x in pairs)
            left, right, n = count_pairs(left, right)
            for at in range(0, len(n), 1 << 17):
                part = slice(at, at + (1 << 17))
                yield pa.RecordBatch.from_arrays([pa.array(lefts[left[part]].view(np.int64)), pa.array(rights[right[part]].view(np.int64)), pa.array(n[part])], ["first", "second", "n"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch.column(c).to_numpy().view(np.uint64) for c in ("first", "second"))
            yield pa.RecordBatch.from_arrays([pa.array(_join(first, second).view(np.int64)), *batch.columns], ["id", *batch.schema.names])

    pairs = docs.mapInArrow(count, "first long, second long, n long").groupBy("first", "second").agg(F.sum("n").alias("n"))
    return pairs.where(F.col("n") >= least).mapInArrow(name, "id long, first long, second long, n long")


def _bitmap(phrases: DataFrame):
    """A broadcast bitmap of the ids' low bits: at most 2048 rows of 4 KB reach the driver."""
    slot = F.col("id").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    blocks = phrases.groupBy(F.shiftright(slot, 15).alias("block")).agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits"))
    bitmap = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    for block, bits in blocks.collect():
        bitmap[block << 12 : (block + 1) << 12] = np.frombuffer(bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(bitmap)


def _described(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Longer phrases with their text and the counts of all they start and end with."""
    first = shorter.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("start"), F.array_append("heads", F.col("n")).alias("heads"))
    second = shorter.select(F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("end"), F.array_append("tails", F.col("n")).alias("tails"))
    return pairs.join(first, "first").join(second, "second").select("id", "first", "second", "n", "lang", F.concat_ws(" ", "start", "end").alias("phrase"), "heads", "tails")


def _scored(phrases: DataFrame, size: int) -> DataFrame:
    """``lang``, ``phrase`` and ``a``, the phrase's count, with ``l``, ``r`` and ``score`` of the cut that scores lowest."""
    n, left, right = "cast(n as decimal(19))", "cast(heads[{}] as decimal(19))", "cast(tails[{}] as decimal(19))"
    score = f"cast(1000000 as decimal(7)) * ({n} * {n}) div ({left} * {right})"
    cuts = [f"struct({score.format(k - 1, size - k - 1)} as score, {k} as k, heads[{k - 1}] as l, tails[{size - k - 1}] as r)" for k in range(1, size)]
    lowest = F.array_min(F.array(*map(F.expr, cuts)))
    return phrases.withColumn("cut", lowest).select("id", "lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` best-scoring phrases of each language, with their ``rank``.

    Phrases have 2 to ``longest`` words, occur at least ``least`` times and cross no
    punctuation or line end. A phrase that occurs ``a`` times and is cut into parts
    that occur ``l`` and ``r`` times scores a million times a * a / (l * r), rounded
    down; its worst cut counts. Phrases go if a longer one holds at least ``covered``
    percent of their occurrences. ``n`` is the number of words in the language.

    ``docs`` has ``text`` and ``lang``; a null text is empty, a null language is
    ``und``. Letters A to Z are lower-cased. Ties go to the more frequent phrase, then
    to the first in byte order. Without frequent phrases the result is empty.
    """
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("language"))
    words = materialize(_single(docs))
    none = F.array().cast("array<long>")
    levels = [words.where(F.col("n") >= least).select("id", "n", "lang", "phrase", none.alias("heads"), none.alias("tails"))]
    known = []
    for _ in range(longest - 1):
        known.append(_bitmap(levels[-1]))
        levels.append(materialize(_described(_longer(docs, known, least), levels[-1])))
    kept = []
    for size, phrases in enumerate(levels[1:], 2):
        found = _scored(phrases, size)
        if size < longest:
            parts = levels[size].select(F.explode(F.array("first", "second")).alias("id"), "n")
            found = found.join(parts.groupBy("id").agg(F.max("n").alias("longer")), "id", "left").where(F.expr(f"longer is null or 100 * longer < {covered} * a")).drop("longer")
        kept.append(found.drop("id"))
    best = kept[0]
    for found in kept[1:]:
        best = best.unionByName(found)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for part in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order))).where(F.col("rank") <= most)
    return best.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 2,000 phrases of two and three words in each language of the documents."""
    return mine_phrases(read_documents(spark, tables_dir))
