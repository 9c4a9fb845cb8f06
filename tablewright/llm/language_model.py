"""Score documents by prediction by partial matching (PPM).

A trie of byte contexts is counted over the running text of the training documents.
A byte is coded in the longest context that the trie holds; an unseen byte escapes to
the next shorter one, where the bytes that the longer context would have coded are
excluded. A text is coded as its lower-cased words, each closed by a space, and an end.

While a document is read, the model also adapts to it: the words it has used so far,
and those that followed the last word, gain probability. How much they gain is averaged
over a few weights, so a document picks the ones that suit it.

The trie is never held as a whole. Documents are dealt into blocks of bounded size,
and each block asks for the contexts and words it contains. Contexts that share their
last bytes are priced together, and every block is scored with the answers.

A word-unigram score is returned beside the model's as a baseline.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.documents import read_documents
from tablewright.llm.words import Words, chunks, find_words, hash_words, lower
from tablewright.session import stage

#: Bytes of text that are scored together, on average.
BLOCK_BYTES = 24 << 20
#: Distinct contexts that are priced together, on average.
PRICED_KEYS = 1 << 18
#: Bytes of text that are read, and whose contexts are looked up, at once.
PIECE_BYTES = 1 << 20

ORDER = 5
#: Contexts of up to this many bytes are known to every task: at most 256 ** 3 nodes.
TOP_ORDER = 2
_SPACE, _END = 32, 10
_SMOOTH = 0.1
#: Weights of the words a document has used, and of those that followed its last word.
_USED, _FOLLOWED = (0.01, 0.1, 0.4), (0.03, 0.3, 0.9)


class RunningText(NamedTuple):
    """Texts as the model reads them: words closed by a space, and an end after each document.

    ``coded`` marks the bytes to code. The others are further ends, so that the first
    bytes of a document have ends as their context. ``bounds`` cuts the coded bytes into
    tokens; ``is_end`` tells which of these are ends.
    """

    text: np.ndarray
    coded: np.ndarray
    bounds: np.ndarray
    is_end: np.ndarray

    @classmethod
    def of(cls, words: Words) -> RunningText:
        edges = np.zeros(len(words.data) + 1, np.int8)
        edges[words.starts] = 1
        edges[words.ends + 1] -= 1
        text = words.data[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
        size = words.ends - words.starts + 1
        closed = np.append(0, np.cumsum(size))
        text[closed[1:] - 1] = _SPACE
        after = np.repeat(closed[words.first[1:]], ORDER)
        coded = np.insert(np.ones(len(text), bool), after, np.arange(len(after)) % ORDER == 0)
        is_end = np.insert(np.zeros(len(size), bool), words.first[1:], True)
        bounds = np.append(0, np.cumsum(np.insert(size, words.first[1:], 1)))
        return cls(np.insert(text, after, _END), coded, bounds, is_end)

    def keys(self) -> Iterator[np.ndarray]:
        """``_key`` of the coded bytes after full contexts, in pieces of bounded size."""
        padded = np.concatenate([np.full(8, _END, np.uint8), self.text])
        # A lane ends in the byte to code; below it lie the bytes before.
        lanes = np.ndarray(len(self.text), np.uint64, buffer=padded, offset=1, strides=(1,))
        for at in range(0, len(lanes), PIECE_BYTES):
            piece = slice(at, at + PIECE_BYTES)
            yield _key(lanes[piece][self.coded[piece]], ORDER)


def _word_keys(words: Words) -> np.ndarray:
    """Hashes of words, with the top bit set to tell them from contexts."""
    return hash_words(words) | np.uint64(1 << 63)


def _key(lanes: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Context of ``size`` bytes and the byte after it, as one number."""
    size = np.asarray(size, np.uint64)
    return (lanes >> (np.uint64(56) - np.uint64(8) * size)) | (size << np.uint64(56))


def _context(keys: np.ndarray) -> np.ndarray:
    size = keys >> np.uint64(56)
    return (keys & ((np.uint64(1) << (np.uint64(8) * size)) - np.uint64(1))) | (size << np.uint64(56))


def _shorter(keys: np.ndarray) -> np.ndarray:
    """The same byte after a context without its oldest byte."""
    size = keys >> np.uint64(56)
    return ((keys & np.uint64((1 << 56) - 1)) >> np.uint64(8)) | ((size - np.uint64(1)) << np.uint64(56))


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    order = np.argsort(keys)
    at = np.empty(len(keys), np.int64)
    at[order] = np.minimum(np.searchsorted(table, keys[order]), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


class ContextTrie:
    """PPM probabilities from ``(context and byte, count)`` pairs.

    With a pair, every pair with a shorter context must be there too, with at least
    its count. Escapes are estimated by method D: half a count is moved from every distinct byte.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, counts = keys[order], counts[order].astype(np.float64)
        contexts = _context(self.keys)
        self.contexts, of = np.unique(contexts, return_inverse=True)
        total, distinct = np.bincount(of, counts), np.bincount(of)
        size = self.contexts >> np.uint64(56)
        # What the next shorter context holds besides the bytes seen in this one.
        longer = self.keys >> np.uint64(56) > 0
        below = _find(self.keys, _shorter(self.keys[longer]))
        taken = np.bincount(of[longer], counts[below], len(self.contexts))
        parent = np.zeros(len(self.contexts), np.int64)
        parent[of[longer]] = of[below]
        with np.errstate(divide="ignore"):
            self.log_count = np.log10(2 * counts - 1)
            self.log_whole = np.log10(2 * total)
            self.log_rest = np.log10(np.where(size > 0, 2 * (total[parent] - taken), 1))
            self.log_escape = np.log10(distinct)
            self.log_escape_rest = np.log10(np.where(size > 0, distinct[parent] - distinct, 1))
        self.log_first = self.log_count - self.log_whole[of]
        self.log_unseen = -np.log10(256 - (distinct[0] if len(distinct) else 0))

    def score(self, lanes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """log10 probability of every byte after its context."""
        if not len(self.keys):
            return np.full(len(lanes), -np.log10(256))
        result = np.zeros(len(lanes))
        keys = _key(lanes, sizes)
        at = _find(self.keys, keys)
        result[at >= 0] = self.log_first[at[at >= 0]]
        todo = np.flatnonzero(at < 0)
        keys, above = keys[todo], np.full(len(todo), -1)
        while len(todo):
            node, context = _find(self.keys, keys), _find(self.contexts, _context(keys))
            fresh = above < 0
            whole = np.where(fresh, self.log_whole[context], self.log_rest[above])
            escape = np.where(fresh, self.log_escape[context], self.log_escape_rest[above])
            with np.errstate(invalid="ignore"):
                gain = np.where(node >= 0, self.log_count[node], escape) - whole
            # A context that is not there, or has nothing left to offer, costs nothing.
            result[todo] += np.where((context >= 0) & np.isfinite(escape) | (node >= 0), gain, 0)
            root = keys >> np.uint64(56) == 0
            result[todo[root & (node < 0)]] += self.log_unseen
            more = ~root & (node < 0)
            todo, above, keys = todo[more], np.where(context >= 0, context, above)[more], _shorter(keys[more])
        return result


def _sum(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of ``n`` of each."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], np.add.reduceat(n[order], starts, dtype=np.int64) if len(keys) else np.zeros(0, np.int64)


def _contents(docs: DataFrame) -> DataFrame:
    """What each block contains: ``block``, ``key`` of a word or of a context and byte, ``n``.

    ``n`` counts the occurrences in training documents and may be zero.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, parts, waiting = (np.zeros(0, np.uint64), np.zeros(0, np.int64)), [], 0
        for batch in batches:
            block = batch.column("block")[0].as_py()
            for rows, data, offsets in chunks(batch, size=PIECE_BYTES):
                words = find_words(lower(data), offsets)
                training = ~rows.column("held_out").to_numpy(zero_copy_only=False)
                running, tokens = RunningText.of(words), np.diff(words.first)
                counted = np.repeat(np.repeat(training, tokens + 1), np.diff(running.bounds))
                parts.append(_sum(_word_keys(words), np.repeat(training, tokens)))
                at = 0
                for keys in running.keys():
                    parts.append(_sum(keys, counted[at : at + len(keys)]))
                    at += len(keys)
                    waiting += len(parts[-1][0])
                # Merged when they have grown by half, so every key is merged a few times only.
                if 2 * waiting > len(found[0]):
                    found, parts, waiting = _sum(*map(np.concatenate, zip(found, *parts))), [], 0
        keys, n = _sum(*map(np.concatenate, zip(found, *parts)))
        pa.default_memory_pool().release_unused()
        for at in range(0, len(keys), PIECE_BYTES // 8):
            piece = slice(at, at + PIECE_BYTES // 8)
            yield pa.record_batch({"block": np.full(len(keys[piece]), block), "key": keys[piece].view(np.int64), "n": n[piece]})

    return docs.groupBy("block").applyInArrow(gather, "block long, key long, n long")


def _prices(counts: DataFrame) -> DataFrame:
    """``key`` and log10 probability ``value`` of every context and byte in ``counts``.

    Contexts with the same last bytes are priced in one task, which so knows all longer
    nodes it needs; those above them are few and known to all.
    """
    top = counts.where("n > 0").groupBy(_column_key(F.col("key"), ORDER - TOP_ORDER).alias("key")).agg(F.sum("n").alias("n"))
    top = top.select(F.explode(F.array(*[_column_key(F.col("key"), drop) for drop in range(TOP_ORDER + 1)])).alias("key"), "n")
    top = top.groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    shared = counts.sparkSession.sparkContext.broadcast((top["key"].to_numpy().view(np.uint64), top["n"].to_numpy()))

    def price(table: pa.Table) -> pa.Table:
        keys, n = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
        nodes = [shared.value, (keys[n > 0], n[n > 0])]
        for _ in range(ORDER - TOP_ORDER - 1):
            nodes.append(_sum(_shorter(nodes[-1][0]), nodes[-1][1]))
        trie = ContextTrie(*map(np.concatenate, zip(*nodes)))
        return pa.table({"key": table["key"], "value": trie.score(keys << np.uint64(56 - 8 * ORDER), np.full(len(keys), ORDER))})

    last_bytes = F.shiftright("key", 8 * (ORDER - TOP_ORDER - 1)).bitwiseAND(F.lit((1 << 8 * (TOP_ORDER + 1)) - 1))
    group = F.pmod(F.xxhash64(last_bytes), F.lit(counts.count() // PRICED_KEYS + 1))
    return counts.select(group.alias("group"), "key", "n").groupBy("group").applyInArrow(price, "key long, value double")


def score_documents(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """PPM and unigram log10 probabilities of every row of ``docs``.

    The models learn from rows where ``held_out`` is false. Columns: ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (unigrams with 0.1 added to every
    count) and ``score`` (PPM). A null text is empty and scores as an end alone; an
    empty table gives an empty result. ``block_bytes`` changes no score.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    size, ends = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(~F.col("held_out"))).first()
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // block_bytes + 1)))

    contents = stage(_contents(docs))
    counts = stage(contents.groupBy("key").agg(F.sum("n").alias("n")))
    words = counts.where("key < 0")
    distinct, total = words.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    log_total = float(np.log10(total + _SMOOTH * (distinct + 1)))
    log_end = float(np.log10(ends + _SMOOTH))

    values = _prices(counts.where("key > 0")).union(words.select("key", F.col("n").cast("double")))
    answers = contents.select("block", "key").join(values, "key")

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        known = answers["key"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, values = known[order], answers["value"].to_numpy()[order]
        scored = []
        for batch in table.to_batches():
            for rows, data, offsets in chunks(batch, size=PIECE_BYTES):
                words = find_words(lower(data), offsets)
                codes, distinct = pd.factorize(_word_keys(words))
                n = values[_find(known, distinct)][codes]
                tokens = np.diff(words.first) + 1
                base, seen = (np.diff(np.append(0, np.cumsum(x))[words.first]) for x in (np.log10(n + _SMOOTH), n > 0))
                running, logs = RunningText.of(words), []
                for keys in running.keys():
                    places, keys = pd.factorize(keys)
                    logs.append(values[_find(known, keys)][places])
                chance, is_end = np.add.reduceat(np.concatenate(logs), running.bounds[:-1]), running.is_end
                scored.append(pa.table({
                    "doc_id": rows.column("doc_id"), "held_out": rows.column("held_out"), "n_tokens": tokens,
                    "n_known": seen + (ends > 0), "train_tokens": np.full(len(tokens), total),
                    "base_score": base + log_end - tokens * log_total,
                    "score": _adapted(chance[~is_end], codes, words.first, chance[is_end]),
                }))
        # Workers wait for their next task with what they hold.
        pa.default_memory_pool().release_unused()
        return pa.concat_tables(scored)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def _adapted(chance: np.ndarray, codes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """log10 probability of every document, blended with what it has said so far.

    ``chance`` and ``end`` are the trie's log10 probabilities of words and ends.
    """
    count = np.diff(first)
    document = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(codes)) - first[document]
    word = document * (codes.max(initial=0) + 1) + codes
    used = _seen_before(word)
    last_used = np.append(0, used)[:-1] * (place > 0)
    pair = np.append(0, pd.factorize(word)[0] + 1)[:-1] * (len(codes) + 1) + codes
    followed = np.where(place > 0, _seen_before(np.where(place > 0, pair, -1)), 0)

    share = used / np.maximum(place, 1)
    next_share = followed / np.maximum(last_used, 1)
    trust = last_used / (last_used + 2)
    at_end = np.append(used, 0)[first[1:] - 1] * (count > 0)
    repeated, plain = used > 0, 10**chance
    scores = []
    for by_use, by_last in itertools.product(_USED, _FOLLOWED):
        kept = (1 - by_use * (place > 0)) * (1 - by_last * trust)
        gained = by_use * share * (1 - by_last * trust) + by_last * trust * next_share
        # New words stay logarithms: long ones can be less likely than the smallest number.
        logs = np.log10(kept) + chance
        logs[repeated] = np.log10((kept * plain + gained)[repeated])
        sums = np.append(0, np.cumsum(logs))[first]
        last = (1 - by_use * (count > 0)) * (1 - by_last * at_end / (at_end + 2))
        scores.append(np.diff(sums) + np.log10(last) + end)
    best = np.max(scores, axis=0)
    return best + np.log10(np.mean(10 ** (scores - best), axis=0))


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """How often each key stands earlier in the array."""
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)]
    starts = np.flatnonzero(new)
    count = np.empty(len(keys), np.int64)
    count[order] = np.arange(len(keys)) - starts[np.cumsum(new) - 1]
    return count


def _column_key(key: Column, drop: int) -> Column:
    """``_shorter`` applied ``drop`` times in Spark; null where the context is too short."""
    size = F.shiftright(key, 56)
    text = F.shiftright(key.bitwiseAND(F.lit((1 << 56) - 1)), 8 * drop)
    return F.when(size >= drop, text.bitwiseOR(F.shiftleft(size - drop, 56)))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored by models of those nine tenths whose id hashes to a training fold."""
    docs = read_documents(spark, tables_dir)
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
