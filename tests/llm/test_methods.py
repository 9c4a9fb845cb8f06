"""Methods against brute force, exact round trips and held-out accuracy on made-up texts."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import exact_dedup, quality
from tablewright.llm.additive_model import AdditiveModel
from tablewright.llm.decontaminate import benchmark_matches
from tablewright.llm.exact_dedup import duplicate_groups, golomb_decode, golomb_encode
from tablewright.llm.language_model import ContextTrie, score_documents
from tablewright.llm.lines import drop_repeated_lines
from tablewright.llm.components import components
from tablewright.llm.near_dedup import _rooted, lead_links, links, near_groups
from tablewright.llm.packing import pack_documents
from tablewright.llm.passages import COVERS, drop_repeated_passages
from tablewright.llm.sharding import assign_shards
from tablewright.llm.token_matrices import RoomTree, token_matrices

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def corpus():
    """Random words, with copies, edited copies and shared passages."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeghiklmnorstu", k=rng.randint(1, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = text(70)
    rows = [(i, text(rng.choice([0, 1, 3, 40, 120, 300]))) for i in range(120)]
    rows += [(200 + i, text(30) + "\n" + passage + " " + text(i)) for i in range(12)]
    rows += [(300 + i, rows[i * 3][1]) for i in range(20)]
    rows += [(400 + i, rows[i * 5][1].replace("a", "A", 1) + " end.") for i in range(20)]
    rng.shuffle(rows)
    return rows


def test_golomb_round_trip():
    for size in (1, 2, 1000):
        values = np.unique(np.random.default_rng(size).integers(0, 2**63, size, dtype=np.uint64))
        assert (golomb_decode(len(values), *golomb_encode(values)) == values).all()
    for values in ([0], [0, 1, 2, 3], [2**64 - 1]):
        values = np.array(values, np.uint64)
        assert (golomb_decode(len(values), *golomb_encode(values)) == values).all()


@pytest.mark.parametrize("block_rows", [7, 1 << 19])
def test_exact_duplicates(docs, corpus, block_rows):
    groups = {}
    for i, t in corpus:
        groups.setdefault(t, []).append(i)
    found = {r.doc_id: r[1:] for r in duplicate_groups(docs(corpus), block_rows).collect()}
    for i, t in corpus:
        same = groups[t]
        assert found[i] == (max(same), len(same), i == max(same), hashlib.sha256(t.encode()).hexdigest())


def test_exact_duplicates_with_a_full_filter(docs, corpus, monkeypatch):
    expected = sorted(map(str, duplicate_groups(docs(corpus)).collect()))
    monkeypatch.setattr(exact_dedup, "FILTER_BITS", 64)
    assert sorted(map(str, duplicate_groups(docs(corpus)).collect())) == expected


def test_texts_are_filtered_before_they_are_shuffled(spark, docs):
    rows = docs([(i, f"text {i // 2 if i < 20 else i}") for i in range(5000)]).withColumn("print", F.xxhash64("text"))
    repeated = rows.where("doc_id < 20")
    marked = exact_dedup._marked(rows, exact_dedup._filter(repeated))
    assert "hashpartitioning(print" not in marked._jdf.queryExecution().executedPlan().toString()
    found = {r.doc_id for r in marked.where("suspect").collect()}
    assert found >= set(range(20)) and len(found) < 50


def test_texts_are_not_shuffled_to_pick_the_training_rows(spark, docs, corpus, monkeypatch):
    seen, featured = [], quality._featured
    monkeypatch.setattr(quality, "_featured", lambda texts: seen.append(texts) or featured(texts))
    labels = spark.createDataFrame([(i, i % 2) for i, _ in corpus[:50]], "doc_id long, quality int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        quality.fit_quality(docs(corpus), labels, 30)
        plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert seen[0].count() == 30


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("size", [2, 10, 50])
def test_repeated_passages(docs, corpus, size):
    first, expected = {}, {}
    for i, t in sorted(corpus):
        words = t.split()
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            if first.setdefault(tuple(words[k : k + size]), i) < i:
                gone[k : k + size] = [True] * size
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    assert {r.doc_id: r[1:] for r in drop_repeated_passages(docs(corpus), size).collect()} == expected


def test_repeated_lines(docs):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choices(["", "one", "two", "three", "four"], k=rng.randint(0, 12)))) for i in range(60)]
    seen, expected = set(), {}
    for i, t in rows:
        lines = t.split("\n")
        gone = [False] * len(lines)
        for k in range(len(lines) - 2):
            run = tuple(lines[k : k + 3])
            if run in seen:
                gone[k : k + 3] = [True] * 3
            seen.add(run)
        expected[i] = (len(lines), sum(gone), "\n".join(x for x, g in zip(lines, gone) if not g))
    assert {r.doc_id: r[1:] for r in drop_repeated_lines(docs(rows)).collect()} == expected


def test_lines_repeated_within_one_document(docs):
    rows = [(1, "a\nb\nc\na\nb\nc"), (2, "d\ne\nf\ng"), (3, "h\ni\nj\nk\nh\ni\nj")]
    found = {r.doc_id: (r.n_removed, r.text) for r in drop_repeated_lines(docs(rows)).collect()}
    assert found == {1: (3, "a\nb\nc"), 2: (0, "d\ne\nf\ng"), 3: (3, "h\ni\nj\nk")}


def test_single_lines_and_pairs(docs):
    rng = random.Random(6)
    lines = ["", "one", "two", "two words", "other two", "now three words", "a line of five words"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 5)) + [f"text {i}"] * (i % 3))) for i in range(80)]
    seen, expected = set(), {}
    for i, t in rows:
        lines = t.split("\n")
        gone = [False] * len(lines)
        for k in range(len(lines)):
            for size in range(1, min(3, len(lines) - k) + 1):
                run = tuple(lines[k : k + size])
                if size == 3 or len(" ".join(run).split()) >= 3:
                    if run in seen:
                        gone[k : k + size] = [True] * size
                    seen.add(run)
        expected[i] = (len(lines), sum(gone), "\n".join(x for x, g in zip(lines, gone) if not g))
    assert {r.doc_id: r[1:] for r in drop_repeated_lines(docs(rows)).collect()} == expected


def fingerprint(text):
    words = text.lower().split()
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups(docs, corpus):
    prints = {i: fingerprint(t) for i, t in corpus}
    root = {i: i for i in prints}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_groups(docs(corpus)).collect()}
    assert found == {i: (prints[i], find(i)) for i in prints}


@pytest.mark.parametrize("distinct", [10, 10**6, 10**11])
def test_links_miss_nothing(spark, distinct):
    rng = random.Random(distinct)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(60)}
    signed = sorted(v - 2**64 if v >> 63 else v for v in values)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4}
    frame = spark.createDataFrame([(v, v) for v in signed], "fingerprint long, root long")
    assert {tuple(r) for r in links(frame, 4, distinct).collect()} == expected


def test_large_groups_get_few_links(spark):
    rng = random.Random(4)
    centre = rng.getrandbits(63)
    values = {centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 3))) for _ in range(1500)}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    first = lead_links(frame, 4, len(values))
    rooted = _rooted(frame, components(first), "fingerprint")
    rest = links(rooted, 4, len(values))
    pairs = sum((a ^ b).bit_count() <= 4 for a in values for b in values if a < b)
    assert rest.count() < 2 * len(values)
    assert first.count() + rest.count() < pairs / 10


def encoded(corpus):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in corpus}


def test_packing_round_trip(docs, corpus):
    corpus = [*corpus, (900, "<|endoftext|> it's 1000! " * 900)]
    pieces = pack_documents(docs(corpus), TOKENIZER, capacity=256).collect()
    got, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (str(p.doc_id), p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(got.setdefault(p.doc_id, [])) and p.length == len(ids) and p.ids_crc32 == zlib.crc32(p.ids)
        got[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert got == encoded(corpus)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and (end & (end - 1)) == 0


def test_matrices_round_trip(docs, corpus):
    got = {}
    for m in token_matrices(docs(corpus), TOKENIZER, capacity=128, height=8).collect():
        ids, positions = np.frombuffer(m.ids, "<u4"), np.frombuffer(m.positions, "<u4")
        assert len(ids) == len(positions) == m.n_rows * 128 == m.cumulative_lengths[-1]
        for a, b, doc, start in zip(m.cumulative_lengths, m.cumulative_lengths[1:], m.doc_ids, m.doc_starts):
            assert positions[a:b].tolist() == list(range(b - a)) and a // 128 == (b - 1) // 128
            if start >= 0:
                got.setdefault(doc, []).append((start, ids[a:b].tolist()))
    assert {i: [x for _, part in sorted(p) for x in part] for i, p in got.items()} == encoded(corpus)


def test_room_tree_finds_tightest_fit():
    rng, tree, rooms = random.Random(1), RoomTree(100), []
    for row in range(2000):
        if rng.random() < 0.5:
            rooms.append(rng.randint(1, 100))
            tree.put(row, rooms[-1])
        else:
            size = rng.randint(1, 100)
            fits = [r for r in rooms if r >= size]
            taken = tree.take(size)
            assert (taken[1] if taken else None) == (min(fits) if fits else None)
            if fits:
                rooms.remove(min(fits))


def test_shards_fit(docs, corpus):
    rows = assign_shards(docs([*corpus, (999, "x" * 9000), *[(7, "again " * 50)] * 40]), 4000).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r.shard, []).append(r.n_bytes)
    assert len(rows) == len(corpus) + 41
    assert all(sum(s) <= 4000 or len(s) == 1 for s in sizes.values())
    assert all(r.shard_bytes == sum(sizes[r.shard]) for r in rows)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    # Only what exceeds the limit is split.
    parents = {s[:-1] for s in sizes if s}
    assert all(sum(sum(v) for s, v in sizes.items() if s.startswith(p)) > 4000 for p in parents)


def test_benchmark_matches(spark, docs):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    item = rng.choices(words, k=40)
    edit = lambda n: ["changed" if k in set(range(3, 40, 5)[:n]) else w for k, w in enumerate(item)]
    around = lambda middle: " ".join(rng.choices(words, k=50) + middle + rng.choices(words, k=50))
    texts = [around(item), around(edit(4)), around(edit(8)), around([w.upper() + "," for w in item]), around(item[:20]), around([])]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "nothing like this is in there at all")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, round(r.similarity, 3)) for r in benchmark_matches(docs(enumerate(texts)), bench).collect()}
    assert found == {0: (1, 1.0), 1: (1, 0.9), 2: (1, 0.8), 3: (1, 1.0)}


def test_edits_that_leave_short_runs(spark, docs):
    item = [f"w{i}" for i in range(40)]
    extra = [x for k, w in enumerate(item) for x in ([w, "extra"] if k % 3 == 2 else [w])]
    changed = ["changed" if k in (3, 7, 11) else f"v{k}" for k in range(15)]
    short = "u0 u1 extra u2 u3 extra u4 u5 extra u6 u7 extra u8 u9".split()
    texts = [" ".join(["before"] * 30 + x + ["after"] * 30) for x in (extra, changed, short)]
    items = [(1, " ".join(item)), (2, " ".join(f"v{k}" for k in range(15))), (3, " ".join(f"u{k}" for k in range(10)))]
    found = {(r.doc_id, r.item_id, round(r.similarity, 4)) for r in benchmark_matches(docs(enumerate(texts)), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(0, 1, 0.8375), (1, 2, 0.8), (2, 3, 0.8)}


def test_copies_known_by_a_common_phrase_only(spark, docs):
    stem = [f"stem{i}" for i in range(8)]
    item = stem + [f"w{i}" for i in range(8, 24)]
    edited = ["changed" if k in (8, 12, 16, 20) else w for k, w in enumerate(item)]
    texts = [" ".join(edited)] + [" ".join([*stem, f"other{i}"]) for i in range(300)]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = [(r.doc_id, round(r.similarity, 3)) for r in benchmark_matches(docs(enumerate(texts)), bench).collect()]
    assert found == [(0, 0.833)]


def test_additive_model_learns_interactions():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(6000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = AdditiveModel(pairs=2).fit(x[:4000], y[:4000])
    assert ((model.predict(x[4000:]) > 0.5) == y[4000:]).mean() > 0.95


def test_trie_is_a_distribution():
    """Against PPM written out for one context at a time, and summing to one."""
    text = b"banana band bandana "
    counts = {}
    for at in range(1, len(text)):
        for size in range(min(3, at) + 1):
            counts.setdefault(text[at - size : at], {}).setdefault(text[at], 0)
            counts[text[at - size : at]][text[at]] += 1

    def chance(context, byte):
        p, out = 1.0, set()
        for size in range(len(context), -1, -1):
            own = {b: n for b, n in counts.get(context[len(context) - size :], {}).items() if b not in out}
            if own:
                total = 2 * sum(own.values())
                if byte in own:
                    return p * (2 * own[byte] - 1) / total
                p *= len(own) / total
                out |= set(own)
        return p / (256 - len(out))

    number = lambda context, byte: int.from_bytes(context + bytes([byte]), "little") | len(context) << 56
    keys = np.array([number(c, b) for c, bs in counts.items() for b in bs], np.uint64)
    trie = ContextTrie(keys, np.array([n for bs in counts.values() for n in bs.values()]))
    for context in (b"", b"n", b"ana", b"ban", b"zzz", b"zan"):
        lanes = np.array([int.from_bytes((b"\0" * 7 + context)[-7:] + bytes([b]), "little") for b in range(256)], np.uint64)
        got = 10 ** trie.score(lanes, np.full(256, len(context)))
        assert np.allclose(got, [chance(context, b) for b in range(256)])
        assert np.isclose(got.sum(), 1)


def test_scores_beat_the_baseline(docs):
    rng = random.Random(4)
    syllables = ["ka", "lo", "mi", "ter", "no", "sul", "be"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 5)))
    text = lambda: " ".join(rng.choices([word() for _ in range(20)], k=80))
    rows = score_documents(docs([(i, text()) for i in range(200)]), F.col("doc_id") % 5 == 0).collect()
    assert {r.n_tokens for r in rows} == {81} and all(r.n_known == 81 for r in rows if not r.held_out)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
