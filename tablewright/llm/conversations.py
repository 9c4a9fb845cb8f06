"""Conversations brought back to turns that alternate, by the cheapest edits.

A repaired conversation is empty, or an optional system message followed by pairs of
user and assistant. Messages can be kept (K), given another role (R) or deleted (D),
and empty ones inserted (I). Each message takes one of five steps: ``D``, ``IK``,
``IR``, ``K`` or ``R``. None of them begins another, so audits made of such steps
compare like the numbers of their steps. That turns the whole choice into one
integer: its high digits are the cost, followed by a digit of three bits for every
message, and zeros where nothing follows. The smallest integer along the messages is
the cheapest repair, and the first of those in alphabetical order.

Long conversations are cut into pieces. Each piece is weighed on its own for every
state in which it can be entered and left, and the pieces are then chained by their
weights, so only the weights of a conversation ever meet in one task.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.groups import join_groups
from tablewright.session import materialize, stage

#: Messages and bytes of text at which a conversation is cut.
PIECE_ROWS = 512
PIECE_BYTES = 4 << 20

SPACE = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
ROLES = ("", "system", "user", "assistant")
# What stands last in the repaired messages; nothing does at the start.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STEPS = ("", "D", "IK", "IR", "K", "R")
_BITS = 3
# Messages still to insert where a conversation ends.
_MISSING = (0, 2, 1, 0)
_FINE, _BLANK, _DUPLICATE, _TRUNCATED = range(4)


def _next(state: int) -> int:
    return _ASSISTANT if state == _USER else _USER


def _moves(role: int, fault: int) -> list[list[tuple[int, int, int]]]:
    """``(cost, step, state after it)`` of every way to handle a message, by the state before it."""
    moves = []
    for state in range(4):
        ways = [(DELETE, "D", state)]
        if fault in (_FINE, _TRUNCATED):
            for insert, at in ((0, state), (1, _next(state))):
                cost = insert * INSERT + (fault == _TRUNCATED) * CUT_OFF
                if role == _next(at):
                    ways.append((cost, "I" * insert + "K", role))
                ways.append((cost + REROLE, "I" * insert + "R", _next(at)))
            if role == _SYSTEM and state == _START:
                ways.append(((fault == _TRUNCATED) * CUT_OFF, "K", _SYSTEM))
        moves.append([(cost, _STEPS.index(step), after) for cost, step, after in ways])
    return moves


_MOVES = [_moves(role, fault) for role in range(4) for fault in range(4)]


def _weigh(kinds: bytes, state: int) -> dict[int, int]:
    """The smallest weight with which a piece entered in ``state`` is left, by the state after it."""
    high = _BITS * len(kinds)
    best, place = {state: 0}, high
    for kind in kinds:
        place -= _BITS
        after: dict[int, int] = {}
        for before, weight in best.items():
            for cost, step, state in _MOVES[kind][before]:
                total = weight + (cost << high) + (step << place)
                if state not in after or total < after[state]:
                    after[state] = total
        best = after
    return best


def _choose(weights: dict[int, int], size: int, ahead: list[int]) -> tuple[int, int]:
    """``(weight, state after)`` of the best way through a piece, given the cost of what follows each state."""
    total, state = min((weight + (ahead[state] << _BITS * size), state) for state, weight in weights.items())
    return total - (ahead[state] << _BITS * size), state


_END = [n * INSERT for n in _MISSING]


def _prepare(rows: DataFrame) -> DataFrame:
    """Equal rows as one with their number ``n``, the ``kind`` of the first and whether it was said in an earlier turn."""
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("n"))
    conv = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    said = F.concat_ws(":", F.col("conv_id").isNull().cast("string"), F.length(conv), F.length("role"), conv, "role", "text")
    rows = rows.withColumn("said", F.sha2(said, 256))
    first = rows.groupBy("said").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    rows = join_groups(rows, materialize(first), "said", F.struct("turn"))
    rest = F.rtrim("text", F.lit(SPACE))
    again = F.col("group").isNotNull() & ~F.col("group.first.turn").eqNullSafe(F.col("turn"))
    fault = F.when(rest == "", _BLANK).when(again, _DUPLICATE).when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), _TRUNCATED).otherwise(_FINE)
    role = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    role = F.when(F.col("role") == "", 0).otherwise(role)
    return rows.select("conv_id", "turn", "role", "text", "n", (role * 4 + fault).alias("kind"))


def _cut(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pieces of the conversations in a sorted partition.

    A piece is ``whole`` if it surely is a whole conversation; the first and the last
    of a partition may go on in another one.
    """
    number = TaskContext.get().partitionId() << 32
    piece: dict | None = None
    size, first = 0, True

    def done(whole: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([piece | {"kinds": bytes(piece["kinds"]), "whole": whole}], schema)

    for row in (row for batch in batches for start in range(0, len(batch), 256) for row in batch.slice(start, 256).to_pylist()):
        again = row["kind"] if row["kind"] % 4 == _BLANK else row["kind"] // 4 * 4 + _DUPLICATE
        for kind in itertools.chain([row["kind"]], itertools.repeat(again, row["n"] - 1)):
            new = piece is None or piece["conv_id"] != row["conv_id"]
            if new or len(piece["kinds"]) >= PIECE_ROWS or size >= PIECE_BYTES:
                if piece is not None:
                    yield done(new and not first)
                    # Later pieces of a conversation aren't whole either.
                    first = not new
                number, size = number + 1, 0
                piece = {"conv_id": row["conv_id"], "piece": number, "turns": [], "roles": [], "texts": [], "kinds": bytearray()}
            piece["turns"].append(row["turn"])
            piece["roles"].append(row["role"])
            piece["texts"].append(row["text"])
            piece["kinds"].append(kind)
            size += len(row["text"])
    if piece is not None:
        yield done(False)


def _chain(table: pa.Table) -> pa.Table:
    """How each piece of one conversation is entered and edited."""
    rows = sorted(table.to_pylist(), key=lambda r: r["piece"])
    weights = [[{s: int.from_bytes(w, "big") for s, w in enumerate(r["weights"][4 * e : 4 * e + 4]) if w} for e in range(4)] for r in rows]
    ahead = [_END]
    for row, by_entry in zip(reversed(rows), reversed(weights)):
        high = _BITS * row["size"]
        ahead.append([min((w >> high) + ahead[-1][s] for s, w in leave.items()) for leave in by_entry])
    state, out = _START, []
    for number, (row, by_entry) in enumerate(zip(rows, weights)):
        weight, after = _choose(by_entry[state], row["size"], ahead[len(rows) - 1 - number])
        out.append({"piece": row["piece"], "state": state, "weight": _bytes(weight), "last": number == len(rows) - 1})
        state = after
    return pa.Table.from_pylist(out, pa.schema([("piece", pa.int64()), ("state", pa.int32()), ("weight", pa.binary()), ("last", pa.bool_())]))


def _bytes(weight: int) -> bytes:
    return weight.to_bytes(weight.bit_length() // 8 + 1, "big")


def _pieces(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole conversations, and the pieces of cut ones with the decision on each."""
    kind = rows.schema["conv_id"].dataType.simpleString()
    start = F.substring("text", 1, 64)
    rows = _prepare(rows).repartitionByRange("conv_id", "turn", "role", start).sortWithinPartitions("conv_id", "turn", "role", "text")
    arrow = pa.schema([("conv_id", rows.limit(0).toArrow().schema.field("conv_id").type), ("piece", pa.int64()), ("turns", pa.list_(pa.int64())), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())), ("kinds", pa.binary()), ("whole", pa.bool_())])
    pieces = stage(rows.mapInArrow(lambda batches: _cut(batches, arrow), f"conv_id {kind}, piece long, turns array<long>, roles array<string>, texts array<string>, kinds binary, whole boolean"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column("kinds").to_pylist()
            found = [[_weigh(k, entry) for entry in range(4)] for k in kinds]
            weights = [[_bytes(w[s]) if s in w else None for w in by_entry for s in range(4)] for by_entry in found]
            columns = [batch.column("conv_id"), batch.column("piece"), pa.array([len(k) for k in kinds], pa.int64()), pa.array(weights, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "piece", "size", "weights"])

    cut = pieces.where("not whole")
    weights = cut.select("conv_id", "piece", "kinds").mapInArrow(weigh, f"conv_id {kind}, piece long, size long, weights array<binary>")
    decisions = weights.groupBy("conv_id").applyInArrow(_chain, "piece long, state int, weight binary, last boolean")
    none = {"state": F.lit(_START), "weight": F.lit(None).cast("binary"), "last": F.lit(True)}
    return pieces.where("whole").withColumns(none), cut.join(decisions, "piece").select(*pieces.columns, "state", "weight", "last")


def _edit(piece: dict) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, audit and resulting ``(role, text)`` messages of a piece."""
    size, state, messages, audit = len(piece["kinds"]), piece["state"], [], []
    weight = _choose(_weigh(piece["kinds"], state), size, _END)[0] if piece["weight"] is None else int.from_bytes(piece["weight"], "big")
    high = _BITS * size
    steps = f"{weight & (1 << high) - 1:o}".zfill(size)
    for step, role, text in zip(steps, piece["roles"], piece["texts"]):
        for letter in _STEPS[int(step)]:
            audit.append(letter)
            if letter == "D":
                continue
            state = _SYSTEM if letter == "K" and role[0] == "s" else _next(state)
            messages.append((role if letter == "K" else ROLES[state], "" if letter == "I" else text))
    missing = _MISSING[state] if piece["last"] else 0
    for _ in range(missing):
        state = _next(state)
        messages.append((ROLES[state], ""))
    return (weight >> high) + missing * INSERT, "".join(audit) + "I" * missing, messages


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for start in range(0, len(batch), 16) for row in batch.slice(start, 16).to_pylist())


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The repaired messages of all conversations: ``conv_id``, ``place``, ``role`` and ``text``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Messages are taken by
    turn, absent turns first, then by role and text; a null role or text is one space,
    and rows without ``conv_id`` are one conversation. Blank messages and those that
    repeat an earlier role and text go. ``place`` orders the messages of a
    conversation, with gaps.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                piece = batch.slice(at, 1)
                messages = _edit(piece.to_pylist()[0])[2]
                place = [(piece.column("piece")[0].as_py() << 12) + n for n in range(len(messages))]
                ids = piece.column("conv_id").take(pa.array([0] * len(messages), pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(place, pa.int64()), *(pa.array([m[k] for m in messages], pa.string()) for k in (0, 1))], ["conv_id", "place", "role", "text"])

    whole, cut = _pieces(rows)
    return whole.unionByName(cut).mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, place long, role string, text string")


def _report(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for conv, pieces in itertools.groupby(_rows(batches), key=lambda r: r["conv_id"]):
        faults, illegal, cost, audit, digest, started = [0] * 4, 0, 0, [], hashlib.sha256(), False
        before, turns, least, most = None, 0, None, None
        for piece in pieces:
            for kind in piece["kinds"]:
                faults[kind % 4] += 1
            for role in piece["roles"]:
                illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
            for turn in piece["turns"]:
                if turn is not None and turn != most:
                    turns, least, most = turns + 1, turn if least is None else least, turn
            paid, letters, messages = _edit(piece)
            cost += paid
            audit.append(letters)
            if messages:
                digest.update(("\n" * started + "\n".join(f"{role}:{text}" for role, text in messages)).encode())
                started = True
        gaps = 0 if most is None else most - least + 1 - turns
        values = [conv, gaps, *faults[1:], illegal, cost, "".join(audit), digest.hexdigest()]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, values))], schema)


def audit_conversations(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and how :func:`repair_conversations` mends it.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated``
    messages by their first fault (truncated: without a final ``.``, ``!`` or ``?``), and
    ``illegal`` neighbours whose roles can't follow each other. ``cost`` is that of
    the cheapest edits, ``audit`` their letters, and ``repaired_sha256`` the digest
    of the repaired ``role:text`` lines. Rows are read as there; no rows, no result.
    """
    whole, cut = _pieces(rows)
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", whole.select("conv_id").limit(0).toArrow().schema.field(0).type), *((n, pa.int64()) for n in names), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    columns = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, " + ", ".join(f"{n} long" for n in names) + ", audit string, repaired_sha256 string"
    ordered = cut.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    report = lambda batches: _report(batches, schema)
    return whole.mapInArrow(report, columns).unionByName(ordered.mapInArrow(report, columns))
