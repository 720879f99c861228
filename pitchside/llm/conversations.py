"""Repair of the turn structure of conversations by the cheapest edits.

A well-formed conversation may open with a system turn, then user and assistant take
turns, and the assistant speaks last. Turns can be kept, given another role, deleted or
inserted, each at a price. What is cheapest from any turn on depends on four states
only: nothing said yet, or the system, the user or the assistant spoke last.

The costs of these states are worked out from the last turn back to the first, but
kept only at about every square root of n turns. Walking forward, the costs of
one block at a time are worked out again, and at each turn the first edit in order of
its initial that keeps to the least cost is taken. So a conversation needs one
byte a turn, and its texts stream past.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.components import store

#: Price of each edit, by its initial in an audit: delete, insert, keep, give another role.
PRICE = {"D": 2, "I": 5, "K": 0, "R": 1}
#: Price of leaving a turn that breaks off.
UNFINISHED = 5
#: First fault of a turn, as counted in reports; the position is the code.
FAULTS = ("none", "blank", "duplicate", "truncated")
#: Initials of roles that may stand in a conversation; any other role comes after them.
_ROLES = "sua"
_OPEN, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after a user or assistant turn that fits here, by state.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_SYSTEM: "system", _USER: "user", _ASSISTANT: "assistant"}


def _inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs by state when turns may also be inserted here. Two are enough to reach any state."""
    for _ in range(2):
        costs = [min(c, PRICE["I"] + costs[n]) for c, n in zip(costs, _NEXT)]
    return tuple(costs)


_LAST = _inserts([0, 99, 99, 0])


def _edits(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn with their price and the state that they lead to, in order of initial."""
    role, fault = divmod(code, len(FAULTS))
    yield "D", PRICE["D"], state
    if FAULTS[fault] in ("blank", "duplicate"):
        return
    extra = UNFINISHED if FAULTS[fault] == "truncated" else 0
    if role + 1 == _NEXT[state] or (role, state) == (0, _OPEN):
        yield "K", PRICE["K"] + extra, role + 1
    yield "R", PRICE["R"] + extra, _NEXT[state]


@cache
def _before(code: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs by state before a turn, given those after it, less their minimum, and that minimum.
    Differences between states are small, so few arguments ever occur."""
    costs = _inserts([min(price + after[to] for _, price, to in _edits(code, state)) for state in range(4)])
    least = min(costs)
    return tuple(c - least for c in costs), least


@cache
def _choice(code: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The edits at a turn, inserts before it included, and the state behind it."""
    costs = _inserts([min(price + after[to] for _, price, to in _edits(code, s)) for s in range(4)])
    out = ""
    while True:
        options = [(name, to) for name, price, to in _edits(code, state) if price + after[to] == costs[state]]
        if costs[state] == PRICE["I"] + costs[_NEXT[state]]:
            options.append(("I", _NEXT[state]))
        name, state = min(options)
        out += name
        if name != "I":
            return out, state


def cheapest(codes: bytes) -> tuple[int, str]:
    """The least cost of repairing turns and the initials of the edits, the first in ASCII
    order if several are as cheap. A code is the place of the role in "sua" (3 for others)
    times 4 plus the fault."""
    step = isqrt(len(codes)) + 1
    costs, total, kept = _LAST, 0, {}
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % step == 0 or i + 1 == len(codes):
            kept[i // step] = costs
        costs, more = _before(codes[i], costs)
        total += more
    total, state, out = total + costs[_OPEN], _OPEN, []
    for start in range(0, len(codes), step):
        costs, after = kept[start // step], []
        for code in reversed(codes[start: start + step]):
            after.append(costs)
            costs = _before(code, costs)[0]
        for code, costs in zip(codes[start: start + step], reversed(after)):
            edits, state = _choice(code, state, costs)
            out.append(edits)
    while state in (_SYSTEM, _USER):
        out.append("I")
        state = _NEXT[state]
    return total, "".join(out)


def audit(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how to mend it, one row per ``conv_id``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns count in order of ``turn``, null first,
    equal ones by role and then in an order that depends on the text. Null roles and texts
    count as empty. A turn's first fault counts: ``blank`` (only ASCII white space),
    ``duplicate`` (role and text stood earlier in the conversation) or ``truncated`` (the last other
    character is not one of ``.!?``).

    Returns their numbers, ``gaps`` (missing numbers between the least and the greatest ``turn``), ``illegal`` (neighbours
    whose roles may not follow one another), ``cost`` and ``audit``, the edits of :func:`cheapest`. Blank and
    duplicate turns always go. An empty table gives no rows; a null ``conv_id`` is a conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.substring(F.rtrim(text, F.lit(" \t\n\v\f\r")), -1, 1)
    narrow = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), F.xxhash64(role, text).alias("key"), last.alias("last"))
    copies = Window.partitionBy("conv_id", "key").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(F.col("last") == "", 1).when(F.col("copy") > 1, 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    first = F.position(F.substring("role", 1, 1), F.lit(_ROLES))
    place = F.when((F.col("role") == "") | (first == 0), 3).otherwise(first - 1)
    coded = narrow.repartition("conv_id").withColumn("copy", F.row_number().over(copies)).withColumn("code", (place * 4 + fault).cast("int"))
    ordered = coded.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "key").select("conv_id", "turn", "code")
    legal = np.zeros((4, 4), bool)
    legal[[0, 1, 2], [1, 2, 1]] = True

    def report(conv: int | None, parts: list[bytes], numbers: list[np.ndarray]) -> tuple:
        codes = b"".join(parts)
        role, fault = np.divmod(np.frombuffer(codes, np.uint8), 4)
        turn = np.concatenate(numbers)
        gaps = int(turn[-1] - turn[0] - np.count_nonzero(np.diff(turn))) if len(turn) else 0
        return conv, gaps, *(int((fault == f).sum()) for f in (1, 2, 3)), int((~legal[role[:-1], role[1:]]).sum()), *cheapest(codes)

    fields = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, parts, numbers = None, [], []
        for batch in batches:
            done, ids = [], batch["conv_id"].to_pylist()
            code, known = batch["code"].to_numpy().astype(np.uint8), batch["turn"].is_valid().to_numpy(zero_copy_only=False)
            turn = batch["turn"].fill_null(0).to_numpy()
            cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
            for a, b in zip(cuts, cuts[1:]):
                if parts and ids[a] != conv:
                    done.append(report(conv, parts, numbers))
                    parts, numbers = [], []
                conv = ids[a]
                parts.append(code[a:b].tobytes())
                # Of equal numbers one is enough, and it keeps a long conversation small.
                numbers.append(np.unique(turn[a:b][known[a:b]]))
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, row)) for row in done], fields)
        if parts:
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, report(conv, parts, numbers)))], fields)

    return ordered.mapInArrow(run, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations after the edits of :func:`audit`: ``conv_id``, ``turn`` (null for inserted turns),
    ``edit``, ``role`` and ``text``. A conversation's turns follow one another, in order, in one partition."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.lit(1).alias("kind"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("key"))
    # The edits travel as the first row of their conversation.
    plans = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).cast("bigint").alias("key"))
    ordered = rows.unionByName(plans).repartition("conv_id").sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "key")
    fields = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, at, state = None, "", 0, _OPEN

        def inserted() -> Iterator[tuple]:
            nonlocal at, state
            while edits[at: at + 1] == "I":
                at, state = at + 1, _NEXT[state]
                yield conv, None, "I", _NAMES[state], ""

        for batch in batches:
            out = []
            for own, kind, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "kind", "turn", "role", "text"))):
                if not kind:
                    out.extend(inserted())
                    conv, edits, at, state = own, text, 0, _OPEN
                    continue
                out.extend(inserted())
                edit, at = edits[at], at + 1
                if edit == "D":
                    continue
                state = _SYSTEM if edit == "K" and state == _OPEN and role[:1] == "s" else _NEXT[state]
                out.append((conv, turn, edit, role if edit == "K" else _NAMES[state], text))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [()] * len(fields), fields)], schema=fields)
        if out := list(inserted()):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), fields)], schema=fields)

    return ordered.mapInArrow(run, "conv_id bigint, turn bigint, edit string, role string, text string")


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the lines ``role:text`` of each conversation, text by text as they pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            ids, sums = [], []
            for own, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if digest and own == conv:
                    digest.update(b"\n")
                else:
                    if digest:
                        ids.append(conv)
                        sums.append(digest.hexdigest())
                    conv, digest = own, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sums, pa.string())], names=["conv_id", "repaired_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, "conv_id bigint, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The :func:`audit` of each conversation with a digest of the repaired one. ``conversations``
    (``conv_id``) names those to report even if they have no turns."""
    audits = store(audit(turns), "audits")
    out = audits.join(_digests(repaired_turns(turns, audits)), "conv_id", "left")
    if conversations is not None:
        out = conversations.select("conv_id").distinct().join(out, "conv_id", "left")
    numbers = [c for c, kind in audits.dtypes if kind == "bigint" and c != "conv_id"]
    return out.fillna(0, numbers).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
