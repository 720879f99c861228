"""Conversation repair against an exhaustive search, on turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from pitchside.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, cost int"


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, edits and lines of the cheapest repair, by trying edit sequences in order of cost, then of initials."""
    faults, seen = [], set()
    for role, text in turns:
        last = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if not re.fullmatch("(s?(ua)*u?)?", roles) or (at, key := roles[-1:]) in done:
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(lines)
        done.add((at, key))
        for new in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, roles + new[0], (*lines, f"{new}:")))
        if at == len(turns):
            continue
        role, text = turns[at]
        heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles, lines))
        if faults[at] not in ("blank", "duplicate"):
            extra = 5 * (faults[at] == "truncated")
            heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + (role[:1] or "-"), (*lines, f"{role}:{text}")))
            for new in ("user", "assistant"):
                heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))


def talks() -> dict[int, list[tuple[int | None, str, str]]]:
    draw, out = random.Random(3), {}
    for i in range(250):
        roles = ["system"] * draw.randrange(2) + ["user", "assistant"] * draw.randrange(6)
        turns = [(n, r, f"{r} {n}.") for n, r in enumerate(roles)]
        for _ in range(draw.randrange(5) if turns else 0):
            at = draw.randrange(len(turns))
            n, role, text = turns[at]
            turns[at] = draw.choice([(n, role, " \n"), (n, role, "broken off"), (n, "user", text), (n, "system", text), (n, "", text), (n, "tool", "done!\t")])
            if draw.random() < 0.3:
                turns.insert(at, turns[at])
            if draw.random() < 0.3:
                del turns[draw.randrange(len(turns))]
            if not turns:
                break
        # Only equal turns share a number, since the order of others with one number is open.
        out[i] = [(turns.index(t) * 2, *t[1:]) for t in turns]
    return out


def test_repairs_are_the_cheapest(spark):
    made = talks()
    rows = [(i, *t, "x", 1) for i, turns in made.items() for t in turns]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: r for r in conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(i,) for i in made], "conv_id long")).collect()}
    assert len(got) == len(made)
    for i, turns in made.items():
        cost, audit, lines = plain_repair([t[1:] for t in turns])
        assert (got[i].cost, got[i].audit) == (cost, audit), turns
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_are_counted(spark):
    rows = [(1, None, "user", None), (1, 2, "user", "Why?"), (1, 2, "user", "Why?"), (1, 5, "assistant", "Because"), (1, 9, None, "So."), (2, 7, "user", "Hi! \n")]
    got = {r.conv_id: tuple(r)[1:7] for r in conversations.audit(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost
    assert got == {1: (5, 1, 1, 1, 3, 7), 2: (0, 0, 0, 0, 0, 2)}


def test_long_conversations_keep_few_costs():
    draw = random.Random(5)
    codes = bytes(draw.randrange(16) for _ in range(20_000))
    cost, audit = conversations.cheapest(codes)
    state, spent, at = 0, 0, 0
    for edit in audit:
        if edit == "I":
            state, spent = conversations._NEXT[state], spent + 5
            continue
        price, state = next((p, to) for name, p, to in conversations._edits(codes[at], state) if name == edit)
        spent, at = spent + price, at + 1
    assert (spent, at, state in (0, 3)) == (cost, len(codes), True)


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_report(none).count() == 0
    only, = conversations.repair_report(none, spark.createDataFrame([(4,), (4,)], "conv_id long")).collect()
    assert tuple(only) == (4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
