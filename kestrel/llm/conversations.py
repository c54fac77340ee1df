"""Repair the turn structure of conversations at the least cost, by iterative-deepening A*.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Edits keep a turn, give it another role, delete it
or insert an empty one. The search goes depth first through the edits in ASCII
order of their initials under a bound on the cost, and raises the bound until a
path is accepted. What a state could not reach within a budget is remembered, so
no part is searched twice for nothing. As edits are tried in order, the first
accepted path is also the first of all cheapest ones in text order.

The search sees one character per turn, never its text. A long conversation is
searched in segments from its end; what the rest costs is then the price of
leaving a segment. Texts flow past the found edits in sorted order and are not
gathered, so a conversation may be of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space of the text rules, and the marks that end a whole sentence.
SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
#: Costs of the edits; a truncated turn that stays costs ``TRUNCATED`` more.
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: Turns in a segment of the search.
SEGMENT = 48
#: By state (nothing yet, after a system, user or assistant turn): the states that the next role leads to.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: By state: the role of an inserted turn, or of one that changes its role.
ADDED = ("user", "user", "assistant", "user")
#: Cost of ending in each state; more than any repair where a conversation can't end.
NEVER = 1 << 60
END = (0, NEVER, NEVER, 0)
#: How a turn's text ends.
SOUND, CUT, BLANK = 0, 1, 2


@lru_cache(100_000)
def search_segment(turns: str, state: int, rest: tuple[int, ...], last: bool) -> tuple[int, str, int]:
    """Cost, edits and final state of the cheapest repair of some turns, from ``state`` on.

    ``turns`` has one character each: ``s``, ``u``, ``a``, or ``o`` for any other role, in
    upper case if the turn is truncated, and ``x`` for a turn that must go. ``rest`` is
    the cost of going on from each state. Turns are inserted after the last one only
    at the end of a conversation.
    """
    forced = [min(rest)]
    for turn in reversed(turns):
        forced.append(forced[-1] + (DELETE if turn == "x" or turn.isupper() else 0))
    forced.reverse()
    failed: dict[tuple[int, int], int] = {}

    def visit(at: int, state: int, budget: int) -> tuple[str, int] | None:
        if at == len(turns) and rest[state] <= budget:
            return "", state
        if forced[at] > budget or failed.get((at, state), -1) >= budget or at == len(turns) and not last:
            return None
        added = FOLLOWS[state][ADDED[state][0]]
        edits = [("I", INSERT, at, added)]
        if at < len(turns):
            edits.insert(0, ("D", DELETE, at + 1, state))
            turn = turns[at]
            if turn != "x":
                stays = TRUNCATED if turn.isupper() else 0
                if turn.lower() in FOLLOWS[state]:
                    edits.append(("K", stays, at + 1, FOLLOWS[state][turn.lower()]))
                edits.append(("R", REROLE + stays, at + 1, added))
        for edit, cost, to, into in edits:
            found = visit(to, into, budget - cost) if cost <= budget else None
            if found:
                return edit + found[0], found[1]
        failed[at, state] = budget
        return None

    bound = forced[0]
    while not (found := visit(0, state, bound)):
        bound += 1
    return bound, *found


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation, ties to the first in text order."""
    rest, steps = END, []
    for start in reversed(range(0, max(len(turns), 1), SEGMENT)):
        least = min(rest)  # equal segments are searched once, whatever follows them
        found = [search_segment(turns[start:start + SEGMENT], state, tuple(min(r - least, NEVER) for r in rest), not steps)
                 for state in (range(4) if start else [0])]
        steps.append(found)
        rest = tuple(least + cost for cost, _, _ in found)
    state, edits = 0, []
    for found in reversed(steps):
        _, part, state = found[state]
        edits.append(part)
    return rest[0], "".join(edits)


def _ordered(rows: DataFrame, *first: Column) -> DataFrame:
    """All rows of a conversation in one partition, by turn; spilled to disk where they are many."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "d1", "d2")


def _turns(turns: DataFrame) -> DataFrame:
    """Turns with texts for nulls, and two digests that tell role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("d1"), F.xxhash64(F.lit(1), role, text).alias("d2"))


def find_edits(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by number (nulls first), then by a digest of role and text.
    Only the first fault of a turn counts: ``blank`` (nothing but white space),
    ``duplicate`` (role and text came before) or ``truncated`` (ends without a
    sentence mark). ``gaps`` counts missing turn numbers, and ``illegal`` neighbours
    whose roles can't follow each other. ``audit`` has one initial for each edit:
    delete, insert, keep or re-role. A null role fits nowhere, a null text is blank,
    and rows without ``conv_id`` are left out.
    """
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = _ordered(_turns(turns).select(
        "conv_id", "turn", "d1", "d2", F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.ascii("role")).otherwise(ord("o")).alias("role"),
        F.when(last == "", BLANK).when(last.isin(*SENTENCE_ENDS), SOUND).otherwise(CUT).alias("fault"))).select(
        "conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("numbered"), "d1", "d2", "role", "fault")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_conversations(batches):
            yield _repairs(rows)

    return rows.mapInPandas(search, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _whole_conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted batches cut where a conversation ends; one that goes on waits for its rest."""
    waiting = []
    for batch in batches:
        if len(batch):
            ids = batch["conv_id"].to_numpy()
            cut = np.searchsorted(ids, ids[-1])  # where the last conversation starts
            if waiting and (cut or waiting[-1]["conv_id"].iat[-1] != ids[0]):
                yield pd.concat([*waiting, batch[:cut]])
                waiting = []
            elif cut:
                yield batch[:cut]
            waiting.append(batch[cut:])
    if waiting:
        yield pd.concat(waiting)


def _repairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Counts and cheapest edits of some whole conversations, given in order."""
    ids, turn, numbered, role, fault = (rows[c].to_numpy() for c in ("conv_id", "turn", "numbered", "role", "fault"))
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    ends, same = np.append(starts[1:], len(ids)), np.append(False, ids[1:] == ids[:-1])
    repeated = rows.duplicated(["conv_id", "d1", "d2"]).to_numpy() & (fault != BLANK)
    cut = (fault == CUT) & ~repeated
    legal = np.isin(np.append(0, role[:-1] * 256 + role[1:]), [ord(a) * 256 + ord(b) for a, b in ("su", "ua", "au")])
    new_number = numbered & ~(same & np.append(False, numbered[:-1]) & np.append(False, turn[1:] == turn[:-1]))

    def count(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags.astype(np.int64), starts)

    unnumbered = count(~numbered)  # they come first
    span = turn[ends - 1] - turn[np.minimum(starts + unnumbered, ends - 1)] + 1
    marks = np.where((fault == BLANK) | repeated, ord("x"), np.where(cut, role - 32, role)).astype(np.uint8).tobytes().decode("latin-1")
    cost, audit = zip(*(cheapest_edits(marks[s:e]) for s, e in zip(starts.tolist(), ends.tolist())))
    return pd.DataFrame({
        "conv_id": ids[starts], "gaps": np.where(unnumbered < ends - starts, span - count(new_number), 0), "blank": count(fault == BLANK),
        "duplicate": count(repeated), "truncated": count(cut), "illegal": count(same & ~legal), "cost": cost, "audit": audit})


def repair_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 1, ``role`` and ``text``.

    ``edits`` comes from ``find_edits`` over the same turns. The turns of a
    conversation are in one partition, in order. Null texts become empty ones.
    """
    plan = edits.select("conv_id", "audit")
    both = _turns(turns).unionByName(plan, allowMissingColumns=True)
    rows = _ordered(both, F.col("audit").isNull()).select("conv_id", "audit", "role", "text")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        audit, at, state, position, conv_id = "", 0, 0, 0, None
        for batch in batches:
            out = []

            def add(role: str, text: str) -> None:
                nonlocal state, position
                state = FOLLOWS[state][role[0]]
                position += 1
                out.append((conv_id, position, role, text))

            for conv_id, plan, role, text in zip(*(batch[c].tolist() for c in batch.columns)):
                if plan is not None:
                    audit, at, state, position = plan, 0, 0, 0
                else:
                    edit = audit[at]
                    at += 1
                    if edit != "D":
                        add(role if edit == "K" else ADDED[state], text or "")
                while at < len(audit) and audit[at] == "I":
                    add(ADDED[state], "")
                    at += 1
            yield pd.DataFrame(out, columns=["conv_id", "position", "role", "text"])

    return rows.mapInPandas(apply, "conv_id long, position long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as lines ``role:text``, read in the order of ``repair_turns``."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, running = None, None
        for batch in batches:
            done = []
            for conv_id, turns in groupby(zip(*(batch[c].tolist() for c in batch.columns)), lambda turn: turn[0]):
                if conv_id != name:
                    if running:
                        done.append((name, running.hexdigest()))
                    name, running, first = conv_id, hashlib.sha256(), True
                for _, role, text in turns:
                    running.update(f"{'' if first else '\n'}{role}:{text}".encode())
                    first = False
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if running:
            yield pd.DataFrame([(name, running.hexdigest())], columns=["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "role", "text").mapInPandas(digest, "conv_id long, repaired_sha256 string")


def conversation_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, repair and digest of the repaired text for every ``conv_id`` of ``ids``; zeros where it has no turns."""
    edits = find_edits(turns)
    digests = conversation_digests(repair_turns(turns, edits))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(edits, "conv_id", "left").join(
        digests, "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
