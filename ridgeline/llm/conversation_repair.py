"""Repair of chat transcripts whose turns are missing, repeated, cut off or out of order.

A well-formed conversation is empty, or an optional system turn followed by user and assistant turns in
alternation, the assistant last.  The cheapest edits that make a conversation so are found by weighted
interval parsing.  The repair grammar is in Chomsky normal form: a nonterminal "from p to q" derives a
span of turns that leads from state p of the turn order to state q, and its rules join two neighbouring
spans that meet in one state.  A cell keeps, for every nonterminal over its span, the least (cost, audit),
where the audit lists the edits.  Turns can be inserted anywhere, so every cell starts with the closure of
insertions.  Since the nonterminals carry the states, one way to halve a span gives the same minimum as
all of them; cells are therefore joined pairwise, for spans of 1, 2, 4, ... turns.

Long conversations are parsed in pieces, which meet like any other neighbouring spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.keys import assign_dense_key
from ridgeline.sources.scratch import fresh_folder

REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3  # what an edit costs, and keeping an unfinished text
START, SYSTEM, USER, ASSISTANT = range(4)  # states of the turn order; START and ASSISTANT may end it
ENDS = (START, ASSISTANT)
# The state that a turn leads to, by the state before it and the turn's role.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
PIECE = 10_000  # turns of one conversation that a task parses at once

Cell = dict[tuple[int, int], tuple[int, str]]


def join_spans(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    best: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for (r2, q), (more, rest) in right.items():
            if r == r2:
                found = (cost + more, audit + rest)
                if (p, q) not in best or found < best[p, q]:
                    best[p, q] = found
    return best


def _insertions() -> Cell:
    """Every way to get from one state to another by inserted turns alone."""
    single: Cell = {(p, q): (INSERT, "I") for (p, role), q in NEXT.items() if role in "ua"}
    closure: Cell = {(p, p): (0, "") for p in range(4)}
    for _ in range(4):
        for pair, found in join_spans(closure, single).items():
            closure[pair] = min(found, closure.get(pair, found))
    return closure


INSERTIONS = _insertions()


@lru_cache(maxsize=None)  # a role and a fault: few combinations
def turn_cell(role: str, fault: str) -> Cell:
    """The cell of one turn: kept, given another role or deleted, after any insertions."""
    edits: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in "bd":
        extra = UNFINISHED if fault == "t" else 0
        for (p, needed), q in NEXT.items():
            if needed == role:
                edits[p, q] = (extra, "K")
            elif needed in "ua":
                edits[p, q] = (REROLE + extra, "R")
    return join_spans(INSERTIONS, edits)


def parse_span(roles: str, faults: str) -> Cell:
    """The cell of a whole span of turns, built from the cells of ever longer spans."""
    cells = [turn_cell(role, fault) for role, fault in zip(roles, faults)]
    while len(cells) > 1:
        joined = [join_spans(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = joined + cells[len(joined) * 2:]
    return cells[0]


_parse_short = lru_cache(maxsize=20_000)(parse_span)


def _mapped(rows: DataFrame, schema: str, arrow: pa.Schema, change: Callable[[dict], dict]) -> DataFrame:
    """One row made from each row by a Python function."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                yield pa.RecordBatch.from_pylist([change(r) for r in batch.slice(start, 1000).to_pylist()], arrow)
    return rows.mapInArrow(run, schema)


def _parse_piece(row: dict) -> dict:
    roles, faults = row["roles"], row["faults"]
    cell = (_parse_short if len(roles) <= 32 else parse_span)(roles, faults)
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
    return {"conversation": row["conversation"], "first": row["first"], "turns": len(roles), "illegal": illegal,
            "ends": roles[0] + roles[-1], "cell": [{"p": p, "q": q, "cost": c, "audit": a}
                                                   for (p, q), (c, a) in cell.items()]}


def _join_pieces(row: dict) -> dict:
    """The cheapest edits of a conversation, cut into the parts that belong to its pieces."""
    pieces = row["pieces"]
    cells = [{(c["p"], c["q"]): (c["cost"], c["audit"]) for c in piece["cell"]} for piece in pieces]
    while len(cells) > 1:
        joined = [join_spans(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = joined + cells[len(joined) * 2:]
    whole = join_spans(cells[0], INSERTIONS)
    cost, audit = min(whole[START, q] for q in ENDS if (START, q) in whole)
    illegal = sum(piece["illegal"] for piece in pieces) + sum(
        a["ends"][1] + b["ends"][0] not in ("su", "ua", "au") for a, b in zip(pieces, pieces[1:]))
    parts, at = [], 0
    for piece in pieces:
        start, left = at, piece["turns"]
        while left:
            left -= audit[at] != "I"
            at += 1
        parts.append({"first": piece["first"], "edits": audit[start:at]})
    parts[-1]["edits"] += audit[at:]
    left = 0
    for part in reversed(parts):
        part["left"] = left
        left += len(part["edits"]) - part["edits"].count("D")
    return {"conversation": row["conversation"], "cost": cost, "audit": audit, "illegal": illegal, "parts": parts}


def _list_turns(row: dict) -> dict:
    """The turns that a part's edits leave or add, with the new role of those that get one."""
    place, part, left = row["first"], 0, row["left"] + len(row["edits"]) - row["edits"].count("D")
    last = place + len(row["edits"]) - row["edits"].count("I") - 1
    turns = []
    for edit in row["edits"]:
        if edit != "D":
            left -= 1
            # Turns alternate and an assistant's is the last, so the number of turns left tells the role.
            role = None if edit == "K" else ("assistant", "user")[left % 2]
            turns.append({"position": min(place, last), "part": part, "edit": edit, "new_role": role})
        place, part = (place, part + 1) if edit == "I" or place == last else (place + 1, 0)
    return {"conversation": row["conversation"], "turns": turns}


def _fault(text: Column, again: Column) -> Column:
    """b: blank, d: role and text seen before, t: text without a closing mark, -: none."""
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return F.when(last == "", "b").when(again, "d").when(~last.isin(".", "!", "?"), "t").otherwise("-")


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The faults and the cheapest repair of every conversation, and the repaired turns.

    The first table has one row per conversation: ``conversation``, ``gaps`` (turn numbers missing between the
    first and the last), ``blank``, ``duplicate``, ``truncated`` (turns by their first fault), ``illegal``
    (neighbouring turns out of order), ``cost`` and ``audit`` (the edits in order: Keep, Rerole, Delete, Insert; of
    equally cheap ones the first in alphabetical order).  The second has ``conversation``, ``position``, ``part``
    (both give the order), ``edit``, ``role`` and ``text`` of every turn that the repaired conversations hold.

    Turns are ordered by number (NULL first), role and text.  A NULL text counts as blank, a NULL role as an unknown
    one; rows with a NULL conversation are left out.  Repeated rows are duplicates.  Other columns are left out.
    """
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    id_type = rows.schema["conversation"].dataType.simpleString()
    short = [F.col("conversation"), F.col("turn").asc_nulls_first(), F.col("role")]
    # The beginnings of the texts follow their order and are short enough to be sampled.
    numbered = assign_dense_key(rows, "place", [*short, F.col("text")], divide_by=[*short, F.substring("text", 1, 16)])

    # Positions and digests stand for the texts from here on.
    light = numbered.select("conversation", "turn", "role", "place", F.sha2("text", 256).alias("digest"),
                            _fault(F.col("text"), F.lit(False)).alias("own"))
    first = light.groupBy("conversation", "role", "digest").agg(F.min("place").alias("place"))
    judged = light.join(first.select("place", F.lit(True).alias("new")), "place", "left").select(
        "conversation", "turn", "place", F.rpad(F.substring("role", 1, 1), 1, " ").alias("role"),
        F.when((F.col("own") != "b") & F.col("new").isNull(), "d").otherwise(F.col("own")).alias("fault"))
    counts = judged.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == mark).alias(name)
          for mark, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))])

    # A conversation's turns have consecutive places, so a piece is its first place and a letter per turn.
    pieces = judged.groupBy("conversation", F.expr(f"place div {PIECE}").alias("piece")).agg(
        F.min("place").alias("first"), F.sort_array(F.collect_list(F.struct("place", "role", "fault"))).alias("t")
    ).select("conversation", "first", F.array_join("t.role", "").alias("roles"), F.array_join("t.fault", "").alias("faults"))
    cell = pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    arrow_id = pa.schema([("conversation", pa.string() if id_type == "string" else pa.int64())])
    parsed = _mapped(
        pieces, f"conversation {id_type}, first long, turns long, illegal long, ends string, "
                "cell array<struct<p: int, q: int, cost: long, audit: string>>",
        pa.schema([*arrow_id, ("first", pa.int64()), ("turns", pa.int64()), ("illegal", pa.int64()),
                   ("ends", pa.string()), ("cell", pa.list_(cell))]), _parse_piece)
    gathered = parsed.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("first", "turns", "illegal", "ends", "cell"))).alias("pieces"))
    part = pa.struct([("first", pa.int64()), ("edits", pa.string()), ("left", pa.int64())])
    repaired = _mapped(
        gathered, f"conversation {id_type}, cost long, audit string, illegal long, "
                  "parts array<struct<first: long, edits: string, left: long>>",
        pa.schema([*arrow_id, ("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()),
                   ("parts", pa.list_(part))]), _join_pieces)
    # Both results read the parse, which is small beside the texts: write it once.
    path = fresh_folder(turns.sparkSession, "conversation-edits")
    repaired.write.parquet(path)
    repaired = turns.sparkSession.read.parquet(path)
    report = counts.join(repaired, "conversation").select(
        "conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    turn = pa.struct([("position", pa.int64()), ("part", pa.int64()), ("edit", pa.string()), ("new_role", pa.string())])
    listed = _mapped(
        repaired.select("conversation", F.inline("parts")), f"conversation {id_type}, turns array<struct<position: long, "
                                                            "part: long, edit: string, new_role: string>>",
        pa.schema([*arrow_id, ("turns", pa.list_(turn))]), _list_turns).select("conversation", F.inline("turns"))
    texts = numbered.select(F.col("place").alias("position"), "role", "text")
    return report, listed.join(texts, "position").select(
        "conversation", "position", "part", "edit", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def conversation_checksums(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation written as ``role:text`` lines, from repaired turns.

    Turns stream through each task in order, so a conversation of any length needs little memory.
    """
    id_type = turns.schema["conversation"].dataType.simpleString()
    ordered = turns.repartition("conversation").sortWithinPartitions("conversation", "position", "part").select(
        "conversation", F.concat_ws(":", "role", "text").alias("line"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            ids, sums = [], []
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is not None and conversation == current:
                    running.update(b"\n")
                else:
                    if running is not None:
                        ids.append(current)
                        sums.append(running.hexdigest())
                    current, running = conversation, hashlib.sha256()
                running.update(line.encode())
            yield pa.record_batch([pa.array(ids, batch.schema.types[0]), pa.array(sums, pa.string())], ["conversation", "sha256"])
        if running is not None:
            yield pa.record_batch([pa.array([current], batch.schema.types[0]), pa.array([running.hexdigest()])],
                                  ["conversation", "sha256"])

    return ordered.mapInArrow(digest, f"conversation {id_type}, sha256 string")
