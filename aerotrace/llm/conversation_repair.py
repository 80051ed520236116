"""Repair conversations so that roles take turns, with as few edits as possible.

A conversation must read: at most one system turn, then user and assistant in turn,
ending with the assistant; it may also be empty.  Turns can be kept, given another
role (cost 2) or deleted (cost 3), and empty turns can be inserted (cost 2).  Blank
turns and repeats must go.  A truncated turn that stays costs 1 more.

What is cheapest depends only on each turn's role and fault, one character a turn: the
conversation's signature.  Signatures are shared by many conversations, and their
endings by many more, so the search runs over an automaton whose nodes are the
distinct endings.  For each node, and each state that the turns before it can leave
the grammar in, the cheapest way to go on is worked out once.  Signatures arrive sorted
by their reversed text, so equal endings follow each other, and a worker holds only the
nodes of the present signature.

The audit names the edits in order: K(eep), R(erole), D(elete), I(nsert).  Of several
cheapest audits the first in ASCII order holds.

Turns are ordered by ``turn`` (nulls first), then by role and a digest of the text.
Sorting is left to Spark and turns are read as a stream, so a very long conversation
needs no more memory than one character a turn.

Defined results: a null role or text is one space.  A null ``conv_id`` is a
conversation of its own.  An empty table gives no rows.  Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, tee
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerotrace.staging import keep

SPACES = " \t\n\x0b\f\r"
REROLE, INSERT, DELETE, TRUNCATED = 2, 2, 3, 1
LEGAL = {"su", "ua", "au"}
NO_TURNS = hashlib.sha256().hexdigest()

# Grammar states: nothing said, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

# Of a node and state: cost of the rest, edits up to and with the next turn, state then.
Step = tuple[int, str, int]
END: list[Step] = [(0, "", START), (2 * INSERT, "II", ASSISTANT), (INSERT, "I", ASSISTANT), (0, "", ASSISTANT)]

# A turn in a signature: its role's first letter, or ``OTHER``; in capitals if it is
# truncated; ``MUST_GO`` if it is blank or a repeat.
OTHER, MUST_GO = "o", "x"

SIGNED = "gaps long, blank long, duplicate long, truncated long, illegal long, signature string"


def next_node(mark: str, rest: list[Step]) -> list[Step]:
    """The node of an ending that begins with ``mark`` and goes on as ``rest``."""
    role, extra = mark.lower(), TRUNCATED if mark.isupper() else 0
    steps = []
    for state in (START, SYSTEM, USER, ASSISTANT):
        ways = [(DELETE + rest[state][0], "D", state)]
        if mark != MUST_GO:
            wanted = NEXT_ROLE[state][0]
            then = AFTER[wanted]
            ways.append((REROLE + extra + rest[then][0], "R", then))
            if role == wanted or (role == "s" and state == START):
                ways.append((extra + rest[AFTER[role]][0], "K", AFTER[role]))
        steps.append(min(ways))
    # An insertion only helps if the turn after it is not another one back to this state.
    insert = lambda step: (INSERT + step[0], "I" + step[1], step[2])
    user, assistant = min(steps[USER], insert(steps[ASSISTANT])), min(steps[ASSISTANT], insert(steps[USER]))
    return [min(steps[START], insert(user)), min(steps[SYSTEM], insert(user)), user, assistant]


def cheapest_edits(signatures: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Cost and audit of each signature.  Nodes are shared with the one before it."""
    nodes, before = [END], ""
    for signature in signatures:
        ending = signature[::-1]
        del nodes[len(commonprefix([before, ending])) + 1:]
        for mark in ending[len(nodes) - 1:]:
            nodes.append(next_node(mark, nodes[-1]))
        before, state, audit = ending, START, []
        for node in reversed(nodes):
            _, edits, state = node[state]
            audit.append(edits)
        yield nodes[-1][START][0], "".join(audit)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, and the ``digest`` that orders and tells
    apart texts."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


def turn_faults() -> tuple[Column, Column]:
    """Whether ``text`` is blank, and whether it stops before a sentence ends."""
    spoken = F.rtrim("text", F.lit(SPACES))
    return spoken == "", ~F.substring(spoken, -1, 1).isin(".", "!", "?")


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, its turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "digest")


def stream_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of all batches, one after the other."""
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def as_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    """Batches of ``size`` rows, or fewer if their texts are long."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == size or length > 1 << 23:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def sign_turns(rows: Iterable[tuple]) -> Iterator[tuple]:
    """One row per conversation from its (conv_id, turn, role, fault) in order."""
    for conversation, turns in groupby(rows, itemgetter(0)):
        faults, marks = dict.fromkeys(("blank", "duplicate", "truncated"), 0), bytearray()
        first = last = before = None
        illegal = numbers = 0
        for _, turn, role, fault in turns:
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            illegal += before is not None and before + role[:1] not in LEGAL
            before = role[:1]
            mark = before if before in AFTER else OTHER
            if fault:
                faults[fault] += 1
                mark = mark.upper() if fault == "truncated" else MUST_GO
            marks += mark.encode()
        gaps = last - first + 1 - numbers if numbers else 0
        yield conversation, gaps, *faults.values(), illegal, marks.decode()


def signed_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the columns of ``SIGNED``: missing turn numbers, turns by their
    first fault, neighbours whose roles may not follow each other, and the signature."""
    blank, truncated = turn_faults()
    repeats = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    marked = ordered_turns(turns).select(
        "conv_id", "turn", "role", "digest", blank.alias("blank"), truncated.alias("truncated")).withColumn(
        "fault", F.when(F.col("blank"), "blank").when(F.row_number().over(repeats) > 1, "duplicate")
        .when(F.col("truncated"), "truncated"))
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(SIGNED)])
    arrow = to_arrow_schema(schema)
    return in_order(marked).select("conv_id", "turn", "role", "fault").mapInArrow(
        lambda batches: as_batches(sign_turns(stream_rows(batches)), arrow), schema)


def plan_repairs(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The columns of ``signed_conversations`` with ``cost`` and ``audit``.

    ``known`` lists conversations (``conv_id``) to report even if they have no turns.
    """
    signed = signed_conversations(turns)
    if known is not None:
        ids = known.select(F.col("conv_id").alias("id")).distinct()
        counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal")]
        signed = ids.join(signed, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
            F.col("id").alias("conv_id"), *counts, F.coalesce("signature", F.lit("")).alias("signature"))
    signed = keep(signed, "signatures")
    arrow = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])

    def plan(batches):
        own, given = tee(signature for signature, in stream_rows(batches))
        return as_batches(((signature, *found) for signature, found in zip(own, cheapest_edits(given))), arrow)

    ending = F.reverse("signature")
    plans = signed.select("signature").distinct().repartitionByRange(ending).sortWithinPartitions(ending).mapInArrow(
        plan, "signature string, cost long, audit string")
    return signed.join(plans, "signature").drop("signature")


def edit_turns(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Repaired turns from (conv_id, role, text, audit), where the first row of each
    conversation holds its audit."""
    for conversation, turns in groupby(rows, itemgetter(0)):
        state, place = START, 0
        for edit in next(turns)[3]:
            role, text = ("", "") if edit == "I" else next(turns)[1:3]
            if edit != "D":
                role = role if edit == "K" else NEXT_ROLE[state]
                state = AFTER[role[0]]
                yield conversation, place, edit, role, text
                place += 1


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0, ``edit``, ``role`` and
    ``text``.  Each conversation's turns follow each other within one partition."""
    audits = plans.select("conv_id", "audit", F.lit(True).alias("heads"))
    rows = in_order(ordered_turns(turns).unionByName(audits, allowMissingColumns=True).withColumn(
        "after", F.col("heads").isNull()), "after")
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("place long, edit string, role string, text string")])
    arrow = to_arrow_schema(schema)
    return rows.select("conv_id", "role", "text", "audit").mapInArrow(
        lambda batches: as_batches(edit_turns(stream_rows(batches)), arrow), schema)


def digest_turns(rows: Iterable[tuple]) -> Iterator[tuple]:
    for conversation, turns in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256()
        for place, (_, role, text) in enumerate(turns):
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conversation, digest.hexdigest()


def repair_report(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong, the cheapest repair, and the SHA-256 of
    the repaired ``role:text`` lines (see ``plan_repairs``)."""
    plans = keep(plan_repairs(turns, known), "repairs")
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("repaired_sha256 string")])
    arrow = to_arrow_schema(schema)
    digests = repair_turns(turns, plans).select("conv_id", "role", "text").mapInArrow(
        lambda batches: as_batches(digest_turns(stream_rows(batches)), arrow), schema).withColumnRenamed("conv_id", "id")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        *plans.columns, F.coalesce("repaired_sha256", F.lit(NO_TURNS)).alias("repaired_sha256"))
