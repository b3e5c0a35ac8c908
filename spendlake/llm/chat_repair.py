"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system message and then pairs of a user
and an assistant message.  What a repair costs depends only on the roles and
faults of the messages, so each conversation becomes a short signature with
one letter a message.  Distinct signatures are sorted by their reversed text:
those with a common ending then follow each other and share the nodes of that
ending.  Each node is worked out once, for every state of the grammar, as the
least cost to the end and the edits that reach it.  Conversations look up
their edits by signature, and apply them to their texts in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.batches import in_small_batches
from spendlake.sources.scratch import spill

BLANKS = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = ["su", "ua", "au"]

# Costs of edits; a cut-off message that stays costs CUT_OFF more.
INSERT, RENAME, DELETE, CUT_OFF = 2, 2, 3, 1

# Grammar states by what came last: nothing, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
ENDS = (START, ASSISTANT)
# The state after a message of the role that may come next, and after a kept message by its role's letter.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEEP = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}

# Signature letters: s, u, a or x (any other role), in capitals if cut off; d must be deleted.
MUST_GO = "d"
# A signature held by many conversations is looked up in so many tasks.
SALTS = 16

# Edits are linked lists (edit, rest), so endings share them.
Node = tuple[tuple[int, ...], tuple]


def _settle(options: list[list[tuple[int, str, tuple | None]]]) -> Node:
    """Cheapest continuation per state, inserts included; ties take the first edit in the alphabet.

    ``options`` holds (cost, edit, edits after it) per state.  Equal edits of
    one state lead to the same place, so their letters decide every tie.
    """
    costs = [min(cost for cost, _, _ in found) if found else 1 << 60 for found in options]
    for _ in range(2):  # never more than two inserts in a row
        costs = [min(costs[s], INSERT + costs[NEXT[s]]) for s in STATES]
    edits: dict[int, tuple | None] = {}

    def choose(state: int) -> tuple | None:
        if state not in edits:
            best = min(
                [(edit, rest) for cost, edit, rest in options[state] if cost == costs[state]]
                + ([("I", None)] if INSERT + costs[NEXT[state]] == costs[state] else []),
                key=lambda option: option[0],
            )
            edits[state] = ("I", choose(NEXT[state])) if best[0] == "I" else best if best[0] else None
        return edits[state]

    return tuple(costs), tuple(choose(s) for s in STATES)


END = _settle([[(0, "", None)] if s in ENDS else [] for s in STATES])


def _before(letter: str, rest: Node) -> Node:
    """The node of a message followed by ``rest``."""
    costs, edits = rest
    options = []
    for state in STATES:
        found = [(DELETE + costs[state], "D", edits[state])]
        if letter != MUST_GO:
            left = CUT_OFF if letter.isupper() else 0
            found.append((RENAME + left + costs[NEXT[state]], "R", edits[NEXT[state]]))
            kept = KEEP.get(letter.lower(), {}).get(state)
            if kept is not None:
                found.append((left + costs[kept], "K", edits[kept]))
        options.append(found)
    return _settle(options)


def cheapest_edits(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits (K, R, D, I in order) per signature.

    Signatures sorted by their reversed text share the nodes of all common
    endings; only one path of nodes is held at a time.
    """
    path, before = [END], ""
    for signature in signatures:
        backwards = signature[::-1]
        shared = 0
        while shared < min(len(before), len(backwards)) and before[shared] == backwards[shared]:
            shared += 1
        del path[shared + 1 :]
        for letter in backwards[shared:]:
            path.append(_before(letter, path[-1]))
        before = backwards
        costs, edits = path[-1]
        letters, link = [], edits[START]
        while link is not None:
            letters.append(link[0])
            link = link[1]
        yield costs[START], "".join(letters)


def _plan_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def letters() -> Iterator[str]:
        for batch in batches:
            sizes.append(len(batch))
            for signature in batch.column(0).to_pylist():
                seen.append(signature)
                yield signature

    sizes: list[int] = []
    seen: list[str] = []
    plans: list[tuple[int, str]] = []

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays(
            [pa.array(seen[: len(plans)], pa.string()), pa.array([c for c, _ in plans], pa.int64()), pa.array([e for _, e in plans], pa.string())],
            ["signature", "cost", "audit"],
        )
        del seen[: len(plans)]
        plans.clear()
        return out

    for plan in cheapest_edits(letters()):
        plans.append(plan)
        if len(plans) == sizes[0]:
            sizes.pop(0)
            yield flush()


class _Transcript:
    """The hash of a repaired conversation, fed one message at a time."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state = audit, 0, START
        self.hash, self.empty = hashlib.sha256(), True

    def _write(self, role: str, text: str) -> None:
        self.hash.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def insert(self) -> None:
        """Write the empty messages that come next."""
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            self.state = NEXT[self.state]
            self._write(ROLES[self.state], "")

    def add(self, role: str, text: str) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.state = KEEP[role[0]][self.state]
            self._write(role, text)
        elif edit == "R":
            self.state = NEXT[self.state]
            self._write(ROLES[self.state], text)

    def digest(self) -> str:
        self.insert()
        return self.hash.hexdigest()


def _hash_repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of conversations whose messages follow a first row with the edits."""
    transcript, owner, kind = None, None, None
    for batch in batches:
        kind = batch.schema.field(0).type
        done: list[tuple] = []
        for conv_id, at, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if at == 0:
                if transcript:
                    done.append((owner, transcript.digest()))
                transcript, owner = _Transcript(text), conv_id
            else:
                transcript.add(role, text)
        yield _hashes(done, kind)
    if transcript:
        yield _hashes([(owner, transcript.digest())], kind)


def _hashes(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = [pa.array([c for c, _ in done], kind), pa.array([h for _, h in done], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "repaired_sha256"])


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Every message with its place ``at`` in the conversation (from 1), its fault and its signature letter.

    Null roles and texts count as one space.  Turns are taken in order, null
    first; messages that share a turn follow each other by role and text.
    """
    space = F.lit(" ")
    rows = messages.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial = F.substring("role", 1, 1)
    placed = rows.withColumns(
        {"at": F.row_number().over(in_order), "_pair": F.concat(F.lag(initial).over(in_order), initial)}
    )
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("at")) > 1
    written = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(written == "", "blank").when(again, "duplicate").when(~F.substring(written, -1, 1).isin(".", "!", "?"), "truncated")
    )
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return placed.withColumn("fault", fault).select(
        "conv_id", "turn", "at", "role", "text", "fault",
        (F.col("_pair").isNotNull() & ~F.col("_pair").isin(LEGAL_PAIRS)).alias("illegal"),
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault").isNull(), role).otherwise(F.upper(role)).alias("letter"),
    )


def repair_conversations(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation, the cheapest edits that repair it, and a hash of the result.

    ``messages`` has conv_id, turn, role and text; further columns are
    ignored.  Returns conv_id, gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbours whose roles may not meet), cost, audit
    (the edits in order: Keep, Rerole, Delete, Insert) and repaired_sha256
    (the repaired ``role:text`` lines).

    Blank and repeated messages are deleted.  Among equally cheap repairs the
    first audit in the alphabet counts.  Ids of ``conversations`` without any
    message give zeros, an empty audit and the hash of no text.  Messages
    without a conv_id form one conversation.  One conversation's messages
    pass through one task as a stream; only its signature is held whole.
    """
    rows = spill(inspect_messages(messages), "chat-messages")
    letters = F.array_sort(F.collect_list(F.struct("at", "letter")))
    reports = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("signature"),
    )
    reports = spill(reports, "chat-signatures")
    plans = (
        reports.select("signature").distinct().repartitionByRange(F.reverse("signature"))
        .sortWithinPartitions(F.reverse("signature")).mapInArrow(_plan_edits, "signature string, cost bigint, audit string")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    salted = reports.withColumn("_salt", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).cast("int"))
    planned = spill(salted.join(plans, ["signature", "_salt"]).drop("signature", "_salt"), "chat-repairs")

    edits = planned.select("conv_id", F.lit(0).alias("at"), F.lit("").alias("role"), F.col("audit").alias("text"))
    ordered = rows.select("conv_id", "at", "role", "text").unionByName(edits).repartition("conv_id").sortWithinPartitions("conv_id", "at")
    kind = messages.schema["conv_id"].dataType.simpleString()
    hashes = in_small_batches(ordered).mapInArrow(_hash_repaired, f"conv_id {kind}, repaired_sha256 string")
    hashes = hashes.withColumnRenamed("conv_id", "_id")
    repaired = planned.join(hashes, F.equal_null("conv_id", "_id")).drop("_id")
    if conversations is None:
        return repaired
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.join(repaired, F.equal_null("_id", "conv_id"), "left").select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
