"""Conversation repair against a search over all possible edits.  All messages are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from spendlake.llm.chat_repair import cheapest_edits, repair_conversations

# "fault", "letter" and "at" clash with columns that the repair makes on the way.
SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault int, letter string, at int"


def search(signature: str) -> tuple[int, str, str]:
    """Least cost, first audit in the alphabet and resulting roles, by trying edits in order of cost."""
    heap, found = [(0, "", 0, "")], []
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if found and cost > found[0][0]:
            break
        if at == len(signature) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit, roles))
        options = [(2, "I", at, "u"), (2, "I", at, "a")]
        if at < len(signature):
            options.append((3, "D", at + 1, ""))
            if signature[at] != "d":
                cut = int(signature[at].isupper())
                options += [(cut, "K", at + 1, signature[at].lower()), (2 + cut, "R", at + 1, "u"), (2 + cut, "R", at + 1, "a")]
        for more, edit, after, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role) and cost + more <= 3 * len(signature):
                heapq.heappush(heap, (cost + more, audit + edit, after, roles + role))
    return min(found)


def test_edits_are_the_cheapest():
    rng = random.Random(1)
    signatures = {"".join(rng.choices("suaxSUAXd", k=rng.randint(0, 6))) for _ in range(300)}
    ordered = sorted(signatures, key=lambda s: s[::-1])
    assert list(cheapest_edits(iter(ordered))) == [search(s)[:2] for s in ordered]


def repaired(spark, messages, ids=None):
    rows = [(*m, 1, "x", 2) for m in messages]
    ids = spark.createDataFrame([(i,) for i in ids], "conv_id bigint") if ids else None
    return {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), ids).collect()}


def sha(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repaired_text(spark):
    long = "word " * 50_000 + "end."
    found = repaired(
        spark,
        [
            (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", long),
            (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 8, "user", "Two"), (2, None, "assistant", None),
            (3, None, None, "Odd."),
            (None, 1, "assistant", "Alone."),
        ],
        ids=[1, 2, 3, 4],
    )
    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Hello?", f"assistant:{long}"))
    # Null turns come first; turns 6 and 7 are missing.
    assert tuple(found[2])[1:] == (2, 1, 1, 1, 2, 9, "DKDR", sha("user:One.", "assistant:Two"))
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 3, "D", sha(""))
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert None not in found


def test_one_huge_conversation_many_alike_and_none(spark):
    huge = [(1, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(20_000)]
    alike = [(i, t, r, "Same.") for i in range(2, 1002) for t, r in enumerate(["user", "assistant"])]
    found = repaired(spark, huge + alike)
    assert found[1].audit == "K" * 20_000
    assert found[1].repaired_sha256 == sha(*[f"{m[2]}:{m[3]}" for m in huge])
    assert {(r.cost, r.audit) for i, r in found.items() if i > 1} == {(0, "KK")}
    assert repaired(spark, []) == {}
