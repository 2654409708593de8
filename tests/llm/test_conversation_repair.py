"""Cheapest conversation repairs against a plain shortest-path search over whole edit sequences."""

import hashlib
import heapq
import random

import pytest

from larder.llm import conversation_repair
from larder.llm.conversation_repair import CLOSING, digests, edits, repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(codes):
    """Cost and first edits of all repairs of a conversation given by one code per turn."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, turn, last = heapq.heappop(heap)
        if turn == len(codes) and last in ("", "a"):
            return cost, audit
        if (turn, last) in seen:
            continue
        seen.add((turn, last))
        heapq.heappush(heap, (cost + 5, audit + "I", turn, NEXT[last]))
        if turn < len(codes):
            code = codes[turn]
            late = 5 * code.isupper()
            heapq.heappush(heap, (cost + 2, audit + "D", turn + 1, last))
            if code != "-":
                heapq.heappush(heap, (cost + 1 + late, audit + "R", turn + 1, NEXT[last]))
                if code.lower() == NEXT[last] or (code.lower(), last) == ("s", ""):
                    heapq.heappush(heap, (cost + late, audit + "K", turn + 1, code.lower()))


def test_edits_are_the_first_of_the_cheapest():
    rnd = random.Random(4)
    for _ in range(3000):
        codes = "".join(rnd.choices("-suauauaxSUAX", k=rnd.randint(0, 20)))
        audit, cost, *_ = edits(codes, 0, CLOSING, True)
        assert (cost, audit) == cheapest(codes)


# Made-up chat turns.
CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hi!"), (1, "user", "Hi!"), (3, "assistant", " \n"), (7, "assistant", "So.")],
    3: [(None, "user", "cut off"), (4, "user", "Well?"), (4, "robot", "Yes.")],
    4: [(None, None, None)],
}


@pytest.mark.parametrize("bits", [12, 0])
def test_conversations_are_repaired(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "SEGMENT_BITS", bits)  # 0: every turn is a segment of its own
    rows = [(conv, *turn, "x") for conv, turns in CHATS.items() for turn in turns] + [(None, 0, "user", "Lost.", "x")]
    report, repaired = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string"))
    assert {r["conv_id"]: tuple(r)[1:] for r in report.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 1, 1, 0, 2, 4, "KDDK"), 3: (0, 0, 0, 1, 2, 4, "DRR"), 4: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 2, "D")}
    lines = {1: "system:Be kind.\nuser:Hi!\nassistant:Hello.", 2: "user:Hi!\nassistant:So.", 3: "user:Yes.\nassistant:Well?"}
    assert {r["conv_id"]: r["sha256"] for r in digests(repaired).collect()} == {
        conv: hashlib.sha256(text.encode()).hexdigest() for conv, text in lines.items()}


def test_a_conversation_of_many_segments(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SEGMENT_BITS", 3)
    rnd = random.Random(9)
    # Made-up turns; every text is different, and some are cut off.
    turns = [(7, n, rnd.choice(["user", "assistant", "system", "tool"]), f"turn {n}" + rnd.choice([".", "?", "!", ""])) for n in range(400)]
    report, repaired = repair(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    codes = "".join((role[0] if role[0] in "sua" else "x").upper() if text[-1].isdigit() else role[0] if role[0] in "sua" else "x"
                    for _, _, role, text in turns)
    row = report.first()
    assert (row["cost"], row["audit"]) == cheapest(codes)
    roles = [r["role"] for r in repaired.orderBy("position").collect()]
    assert roles[roles[0] == "system":] == ["user", "assistant"] * (len(roles) // 2)


def test_no_conversations(spark):
    report, repaired = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 and digests(repaired).count() == 0
