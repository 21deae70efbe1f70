"""Conversation repair against a search over all edits, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from eventweave.llm.conversation_repair import audit_conversations, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")
SEEN_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


def faults(turns):
    """By turn: blank, duplicate, truncated or nothing."""
    out, seen = [], set()
    for role, text in turns:
        last = SEEN_LAST.search(text)
        if not last:
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append("" if last[1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, edits and repaired turns by a search over sets of edits, cheapest and then ASCII-least first."""
    found = faults(turns)
    layer = {("", 0): (0, "", ())}  # by initials so far (last two matter) and turns read
    best = None
    for _ in range(3 * len(turns) + 4):
        after = {}
        for (roles, at), (cost, audit, out) in layer.items():
            if at == len(turns) and SOUND.fullmatch(roles):
                best = min(best or (cost, audit, out), (cost, audit, out))
            ways = [(3, "I", (role, ""), at) for role in ("user", "assistant")]
            if at < len(turns):
                ways.append((4, "D", None, at + 1))
                if found[at] not in ("blank", "duplicate"):
                    extra = 3 * (found[at] == "truncated")
                    ways.append((extra, "K", turns[at], at + 1))
                    ways += [(3 + extra, "R", (role, turns[at][1]), at + 1) for role in ("user", "assistant")]
            for more, letter, turn, now in ways:
                text = roles + (turn[0][:1] or "-" if turn else "")
                if not re.fullmatch(r"(s?(ua)*u?)?", text):
                    continue
                new = (cost + more, audit + letter, out + ((turn,) if turn else ()))
                key = (text, now)
                if key not in after or new < after[key]:
                    after[key] = new
        layer = after
    return best


def expected(rows):
    turns = [(role or "", text or "") for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]
    numbers = {turn for turn, _, _ in rows if turn is not None}
    found = faults(turns)
    cost, audit, repaired = cheapest(turns)
    initials = [role[:1] for role, _ in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(found.count(name) for name in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        cost,
        audit,
        hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest(),
    )


def made_up_conversations(count):
    dice = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Done. ", None]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None]
    out = {}
    for conv in range(count):
        turns = [(i * dice.choice((1, 1, 1, 2)), dice.choice(roles), dice.choice(texts)) for i in range(dice.randint(1, 6))]
        # Turns of one number differ in nothing, so their order is certain.
        out[conv] = list({turn: (turn, role, text) for turn, role, text in turns}.values())
        if dice.random() < 0.3:
            out[conv].insert(1, out[conv][0])
        if dice.random() < 0.2:
            out[conv].insert(0, (None, "user", "first?"))
    return out


def test_edits_are_the_cheapest_and_ascii_least(spark):
    made = made_up_conversations(300)
    rows = [(conv, *turn, 0) for conv, turns in made.items() for turn in turns]
    rows += [(None, 0, "user", "Hi.", 0), (None, 1, "assistant", "Hello.", 0)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, part int")
    made[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    want = {conv: expected(own) for conv, own in made.items()}
    for part_turns in (512, 2):
        found = {r[0]: tuple(r[1:]) for r in audit_conversations(turns, part_turns).collect()}
        assert found == want
    assert audit_conversations(turns.limit(0)).count() == 0


def test_a_long_conversation_is_repaired_in_parts(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Text {i}.") for i in range(5000) if i != 2500]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    parts = repair_conversations(turns, 100).orderBy("part").collect()
    assert max(len(p.repaired) for p in parts) <= 101
    assert "".join(p.audit for p in parts) == "K" * 2500 + "I" + "K" * 2499
    assert [t.text for p in parts for t in p.repaired] == [f"Text {i}." if i != 2500 else "" for i in range(5000)]
