"""Conversation repair against a plain search from the last row backwards. All chat turns are made up."""

import hashlib
import random

from tidewell.llm.conversations import conversation_digests, repair_plans, repaired_conversations
from tidewell.llm.jobs import conversation_repairs

SPACES = " \t\n\x0b\x0c\r"
FOLLOWER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        visible = text.strip(SPACES)
        found.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows, faults):
    """Cost and edits by trying every edit at every row for every role before it."""
    after = {last: (0, "") if last in ("", "a") else (10**9, "~") for last in FOLLOWER}
    for row in [None, *reversed(range(len(rows)))]:
        now = {}
        for last, due in FOLLOWER.items():
            options = [after[last]] if row is None else [(after[last][0] + 2, "D" + after[last][1])]
            if row is not None and faults[row] not in ("blank", "duplicate"):
                extra = 5 if faults[row] == "truncated" else 0
                options.append((after[due][0] + 1 + extra, "R" + after[due][1]))
                own = rows[row][1][:1]
                if own == due or (own == "s" and last == ""):
                    options.append((after[own][0] + extra, "K" + after[own][1]))
            now[last] = min(options)
        for _ in FOLLOWER:
            now = {last: min(now[last], (now[due][0] + 5, "I" + now[due][1])) for last, due in FOLLOWER.items()}
        after = now
    return after[""]


def plain_report(rows):
    """What the repair of one conversation must return, from its ``(turn, role, text)`` rows."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults = faults_of(rows)
    cost, edits = cheapest(rows, faults)
    left, last, lines = iter(rows), "", []
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(left)[1:]
        if edit != "D":
            role = role if edit == "K" else NAMES[FOLLOWER[last]]
            lines.append(f"{role}:{text}")
            last = role[0]
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns(rng, length):
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    texts = ["Yes.", "No!", "Why?", "It broke off", "", " \n", None, "Ok. ", "é."]
    return [(None if rng.random() < 0.05 else rng.randrange(length + 2), rng.choice(roles),
             rng.choice(texts) if rng.random() < 0.4 else f"Answer {rng.random()}.") for _ in range(length)]


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(9)
    chats = {i: made_up_turns(rng, rng.randrange(1, 9)) for i in range(300)}
    chats[None] = made_up_turns(rng, 5)
    chats[1000] = made_up_turns(rng, 2600)  # longer than a stretch, so its parts are solved apart
    rows = spark.createDataFrame([(c, *r, "kept out") for c, turns in chats.items() for r in turns],
                                 "conv_id long, turn long, role string, text string, edits string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*chats, 5000]], "conv_id long")
    found = conversation_repairs(rows, ids).collect()
    expected = {c: plain_report(turns) for c, turns in chats.items()}
    expected[5000] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert len(found) == len(expected)
    for r in found:
        assert tuple(r)[1:] == expected[r.conv_id], r.conv_id


def test_repaired_rows_are_sound(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi!"), (1, 1, "user", "Anyone?"), (2, 0, "assistant", "Hello."), (3, 0, "system", "Be kind.")],
                                 "conv_id int, turn int, role string, text string")
    plans = repair_plans(rows)
    repaired = repaired_conversations(rows, plans)
    assert sorted(map(tuple, repaired.collect())) == [(1, 0, "user", "Hi!"), (1, 1, "assistant", "Anyone?")]
    assert conversation_digests(repaired).count() == 1
    assert {r.conv_id: (r.cost, r.edits) for r in plans.collect()} == {1: (1, "KR"), 2: (2, "D"), 3: (2, "D")}


def test_no_rows(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repairs(rows, rows.select("conv_id")).collect() == []
