"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from terroir.llm.conversations import repair_turns, summarise_repairs

SCHEMA = "conv_id long, turn int, role string, text string"


def _faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        visible = (text or "").strip(" \t\n\x0b\f\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append(fault)
    return out


def _by_search(turns):
    """The cheapest edits of a short conversation, all tried."""
    faults, best = _faults(turns), None
    for inserts in itertools.product([0, 1, 2], repeat=len(turns) + 1):
        if sum(inserts) > 2:
            continue
        for edits in itertools.product("DKR", repeat=len(turns)):
            if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults, edits)):
                continue
            cost = 5 * sum(inserts) + sum({"K": 0, "R": 1, "D": 2}[e] + 5 * (f == "truncated" and e != "D") for f, e in zip(faults, edits))
            audit = "".join("I" * n + e for n, e in zip(inserts, [*edits, ""]))
            if best and (cost, audit) >= best[:2]:
                continue
            # Roles are forced but for a kept first turn of the system.
            roles, texts, k = [], [], 0
            for e in audit:
                role = (roles[-1] or "")[:1] if roles else ""
                wanted = "assistant" if role == "u" else "user"
                if e == "I":
                    roles.append(wanted), texts.append("")
                    continue
                if e != "D":
                    roles.append(turns[k][1] if e == "K" else wanted), texts.append(turns[k][2])
                k += 1
            if re.fullmatch("(s?(ua)+)?", "".join((r or "-")[:1] or "-" for r in roles)):
                best = cost, audit, "\n".join(f"{r}:{t}" for r, t in zip(roles, texts))
    return best


def test_repairs_equal_a_search_through_all_edits(spark):
    # Conversations made up for the test.
    chance = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why? ", "and then", "Yes.", " \n", None, "", "One.", "Two.", "Three."]
    rows = [
        (k, chance.choice([None, *range(6)]), chance.choice(roles), chance.choice(texts)) for k in range(150) for _ in range(chance.randrange(1, 6))
    ]
    found = {r["conv_id"]: r for r in summarise_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    lowest = lambda x: (x is not None, x)
    for k in found:
        turns = sorted([r[1:] for r in rows if r[0] == k], key=lambda r: (r[0] is not None, r[0] or 0, *map(lowest, r[1:])))
        cost, audit, text = _by_search(turns)
        row, faults, numbers = found[k], _faults(turns), {t for t, *_ in turns if t is not None}
        assert (row["cost"], row["audit"]) == (cost, audit), turns
        assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [(r or "")[:1] for _, r, _ in turns]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repaired_turns_of_long_and_odd_conversations(spark):
    # A conversation longer than any batch, made up for the test, with an unanswered question at its end.
    long = [(1, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(25_001)]
    rows = spark.createDataFrame([*long, (None, 0, "user", "Hello."), (None, 1, "assistant", "x" * 200_000 + ".")], SCHEMA)
    turns = repair_turns(rows.selectExpr("*", "1 as place", "'x' as edit")).orderBy("conv_id", "place").collect()
    assert [(r["role"], r["edit"], r["place"]) for r in turns[:2]] == [("user", "K", 1), ("assistant", "K", 2)]
    assert [r["turn"] for r in turns[2:]] == list(range(25_001)) and [r["place"] for r in turns[2:]] == list(range(1, 25_002))
    assert {r["edit"] for r in turns[2:-1]} == {"K"} and turns[-1]["edit"] == "D"
    assert repair_turns(rows.limit(0)).collect() == summarise_repairs(rows.limit(0)).collect() == []
