"""Conversation repair against a search of all edits, over made-up turns."""

from __future__ import annotations

import hashlib
import random
import re

from tasklake.llm import turns


def _least(rows):
    """(cost, audit, repaired) by trying every edit in order, remembering only the best per state."""
    due = {"": "user", "s": "user", "a": "user", "u": "assistant"}

    def with_inserts(states):
        for _ in range(3):
            for last, (cost, audit, out) in list(states.items()):
                new = (cost + 5, audit + "I", [*out, (due[last], "")])
                states[due[last][0]] = min(states.get(due[last][0], new), new, key=lambda s: s[:2])
        return states

    states = with_inserts({"": (0, "", [])})
    for role, text, fault in rows:
        after = {}
        for last, (cost, audit, out) in states.items():
            new = [(last, (cost + 2, audit + "D", out))]
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                new.append((due[last][0], (cost + 1 + more, audit + "R", [*out, (due[last], text)])))
                if role[:1] == due[last][0] or role[:1] == "s" and last == "":
                    new.append((role[0], (cost + more, audit + "K", [*out, (role, text)])))
            for state, way in new:
                after[state] = min(after.get(state, way), way, key=lambda s: s[:2])
        states = with_inserts(after)
    return min((states[s] for s in ("", "a") if s in states), key=lambda s: s[:2])


def expected(rows):
    """conv_id -> the summary that ``turns.summarize`` should give."""
    found = {}
    for conv_id in {r[0] for r in rows}:
        mine = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == conv_id), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
        marked, seen = [], set()
        for _, role, text in mine:
            letters = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = ("blank" if not letters else "duplicate" if (role, text) in seen
                     else "" if letters[-1] in ".!?" else "truncated")
            seen.add((role, text))
            marked.append((role, text, fault))
        cost, audit, repaired = _least(marked)
        initials = [m[0][:1] for m in marked]
        found[conv_id] = (*[sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")],
                          sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
                          cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())
    return found


def _made(conversations, longest, seed):
    rng = random.Random(seed)
    rows = []
    for conv_id in [None, *range(conversations)]:
        for turn in range(rng.randint(1, longest)):
            rows.append((conv_id, rng.choice([turn, turn, turn, turn + 3, None]),
                         rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                         rng.choice(["Yes.", "No!", "why", "", " \n", None, "Done. ", f"Turn {turn}.", f"Turn {turn}?", "é "])))
    return rows + rng.choices(rows, k=len(rows) // 8)


def test_equals_a_search_of_all_edits(spark):
    for conversations, longest, size in ((150, 9, 256), (8, 60, 5)):
        rows = _made(conversations, longest, longest)
        frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, part string")
        out = turns.summarize(turns.repair(frame, size)).collect()
        assert {r["conv_id"]: tuple(r)[1:] for r in out} == expected(rows)
        assert len(out) == conversations + 1
    assert turns.summarize(turns.repair(frame.limit(0))).count() == 0


def test_searches_meet_on_the_least_of_equal_repairs():
    steps = [turns._edits(role, "") for role in ("user", "user", "assistant")]
    assert turns.cheapest_edits(steps, "", "a") == (2, "DKK")
    assert turns.cheapest_edits([], "", "") == (0, "")
    assert turns.cheapest_edits([], "u", "a") == (5, "I")
    assert turns.cheapest_edits([], "u", "") is None


def test_gaps_count_missing_numbers(spark):
    rows = [(1, 2), (1, 5), (1, 5), (1, None), (2, None), (3, 0)]
    out = turns.turn_gaps(spark.createDataFrame(rows, "conv_id long, turn long"))
    assert {tuple(r) for r in out.collect()} == {(1, 2), (2, 0), (3, 0)}
