"""Repaired conversations against a plain search over all edits, on made-up turns."""

import hashlib
import random

import pytest

from playframe.llm.conversations import conversation_reports, repair_conversations

SCHEMA = "text string, turn long, conv_id long, role string, piece string, cost string"
KEPT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def made_up_turns(count: int = 150) -> list[tuple]:
    """Invented turns with missing, repeated, blank and cut ones, null fields and strange roles."""
    rnd, rows = random.Random(11), []
    for conv in range(count):
        for turn in range(rnd.randrange(1, 9) if conv else 60):
            role = rnd.choice(["user", "assistant"]) if rnd.random() < 0.4 else ["user", "assistant"][turn % 2]
            role = rnd.choice(["system", "tool", None, "System", ""]) if rnd.random() < 0.12 else role
            text = rnd.choice(["Yes.", "No!", "Why?", "it stops", "é ok.", " \t", "", None, "done.\n", f"Line {turn}.\nEnd {conv}."])
            number = rnd.choice([turn, turn, turn, turn + 1, None])
            rows += [(text, number, conv or None, role, "x", None)] * rnd.choice([1, 1, 1, 2])
    return rows


def cheapest(turns: list[tuple[str, str]]) -> tuple:
    """Counts of faults, cost, audit and digest by trying all edits from the last turn to the first."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    never = 1 << 30, ""

    def inserted(best: dict) -> dict:
        for _ in range(3):
            best = {s: min(b, (5 + best[NEXT[s]][0], "I" + best[NEXT[s]][1])) for s, b in best.items()}
        return best

    best = inserted({"": (0, ""), "s": never, "u": never, "a": (0, "")})
    for (role, _), fault in zip(turns[::-1], faults[::-1]):
        ways = {}
        for state in best:
            ways[state] = [(best[state][0] + 2, "D" + best[state][1])]
            if fault in ("", "truncated"):
                extra = 5 * (fault == "truncated")
                kept = best[KEPT[state, role[:1]]] if (state, role[:1]) in KEPT else never
                ways[state].append((kept[0] + extra, "K" + kept[1]))
                ways[state].append((best[NEXT[state]][0] + 1 + extra, "R" + best[NEXT[state]][1]))
        best = inserted({state: min(w) for state, w in ways.items()})
    cost, audit = best[""]
    state, left, lines = "", iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            state = KEPT[state, role[:1]] if edit == "K" else NEXT[state]
            lines.append((role if edit == "K" else {"u": "user", "a": "assistant"}[state], text))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), lines


@pytest.fixture(scope="module")
def expected() -> dict:
    own = {}
    for text, turn, conv, role, *_ in made_up_turns():
        own.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in own.items():
        turns.sort()
        numbers = [n for known, n, *_ in turns if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        out[conv] = gaps, *cheapest([t[2:] for t in turns])
    return out


@pytest.mark.parametrize("most_turns", [1, 3, 4096])
def test_reports_match_a_plain_search(spark, expected, most_turns):
    frame = spark.createDataFrame(made_up_turns(), SCHEMA).repartition(3)
    found = {r[0]: tuple(r)[1:] for r in conversation_reports(frame, most_turns=most_turns).collect()}
    digest = lambda lines: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    assert found == {conv: (gaps, *counts, digest(lines)) for conv, (gaps, counts, lines) in expected.items()}


def test_repaired_turns_alternate(spark, expected):
    frame = spark.createDataFrame(made_up_turns(), SCHEMA)
    found = {}
    for r in sorted(repair_conversations(frame, most_turns=4).collect(), key=lambda r: (r["piece"], r["place"])):
        found.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert found == {conv: lines for conv, (_, _, lines) in expected.items() if lines}


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_reports(none).count() == 0 and repair_conversations(none).count() == 0
