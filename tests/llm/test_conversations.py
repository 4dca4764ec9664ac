"""Repairs against a search that writes out the edits. All turns are made up for the test."""

import hashlib
import random
import re

import numpy as np

from jobtrace.llm import conversations

AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_repair(faults):
    """``(cost, edits)`` for turns given as ``(role initial, fault)``, solved from
    the end: per last role kept so far, the cheapest edits of all later turns."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}

    def with_insertions(best):
        for _ in follows:
            best = {last: min(best[last], (3 + best[needed][0], "I" + best[needed][1])) for last, needed in follows.items()}
        return best

    best = with_insertions({"": (0, ""), "s": (10**9, ""), "u": (10**9, ""), "a": (0, "")})
    for role, fault in reversed(faults):
        late = 3 if fault == "truncated" else 0
        here = {}
        for last, needed in follows.items():
            options = [(4, "D", last)]
            if fault not in ("blank", "duplicate"):
                options.append((3 + late, "R", needed))
                if (last, role) in AFTER:
                    options.append((late, "K", role))
            here[last] = min((cost + best[after][0], edit + best[after][1]) for cost, edit, after in options)
        best = with_insertions(here)
    return best[""]


def diagnose(turns):
    """Turns ``(turn, role, text)`` in order, with their first fault."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", hashlib.md5((t[2] or "").encode()).digest()))
    seen, found = set(), []
    for _, role, text in turns:
        body = re.sub("[ \t-\r]+$", "", text or "")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        found.append(((role or " ")[0], fault))
    return turns, found


def applied(turns, edits):
    rows, waiting, last = [], list(turns), ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else waiting.pop(0)[1:]
        if edit == "D":
            continue
        role = role if edit == "K" else "assistant" if last == "u" else "user"
        rows.append((role, text or ""))
        last = role[0]
    assert not waiting
    return rows


def random_turns(rng, n):
    roles = ["system", "user", "user", "assistant", "assistant", None, "tool"]
    texts = ["Yes.", "No!", "Why? ", "cut off", "", None, " \n", "é.", "More words here."]
    return [(rng.choice([None, *range(n)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.3 else f"Text {rng.random()}{rng.choice(['.', '', '?'])}") for _ in range(n)]


def check(spark, made):
    rows = [(c, *t, "x") for c, turns in made.items() for t in turns]
    random.Random(0).shuffle(rows)
    repair = conversations.Repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string").repartition(5))
    summary = {r.conversation: r for r in repair.summary().collect()}
    turns_of = {}
    repaired = repair.repaired()
    for r in repaired.collect():
        turns_of.setdefault(r.conversation, []).append(r)
    hashes = {r.conversation: r.sha256 for r in conversations.text_hashes(repaired).collect()}
    assert set(summary) == set(made)
    for c, turns in made.items():
        ordered, faults = diagnose(turns)
        cost, edits = plain_repair(tuple(faults))
        r = summary[c]
        assert (r.cost, r.audit) == (cost, edits), faults
        assert [getattr(r, f) for f in ("blank", "duplicate", "truncated")] == [sum(x == f for _, x in faults) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(faults, faults[1:]))
        numbers = {t for t, _, _ in turns if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        want = applied(ordered, edits)
        got = sorted(turns_of.get(c, []), key=lambda x: x.position)
        assert [(x.role, x.text) for x in got] == want and [x.position for x in got] == list(range(len(want)))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in want))
        text = "\n".join(f"{role}:{text}" for role, text in want)
        assert hashes.get(c, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_repairs_equal_a_plain_search(spark):
    rng = random.Random(4)
    made = {c: random_turns(rng, rng.choice([1, 1, 2, 3, 5, 8, 13])) for c in range(300)}
    made[None] = random_turns(rng, 6)
    made[1000] = [(1, "user", "Same."), (1, "user", "Same."), (2, "user", "Same.")]
    made[1001] = [(None, None, None)]
    check(spark, made)


def test_a_long_conversation_is_solved_in_pieces(spark):
    rng = random.Random(5)
    turns = [(k, rng.choice(["user", "assistant", "system"]), f"Text {k}{rng.choice('.. ')}") for k in range(5000)]
    repair = conversations.Repair(spark.createDataFrame([(7, *t) for t in turns] + [(8, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string"))
    assert repair.pieces.filter("conversation = 7").count() > 2
    found = repair.summary().filter("conversation = 7").first()
    codes = np.array([1 + 2 * "sua".index(r[0]) + (t[-1] == " " or t[-1].isdigit()) for _, r, t in turns], np.uint8)
    edits, costs = conversations.cheapest_edits(codes, *(np.array([x]) for x in (0, len(codes), 0, -1)))
    assert (found.audit, found.cost) == ("".join(edits), costs.sum())


def test_edits_of_all_kinds_of_turns():
    rng = np.random.default_rng(1)
    for _ in range(200):
        codes = rng.integers(0, 9, 12).astype(np.uint8)
        faults = [(" " if c == 0 else "suax"[(c - 1) // 2], "blank" if c == 0 else "truncated" if (c - 1) % 2 else "") for c in codes]
        cost, want = plain_repair(tuple(faults))
        edits, costs = conversations.cheapest_edits(codes, *(np.array([x]) for x in (0, len(codes), 0, -1)))
        assert ("".join(edits), costs.sum()) == (want, cost)


def test_no_turns(spark):
    repair = conversations.Repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.summary().count() == repair.repaired().count() == 0
