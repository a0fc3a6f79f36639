"""Repair of conversations against trying out every edit. All turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from racefold.llm import conversation_repair as cr

TURNS = "conv_id long, turn long, role string, text string"


def every_repair(rows):
    """Cheapest (cost, edits, text) over all edits of rows (role, text, fault), by trying them all."""
    def row_edits(role, text, fault):
        yield 4, "D", None
        if fault not in ("blank", "duplicate"):
            cut = 3 * (fault == "truncated")
            yield cut, "K", (role, text)
            yield from ((3 + cut, "R", (to, text)) for to in ("user", "assistant"))

    inserts = [()] + [tuple((3, "I", (r, "")) for r in rs) for n in (1, 2) for rs in itertools.product(("user", "assistant"), repeat=n)]
    inserts = inserts if len(rows) < 3 else inserts[:3]
    found = []
    for edits in itertools.product(*[row_edits(*r) for r in rows]):
        for gaps in itertools.product(inserts, repeat=len(rows) + 1):
            steps = [*gaps[0]] + [s for e, g in zip(edits, gaps[1:]) for s in (e, *g)]
            made = [s[2] for s in steps if s[2]]
            if re.fullmatch("(s?(ua)+)?", "".join((r or "?")[0] for r, _ in made)):
                found.append((sum(s[0] for s in steps), "".join(s[1] for s in steps), "\n".join(f"{r}:{t}" for r, t in made)))
    return min(found)


def faults(rows):
    """Rows (turn, role, text) in order as (role, text, fault)."""
    seen, out = set(), []
    for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or "")):
        shown = (text or "").rstrip(" \t\n\r\x0b\x0c")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    texts = ["Yes.", "No!", "cut off", "Why? \n", " \t", "", None, " ", "a.b"]
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", None]
    return {i: [(rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(roles), rng.choice(texts)) for _ in range(1 + i % 4)]
            for i in range(160)}


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(i, *r) for i, turns in conversations.items() for r in turns]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS + ", place long, fault string").repartition(5)
    got = {r["conv_id"]: r for r in cr.repair_report(df).collect()}
    assert set(got) == set(conversations)
    for i, turns in conversations.items():
        marked = faults(turns)
        cost, edits, text = every_repair(marked)
        assert (got[i]["cost"], got[i]["audit"]) == (cost, edits), turns
        assert got[i]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        known = {t for t, _, _ in turns if t is not None}
        assert got[i]["gaps"] == (max(known) - min(known) + 1 - len(known) if known else 0)
        for kind in ("blank", "duplicate", "truncated"):
            assert got[i][kind] == sum(f == kind for _, _, f in marked)
        roles = [(r or " ")[0] for r, _, _ in marked]
        assert got[i]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def test_long_and_nameless_conversations(spark):
    long = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(20_000)]
    rows = long + [(None, 0, "user", "Hello."), (None, 1, "assistant", "x" * 100_000 + "."), (None, 2, "assistant", " ")]
    got = {r["conv_id"]: r for r in cr.repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    # The first answer has no question and the last question no answer.
    assert (got[1]["cost"], len(got[1]["audit"]), got[1]["audit"].strip("K")) == (6, 20_002, "I" + "K" * 20_000 + "I")
    assert (got[None]["audit"], got[None]["cost"]) == ("KKD", 4)
    assert cr.repair_report(spark.createDataFrame([], TURNS)).count() == 0


def test_endings_share_their_nodes(spark):
    """The same signatures cost the same alone and together, in whatever order their endings come."""
    signed = ["".join(random.Random(i).choices("uaUAsox", k=i % 30)) for i in range(400)]
    nodes = {}
    for s in signed:
        nodes[s] = [cr.end_node()]
        for letter in reversed(s):
            nodes[s].append(cr.node_before(letter, nodes[s][-1]))
    got = {r["signature"]: (r["cost"], r["audit"])
           for r in cr.cheapest_edits(spark.createDataFrame([(s,) for s in signed], "signature string")).collect()}
    assert got == {s: (n[-1][cr.START][0], cr.walk(s, n)) for s, n in nodes.items()}
