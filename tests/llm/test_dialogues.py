"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from cartlens.llm import dialogues

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, conv INT, part INT, copies INT"


def plain_repair(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of one conversation's (turn, role, text) rows."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(dialogues.BLANKS)
        faults.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, last, inserted):
        """Cheapest (cost, letters, lines) from row i on, given the initial of the last line kept."""
        turn = "assistant" if last == "u" else "user"
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if inserted < 2:
            c, s, lines = best(i, turn[0], inserted + 1)
            found.append((c + 3, "I" + s, (turn + ":", *lines)))
        if i < len(rows):
            _, role, text = rows[i]
            c, s, lines = best(i + 1, last, 0)
            found.append((c + 4, "D" + s, lines))
            if faults[i] in ("", "t"):
                extra = 3 * (faults[i] == "t")
                c, s, lines = best(i + 1, turn[0], 0)
                found.append((c + 3 + extra, "R" + s, (f"{turn}:{text}", *lines)))
                if role[:1] == turn[0] or role[:1] == "s" and last == "":
                    c, s, lines = best(i + 1, role[:1], 0)
                    found.append((c + extra, "K" + s, (f"{role}:{text}", *lines)))
        return min(found, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *[faults.count(f) for f in "bdt"],
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up(rng, conv, n):
    texts = ["Yes.", "No!", "And then", " ", "", None, "Why?\n", "Ärger."]
    return [(conv, rng.choice([None, *range(n + 2)]), rng.choice(["system", "user", "assistant", "user", "tool", "", None]), rng.choice(texts)) for _ in range(n)]


@pytest.mark.parametrize("merged", ["true", "false"])
def test_repair_matches_an_exhaustive_search(spark, merged):
    rng = random.Random(5)
    rows = [r for conv in range(150) for r in made_up(rng, conv, rng.randint(1, 9))]
    # A long conversation, which is spread over partitions unless small ones are merged.
    rows += [(500, t, rng.choice(["user", "assistant"]), f"{rng.random()}{rng.choice(['.', ''])}") for t in range(300)]
    rows += [(501, 1, "user", "Same.")] * 70 + [(None, 1, "system", "Alone."), (None, 2, "user", "Hello.")]
    df = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, merged)
    try:
        got = {r.id: tuple(r)[1:] for r in dialogues.repair_conversations(df).collect()}
    finally:
        spark.conf.unset(key)
    by_conv = {}
    for conv, *rest in rows:
        by_conv.setdefault(conv, []).append(tuple(rest))
    assert got.keys() == by_conv.keys()
    for conv, mine in by_conv.items():
        assert got[conv] == plain_repair(mine), (conv, mine)


def test_no_turns_give_no_conversations(spark):
    assert dialogues.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_powers_cross_long_runs_like_single_turns():
    steps = dialogues.Steps()
    for symbol in [("u", ""), ("a", "cut"), ("s", "gone"), ("x", "")]:
        after = dialogues.ENDING
        for n in range(1, 70):
            after = steps.before(symbol, 1, after)
            assert after == steps.before(symbol, n, dialogues.ENDING)
            edits = list(steps.follow([(symbol, n)], dialogues.START, dialogues.ENDING))
            assert len(edits) == n
