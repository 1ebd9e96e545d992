"""The trie of forked conversations against one built turn by turn; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from streamrelay.llm import conversation_trie as ct

TURNS = "conv_id long, turn long, role string, text string, depth int, node string"
FORKS = "conv_id long, base_id long, n_head int, slice int"


def brute_force(rows, forks):
    own, heads = defaultdict(list), {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    for conv, base, n, _ in forks:
        if conv is not None:
            heads[conv] = min(heads.get(conv, (base, n)), (base, n))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own.keys() | heads.keys()):
        base, n = heads.get(c, (None, 0))
        full = tuple(own.get(base, [])[:n] + own.get(c, [])[n:])
        for d in range(len(full) + 1):
            members[full[:d]].append(c)
        ends[full].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest() if ends[n] else "") for n, m in members.items())


def built(spark, rows, forks):
    trie = ct.build(spark.createDataFrame(rows, TURNS).repartition(3), spark.createDataFrame(forks, FORKS))
    nodes = trie.nodes.join(ct.ends_digests(trie.ends), "node", "left").drop("node").fillna("").fillna(-1)
    return sorted(tuple(r) for r in nodes.collect())


def example():
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["hello", "yes", "é no"]), -1, "x")
            for c in range(60) for t in range(rng.randrange(1, 9))]
    rows += [(70, t, "user", "again", -1, "x") for t in range(40)]  # longer than several slices
    rows += [(71, t, "user", "again", -1, "x") for t in range(37)] + [(-5, 0, "user", "hello", -1, "x")]
    rows += [(3, None, None, None, -1, "x"), (3, 1, "user", None, -1, "x"), (None, 0, "user", "lost", -1, "x")] + rows[:9]
    forks = [(c, c - c % 10, rng.randrange(6), 0) for c in range(0, 60, 2)]
    forks += [(72, 70, 30, 0), (73, 70, 40, 0), (70, 71, 12, 0), (74, 999, 3, 0), (75, None, 2, 0), (None, 1, 1, 0), (4, 0, 1, 0)]
    return rows, forks


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ct, "SLICE_BITS", 2)
    rows, forks = example()
    assert built(spark, rows, forks) == brute_force(rows, forks)


def test_equal_fingerprints_of_different_turns_are_noticed(spark, monkeypatch):
    """While all powers are zero, every turn has the same fingerprint; the next bases must be tried."""
    seen, equal = [], ct._equal
    monkeypatch.setattr(ct, "_equal", lambda *args: seen.append(equal(*args)) or seen[-1])
    rows = [(c, 0, "user", f"text {c}", -1, "x") for c in range(5)]
    power = ct._power
    monkeypatch.setattr(ct, "_power", lambda base, exponent: power(base, exponent) * (0 if len(seen) < 2 else 1))
    assert built(spark, rows, [(9, 0, 1, 0)]) == brute_force(rows, [(9, 0, 1, 0)])
    assert seen == [False, False, True]


def test_no_conversations(spark):
    assert built(spark, [], []) == []
