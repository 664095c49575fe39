"""The trie of conversations against a plain dictionary of all beginnings. All turns are made up for the tests."""

import hashlib

import numpy as np
import pytest

from kpiflow.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def _plain(rows, ids=()):
    """Every node's row, by walking through all beginnings of all conversations."""
    talks = {i: [] for i in ids if i is not None}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, -1 if r[1] is None else r[1])):
        if conv is not None:
            talks.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        stack = [node]
        while stack:
            one = stack.pop()
            yield one
            stack += children.get(one, [])

    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(talks[c]) == len(node)))
        tree = list(below(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in tree if n)
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children.get(node, [])),
                 sum(n not in children for n in tree), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _invented(seed, conversations, longest):
    rng = np.random.default_rng(seed)
    rows = []
    for conv in rng.permutation(conversations).tolist():
        common = rng.integers(0, longest + 1)
        for turn in range(int(rng.integers(0, longest + 1))):
            said = "" if turn % 5 == 4 else f"é{turn}" * (turn + 1)
            if turn >= common:
                said += str(rng.integers(3))
            rows.append((conv * 37, turn, ["user", None][turn % 2], said))
    return rows


@pytest.mark.parametrize("longest", [3, 8, 30])
def test_trie_equals_all_beginnings(spark, monkeypatch, longest):
    monkeypatch.setattr(trie, "PART_BITS", 3)
    rows = _invented(longest, 150, longest)
    ids = [i * 37 for i in range(160)] + [None, 0]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    got = [tuple(r) for r in trie.conversation_trie(frame, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _plain(rows, ids)


def test_copies_nulls_and_very_long_conversations(spark):
    same = [(conv, turn, "user", f"say {turn}") for conv in range(300) for turn in range(2)]
    long = [(-5, turn, "user", f"say {turn}") for turn in range(200)] + [(7_000, turn, "user", "x" * 100_000) for turn in range(2)]
    odd = [(9_000, None, None, None), (9_000, 0, "user", "say 0"), (9_001, 1, "user", "same"), (9_001, 1, "user", "same"),
           (None, 0, "user", "nobody")]
    rows = same + long + odd
    got = trie.conversation_trie(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA))
    assert {tuple(r) for r in got.where("depth < 60").collect()} == {r for r in _plain(rows) if r[1] < 60}
    assert got.count() == 1 + 200 + 2 + 2 + 2


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.conversation_trie(none).isEmpty()
    alone = trie.conversation_trie(none, spark.createDataFrame([(4,), (12,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,12").hexdigest())]
