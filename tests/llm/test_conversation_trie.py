"""The prefix trie of conversations against one built turn by turn. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from martkit.llm import conversation_trie
from martkit.llm.conversation_trie import member_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> tuple[list[tuple], dict[tuple, str]]:
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = own + sum(saved[c] for c in children[path])
        ends = sorted(c for c in members[path] if len(conversations[c]) == len(path))
        sha = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(members[path]), parent, len(path), len(members[path]), len(children[path]), leaves[path], saved[path], sha))
    return sorted(rows, key=str)


@pytest.mark.parametrize("size", [1, 3, 4])
def test_matches_a_plain_trie(spark, monkeypatch, size):
    monkeypatch.setattr(conversation_trie, "IDS", 7)
    draw = random.Random(size)
    said = [(r, t) for r in ("user", None) for t in ("hello", "é", None, "a\nb")]
    plans = [[draw.choice(said) for _ in range(draw.choice([1, 2, 5, 9, 14]))] for _ in range(12)]
    talks = {i - 20: plan[: draw.randint(1, 14)] + draw.choices(said, k=draw.randint(0, 3)) for i in range(150) for plan in [draw.choice(plans)]}
    talks |= {1000 + i: plans[0] for i in range(40)} | {5000: [draw.choice(said) for _ in range(300)]}
    rows = [(c, None if k == 0 and c % 2 else k, *turn, "n") for c, turns in talks.items() for k, turn in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no conversation", "n"))
    silent = spark.createDataFrame([(7777,), (None,), (0,)], "conv_id long")

    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), silent, size)
    columns = "conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_bytes", "sha256"
    got = sorted((tuple(r) for r in nodes.join(member_digests(ends), "node", "left").select(*columns).collect()), key=str)
    assert got == plain_trie({c: [(r or "", t or "") for r, t in turns] for c, turns in talks.items()} | {7777: []})


def test_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.isEmpty() and ends.isEmpty() and member_digests(ends).isEmpty()
