"""Openings of conversations against a plain dictionary, on turns made up for the tests, odd ones included."""

import hashlib
import random

import numpy as np
import pytest

from strata.llm.mixture import word_count
from strata.llm.prefix_trie import build, conversation_turns, prefix_nodes


def plain(convs):
    """All openings of a mapping from id to turns (role, text)."""
    members, ends = {}, {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
        ends.setdefault(turns, []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    out = []

    def visit(node):
        below = [visit(n) for n in children.get(node, ())]
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, ())))).encode()).hexdigest()
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves, saved, digest))
        return leaves, saved
    if convs:
        visit(())
    return sorted(out, key=str)


@pytest.mark.parametrize("per_trie", [500_000, 12, 1])
def test_same_as_a_plain_dictionary(spark, per_trie):
    draw = random.Random(3)
    turns = [(r, t) for r in ("user", "assistant", "") for t in ("hi there", "", "a b  c", "é", "x\ny z")]
    convs = {c: tuple(draw.choice(turns[: draw.choice((2, 15))]) for _ in range(draw.choice((1, 2, 3, 6)))) for c in range(1, 120)}
    convs |= {c: convs[5] for c in range(200, 240)} | {300: convs[5] + tuple(turns) * 3, -4: convs[7]}
    rows = [(c, k if k else None, r or None, t or None, "x") for c, own in convs.items() for k, (r, t) in enumerate(own)] + [(None, 1, "user", "lost", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, a string").repartition(4)
    got = prefix_nodes(conversation_turns(table, word_count("text")), per_trie)
    assert sorted(map(tuple, got.collect()), key=str) == plain(convs)


def test_no_turns_and_no_conversations(spark):
    empty = "conv_id long, turns array<struct<a:long,b:long,words:long>>"
    assert prefix_nodes(spark.createDataFrame([], empty)).count() == 0
    only = prefix_nodes(spark.createDataFrame([(7, []), (3, [])], empty)).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())]


def test_double_array_knows_its_sequences_only():
    draw = np.random.default_rng(5)
    sequences = {tuple(draw.integers(0, 300, draw.integers(1, 6)).tolist()) for _ in range(500)} | {(k,) for k in range(0, 300, 2)}
    listed = sorted(sequences)
    trie = build(np.concatenate(listed), np.append(0, np.cumsum([len(s) for s in listed])))
    openings = {s[:d] for s in sequences for d in range(len(s) + 1)}
    found = {(): 0}
    for opening in sorted(openings, key=len):
        for code in range(300):
            state = int(trie.step(np.array([found[opening]]), np.array([code]))[0])
            assert (state >= 0) == (opening + (code,) in openings)
            if state >= 0:
                found[opening + (code,)] = state
    assert len(set(found.values())) == len(found)
