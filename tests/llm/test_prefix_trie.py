"""Prefix trie against a plain one, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from cdrlake.llm.prefix_trie import assign_slots, prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        words = lambda n: len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        ends = ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(node))))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                  sum(len(n) == len(node) + 1 for n in below),
                  sum(not any(m[:-1] == n and m for m in members) for n in below),
                  sum((len(members[n]) - 1) * words(n) for n in below), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_a_plain_one(spark):
    rng = random.Random(6)
    said = ["a b", "a  b c", "", "hello there you", "x\n\ty z"]
    conversations = {c * 700 - 5000: [(rng.choice(["user", "bot"]), rng.choice(said)) for _ in range(rng.choice([0, 1, 2, 3, 3, 9]))]
                     for c in range(90)}
    conversations |= {10**6 + c: [("user", "the same"), ("bot", "answer")] for c in range(40)}
    rows = [(c, None if i == 0 else i, None if role == "bot" and text == "" else role, text or None)
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    conversations = {c: [("" if role == "bot" and text == "" else role, text) for role, text in turns]
                     for c, turns in conversations.items()}
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody")], "conv_id long, turn long, role string, text string")
    members = spark.createDataFrame([(c,) for c in [*conversations, None, 10**6]], "conv_id long")
    got = prefix_trie(turns, members).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == plain_trie(conversations)
    talking = {c: t for c, t in conversations.items() if t}
    assert set(map(tuple, prefix_trie(turns).collect())) == plain_trie(talking)


def test_slots_have_no_gaps_and_tell_names_apart():
    rng = np.random.default_rng(1)
    names = rng.integers(0, 60, (5000, 2)).astype(np.uint64)
    slots, count = assign_slots(names)
    pairs = set(zip(slots.tolist(), map(tuple, names.tolist())))
    assert {s for s, _ in pairs} == set(range(count)) and len(pairs) == count == len({n for _, n in pairs})


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
