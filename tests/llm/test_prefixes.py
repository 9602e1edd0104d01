"""Shared beginnings of conversations, against a plain dictionary of all beginnings. The turns are invented."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from gyrescope.llm.prefixes import gather_turns, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth int, key int"


def beginnings(conversations):
    """Rows as the operator should return them, for {conv_id: ((role, text), ...)}."""
    members, ending, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        ending[turns].append(conv_id)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                below[turns[: d - 1]].add(turns[:d])
    saved, leaves = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:d]] += node not in below
    return sorted(
        (
            (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(below.get(node, ())), leaves[node], saved[node])
            + (hashlib.sha256(",".join(map(str, ending.get(node, []))).encode()).hexdigest(),)
            for node, ids in members.items()
        ),
        key=repr,
    )


@pytest.fixture
def many_tasks(spark):
    """Keep small partitions apart, so that beginnings reach from one task to the next."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("trie_turns", [50_000, 30, 1])
def test_beginnings_match_a_dictionary(spark, many_tasks, trie_turns):
    draw = random.Random(5)
    said = [("user", "a"), ("user", "bb"), ("assistant", "a"), ("", "é日")]
    made = {k * 3: tuple(draw.choice(said) for _ in range(draw.choice([0, 1, 2, 3, 5, 9]))) for k in range(700)}
    made |= {10_000 + k: (said[0],) * 6 for k in range(5_000)}
    table = spark.createDataFrame([(k, list(turns), 1, 1) for k, turns in made.items()], SCHEMA)
    found = prefix_trie(table, trie_turns=trie_turns)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == beginnings(made)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "assistant", "c"), (1, 1, "user", "a"), (None, 1, "user", "x"), (2, 1, "user", "a"), (2, 1, "user", "a")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found.collect()}
    assert got == {1: [("", ""), ("user", "a"), ("assistant", "c"), ("user", "b")], 2: [("user", "a"), ("user", "a")]}
