"""The conversation trie against a plain dictionary of prefixes; all turns are made up for the test."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridtrace.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def brute_force(turns, idle=()):
    by_conv = defaultdict(list, {c: [] for c in idle})
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            by_conv[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in by_conv.items()}
    members = defaultdict(list)
    for conv, path in whole.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, held in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(held) - 1) * len(path[-1][1].encode()) if path else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {(min(held), len(path), min(members[path[:-1]]) if path else None, len(held), children[path], leaves[path], saved[path],
             digest([c for c in held if whole[c] == path])) for path, held in members.items()}


def conversations():
    draw = np.random.default_rng(3)
    turns = [(c, t, "user" if t % 2 else None, f"é{draw.integers(2)}", "clash") for c in range(60) for t in range(int(draw.integers(1, 9)))]
    turns += [(100 + c, t, "user", f"same {t}", "") for c in range(30) for t in range(4)]  # copies of one conversation
    turns += [(200, t, "user", "long", "") for t in range(0, 4000, 100)]  # spans four blocks of turns
    turns += [(201, None, "user", "first", ""), (201, -5, "user", None, ""), (201, 3000, "", "", ""), (None, 1, "user", "lost", "")]
    return turns + turns[:1]


@pytest.mark.parametrize("task_nodes", [200_000, 50])
def test_matches_a_dictionary_of_prefixes(spark, task_nodes):
    turns = conversations()
    idle = spark.createDataFrame([(300,), (-7,), (5,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(turns, SCHEMA).repartition(3), idle, task_nodes)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(turns, [300, -7])


def test_totals_of_chains_and_stars():
    for parent in (np.maximum(np.arange(3000) - 1, 0), np.zeros(3000, int), np.arange(3000) // 2, np.arange(3000) // 10 * 10):
        depth, weight = np.zeros(3000, int), np.ones(3000, int)
        values = np.arange(6000).reshape(3000, 2)
        expected = values.copy()
        for i in range(1, 3000):
            depth[i] = depth[parent[i]] + (parent[i] != i)
        for i in range(2999, 0, -1):
            if parent[i] != i:
                weight[parent[i]] += weight[i]
                expected[parent[i]] += expected[i]
        assert (prefix_trie.roll_up(parent, depth, weight, values) == expected).all()


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(empty).count() == prefix_trie.prefix_trie(empty, empty.select("conv_id")).count() == 0
