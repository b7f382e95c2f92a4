"""The conversation trie against brute force, with many shards, tasks and spilled totals."""

import hashlib
import random
from collections import defaultdict

import pytest

from courtside.llm import prefixes
from courtside.llm.spilling import TotalsQueue


def brute_trie(conversations):
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(totals[c][0] for c in children[node]) or 1, saved + sum(totals[c][1] for c in children[node]))
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals[node],
             hashlib.sha256(",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(node)))).encode()).hexdigest())
            for node, m in members.items()}


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations: many share their first turns, copies share all, one is very long."""
    rng, talks = random.Random(2), {}
    for conv_id in range(160):
        start = talks[rng.randrange(conv_id)] if conv_id and rng.random() < 0.7 else []
        own = [(rng.choice(["user", "assistant", ""]), rng.choice(["hé", "yes", "no", ""])) for _ in range(rng.randrange(6))]
        talks[conv_id] = start[:rng.randrange(1, 9)] + own
    talks[500] = [("user", f"{i}") for i in range(900)]
    talks[501] = talks[500][:600]
    talks[502] = []
    return talks


@pytest.mark.parametrize("share, held", [(1 / 256, 200_000), (1 / 4, 3), (0.9, 1)])
def test_trie_equals_brute_force(spark, talks, share, held):
    rows = [(c, turn, role or None, text or None, "clash") for c, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING, node STRING").repartition(7)
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id BIGINT")
    got = [tuple(r) for r in prefixes.prefix_trie(prefixes.turn_digests(turns), ids, share, held).collect()]
    want = brute_trie(talks)
    assert len(got) == len(want) and set(got) == want


def test_odd_turns(spark):
    # Made-up rows: a null turn comes first, a repeated row is a turn of its own, no id drops out.
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "b"),
            (None, 0, "user", "x")]
    given = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    a, b = ("user", "a"), ("user", "b")
    assert {tuple(r) for r in prefixes.conversation_trie(given).collect()} == brute_trie({1: [a, b], 2: [a, b, b]})
    assert prefixes.conversation_trie(given.limit(0)).collect() == []


def test_queue_adds_up_what_it_spilled():
    rng, queue, want = random.Random(3), TotalsQueue(5), defaultdict(int)
    for _ in range(400):
        key = rng.randrange(4), bytes([rng.randrange(9)] * 16)
        queue.push(*key, (1, 2, 3))
        want[key] += 1
    keys = [(level, bytes([b] * 16)) for level in range(4) for b in range(9)]
    assert [queue.take(*key) for key in keys] == [[want[key], 2 * want[key], 3 * want[key]] for key in keys]
