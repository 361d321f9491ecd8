"""The prefix trie against one built from plain tuples, and its spilling queue."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from logweave.llm import prefix_trie
from logweave.llm.running import running, sliced

DDL = "conv_id long, turn int, role string, text string"


def plain_nodes(turns, conversations=()):
    """Nodes of the trie by enumerating every prefix."""
    paths = defaultdict(list, {c: [] for c in conversations})
    for conv, turn, role, text in turns:
        if conv is not None:
            paths[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: [t[1:] for t in sorted(p, key=lambda t: t[0])] for c, p in paths.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in convs if len(paths[c]) == len(node))
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[: len(n)] == n and len(m) > len(n) for m in below) for n in below),
            sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return out


def nodes_of(frame):
    rows = [tuple(r) for r in frame.collect()]
    found = {row[:2]: row[2:] for row in rows}
    assert len(found) == len(rows)
    return found


# Invented turns; few distinct ones, so that many conversations share a start.
def random_turns(seed, convs):
    rng = random.Random(seed)
    return [
        (conv, turn, rng.choice(["user", "user", "assistant"]), rng.choice(["hello there", "hello there", "one  two\nthree", ""]))
        for conv in range(convs)
        for turn in range(rng.choice([0, 1, 2, 3, 6]))
    ]


@pytest.mark.parametrize("shard_convs", [None, 1, 3, 1000])
def test_nodes_equal_those_of_plain_prefixes(spark, shard_convs):
    turns = random_turns(5, 120)
    frame = spark.createDataFrame(turns, DDL)
    ids = spark.createDataFrame([(i,) for i in range(120)], "conv_id long")
    assert nodes_of(prefix_trie.prefix_nodes(frame, ids, shard_convs)) == plain_nodes(turns, range(120))


def test_nulls_ties_and_repeated_rows(spark):
    turns = [
        (1, None, None, "a"), (1, 0, "user", None), (2, None, "", "a"), (2, 0, "user", ""),
        (3, 1, "user", "x"), (3, 1, "user", "x"), (4, 1, "user", "x"), (None, 0, "user", "left out"),
        (-20000, 5, "user", "x"),
    ]
    assert nodes_of(prefix_trie.prefix_nodes(spark.createDataFrame(turns, DDL))) == plain_nodes(turns)


def test_no_conversations_and_conversations_without_turns(spark):
    none = spark.createDataFrame([], DDL)
    assert prefix_trie.prefix_nodes(none).count() == 0
    ids = spark.createDataFrame([(8,), (30000,)], "conv_id long")
    assert nodes_of(prefix_trie.prefix_nodes(none, ids)) == plain_nodes([], [8, 30000])


def test_queue_gives_items_in_order_when_most_lie_in_files(tmp_path):
    queue, rng, waiting = prefix_trie.SpillingQueue(f"file://{tmp_path}/queue", limit=50), random.Random(3), []
    for _ in range(3000):
        if waiting and rng.random() < 0.4:
            waiting.sort()
            assert queue.first() == waiting[0]
            assert queue.pop() == waiting.pop(0)
        else:
            item = tuple(rng.randint(-5, 5) for _ in range(5))
            queue.push(item)
            waiting.append(item)
    assert queue.spilled > 10
    assert [queue.pop() for _ in waiting] == sorted(waiting)
    assert queue.first() is None and not list((tmp_path / "queue").iterdir())


def test_running_sums_cross_slices(spark):
    rng = random.Random(6)
    rows = [(rng.choice([None, 1, 1, 1, 2, 3]), i, rng.randint(0, 9)) for i in range(400)]
    frame = spark.createDataFrame(rows, "k long, i long, v long")
    got = running(sliced(frame, "k", ["i"]), "k", ["i"], {"total": "v"})
    totals, expected = defaultdict(int), {}
    for k, i, v in rows:
        totals[k] += v
        expected[i] = totals[k]
    assert {r["i"]: r["total"] for r in got.collect()} == expected
