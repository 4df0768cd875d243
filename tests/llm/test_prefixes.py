"""Nodes of the prefix trie against all beginnings listed in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from telcomart.llm import prefix_trie
from telcomart.session import checkpoint_dir

TURNS = "conv_id long, turn long, role string, text string"


def every_beginning(convs):
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            up = node[:-1]
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].split())
            children[up], leaves[up], saved[up] = children[up] + 1, leaves[up] + leaves[node], saved[up] + saved[node]
    rows = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(own), len(node), parent, len(own), children[node], leaves[node], saved[node], digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("batch", [1, 7, 10_000])
def test_nodes_equal_all_beginnings(spark, batch):
    # Made-up turns, few enough to be shared often.
    checkpoint_dir(spark)
    rng = random.Random(batch)
    said = [("user", "a"), ("user", "b b"), ("", ""), ("assistant", "c\td\n e")]
    convs = {c: tuple(rng.choices(said, [9, 2, 1, 1], k=rng.choice([0, 1, 2, 3, 5, 9, 17]))) for c in range(80)}
    convs |= {c: (("user", "hello there"),) * 3 for c in range(100, 140)}
    rows = [(c, i or None, r or None, t or None) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "a")], TURNS).withColumn("words", F.lit("x"))
    ids = spark.createDataFrame([(c,) for c in [*convs, 3]], "conv_id long")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch)
    try:
        found = prefix_trie.prefix_nodes(turns, ids).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(map(tuple, found), key=str) == every_beginning(convs)


def test_no_conversations(spark):
    checkpoint_dir(spark)
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], TURNS)).collect() == []


def test_way_down_is_a_binary_search():
    paths = [[b"%d" % min(d, 900) + (b"x%d" % k if d > 900 else b"") for d in range(1001)] for k in range(3)]
    trie = prefix_trie.ZFastTrie(paths[0][0])
    ends = [trie.insert(p) for p in paths]
    assert len(set(ends)) == 3 and len(trie.paths) == 5
    looked = []

    class Table(dict):
        def get(self, key):
            looked.append(key)
            return super().get(key)

    trie.by_handle = Table(trie.by_handle)
    assert [trie.deepest_whole(p) for p in paths] == ends
    assert len(looked) <= 3 * 11
