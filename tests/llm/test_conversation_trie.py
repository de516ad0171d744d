"""The prefix tree of made-up conversations against a plain version that visits every prefix."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from fundlens.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, path string"


def plain_trie(rows):
    by_conversation = collections.defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            by_conversation[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(v)) for c, v in by_conversation.items()}
    members = collections.defaultdict(list)
    for c, told in turns.items():
        for depth in range(len(told) + 1):
            members[told[:depth]].append(c)
    children = collections.Counter(told[:-1] for told in members if told)
    leaves, saved = collections.Counter(), collections.Counter()
    for told, ids in members.items():
        words = len(re.findall(r"[^ \t-\r]+", told[-1][1])) if told else 0
        for depth in range(len(told) + 1):
            saved[told[:depth]] += (len(ids) - 1) * words
            leaves[told[:depth]] += not children[told]
    ended = {told: ",".join(str(c) for c in sorted(ids) if turns[c] == told) for told, ids in members.items()}
    return collections.Counter(
        (min(ids), len(told), min(members[told[:-1]]) if told else None, len(ids), children[told], leaves[told],
         saved[told], hashlib.sha256(ended[told].encode()).hexdigest()) for told, ids in members.items())


@pytest.fixture(scope="module")
def rows():
    """Made-up chats: common openings, copies, one long chat and its beginning, and odd rows."""
    rng = random.Random(3)
    said = ["hello", "how  are\tyou", "fine", "", None, "tell me more ", "no"]
    out = []
    for c in range(-20, 250):
        out += [(c, t, "user" if t % 2 else "assistant", rng.choice(said), "n", "p") for t in range(rng.randint(1, 5))]
    for c in range(300, 420):
        out += [(c, t, "user", f"copy {t}", "n", "p") for t in range(3)]
    for c, turns in ((500, 60), (501, 40), (5_000_000, 60)):
        out += [(c, t, "user", f"long {t}", "n", "p") for t in range(turns)]
    return out + [(600, None, None, "x", None, None), (600, 0, "a", "bc", "n", "p"), (601, None, "", "x", "n", "p"),
                  (601, 0, "ab", "c", "n", "p"), (600, 0, "a", "bc", "n", "p"), (None, 0, "user", "hello", "n", "p")]


@pytest.mark.parametrize("batch", [10_000, 7])
def test_nodes_equal_those_of_every_prefix(spark, rows, monkeypatch, batch):
    """Small batches leave nodes open at their edges, which later passes close."""
    monkeypatch.setattr(conversation_trie, "_LAST_PASS", 10 if batch == 7 else 10_000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
        found = conversation_trie.prefix_trie(conversation_trie.gather_turns(turns)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert collections.Counter(map(tuple, found)) == plain_trie(rows)


def test_conversations_without_turns_belong_to_the_root(spark):
    empty = spark.createDataFrame([(4, []), (2, [])], "conv_id long, turns array<struct<role:string,text:string>>")
    root, = conversation_trie.prefix_trie(empty).collect()
    assert tuple(root) == (2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())
    assert conversation_trie.prefix_trie(empty.limit(0)).collect() == []
