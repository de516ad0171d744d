"""The prefix tree of conversations: which openings they share, and what sharing them saves.

The tree is found from its deepest nodes upwards. At each depth the
conversations that end there join the nodes that are left, every node passes
its totals to the node without its last turn, and equal ones become one.

Sorted conversations are peeled batch by batch. A node on the edge of a batch
may go on in the next one, so it is left open and joins a later pass with what
was added up below it. Each pass leaves a small part of its rows open, however
many conversations share an opening and however long they are.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.joins import attach
from fundlens.llm.storage import stored

#: Bytes of a turn's digest; a path is the digests of its turns in order.
_TURN = 16
#: So many open nodes are closed by a single task.
_LAST_PASS = 10_000
#: Ids of ended conversations are joined into texts by ranges of this size.
_ID_RANGE = 4096
_WORD = r"[^\x20\x09-\x0D]+"
_COUNTS = ["n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens"]
_SCHEMA = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int64())), *((c, pa.int64()) for c in _COUNTS),
                     ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary())])
_NODES = ("path binary, words array<long>, " + ", ".join(f"{c} long" for c in _COUNTS)
          + ", depth long, node binary, parent binary")


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conv_id with its turns (role, text) in order.

    The rows have conv_id, turn, role and text. Turns are ordered by number,
    missing numbers first, and equal numbers by role and text. A missing role
    or text becomes empty. Rows without conv_id belong to no conversation.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the tree that the conversations form.

    The input has a unique conv_id and turns, as `gather_turns` returns them.
    Every distinct sequence of first turns is a node, from the empty one at
    depth 0, and the conversations that start with it are its members. Returns
    conv_id (the smallest member), depth, parent_conv_id (the smallest member
    of the node without the last turn), n_convs (members), n_children, n_leaves
    (childless nodes at or below), saved_tokens (at or below, the words of each
    node's last turn for every member but one) and ends_sha256 (of the ids of
    the members that have no further turn, ascending, joined by commas).
    Conversations without turns belong to the root. No conversations, no nodes.
    """
    digest = lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary"))
    paths = stored(conversations.select(
        F.unhex(F.array_join(F.transform("turns", digest), "")).alias("path"),
        F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(_WORD)).cast("long")).alias("words"),
        F.lit(1).cast("long").alias("n_convs"), F.col("conv_id").cast("long").alias("conv_id"),
        *[F.lit(0).cast("long").alias(c) for c in _COUNTS[2:]]), "conversation-paths")
    nodes = _nodes(paths)
    ends = _ends(paths.select(F.unhex(F.md5("path")).alias("node"), "conv_id"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    found = attach(nodes.drop("path", "words").join(ends, "node", "left"), parents, "parent", "n_children")
    return found.select("conv_id", "depth", "parent_conv_id", *[c for c in _COUNTS if c != "conv_id"],
                        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def _nodes(items: DataFrame) -> DataFrame:
    """Peel the items in passes until every node is closed."""
    done, left, before = [], items.count(), None
    while left:
        # What barely shrinks any more is one long chain of ever longer conversations.
        last = left <= _LAST_PASS or (before is not None and left * 2 > before)
        dealt = items.repartition(1) if last else items.repartitionByRange("path", "conv_id")
        peeled = stored(dealt.sortWithinPartitions("path", "conv_id").mapInArrow(_peel_all if last else _peel_batches, _NODES),
                        "conversation-nodes")
        done.append(peeled.where("path is null"))
        items = peeled.where("path is not null").select(items.columns)
        before, left = left, items.count()
    return reduce(DataFrame.unionByName, done) if done else items.sparkSession.createDataFrame([], _NODES)


def _peel_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            edges = {batch["path"][0].as_py(), batch["path"][-1].as_py()}
            yield from _in_batches(peel(zip(*(c.to_pylist() for c in batch.columns)), edges))


def _peel_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _in_batches(peel((row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), set()))


def _in_batches(rows: Iterator[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == size:
            yield _batch(kept)
            kept = []
    if kept:
        yield _batch(kept)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)


def peel(items: Iterator[tuple], edges: set[bytes]) -> Iterator[tuple]:
    """Strip turn after turn from the items and yield the nodes as `_SCHEMA` has them.

    An item is a path, the words of its turns, and totals that belong to its
    node. Nodes on the way to one of the edges stay open: they are yielded with
    their path, as items for a later pass.
    """
    ending = defaultdict(list)
    for path, *rest in items:
        ending[len(path) // _TURN].append((path, *rest))
    nodes: dict[bytes, list] = {}
    for depth in range(max(ending, default=-1), -1, -1):
        for path, words, *counts in ending.pop(depth, ()):
            _add(nodes, path, words, counts)
        parents: dict[bytes, list] = {}
        for path, (words, n, least, children, leaves, saved) in nodes.items():
            if any(edge.startswith(path) for edge in edges):
                yield path, words[:depth], n, least, children, leaves, saved, depth, None, None
                continue
            above = path[:-_TURN] if depth else None
            leaves = leaves if children else 1
            saved += (n - 1) * words[depth - 1] if depth else 0
            yield (None, None, n, least, children, leaves, saved, depth, hashlib.md5(path).digest(),
                   hashlib.md5(above).digest() if depth else None)
            if depth:
                _add(parents, above, words, (n, least, 1, leaves, saved))
        nodes = parents


def _add(nodes: dict[bytes, list], path: bytes, words: list[int], counts: tuple) -> None:
    known = nodes.get(path)
    if known is None:
        nodes[path] = [words, *counts]
        return
    n, least, *others = counts
    known[1] += n
    known[2] = min(known[2], least)
    for k, value in enumerate(others, 3):
        known[k] += value


def _ends(ended: DataFrame) -> DataFrame:
    """The digest of each node's ended conversations.

    Ids become texts range by range, so a task that digests a node with very
    many of them reads a few long texts one after the other.
    """
    texts = ended.groupBy("node", F.floor(F.col("conv_id") / _ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if key != node:
                    if node is not None:
                        found.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    return texts.repartition("node").sortWithinPartitions("node", "range").mapInArrow(digest, "node binary, ends_sha256 string")
