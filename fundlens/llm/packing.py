"""Packing of documents into training sequences of a fixed length by a grouping genetic algorithm.

Documents are dealt into blocks of a bounded size, and several islands evolve
each block apart. An individual is a whole packing of the block. Children take
well-filled sequences whole from one parent, drop those sequences of the other
parent that repeat a document, and place the displaced documents by best fit.
Between epochs every island hands its best packing to the next one.
"""

from __future__ import annotations

import bisect
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.storage import stored
from fundlens.llm.tokens import read_vocabulary, word_encoder

BLOCK_ITEMS = 8192
ISLANDS = 2
EPOCHS = 2
#: Generations in a row without a better packing that end an epoch.
PATIENCE = 20
POPULATION = 8


def encode_pieces(documents: DataFrame, tokenizer_path: str, length: int, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Whole texts as token ids, each closed with `end_id` and cut only where it exceeds `length`.

    Returns doc_id, piece (from 0), start (the document's ids before the
    piece), length and ids (little-endian unsigned 32-bit). Missing texts count
    as empty and give a piece with the end id alone.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, step = word_encoder(vocabulary), np.array([end_id], "<u4").tobytes(), 4 * length
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                rows += [(doc_id, k, at // 4, len(ids[at:at + step]) // 4, ids[at:at + step])
                         for k, at in enumerate(range(0, len(ids), step))]
            if rows:
                names = ("doc_id", "piece", "start", "length", "ids")
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")


class BestFit:
    """Open sequences by free space; finds the fullest one that still takes a piece."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._by_space: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
        self._spaces = 0

    def put(self, members: list[int], space: int) -> None:
        self._by_space[space].append(members)
        self._spaces |= 1 << space

    def add(self, item: int, length: int) -> None:
        fitting = self._spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            members = self._by_space[space].pop()
            if not self._by_space[space]:
                self._spaces ^= 1 << space
        else:
            space, members = self._capacity, []
        members.append(item)
        self.put(members, space - length)

    def sequences(self) -> list[list[int]]:
        return [members for same in self._by_space for members in same]


def best_fit(lengths: list[int], order: list[int], capacity: int, kept: list[list[int]] = ()) -> list[list[int]]:
    """Add items in the given order to the kept sequences, each to the fullest that takes it."""
    bins = BestFit(capacity)
    for members in kept:
        bins.put(list(members), capacity - sum(lengths[i] for i in members))
    for item in order:
        bins.add(item, lengths[item])
    return bins.sequences()


def fitness(lengths: list[int], packing: list[list[int]], capacity: int) -> float:
    """Fewer sequences first; among equals, those that leave their space in few places."""
    squares = sum((sum(lengths[i] for i in members) / capacity) ** 2 for members in packing)
    return -len(packing) + squares / (len(packing) + 1)


def crossover(lengths: list[int], giver: list[list[int]], taker: list[list[int]], capacity: int,
              rng: random.Random) -> list[list[int]]:
    """Well-filled sequences of one packing put whole into another one."""
    filled = [(sum(lengths[i] for i in members), k) for k, members in enumerate(giver)]
    filled.sort(reverse=True)
    best = filled[:max(1, len(filled) // 2)]
    injected = [giver[k] for _, k in best if rng.random() < 0.5] or [giver[best[0][1]]]
    placed = {i for members in injected for i in members}
    kept, displaced = [], []
    for members in taker:
        if placed.isdisjoint(members):
            kept.append(members)
        else:
            displaced += [i for i in members if i not in placed]
    # The emptiest kept sequences are opened again, so that their pieces can fill better places.
    kept.sort(key=lambda members: sum(lengths[i] for i in members))
    opened = len(kept) // 20 + 1
    displaced += [i for members in kept[:opened] for i in members]
    kept = injected + kept[opened:]
    # A few others are opened at random, and the order varies, so that children differ from their parents.
    for _ in range(min(len(kept) - 1, rng.randint(0, 3))):
        displaced += kept.pop(rng.randrange(len(kept)))
    return refilled(lengths, kept, displaced, capacity, rng)


def refilled(lengths: list[int], kept: list[list[int]], displaced: list[int], capacity: int, rng: random.Random) -> list[list[int]]:
    """Place displaced items again, after pairs of kept ones were swapped for larger single ones that fill their sequence better."""
    free = sorted((lengths[i], i) for i in displaced)
    out = []
    for members in kept:
        space = capacity - sum(lengths[i] for i in members)
        if space and len(members) > 1 and free:
            a, b = rng.sample(members, 2)
            pair = lengths[a] + lengths[b]
            at = bisect.bisect_right(free, (pair + space, len(lengths))) - 1
            if at >= 0 and free[at][0] > pair:
                _, item = free.pop(at)
                members = [i for i in members if i not in (a, b)] + [item]
                bisect.insort(free, (lengths[a], a))
                bisect.insort(free, (lengths[b], b))
            else:
                at = bisect.bisect_right(free, (lengths[a] + space, len(lengths))) - 1
                if at >= 0 and free[at][0] > lengths[a]:
                    _, item = free.pop(at)
                    members = [i for i in members if i != a] + [item]
                    bisect.insort(free, (lengths[a], a))
        out.append(members)
    order = sorted((i for _, i in free), key=lambda i: -lengths[i] * rng.uniform(0.9, 1.0))
    return best_fit(lengths, order, capacity, out)


def evolve(lengths: list[int], capacity: int, guests: list[list[list[int]]], seed: int,
           patience: int = PATIENCE, population: int = POPULATION) -> list[list[int]]:
    """The best packing that one island finds in an epoch. Guests join its first generation.

    In each generation children replace the worse half. The search goes on while it finds better packings,
    and ends when no packing can have fewer sequences.
    """
    rng = random.Random(seed)
    fewest = -(-sum(lengths) // capacity)
    falling = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    members = [*guests] or [best_fit(lengths, falling, capacity)]
    rate = lambda packing: fitness(lengths, packing, capacity)
    best = max(members, key=rate)
    if len(best) == fewest:
        return best
    while len(members) < population:
        shaken = sorted(falling, key=lambda i: -lengths[i] * rng.uniform(0.8, 1.0))
        members.append(best_fit(lengths, shaken, capacity))
    members.sort(key=rate, reverse=True)
    idle = 0
    while idle < patience and len(members[0]) > fewest:
        before = rate(members[0])
        parents = members[:max(2, population // 2)]
        children = [crossover(lengths, *rng.sample(parents, 2), capacity, rng) for _ in range(population - len(parents))]
        members = sorted(parents + children, key=rate, reverse=True)
        idle = 0 if rate(members[0]) > before else idle + 1
    return members[0]


def numbered(packing: list[list[int]], items: int) -> list[int]:
    """Each item's sequence."""
    out = [0] * items
    for k, members in enumerate(packing):
        for i in members:
            out[i] = k
    return out


def members_of(numbers: list[int]) -> list[list[int]]:
    out: list[list[int]] = [[] for _ in range(max(numbers, default=-1) + 1)]
    for i, k in enumerate(numbers):
        out[k].append(i)
    return out


_ISLANDS = "block long, island int, lengths array<int>, best array<int>, fitness double"


def _epoch(islands: DataFrame, capacity: int, epoch: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            lengths = row["lengths"]
            guests = [members_of(g) for g in row["guests"] if g]
            best = evolve(lengths, capacity, guests, hash((row["block"], row["island"], epoch)))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([row["block"]], pa.int64()), "island": pa.array([row["island"]], pa.int32()),
                "lengths": pa.array([lengths], pa.list_(pa.int32())),
                "best": pa.array([numbered(best, len(lengths))], pa.list_(pa.int32())),
                "fitness": pa.array([fitness(lengths, best, capacity)], pa.float64())})

    return islands.repartition("block", "island").mapInArrow(run, _ISLANDS)


def pack(pieces: DataFrame, capacity: int, block_items: int = BLOCK_ITEMS, islands: int = ISLANDS,
         epochs: int = EPOCHS) -> DataFrame:
    """Place pieces of at most `capacity` tokens into as few sequences as the search finds.

    `pieces` has a column `length` and any others, which stay. Adds sequence_id
    and offset, the place in the sequence, without gaps from 0; input columns
    of those names are replaced. Rows without a length, or longer than the
    capacity, raise an error. Equal rows are packed each. An empty table gives
    an empty one.
    """
    items = stored(pieces.drop("sequence_id", "offset").withColumn(
        "length", F.when(F.col("length").between(0, capacity), F.col("length"))
        .otherwise(F.raise_error(F.lit(f"a piece must have between 0 and {capacity} tokens")))), "pieces")
    blocks = max(1, -(-items.count() // block_items))
    # Row numbers of a stored table stay the same when a task runs again.
    dealt = items.select(F.struct("*").alias("item"),
                         F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).alias("block"))
    grouped = stored(dealt.groupBy("block").agg(F.collect_list("item").alias("items")), "pack-blocks")

    state = grouped.select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                           F.col("items.length").cast("array<int>").alias("lengths"),
                           F.array().cast("array<array<int>>").alias("guests"))
    for epoch in range(epochs):
        evolved = stored(_epoch(state, capacity, epoch), "pack-islands")
        ring = Window.partitionBy("block").orderBy("island")
        last = F.last("best").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        guest = F.coalesce(F.lag("best").over(ring), last)
        state = evolved.select("block", "island", "lengths", F.array("best", guest).alias("guests"))
    best = evolved.groupBy("block").agg(F.max_by("best", "fitness").alias("best"))

    rows = (grouped.join(best, "block")
            .select("block", F.explode(F.arrays_zip(F.col("best").alias("bin"), F.col("items").alias("item"))).alias("x"))
            .select((F.col("block") * F.lit(1 << 20) + F.col("x.bin")).alias("sequence_id"), "x.item.*"))
    return _with_offsets(rows)


def _with_offsets(rows: DataFrame) -> DataFrame:
    """Running sums of the lengths in each sequence; a sequence has at most `capacity` pieces with tokens."""
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
