"""Links between similar rows: comparison cell by cell, and the groups that links form.

Rows that may be similar meet in cells. A large cell is dealt into blocks, and
each pair of blocks is compared by itself, so no task holds a whole cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.joins import attach
from fundlens.llm.storage import stored

BLOCK_ROWS = 512
_FOUND = "id long, other long, links long"


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For rows 0 to n - 1 joined by pairs, the smallest row that each one reaches."""
    label = np.arange(n)
    a, b = np.concatenate([left, right]), np.concatenate([right, left])
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    if not len(a):
        return label
    starts = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
    while True:
        least = label.copy()
        least[a[starts]] = np.minimum(label[a[starts]], np.minimum.reduceat(label[b], starts))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def compare_cells(rows: DataFrame, similar: Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[tuple]],
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compare the rows of each cell and return what links them.

    `rows` has cell, id, copies (how many equal rows it stands for), guest (a
    row that belongs to another cell and is compared with this cell's own rows
    only) and what `similar` needs. That function gets a table and two arrays
    of row numbers and yields the pairs between them that are linked, as
    arrays. Returns (id, null, links): the linked copies found in one block,
    and (id, other, null): edges that join what the links join, at most one per
    row and block.
    """
    sizes = rows.where(~F.col("guest")).groupBy("cell").count()
    parts = sizes.select("cell", F.ceil(F.col("count") / block_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = (rows.join(parts, "cell").withColumn("part", own)
             .withColumn("k", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("a", F.when(F.col("guest"), F.col("k")).otherwise(F.least("part", "k")))
             .withColumn("b", F.when(F.col("guest"), F.col("k")).otherwise(F.greatest("part", "k"))).drop("parts", "k"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cells(batches):
            found = compare(table)
            if found is not None:
                yield found

    def compare(table: pa.Table) -> pa.RecordBatch | None:
        if table.num_rows < 2:
            return None
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        guest, part = table["guest"].to_numpy(), table["part"].to_numpy()
        a, b = table["a"][0].as_py(), table["b"][0].as_py()
        first = np.flatnonzero(~guest & (part == a))
        pairs = []
        if a == b:
            pairs += [(x[x < y], y[x < y]) for x, y in similar(table, first, first)]
            if guest.any():
                pairs += similar(table, first, np.flatnonzero(guest))
        else:
            pairs += similar(table, first, np.flatnonzero(~guest & (part == b)))
        left, right = (np.concatenate([p[k] for p in pairs] or [np.zeros(0, int)]).astype(int) for k in (0, 1))
        if not len(left):
            return None
        links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
        label = local_components(len(ids), left, right)
        linked, moved = np.flatnonzero(links), np.flatnonzero(label != np.arange(len(ids)))
        n, m = len(linked), len(moved)
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([ids[linked], ids[moved]])),
            pa.array(np.concatenate([np.zeros(n, np.int64), ids[label[moved]]]), mask=np.arange(n + m) < n),
            pa.array(np.concatenate([links[linked].astype(np.int64), np.zeros(m, np.int64)]), mask=np.arange(n + m) >= n)],
            names=["id", "other", "links"])

    block = ["cell", "a", "b"]
    return dealt.repartition(*block).sortWithinPartitions(*block).mapInArrow(run, _FOUND)


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut a sorted stream of rows where the cell or its blocks change."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.array([batch.column(c).to_numpy() for c in ("cell", "a", "b")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        if kept and any(kept[-1][c][-1].as_py() != batch[c][0].as_py() for c in ("cell", "a", "b")):
            yield pa.Table.from_batches(kept)
            kept = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            kept.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(kept)
                kept = []
    if kept:
        yield pa.Table.from_batches(kept)


def components(edges: DataFrame) -> DataFrame:
    """The groups that edges (id, other) form: id and component, its smallest member.

    Ids without an edge are missing from the result. Each step hangs every
    node's neighbours under the smallest one, first the larger neighbours and
    then the smaller ones, until only stars are left. One task reads the edges in
    the middle of a star, two numbers each. Plain joins keep the plans of these
    many steps small for the driver.
    """
    edge = lambda a, b: (F.greatest(a, b).alias("id"), F.least(a, b).alias("other"))
    count = lambda frame: frame.agg(F.count("*"), F.sum(F.xxhash64("id", "other").cast("decimal(38,0)"))).first()
    now = stored(edges.where("id <> other").select(*edge("id", "other")).distinct(), "edges")
    state = count(now)
    while state[0]:
        # All neighbours, each way round.
        both = now.unionByName(now.select(F.col("other").alias("id"), F.col("id").alias("other")))
        least = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("least"))
        larger = both.where("other > id").join(least, "id")
        larger = stored(larger.select(F.col("other").alias("id"), F.col("least").alias("other")).where("id <> other").distinct(), "edges")
        least = larger.groupBy("id").agg(F.min("other").alias("least"))
        hung = larger.join(least, "id")
        smaller = (hung.select("id", F.col("least").alias("other"))
                   .unionByName(hung.select(F.col("other").alias("id"), F.col("least").alias("other"))))
        now = stored(smaller.where("id <> other").distinct(), "edges")
        before, state = state, count(now)
        if state == before:
            break
    return now.select("id", F.col("other").alias("component"))


def equal_rows(rows: DataFrame) -> DataFrame:
    """The classes of rows with an equal key, of which one row each needs to be compared.

    `rows` is a stored table with row (unique), id and key; rows without a key
    are in no class. Returns key, class (a number), copies and first, the row of
    the smallest id. Ids may repeat or be missing; rows without one come last.
    """
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    classes = rows.where("key is not null").groupBy("key").agg(F.count("*").alias("copies"), first)
    return stored(classes.withColumn("class", F.monotonically_increasing_id()), "classes")


def grouped(rows: DataFrame, classes: DataFrame, found: DataFrame) -> DataFrame:
    """Spread links between classes over all rows.

    `found` is what `compare_cells` returns for the numbers of the classes.
    Returns row, id, representative (the smallest id of its class, null without
    one), n_links (other rows linked directly, copies included), component (the
    smallest id reachable by links, itself included) and kept, which holds for
    one row of each component.
    """
    found = stored(found, "links")
    links = found.where("links is not null").groupBy(F.col("id").alias("class")).agg(F.sum("links").alias("links"))
    groups = components(found.where("other is not null")).withColumnRenamed("id", "class")
    known = classes.join(links, "class", "left").join(groups, "class", "left")
    known = stored(known.withColumn("component", F.coalesce("component", "class")), "linked-classes")
    leads = known.groupBy("component").agg(F.min("first").alias("lead"), F.count("*").alias("classes"))
    known = stored(attach(known, stored(leads, "components"), "component", "classes"), "linked-classes")
    own = F.col("row") == F.coalesce("lead.row", "row")
    return attach(rows.select("row", "id", "key"), known.select("key", "copies", "first", "links", "lead", F.col("copies").alias("size")),
                  "key", "size").select(
        "row", "id", F.col("first.id").alias("representative"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        F.when(F.col("lead").isNull(), F.col("id")).otherwise(F.col("lead.id")).alias("component"), own.alias("kept"))
