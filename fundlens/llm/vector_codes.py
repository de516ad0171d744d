"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are trained in whole numbers, so results do not depend on how
rows are dealt out. After the first round most entries stay where they are. A
part whose entry did not move is compared only with the entries that did, on
the distance stored for it; all other parts are compared with every entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.storage import stored

SCALE = 1024
#: Distances between larger components would not fit into 64 bits.
MOST_SIZE = 32_768


def nearest(x: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray, gap: np.ndarray) -> None:
    """Update the code and squared distance of every row of x in place; the lower of equally near entries wins.

    `moved` marks the entries that changed since code and gap were right.
    """
    stale = moved[code]
    for rows, entries in ((np.flatnonzero(stale), np.arange(len(book))), (np.flatnonzero(~stale), np.flatnonzero(moved))):
        if not len(rows) or not len(entries):
            continue
        apart = _distances(x[rows], book[entries])
        best = apart.argmin(axis=1)
        found, least = entries[best], apart[np.arange(len(rows)), best]
        if entries.size == len(book):
            take = np.ones(len(rows), bool)
        else:
            take = (least < gap[rows]) | ((least == gap[rows]) & (found < code[rows]))
        code[rows[take]], gap[rows[take]] = found[take], least[take]


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    top = int(max(np.abs(x).max(), np.abs(entries).max()))
    exact = np.float64 if 4 * top * top * x.shape[1] < 1 << 53 else np.int64
    x, entries = x.astype(exact), entries.astype(exact)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)).astype(np.int64)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id_col: str = "vec_id",
             vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Train codebooks on all vectors and encode them.

    Components are multiplied by 1024 and rounded down. The codebooks start as
    the parts of the vectors with the smallest ids. Returns (id, label, codes,
    error), where error is the squared distance between the vector and its
    entries, and the codebooks as an array by part, entry and position. Vectors
    are left out when they are null, hold a component that is null, not finite
    or larger than 32,768, or have another length than the first one. Rows that
    share an id are encoded each.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) <= MOST_SIZE))
    rows = vectors.where(whole).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))
    first = [r["vector"] for r in rows.orderBy("id", "vector").limit(entries).collect()]
    width = len(first[0]) if first else parts
    if width % parts or not width:
        raise ValueError(f"vectors of {width} components do not fall into {parts} equal parts")
    rows = rows.where(F.size("vector") == width)
    books = np.array([v for v in first if len(v) == width], np.int64).reshape(-1, parts, width // parts).swapaxes(0, 1)
    moved = np.ones(books.shape[:2], bool)
    state = rows.select("*", F.array_repeat(F.lit(0), parts).alias("codes"),
                        F.array_repeat(F.lit(0).cast("long"), parts).alias("gaps"))
    for k in range(rounds + 1):
        state = stored(_assigned(state, books, moved), "vector-codes")
        if k == rounds:
            break
        before, books = books, _means(state, books)
        moved = (books != before).any(axis=2)
        if not moved.any():
            break
    error = F.aggregate("gaps", F.lit(0).cast("long"), lambda a, b: a + b)
    return state.select("id", "label", "codes", error.alias("error")), books


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, codes, gaps = (_matrix(batch[c]) for c in ("vector", "codes", "gaps"))
            for p in range(parts):
                nearest(vectors[:, p * width:(p + 1) * width], books[p], moved[p], codes[:, p], gaps[:, p])
            as_lists = lambda m, kind: pa.ListArray.from_arrays(np.arange(0, m.size + 1, parts, dtype=np.int32),
                                                                pa.array(m.ravel(), kind))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], batch["vector"], as_lists(codes, pa.int32()),
                                              as_lists(gaps, pa.int64())], names=["id", "label", "vector", "codes", "gaps"])

    return state.mapInArrow(run, state.schema)


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, codes = _matrix(batch["vector"]), _matrix(batch["codes"])
            for p in range(parts):
                np.add.at(sums[p], codes[:, p], vectors[:, p * width:(p + 1) * width])
                counts[p] += np.bincount(codes[:, p], minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                                         names=["part", "entry", "count", "sums"])

    partial = state.select("vector", "codes").mapInArrow(run, "part long, entry long, count long, sums array<long>")
    totals = partial.groupBy("part", "entry").agg(F.sum("count"), *[F.sum(F.col("sums")[i]) for i in range(width)])
    moved = books.copy()
    for part, entry, count, *sums in totals.collect():
        moved[part, entry] = [s // count for s in sums]
    return moved


def decode(codes: list[int], books: np.ndarray) -> np.ndarray:
    """The vector that a row of codes stands for."""
    return np.concatenate([book[code] for book, code in zip(books, codes)]) / SCALE
