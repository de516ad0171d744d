"""Near-duplicate documents by the Jaccard similarity of their word groups.

Equal texts form classes, and only one document of each class is compared.
Candidates share a band of their MinHash signatures. Their signatures are then
compared a few values at a time, and a pair is dropped as soon as it has hardly
a chance left to reach the threshold. What remains is verified on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.links import compare_cells, components, equal_rows, grouped
from fundlens.llm.storage import stored

WORDS = 5
VALUES = 128
#: Values of a band. With 25 bands, a pair of similarity 0.8 shares none once in 20,000 pairs.
BAND = 5
STEP = 16
#: A pair is dropped when its chance to reach the threshold falls below this.
TOLERANCE = 1e-4

_MIX = np.random.default_rng(11).integers(1, 1 << 62, (2, VALUES), dtype=np.uint64) | np.uint64(1)


def word_groups(text: str) -> np.ndarray:
    """Hashes of the distinct groups of five words in a lower-cased text; shorter texts are one group."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter((digest(w) for w in words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(words))):
        out = (out ^ hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(groups: np.ndarray) -> np.ndarray:
    """MinHash values; two texts agree in each with the probability of their similarity."""
    least = np.full(VALUES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(groups), 2048):
        mixed = groups[at:at + 2048, None] * _MIX[0] + _MIX[1]
        least = np.minimum(least, (mixed >> np.uint64(32)).astype(np.uint32).min(axis=0))
    return least


def needed_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """For each number of compared values, the fewest matches that keep a pair.

    With every similarity equally likely beforehand, m matches in n values
    leave a chance of P(Binomial(n + 1, threshold) <= m) to reach the threshold.
    """
    out = [0]
    for n in range(1, VALUES + 1):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, signatures, bands = [], [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            groups = word_groups(text)
            if len(groups):
                values = signature(groups)
                keys.append(hashlib.md5(" ".join(text.lower().split()).encode()).digest())
                signatures.append(values.tobytes())
                bands.append([xxhash.xxh3_64_intdigest(bytes([k]) + values[k * BAND:(k + 1) * BAND].tobytes()) - (1 << 63)
                              for k in range(VALUES // BAND)])
            else:
                keys.append(None)
                signatures.append(None)
                bands.append(None)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(keys, pa.binary()), pa.array(
            signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], names=["row", "id", "key", "signature", "bands"])


def link_documents(documents: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Link all documents whose sets of five-word groups have at least this Jaccard similarity.

    Words are separated by white space and compared in lower case. Returns id,
    representative (the smallest id with the same words), n_links (other
    documents linked directly, copies included), component (the smallest id
    reachable by links, itself included) and kept, which holds for one row of
    each component. Missing texts and texts without words link with nothing,
    stand alone and have no representative. Every row counts as a document of
    its own, also where ids repeat or are missing. The documents are read twice
    and must come in the same order each time, as stored tables do.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return _link(texts.withColumn("row", F.monotonically_increasing_id()), threshold).drop("row")


def _link(texts: DataFrame, threshold: float) -> DataFrame:
    """The links of rows with row (a number that stays the same), id and text."""
    rows = stored(texts.select("row", "text", "id").mapInArrow(
        _describe, "row long, id long, key binary, signature binary, bands array<long>"), "signatures")
    classes = equal_rows(rows)
    compared = classes.select(F.col("first.row").alias("row"), F.col("class").alias("id"), "copies")
    described = rows.select("row", "signature", "bands").join(compared, "row")

    candidates = _candidates(stored(described, "distinct-signatures"), needed_matches(threshold))
    groups = components(candidates)
    groups = groups.unionByName(groups.select(F.col("component").alias("id"), "component").distinct())
    # Texts move once, and only those of possible near-duplicates go on. The list
    # of these grows with the corpus, so it is never broadcast.
    wanted = groups.join(compared, "id")
    cells = (texts.select("row", "text").join(wanted.hint("merge"), "row")
             .select(F.col("component").alias("cell"), "id", "copies", F.lit(False).alias("guest"), "text"))

    def similar(table: pa.Table, left: np.ndarray, right: np.ndarray) -> Iterator[tuple]:
        yield from exact_pairs([word_groups(t) for t in table["text"].to_pylist()], left, right, threshold)

    return grouped(rows, classes, compare_cells(stored(cells, "text-cells"), similar))


def _candidates(rows: DataFrame, needed: list[int]) -> DataFrame:
    """Edges (id, other) that join all pairs which share a band and survive the comparison of signatures."""
    bands = rows.select("id", F.explode("bands").alias("cell"))
    shared = bands.groupBy("cell").count().where("count > 1").select("cell")
    meeting = stored(bands.join(shared, "cell"), "shared-bands")
    cells = meeting.join(rows.select("id", "signature"), "id").select(
        "cell", "id", F.lit(1).cast("long").alias("copies"), F.lit(False).alias("guest"), "signature")

    def similar(table: pa.Table, left: np.ndarray, right: np.ndarray) -> Iterator[tuple]:
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, VALUES)
        for at in range(0, len(left), 128):
            i = np.repeat(left[at:at + 128], len(right))
            j = np.tile(right, len(left[at:at + 128]))
            matches = np.zeros(len(i), int)
            for seen in range(0, VALUES, STEP):
                matches += (values[i, seen:seen + STEP] == values[j, seen:seen + STEP]).sum(axis=1)
                alive = matches >= needed[seen + STEP]
                i, j, matches = i[alive], j[alive], matches[alive]
            yield i, j

    return compare_cells(cells, similar).where("other is not null").select("id", "other")


def exact_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple]:
    """All pairs of these sets that reach the threshold, from the full intersections."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(left), len(right)), np.float32)
    # Values that only one set has meet nowhere. The others are counted some columns at a time.
    dense = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    owner, column = owner[keep], dense[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[a:b], column[a:b] - first] = 1
        common += present[left] @ present[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - common
    i, j = np.nonzero(common >= threshold * union - 1e-6)
    yield left[i], right[j]


def without_duplicates(documents: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, the one of the smallest id, with all its columns.

    Documents without words stay. Where ids repeat or are missing, still one row of each group stays.
    As for `link_documents`, the documents must come in the same order each time.
    """
    numbered = documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    texts = numbered.select("row", F.col("document")[id_col].cast("long").alias("id"), F.col("document")[text_col].alias("text"))
    # The dropped rows grow with the corpus, so they are never broadcast.
    dropped = _link(texts, threshold).where("not kept").select("row")
    return numbered.join(dropped.hint("merge"), "row", "left_anti").select("document.*")
