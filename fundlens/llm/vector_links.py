"""Near-duplicate vectors by an exact metric range join.

Vectors belong to the cell of their nearest pivot. Two vectors within the range
may lie on both sides of a border, so a vector is also sent to every cell whose
border is near enough. Cells are then compared independently. The more vectors a
label has, the more pivots it gets, and they are sent only to the tasks that deal
out its vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.joins import attach
from fundlens.llm.links import compare_cells, equal_rows, grouped
from fundlens.llm.storage import stored

#: Labels with more vectors are cut into cells: twice as many cells for four times the vectors.
CELL_ROWS = 512
#: Vectors of one label that are dealt out together.
PART_ROWS = 50_000


def _prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors in double precision; rows that link with nothing get none."""
    for batch in batches:
        units, keys = [], []
        for label, values in zip(batch.column(1), batch.column(2).to_pylist()):
            vector = np.array([np.nan if v is None else v for v in values or ()], float)
            length = np.linalg.norm(vector) if len(vector) and np.isfinite(vector).all() else 0.0
            if label.is_valid and 0 < length < np.inf:
                unit = (vector / length).tobytes()
                units.append(unit)
                keys.append(hashlib.md5(f"{label}:".encode() + vector.tobytes()).digest())
            else:
                units.append(None)
                keys.append(None)
        yield pa.RecordBatch.from_arrays([batch.column(3), batch.column(0), batch.column(1), pa.array(keys, pa.binary()),
                                          pa.array(units, pa.binary())], names=["row", "id", "label", "key", "unit"])


def link_vectors(vectors: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Link all vectors of one label and length whose cosine is at least `least_cosine`.

    Returns id, n_links (other vectors linked directly), component (the
    smallest id reachable by links, itself included) and kept, which holds for
    one row of each component. Vectors without a label, missing, empty or zero
    ones, and those with a missing or non-finite component link with nothing
    and stand alone. Every row counts as a vector of its own, also where ids
    repeat or are missing.
    """
    wanted = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                            F.col(vector_col).cast("array<double>").alias("vector"))
    rows = stored(wanted.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _prepare, "row long, id long, label string, key binary, unit binary"), "unit-vectors")
    classes = equal_rows(rows)
    one_each = classes.select(F.col("first.row").alias("row"), F.col("class").alias("id"), "copies")
    group = F.struct("label", F.octet_length("unit").alias("size")).alias("group")
    distinct = stored(rows.drop("id").join(one_each, "row").select("id", "copies", group, "unit"), "distinct-vectors")
    dealt = stored(_into_cells(distinct, float(np.sqrt(max(0.0, 2 - 2 * least_cosine))) + 1e-9), "vector-cells")

    def similar(table: pa.Table, left: np.ndarray, right: np.ndarray) -> Iterator[tuple]:
        units = np.array([np.frombuffer(u) for u in table["unit"].to_pylist()])
        i, j = np.nonzero(units[left] @ units[right].T >= least_cosine)
        yield left[i], right[j]

    return grouped(rows, classes, compare_cells(dealt, similar)).drop("row")


def _into_cells(vectors: DataFrame, reach: float) -> DataFrame:
    """Send each vector to its own cell and, as a guest, to those earlier cells that may hold one within reach."""
    sizes = vectors.groupBy("group").agg(F.count("*").alias("n"))
    sizes = stored(sizes.select("group", "n", F.ceil(F.sqrt(F.col("n") / CELL_ROWS)).cast("int").alias("pivots"),
                                F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts")), "vector-groups")
    known = attach(vectors, sizes.withColumn("size", F.col("n")), "group", "size")
    # The pivots are those of a small part of the vectors that come first by hash.
    order = F.xxhash64("id")
    drawn = known.where(F.pmod(order, F.lit(1 << 20)) * F.col("n") < (8 * F.col("pivots") + 64) * F.lit(1 << 20))
    place = F.row_number().over(Window.partitionBy("group").orderBy(order, "id"))
    pivots = drawn.withColumn("place", place).where("place <= pivots").select(
        "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "place", "id", "copies", "unit")
    members = known.select("group", F.pmod(order, F.col("parts")).cast("int").alias("part"), F.lit(None).cast("int").alias("place"),
                           "id", "copies", "unit")
    rows = pivots.unionByName(members).select(F.xxhash64("group").alias("label"), "*").drop("group")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, pivots, apart = None, [], None
        for batch in batches:
            keys = np.array([batch["label"].to_numpy(), batch["part"].to_numpy()])
            is_pivot = batch["place"].is_valid().to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0) | (is_pivot[1:] != is_pivot[:-1])) + 1
            for start, end in zip([0, *changes], [*changes, batch.num_rows]):
                if start == end:
                    continue
                run, found = batch.slice(start, end - start), tuple(keys[:, start])
                units = np.array([np.frombuffer(u) for u in run["unit"].to_pylist()])
                if found != key:
                    key, pivots = found, []
                if is_pivot[start]:
                    pivots, apart = [*pivots, *units], None
                    continue
                if apart is None:
                    middle = np.array(pivots)
                    apart = np.sqrt(np.maximum(2 - 2 * middle @ middle.T, 0))
                home, (guest, near) = nearest(units, middle, apart, reach)
                source = np.concatenate([np.arange(len(units)), guest])
                cell = np.concatenate([home, near])
                taken = run.take(pa.array(source))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_cell(key[0], c) for c in cell.tolist()], pa.int64()), taken["id"], taken["copies"],
                     pa.array(np.arange(len(source)) >= len(units)), taken["unit"]], names=["cell", "id", "copies", "guest", "unit"])

    block = ["label", "part"]
    return rows.repartition(*block).sortWithinPartitions(*block, F.asc_nulls_last("place")).mapInArrow(
        deal, "cell long, id long, copies long, guest boolean, unit binary")


def _cell(label: int, place: int) -> int:
    return int.from_bytes(hashlib.md5(f"{place}:{label}".encode()).digest()[:8], "little", signed=True)


def nearest(units: np.ndarray, pivots: np.ndarray, apart: np.ndarray, reach: float) -> tuple[np.ndarray, tuple]:
    """Each unit vector's cell, and pairs of a vector and an earlier cell that may hold one within reach.

    With distances a to the other pivot, b to the own one and c between both,
    the border lies (a² - b²) / 2c away, by the triangle inequality at least
    (a - b) / 2. Of two cells only the first compares their common pairs.
    """
    squares = 2 - 2 * units @ pivots.T
    home = squares.argmin(axis=1)
    own = squares[np.arange(len(units)), home][:, None]
    near = (squares - own) / (2 * np.maximum(apart[home], 1e-12)) <= reach
    return home, np.nonzero(near & (np.arange(len(pivots)) < home[:, None]))
