"""Corpora as flat token files that training jobs map into memory.

A corpus is a folder with a Parquet table `manifest` and three files per part:

- `<part>.tokens`: the ids of all documents of the part, one after another, as
  little-endian unsigned integers of 16 or 32 bits;
- `<part>.offsets`: one more 64-bit integer than the part has documents, where
  document i holds the tokens from offset i up to offset i + 1;
- `<part>.documents`: the documents' ids as 64-bit integers, the smallest one
  standing for a missing id.

Parts follow each other in ascending document id. The manifest gives each
part's tokens and documents and how many of both precede it, so any document's
place in the corpus follows from its part alone.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.tokens import largest_id, read_vocabulary, word_encoder

NO_ID = np.iinfo(np.int64).min
_PARTS = "part string, first_id long, documents long, tokens long, width int"
_READ_BYTES = 8 << 20


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode whole texts, close each document with `end_id` and write the corpus to a new folder.

    The folder must be one that all executors share. Missing texts count as
    empty and leave the end id alone; an empty table gives a corpus without
    parts. Only `id_col` and `text_col` are read. Repeated ids keep all their
    rows. Ids take 16 bits where the whole vocabulary fits into them, else 32.
    Returns the manifest.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    width = 2 if max(largest_id(vocabulary), end_id) < 1 << 16 else 4
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        store, folder = fs.FileSystem.from_uri(path)
        # A task that runs twice leaves two parts, and only the one that it reported counts.
        part, offsets, ids = uuid.uuid4().hex, [0], []
        with store.open_output_stream(posixpath.join(folder, f"{part}.tokens")) as out:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    tokens = np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4")
                    out.write(tokens.astype(f"<u{width}").tobytes())
                    offsets.append(offsets[-1] + len(tokens))
                    ids.append(NO_ID if doc_id is None else doc_id)
        if not ids:
            return
        for name, values in (("offsets", np.array(offsets, "<u8")), ("documents", np.array(ids, "<i8"))):
            with store.open_output_stream(posixpath.join(folder, f"{part}.{name}")) as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "first_id": pa.array([ids[0]], pa.int64()),
                                          "documents": pa.array([len(ids)], pa.int64()),
                                          "tokens": pa.array([offsets[-1]], pa.int64()),
                                          "width": pa.array([width], pa.int32())})

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, _PARTS)
    spark = documents.sparkSession
    # The parts are written by this one action; what follows reads only its small result.
    parts.write.parquet(posixpath.join(path, "parts"))
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    manifest = (spark.read.schema(_PARTS).parquet(posixpath.join(path, "parts"))
                .withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
                .withColumn("first_document", F.coalesce(F.sum("documents").over(before), F.lit(0))))
    manifest.write.parquet(posixpath.join(path, "manifest"))
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(_PARTS + ", first_token long, first_document long")
            .parquet(posixpath.join(path, "manifest")))


def map_file(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file as an array: mapped where it lies on a mounted disk, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a corpus: doc_id, start (tokens of all documents before it), n_tokens and ids.

    `ids` holds little-endian unsigned 32-bit integers, whatever the files' width.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for part in (row for batch in batches for row in batch.to_pylist()):
            name = posixpath.join(folder, part["part"])
            tokens = map_file(store, f"{name}.tokens", f"<u{part['width']}")
            offsets = map_file(store, f"{name}.offsets", "<u8").astype(np.int64)
            ids = map_file(store, f"{name}.documents", "<i8")
            first = 0
            while first < len(ids):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _READ_BYTES // 4)) - 1)
                last = min(last, len(ids))
                bounds = offsets[first:last + 1]
                texts = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids[first:last], mask=ids[first:last] == NO_ID),
                    "start": pa.array(part["first_token"] + bounds[:-1]),
                    "n_tokens": pa.array(np.diff(bounds)), "ids": pa.array(texts, pa.binary())})
                first = last

    manifest = read_manifest(spark, path).select("part", "width", "first_token")
    return (manifest.repartition(max(1, manifest.count()), "part")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
