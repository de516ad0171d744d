"""Balanced shards by vector bin packing over bytes, words and rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.storage import stored

#: A group is placed on its own where it holds more than this part of a fair share in any dimension.
LARGE_PART = 1 / 256
#: Smaller groups travel in this many bundles for each shard.
BUNDLES_PER_SHARD = 256
#: Rows numbered by one task.
ROWS_PER_BLOCK = 1_000_000

_DIMENSIONS = ("bytes", "words", "rows")


def place(weights: np.ndarray, shards: int) -> np.ndarray:
    """Put vectors into equal shards, each where its dot product with the free space is highest.

    Large vectors go first. Free space is measured in fair shares; a shard that
    would overflow is taken only when every other one would too.
    """
    total = weights.sum(axis=0)
    parts = weights * shards / np.where(total > 0, total, 1)
    free, out = np.ones((shards, weights.shape[1])), np.zeros(len(weights), dtype=int)
    for item in np.argsort(-parts.max(axis=1), kind="stable"):
        left = free - parts[item]
        fits = left.min(axis=1) >= 0
        if fits.any():
            chosen = int(np.argmax(np.where(fits, free @ parts[item], -np.inf)))
        else:
            chosen = int(np.argmax(left.min(axis=1)))
        out[item] = chosen
        free[chosen] = left[chosen]
    return out


def assign_shards(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents into shards of nearly equal bytes, words and rows, equal texts together.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    and slot, the row's place in its shard from 0. Missing texts have size 1
    and form one group. Only a group too large for one shard is divided. Every
    row gets a place, equal rows and missing ids too; an empty table gives an
    empty one.

    Groups above a fixed part of a share are placed one by one. All others are
    bundled by hash first, so the driver places a number of vectors that
    depends on the number of shards alone.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(documents.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text_col, F.octet_length(text)).alias("group"),
        (F.length(text) - F.length(F.translate(text, " \n", "")) + 1).cast("long").alias("words")), "shard-rows")
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.sum("words").alias("words"),
                                              F.count("*").alias("rows")), "shard-groups")
    total = groups.agg(*(F.coalesce(F.sum(d), F.lit(0)).alias(d) for d in _DIMENSIONS)).first()
    if not total["rows"]:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    share = F.greatest(*(F.col(d) * shards / F.lit(total[d]) for d in _DIMENSIONS))
    # At most 3 / LARGE_PART groups a shard can be this large.
    large = groups.withColumn("share", share).where(F.col("share") > LARGE_PART)
    large = large.withColumn("pieces", F.when(F.col("share") > 1, F.ceil(F.col("share") * 8)).otherwise(1).cast("int"))
    large = stored(large.select("group", "pieces"), "shard-large")

    bundles = shards * BUNDLES_PER_SHARD
    keyed = rows.join(large, "group", "left").withColumn(
        "unit", F.when(F.col("pieces").isNull(), F.struct(
            F.lit(0).cast("long").alias("group"), F.pmod("group", F.lit(bundles)).cast("int").alias("part")))
        .otherwise(F.struct("group", F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), "pieces")
                            .cast("int").alias("part"))))
    keyed = stored(keyed.select("doc_id", "size", "text_crc32", "words", F.col("pieces").isNotNull().alias("large"),
                                "unit.*"), "shard-units")
    unit = ["large", "group", "part"]
    weighed = (keyed.groupBy(unit).agg(F.sum("size").alias("bytes"), F.sum("words").alias("words"),
                                       F.count("*").alias("rows")).orderBy(unit).collect())
    chosen = place(np.array([[r[d] for d in _DIMENSIONS] for r in weighed], float), shards)
    spark = documents.sparkSession
    placed = spark.createDataFrame([(r["large"], r["group"], r["part"], int(s)) for r, s in zip(weighed, chosen)],
                                   "large boolean, group long, part int, shard int")
    sharded = keyed.join(F.broadcast(placed), unit).drop(*unit, "words")
    return number_rows(sharded, total["rows"], shards)


def number_rows(rows: DataFrame, count: int, shards: int, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Number each shard's rows from 0 without gathering a shard in one task.

    Blocks of a shard are numbered apart and shifted by the rows of the blocks before.
    """
    blocks = max(1, -(-count // (shards * rows_per_block)))
    rows = stored(rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks))), "shard-blocks")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
              .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    order = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("row", F.row_number().over(order) - 1).join(starts, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("row")).alias("slot")))
