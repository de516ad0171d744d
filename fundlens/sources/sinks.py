"""Writers for reports, itemsets, cohorts, listings and typed tables.

Each writer publishes a new version folder under the target path and returns
it; readers take the newest version. Earlier output is superseded, not deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.sources.files import new_version

# Text timestamps keep microseconds and the UTC offset, so a listing read back is unchanged.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _csv(writer_or_reader):
    """CSV options that keep text exactly: no trimming, microsecond timestamps."""
    return (writer_or_reader.option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").option("timestampFormat", TIMESTAMP_FORMAT))


def write_report(df: DataFrame, path: str, order_by: Sequence[str], header: bool = False,
                 date_columns: Sequence[str] = ()) -> str:
    """Sorted CSV, written by many tasks; decimal money keeps its two places."""
    out = new_version(path)
    cols = [F.date_format(c, "yyyyMMdd").alias(c) if c in date_columns else F.col(c) for c in df.columns]
    _csv(df.select(*cols).orderBy(*order_by).write).csv(out, header=header)
    return out


def read_csv_output(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Read a CSV written by these sinks with its declared schema."""
    return _csv(spark.read).csv(path, schema=schema, header=header)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """A typed Parquet table, optionally partitioned.

    Rows of a partition are brought together first, large ones in several tasks, so that few files are written.
    """
    out = new_version(path)
    writer = df.write
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.parquet(out)
    return out


def itemset_lines(itemsets: DataFrame) -> DataFrame:
    """One text line per itemset: the frequency, a tab, then the items separated by tabs."""
    return itemsets.select(F.concat_ws("\t", F.col("freq").cast("string"),
                                       F.array_join("items", "\t")).alias("value"))


def write_itemsets(itemsets: DataFrame, path: str) -> str:
    out = new_version(path)
    itemset_lines(itemsets).write.text(out)
    return out


def write_cohorts(cohorts: DataFrame, path: str) -> str:
    """One folder of visit ids per disease name."""
    out = new_version(path)
    cohorts.select("disease_name", "visit_id").write.partitionBy("disease_name").csv(out)
    return out


def write_listing(df: DataFrame, path: str, order_by: Sequence[str], date_columns: Sequence[str] = (),
                  header: bool = True) -> str:
    """One sorted CSV file, with dates printed as ``yyyyMMdd``.

    The review tools expect one file, so a single task sorts and writes it.
    """
    cols = [F.date_format(c, "yyyyMMdd").alias(c) if c in date_columns else F.col(c) for c in df.columns]
    out = new_version(path)
    _csv(df.select(*cols).repartition(1).sortWithinPartitions(*order_by).write).csv(out, header=header)
    return out


def read_listing(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read a listing written by ``write_listing`` with its declared schema."""
    return read_csv_output(spark, path, schema, header)


def read_itemsets(spark: SparkSession, path: str) -> DataFrame:
    """Itemsets back from their text lines."""
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(F.slice(parts, 2, F.size(parts) - 1).alias("items"),
                                        parts[0].cast("bigint").alias("freq"))
