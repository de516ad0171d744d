"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on what the one before it kept.
All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import jobs, language, personal_data, quality_rules, text_links
from fundlens.llm.packing import encode_pieces, pack
from fundlens.llm.storage import stored

SEQUENCE_TOKENS = 4096


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model recognises."""
    return language.accepted(docs, language.train(docs))


def well_written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; those labelled good are the trusted ones."""
    trusted = jobs.read_table(spark, sf_dir, "labels").where("quality = 1")
    ratios = quality_rules.bucket_ratios(docs, trusted)
    return quality_rules.judge(docs, ratios).where("kept").select(docs.columns)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return text_links.without_duplicates(docs).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced by its kind."""
    found = personal_data.redact(docs, personal_data.train(docs))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: every piece of every document with its token ids and its place.

    The ids (little-endian unsigned 32-bit) of the rows with one sequence_id, joined by offset, are that sequence.
    """
    pieces = encode_pieces(docs, jobs.vocabulary_path("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=1)
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    # Packing needs only the lengths. The ids are as large as the corpus and come back by a shuffle.
    places = pack(pieces.drop("ids"), SEQUENCE_TOKENS)
    return places.join(pieces.select("row", "ids").hint("merge"), "row").drop("row")


STAGES = [("language", identified), ("quality rules", well_written), ("near-duplicates", distinct),
          ("personal data", without_personal_data), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written before the next stage reads it."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
