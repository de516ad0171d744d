"""The text jobs over a folder of tables, with production settings."""

from __future__ import annotations

import hashlib
import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import (language, personal_data, quality_rules, rule_ensemble, text_links, unigram, url_rules,
                          vector_codes, vector_links)
from fundlens.llm.joins import attach
from fundlens.llm.packing import encode_pieces, pack
from fundlens.llm.sharding import assign_shards
from fundlens.llm.storage import new_folder, stored
from fundlens.llm.token_files import read_token_files, write_token_files

#: Hosts and folders that editors have judged. The longest rule that fits a URL decides.
HOST_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
              ("com/de/", "block")]


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(sf_dir, f"{name}.parquet"))


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold.

    Columns: doc_id, start, n_tokens, ids_crc32.
    """
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), path, vocabulary_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece with its place.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    pieces = encode_pieces(read_table(spark, sf_dir, "documents"), vocabulary_path("word_bpe_49k.json"), 4096, end_id=1)
    packed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 4096)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size.

    Columns: doc_id, size, text_crc32, law, shard, slot, grown_shard. The law
    `bytes` says what is balanced; a layout balanced by size does not grow by
    single shards, so grown_shard is empty.
    """
    placed = assign_shards(read_table(spark, sf_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all documents, from which nothing is learned."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document.

    Columns: doc_id, held_out, lang_pred, score, rejected.
    """
    documents = read_table(spark, sf_dir, "documents")
    model = language.train(documents.where(~held_out()))
    found = language.identify(documents, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely reviewers would call each document good.

    Columns: doc_id, held_out, score, predicted (1 from a score of 0.7).
    """
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    scored = rule_ensemble.score_quality(read_table(spark, sf_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, ratio.
    The trusted documents are those labelled good.
    """
    documents = read_table(spark, sf_dir, "documents")
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1")
    judged = quality_rules.judge(documents, quality_rules.bucket_ratios(documents, trusted))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "ratio")


def duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label, one row per vector.

    Columns: vec_id, n_links, component_id, kept (the one vector that stays of each group).
    """
    found = vector_links.link_vectors(read_table(spark, sf_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents encoded as unigram pieces and decoded again.

    Columns: doc_id, n_tokens, ids_crc32, text_crc32 (of the decoded text).
    """
    model = vocabulary_path("piece_bpe_32k.model")
    decoded = unigram.decode_texts(unigram.encode_texts(read_table(spark, sf_dir, "documents"), model), model)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"), F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate documents, one row per document.

    Columns: doc_id, class_id (the first document with the same words), n_links,
    component_id, kept (the one document that stays of each group).
    """
    found = text_links.link_documents(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.coalesce("representative", "id").alias("class_id"), "n_links",
                        F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document.

    Columns: doc_id, n_email, n_ip, n_card, n_phone (finds of strict format),
    base_sha256 (their digest) and spans (all finds as kind:start:end).
    """
    documents = read_table(spark, sf_dir, "documents")
    found = personal_data.find_spans(documents, personal_data.train(documents))
    strict = F.filter("spans", lambda s: s["strict"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(strict).cast("binary"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def vector_code_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings as four one-byte codes each.

    Columns: vec_id, code (hex), error (squared distance to what the code stands for), label_error (its sum over
    the vectors of the same label), codebooks_sha256 (of the codebooks that decode them).
    """
    codes, books = vector_codes.compress(read_table(spark, sf_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    # Rows without a label form a group of their own, so the label is wrapped into a key that is never null.
    codes = codes.withColumn("group", F.struct("label"))
    errors = stored(codes.groupBy("group").agg(F.sum("error").alias("label_error"), F.count("*").alias("rows")), "label-errors")
    hexed = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return attach(codes, errors, "group", "rows").select(
        F.col("id").alias("vec_id"), hexed.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages may be used, by their URLs alone.

    Columns: page_id, host, path, rule (the host rule that decided, or null), verdict (allow or block).
    The path of a page ends in the number of the document it shows, whose labels say whether the page is bad.
    """
    pages = read_table(spark, sf_dir, "pages")
    number = F.regexp_extract(url_rules.url_path(F.col("url")), r"/([0-9]{1,18})(?:\.html)?/?$", 1)
    shown = pages.select("url", number.try_cast("long").alias("doc_id")).where("doc_id is not null")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    rules = url_rules.mine_rules(shown.join(labels, "doc_id"))
    judged = url_rules.judge_urls(pages.select("page_id", "url"), rules, HOST_RULES)
    return judged.select("page.page_id", "host", "path", "rule", "verdict")
