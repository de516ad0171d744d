"""The corpus pipeline from raw documents to sequences."""

from __future__ import annotations

import collections
import os
import sys

import numpy as np
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_the_columns_and_only_remove_rows(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "test")
        assert docs.columns == columns and 0 < docs.count() <= rows, name
        rows = docs.count()
    packed = corpus_pipeline.packed(spark, docs, odd_dir).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {r["doc_id"]: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    sequences, texts = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(packed, key=lambda r: (r["offset"], r["piece"])):
        assert r["offset"] == len(sequences[r["sequence_id"]])
        sequences[r["sequence_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert max(map(len, sequences.values())) <= corpus_pipeline.SEQUENCE_TOKENS
    for r in sorted(packed, key=lambda r: r["piece"]):
        texts[r["doc_id"]] += sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
    assert texts == want
