"""The text jobs over a folder of tables, against plain versions of the columns they return."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundlens.llm import jobs


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def encoded(name, texts, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in texts.items()}


def crc_of(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r["doc_id"]: r["text"] for r in jobs.read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()}


def test_shards_know_their_texts(spark, odd_dir, texts):
    rows = jobs.document_shards(spark, odd_dir).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_token_files_hold_the_tokenizer_s_ids(spark, odd_dir, texts):
    start, want = 0, []
    for i, ids in sorted(encoded("byte_bpe_50k.json", texts, 2).items()):
        want.append((i, start, len(ids), crc_of(ids)))
        start += len(ids)
    assert sorted(map(tuple, jobs.token_file_index(spark, odd_dir).collect())) == want


def test_sequences_hold_the_tokenizer_s_ids(spark, odd_dir, texts):
    want = {(i, k, 4096 * k): crc_of(ids[at:at + 4096]) for i, ids in encoded("word_bpe_49k.json", texts, 1).items()
            for k, at in enumerate(range(0, len(ids), 4096))}
    rows = jobs.packed_sequences(spark, odd_dir).collect()
    assert {(r["doc_id"], r["piece"], r["start"]): r["ids_crc32"] for r in rows} == want and len(rows) == len(want)


def test_nothing_is_learned_from_held_out_documents(spark, odd_dir, texts):
    languages = {r["doc_id"]: r for r in jobs.document_languages(spark, odd_dir).collect()}
    scores = {r["doc_id"]: r for r in jobs.quality_scores(spark, odd_dir).collect()}
    assert languages.keys() == scores.keys() == texts.keys()
    assert all(languages[i]["held_out"] == scores[i]["held_out"] == held_out(i) for i in texts)
    assert all((r["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", texts[i] or "")) for i, r in languages.items())
    assert all(r["predicted"] == (r["score"] >= 0.7) and 0 <= r["score"] <= 1 for r in scores.values())


def test_strict_finds_have_their_digest(spark, odd_dir):
    for r in jobs.personal_data_spans(spark, odd_dir).collect():
        spans = r["spans"].split(",") if r["spans"] else []
        counts = collections.Counter(s.split(":")[0] for s in spans)
        assert all(counts[kind] >= r[f"n_{kind}"] for kind in ("email", "ip", "card", "phone"))
        if len(spans) == sum(r[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")):
            assert r["base_sha256"] == hashlib.sha256(r["spans"].encode()).hexdigest()


def test_vector_codes_sum_their_errors_by_label(spark, odd_dir):
    labels = {r["vec_id"]: r["label"] for r in jobs.read_table(spark, odd_dir, "embeddings").collect()}
    rows = jobs.vector_code_table(spark, odd_dir).collect()
    errors = collections.Counter()
    for r in rows:
        errors[labels[r["vec_id"]]] += r["error"]
    assert len(rows) > 400 and {r["vec_id"]: r["label_error"] for r in rows} == {r["vec_id"]: errors[labels[r["vec_id"]]] for r in rows}
    assert all(re.fullmatch("[0-9a-f]{8}", r["code"]) for r in rows) and len({r["codebooks_sha256"] for r in rows}) == 1


def test_pages_follow_the_longest_host_rule(spark, odd_dir):
    urls = {r["page_id"]: r["url"] or "" for r in jobs.read_table(spark, odd_dir, "pages").collect()}
    for r in jobs.page_verdicts(spark, odd_dir).collect():
        found = re.search(r"://([^/?#]*)([^?#]*)", urls[r["page_id"]])
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fitting = [(len(rule), rule, verdict) for rule, verdict in jobs.HOST_RULES
                   if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
        assert (r["host"], r["path"]) == (host, path)
        if fitting:
            assert (r["rule"], r["verdict"]) == max(fitting)[1:]
        else:
            assert r["rule"] is None and r["verdict"] in ("allow", "block")
