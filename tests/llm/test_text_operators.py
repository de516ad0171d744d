"""The text operators on small made-up documents, against plain Python versions of what they compute."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlens.llm import (language, links, packing, personal_data, quality_rules, rule_ensemble, sharding, text_links,
                          token_files, unigram, vector_links)
from fundlens.llm.tokens import WordEncoder, read_vocabulary

SCHEMA = "doc_id long, text string, lang string, id long, key string, part int, bucket string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, texts, langs=None):
    """Documents with columns whose names the operators use inside."""
    rows = [(i, t, langs[i] if langs else None, -i, "k", 7, "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, exact and near copies, and odd ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(60, 300))) for _ in range(60)]
    near = [p.replace(p.split()[30], "changed", 1) for p in prose[:10]] * 2
    odd = [None, "", "   ", "\n", "one", "one two\tthree", "x" * 5000, "a\n \nb  c \t d's ΑΣ. 中文。 é́! 😀 ▁",
           "<|endoftext|> again", "one <|endoftext|><|startoftext|>\n two<|endoftext|>", "<|endoftext| >", "same line\nsame line\n\nsame line \n", "a b c " * 3000]
    return prose + near + odd + ["one", None]


def test_words_encode_as_in_their_text(texts):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer = Tokenizer.from_str(read_vocabulary(vocabulary(name)))
        encoder = WordEncoder(read_vocabulary(vocabulary(name)), kept_words=50)
        for text in filter(None, texts):
            want = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            assert encoder.encode(text) == want


def test_token_files_give_back_every_document(spark, texts, tmp_path):
    path = f"file://{tmp_path}/corpus"
    token_files.write_token_files(frame(spark, texts).repartition(5), path, vocabulary("byte_bpe_50k.json"), 2)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    encoder, start = WordEncoder(read_vocabulary(vocabulary("byte_bpe_50k.json"))), 0
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        assert row["ids"] == encoder.encode(text or "") + b"\2\0\0\0"
        assert (row["start"], row["n_tokens"]) == (start, len(row["ids"]) // 4)
        start += row["n_tokens"]


def test_packing_places_every_piece_once(spark, texts):
    pieces = packing.encode_pieces(frame(spark, texts), vocabulary("word_bpe_49k.json"), 512, 1)
    rows = packing.pack(pieces.drop("ids"), 512, block_items=100).collect()
    assert sorted((r["doc_id"], r["piece"], r["length"]) for r in rows) == sorted(
        tuple(r) for r in pieces.select("doc_id", "piece", "length").collect())
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 512
    # Two blocks may each leave one more sequence open than best fit over all pieces at once.
    lengths = sorted((r["length"] for r in rows), reverse=True)
    assert len(sequences) <= len(packing.best_fit(lengths, list(range(len(lengths))), 512)) + 2


def test_crossover_keeps_each_item_once():
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(200)]
    a = packing.best_fit(lengths, list(range(200)), 100)
    b = packing.best_fit(lengths, list(range(199, -1, -1)), 100)
    child = packing.crossover(lengths, a, b, 100, rng)
    assert sorted(i for members in child for i in members) == list(range(200))
    assert all(sum(lengths[i] for i in members) <= 100 for members in child)


def test_search_beats_best_fit_on_hard_lengths():
    """Lengths that fill a sequence by threes: best fit needs a fifth more sequences than there must be."""
    rng = random.Random(7)
    alone = found = 0
    for seed in range(8):
        lengths = []
        for _ in range(20):
            a = rng.randint(380, 490)
            b = rng.randint(250, (1000 - a) // 2)
            lengths += [a, b, 1000 - a - b]
        rng.shuffle(lengths)
        alone += len(packing.best_fit(lengths, sorted(range(60), key=lambda i: -lengths[i]), 1000))
        packed = packing.evolve(lengths, 1000, [], seed)
        assert sorted(i for members in packed for i in members) == list(range(60))
        assert all(sum(lengths[i] for i in members) <= 1000 for members in packed)
        found += len(packed)
    assert 160 <= found <= alone - 4


def test_packing_search_goes_on_while_it_improves():
    """Lengths that fill 160 sequences by threes; a search of a few generations needs 185."""
    rng = random.Random(7)
    found = 0
    for seed in range(8):
        lengths = []
        for _ in range(20):
            a = rng.randint(380, 490)
            b = rng.randint(250, (1000 - a) // 2)
            lengths += [a, b, 1000 - a - b]
        rng.shuffle(lengths)
        found += len(packing.evolve(lengths, 1000, [], seed))
    assert 160 <= found <= 172


def test_personal_data_is_learned_from_every_document(spark):
    """Equal made-up texts give equal examples, so each example counts once for every document."""
    n = 21_000
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("Order 1234 5678 of item 20 000").alias("text"))
    weights = personal_data.counted_examples(docs).groupBy("label", "x").agg(F.sum("weight").alias("n")).collect()
    assert weights and all(r["n"] % n == 0 for r in weights)


def test_shards_are_even_and_hold_equal_texts_together(spark):
    rng = random.Random(2)
    texts = ["hot text"] * 900 + ["copy me " * 3] * 20 + ["w " * rng.randint(1, 60) + str(i) for i in range(2000)]
    rows = sharding.assign_shards(frame(spark, texts), 4).toPandas()
    by = rows.groupby("shard").agg(size=("size", "sum"), rows=("slot", "size"), last=("slot", "max"))
    assert len(rows) == len(texts) and len(by) == 4
    assert (by["last"] + 1 == by["rows"]).all() and not rows.duplicated(["shard", "slot"]).any()
    assert by["size"].max() < 1.02 * by["size"].min() and by["rows"].max() < 1.05 * by["rows"].min()
    assert rows[rows["doc_id"].between(900, 919)]["shard"].nunique() == 1


def test_quality_counts_match_plain_python(spark, texts):
    word = re.compile("[^\x20\x09-\x0D]+")
    for row in quality_rules.judge(frame(spark, texts), [0.0] * quality_rules.BUCKETS).collect():
        text = row["text"] or ""
        words = word.findall(text)
        windows = collections.Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if word.search(line)]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_dup_lines"] == len(lines) - len(set(lines)) and row["n_repeat_words"] == len(repeated)
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert row["kept"] == (len(words) >= 50 and 100 * len(repeated) <= 50 * len(words))


def test_unlikely_words_are_rejected(spark):
    rng = random.Random(3)
    good, bad = (["".join(rng.choices(letters, k=4)) for _ in range(50)] for letters in ("abcdef", "uvwxyz"))
    docs = frame(spark, [" ".join(rng.choices(bad if i % 10 == 0 else good, k=300)) for i in range(300)])
    trusted = docs.where("doc_id % 10 in (1, 2, 3)").select("doc_id")
    judged = quality_rules.judge(docs, quality_rules.bucket_ratios(docs, trusted)).where("not base_failed").collect()
    assert judged and all(r["kept"] == (r["doc_id"] % 10 != 0) for r in judged)


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    parts = {"aa": ["the", "ing", "wh", "sh", "oo"], "bb": ["sch", "ung", "ü", "ei", "tz"], "cc": ["ción", "ll", "ez", "ue"]}
    langs = [rng.choice("abc") * 2 for _ in range(600)]
    texts = [" ".join("".join(rng.choices(parts[k], k=3)) for _ in range(40)) for k in langs]
    docs = frame(spark, texts + [None, "", "123 !?", "Das"], langs + ["aa", None, None, None])
    model = language.train(docs.where("doc_id % 4 <> 2"))
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    held_out = [i for i in range(600) if i % 4 == 2]
    assert np.mean([found[i]["lang_pred"] == langs[i] for i in held_out]) > 0.98
    assert all((found[i]["lang_pred"], found[i]["score"], found[i]["rejected"]) == ("und", 0.0, True) for i in (600, 601, 602))
    assert found[603]["lang_pred"] in parts
    assert language.accepted(docs, model).where("doc_id in (600, 601, 602)").count() == 0


@pytest.mark.parametrize("known", ["a", "ab", "abc"])
def test_unlearned_languages_and_noise_are_rejected(spark, known):
    rng = random.Random(7)
    parts = {"a": ["the", "ing", "wh", "sh", "oo"], "b": ["sch", "ung", "ü", "ei", "tz"], "c": ["ción", "ll", "ez", "ue"]}
    prose = lambda k: " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(40))
    langs = [rng.choice(known) for _ in range(300)]
    model = language.train(frame(spark, [prose(k) for k in langs], langs))
    # Clean texts stay, also those in several languages.
    clean = [prose(rng.choice(known)) for _ in range(50)] + [" ".join(prose(k) for k in known)]
    noise = " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(30))
    others = ["Nel mezzo del cammin di nostra vita mi ritrovai per una selva oscura", "Все люди рождаются свободными и равными",
              "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan", "人人生而自由 在尊严和权利上一律平等", noise]
    assert not any(model.predict(text)[2] for text in clean)
    assert all(model.predict(text)[2] for text in others + [prose(k) for k in parts if k not in known])


def test_rules_learn_a_conjunction(spark):
    rng = random.Random(6)
    texts = [("#%& " if i % 3 == 0 else "word ") * rng.randint(20, 200) for i in range(300)] + [None, ""]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(0, 300, 2)] + [(301, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in rule_ensemble.score_quality(docs, labels).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == (i % 3 != 0) for i in range(1, 300, 2))
    assert {r["score"] for r in rule_ensemble.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def reachable(n, pairs):
    """Links of each row and the smallest row it reaches, by plain search."""
    beside = collections.defaultdict(set)
    for i, j in pairs:
        beside[i].add(j)
        beside[j].add(i)
    least = {}
    for i in range(n):
        queue = [] if i in least else [i]
        while queue:
            at = queue.pop()
            if at not in least:
                least[at] = i
                queue += beside[at]
    return {i: (len(beside[i]), least[i]) for i in range(n)}


def test_near_duplicate_texts_match_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    found = text_links.link_documents(frame(spark, texts)).collect()
    assert {r["id"]: (r["n_links"], r["component"]) for r in found} == reachable(len(texts), pairs)
    kept = text_links.without_duplicates(frame(spark, texts))
    assert kept.count() == len({r["component"] for r in found}) and set(kept.columns) == set(SCHEMA.replace(",", "").split()[::2])


def test_repeated_and_missing_ids_keep_their_links(spark):
    rng = random.Random(12)
    a, b, c = (" ".join("".join(rng.choices("abcdef", k=5)) for _ in range(100)) for _ in range(3))
    near = a.rsplit(" ", 1)[0]
    rows = [(5, a), (5, b), (5, near), (None, a), (None, c), (None, c), (3, b), (5, None), (7, "")]
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in rows], "doc_id long, text string, row string, first int")
    found = sorted(((r["id"], r["n_links"], r["component"], r["kept"]) for r in text_links.link_documents(docs).collect()), key=str)
    assert sorted((i, n, k) for i, n, k, _ in found if i is not None) == [(3, 1, 3), (5, 0, 5), (5, 1, 3), (5, 2, 5), (5, 2, 5), (7, 0, 7)]
    assert sorted((n, str(k)) for i, n, k, _ in found if i is None) == [(1, "None"), (1, "None"), (2, "5")]
    kept = text_links.without_duplicates(docs).select("doc_id", "text").collect()
    assert len(kept) == 5 == sum(k for *_, k in found) and {r["text"] for r in kept} - {a, near} == {b, c, None, ""}

    vectors = [(1, [1.0, 0.0], 1), (1, [0.999, 0.01], 1), (1, [0.0, 1.0], 1), (None, [1.0, 0.001], 1), (2, [0.0, 2.0], 1)]
    links_of = vector_links.link_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int"))
    assert sorted(((r["id"], r["n_links"], r["component"]) for r in links_of.collect()), key=str) == [
        (1, 1, 1), (1, 2, 1), (1, 2, 1), (2, 1, 1), (None, 2, 1)]


def test_near_duplicate_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL_ROWS", 40)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 6))
    rows = [(i, (centres[rng.integers(30)] + rng.normal(size=6) * rng.choice([0.05, 0.2])).tolist(), int(i % 3 == 0))
            for i in range(600)]
    rows += [(600 + i, rows[0][1], 1) for i in range(5)]
    rows += [(605, None, 1), (606, [0.0] * 6, 1), (607, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (608, [float("nan")] * 6, 1),
             (609, rows[0][1], None), (610, [], 1), (611, [1.0], 1)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:605]}
    pairs = [(i, j) for i in units for j in range(i) if rows[i][2] == rows[j][2] and units[i] @ units[j] >= 0.98]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["id"]: (r["n_links"], r["component"]) for r in vector_links.link_vectors(vectors).collect()}
    assert found == reachable(len(rows), pairs)


def test_large_cells_are_compared_in_blocks(spark):
    rows = spark.range(300).selectExpr("id div 150 as cell", "id", "1L as copies", "false as guest")

    def similar(table, left, right):
        ids = table["id"].to_numpy()
        i, j = np.nonzero(ids[left][:, None] % 7 == ids[right][None, :] % 7)
        yield left[i], right[j]

    found = links.compare_cells(rows, similar, block_rows=20)
    counted = {r["id"]: r["n"] for r in found.groupBy("id").agg(F.sum("links").alias("n")).collect()}
    assert counted == {i: sum(j % 7 == i % 7 for j in range(i // 150 * 150, i // 150 * 150 + 150)) - 1 for i in range(300)}
    groups = links.components(found.where("other is not null")).collect()
    assert {r["component"] for r in groups} == {*range(7), *range(150, 157)}


def test_strict_formats_match_their_patterns():
    # All made up.
    cases = ["a@b@c.de x@y.z.", "..@a.b", "@@a@b.c", "é@a.b x.y@a-b.c-d.e", "1.2.3.4.5.6.7.8 999.1.1.1 10.0.0.300",
             "+1 (555) 555-5555+49 30 1234567 +12", "4111 1111 1111 1111- 4111111111111112", "1" * 6000, "a" * 50_000 + "@"]
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return (kind == 0 or kind == 1 and all(int(p) <= 255 for p in found.split("."))
                or kind == 2 and 12 <= len(digits) <= 19 and personal_data.luhn(digits) or kind == 3 and 9 <= len(digits) <= 15)

    for text in cases[:-2]:
        want = [(m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid(k, m[0])]
        assert personal_data.strict_spans(text) == sorted(want)
    assert personal_data.strict_spans(cases[-1]) == personal_data.strict_spans(cases[-2]) == []


def test_personal_data_is_redacted(spark):
    # Made-up people.
    lines = [f"call +1 (555) 555-{i:04d} or mail p{i}@mail.example.com, order {i * 7919 + 10_000_000} of 2020" for i in range(300)]
    docs = frame(spark, lines + [None, "", "nothing here"])
    model = personal_data.train(docs)
    found = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, model).collect()}
    assert all("[PHONE]" in found[i] and "[EMAIL]" in found[i] and "555" not in found[i] for i in range(300))
    assert (found[300], found[301], found[302]) == (None, "", "nothing here")


def test_loose_phones_and_mails_are_redacted(spark):
    # Made-up people; hardly any number or address has the strict format.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(200)]
    prose = lambda: " ".join(rng.choices(words, k=12))
    digits = lambda n: "".join(rng.choices("123456789", k=n))
    phones = [lambda: f"({digits(3)}) 555-{digits(4)}", lambda: f"{digits(3)}-555-{digits(4)}", lambda: f"phone 555{digits(7)}"]
    mails = [f"{w} (at) {v} (dot) com" for w, v in zip(words, words[1:])]
    lines = [f"{prose()} {phones[i % 3]()} {prose()} {mails[i % 150]}. Then {prose()}, order {digits(8)} of 2015-03-12, {digits(9)}77"
             for i in range(400)]
    docs = frame(spark, lines)
    found = [r["text"] for r in personal_data.redact(docs, personal_data.train(docs)).collect()]
    assert np.mean(["[PHONE]" in t and "555" not in t for t in found]) > 0.95
    assert np.mean(["[EMAIL]. Then" in t and "(at)" not in t for t in found]) > 0.95
    assert np.mean([t.endswith(line[line.index(", order"):]) for t, line in zip(found, lines)]) > 0.95


def test_unigram_search_finds_the_best_segmentation():
    rng = random.Random(9)
    keys = {"".join(rng.choices(" ab", k=1) + rng.choices("ab", k=rng.randint(0, 3))).encode() for _ in range(25)}
    pieces = {k: (i, -rng.uniform(1, 9)) for i, k in enumerate(sorted(keys | {b" ", b"a", b"b"}))}
    codec = unigram.UnigramCodec(pieces, list(range(100, 356)))

    def best(text):
        scores = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            scores[end] = max(scores[s] + pieces[text[s:end]][1] for s in range(end) if text[s:end] in pieces)
        return scores[-1]

    score = {i: s for i, s in pieces.values()}
    for text in ["".join(rng.choices("ab ", k=rng.randint(1, 30))) for _ in range(200)]:
        ids = codec.encode([text])[0]
        assert codec.decode(ids) == text
        assert sum(score[i] for i in np.frombuffer(ids, "<u4")) == pytest.approx(best(f" {text}".encode()))


def test_long_words_have_the_pieces_of_a_single_search(monkeypatch):
    monkeypatch.setattr(unigram, "LONG_WINDOW", 40)
    rng = random.Random(10)
    codec = unigram.load_codec(vocabulary("piece_bpe_32k.model"))
    for word in [" " + "".join(rng.choices(["the", "ing", "é", "中", "q", "0", "😀", "an"], k=300)) for _ in range(30)]:
        assert codec._search_long(word.encode()) == codec._search([word.encode()])[0]
    # Where the same pieces fit in any order, the order may differ.
    for word in (" " * 500, "a" * 700):
        found = [sorted(np.frombuffer(ids, "<u4")) for ids in (codec._search_long(word.encode()), codec._search([word.encode()])[0])]
        assert found[0] == found[1] and codec.decode(codec.encode([word])[0]) == word


def test_pieces_decode_to_the_same_text(spark, texts):
    model = vocabulary("piece_bpe_32k.model")
    docs = frame(spark, texts)
    found = {r["doc_id"]: r["text"] for r in unigram.decode_texts(unigram.encode_texts(docs, model), model).collect()}
    assert found == {i: t or "" for i, t in enumerate(texts)}


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = frame(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = vocabulary("piece_bpe_32k.model")
    path = f"file://{tmp_path}/none"
    token_files.write_token_files(docs, path, vocabulary("byte_bpe_50k.json"), 2)
    pieces = packing.encode_pieces(docs, vocabulary("word_bpe_49k.json"), 512, 1)
    results = [token_files.read_token_files(spark, path), packing.pack(pieces, 512), sharding.assign_shards(docs, 4),
               language.identify(docs, language.train(docs)), rule_ensemble.score_quality(docs, labels),
               quality_rules.judge(docs, quality_rules.bucket_ratios(docs, labels)), text_links.link_documents(docs),
               vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
               personal_data.find_spans(docs, personal_data.train(docs)), unigram.encode_texts(docs, model)]
    assert [r.count() for r in results] == [0] * len(results)
