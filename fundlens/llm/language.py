"""Language identification with averaged subword embeddings.

A text is the mean of the embeddings of its hashed character groups, and a
linear softmax turns it into language probabilities. Both are learned by
stochastic gradient descent, and probabilities are calibrated on documents kept
apart from training. A text is rejected when its character groups are much rarer
in all learned languages than those of the calibration documents, however many
languages there are to choose from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.tokens import segments

UNDETERMINED = "und"
BUCKETS = 1 << 15
DIMENSIONS = 16
#: Documents of each language that the model learns from, about.
SAMPLE_PER_LANGUAGE = 500
#: Texts are rejected when they are less familiar than usual by more than so many standard deviations.
MOST_DEVIATIONS = 6.0
#: Each letter stands in about so many groups, so the groups of a text tell less than as many independent ones.
GROUPS_PER_LETTER = 7

_LETTER = regex.compile(r"\p{L}")
# ASCII characters other than letters separate words; bytes above 127 belong to letters of other scripts.
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: str) -> np.ndarray:
    """Buckets of all groups of three and four bytes in the lower-cased words of a text."""
    words = b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split())
    x = np.frombuffer(b" " + words + b"  ", np.uint8).astype(np.uint32)
    three = x[:-3] | x[1:-2] << 8 | x[2:-1] << 16
    four = three | x[3:] << 24
    mixed = np.concatenate([three * np.uint32(0x9E3779B1), four * np.uint32(0x85EBCA77)])
    return (mixed >> np.uint32(17)).astype(np.int32)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Log-odds that each bucket adds: embeddings times output weights.
    table: np.ndarray
    temperature: float
    #: How familiar each bucket is: log of its share in the language where it is most frequent, over an even share.
    familiar: np.ndarray
    #: Median familiarity of clean texts, its variance between texts, and that between the buckets of a text.
    usual: tuple[float, float, float] | None = None

    def strange(self, familiarity: float, n: int) -> bool:
        """Whether a text with this mean over `n` buckets is in none of the languages. Short texts may deviate more."""
        if self.usual is None:
            return False
        middle, between, within = self.usual
        return middle - familiarity > MOST_DEVIATIONS * (between + GROUPS_PER_LETTER * within / n) ** 0.5

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether the text is rejected."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0, True
        total, familiarity, n = np.zeros(len(self.languages)), 0.0, 0
        for part in segments(text):
            buckets = subwords(part)
            total += self.table[buckets].sum(axis=0)
            familiarity += float(self.familiar[buckets].sum())
            n += len(buckets)
        p = softmax(total / n / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), self.strange(familiarity / n, n)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 4, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Learn from about `per_language` documents of each language, chosen by a hash of their ids.

    Rows without text or label teach nothing. Without any labelled row the
    model knows no language and rejects every text.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    rows = rows.where(F.col("text").isNotNull() & F.col("label").isNotNull())
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().orderBy("label").collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), 1.0, np.zeros(BUCKETS))
    rates = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, per_language / n)))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1e6 < F.element_at(rates, F.col("label")))

    def histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, buckets, parts, sizes = [], [], [], []
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                count = sum(np.bincount(subwords(s), minlength=BUCKETS) for s in segments(text.as_py()))
                found = np.flatnonzero(count)
                labels.append(label)
                buckets.append(found.astype(np.int32))
                parts.append((count[found] / count.sum()).astype(np.float32))
                sizes.append(int(count.sum()))
            yield pa.RecordBatch.from_pydict({"label": pa.array(labels, pa.string()), "buckets": pa.array(
                buckets, pa.list_(pa.int32())), "parts": pa.array(parts, pa.list_(pa.float32())),
                "size": pa.array(sizes, pa.int64())})

    sample = chosen.select("text", "label").mapInArrow(
        histograms, "label string, buckets array<int>, parts array<float>, size long").toArrow()
    languages = list(counts)
    labels = [languages.index(x) for x in sample["label"].to_pylist()]
    texts = [(np.asarray(b.values), np.asarray(p.values)) for b, p in zip(sample["buckets"], sample["parts"])]
    order = np.random.default_rng(seed).permutation(len(texts))
    kept_apart, used = order[:len(order) // 5], order[len(order) // 5:]
    table = descend([texts[i] for i in used], [labels[i] for i in used], len(languages), epochs, rate, seed)
    familiar = familiarities([texts[i] for i in used], [labels[i] for i in used], len(languages))
    return calibrated(languages, table, familiar, [texts[i] for i in kept_apart],
                      np.array([labels[i] for i in kept_apart], int), sample["size"].to_numpy()[kept_apart])


def familiarities(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], languages: int) -> np.ndarray:
    """For each bucket, the log of its largest share in any language over an even share."""
    shares = np.zeros((languages, BUCKETS))
    for (buckets, parts), label in zip(texts, labels):
        shares[label, buckets] += parts
    shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-12)
    # The addend stands for groups that no text has.
    return np.log(shares.max(axis=0) * BUCKETS + 0.01)


def descend(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], languages: int, epochs: int, rate: float,
            seed: int) -> np.ndarray:
    """Stochastic gradient descent over (buckets, parts) of single texts; the step falls to zero."""
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights = np.zeros((DIMENSIONS, languages), np.float32)
    steps, done = epochs * len(texts), 0
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            buckets, parts = texts[i]
            step = rate * (1 - done / steps)
            mean = parts @ embeddings[buckets]
            error = softmax(mean @ weights)
            error[labels[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            # Rare buckets have small parts of a text; the factor lets them learn as fast as the text is long.
            embeddings[buckets] -= step * len(buckets) * parts[:, None] * back / max(1.0, len(buckets) ** 0.5)
            done += 1
    return embeddings @ weights


def calibrated(languages: list[str], table: np.ndarray, familiar: np.ndarray,
               texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, sizes: np.ndarray) -> LanguageModel:
    """Choose the temperature of least loss, and measure how familiar clean texts usually are.

    Medians and quartiles do so, so a few texts with a wrong label change little.
    """
    if not len(texts):
        return LanguageModel(languages, table, 1.0, familiar)
    logits = np.array([parts @ table[buckets] for buckets, parts in texts])
    rows = np.arange(len(labels))
    loss = lambda t: -np.log(softmax(logits / t)[rows, labels] + 1e-12).mean()
    temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    means = np.array([parts @ familiar[buckets] for buckets, parts in texts])
    within = np.array([parts @ familiar[buckets] ** 2 for buckets, parts in texts]) - means ** 2
    long = means[sizes >= np.median(sizes)]
    between = ((np.quantile(long, 0.75) - np.quantile(long, 0.25)) / 1.35) ** 2
    usual = (float(np.median(means)), float(between), float(np.median(within)))
    return LanguageModel(languages, table, float(temperature), familiar, usual)


def identify(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score (0 to 1) and rejected.

    Texts that are missing or have no letter are `und` with score 0 and rejected.
    Rows that share an id are judged each by their own text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            columns = [pa.array([f[k] for f in found], kind) for k, kind in
                       enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             names=["doc_id", "lang_pred", "score", "rejected"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def accepted(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows whose text is not rejected, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            yield batch.filter(pa.array([not model.predict(text.as_py())[2] for text in texts], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
