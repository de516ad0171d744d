"""Personal data in texts: strict formats, and looser candidates that boosted trees judge.

Addresses and numbers of strict format always count. Generators with high
recall propose further, overlapping spans. Boosted trees judge these by format
and context, and a span is added where its score reaches the calibrated
threshold of its kind. The trees learn from made-up personal data in the loose
formats that people use, put into the corpus's own texts, and from numbers that
are surely something else.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: Made-up spans that small corpora give in all, about; larger ones give a few from each document.
LEAST_EXAMPLES = 80_000
#: Scores are compared with thresholds in steps of one over this number.
SCORE_STEPS = 10_000
#: Part of the spans above a threshold that must be personal data, on documents kept apart.
PRECISION = 0.98

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are taken as a whole run each, so long runs are read only once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE_MAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}"
                         r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{2,63}){1,4}")
# The same with plain dots inside names only, so that a sentence may follow.
_TIGHT_MAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}"
                         r"(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?)[\w-]{2,63}){1,4}")
_LOOSE_NUMBER = re.compile(r"(?<!\w)\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?!\w)")
_YEAR = re.compile(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])")

#: Words that announce personal data, by kind, and last those that announce other numbers.
CUES = (("mail", "email", "e-mail", "contact", "courriel", "correo"), ("ip", "host", "server"),
        ("card", "visa", "mastercard", "karte", "carte", "tarjeta"),
        ("call", "tel", "phone", "telephone", "fax", "mobile", "telefon", "téléphone", "teléfono"),
        ("order", "invoice", "item", "isbn", "date", "version", "total", "price", "page", "code"))
_CUE = re.compile("|".join(rf"(\b(?:{'|'.join(words)})\b)" for words in CUES), re.I)

#: Loose formats of each kind, and last those of other things. # is a digit, w a word.
FORMATS = (("w(at)w.com", "w (at) w.org", "w.w (at) w (dot) com", "w [at] w [dot] net", "w@w (dot) com", "w @ w.com"),
           ("1##. 1##. ##. ##",),
           ("####.####.####.####", "####  ####  ####  ####"),
           ("(###) ###-####", "(###) ### ####", "###-###-####", "###.###.####", "### ### ####", "1-###-###-####",
            "1 (###) ###-####", "00## ## #######", "00## ### ### ## ##", "0### ######", "0## #######", "0##-########",
            "0# ## ## ## ##", "0## ### ## ##", "### ### ###", "###-####", "##########", "0##########"),
           ("20##-0#-1#", "1#.0#.20##", "1#-0#-19##", "20##-20##", "19## - 20##", "20##-0#-1# 1#", "# ### ###.##", "## ###.##",
            "#####.##", "### ###.##", "#######", "########", "##########", "############", "################", "20##-#####",
            "978-#-##-######-#", "#.##.###.####", "w @ w. w", "w @ w. w w", "w (at) w. w"))
#: Formats that tell phone numbers from others only behind a cue.
NEED_CUE = frozenset({"###-####", "##########", "0##########"})

_GAP = re.compile(r"(?<=\S)\s")
_WORD = re.compile(r"\b[^\W\d_]{2,20}\b")

#: Start, number of the kind, end (exclusive), in code points.
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Finds of strict format, leftmost and without overlap within each kind."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            found.append((start, 0, end))
        at = text.find("@", end)
    if _has_digit(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _has_digit(text: str) -> bool:
    return any(d in text for d in "0123456789")


def proposals(text: str) -> list[Span]:
    """Loosely formatted spans; a number is proposed once for each kind that it may be."""
    found = []
    if "@" in text or "(at)" in text or "[at]" in text:
        found += sorted({(m.start(), 0, m.end()) for p in (_LOOSE_MAIL, _TIGHT_MAIL) for m in p.finditer(text)})
    if _has_digit(text):
        for m in _LOOSE_NUMBER.finditer(text):
            found += [(m.start(), kind, m.end()) for kind in ((1, 2, 3) if m[0].count(".") == 3 else (2, 3))]
    return found


def cue(text: str, span: Span) -> float:
    """1 when the nearest cue before the span announces its kind, -1 when it announces another, else 0."""
    last = 0
    for m in _CUE.finditer(text[max(0, span[0] - 40):span[0]]):
        last = m.lastindex
    return 0.0 if not last else 1.0 if last == span[1] + 1 else -1.0


def sound(kind: int, inner: str) -> bool:
    """Whether the span can be of its kind, by its digits and groups alone."""
    groups = re.findall(r"[0-9]+", inner)
    digits = "".join(groups)
    if kind == 0:
        return not re.search(r"\.\s|\s\.", inner) and inner[-1].isalpha()
    if kind == 1:
        return len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)
    if kind == 2:
        return 12 <= len(digits) <= 19 and luhn(digits)
    return 7 <= len(digits) <= 15 and (len(groups) > 1 or digits[0] == "0")


def features(text: str, span: Span) -> list[float]:
    """Format of the span and what stands around it."""
    start, kind, end = span
    inner, groups = text[start:end], re.findall(r"[0-9]+", text[start:end])
    sizes = [len(g) for g in groups] or [0]
    beside = lambda c: 0.0 if not c or c.isspace() else 1.0 if not c.isalnum() else 2.0
    return [float(kind == k) for k in range(len(KINDS))] + [
        float(len(inner)), float(sum(sizes)), float(len(groups)), float(max(sizes)), float(sizes[0]), float(sizes[-1]),
        float(inner[0] == "+"), float("(" in inner), float(inner.count(".")), float(inner.count(" ")),
        float(bool(groups) and groups[0][0] == "0"), float(bool(_YEAR.search(inner))), float(sound(kind, inner)),
        beside(text[start - 1:start]), beside(text[end:end + 1]), cue(text, span)]


def made_up(kind: int, layout: str, words: list[str], rng: random.Random) -> str:
    """Text of this layout with random digits and words; card numbers get their check digit."""
    out = re.sub(r"#|\bw\b", lambda m: rng.choice("0123456789" if m[0] == "#" else words), layout)
    if kind == 2:
        out = next(x for x in (out[:-1] + d for d in "0123456789") if luhn(re.sub("[^0-9]", "", x)))
    return out


def examples(text: str, count: int) -> Iterator[tuple[float, list[float]]]:
    """Label and features of spans known to be personal data (1) or not (0).

    The text's own numbers count as something else where neither a cue nor their
    structure speaks for the kind; doubtful ones teach nothing. `count` made-up
    spans stand where the text has strict finds of their kind, or between words.
    """
    rng = random.Random(zlib.crc32(text.encode("utf-8", "replace")))
    strict = strict_spans(text)
    for span in proposals(text):
        if cue(text, span) <= 0 and not sound(span[1], text[span[0]:span[2]]) and all(
                span[2] <= a or span[0] >= b for a, _, b in strict):
            yield 0.0, features(text, span)
    for k in range(count):
        kind = rng.randrange(len(KINDS)) if k % 2 else len(KINDS)
        places = [(a, b) for a, other, b in strict if other == kind]
        if places:
            start, end = rng.choice(places)
            before, after = text[max(0, start - 60):start], text[end:end + 60]
        else:
            gap = _GAP.search(text, rng.randrange(len(text) + 1))
            at = gap.start() if gap else len(text)
            before, after = text[max(0, at - 60):at] + " ", rng.choice(("", ".", ",")) + text[at:at + 60]
        words = _WORD.findall(before + after) or ["name"]
        layout = rng.choice(FORMATS[kind])
        if layout in NEED_CUE and kind < len(KINDS) or rng.random() < 0.3:
            before += rng.choice(CUES[kind]) + rng.choice((" ", ": "))
        inner = made_up(kind, layout, words, rng)
        around, end = before + inner + after, len(before) + len(inner)
        # A span that takes in what follows is wrong too.
        yield from ((float(span == (len(before), kind, end)), features(around, span)) for span in proposals(around)
                    if len(before) <= span[0] < end)


@dataclass
class SpanModel:
    """Weighted trees, each a leaf value or (feature, threshold, left, right). Without trees nothing is added."""

    trees: list[tuple[float, object]]
    #: The least score of an added span, by kind; above 1 nothing of the kind is added.
    thresholds: tuple[float, ...] = (2.0,) * len(KINDS)

    def score(self, x: list[float]) -> float:
        total = 0.0
        for weight, node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if x[node[0]] <= node[1] else node[3]
            total += weight * node
        return 1 / (1 + math.exp(-2 * total))

    def spans(self, text: str) -> list[tuple[Span, bool]]:
        """All spans by start and kind, with whether their format is strict."""
        strict = strict_spans(text)
        taken = list(strict)
        if self.trees:
            scored = [(self.score(features(text, s)), s) for s in proposals(text)]
            for _, (start, kind, end) in sorted((x for x in scored if x[0] >= self.thresholds[x[1][1]]), reverse=True):
                if all(end <= a or start >= b for a, _, b in taken):
                    taken.append((start, kind, end))
        known = set(strict)
        return [(s, s in known) for s in sorted(taken)]


def _tree(node) -> object:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    return (node.split().featureIndex(), node.split().threshold(), _tree(node.leftChild()), _tree(node.rightChild()))


def counted_examples(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The `examples` of all documents: label, apart, x (features) and weight, the number of equal ones.

    Those of a fifth of the documents, by a hash of their ids, are marked as kept apart from training.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    each = max(4, min(100, LEAST_EXAMPLES // max(1, rows.count())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[float, bool, list[float]]] = []
            for apart, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                out += [(label, apart, x) for label, x in examples(text.as_py() or "", each)]
            if out:
                kinds = (pa.float64(), pa.bool_(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(map(list, zip(*out)), kinds)],
                                                 names=["label", "apart", "x"])

    apart = F.coalesce(F.pmod(F.xxhash64("id"), F.lit(5)) == 0, F.lit(False))
    found = rows.select(apart.alias("apart"), "text").mapInArrow(run, "label double, apart boolean, x array<double>")
    return found.groupBy("label", "apart", "x").agg(F.count("*").cast("double").alias("weight"))


def train(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 3) -> SpanModel:
    """Learn trees and thresholds from all documents. Those kept apart set the thresholds.

    Equal examples are learned from once, with their number as weight. Small corpora give more examples a
    document. Without documents nothing is learned.
    """
    seen = stored(counted_examples(documents, id_col, text_col), "span-examples")
    vectors = seen.select("label", "apart", "weight", array_to_vector("x").alias("features"))
    if seen.where("not apart").select("label").distinct().count() < 2:
        return SpanModel([])
    forest = GBTClassifier(maxIter=16, maxDepth=5, stepSize=0.5, seed=seed, weightCol="weight").fit(vectors.where("not apart"))
    kind = F.array_position(F.slice(vector_to_array("features"), 1, len(KINDS)), F.lit(1.0)) - 1
    step = F.floor(vector_to_array("probability")[1] * SCORE_STEPS)
    judged = forest.transform(vectors.where("apart")).groupBy(kind.alias("kind"), step.alias("step"), "label").agg(
        F.sum("weight").alias("weight")).orderBy("kind", "step", "label").toPandas()
    trees = [(float(w), _tree(t._call_java("rootNode"))) for w, t in zip(forest.treeWeights, forest.trees)]
    of_kind = [judged[judged["kind"] == k] for k in range(len(KINDS))]
    return SpanModel(trees, tuple(least_score(x["label"].to_numpy(), x["step"].to_numpy() / SCORE_STEPS, x["weight"].to_numpy())
                                  for x in of_kind))


def least_score(labels: np.ndarray, scores: np.ndarray, weights: np.ndarray | None = None) -> float:
    """The lowest threshold above which enough spans are personal data, or 2 when there is none."""
    order = np.argsort(-scores, kind="stable")
    labels, scores = labels[order], scores[order]
    weights = np.ones(len(labels)) if weights is None else weights[order]
    precision = (labels * weights).cumsum() / weights.cumsum()
    # Equal scores stand or fall together, so only the last of them can set the threshold.
    enough = np.flatnonzero((precision >= PRECISION) & (scores != np.append(scores[1:], -1.0)))
    return float(scores[enough[-1]]) if len(enough) else 2.0


_SPANS = "array<struct<kind:string,start:int,end:int,strict:boolean>>"


def find_spans(documents: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All personal data of every whole text: doc_id and spans, by start and kind.

    Missing texts have none. Rows that share an id are searched each.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b, "strict": strict}
                      for (a, k, b), strict in model.spans(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["doc_id", "spans"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, spans {_SPANS}")


def redacted(text: str, model: SpanModel) -> str:
    """The text with each find replaced by its kind, such as [EMAIL]; overlapping finds become one."""
    out, end = [], 0
    for (start, kind, stop), _ in model.spans(text):
        if start >= end:
            out += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def redact(documents: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Every row with its text redacted; missing texts stay missing, and so do all other columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [None if text is None else redacted(text, model) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)
