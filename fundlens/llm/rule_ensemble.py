"""Quality scores from a sparse ensemble of rules over text statistics.

Shallow trees suggest conjunctions such as "many symbols and short words". A
lasso logistic regression keeps the few that matter and weighs them, and the
result is a Spark column over the statistics.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.storage import stored


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts and shares that tell prose from boilerplate; a missing text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    words = F.split(text, " ")
    lines = F.split(text, "\n")
    return {
        "log_chars": F.log1p(F.length(text).cast("double")),
        "symbols": share("[#*$%&|<>]"),
        "capitals": share("[A-Z]"),
        "digits": share("[0-9]"),
        "stops": share("[.,;:]"),
        "shouts": share("[!?]"),
        "spaces": share("[ \\n]"),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "log_line_chars": F.log1p(chars / F.size(lines)),
    }


#: A rule: for each statistic an open lower and a closed upper bound.
Rule = tuple[tuple[str, float, float], ...]


@dataclass
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The probability of the label 1, from the statistics' columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    out = F.lit(True)
    for name, low, high in rule:
        if low > -math.inf:
            out = out & (F.col(name) > low)
        if high < math.inf:
            out = out & (F.col(name) <= high)
    return out


def tree_rules(node, names: list[str], bounds: dict[str, tuple[float, float]] | None = None) -> set[Rule]:
    """The path to every node below the given one, as one interval for each statistic on it."""
    bounds = bounds or {}
    rules = {tuple((n, *bounds[n]) for n in sorted(bounds))} if bounds else set()
    if node.subtreeDepth() == 0:
        return rules
    name, at = names[node.split().featureIndex()], node.split().threshold()
    low, high = bounds.get(name, (-math.inf, math.inf))
    return (rules | tree_rules(node.leftChild(), names, {**bounds, name: (low, min(high, at))})
            | tree_rules(node.rightChild(), names, {**bounds, name: (max(low, at), high)}))


def fit_rules(rows: DataFrame, names: list[str], label_col: str, trees: int = 12, depth: int = 3,
              penalty: float = 5e-4, seed: int = 5) -> RuleEnsemble:
    """Learn rules from rows that hold the statistics and a label of 0 or 1.

    Rows without a label are left out. With labels of one kind only, the score
    is constant; with none it is one half.
    """
    rows = rows.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("double").alias("label"), *names)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        certain = math.log(2 * sum(counts.values()) + 1)
        return RuleEnsemble(certain if 1.0 in counts else -certain, {})
    vectors = rows.select("*", array_to_vector(F.array(*names)).alias("features"))
    forest = GBTClassifier(maxIter=trees, maxDepth=depth, subsamplingRate=0.7, seed=seed).fit(vectors)
    rules = sorted(set().union(*(tree_rules(t._call_java("rootNode"), names) for t in forest.trees)))
    marked = rows.select("label", array_to_vector(F.array(*(holds(r).cast("double") for r in rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(marked)
    return RuleEnsemble(float(lasso.intercept), {r: float(w) for r, w in zip(rules, lasso.coefficients) if w})


def score_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """Score every whole text by rules learned from the labelled documents: doc_id and score (0 to 1).

    `labels` has the ids under the same name. Labels without a document teach nothing.
    A document that several rows label counts once for each. Rows that share an id are scored each.
    """
    statistics = text_statistics(F.col(text_col))
    rows = stored(documents.select(F.col(id_col).alias("doc_id"), *(c.alias(n) for n, c in statistics.items())),
                  "text-statistics")
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
    training = stored(rows.join(known, "doc_id"), "labelled-statistics")
    rules = fit_rules(training, list(statistics), "label")
    return rows.select("doc_id", rules.score().alias("score"))
