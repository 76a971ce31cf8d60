"""Document quality: a sparse ensemble of rules over text statistics.

Shallow trees grown on labelled documents suggest rules: each root-to-node path
is a conjunction of thresholds over statistics of the text. A logistic
regression with a lasso penalty keeps the few rules that matter, and those are
compiled into one Spark column expression. Scoring a corpus is therefore a plain
projection, without shuffles or Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainly.llm.storage import written

TRAIN_ROWS = 10_000  # bound on the labelled documents that a model is fitted to
Rule = tuple[tuple[str, str, float], ...]  # (statistic, "<=" or ">", threshold), all of which hold


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; shares are between 0 and 1 and zero for an
    empty text."""
    text = F.coalesce(text, F.lit(""))
    words, lines = F.split(text, " "), F.split(text, "\n")
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    matches = lambda pattern: F.regexp_count(text, F.lit(pattern))
    length = F.length(text)
    return {
        "word_length": share(length, F.size(words)),
        # Vocabulary grows as a power of length; the exponent does not depend on it.
        "different_words": share(F.log(1.0 + F.size(F.array_distinct(words))), F.log(1.0 + F.size(words))),
        "repeated_words": share(matches(r"(?<![^ ])([^ ]+) (?=\1(?: |$))"), F.size(words)),
        "different_lines": share(F.size(F.array_distinct(lines)), F.size(lines)),
        "line_length": share(length, F.size(lines)),
        "capitals": share(matches(r"\p{Lu}"), length),
        "symbols": share(matches(r"[^\p{L}\p{N}\s.,]"), length),
        "digits": share(matches(r"[0-9]"), length),
        "sentence_ends": share(matches(r"[.?!](?:\s|$)"), F.size(words)),
    }


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """The paths to all nodes of a tree below its root, from its printed form."""
    path, rules = [], []
    splits = re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", description, re.M)
    for indent, feature, sign, threshold in splits:
        del path[len(indent) - len(splits[0][0]) :]  # one more space per level
        path.append((names[int(feature)], sign, float(threshold)))
        rules.append(tuple(sorted(path)))
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept, on the log-odds scale."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of label 1 as an expression over the statistics."""
        odds = reduce(lambda a, b: a + b, [F.when(holds(r), w).otherwise(0.0) for r, w in self.weights.items()], F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [F.col(n) <= t if sign == "<=" else F.col(n) > t for n, sign, t in rule])


def fit_rules(examples: DataFrame, names: list[str], label: str = "label", trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fits an ensemble to statistics ``names`` and a 0/1 ``label``. With only
    one label present, the score is constant: that label's smoothed share."""
    examples = examples.coalesce(2).cache()  # many short passes over a bounded table
    ones, rows = examples.agg(F.coalesce(F.sum(label), F.lit(0)), F.count(label)).first()
    base = (ones + 0.5) / (rows + 1)
    if not 0 < ones < rows:
        return RuleEnsemble(float(log(base / (1 - base))), {})
    table = VectorAssembler(inputCols=names, outputCol="features").transform(examples)
    forest = RandomForestClassifier(labelCol=label, numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=1).fit(table)
    rules = sorted({r for t in forest.trees for r in tree_rules(t.toDebugString, names)})
    tested = examples.select(label, *[holds(r).cast("double").alias(f"rule{i}") for i, r in enumerate(rules)])
    tested = VectorAssembler(inputCols=tested.columns[1:], outputCol="features").transform(tested).select(label, "features")
    lasso = LogisticRegression(labelCol=label, elasticNetParam=1.0, regParam=penalty, standardization=False).fit(tested.cache())
    return RuleEnsemble(lasso.intercept, {r: float(w) for r, w in zip(rules, lasso.coefficients) if w})


def fit_quality(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> RuleEnsemble:
    """Learns ``labels.quality`` from at most ``train_rows`` labelled documents,
    chosen by a hash of their id. Only statistics of the text are used."""
    chosen = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most train_rows ids
    stats = text_statistics(F.col("text"))
    return fit_rules(written(texts.select("label", *[c.alias(n) for n, c in stats.items()]), "quality-examples"), list(stats))


def with_quality(df: DataFrame, model: RuleEnsemble, text: str = "text", out: str = "score") -> DataFrame:
    """Adds column ``out``, the probability that a text is good. A null text
    counts as empty. Other columns are kept, whatever their names."""
    stats = {f"_stat_{n}": c for n, c in text_statistics(F.col(text)).items()}
    renamed = {tuple((f"_stat_{n}", s, t) for n, s, t in r): w for r, w in model.weights.items()}
    scored = df.withColumns(stats).withColumn(out, RuleEnsemble(model.intercept, renamed).score())
    return scored.drop(*stats)
