"""Sparse rule ensembles: a classifier that ends up as one readable column expression.

Shallow trees over a few numbers propose rules, each path from a root to a node being
a conjunction of thresholds. A logistic model with an L1 penalty keeps the few that matter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

STEP = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")
Rule = tuple[tuple[str, str, float], ...]


def holds(rule: Rule) -> Column:
    out = F.lit(True)
    for name, sign, bound in rule:
        out &= (F.col(name) <= bound) if sign == "<=" else (F.col(name) > bound)
    return out


@dataclass
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Chance of label 1, from the columns the model was trained on."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(forest, features: list[str]) -> list[Rule]:
    """Every path from a root to a node below it."""
    found: dict[Rule, None] = {}
    for tree in forest.trees:
        path: list[tuple[int, str, str, float]] = []
        for line in tree.toDebugString.split("\n"):
            if step := STEP.match(line):
                depth = len(step[1])
                path = [p for p in path if p[0] < depth] + [(depth, features[int(step[3])], step[4], float(step[5]))]
                found[tuple(sorted(p[1:] for p in path))] = None
    return list(found)


def train_rules(rows: DataFrame, features: list[str], label: str = "label", trees: int = 20, depth: int = 3,
                penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Fit on rows with numeric ``features`` and a 0/1 ``label``.

    With one label only, every row gets a score near it; without rows, one half.
    """
    counts = {int(r[0]): r[1] for r in rows.groupBy(label).count().collect()}
    if len(counts) < 2:
        return RuleEnsemble({0: -5.0, 1: 5.0}.get(next(iter(counts), -1), 0.0), {})
    table = VectorAssembler(inputCols=features, outputCol="__features").transform(rows.withColumn("__label", F.col(label).cast("double")))
    forest = RandomForestClassifier(featuresCol="__features", labelCol="__label", numTrees=trees, maxDepth=depth, seed=seed,
                                    featureSubsetStrategy="onethird").fit(table)
    rules = tree_rules(forest, features)
    if not rules:
        rules = [((features[0], "<=", 0.0),)]
    flags = rows.select(F.col(label).cast("double").alias("__label"), *[holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    flags = VectorAssembler(inputCols=flags.columns[1:], outputCol="__features").transform(flags).select("__label", "__features").persist()
    model = LogisticRegression(featuresCol="__features", labelCol="__label", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(flags)
    flags.unpersist()
    return RuleEnsemble(float(model.intercept), {r: float(w) for r, w in zip(rules, model.coefficients) if w})
