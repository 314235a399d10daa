"""A sparse rule ensemble (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Every path in a forest of shallow trees is a candidate rule. Lasso logistic regression shrinks most weights
to 0, and the remaining rules compile to one column expression, so the model is interpretable and runs as plain SQL.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.sources.scratch import materialize

TREES = 24
TREE_DEPTH = 4
LASSO_PENALTY = 0.004


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions (column, comparison, threshold)."""

    conditions: tuple[tuple[str, str, float], ...] = ()

    def narrowed(self, column: str, comparison: str, threshold: float) -> "Rule":
        """Return a copy with the condition added.

        It replaces any condition with the same column and comparison, since a deeper split implies the earlier one.
        """
        others = (
            condition
            for condition in self.conditions
            if condition[:2] != (column, comparison)
        )
        return Rule(tuple(sorted([*others, (column, comparison, threshold)])))

    def sql(self, prefix: str = "") -> str:
        """Render the rule as a SQL predicate, prepending `prefix` to each column name."""
        return " AND ".join(
            f"{prefix}{name} {comparison} {value!r}D"
            for name, comparison, value in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, prefix: str = "") -> Column:
        """Return the probability of label 1 as a column. A prefix such as `s.` reads the features from a struct."""
        terms = (
            f" + IF({rule.sql(prefix)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-(self.intercept + F.expr("0D" + "".join(terms)))))


def _extract_rules(node, feature_cols: Sequence[str], rule: Rule) -> Iterator[Rule]:
    """Yield the rule for each descendant of a Spark ML tree node. Nodes are only exposed through the JVM API."""
    if node.numDescendants():
        split = node.split()
        column = feature_cols[split.featureIndex()]
        threshold = split.threshold()
        for comparison, child in (("<=", node.leftChild()), (">", node.rightChild())):
            child_rule = rule.narrowed(column, comparison, threshold)
            yield child_rule
            yield from _extract_rules(child, feature_cols, child_rule)


def _count_rule_patterns(examples: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count examples by label and set of matching rules, which leaves far fewer rows to train on."""
    rule_matches = F.expr(f"array({', '.join(rule.sql() for rule in rules)})").alias(
        "holding"
    )
    patterns = materialize(
        examples.groupBy("label", rule_matches).count().orderBy("label", "holding"),
        "rule_patterns",
    )
    return patterns.withColumn(
        "features", array_to_vector(F.col("holding").cast("array<double>"))
    )


def fit_rule_ensemble(
    examples: DataFrame, feature_cols: Sequence[str], penalty: float = LASSO_PENALTY
) -> RuleEnsemble:
    """Fit an ensemble that predicts `label` (0 or 1) from numeric columns of a materialized DataFrame.

    If no tree finds a split, the ensemble has no rules and predicts the positive rate, or 1 for empty input.
    """
    count, positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, count):
        return RuleEnsemble(math.inf if positives == count else -math.inf, {})

    classifier = RandomForestClassifier(
        numTrees=TREES, maxDepth=TREE_DEPTH, maxBins=128, minInstancesPerNode=3, seed=0
    )
    forest = classifier.fit(
        examples.withColumn("features", array_to_vector(F.array(*feature_cols)))
    )
    rules = sorted(
        {
            rule
            for tree in forest.trees
            for rule in _extract_rules(tree._java_obj.rootNode(), feature_cols, Rule())
        }
    )
    if not rules:
        return RuleEnsemble(math.log(positives / (count - positives)), {})

    regression = LogisticRegression(
        elasticNetParam=1.0,
        regParam=penalty,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    lasso = regression.setWeightCol("count").fit(_count_rule_patterns(examples, rules))
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )
