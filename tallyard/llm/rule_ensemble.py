"""An interpretable classifier made of a short list of weighted rules.

The path to each node of a shallow random forest is a candidate rule. A logistic regression with a
lasso penalty selects a sparse subset, which is compiled into a single column expression.
See Friedman and Popescu, "Predictive learning via rule ensembles", 2008.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import quoted
from tallyard.workspace import materialize


class Condition(NamedTuple):
    """A threshold test: ``statistic > bound`` if ``above``, otherwise ``statistic <= bound``."""

    statistic: str
    above: bool
    bound: float


type Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of label 1 are ``intercept`` plus the weights of matching rules."""

    intercept: float
    weighted_rules: tuple[tuple[float, Rule], ...] = ()

    @property
    def tested_statistics(self) -> list[str]:
        """The names of the statistics that the rules use."""
        return sorted(
            {
                condition.statistic
                for _, rule in self.weighted_rules
                for condition in rule
            }
        )

    def probability(self, statistics_col: str) -> Column:
        """Compute the probability of label 1 from the struct column named by ``statistics_col``."""
        terms = [
            f"IF({_rule_to_sql(rule, statistics_col)}, {weight!r}D, 0D)"
            for weight, rule in self.weighted_rules
        ]
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.intercept!r}D", *terms]))))

    def to_json(self) -> str:
        """Serialize the model to JSON, for review or for loading with ``from_json``."""
        return json.dumps({"intercept": self.intercept, "rules": self.weighted_rules})

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Deserialize a model written by ``to_json``."""
        model = json.loads(text)
        rules = [
            (weight, tuple(map(Condition._make, rule)))
            for weight, rule in model["rules"]
        ]
        return cls(model["intercept"], tuple(rules))


def fit_rule_ensemble(
    examples: DataFrame,
    n_trees: int = 16,
    max_depth: int = 3,
    l1_penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit on a materialized table of ``statistics`` (a struct of doubles) and ``label`` (0 or 1).

    Unless both classes are present, the result is an intercept-only model that predicts the
    smoothed positive rate, which is 0.5 for empty input.
    """
    [(total, positives)] = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).collect()
    rules = (
        _generate_candidate_rules(examples, n_trees, max_depth)
        if 0 < positives < total
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((positives + 1) / (total - positives + 1)))
    regression = LogisticRegression(
        regParam=l1_penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    lasso = regression.setWeightCol("count").fit(_count_rule_outcomes(examples, rules))
    weighted_rules = zip(lasso.coefficients.toArray().tolist(), rules, strict=True)
    return RuleEnsemble(
        lasso.intercept, tuple(pair for pair in weighted_rules if pair[0])
    )


def _generate_candidate_rules(
    examples: DataFrame, n_trees: int, max_depth: int
) -> list[Rule]:
    feature_names = examples.schema["statistics"].dataType.names
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=128, seed=0
    ).fit(
        examples.select(
            "label", array_to_vector(F.array("statistics.*")).alias("features")
        )
    )
    # PySpark does not expose tree nodes, so read them from the underlying JVM model.
    roots = (tree._java_obj.rootNode() for tree in forest.trees)
    return sorted(
        {
            rule
            for root in roots
            for rule in _extract_path_rules(root, feature_names, ())
        }
    )


def _extract_path_rules(
    node, feature_names: Sequence[str], path: Rule
) -> Iterator[Rule]:
    """Yield the path rule of each descendant of ``node``; tighter bounds replace looser ones."""
    if not node.numDescendants():
        return
    split = node.split()
    for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
        condition = Condition(
            feature_names[split.featureIndex()], above, split.threshold()
        )
        rule = tuple(
            sorted(
                [
                    condition,
                    *(previous for previous in path if previous[:2] != condition[:2]),
                ]
            )
        )
        yield rule
        yield from _extract_path_rules(child, feature_names, rule)


def _rule_to_sql(rule: Rule, statistics_col: str) -> str:
    return " AND ".join(
        f"{quoted(statistics_col)}.{quoted(statistic)} {'>' if above else '<='} {bound!r}D"
        for statistic, above, bound in rule
    )


def _count_rule_outcomes(examples: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the examples for each combination of label and matching rules.

    Few combinations occur, so each lasso iteration reads a small materialized table with a short
    lineage.
    """
    indicators_sql = ", ".join(
        f"DOUBLE({_rule_to_sql(rule, 'statistics')})" for rule in rules
    )
    group_keys = ["label", "holds"]
    counts = (
        examples.selectExpr("label", f"array({indicators_sql}) AS holds")
        .groupBy(*group_keys)
        .count()
    )
    materialized = materialize(
        counts.coalesce(1).sortWithinPartitions(*group_keys), "rule-outcomes"
    )
    return materialized.select(
        "label", "count", array_to_vector(F.col("holds")).alias("features")
    )
