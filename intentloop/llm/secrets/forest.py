"""A random forest that separates secrets from false positives, trained in Spark ML, run as SQL."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentloop.llm.secrets.candidates import build_features_sql, sql_let
from intentloop.scratch import materialize
from intentloop.settings import SEED

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """A random forest stored as one SQL expression per tree, over a feature array named `x`."""

    trees: tuple[str, ...]

    @classmethod
    def of(cls, model: RandomForestClassificationModel) -> "Forest":
        """Convert the model's trees to SQL that can score all of a text's candidates in place."""
        nodes = _NODE_PATTERN.finditer(model.toDebugString)
        return cls(tuple(_subtree_to_sql(nodes) for _ in range(model.getNumTrees)))

    def score(self, finding: str) -> str:
        """Build SQL for the fraction of trees that classify a finding as a secret."""
        return sql_let(
            "x",
            build_features_sql(finding),
            f"({' + '.join(self.trees)}) / {len(self.trees)}",
        )


def with_features(findings: DataFrame) -> DataFrame:
    """Add a `features` vector computed from `value`, `before`, `after` and `path`."""
    values = F.expr(build_features_sql("struct(value, before, after, path)"))
    return findings.withColumn("features", array_to_vector(values))


def fit_forest(
    findings: DataFrame,
    n_trees: int = 21,
    max_depth: int = 8,
    max_findings: int = 100_000,
) -> RandomForestClassificationModel:
    """Train on findings with a boolean `is_secret` label, ignoring null labels and null values.

    At most `max_findings` rows are used, sampled and ordered by hash so that the same findings
    produce the same forest on any cluster. Raises ValueError if there are no labelled findings.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    labelled = findings.select(*columns).dropna(subset=["value", "is_secret"])
    sampled = labelled.orderBy(F.xxhash64(*columns)).limit(max_findings)
    examples = with_features(sampled).select(
        "features", F.expr("double(is_secret) AS label")
    )
    if (examples := materialize(examples)).isEmpty():
        raise ValueError("there are no labelled findings to learn from")
    params = {
        "numTrees": n_trees,
        "maxDepth": max_depth,
        "featureSubsetStrategy": "0.5",
    }
    return RandomForestClassifier(**params, minInstancesPerNode=3, seed=SEED).fit(
        examples
    )


def _subtree_to_sql(nodes: Iterator[re.Match]) -> str:
    """Convert the next subtree to SQL, consuming nodes in preorder (parent, left, right)."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction is not None:
        return f"{prediction}D"
    return f"if(x[{feature}] <= {threshold}D, {_subtree_to_sql(nodes)}, {_subtree_to_sql(nodes)})"
