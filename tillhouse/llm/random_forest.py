"""A random forest trained with MLlib and evaluated with built-in functions, so it also works in array expressions."""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arrays import let

_NODE = "struct<feature: int, threshold: double, below: int, above: int, vote: double>"

# Matches a split or leaf node in MLlib's debug string, which lists each tree in preorder.
_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def _parse_tree(
    root_match: re.Match, matches: Iterator[re.Match], nodes: list[dict]
) -> int:
    """Append a subtree to ``nodes`` and return the index of its root. Leaf nodes point to themselves."""
    feature, threshold, vote = root_match.groups(0)
    index = len(nodes)
    node = {
        "feature": int(feature),
        "threshold": float(threshold),
        "below": index,
        "above": index,
        "vote": float(vote),
    }
    nodes.append(node)
    if root_match[1]:
        node["below"] = _parse_tree(next(matches), matches, nodes)
        node["above"] = _parse_tree(next(matches), matches, nodes)
    return index


@dataclass(frozen=True)
class RandomForest:
    """A binary classifier that stores the nodes of all its trees in one flat list."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def fit(cls, train_df: DataFrame, num_trees: int, max_depth: int) -> "RandomForest":
        """Train on the columns ``features`` (an array of doubles) and ``label`` (0 or 1)."""
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=1
        )
        model = classifier.fit(
            train_df.select(
                array_to_vector(train_df.features).alias("features"), "label"
            )
        )
        matches = _TREE_NODE_PATTERN.finditer(model.toDebugString)
        nodes = []
        return cls(
            nodes,
            [_parse_tree(root_match, matches, nodes) for root_match in matches],
            max_depth,
        )

    def vote_share(self, features: Column) -> Column:
        """Return the fraction of trees that predict label 1."""
        nodes = F.from_json(F.lit(json.dumps(self.nodes)), f"array<{_NODE}>")

        def predict_tree(values: Column, root: Column) -> Column:
            def get_child_index(node: Column) -> Column:
                return F.when(
                    values[node.feature] <= node.threshold, node.below
                ).otherwise(node.above)

            return let(
                nodes,
                lambda nodes: F.aggregate(
                    F.lit([0] * self.depth),
                    nodes[root],
                    lambda node, _: nodes[get_child_index(node)],
                ),
            ).vote

        def count_votes(values: Column) -> Column:
            return F.aggregate(
                F.lit(self.roots),
                F.lit(0.0),
                lambda acc, root: acc + predict_tree(values, root),
            )

        return let(features, count_votes) / len(self.roots)
