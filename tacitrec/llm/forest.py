"""A random forest trained with Spark ML and compiled to a single SQL expression for inference.

The expression can also be applied to array elements, so candidates can be scored without exploding the array.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col

from tacitrec.core.scratch import create_scratch_dir


@dataclass(frozen=True)
class SplitNode:
    """An internal tree node. Each child is another split or a leaf, stored as its fraction of positive examples."""

    feature: str
    threshold: float
    at_most: SplitNode | float
    above: SplitNode | float


@dataclass(frozen=True)
class RandomForest:
    """An ensemble of decision trees over named numeric features. Its size is bounded by tree count and depth."""

    trees: Sequence[SplitNode | float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_column: str,
        num_trees: int,
        max_depth: int,
        seed: int = 0,
    ) -> RandomForest:
        """Train a binary classifier on a boolean label, using all other columns as features.

        If only one class is present, the forest always predicts that label. With no labels, it predicts 0.5.
        """
        features = [name for name in train_df.columns if name != label_column]
        train_df = train_df.withColumn(label_column, col(label_column).cast("double"))
        if (positive_rate := train_df.agg(avg(label_column)).first()[0]) in (
            None,
            0.0,
            1.0,
        ):
            return cls([0.5 if positive_rate is None else positive_rate])
        classifier = RandomForestClassifier(
            labelCol=label_column,
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        model = classifier.fit(
            VectorAssembler(inputCols=features, outputCol="features").transform(
                train_df
            )
        )
        model_dir = create_scratch_dir(train_df.sparkSession, "forest")
        model.save(model_dir.path)
        nodes_df = train_df.sparkSession.read.parquet(
            posixpath.join(model_dir.path, "data")
        )
        nodes = {
            (node.treeID, node.id): node
            for node in nodes_df.select("treeID", "nodeData.*").collect()
        }
        model_dir.remove()

        def build_tree(node: Row) -> SplitNode | float:
            if node.leftChild < 0:
                return (
                    node.impurityStats[1] / sum(node.impurityStats)
                    if sum(node.impurityStats)
                    else positive_rate
                )
            children = (
                build_tree(nodes[node.treeID, child])
                for child in (node.leftChild, node.rightChild)
            )
            return SplitNode(
                features[node.split.featureIndex],
                node.split.leftCategoriesOrThreshold[0],
                *children,
            )

        return cls([build_tree(nodes[tree_id, 0]) for tree_id in range(num_trees)])

    def sql(self, features: str) -> str:
        """Return SQL for the mean tree prediction, from 0 to 1. ``features`` is a SQL expression for a struct."""

        def to_sql(node: SplitNode | float) -> str:
            if not isinstance(node, SplitNode):
                return f"{node!r}D"
            return f"if({features}.{node.feature} <= {node.threshold!r}D, {to_sql(node.at_most)}, {to_sql(node.above)})"

        return f"({' + '.join(map(to_sql, self.trees))}) / {len(self.trees)}"
