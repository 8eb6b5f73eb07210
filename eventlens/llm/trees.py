"""Small fitted tree ensembles as Spark expressions, to judge array elements in place."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F


def fit_trees(learner, examples: DataFrame, features: list[str]):
    """Fit a tree classifier of pyspark.ml on columns of numbers and a label of 0 or 1.

    None where the examples don't have both labels.
    """
    if examples.select("label").distinct().limit(2).count() < 2:
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), learner]).fit(examples).stages[-1]


def _node(node, features: list[str], of: Column) -> Column:
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(of[features[split.featureIndex()]] <= float(split.threshold()), _node(node.leftChild(), features, of)).otherwise(
        _node(node.rightChild(), features, of))


def boosted_chance(model, features: list[str], of: Column) -> Column:
    """The chance of label 1 that boosted trees give to a struct of features."""
    margin = F.lit(0.0)
    for tree, weight in zip(model.trees, model.treeWeights):
        margin = margin + float(weight) * _node(tree._java_obj.rootNode(), features, of)
    return 1 / (1 + F.exp(-2 * margin))


def forest_votes(model, features: list[str], of: Column) -> Column:
    """The share of a random forest's trees that vote for label 1, for a struct of features."""
    votes = F.lit(0.0)
    for tree in model.trees:
        votes = votes + _node(tree._java_obj.rootNode(), features, of)
    return votes / len(model.trees)
