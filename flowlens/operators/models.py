"""Classifiers, scoring and model reports, on ``pyspark.ml``.

Fits are distributed (per-iteration aggregates for regression, per-level
histograms for trees); only model parameters reach the driver.  Every estimator
is seeded so that refits repeat.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       GBTClassifier, LogisticRegression, LogisticRegressionModel,
                                       NaiveBayes, RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 1


def logistic_elastic_net(label: str = "label", features: str = "features", **params) -> LogisticRegression:
    """Binomial logistic regression: 10 iterations, penalty 0.3, L1 share 0.8, standardised."""
    args = dict(maxIter=10, regParam=0.3, elasticNetParam=0.8, standardization=True,
                fitIntercept=True, threshold=0.5, family="binomial")
    args.update(params)
    return LogisticRegression(labelCol=label, featuresCol=features, **args)


def logistic_ridge(label: str = "label", features: str = "features", **params) -> LogisticRegression:
    """Binomial logistic regression with an L2 penalty only: 20 iterations, penalty 0.3."""
    args = dict(maxIter=20, regParam=0.3, elasticNetParam=0.0, standardization=True, fitIntercept=True)
    args.update(params)
    return LogisticRegression(labelCol=label, featuresCol=features, family="binomial", **args)


def logistic_multinomial(label: str = "label", features: str = "features", **params) -> LogisticRegression:
    """Softmax regression with the elastic-net settings; one coefficient row per class."""
    args = dict(maxIter=10, regParam=0.3, elasticNetParam=0.8, standardization=True, fitIntercept=True)
    args.update(params)
    return LogisticRegression(labelCol=label, featuresCol=features, family="multinomial", **args)


def decision_tree(label: str = "label", features: str = "features", **params) -> DecisionTreeClassifier:
    """One Gini tree, depth 3 by default, 32 bins."""
    args = dict(maxDepth=3, maxBins=32, impurity="gini", seed=SEED)
    args.update(params)
    return DecisionTreeClassifier(labelCol=label, featuresCol=features, **args)


def random_forest(label: str = "label", features: str = "features", **params) -> RandomForestClassifier:
    """Random forest: 20 trees of depth 5 and 32 bins by default."""
    args = dict(numTrees=20, maxDepth=5, maxBins=32, impurity="gini", seed=SEED)
    args.update(params)
    return RandomForestClassifier(labelCol=label, featuresCol=features, **args)


def boosted_trees(label: str = "label", features: str = "features", **params) -> GBTClassifier:
    """Gradient-boosted trees: 10 iterations, depth 5, step 0.1, logistic loss (binary only)."""
    args = dict(maxIter=10, maxDepth=5, stepSize=0.1, lossType="logistic", seed=SEED)
    args.update(params)
    return GBTClassifier(labelCol=label, featuresCol=features, **args)


def naive_bayes(label: str = "label", features: str = "features", smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes with additive smoothing (features must be non-negative)."""
    return NaiveBayes(labelCol=label, featuresCol=features, smoothing=smoothing, modelType="multinomial")


def positive_probability(probability: str = "probability") -> Column:
    """Probability of class 1 from a probability vector column."""
    return vector_to_array(F.col(probability))[1]


def score_rows(model, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply a fitted classifier: ``keep`` columns, class-1 probability and prediction."""
    out = model.transform(df)
    return out.select(*keep, positive_probability().alias("p_attack"), F.col("prediction"))


def naive_bayes_parameters(train: DataFrame, label: str = "label", features: str = "features",
                           smoothing: float = 1.0,
                           classes: Sequence[float] | None = None) -> DataFrame:
    """Closed-form multinomial naive Bayes parameters, one row per class and feature.

    With n_c rows of class c among N, K classes seen, D features and per-class
    feature sums S_cj: log_prior = ln((n_c + s) / (N + K s)) and
    log_theta = ln((S_cj + s) / (sum_j S_cj + D s)).  One grouped aggregate of
    vector sums; a negative feature value fails the job.  ``classes`` lists all classes,
    so that one without rows has its prior too (default: the classes seen).
    """
    per = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_c"), Summarizer.sum(F.col(features)).alias("s"),
        Summarizer.min(F.col(features)).alias("lo"))
    per = per.select(F.col(label).cast("double").alias("label"), "n_c",
                     vector_to_array("s").alias("s"), F.array_min(vector_to_array("lo")).alias("lo"))
    lowest = per.agg(F.min("lo")).first()[0]
    if lowest is not None and lowest < 0:
        raise ValueError(f"naive Bayes needs non-negative features; found {lowest}")
    if classes is not None:
        named = train.sparkSession.createDataFrame([(float(c),) for c in classes], "label double")
        width = per.agg(F.max(F.size("s"))).first()[0] or 0
        per = named.join(per, "label", "left").select(
            "label", F.coalesce("n_c", F.lit(0)).alias("n_c"), F.coalesce("s", F.array_repeat(F.lit(0.0), width)).alias("s"))
    every = Window.partitionBy()
    per = (per.withColumn("N", F.sum("n_c").over(every))
              .withColumn("K", F.count(F.lit(1)).over(every))
              .withColumn("D", F.size("s"))
              .withColumn("total", F.aggregate("s", F.lit(0.0), lambda acc, x: acc + x)))
    log_prior = F.log((F.col("n_c") + smoothing) / (F.col("N") + F.col("K") * smoothing))
    cells = per.select("label", log_prior.alias("log_prior"), "total", "D", F.posexplode("s").alias("j", "s_cj"))
    log_theta = F.log((F.col("s_cj") + smoothing) / (F.col("total") + F.col("D") * smoothing))
    return cells.select("label", F.col("j").cast("int").alias("feature_index"), "log_prior",
                        log_theta.alias("log_theta"))


def coefficient_rows(model: LogisticRegressionModel, names: Sequence[str]) -> list[tuple[int, str, float]]:
    """(feature_index, feature, coefficient) of a binomial model, intercept at index -1."""
    coefs = model.coefficients.toArray().tolist()
    rows = [(i, names[i], float(c)) for i, c in enumerate(coefs)]
    return rows + [(-1, "intercept", float(model.intercept))]


def objective_rows(model: LogisticRegressionModel) -> list[tuple[int, float]]:
    """(iteration, objective) of a freshly fitted model; iteration 0 is the starting loss."""
    return [(i, float(v)) for i, v in enumerate(model.summary.objectiveHistory)]


def tree_leaf_rules(tree: DecisionTreeClassificationModel, names: Sequence[str],
                    slot_values: Mapping[int, Mapping[int, float]]) -> list[tuple[str, int, float]]:
    """(rule, depth, prediction) of every leaf, in the order in which the tree numbers its leaves.

    Rules are read from the tree's description and speak of the original feature values: ``slot_values`` maps the
    categories of a slot back to the values they stand for.
    """
    leaves, path = [], []
    lines = tree.toDebugString.splitlines()[1:]
    margin = len(lines[0]) - len(lines[0].lstrip())
    for line in filter(str.strip, lines):
        path = path[:len(line) - len(line.lstrip()) - margin]
        if leaf := re.search(r"Predict: (\S+)", line):
            leaves.append((" AND ".join(path) or "TRUE", len(path), float(leaf[1])))
            continue
        slot, test, operand = re.search(r"feature (\d+) (<=|>|in|not in) ([^)]+)", line).groups()
        if test.endswith("in"):
            listed = {int(float(c)) for c in operand.strip("{}").split(",")}
            values = sorted(v for c, v in slot_values[int(slot)].items() if (c in listed) == (test == "in"))
            test, operand = "IN", f"({', '.join(map(repr, values))})"
        path.append(f"{names[int(slot)]} {test} {operand}")
    return leaves
