"""Forests, boosted trees and the comparison of detectors on the same held-out flows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from flowlens.plans import training


@pytest.fixture(scope="module")
def sizes(spark, sf0001):
    return {r.split: r.rows for r in training.split_sizes(spark, sf0001).collect()}


@pytest.fixture(scope="module")
def compared(spark, sf0001):
    return {r.model: r for r in training.binary_detector_comparison(spark, sf0001).collect()}


def test_comparison_covers_every_detector(compared):
    assert set(compared) == {"elastic_net", "ridge", "tree", "forest", "forest_100", "boosted", "naive_bayes"}
    assert all(r.auc >= 0.85 for name, r in compared.items() if name != "naive_bayes")


@pytest.mark.parametrize(("job", "name"), [("random_forest_wide_detector", "forest_100"), ("boosted_trees_detector", "boosted")])
def test_single_detectors_agree_with_the_comparison(spark, sf0001, sizes, compared, job, name):
    r = getattr(training, job)(spark, sf0001).first()
    assert (r.train_rows, r.test_rows) == (sizes["train"], sizes["test"])
    assert r.auc >= 0.85 and r.accuracy >= 0.80 and r.weighted_f1 >= 0.78
    assert r.auc == pytest.approx(compared[name].auc, abs=0.02)


def test_naive_bayes_predicts_as_its_parameters_imply(spark, sf0001, compared):
    params = sorted((r.label, r.feature_index, r.log_prior, r.log_theta) for r in training.naive_bayes_detector(spark, sf0001).collect())
    theta = np.array([p[3] for p in params]).reshape(2, -1)
    prior = np.array([params[0][2], params[-1][2]])
    _, rows = training.encoded_rows(spark, sf0001)
    test = rows.where("split = 'test'").select("label", vector_to_array("features").alias("x")).collect()
    predicted = (np.array([r.x for r in test]) @ theta.T + prior).argmax(axis=1)
    assert compared["naive_bayes"].accuracy == pytest.approx(np.mean(predicted == [r.label for r in test]))


def test_category_models_use_every_flow(spark, sf0001, sizes):
    forest = training.random_forest_categories(spark, sf0001).first()
    assert (forest.train_rows, forest.test_rows) == (sizes["train"], sizes["test"]) and forest.accuracy >= 0.75
    tree = training.workflow_random_split_category_tree(spark, sf0001).first()
    assert tree.train_rows + tree.test_rows == sum(sizes.values()) and tree.test_error == pytest.approx(1 - tree.accuracy)


def test_importances_share_out_each_model(spark, sf0001):
    found = {}
    for r in training.feature_importance_table(spark, sf0001).collect():
        found.setdefault(r.model, []).append((r.feature_index, r.feature, r.importance))
    assert len(found) == 2
    for rows in found.values():
        assert sorted(i for i, _, _ in rows) == list(range(len(rows))) and len({name for _, name, _ in rows}) == len(rows)
        assert min(v for *_, v in rows) >= 0 and sum(v for *_, v in rows) == pytest.approx(1)
