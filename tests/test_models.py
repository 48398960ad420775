"""Model jobs meet their floors and laws on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from flowlens.operators import models
from flowlens.plans import training
from flowlens.sources.tables import read_table
from flowlens.streaming import jobs


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return training.binary_detector_training(spark, sf001).first()


def test_binary_detector_training(spark, sf001, trained):
    sizes = {r.split: r.rows for r in training.split_sizes(spark, sf001).collect()}
    assert trained.train_rows == sizes["train"] and trained.test_rows == sizes["test"]
    assert trained.auc_test >= 0.85
    test = training.model_rows(spark, sf001).where("split = 'test'")
    majority = test.agg(F.avg("label")).first()[0]
    assert trained.accuracy_test >= max(majority, 1 - majority) - 0.01


def test_objective_history_never_rises(spark, sf001, trained):
    hist = sorted((r.iteration, r.objective) for r in training.objective_history(spark, sf001).collect())
    assert 1 <= len(hist) <= 11 and [i for i, _ in hist] == list(range(len(hist)))
    assert all(b <= a * (1 + 1e-9) for (_, a), (_, b) in zip(hist, hist[1:]))


def test_coefficients_reproduce_scores(spark, sf001, trained):
    coefs = sorted((r.feature_index, r.feature, r.coefficient)
                   for r in training.coefficient_table(spark, sf001).collect())
    encoding, _ = training.encoded_rows(spark, sf001)
    rows = encoding.transform(training.model_rows(spark, sf001).where("split = 'test'")).limit(50)
    width = len(rows.first().features)
    assert len(coefs) == width + 1 and coefs[0][1] == "intercept"
    assert coefs[1][1].startswith("proto=")
    scores = {r.flow_id: r.p_attack for r in training.score_flows(spark, sf001).collect()}
    w = [c for _, _, c in coefs[1:]]
    for r in rows.select("flow_id", vector_to_array("features").alias("x")).collect():
        z = coefs[0][2] + sum(a * b for a, b in zip(w, r.x))
        assert 1 / (1 + math.exp(-z)) == pytest.approx(scores[r.flow_id], abs=1e-9)


def test_score_flows_uses_saved_model(spark, sf001, trained):
    scored = training.score_flows(spark, sf001)
    assert scored.count() == trained.test_rows
    bad = scored.where((F.col("p_attack") < 0) | (F.col("p_attack") > 1)
                       | ((F.col("p_attack") >= 0.5) != (F.col("prediction") == 1)))
    assert bad.count() == 0
    per_flow = scored.groupBy("flow_id").agg(F.countDistinct("p_attack").alias("k"))
    assert per_flow.where("k > 1").count() == 0


@pytest.mark.parametrize("job", ["decision_tree_detector", "random_forest_detector", "logistic_ridge_detector"])
def test_binary_detectors_clear_floors(spark, sf001, job):
    r = getattr(training, job)(spark, sf001).first()
    assert r.auc >= 0.85 and r.accuracy >= 0.80


def test_attack_category_tree_and_rules(spark, sf001):
    r = training.attack_category_training(spark, sf001).first()
    assert r.classes == 10 and r.accuracy >= 0.75 and r.test_error == pytest.approx(1 - r.accuracy)
    rules = training.tree_rules(spark, sf001).collect()
    assert 1 <= len(rules) <= 32 and all(x.depth <= 5 for x in rules)
    assert sum(x.test_rows for x in rules) == r.test_rows
    assert sum(x.correct for x in rules) / r.test_rows == pytest.approx(r.accuracy)


def test_multinomial_has_one_row_per_class(spark, sf001):
    r = training.multinomial_logistic_categories(spark, sf001).first()
    assert r.coefficient_rows == r.classes == 10


def test_slot_maps_number_zero_first(spark, sf001):
    maps = training.categorical_slot_maps(spark, sf001).collect()
    by_slot = {}
    for m in maps:
        by_slot.setdefault(m.slot, []).append((m.category, m.value))
    for entries in by_slot.values():
        entries.sort()
        assert [c for c, _ in entries] == list(range(len(entries))) and len(entries) <= 15
        values = [v for _, v in entries]
        rest = [v for v in values if v != 0.0]
        assert rest == sorted(rest) and (0.0 not in values or values[0] == 0.0)


def test_naive_bayes_model_uses_closed_form_parameters(spark, sf001):
    _, rows = training.encoded_rows(spark, sf001)
    train = rows.where("split = 'train'")
    params = {(r.label, r.feature_index): r for r in training.naive_bayes_detector(spark, sf001).collect()}
    fitted = models.naive_bayes().fit(train)
    theta = fitted.theta.toArray()
    for c in (0, 1):
        assert fitted.pi[c] == pytest.approx(params[(float(c), 0)].log_prior, rel=1e-9)
        for j in range(theta.shape[1]):
            assert theta[c][j] == pytest.approx(params[(float(c), j)].log_theta, rel=1e-9, abs=1e-12)


def test_streamed_scores_equal_batch_scores(spark, sf001, trained):
    batch = {r.flow_id: r.p_attack for r in training.score_flows(spark, sf001).collect()}
    streamed = {r.flow_id: r.p_attack for r in jobs.stream_flow_scoring(spark, sf001).collect()}
    assert set(streamed) == set(batch)
    assert all(abs(streamed[k] - batch[k]) <= 1e-9 for k in streamed)


def test_tree_rules_follow_new_flows(spark, sf0001, scratch):
    flows = read_table(spark, sf0001, "flow_records")
    flows.where("flow_id % 3 = 0").write.parquet(f"{scratch}/flow_records.parquet")
    training.attack_category_training(spark, scratch)
    flows.where("flow_id % 3 > 0").write.mode("append").parquet(f"{scratch}/flow_records.parquet")
    rules = training.tree_rules(spark, scratch).collect()
    whole = training.attack_category_training(spark, scratch).first()
    assert sum(r.test_rows for r in rules) == whole.test_rows
    assert sum(r.correct for r in rules) / whole.test_rows == pytest.approx(whole.accuracy)
    test = training.with_split(training.cleaned(spark, scratch)).where("split = 'test'").na.fill(0)
    for r in rules:  # the rule's text finds the same rows
        assert test.where(r.rule).count() == r.test_rows


def test_reports_and_broken_runs_leave_the_saved_detector(spark, sf0001, scratch, monkeypatch):
    flows = read_table(spark, sf0001, "flow_records")
    flows.where("flow_id % 2 = 0").write.parquet(f"{scratch}/flow_records.parquet")
    training.binary_detector_training(spark, scratch)
    before = training.saved_detector(spark, scratch)[1].uid
    flows.where("flow_id % 2 = 1").write.mode("append").parquet(f"{scratch}/flow_records.parquet")
    assert training.coefficient_table(spark, scratch).count() > 40
    assert training.saved_detector(spark, scratch)[1].uid == before

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(training, "binary_report", stop)
    with pytest.raises(RuntimeError):
        training.binary_detector_training(spark, scratch)
    assert training.saved_detector(spark, scratch)[1].uid == before
