"""Reports on fitted models and detector upkeep keep their counts, laws and quality floors."""

from __future__ import annotations

import numpy as np
import pytest

from flowlens.plans import flows, ingest, reports, training


@pytest.fixture(scope="module")
def sides(spark, sf001):
    return {r.split: r.rows for r in training.split_sizes(spark, sf001).collect()}


def test_rank_sum_equals_all_pairs(spark):
    rows = [(i % 4, float(i * 7 % 11), 5.0, None) for i in range(60)]
    df = spark.createDataFrame([(int(a == 0), x, y, z) for a, x, y, z in rows], "side int, x double, same double, none double")
    got = {r.column_name: r for r in reports.rank_sum_test(df, ["x", "same", "none"], "side").collect()}
    ones, others = (np.array([x for a, x, *_ in rows if (a == 0) == wanted]) for wanted in (True, False))
    gaps = ones[:, None] - others[None, :]
    assert got["x"].auc == pytest.approx((gaps > 0).mean() + (gaps == 0).mean() / 2) and got["x"].z is not None
    assert (got["same"].auc, got["same"].z) == (0.5, None)
    assert tuple(got["none"])[1:] == (0, 0, None, None)


def test_fitted_detectors_by_label(spark, sf001, sides):
    rows = reports.fitted_detector_report(spark, sf001).collect()
    assert len(rows) == 14
    for name in {r.model for r in rows}:
        mine = [r for r in rows if r.model == name]
        assert sum(r.predicted for r in mine) == sum(r.support for r in mine) == sides["test"]
        if name not in ("elastic_net", "naive_bayes"):
            assert sum(r.tp for r in mine) >= 0.8 * sides["test"], name


def test_fitted_models_by_category(spark, sf001, sides):
    rows = reports.fitted_category_report(spark, sf001).collect()
    assert len(rows) == 40
    for name in ("tree", "forest", "softmax", "naive_bayes"):
        mine = [r for r in rows if r.model == name]
        assert sum(r.predicted for r in mine) == sum(r.support for r in mine) == sides["test"]
        if name in ("tree", "forest"):
            assert sum(r.tp for r in mine) >= 0.75 * sides["test"], name


def test_softmax_coefficients_are_named(spark, sf001):
    rows = reports.category_coefficient_table(spark, sf001).collect()
    per = {c: sorted((r.feature_index, r.feature) for r in rows if r.class_name == c) for c in {r.class_name for r in rows}}
    assert len(per) == 10 and len({tuple(names) for names in per.values()}) == 1
    assert per["Normal"][0] == (-1, "intercept") and per["Normal"][1][1].startswith("proto=")


def test_exports_are_scored_once(spark, sf001):
    scored = reports.score_export_files(spark, sf001)
    keys = ingest.ingest_export_lines(spark, sf001).select("file_name", "line_no")
    assert scored.select("file_name", "line_no").exceptAll(keys).isEmpty() and scored.count() == keys.count()
    assert scored.where("p_attack not between 0 and 1 or (p_attack >= 0.5) <> (prediction = 1)").isEmpty()


def test_backtest_trains_on_the_past(spark, sf001):
    rows = sorted(reports.weekly_backtest(spark, sf001).collect())
    assert all(r.week_start.weekday() == 0 for r in rows)
    assert all(b.train_rows == a.train_rows + a.test_rows for a, b in zip(rows, rows[1:]))
    assert rows[-1].train_rows + rows[-1].test_rows == flows.cleaned(spark, sf001).count()
    assert all(r.auc >= 0.85 and r.accuracy >= 0.8 for r in rows if min(r.train_rows, r.test_rows) >= 1000)


def test_tuning_chooses_the_best_setting(spark, sf001):
    rows = reports.detector_tuning(spark, sf001).collect()
    chosen = [r for r in rows if r.chosen]
    assert len(rows) == 6 and len(chosen) == 1 and chosen[0].test_auc >= 0.88
    assert chosen[0].mean_auc == max(r.mean_auc for r in rows)


def test_retraining_counts_corrections(spark, sf001, sides):
    capture, review = sorted(reports.retrain_with_reviews(spark, sf001).collect())
    assert (capture.train_rows, capture.test_rows) == (review.train_rows, review.test_rows) == (sides["train"], sides["test"])
    assert capture.corrected_rows == review.corrected_rows > 0 and capture.saved + review.saved == 1
    assert min(capture.auc, review.auc) >= 0.85 and min(capture.accuracy, review.accuracy) >= 0.8
