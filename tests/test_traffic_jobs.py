"""Alerts, incidents, connection counters, drift, clusters and discovered columns against their definitions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.plans import alerts, flows, hosts, monitoring, profile, training
from flowlens.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows


def test_alerts_are_explained_by_three_features(spark, sf001):
    found = defaultdict(list)
    for r in alerts.alert_explanations(spark, sf001).collect():
        found[r.flow_id].append((r["rank"], r.feature, r.contribution, r.p_attack))
    for rows in found.values():
        rows.sort()
        assert [r[0] for r in rows] == [1, 2, 3] and len({r[1] for r in rows}) == 3
        assert rows[0][2] >= rows[1][2] >= rows[2][2] and rows[0][3] >= 0.5
    labels = dict(training.model_rows(spark, sf001).where("split = 'test'").select("flow_id", "label").distinct().collect())
    assert set(found) <= set(labels)
    assert np.mean([(flow in found) == (label == 1) for flow, label in labels.items()]) >= 0.8


def test_tuned_threshold_has_the_best_f1_on_train_rows(spark, sf001):
    default, tuned = sorted(alerts.alert_threshold_tuning(spark, sf001).collect())
    model = training.saved_detector(spark, sf001)[1]
    _, rows = training.encoded_rows(spark, sf001)
    scores = training.models.score_rows(model, rows, keep=["split", "label"]).toPandas()
    train = scores[scores.split == "train"]
    f1 = {t: 2 * ((train.p_attack >= t) & (train.label == 1)).sum() / ((train.p_attack >= t).sum() + (train.label == 1).sum())
          for t in sorted(set(train.p_attack))[:: max(1, train.p_attack.nunique() // 300)]}
    assert tuned.train_f1 >= max(f1.values()) - 1e-9 and tuned.train_f1 >= default.train_f1
    test = scores[scores.split == "test"]
    assert tuned.attack_rows == default.attack_rows == (test.label == 1).sum()
    assert tuned.alerts == pytest.approx((test.p_attack >= tuned.threshold).sum(), abs=2) and tuned.f1 >= 0.8


def test_unseen_attacks(spark, sf001):
    rows = training.model_rows(spark, sf001)
    train = rows.where("split = 'train'").count()
    sizes = {(r[0], r[1]): r[2] for r in rows.groupBy("attack_cat", "split").count().collect()}
    found = alerts.unseen_attack_test(spark, sf001).collect()
    assert {r.attack_cat for r in found} == {c for c, _ in sizes} - {"Normal"}
    for r in found:
        assert (r.train_rows, r.test_rows) == (train - sizes.get((r.attack_cat, "train"), 0), sizes.get((r.attack_cat, "test"), 0))
        if r.test_rows >= 100:
            assert r.auc >= 0.85 and r.known_auc >= 0.85 and 0 <= r.recall <= 1 and r.known_recall is not None


def test_counters_do_not_depend_on_blocks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(hosts, "BLOCK", 70)  # less than the flows looked back at
    columns, expected = duckdb_rows(sf0001, hosts.RECOMPUTE_CONNECTION_COUNTERS_SQL)
    assert_same_rows(hosts.recompute_connection_counters(spark, sf0001).collect(), expected, columns)


def test_incidents_link_over_midnight(spark, sf0001, scratch):
    one = read_table(spark, sf0001, "flow_records").where("attack_label = 1").limit(1).drop("flow_id", "Stime", "Ltime", "srcip")
    times = [(1, "a", 86_000, 86_100), (2, "a", 87_900, 87_800), (3, "a", 100, 85_000), (4, "a", 89_701, 89_701), (5, "b", 0, 300_000), (6, "b", 200_000, 200_001)]
    flows = spark.createDataFrame(times, "flow_id long, srcip string, Stime long, Ltime long").crossJoin(one)
    flows.select(read_table(spark, sf0001, "flow_records").columns).write.parquet(f"{scratch}/flow_records.parquet")
    found = {(r.srcip, r.started_at, r.ended_at, r.flows) for r in hosts.attack_incidents(spark, scratch).collect()}
    assert found == {("a", 100, 87_900, 3), ("a", 89_701, 89_701, 1), ("b", 0, 300_000, 2)}


def test_drift_equals_its_definition(spark, sf0001):
    flows = training.cleaned(spark, sf0001).toPandas()
    monday = [dt.date(1970, 1, 1) + dt.timedelta(days=int(t) // 86_400) for t in flows.Stime]
    flows["week"] = [d - dt.timedelta(days=d.weekday()) for d in monday]
    found = {(r.week_start, r.column_name): (r.n_before, r.n_week, r.drift) for r in monitoring.feature_drift_report(spark, sf0001).collect()}
    weeks = sorted(set(flows.week))
    assert len(found) == 40 * (len(weeks) - 1)
    for week in weeks[1:]:
        for column in ("proto", "service", *monitoring.COMPARED):
            before, now = flows[flows.week < week][column].dropna(), flows[flows.week == week][column].dropna()
            if column in ("proto", "service"):
                drift = before.value_counts(normalize=True).sub(now.value_counts(normalize=True), fill_value=0).abs().sum() / 2
            else:
                values = np.union1d(before, now)
                share = [np.searchsorted(np.sort(side), values, "right") / max(1, len(side)) for side in (before, now)]
                drift = np.abs(share[0] - share[1]).max(initial=0)
            n_before, n_week, got = found[week, column]
            assert (n_before, n_week) == (len(before), len(now))
            assert got == (pytest.approx(drift, abs=1e-9) if len(before) and len(now) else None)


def test_clusters_part_attacks_from_normal_flows(spark, sf001):
    rows = monitoring.flow_clusters(spark, sf001).collect()
    total = training.cleaned(spark, sf001).count()
    assert len(rows) == 10 and sum(r["rows"] for r in rows) == total
    assert sum(max(r.attack_rows, r["rows"] - r.attack_rows) for r in rows) >= 0.8 * total
    stored = spark.read.parquet(monitoring.job_path(spark, sf001, "flow_clusters"))
    assert stored.agg(F.sum(F.col("distance") * F.col("distance"))).first()[0] <= 0.75 * 40 * total


def test_numeric_columns_are_discovered(spark, sf0001, scratch):
    for name in ("export_lines", "feature_catalog", "label_reviews"):
        read_table(spark, sf0001, name).write.parquet(f"{scratch}/{name}.parquet")
    read_table(spark, sf0001, "flow_records").limit(0).select("flow_id", "srcip", F.lit(1).cast("decimal(9,2)").alias("a.b")).write.parquet(
        f"{scratch}/flow_records.parquet")
    scores = read_table(spark, sf0001, "detector_scores").withColumn("p_attack", F.col("p_attack").cast("string"))
    scores.write.parquet(f"{scratch}/detector_scores.parquet")
    found = {(r.table_name, r.position, r.column_name): (r.n, r.min, r["max"]) for r in profile.discovered_numeric_profile(spark, scratch).collect()}
    ids = scores.agg(F.count("score_id"), F.min("score_id"), F.max("score_id")).first()
    assert found["detector_scores", 1, "score_id"] == tuple(ids) and ("detector_scores", 5, "p_attack") not in found
    assert found["flow_records", 3, "a.b"] == (0, None, None) and ("flow_records", 2, "srcip") not in found
    assert found["feature_catalog", 1, "feature_no"] == (49, 1.0, 49.0)


def test_drift_does_not_gather_a_column_in_one_task(spark, sf0001, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        monitoring.feature_drift_report(spark, sf0001).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert capsys.readouterr().out.count("BroadcastHashJoin [week_start") == 2


def test_missing_cells_are_counted_before_they_are_listed(spark, sf0001, capsys):
    flows.null_sentinel_profile(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.index("Aggregate")
