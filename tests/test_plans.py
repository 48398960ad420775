"""Physical plans keep the work in the JVM and bound what any one task sees."""

from __future__ import annotations

import pytest

from flowlens.plans import detectors, flows, profile


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    flows.attack_category_counts, flows.dedupe_flows, flows.top_source_hosts_by_bytes,
    flows.hourly_attack_counts, flows.null_sentinel_profile, profile.describe_numeric_columns,
    profile.column_shape_moments, profile.kernel_density_by_category, profile.pair_correlation,
    detectors.latest_detector_scores, detectors.binary_accuracy, detectors.per_category_metrics,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_row_at_a_time_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(detectors.top_confident_normal_predictions(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_counts_pre_aggregate_in_each_task(spark, sf0001):
    plan = _plan(flows.attack_category_counts(spark, sf0001))
    assert "partial_count" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = flows.service_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("sbytes" not in line for line in read)
