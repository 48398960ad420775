"""Jobs whose results are approximate or report-like, checked against brute force."""

from __future__ import annotations

import math

import numpy as np

from flowlens import schema
from flowlens.plans import flows, ingest, profile
from tests.compare import duckdb_rows


def test_approx_quartiles_within_rank_tolerance(spark, sf001):
    got = {r.column_name: r for r in profile.approx_quartiles(spark, sf001).collect()}
    assert set(got) == set(schema.NUMERIC_MODEL_COLUMNS)
    clean = flows.cleaned(spark, sf001).select(*schema.NUMERIC_MODEL_COLUMNS).toPandas()
    for name, row in got.items():
        values = np.sort(clean[name].dropna().to_numpy(dtype="float64"))
        n = len(values)
        assert row.n == n
        assert row.q1 <= row.median <= row.q3
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            target = math.ceil(p * n)
            lo = np.searchsorted(values, q, side="left") + 1
            hi = np.searchsorted(values, q, side="right")
            assert hi >= lo, f"{name}: {q} is not a value of the column"
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_frequent_sketch_has_no_false_negatives(spark, sf001):
    exact = {(r.column_name, r.item) for r in profile.frequent_values_exact(spark, sf001).collect()}
    sketch = [(r.column_name, r.item) for r in profile.frequent_values_sketch(spark, sf001).collect()]
    assert exact <= set(sketch)
    per_column = {}
    for c, _ in sketch:
        per_column[c] = per_column.get(c, 0) + 1
    assert max(per_column.values()) <= 2


def test_schema_conformance_counts(spark, sf001):
    report = {r.feature_no: r for r in ingest.schema_conformance_report(spark, sf001).collect()}
    assert len(report) == 49 and all(r.name_matches for r in report.values())
    _, rows = duckdb_rows(sf001, """SELECT count(ct_ftp_cmd),
        count_if(NOT regexp_full_match(trim(ct_ftp_cmd), '-?[0-9]+')),
        count(sport), count_if(NOT regexp_full_match(trim(sport), '-?[0-9]+')),
        count_if(is_ftp_login NOT IN (0, 1)) FROM flow_records""")
    n_cmd, bad_cmd, n_sport, bad_sport, bad_login = rows[0]
    assert (report[40].values, report[40].misfits) == (n_cmd, bad_cmd)
    assert (report[2].values, report[2].misfits) == (n_sport, bad_sport)
    assert report[39].declared_type == "binary" and report[39].misfits == bad_login
    assert report[49].column_name == "attack_label" and report[49].misfits == 0


def test_label_table_law_on_repeat(spark, sf001):
    first = sorted(tuple(r) for r in ingest.review_label_upsert(spark, sf001).collect())
    again = sorted(tuple(r) for r in ingest.review_label_upsert(spark, sf001).collect())
    assert first == again
    assert any(r[3] == "review" for r in first)
