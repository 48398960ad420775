"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from flowlens.plans import detectors, flows, hosts, ingest, profile, training
from flowlens.streaming import jobs as streams
from tests.compare import assert_same_rows, duckdb_rows

MODULES = (flows, hosts, profile, detectors, training, ingest, streams)


def _cases():
    cases = []
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(module, name):
                    cases.append(pytest.param(module, name, getattr(module, attr), id=name))
    return cases


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", _cases())
def test_job_matches_reference_sql(spark, data_root, folder, module, name, sql):
    data_dir = f"{data_root}/{folder}"
    result = getattr(module, name)(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, sql)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected, columns)
