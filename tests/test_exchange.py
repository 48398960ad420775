"""Flows survive CSV files unchanged, and column types are found from the text alone."""

from __future__ import annotations

import pytest

from flowlens.plans import exchange
from flowlens.sources import csv


def test_awkward_text_survives(spark, scratch):
    # Made-up text that CSV files tend to damage.
    texts = [None, "", " ", "\\", "\\n", "\\N", "\\e", "\\b", "a\nb", "a\r\nb", "\r", '"', '""', 'x"y', '\\"', ",", " a, b ", "é ﻿", "#", "\t", "''", "null"]
    df = spark.createDataFrame([(i, t, i / 7, t) for i, t in enumerate(texts)], "id int, a string, f float, b string")
    csv.write_csv(csv.escape_text(df), f"{scratch}/out")
    back = csv.unescape_text(csv.read_csv(spark, f"{scratch}/out", header=True, schema=df.schema))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flow_table_round_trip(spark, data_root, folder):
    back = exchange.csv_flow_round_trip(spark, f"{data_root}/{folder}")
    flows = spark.read.parquet(f"{data_root}/{folder}/flow_records.parquet").select(*back.columns)
    assert back.dtypes == flows.dtypes
    assert back.exceptAll(flows).isEmpty() and flows.exceptAll(back).isEmpty()


def test_inferred_types(spark):
    rows = [("1", "3000000000", "1", "1.5", " ", None, "99999999999999999999"), ("-2", "4", "2.0E3", "7", "1", None, None)]
    df = spark.createDataFrame(rows, "i string, b string, d string, e string, s string, nothing string, big string")
    got = {r.column_name: (r.position, r.inferred_type, r.n, r.max) for r in exchange.infer_columns(df).collect()}
    assert got == {"i": (1, "int", 2, 1.0), "b": (2, "bigint", 2, 3e9), "d": (3, "double", 2, 2000.0), "e": (4, "double", 2, 7.0),
                   "s": (5, "string", 2, None), "nothing": (6, "string", 0, None), "big": (7, "double", 1, 1e20)}


def test_profile_of_the_flow_table(spark, sf001):
    got = {r.column_name: r for r in exchange.csv_schema_profile(spark, sf001).collect()}
    assert len(got) == 49 and sorted(r.position for r in got.values()) == list(range(1, 50))
    assert (got["sbytes"].inferred_type, got["dur"].inferred_type, got["srcip"].inferred_type) == ("int", "double", "string")
