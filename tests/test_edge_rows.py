"""Operators on constant, empty and one-valued columns, and on many distinct values."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from flowlens.functions import text
from flowlens.operators import evaluation, features, models, profiling
from flowlens.plans import flows, ingest, profile, training
from flowlens.sources.tables import read_table


def test_density_of_a_constant_column_is_null(spark):
    rows = profiling.kernel_density(spark.range(50).select(F.lit(3.0).alias("v")), "v").collect()
    assert len(rows) == 100 and all(r["density"] is None and r["x"] == 3.0 for r in rows)


def test_density_keeps_group_columns_of_any_name(spark):
    df = spark.range(100).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("h"))
    rows = profiling.kernel_density(df, "h", ["g"]).collect()
    assert {r["g"] for r in rows} == {0, 1} and len(rows) == 200 and all(r["density"] > 0 for r in rows)


def test_crosstab_of_many_values(spark):
    df = spark.range(20_000).select((F.col("id") % 3).alias("a"), F.col("id").alias("b"))
    cells = profiling.crosstab(df, "a", "b")
    assert cells.count() == 60_000
    assert cells.agg(F.sum("n"), F.max("n")).first() == (20_000, 1)


def test_numbers_end_with_the_text(spark):
    # Made-up fields: the last two end in a line break.
    values = spark.createDataFrame([("12",), ("-3",), ("12\n",), ("12\r",)], "v string")
    assert [r[0] for r in values.select(F.col("v").rlike(text.INTEGER_TEXT)).collect()] == [True, True, False, False]
    assert [r[0] for r in values.select(F.col("v").rlike(text.DECIMAL_TEXT)).collect()] == [True, True, False, False]


def test_one_valued_column_has_no_slots(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "y")], "one string, two string")
    _, out = features.one_hot_encode(df, ["one", "two"])
    assert sorted((list(r["one_vec"]), list(r["two_vec"])) for r in out.collect()) == [([], [0.0]), ([], [1.0]), ([], [1.0])]


def test_bayes_counts_a_class_without_rows(spark):
    df = spark.createDataFrame([(1.0, Vectors.dense(2.0, 0.0)), (1.0, Vectors.dense(1.0, 1.0))], ["label", "features"])
    rows = {(r["label"], r["feature_index"]): r for r in models.naive_bayes_parameters(df, classes=(0.0, 1.0)).collect()}
    assert set(rows) == {(0.0, 0), (0.0, 1), (1.0, 0), (1.0, 1)}
    assert rows[0.0, 0]["log_prior"] == pytest.approx(-1.3862943611)


def test_statistics_of_an_empty_table_keep_their_rows(spark):
    empty = spark.createDataFrame([], "a double, b double")
    assert [(r["column_name"], r["n"], r["mean"]) for r in profiling.describe_columns(empty, ["a", "b"]).collect()] == [("a", 0, None), ("b", 0, None)]
    assert [(r["n"], r["skewness"]) for r in profiling.shape_moments(empty, ["a"]).collect()] == [(0, None)]
    assert [tuple(r) for r in profiling.pair_covariance(empty, [("a", "b")]).collect()] == [("a", "b", 0, None)]


def test_jobs_on_empty_tables_keep_their_rows_and_columns(spark, sf0001, scratch):
    for name in ("flow_records", "export_lines"):
        read_table(spark, sf0001, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert [tuple(r) for r in profile.box_plot_stats(spark, scratch).collect()] == [(0, *[None] * 7)]
    cells = flows.null_sentinel_profile(spark, scratch).collect()
    assert len(cells) == 52 and {tuple(r)[2:] for r in cells} == {(0, 0, 0, 0)}
    assert training.categorical_slot_maps(spark, scratch).count() == 0
    lines = ingest.ingest_export_lines(spark, scratch)
    assert lines.count() == 0 and lines.columns == ingest.ingest_export_lines(spark, sf0001).columns


def test_binned_curves_hold_points_of_the_exact_ones(spark):
    scores = spark.range(20_000).select(F.pmod("id", F.lit(2)).alias("g"), (F.rand(3) * F.rand(4)).alias("p"), (F.rand(5) < 0.3).cast("int").alias("y"))
    scores = scores.withColumn("p", F.when(F.col("p") > 0.5, 0.5).otherwise(F.col("p"))).cache()
    for curve, x, y in ((evaluation.roc_curve, "fpr", "tpr"), (evaluation.pr_curve, "recall", "precision")):
        exact = {(r["g"], r["threshold"]): (r[x], r[y]) for r in curve(scores, "p", "y", ["g"]).collect()}
        few = [r for r in curve(scores, "p", "y", ["g"], bins=50).collect() if r["threshold"] is not None]
        assert len(few) <= 2 * 51 and all(exact[r["g"], r["threshold"]] == (r[x], r[y]) for r in few)
        for g in (0, 1):
            along = sorted(r[x] for r in few if r["g"] == g)
            assert max(b - a for a, b in zip(along, along[1:])) < 0.05
