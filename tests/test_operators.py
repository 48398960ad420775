"""Operators on small tables built here, with values worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from flowlens.operators import cleaning, counting, evaluation, features, models, profiling, projection, splitting
from flowlens.sources import csv as csv_io

X = [1, 2, 3, 10, 4]
Y = [2.0, None, 7.0, 1.0, 4.0]


@pytest.fixture(scope="module")
def xy(spark):
    return spark.createDataFrame(list(zip(X, Y, [5] * 5)), "x bigint, y double, k int")


def test_read_csv_consumes_header_and_infers_types(spark, scratch):
    path = f"{scratch}/lines.csv"
    with open(path, "w") as fh:
        fh.write("1,2,x\n3, ,\n4000000000,5,y\n")
    df = csv_io.read_csv(spark, path, header=True, infer=True)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "string", "string"]
    rows = df.collect()
    assert len(rows) == 2 and rows[0][2] is None


def test_csv_round_trip_keeps_padded_text(spark, scratch):
    df = spark.createDataFrame([(1, "Fuzzers "), (2, " dns"), (3, None)], "id int, c string")
    csv_io.write_csv(df, f"{scratch}/out")
    back = csv_io.read_csv(spark, f"{scratch}/out", header=True, schema="id int, c string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_lenient_and_strict_casts(spark):
    df = spark.createDataFrame([(" ",), ("1.7",), (" 3 ",), ("0x0b",), ("-",)], "x string")
    assert [r.x for r in projection.cast_columns(df, {"x": "int"}).collect()] == [None, None, 3, None, None]
    with pytest.raises(Exception):
        projection.cast_columns(df, {"x": "int"}, strict=True).collect()


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, 2.0, "a")], "a int, b double, c string")
    assert projection.rename_positional(df, ["p", "q", "r"]).columns == ["p", "q", "r"]
    with pytest.raises(ValueError):
        projection.rename_positional(df, ["p"])
    assert projection.select_numeric(df).columns == ["a", "b"]
    assert projection.drop_columns(df, ["c", "missing"]).columns == ["a", "b"]
    assert projection.filter_rows(df, "a = 2").count() == 0


def test_cleaning_is_idempotent_and_keeps_rows(spark):
    # made-up flow rows with the padding and sentinels the capture data carries
    rows = [(1, None, "-", "dns ", "Backdoor ", " 3 ", 1), (2, "tcp", "FIN", None, None, " ", 0), (3, "udp", " -", " -", "- ", "1", 0)]
    df = spark.createDataFrame(rows, "flow_id bigint, proto string, state string, service string, "
                                     "attack_cat string, ct_ftp_cmd string, attack_label int")
    once = cleaning.clean_text(df)
    got = [tuple(r)[1:5] for r in sorted(once.collect())]
    assert got == [("Normal", "Normal", "dns", "Backdoors"), ("tcp", "FIN", "Normal", "Normal"), ("udp", " -", "Normal", "Normal")]
    assert sorted(cleaning.clean_text(once).collect()) == sorted(once.collect())


def test_describe_and_moments(spark, xy):
    d = profiling.describe_columns(xy, ["x"]).first()
    assert d.n == 5 and d.mean == pytest.approx(4.0) and d.stddev == pytest.approx(3.535534, rel=1e-6)
    m = profiling.shape_moments(xy, ["x", "k"]).collect()
    assert m[0].skewness == pytest.approx(1.138420, rel=1e-5)
    assert m[0].kurtosis == pytest.approx(-0.212, abs=1e-3)
    assert m[1].skewness is None and m[1].kurtosis is None


def test_box_and_density(spark, xy):
    b = profiling.box_stats(xy, "x").first()
    assert (b.q1, b.median, b.q3) == (2.0, 3.0, 4.0)
    assert b.lower_whisker == 1.0 and b.upper_whisker == 4.0 and b.outliers == 1
    dens = {r.x: r.density for r in profiling.kernel_density(xy, "x", grid=10, bandwidth=1.0).collect()}
    assert dens[1.0] > 0
    at2 = profiling.kernel_density(xy.where("x <= 3"), "x", grid=3, bandwidth=1.0).collect()
    expected = sum(math.exp(-0.5 * (v - 2) ** 2) for v in (1, 2, 3)) / (3 * math.sqrt(2 * math.pi))
    assert [r.density for r in at2 if r.x == 2.0][0] == pytest.approx(expected)
    full = sum(math.exp(-0.5 * (v - 2) ** 2) for v in X) / (5 * math.sqrt(2 * math.pi))
    assert full == pytest.approx(0.187375, rel=1e-5)


def test_covariance_and_guarded_correlation(spark, xy):
    cov = profiling.pair_covariance(xy, [("x", "y")]).first()
    assert cov.n == 4 and cov.covariance == pytest.approx(-4.666667, rel=1e-6)
    r = profiling.pair_correlation(xy, [("x", "y"), ("x", "k")]).collect()
    by = {(a.col_a, a.col_b): a.r for a in r}
    assert by[("x", "y")] == pytest.approx(-0.455420, rel=1e-5)
    assert by[("x", "k")] is None
    zero = profiling.pair_covariance(xy.na.fill(0.0, ["y"]), [("x", "y")]).first()
    assert zero.covariance == pytest.approx(-1.75)


def test_correlation_of_uneven_columns_equals_numpy(spark):
    # One huge value stands where the other column is missing; the rest varies little around a large mean.
    rows = [(float(10**6 + i % 7), float(i % 5), None if i % 3 else float(i), 4.0) for i in range(200)]
    rows += [(1e15, None, 1.0, 4.0), (None, None, None, None)]
    names = ["a", "b", "c", "same"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)).repartition(5)
    got = {(r.col_a, r.col_b): r.r for r in profiling.correlation_matrix(df, names).collect()}
    assert len(got) == 16
    for i, x in enumerate(names):
        for j, y in enumerate(names):
            both = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
            if "same" in (x, y):
                assert got[x, y] is None
            else:
                assert got[x, y] == got[y, x] == pytest.approx(np.corrcoef(np.array(both).T)[0, 1], rel=1e-9, abs=1e-12)


def test_frequent_items_sketch_and_exact(spark):
    df = spark.createDataFrame([(i,) for i in range(11)], "id bigint").coalesce(1)
    sketch = {r.item for r in profiling.frequent_items_sketch(df, ["id"], 0.4).collect()}
    assert len(sketch) <= 2
    assert profiling.frequent_items_exact(df, ["id"], 0.4).count() == 0
    heavy = spark.createDataFrame([(1,)] * 6 + [(2,)] * 4, "id bigint")
    exact = profiling.frequent_items_exact(heavy, ["id"], 0.4).collect()
    assert [(r.item, r.n, r.share) for r in exact] == [(1.0, 6, 0.6)]


def test_crosstab_fills_unseen_pairs(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, None), (None, 0)], "a int, b int")
    cells = {(r.a, r.b): r.n for r in profiling.crosstab(df, "a", "b").collect()}
    assert len(cells) == 9 and sum(cells.values()) == 4 and cells[(1, 0)] == 0


def test_chi_square(spark):
    rows = [(0, 0)] * 80 + [(1, 0)] * 20 + [(1, 1)] * 9 + [(0, 1)] * 1
    df = spark.createDataFrame(rows, "label int, f int")
    r = profiling.chi_square_test(df, "label", "f").first()
    assert r.dof == 1 and r.statistic == pytest.approx(22.945934, rel=1e-6)
    assert r.p_value == pytest.approx(math.erfc(math.sqrt(r.statistic / 2)), rel=1e-6)
    assert profiling.chi2_survival(5.0, 2) == pytest.approx(math.exp(-2.5))
    constant = profiling.chi_square_test(df.where("f = 0"), "label", "f").first()
    assert constant.dof == 0 and constant.statistic is None


def test_frequency_index_and_one_hot(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "c string")
    idx = {r["value"]: r["index"] for r in features.frequency_index(df, ["c"]).collect()}
    assert idx == {"c": 0, "a": 1, "b": 2}
    _, out = features.one_hot_encode(df, ["c"])
    vecs = {r.c: r.c_vec for r in out.collect()}
    assert vecs["c"] == [1.0, 0.0] and vecs["a"] == [0.0, 1.0] and vecs["b"] == [0.0, 0.0]


def test_vector_indexer_slot_maps(spark):
    df = spark.createDataFrame([(Vectors.dense([-1.0, 1.0]),), (Vectors.dense([0.0, 2.0]),),
                                (Vectors.dense([5.0, 3.0]),), (Vectors.dense([5.0, 4.0]),)], ["features"])
    model = features.vector_indexer(3).fit(df)
    assert features.slot_maps(model, ["a", "b"]) == [(0, "a", 0.0, 0), (0, "a", -1.0, 1), (0, "a", 5.0, 2)]


def test_auc_and_curves(spark):
    df = spark.createDataFrame([(1, .9), (1, .8), (0, .8), (1, .4), (0, .3), (0, .1)], "label int, score double")
    assert evaluation.area_under_roc(df, "score", "label").first().auc == pytest.approx(0.833333, rel=1e-6)
    roc = sorted((r.point, r.fpr, r.tpr) for r in evaluation.roc_curve(df, "score", "label").collect())
    assert roc[0] == (0, 0.0, 0.0) and roc[-1] == (6, 1.0, 1.0) and len(roc) == 7
    assert all(a[1] <= b[1] and a[2] <= b[2] for a, b in zip(roc, roc[1:]))
    pr = sorted((r.point, r.recall, r.precision) for r in evaluation.pr_curve(df, "score", "label").collect())
    assert pr[0] == (0, 0.0, 1.0) and pr[2][2] == pytest.approx(2 / 3)


def test_curve_buckets_match_single_bucket(spark):
    rows = [(i % 3 == 0, (i * 37 % 101) / 101.0) for i in range(500)]
    df = spark.createDataFrame([(int(a), b) for a, b in rows], "label int, score double")
    counts = evaluation.score_counts(df, "score", "label")
    many = {r.score: (r.cum_pos, r.point) for r in evaluation.cumulative_counts(counts, buckets=7).collect()}
    one = {r.score: (r.cum_pos, r.point) for r in evaluation.cumulative_counts(counts, buckets=1).collect()}
    assert many == one


def test_class_metrics(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1)], "label int, prediction int")
    assert evaluation.accuracy(df, "prediction", "label").first().accuracy == pytest.approx(0.5)
    w = evaluation.weighted_metrics(df, "prediction", "label").first()
    assert w.weighted_f1 == pytest.approx(0.466667, rel=1e-5)
    assert w.weighted_precision == pytest.approx(0.444444, rel=1e-5)
    assert w.weighted_fpr == pytest.approx(0.333333, rel=1e-5)
    assert w.weighted_recall == pytest.approx(w.accuracy)
    per = {r.class_name: r for r in evaluation.per_class_metrics(df, "prediction", "label").collect()}
    assert per["0"].precision == pytest.approx(2 / 3) and per["1"].recall == pytest.approx(0.5)
    assert per["2"].precision == 0 and per["2"].f1 == 0 and per["1"].fpr == pytest.approx(0.5)
    fit = profiling.linear_fit(df, "prediction", "label").first()
    assert fit.slope == pytest.approx(2 / 3) and fit.intercept == pytest.approx(1 / 3)


def test_naive_bayes_closed_form_matches_spark(spark):
    rows = ([(0.0, Vectors.dense([0.0, 1.0]))] * 80 + [(1.0, Vectors.dense([0.0, 1.0]))] * 20
            + [(1.0, Vectors.dense([1.0, 2.0]))] * 9 + [(0.0, Vectors.dense([1.0, 2.0]))] * 1)
    df = spark.createDataFrame(rows, ["label", "features"])
    params = {(r.label, r.feature_index): r for r in models.naive_bayes_parameters(df).collect()}
    assert params[(0.0, 0)].log_prior == pytest.approx(math.log(82 / 112))
    assert params[(0.0, 0)].log_theta == pytest.approx(math.log(2 / 85))
    fitted = models.naive_bayes().fit(df)
    assert fitted.pi[0] == pytest.approx(math.log(82 / 112))
    assert fitted.theta.toArray()[0][0] == pytest.approx(math.log(2 / 85))
    negative = spark.createDataFrame([(0.0, Vectors.dense([-1.0]))], ["label", "features"])
    with pytest.raises(ValueError):
        models.naive_bayes_parameters(negative).collect()


def test_split_is_stable_and_complete(spark):
    df = spark.range(2000).withColumnRenamed("id", "flow_id")
    a = {r.flow_id: r.split for r in splitting.split_by_key(df, "flow_id", 2018, 0.7).collect()}
    b = {r.flow_id: r.split for r in splitting.split_by_key(df.repartition(7), "flow_id", 2018, 0.7).collect()}
    assert a == b and set(a.values()) == {"train", "test"}
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.65 < share < 0.75


def test_top_k_per_group_keeps_k_and_ties(spark):
    df = spark.createDataFrame([("a", i, i % 3) for i in range(30)] + [("b", 1, 0)], "g string, id int, v int")
    top = counting.top_k_per_group(df, ["g"], 5, [F.col("v").desc(), F.col("id").asc()]).collect()
    a = [(r.id, r.rank) for r in top if r.g == "a"]
    assert a == [(2, 1), (5, 2), (8, 3), (11, 4), (14, 5)]
    assert [(r.id, r.rank) for r in top if r.g == "b"] == [(1, 1)]


def test_top_predictions_rank_by_class_probability(spark):
    rows = [(i, 0.0, Vectors.dense([p, 1 - p])) for i, p in enumerate([0.9, 0.6, 0.9, 0.7])]
    rows.append((9, 1.0, Vectors.dense([0.2, 0.8])))
    df = spark.createDataFrame(rows, ["flow_id", "prediction", "probability"])
    top = evaluation.top_predictions(df, "prediction", 0.0, "probability", 3, "flow_id").collect()
    assert [(r.rank, r.flow_id) for r in top] == [(1, 0), (2, 2), (3, 3)]


def test_row_count_and_preview(spark):
    df = spark.createDataFrame([("train", 1), ("test", 2), ("train", 3)], "split string, v int")
    assert {r.split: r.rows for r in counting.row_count(df, ["split"]).collect()} == {"train": 2, "test": 1}
    assert counting.row_count(df).first().rows == 3
    assert [r.v for r in counting.preview_rows(df, 2, ["v"]).collect()] == [1, 2]
    ranked = counting.rank_categories(counting.value_counts(df, "split"), "split").collect()
    assert [r.split for r in ranked] == ["train", "test"]


def test_box_stats_match_numpy_per_group(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    groups = {"one": [5.0], "two": [1.0, 4.0], "ties": [2.0] * 5 + [3.0] * 3, "empty": [None, None],
              "hot": [float(v) for v in rng.integers(0, 50, 3000)] + [500.0, -400.0]}
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    got = {r.g: r for r in profiling.box_stats(df, "x", by=["g"]).collect()}
    assert set(got) == set(groups)
    assert got["empty"].n == 0 and got["empty"].q1 is None and got["empty"].outliers is None
    for g, vs in groups.items():
        if g == "empty":
            continue
        v = np.array(vs, dtype=float)
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        iqr = q3 - q1
        lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        r = got[g]
        assert r.n == len(v)
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
        assert r.lower_whisker == v[v >= lo].min() and r.upper_whisker == v[v <= hi].max()
        assert r.outliers == int(((v < lo) | (v > hi)).sum())


def test_quantiles_are_exact_however_narrow_the_first_ranges(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    groups = {"wide": rng.lognormal(0, 8, 4000), "ties": rng.integers(0, 3, 3000).astype(float), "few": np.array([3.0, 1.0, 2.0, 9.0])}
    rows = [(g, float(v), 1) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, x double, w int").repartition(6)
    probs = (0.0, 0.25, 0.5, 0.999, 1.0)
    for margin in (0.03, 0.0):  # ranges without width miss their quantile at first
        got = {r.g: r for r in profiling.exact_quantiles(df, "g", probs, margin, accuracy=100).collect()}
        for g, vs in groups.items():
            assert [got[g][f"q{i}"] for i in range(5)] == pytest.approx(list(np.quantile(vs, probs)), rel=1e-12), (margin, g)


def test_box_stats_of_a_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "g string, x double")
    got = {r.g: (r.n, r.median) for r in profiling.box_stats(df, "x", by=["g"]).collect()}
    assert got == {None: (2, 2.0), "a": (1, 5.0)}


def test_density_matches_numpy_for_discrete_and_continuous(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    cases = {"discrete": [float(v) for v in rng.integers(0, 6, 400)],
             "continuous": [float(v) for v in rng.normal(0, 2, 400)]}
    for name, values in cases.items():
        df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
        got = sorted((r.point, r.x, r.density) for r in profiling.kernel_density(df, "x", grid=11).collect())
        v = np.array(values)
        h = v.std(ddof=1) * len(v) ** -0.2
        grid = np.linspace(v.min(), v.max(), 11)
        want = [np.exp(-0.5 * ((v - g) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi)) for g in grid]
        assert [p for p, _, _ in got] == list(range(11)), name
        assert [d for _, _, d in got] == pytest.approx(want, rel=1e-9), name
        assert [x for _, x, _ in got] == pytest.approx(list(grid)), name
