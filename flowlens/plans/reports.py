"""Reports on freshly fitted models, and the jobs that tune, test and renew the attack detector."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import cleaning, evaluation, features, models, profiling
from flowlens.plans import ingest, training
from flowlens.plans.flows import cleaned
from flowlens.sources.tables import read_table
from flowlens.workspace import job_path, materialize

QUALITY = "support bigint, predicted bigint, tp bigint, fpr double, recall double, precision double, f1 double"
TUNED = tuple((penalty, share) for penalty in (0.3, 0.03, 0.003) for share in (0.8, 0.0))
FOLDS = 3


def _side(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(F.col("split") == name)


def class_quality(counts: DataFrame, classes: Sequence) -> list[tuple]:
    """One-vs-rest quality of every class from confusion counts (label, prediction, n), which the classes bound.

    Returns class, support, predicted, true positives, fpr, recall, precision and F1; a ratio with a zero
    denominator is 0.
    """
    cells = [(r["label"], r["prediction"], r["n"]) for r in counts.collect()]
    total = sum(n for _, _, n in cells)

    def ratio(a: float, b: float) -> float:
        return a / b if b else 0.0

    rows = []
    for c in classes:
        support = sum(n for label, _, n in cells if label == c)
        predicted = sum(n for _, guess, n in cells if guess == c)
        tp = sum(n for label, guess, n in cells if label == guess == c)
        recall, precision = ratio(tp, support), ratio(tp, predicted)
        rows.append((c, support, predicted, tp, ratio(predicted - tp, total - support), recall, precision,
                     ratio(2 * precision * recall, precision + recall)))
    return rows


# ---------------------------------------------------------------- fitted models


def fitted_detector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """False-positive rate, recall, precision and F1 per label of all seven binary detectors on held-out flows.

    Also writes the elastic-net detector's ROC and precision-recall curves on train rows, and the test rows that
    three of the models most confidently call normal.
    """
    confident = {"ridge": 20, "naive_bayes": 20, "forest_100": 10}
    _, rows = training.encoded_rows(spark, data_dir)
    out = []
    with training.persisted(rows) as data:
        for name, make in training.COMPARED:
            model = make().fit(_side(data, "train"))
            scored = model.transform(_side(data, "test"))
            out += [(name, int(c), *rest) for c, *rest in class_quality(evaluation.confusion_counts(scored, "prediction", "label"), (0.0, 1.0))]
            if name in confident:
                top = evaluation.top_predictions(scored, "prediction", 0.0, "probability", confident[name], "flow_id")
                top.select("rank", "flow_id", "class_probability", "label").write.mode("overwrite").parquet(
                    job_path(spark, data_dir, "detector_report", "confident_normal", name))
            if name == "elastic_net":
                train = materialize(models.score_rows(model, _side(data, "train"), keep=["label"]))
                for curve in (evaluation.roc_curve, evaluation.pr_curve):
                    curve(train, "p_attack", "label").write.mode("overwrite").parquet(job_path(spark, data_dir, "detector_report", curve.__name__))
    return spark.createDataFrame(out, f"model string, label int, {QUALITY}")


def fitted_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality per attack category of four ten-class models on held-out flows, to see which attacks each one misses.

    Also writes each model's counts of true by predicted category, and the least-squares line of the true on the
    predicted category index of the tree.
    """
    flows = training.with_split(cleaned(spark, data_dir))
    slots = training.category_encoding(flows)
    names = slots.stages[0].labels
    _, encoded = training.encoded_rows(spark, data_dir)
    encoded = training.category_label_indexer(flows.select("attack_cat")).transform(encoded)
    indexed = training.spread(slots.transform(flows).select("split", "class_label", "indexed"))
    label = {"label": "class_label"}
    fits = ((indexed, {"tree": models.decision_tree(features="indexed", maxDepth=5, **label)}),
            (encoded, {"forest": models.random_forest(**label), "softmax": models.logistic_multinomial(**label), "naive_bayes": models.naive_bayes(**label)}))
    out, confusion = [], []
    for rows, estimators in fits:
        with training.persisted(rows) as data:
            for name, estimator in estimators.items():
                scored = estimator.fit(_side(data, "train")).transform(_side(data, "test"))
                counts = materialize(evaluation.confusion_counts(scored, "prediction", "class_label").withColumnRenamed("class_label", "label"))
                confusion.append(counts.withColumn("model", F.lit(name)))
                out += [(name, names[int(c)], *rest) for c, *rest in class_quality(counts, [float(i) for i in range(len(names))])]
                if name == "tree":
                    profiling.linear_fit(scored, "prediction", "class_label").write.mode("overwrite").parquet(
                        job_path(spark, data_dir, "category_report", "tree_line"))
    named = F.array(*map(F.lit, names))
    reduce(DataFrame.union, confusion).select(
        "model", named[F.col("label").cast("int")].alias("true_cat"), named[F.col("prediction").cast("int")].alias("predicted_cat"), "n"
    ).write.mode("overwrite").parquet(job_path(spark, data_dir, "category_report", "confusion"))
    return spark.createDataFrame(out, f"model string, class_name string, {QUALITY}")


def category_coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named coefficients and intercept (feature_index -1) of the softmax model, one set per attack category."""
    encoding, rows = training.encoded_rows(spark, data_dir)
    labels = training.category_label_indexer(rows.select("attack_cat"))
    with training.persisted(labels.transform(rows)) as data:
        model = models.logistic_multinomial(label="class_label").fit(_side(data, "train"))
    names = features.encoding_feature_names(encoding, training.CATEGORICAL, training.NUMERIC)
    out = []
    for category, weights, intercept in zip(labels.stages[0].labels, model.coefficientMatrix.toArray().tolist(), model.interceptVector, strict=True):
        out += [(category, i, name, w) for i, (name, w) in enumerate(zip(names, weights, strict=True))]
        out.append((category, -1, "intercept", float(intercept)))
    return spark.createDataFrame(out, "class_name string, feature_index int, feature string, coefficient double")


# ---------------------------------------------------------------- features


def rank_sum_test(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Per column, whether rows labelled 1 have greater values than the others: area under the curve and z score.

    Works on row counts per distinct value, ranked in balanced ranges, so no task sorts a whole column.
    Both figures are NULL without rows of either label; z also for a constant column.
    """
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"), F.col(label).alias("side"))
                                         for c in cols])))
    counts = materialize(evaluation.score_counts(cells, "x", "side", ["column_name"]))
    areas = evaluation.cumulative_counts(counts, ["column_name"]).withColumn("t", (F.col("pos") + F.col("neg")).cast("double"))
    sums = areas.groupBy("column_name").agg(
        F.sum("pos").alias("n_attack"), F.sum("neg").alias("n_normal"), F.count("*").alias("distinct"), F.sum(F.expr("t * t * t - t")).alias("ties"),
        F.sum(F.expr("double(neg) * (cum_pos - pos / 2.0D)")).alias("above"))
    named = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    found = named.join(sums, "column_name", "left").na.fill(0, ["n_attack", "n_normal"]).withColumns(
        {"pairs": F.expr("double(n_attack) * n_normal"), "N": F.expr("double(n_attack + n_normal)")})
    auc = F.try_divide("above", "pairs")
    sigma = F.sqrt(F.col("pairs") / 12 * (F.col("N") + 1 - F.try_divide(F.col("ties"), F.col("N") * (F.col("N") - 1))))
    return found.select("column_name", "n_attack", "n_normal", auc.alias("auc"),
                        F.when(F.col("distinct") > 1, F.try_divide((auc - 0.5) * F.col("pairs"), sigma)).alias("z"))


def feature_separation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-sum test of every numeric flow column between attack and normal flows."""
    flows = cleaned(spark, data_dir).withColumn("attack", F.when(F.col("attack_label") == "1", 1).otherwise(0))
    return rank_sum_test(flows, training.NUMERIC, "attack")


# ---------------------------------------------------------------- detector upkeep


def score_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw probe exports: parse the lines, quarantine bad ones, and apply the saved detector to the good ones."""
    encoding, model = training.saved_detector(spark, data_dir)
    lines = job_path(spark, data_dir, "scores", "export_lines")
    ingest.ingest_lines(read_table(spark, data_dir, "export_lines"), lines)
    flows = ingest.typed_table(spark, lines).withColumn("flow_id", F.lit(None).cast("bigint"))
    rows = encoding.transform(cleaning.clean_flows(flows, keep=["file_name", "line_no"]))
    path = job_path(spark, data_dir, "scores", "export_files")
    models.score_rows(model, rows, keep=["file_name", "line_no"]).select(
        "file_name", "line_no", "p_attack", F.when(F.col("p_attack") >= 0.5, 1).otherwise(0).alias("prediction")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each week but the first, the detector trained on all earlier flows and tested on that week's.

    Weeks start on Monday (UTC) by start time.  Both figures are NULL while the earlier flows hold one label.
    """
    day = F.date_from_unix_date(F.floor(F.col("Stime") / 86400).cast("int"))
    flows = cleaned(spark, data_dir).withColumns({"week": F.trunc(day, "week"), "label": F.when(F.col("attack_label") == "1", 1.0).otherwise(0.0)})
    out, seen, attacks = [], 0, 0
    with training.persisted(training.spread(flows)) as data:
        weeks = data.groupBy("week").agg(F.count("*").alias("n"), F.sum("label").cast("bigint").alias("attacks")).orderBy("week").collect()
        for w in weeks:
            auc = accuracy = None
            if 0 < attacks < seen:
                earlier = data.where(F.col("week") < w["week"])
                encoding = features.binary_encoding(training.CATEGORICAL, training.NUMERIC).fit(earlier)
                model = models.logistic_ridge().fit(encoding.transform(earlier).select("label", "features"))
                scored = materialize(models.score_rows(model, encoding.transform(data.where(F.col("week") == w["week"])), keep=["label"]))
                auc = evaluation.area_under_roc(scored, "p_attack", "label").first()["auc"]
                accuracy = scored.agg(F.avg(((F.col("p_attack") >= 0.5) == (F.col("label") == 1)).cast("double"))).first()[0]
            if seen:
                out.append((w["week"], seen, w["n"], w["attacks"], auc, accuracy))
            seen, attacks = seen + w["n"], attacks + w["attacks"]
    return spark.createDataFrame(out, "week_start date, train_rows bigint, test_rows bigint, attack_rows bigint, auc double, accuracy double")


def detector_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the logistic detector's penalty by three-fold cross-validation on train flows, test it and save it.

    Copies of a flow share a fold.  All folds' scores are ranked in one pass, and test rows serve only the
    chosen setting.
    """
    def detector(setting: tuple[float, float]):
        return models.logistic_elastic_net(maxIter=20, regParam=setting[0], elasticNetParam=setting[1])

    _, rows = training.encoded_rows(spark, data_dir)
    with training.persisted(rows.withColumn("fold", F.pmod(F.xxhash64("flow_id"), F.lit(FOLDS)))) as data:
        train = _side(data, "train")
        scored = []
        for fold in range(FOLDS):
            rest, held = train.where(F.col("fold") != fold), train.where(F.col("fold") == fold)
            scored += [models.score_rows(detector(s).fit(rest), held, keep=["label"]).select("label", "p_attack", F.lit(fold).alias("fold"), F.lit(i).alias("setting"))
                       for i, s in enumerate(TUNED)]
        areas = evaluation.area_under_roc(reduce(DataFrame.union, scored), "p_attack", "label", ["setting", "fold"])
        means = {r["setting"]: r["auc"] for r in areas.groupBy("setting").agg(F.avg("auc").alias("auc")).collect()}
        best = max(range(len(TUNED)), key=lambda i: (means.get(i) or 0.0, TUNED[i]))
        model = detector(TUNED[best]).fit(train)
        test = evaluation.area_under_roc(models.score_rows(model, _side(data, "test"), keep=["label"]), "p_attack", "label").first()
    model.write().overwrite().save(job_path(spark, data_dir, "models", "tuned_detector"))
    return spark.createDataFrame([(*s, means.get(i), i == best, test["auc"] if test and i == best else None) for i, s in enumerate(TUNED)],
                                 "regularisation double, l1_share double, mean_auc double, chosen boolean, test_auc double")


def retrain_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the detector on captured and on analyst-corrected labels, test both on corrected ones, save the better."""
    _, rows = training.encoded_rows(spark, data_dir)
    reviewed = ingest.review_label_upsert(spark, data_dir).select("flow_id", F.when(F.col("attack_label") == "1", 1.0).otherwise(0.0).alias("corrected"))
    out, fitted = [], {}
    with training.persisted(rows.join(reviewed, "flow_id")) as data:
        sizes = data.agg(F.count_if(F.col("split") == "train"), F.count_if(F.col("split") == "test"),
                         F.count_if((F.col("split") == "train") & (F.col("label") != F.col("corrected")))).first()
        for name, label in (("capture", "label"), ("review", "corrected")):
            fitted[name] = models.logistic_ridge(label=label).fit(_side(data, "train"))
            scored = materialize(models.score_rows(fitted[name], _side(data, "test"), keep=["corrected"]))
            auc = evaluation.area_under_roc(scored, "p_attack", "corrected").first()["auc"]
            accuracy = scored.agg(F.avg(((F.col("p_attack") >= 0.5) == (F.col("corrected") == 1)).cast("double"))).first()[0]
            out.append((name, *sizes, auc, accuracy))
    best = max(reversed(out), key=lambda r: r[4] or 0.0)[0]
    fitted[best].write().overwrite().save(job_path(spark, data_dir, "models", "reviewed_detector"))
    return spark.createDataFrame([(*r, r[0] == best) for r in out],
                                 "model string, train_rows bigint, test_rows bigint, corrected_rows bigint, auc double, accuracy double, saved boolean")
