"""Model jobs: splits, encodings, binary detectors and attack-category classifiers.

The binary detectors share one encoded table: cleaned flows split 70/30 by a hash
of flow_id, proto and service one-hot encoded with categories fitted on train
rows, and the 40 numeric model columns (NULL as 0).  The encoded rows are
persisted once per job and released when the job ends; their lineage is a scan
and projections, so a lost block is cheap to rebuild.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, LogisticRegressionModel
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens import schema
from flowlens.operators import counting, evaluation, features, model_store, models, splitting
from flowlens.plans.flows import CLEAN_FLOWS_CTE, cleaned, raw_flows
from flowlens.workspace import job_path, materialize

CATEGORICAL = list(schema.CATEGORICAL_FEATURES)
NUMERIC = list(schema.NUMERIC_MODEL_COLUMNS)
CATEGORY_FEATURES = list(schema.CATEGORY_MODEL_COLUMNS)


def with_split(flows: DataFrame) -> DataFrame:
    """Add the repeatable 70/30 side of each flow (seed 2018)."""
    return splitting.split_by_key(flows, "flow_id", schema.SPLIT_SEED, schema.TRAIN_SHARE)


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows (repeats kept) with split and binary label."""
    rows = with_split(cleaned(spark, data_dir))
    return rows.withColumn("label", F.when(F.col("attack_label") == "1", 1.0).otherwise(0.0))


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows evenly, once, over partitions whose number follows their bytes, since a fit passes over them many times."""
    return df.hint("rebalance")


@contextmanager
def persisted(df: DataFrame):
    """Keep ``df`` in memory (spilling to disk) for the duration of a job."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


# ---------------------------------------------------------------- splits


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of every distinct flow: 'train' or 'test', repeatable by key."""
    ids = cleaned(spark, data_dir).select("flow_id").distinct()
    return with_split(ids)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on the train and test sides (repeats counted); both sides always listed."""
    rows = with_split(cleaned(spark, data_dir).select("flow_id"))
    agg = rows.agg(F.count_if(F.col("split") == "train").alias("train"),
                   F.count_if(F.col("split") == "test").alias("test"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("train").alias("split"), F.col("train").alias("rows")),
        F.struct(F.lit("test").alias("split"), F.col("test").alias("rows")))))


def class_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cleaned attack category within the train and test sides."""
    rows = with_split(cleaned(spark, data_dir).select("flow_id", "attack_cat"))
    counts = counting.value_counts(rows, ["split", "attack_cat"], name="rows")
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("split"))
    return counts.withColumn("share", share)


# ---------------------------------------------------------------- encodings


def category_index_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered indexes of proto, service, attack_cat and attack_label."""
    return features.frequency_index(cleaned(spark, data_dir), ["proto", "service", "attack_cat", "attack_label"])


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vectors of proto and service with the last category dropped."""
    flows = cleaned(spark, data_dir).select("flow_id", *CATEGORICAL)
    _, out = features.one_hot_encode(flows, CATEGORICAL)
    return out.select("flow_id", "proto_vec", "service_vec")


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 attack-category features of every row as one array (NULL as 0)."""
    flows = cleaned(spark, data_dir)
    return features.assemble_features(flows, CATEGORY_FEATURES).select("flow_id", "features")


def _category_vectors(flows: DataFrame) -> DataFrame:
    return features.to_vector(features.assemble_features(flows, CATEGORY_FEATURES))


def categorical_slot_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical slots (at most 15 values) of the 24-feature vectors and their value numbering."""
    vectors = _category_vectors(cleaned(spark, data_dir)).select("features")
    rows = [] if vectors.isEmpty() else features.slot_maps(features.vector_indexer(15).fit(vectors), CATEGORY_FEATURES)
    return spark.createDataFrame(rows, "slot int, feature string, value double, category int")


def fit_binary_encoding(rows: DataFrame) -> PipelineModel:
    """Fit the binary detector's encoding on the train rows of ``rows``."""
    return features.binary_encoding(CATEGORICAL, NUMERIC).fit(rows.where(F.col("split") == "train"))


def encoded_rows(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Fitted encoding and the encoded rows: flow_id, split, label, attack_cat, features."""
    rows = model_rows(spark, data_dir)
    encoding = fit_binary_encoding(rows)
    out = encoding.transform(rows).select("flow_id", "split", "label", "attack_cat", "features")
    return encoding, spread(out)


def encoded_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded flows for the binary detector, features as an array of doubles."""
    _, rows = encoded_rows(spark, data_dir)
    return rows.select("flow_id", "split", "label", vector_to_array("features").alias("features"))


# ---------------------------------------------------------------- binary detectors


def binary_report(model, rows: DataFrame) -> dict:
    """Counts per side and held-out AUC, accuracy and weighted F1 of a fitted detector.

    The model scores the test rows once; the scores are materialised and every
    metric reads them.
    """
    sides = rows.groupBy().agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                              F.count_if(F.col("split") == "test").alias("test_rows")).first()
    test = rows.where(F.col("split") == "test")
    scored = materialize(models.score_rows(model, test, keep=["flow_id", "label"]).select(
        "flow_id", "label", "p_attack",
        F.when(F.col("p_attack") >= 0.5, 1.0).otherwise(0.0).alias("prediction")))
    auc = evaluation.area_under_roc(scored, "p_attack", "label").first()["auc"]
    weighted = evaluation.weighted_metrics(scored, "prediction", "label").first()
    return dict(train_rows=sides["train_rows"], test_rows=sides["test_rows"], auc=auc,
                accuracy=weighted["accuracy"], weighted_f1=weighted["weighted_f1"], scored=scored)


REPORT_SCHEMA = "train_rows bigint, test_rows bigint, auc double, accuracy double, weighted_f1 double"


def _single_detector(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    _, rows = encoded_rows(spark, data_dir)
    with persisted(rows) as data:
        model = estimator.fit(data.where(F.col("split") == "train"))
        r = binary_report(model, data)
    return spark.createDataFrame(
        [(r["train_rows"], r["test_rows"], r["auc"], r["accuracy"], r["weighted_f1"])], REPORT_SCHEMA)


def logistic_ridge_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary detector by L2-penalised logistic regression, scored on held-out flows."""
    return _single_detector(spark, data_dir, models.logistic_ridge())


def decision_tree_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary detector by one depth-3 tree, ranked by leaf probability."""
    return _single_detector(spark, data_dir, models.decision_tree(maxDepth=3))


def random_forest_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary detector by a default random forest (20 trees, depth 5)."""
    return _single_detector(spark, data_dir, models.random_forest())


def random_forest_wide_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary detector by a 100-tree, depth-4 random forest."""
    return _single_detector(spark, data_dir, models.random_forest(numTrees=100, maxDepth=4))


def boosted_trees_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary detector by gradient-boosted trees (10 iterations, depth 5)."""
    return _single_detector(spark, data_dir, models.boosted_trees())


COMPARED = (
    ("elastic_net", models.logistic_elastic_net),
    ("ridge", models.logistic_ridge),
    ("tree", lambda: models.decision_tree(maxDepth=3)),
    ("forest", models.random_forest),
    ("forest_100", lambda: models.random_forest(numTrees=100, maxDepth=4)),
    ("boosted", models.boosted_trees),
    ("naive_bayes", models.naive_bayes),
)


def binary_detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven binary detectors fitted and scored on the same split and encoding."""
    _, rows = encoded_rows(spark, data_dir)
    out = []
    with persisted(rows) as data:
        train = data.where(F.col("split") == "train")
        for name, make in COMPARED:
            r = binary_report(make().fit(train), data)
            out.append((name, r["auc"], r["accuracy"], r["weighted_f1"]))
    return spark.createDataFrame(out, "model string, auc double, accuracy double, weighted_f1 double")


def naive_bayes_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form multinomial naive Bayes parameters of the binary label (smoothing 1)."""
    _, rows = encoded_rows(spark, data_dir)
    return models.naive_bayes_parameters(rows.where(F.col("split") == "train"), "label", "features", 1.0,
                                         classes=(0.0, 1.0))


def _detector_base(spark: SparkSession, data_dir: str) -> str:
    return job_path(spark, data_dir, "models", "binary_detector")


def fit_detector(encoding: PipelineModel, data: DataFrame, run: str) -> LogisticRegressionModel:
    """Fit the elastic-net detector on the train rows of ``data`` and save it to ``run`` with its encoding and tables."""
    spark = data.sparkSession
    model = models.logistic_elastic_net().fit(data.where(F.col("split") == "train"))
    names = features.encoding_feature_names(encoding, CATEGORICAL, NUMERIC)
    encoding.write().save(f"{run}/encoding")
    model.write().save(f"{run}/model")
    spark.createDataFrame(models.objective_rows(model), "iteration int, objective double").coalesce(1).write.parquet(f"{run}/objective")
    spark.createDataFrame(models.coefficient_rows(model, names), "feature_index int, feature string, coefficient double") \
        .coalesce(1).write.parquet(f"{run}/coefficients")
    return model


def binary_detector_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole binary job: clean, split, encode on train rows, fit the elastic-net detector,
    evaluate on test rows; save encoding, model and test predictions, and put them in use."""
    base = _detector_base(spark, data_dir)
    run, rows_seen = model_store.new_run(base), model_store.fingerprint(raw_flows(spark, data_dir))
    encoding, rows = encoded_rows(spark, data_dir)
    with persisted(rows) as data:
        model = fit_detector(encoding, data, run)
        r = binary_report(model, data)
        auc_train = evaluation.area_under_roc(
            models.score_rows(model, data.where(F.col("split") == "train"), keep=["label"]), "p_attack", "label").first()["auc"]
    r["scored"].select("flow_id", F.col("p_attack").alias("probability"),
                       F.col("prediction").cast("int").alias("prediction")).write.parquet(f"{run}/predictions")
    model_store.list_run(spark, base, run, rows_seen, in_use=True)
    return spark.createDataFrame(
        [(r["train_rows"], r["test_rows"], auc_train, r["auc"], r["accuracy"])],
        "train_rows bigint, test_rows bigint, auc_train double, auc_test double, accuracy_test double")


def saved_detector(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, LogisticRegressionModel]:
    """The encoding and detector in use; trains them first when there is none."""
    base = _detector_base(spark, data_dir)
    if model_store.latest_run(spark, base) is None:
        binary_detector_training(spark, data_dir)
    run = model_store.latest_run(spark, base)
    return PipelineModel.load(f"{run}/encoding"), LogisticRegressionModel.load(f"{run}/model")


def _fitted_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table about the detector fitted on the flows as they are now; the one in use stays in use."""
    base, rows_seen = _detector_base(spark, data_dir), model_store.fingerprint(raw_flows(spark, data_dir))
    run = model_store.latest_run(spark, base, rows_seen)
    if run is None:
        run = model_store.new_run(base)
        encoding, rows = encoded_rows(spark, data_dir)
        with persisted(rows) as data:
            fit_detector(encoding, data, run)
        model_store.list_run(spark, base, run, rows_seen, in_use=False)
    return spark.read.parquet(f"{run}/{name}")


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named coefficients and intercept of the elastic-net detector, fitted on the current flows."""
    return _fitted_table(spark, data_dir, "coefficients")


def objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised training loss per iteration of the elastic-net detector's fit."""
    return _fitted_table(spark, data_dir, "objective")


def score_test_flows(encoding: PipelineModel, model: LogisticRegressionModel, flows: DataFrame) -> DataFrame:
    """Score cleaned flows on the test side with a fitted encoding and detector."""
    rows = with_split(flows).where(F.col("split") == "test")
    scored = models.score_rows(model, encoding.transform(rows), keep=["flow_id"])
    return scored.select("flow_id", "p_attack", F.when(F.col("p_attack") >= 0.5, 1).otherwise(0).alias("prediction"))


def score_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every held-out flow row with the saved detector, without refitting; the
    predictions are written and returned."""
    encoding, model = saved_detector(spark, data_dir)
    path = job_path(spark, data_dir, "scores", "score_flows")
    score_test_flows(encoding, model, cleaned(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_importance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of every encoded feature in the forest and boosted-tree detectors.

    Both are fitted on the train rows of the shared encoding; importances of a
    model sum to 1 and are named as in the coefficient table.
    """
    encoding, rows = encoded_rows(spark, data_dir)
    names = features.encoding_feature_names(encoding, CATEGORICAL, NUMERIC)
    out = []
    with persisted(rows) as data:
        train = data.where(F.col("split") == "train")
        for name, make in (("forest", models.random_forest), ("boosted", models.boosted_trees)):
            weights = make().fit(train).featureImportances.toArray().tolist()
            out += [(name, i, names[i], float(w)) for i, w in enumerate(weights)]
    return spark.createDataFrame(out, "model string, feature_index int, feature string, importance double")


# ---------------------------------------------------------------- attack categories


def category_label_indexer(flows: DataFrame) -> PipelineModel:
    """Index of attack_cat over all rows: most frequent first, ties alphabetical."""
    return Pipeline(stages=[StringIndexer(inputCol="attack_cat", outputCol="class_label",
                                          stringOrderType="frequencyDesc")]).fit(flows)


def _category_report(spark: SparkSession, data_dir: str, estimator) -> tuple[dict, object]:
    encoding, rows = encoded_rows(spark, data_dir)
    labels = category_label_indexer(rows.select("attack_cat"))
    data = labels.transform(rows)
    with persisted(data) as d:
        train = d.where(F.col("split") == "train")
        test = d.where(F.col("split") == "test")
        model = estimator.fit(train)
        scored = materialize(model.transform(test).select("class_label", "prediction"))
        sides = d.groupBy().agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                F.count_if(F.col("split") == "test").alias("test_rows")).first()
        w = evaluation.weighted_metrics(scored, "prediction", "class_label").first()
    classes = len(labels.stages[0].labels)
    return dict(train_rows=sides["train_rows"], test_rows=sides["test_rows"], classes=classes,
                accuracy=w["accuracy"], weighted_f1=w["weighted_f1"]), model


def multinomial_logistic_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-class softmax regression with the elastic-net settings on the binary encoding."""
    r, model = _category_report(spark, data_dir, models.logistic_multinomial(label="class_label"))
    return spark.createDataFrame(
        [(r["classes"], model.coefficientMatrix.numRows, r["accuracy"], r["weighted_f1"])],
        "classes int, coefficient_rows int, accuracy double, weighted_f1 double")


def random_forest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-class default random forest on the binary encoding."""
    r, _ = _category_report(spark, data_dir, models.random_forest(label="class_label"))
    return spark.createDataFrame([(r["train_rows"], r["test_rows"], r["accuracy"], r["weighted_f1"])],
                                 "train_rows bigint, test_rows bigint, accuracy double, weighted_f1 double")


def naive_bayes_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form naive Bayes parameters of the attack-category index on train rows."""
    _, rows = encoded_rows(spark, data_dir)
    labels = category_label_indexer(rows.select("attack_cat"))
    train = labels.transform(rows).where(F.col("split") == "train")
    return models.naive_bayes_parameters(train, "class_label", "features", 1.0)


def category_encoding(flows: DataFrame) -> PipelineModel:
    """Label index and 24-feature vector with categorical slots, fitted on all rows."""
    return Pipeline(stages=[
        StringIndexer(inputCol="attack_cat", outputCol="class_label", stringOrderType="frequencyDesc"),
        features.fill_numeric(CATEGORY_FEATURES),
        VectorAssembler(inputCols=[f"{c}_num" for c in CATEGORY_FEATURES], outputCol="features"),
        features.vector_indexer(15),
    ]).fit(flows)


def fit_category_tree(spark: SparkSession, data_dir: str, in_use: bool) -> tuple[str, dict]:
    """Fit label and slot indexes on all rows and a depth-5 tree on train rows; the run's folder and row counts.

    The run holds the indexes, the tree and every test row's true and predicted category with the leaf it reached.
    """
    base, rows_seen = job_path(spark, data_dir, "models", "category_tree"), model_store.fingerprint(raw_flows(spark, data_dir))
    run = model_store.new_run(base)
    rows = spread(with_split(cleaned(spark, data_dir)))
    encoding = category_encoding(rows)
    data = encoding.transform(rows).select("flow_id", "split", "attack_cat", "class_label", "indexed")
    tree = models.decision_tree(label="class_label", features="indexed", maxDepth=5, leafCol="leaf")
    with persisted(data) as d:
        model = tree.fit(d.where(F.col("split") == "train"))
        named = IndexToString(inputCol="prediction", outputCol="predicted_cat", labels=encoding.stages[0].labels)
        test = named.transform(model.transform(d.where(F.col("split") == "test")))
        test.select("flow_id", F.col("attack_cat").alias("true_cat"), "predicted_cat", F.col("leaf").cast("int").alias("leaf_id")) \
            .write.parquet(f"{run}/predictions")
        sides = d.groupBy().agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                F.count_if(F.col("split") == "test").alias("test_rows")).first()
    encoding.write().save(f"{run}/encoding")
    model.write().save(f"{run}/tree")
    model_store.list_run(spark, base, run, rows_seen, in_use)
    return run, sides.asDict() | {"classes": len(encoding.stages[0].labels)}


def attack_category_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ten-class job: fit label and slot indexes on all rows, a depth-5 tree on train
    rows, held-out accuracy; saves indexes, tree and test predictions, and puts them in use."""
    run, sizes = fit_category_tree(spark, data_dir, in_use=True)
    found = evaluation.accuracy(spark.read.parquet(f"{run}/predictions"), "predicted_cat", "true_cat").first()
    return spark.createDataFrame(
        [(sizes["train_rows"], sizes["test_rows"], sizes["classes"], found["accuracy"], found["error"])],
        "train_rows bigint, test_rows bigint, classes int, accuracy double, test_error double")


def workflow_random_split_category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-class tree in its exploratory form: indexes fitted on all rows,
    an unseeded 70/30 row-level random split, a default tree and test accuracy."""
    rows = spread(cleaned(spark, data_dir))
    encoding = category_encoding(rows)
    data = encoding.transform(rows).select("class_label", "indexed")
    with persisted(data) as d:
        train, test = splitting.random_split(d, [0.7, 0.3])
        model = models.decision_tree(label="class_label", features="indexed", maxDepth=5).fit(train)
        scored = model.transform(test)
        acc = evaluation.accuracy(scored, "prediction", "class_label").first()
        n_train = train.count()
    accuracy = acc["accuracy"] if acc else None
    return spark.createDataFrame(
        [(n_train, acc["rows"] if acc else 0, len(encoding.stages[0].labels), accuracy,
          None if accuracy is None else 1.0 - accuracy)],
        "train_rows bigint, test_rows bigint, classes int, accuracy double, test_error double")


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per leaf of the ten-class tree: rule, depth, class, and the test rows that reach it.

    The tree is the one fitted on the flows as they are now, fitted anew if there is none.  The tree itself says
    which leaf a row reaches, so every test row counts under exactly one rule.
    """
    base = job_path(spark, data_dir, "models", "category_tree")
    run = model_store.latest_run(spark, base, model_store.fingerprint(raw_flows(spark, data_dir)))
    run = run or fit_category_tree(spark, data_dir, in_use=False)[0]
    encoding, tree = PipelineModel.load(f"{run}/encoding"), DecisionTreeClassificationModel.load(f"{run}/tree")
    labels = encoding.stages[0].labels
    slot_values = {int(s): {int(c): float(v) for v, c in m.items()} for s, m in encoding.stages[-1].categoryMaps.items()}
    leaves = spark.createDataFrame(
        [(i, rule, depth, labels[int(c)]) for i, (rule, depth, c) in enumerate(models.tree_leaf_rules(tree, CATEGORY_FEATURES, slot_values))],
        "leaf_id int, rule string, depth int, predicted string")
    reached = spark.read.parquet(f"{run}/predictions").groupBy("leaf_id").agg(
        F.count("*").alias("test_rows"), F.count_if(F.col("true_cat") == F.col("predicted_cat")).alias("correct"))
    return leaves.join(reached, "leaf_id", "left").na.fill(0, ["test_rows", "correct"])


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What the split and encoding jobs return, stated over the input tables; tests compare them.

_SIDE_SQL = ("CASE WHEN CAST('0x' || substr(md5('2018:' || CAST(flow_id AS VARCHAR)), 1, 8) AS BIGINT)"
             " / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END")

SPLIT_CTE = f"{CLEAN_FLOWS_CTE}, sided AS (SELECT *, {_SIDE_SQL} AS split FROM clean)"

TRAIN_TEST_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT DISTINCT flow_id, split FROM sided"

SPLIT_SIZES_SQL = f"""WITH {SPLIT_CTE}
SELECT 'train' AS split, count_if(split = 'train') AS rows FROM sided
UNION ALL SELECT 'test', count_if(split = 'test') FROM sided"""

CLASS_BALANCE_BY_SPLIT_SQL = f"""WITH {SPLIT_CTE}, c AS (SELECT split, attack_cat, count(*) AS rows FROM sided GROUP BY ALL)
SELECT split, attack_cat, rows, rows / sum(rows) OVER (PARTITION BY split) AS share FROM c"""

_INDEX_COLUMNS = ("proto", "service", "attack_cat", "attack_label")

CATEGORY_INDEX_MAP_SQL = f"WITH {CLEAN_FLOWS_CTE}, c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM clean GROUP BY 2"
    for c in _INDEX_COLUMNS) + """)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS INTEGER) AS index
FROM c"""


def _doubles_sql(cols) -> str:
    return "[" + ", ".join(f'coalesce(CAST("{c}" AS DOUBLE), 0.0)' for c in cols) + "]"


ASSEMBLE_FEATURE_VECTORS_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT flow_id, {_doubles_sql(CATEGORY_FEATURES)} AS features FROM clean"""


def _index_cte(col: str, source: str, where: str = "") -> str:
    return (f"idx_{col} AS (SELECT {col} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 AS INTEGER)"
            f" AS i, count(*) OVER () AS k FROM {source} {where} GROUP BY {col})")


ONE_HOT_ENCODING_SQL = f"""WITH {CLEAN_FLOWS_CTE}, {_index_cte('proto', 'clean')}, {_index_cte('service', 'clean')}
SELECT c.flow_id,
  list_transform(range(p.k - 1), lambda j: CASE WHEN j = p.i THEN 1.0 ELSE 0.0 END) AS proto_vec,
  list_transform(range(s.k - 1), lambda j: CASE WHEN j = s.i THEN 1.0 ELSE 0.0 END) AS service_vec
FROM clean c JOIN idx_proto p ON c.proto = p.v JOIN idx_service s ON c.service = s.v"""

ENCODED_CTE = f"""{SPLIT_CTE},
{_index_cte('proto', 'sided', "WHERE split = 'train'")}, {_index_cte('service', 'sided', "WHERE split = 'train'")},
kp AS (SELECT count(*) AS k FROM idx_proto), ks AS (SELECT count(*) AS k FROM idx_service),
enc AS (
  SELECT d.flow_id, d.split, d.attack_cat, CASE WHEN d.attack_label = '1' THEN 1.0 ELSE 0.0 END AS label,
    list_concat(
      list_transform(range(kp.k), lambda j: CASE WHEN j = p.i THEN 1.0 ELSE 0.0 END),
      list_transform(range(ks.k), lambda j: CASE WHEN j = s.i THEN 1.0 ELSE 0.0 END),
      {_doubles_sql(NUMERIC)}) AS features
  FROM sided d CROSS JOIN kp CROSS JOIN ks
  LEFT JOIN idx_proto p ON d.proto = p.v LEFT JOIN idx_service s ON d.service = s.v)"""

ENCODED_TRAINING_TABLE_SQL = f"WITH {ENCODED_CTE} SELECT flow_id, split, label, features FROM enc"


def _naive_bayes_sql(label: str, extra: str = "") -> str:
    return f"""WITH {ENCODED_CTE}{extra},
cells AS (SELECT {label} AS label, CAST(j - 1 AS INTEGER) AS feature_index, features[j] AS v
          FROM enc, range(1, len(features) + 1) AS r(j) WHERE split = 'train'),
per AS (SELECT label, count(*) AS n_c FROM enc WHERE split = 'train' GROUP BY 1),
sums AS (SELECT label, feature_index, sum(v) AS s FROM cells GROUP BY ALL),
tot AS (SELECT label, sum(s) AS total, count(*) AS d FROM sums GROUP BY label),
g AS (SELECT sum(n_c) AS N, count(*) AS K FROM per)
SELECT CAST(sums.label AS DOUBLE) AS label, sums.feature_index,
       ln((per.n_c + 1.0) / (g.N + g.K * 1.0)) AS log_prior,
       ln((sums.s + 1.0) / (tot.total + tot.d * 1.0)) AS log_theta
FROM sums JOIN per USING (label) JOIN tot USING (label) CROSS JOIN g"""


NAIVE_BAYES_DETECTOR_SQL = _naive_bayes_sql("label")

NAIVE_BAYES_CATEGORIES_SQL = _naive_bayes_sql(
    "(SELECT i FROM cat_idx WHERE cat_idx.v = enc.attack_cat)",
    ",\ncat_idx AS (SELECT attack_cat AS v, row_number() OVER (ORDER BY count(*) DESC, attack_cat) - 1 AS i"
    " FROM clean GROUP BY attack_cat)").replace(
    "per AS (SELECT label, count(*) AS n_c FROM enc WHERE split = 'train' GROUP BY 1)",
    "per AS (SELECT (SELECT i FROM cat_idx WHERE cat_idx.v = enc.attack_cat) AS label, count(*) AS n_c"
    " FROM enc WHERE split = 'train' GROUP BY 1)")


def _slot_values_sql() -> str:
    parts = [f'SELECT DISTINCT {i} AS slot, \'{c}\' AS feature, coalesce(CAST("{c}" AS DOUBLE), 0.0) AS value FROM clean'
             for i, c in enumerate(CATEGORY_FEATURES)]
    return " UNION ALL ".join(parts)


CATEGORICAL_SLOT_MAPS_SQL = f"""WITH {CLEAN_FLOWS_CTE}, v AS ({_slot_values_sql()}),
c AS (SELECT slot, count(*) AS k, max(CASE WHEN value = 0 THEN 1 ELSE 0 END) AS has0 FROM v GROUP BY slot)
SELECT CAST(slot AS INTEGER) AS slot, feature, value,
       CAST(CASE WHEN value = 0 THEN 0
                 ELSE has0 + row_number() OVER (PARTITION BY slot, value = 0 ORDER BY value) - 1 END AS INTEGER)
         AS category
FROM v JOIN c USING (slot) WHERE k <= 15"""
