"""Jobs around the detector's alerts: why they were raised, from which score on, and what happens with new kinds of attack."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import evaluation, features, model_store, models
from flowlens.plans import training
from flowlens.plans.flows import raw_flows
from flowlens.workspace import job_path, materialize

REASONS = 3


def alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features that raised the attack score of each held-out alert most.

    A feature's contribution is its coefficient times how far the flow's value lies from the mean over train rows.
    """
    encoding, rows = training.encoded_rows(spark, data_dir)
    names = features.encoding_feature_names(encoding, training.CATEGORICAL, training.NUMERIC)
    with training.persisted(rows) as data:
        train = data.where(F.col("split") == "train")
        model = models.logistic_ridge().fit(train)
        weights = F.lit(model.coefficients.toArray().tolist())
        means = F.lit(train.select(Summarizer.mean(F.col("features"))).first()[0].toArray().tolist())

        def reason(value, i):  # greatest contribution first, then the first feature
            return F.struct((F.get(weights, i) * (value - F.get(means, i))).alias("contribution"), (-i).alias("place"), value.alias("value"))

        alerts = models.score_rows(model, data.where(F.col("split") == "test"), keep=["flow_id", "features"]).where(F.col("p_attack") >= 0.5)
        reasons = F.slice(F.sort_array(F.transform(vector_to_array("features"), reason), asc=False), 1, REASONS)
        found = materialize(alerts.select("flow_id", "p_attack", reasons.alias("reasons")).dropDuplicates(["flow_id"]))
    ranked = found.select("flow_id", "p_attack", F.posexplode("reasons").alias("at", "r"))
    return ranked.select("flow_id", (F.col("at") + 1).alias("rank"), "p_attack", F.get(F.lit(names), -F.col("r.place")).alias("feature"),
                         "r.value", "r.contribution")


def alert_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the score from which the detector raises an alert by F1 on train flows, and test it on held-out flows.

    Saves the model with the chosen threshold.  The default of 0.5 is reported beside it.
    """
    base, rows_seen = job_path(spark, data_dir, "models", "tuned_threshold"), model_store.fingerprint(raw_flows(spark, data_dir))
    encoding, rows = training.encoded_rows(spark, data_dir)
    with training.persisted(rows) as data:
        model = models.logistic_elastic_net().fit(data.where(F.col("split") == "train"))
        counts = materialize(evaluation.score_counts(models.score_rows(model, data, keep=["split", "label"]), "p_attack", "label", ["split"]))
    train = counts.where(F.col("split") == "train").drop("split")
    attacks = train.agg(F.sum("pos")).first()[0] or 0
    f1 = 2 * F.col("cum_pos") / (attacks + F.col("cum_pos") + F.col("cum_neg"))
    tuned = evaluation.cumulative_counts(train).agg(F.max(F.struct(f1.alias("f1"), "score")).alias("best")).first()["best"]["score"]

    def ratio(a: float, b: float) -> float:
        return a / b if b else 0.0

    out = []
    for setting, threshold in (("default", 0.5), ("tuned", tuned)):
        alert = F.col("score") >= threshold
        sides = {r["split"]: r for r in counts.groupBy("split").agg(
            F.sum("pos").alias("attacks"), F.sum(F.when(alert, F.col("pos") + F.col("neg")).otherwise(0)).alias("alerts"),
            F.sum(F.when(alert, F.col("pos")).otherwise(0)).alias("hits")).collect()}
        (a, n, hits), (train_a, train_n, train_hits) = ([sides[s][c] if s in sides else 0 for c in ("attacks", "alerts", "hits")] for s in ("test", "train"))
        out.append((setting, threshold, ratio(2 * train_hits, train_a + train_n), a, n, hits, ratio(hits, n), ratio(hits, a), ratio(2 * hits, a + n)))
    run = model_store.new_run(base)
    encoding.write().save(f"{run}/encoding")
    model.write().save(f"{run}/model")
    spark.createDataFrame([(tuned,)], "threshold double").coalesce(1).write.parquet(f"{run}/threshold")
    model_store.list_run(spark, base, run, rows_seen, in_use=True)
    return spark.createDataFrame(out, "setting string, threshold double, train_f1 double, attack_rows bigint, alerts bigint, hits bigint, "
                                      "precision double, recall double, f1 double")


def unseen_attack_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the detector catches each kind of attack that it was not trained on, beside one trained on all kinds.

    One fit per attack category.  Figures are NULL without test rows, or where the rows to train on hold one label.
    """
    _, rows = training.encoded_rows(spark, data_dir)
    with training.persisted(rows) as data:
        train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
        cells = data.groupBy("attack_cat", "split", "label").count().collect()
        kinds = sorted({r["attack_cat"] for r in cells} - {"Normal"})

        def left(without: str | None) -> dict[float, int]:
            found = {}
            for r in cells:
                if r["split"] == "train" and r["attack_cat"] != without:
                    found[r["label"]] = found.get(r["label"], 0) + r["count"]
            return found

        scored = []
        for without in (None, *kinds):
            if len(left(without)) == 2:
                model = models.logistic_ridge().fit(train if without is None else train.where(F.col("attack_cat") != without))
                for kind in kinds if without is None else [without]:
                    part = test.where(F.col("attack_cat").isin(kind, "Normal"))
                    scored.append(models.score_rows(model, part, keep=["attack_cat"]).select(
                        F.lit(kind).alias("kind"), F.lit(without is None).alias("known"), (F.col("attack_cat") == kind).cast("int").alias("unseen"), "p_attack"))
        sizes = [(k, sum(left(k).values()), sum(r["count"] for r in cells if r["split"] == "test" and r["attack_cat"] == k)) for k in kinds]
        out = spark.createDataFrame(sizes, "kind string, train_rows bigint, test_rows bigint")
        if not scored:
            none = F.lit(None).cast("double")
            return out.select(F.col("kind").alias("attack_cat"), "train_rows", "test_rows", *(none.alias(c) for c in ("recall", "auc", "known_recall", "known_auc")))
        scored = materialize(reduce(DataFrame.union, scored))
    keys = ["kind", "known"]
    caught = scored.where("unseen = 1").groupBy(*keys).agg(F.avg((F.col("p_attack") >= 0.5).cast("double")).alias("recall"))
    quality = materialize(evaluation.area_under_roc(scored, "p_attack", "unseen", keys).join(caught, keys, "left"))
    unseen = quality.where("not known").select("kind", "recall", "auc")
    known = quality.where("known").select("kind", F.col("recall").alias("known_recall"), F.col("auc").alias("known_auc"))
    return out.join(unseen, "kind", "left").join(known, "kind", "left").withColumnRenamed("kind", "attack_cat")
