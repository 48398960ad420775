"""Evaluation of deployed detectors from their logged score messages.

Every job starts from ``latest_scores``: the latest score of each detector for each
known flow, joined to the flow's cleaned labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import counting, evaluation, features, profiling
from flowlens.operators.joins import attach_small
from flowlens.plans.flows import CLEAN_FLOWS_CTE, cleaned, deduplicated, raw_flows
from flowlens.sources.tables import read_table


def flow_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flow_id: binary label (int) and cleaned category (copies are exact)."""
    return deduplicated(spark, data_dir, "attack_label", "attack_cat").select(
        "flow_id", F.when(F.col("attack_label") == "1", 1).otherwise(0).alias("label"), F.col("attack_cat").alias("true_cat"))


def latest_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Latest score per (flow_id, detector) joined to the flow's labels.

    The latest row has the greatest scored_at, then the greatest score_id; exact
    repeats are therefore harmless.  The per-key maximum is a hash aggregate, so
    repeated messages of one flow collapse in each task before the shuffle; the
    join then meets one row per key on each side.  Scores of unknown flows drop out.
    """
    best = (scores.groupBy("flow_id", "detector")
            .agg(F.max(F.struct("scored_at", "score_id", "p_attack", "predicted_cat")).alias("s")))
    joined = best.join(labels, "flow_id")
    p = F.col("s.p_attack")
    return joined.select(
        "flow_id", "detector", F.col("s.scored_at").alias("scored_at"), p.alias("p_attack"),
        F.when(p >= 0.5, 1).when(p < 0.5, 0).alias("prediction"),
        F.col("s.predicted_cat").alias("predicted_cat"), "label", "true_cat")


def latest_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detector's latest score per known flow with the flow's true labels."""
    return latest_scores(read_table(spark, data_dir, "detector_scores"), flow_labels(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_detector_scores(spark, data_dir).where(F.col("p_attack").isNotNull())


def binary_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of each detector's attack probability against the binary label."""
    return evaluation.roc_curve(_scored(spark, data_dir), "p_attack", "label", ["detector"])


def binary_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve of each detector's attack probability."""
    return evaluation.pr_curve(_scored(spark, data_dir), "p_attack", "label", ["detector"])


def binary_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per detector."""
    return evaluation.area_under_roc(_scored(spark, data_dir), "p_attack", "label", ["detector"])


def binary_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and error of each detector's thresholded prediction."""
    return evaluation.accuracy(_scored(spark, data_dir), "prediction", "label", ["detector"])


def binary_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector, all four (label, prediction) pairs with their counts, zeros included."""
    agg = _scored(spark, data_dir).groupBy("detector").agg(*[
        F.count_if((F.col("label") == a) & (F.col("prediction") == b)).alias(f"c{a}{b}")
        for a in (0, 1) for b in (0, 1)])
    return agg.select("detector", F.inline(F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"c{a}{b}").alias("n"))
        for a in (0, 1) for b in (0, 1)])))


def top_confident_normal_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector, the 20 flows predicted normal with the highest probability of normal."""
    normal = _scored(spark, data_dir).where(F.col("prediction") == 0)
    top = counting.top_k_per_group(
        normal, ["detector"], 20, [(1.0 - F.col("p_attack")).desc(), F.col("flow_id").asc()])
    return top.select("detector", F.col("rank").cast("int"), "flow_id", "p_attack", "label")


def detector_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector and UTC day of scoring: rows, positives, AUC and accuracy."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("scored_at")) / 86_400_000_000).cast("int"))
    rows = _scored(spark, data_dir).withColumn("day", day)
    keys = ["detector", "day"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    auc = evaluation.area_under_roc(rows, "p_attack", "label", keys).drop("rows")
    return stats.join(auc, keys, "left").select(*keys, "rows", "positives", "auc", "accuracy")


def score_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector: flows scored and unscored, orphan scores, timeouts and repeats."""
    scores = read_table(spark, data_dir, "detector_scores")
    known = raw_flows(spark, data_dir).select("flow_id").distinct().withColumn("known", F.lit(True))
    per_flow = scores.select("detector", "flow_id").distinct().join(known, "flow_id", "left")
    flows = per_flow.groupBy("detector").agg(
        F.count_if(F.col("known").isNotNull()).alias("scored_flows"),
        F.count_if(F.col("known").isNull()).alias("orphan_flows"))
    per_msg = scores.groupBy("detector", "score_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("p_attack").isNull().cast("int")).alias("null"))
    msgs = per_msg.groupBy("detector").agg(
        F.count_if(F.col("null") == 1).alias("null_scores"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"))
    total = known.agg(F.count(F.lit(1)).alias("flows"))
    out = attach_small(attach_small(flows, msgs, ["detector"], how="full"), total, [])
    return out.select(
        "detector", "flows", F.coalesce("scored_flows", F.lit(0)).alias("scored_flows"),
        (F.col("flows") - F.coalesce("scored_flows", F.lit(0))).alias("unscored_flows"),
        F.coalesce("orphan_flows", F.lit(0)).alias("orphan_flows"),
        F.coalesce("null_scores", F.lit(0)).alias("null_scores"),
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"))


def category_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector, counts of true versus predicted attack category."""
    return evaluation.confusion_counts(
        latest_detector_scores(spark, data_dir), "predicted_cat", "true_cat", ["detector"]
    ).select("detector", "true_cat", "predicted_cat", "n")


def per_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector and category: support, tp, fp, fpr, recall, precision and F1."""
    per = evaluation.per_class_metrics(
        latest_detector_scores(spark, data_dir), "predicted_cat", "true_cat", ["detector"])
    return per.select("detector", "class_name", "support", "tp", "fp", "fpr", "recall", "precision", "f1")


def weighted_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector: accuracy and support-weighted FPR, recall, precision and F1."""
    return evaluation.weighted_metrics(
        latest_detector_scores(spark, data_dir), "predicted_cat", "true_cat", ["detector"])


def category_indexes(flows: DataFrame, col: str) -> DataFrame:
    """Frequency-ordered index of each value of ``col``: most rows first, ties by value."""
    return features.frequency_index(flows, [col]).where(F.col("column_name") == col)


def class_index_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of true category index on predicted index, per detector."""
    idx = category_indexes(cleaned(spark, data_dir), "attack_cat").select("value", "index")
    scores = latest_detector_scores(spark, data_dir)
    with_y = attach_small(scores, idx.withColumnRenamed("value", "true_cat").withColumnRenamed("index", "y"),
                          ["true_cat"], "left")
    with_xy = attach_small(with_y, idx.withColumnRenamed("value", "predicted_cat")
                           .withColumnRenamed("index", "x"), ["predicted_cat"], "left")
    return profiling.linear_fit(with_xy, "x", "y", ["detector"])


def detector_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per detector and probability bin: rows, mean p_attack and observed attack rate.

    A calibrated detector has a mean p_attack close to the attack rate in every
    bin.  Bin b holds p_attack in [b/bins, (b+1)/bins); 1.0 falls in the last bin.
    """
    scored = _scored(spark, data_dir)
    b = F.least(F.floor(F.col("p_attack") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy("detector", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("p_attack").alias("mean_p_attack"),
        F.avg(F.col("label").cast("double")).alias("attack_rate"))


def detector_drift_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector, capture probe and week of scoring: rows, AUC and accuracy.

    Shows where and when a deployed detector degrades.  The week is the Monday
    (UTC) starting the ISO week of scored_at; the probe is the flow's sensor_id.
    """
    sensors = raw_flows(spark, data_dir).groupBy("flow_id").agg(F.max("sensor_id").alias("sensor_id"))
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("scored_at")) / 86_400_000_000).cast("int"))
    rows = (_scored(spark, data_dir).join(sensors, "flow_id")
            .withColumn("week", F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))))
    keys = ["detector", "sensor_id", "week"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    auc = evaluation.area_under_roc(rows, "p_attack", "label", keys).drop("rows")
    return stats.join(auc, keys, "left").select(*keys, "rows", "auc", "accuracy")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What each detector job returns, stated over the input tables; tests compare them.

LATEST_SCORES_CTE = f"""{CLEAN_FLOWS_CTE},
labels AS (SELECT flow_id, max(CASE WHEN attack_label = '1' THEN 1 ELSE 0 END) AS label,
                  max(attack_cat) AS true_cat FROM clean GROUP BY flow_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY flow_id, detector
                                        ORDER BY scored_at DESC, score_id DESC) AS rn
           FROM detector_scores),
latest AS (SELECT r.flow_id, r.detector, r.scored_at, r.p_attack,
                  CASE WHEN r.p_attack >= 0.5 THEN 1 WHEN r.p_attack < 0.5 THEN 0 END AS prediction,
                  r.predicted_cat, l.label, l.true_cat
           FROM ranked r JOIN labels l USING (flow_id) WHERE rn = 1),
scored AS (SELECT * FROM latest WHERE p_attack IS NOT NULL)"""

LATEST_DETECTOR_SCORES_SQL = f"WITH {LATEST_SCORES_CTE} SELECT * FROM latest"

BINARY_ACCURACY_SQL = f"""WITH {LATEST_SCORES_CTE}
SELECT detector, count(*) AS rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS error
FROM scored GROUP BY detector"""

BINARY_CONFUSION_COUNTS_SQL = f"""WITH {LATEST_SCORES_CTE},
d AS (SELECT DISTINCT detector FROM scored),
pairs AS (SELECT d.detector, l.v AS label, p.v AS prediction
          FROM d, (VALUES (0), (1)) l(v), (VALUES (0), (1)) p(v)),
c AS (SELECT detector, label, prediction, count(*) AS n FROM scored GROUP BY ALL)
SELECT pairs.detector, CAST(pairs.label AS INTEGER) AS label, CAST(pairs.prediction AS INTEGER) AS prediction,
       coalesce(c.n, 0) AS n
FROM pairs LEFT JOIN c USING (detector, label, prediction)"""

CURVE_CTE = f"""{LATEST_SCORES_CTE},
s AS (SELECT detector, p_attack AS score, count_if(label = 1) AS pos, count_if(label <> 1) AS neg
      FROM scored GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
               CAST(row_number() OVER w AS INTEGER) AS point
        FROM s WINDOW w AS (PARTITION BY detector ORDER BY score DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
tot AS (SELECT detector, sum(pos) AS P, sum(neg) AS N, count(*) AS m FROM s GROUP BY detector)"""

BINARY_ROC_CURVE_SQL = f"""WITH {CURVE_CTE}
SELECT detector, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM tot
UNION ALL
SELECT detector, point, score, CASE WHEN N > 0 THEN cum_neg / N ELSE 0 END,
       CASE WHEN P > 0 THEN cum_pos / P ELSE 0 END FROM cum JOIN tot USING (detector)
UNION ALL
SELECT detector, CAST(m + 1 AS INTEGER), NULL, 1.0, 1.0 FROM tot"""

BINARY_PR_CURVE_SQL = f"""WITH {CURVE_CTE},
pts AS (SELECT detector, point, score AS threshold, CASE WHEN P > 0 THEN cum_pos / P ELSE 0 END AS recall,
               CASE WHEN cum_pos + cum_neg > 0 THEN cum_pos / (cum_pos + cum_neg) ELSE 0 END AS precision
        FROM cum JOIN tot USING (detector))
SELECT detector, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS recall, precision FROM pts WHERE point = 1
UNION ALL SELECT * FROM pts"""

BINARY_AUC_SQL = f"""WITH {CURVE_CTE}
SELECT detector, CAST(sum(pos) + sum(neg) AS BIGINT) AS rows,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (cum_pos - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY detector"""

TOP_CONFIDENT_NORMAL_PREDICTIONS_SQL = f"""WITH {LATEST_SCORES_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY detector ORDER BY 1 - p_attack DESC, flow_id) AS rank
      FROM scored WHERE prediction = 0)
SELECT detector, CAST(rank AS INTEGER) AS rank, flow_id, p_attack, label FROM r WHERE rank <= 20"""

DETECTOR_DAILY_QUALITY_SQL = f"""WITH {LATEST_SCORES_CTE},
dd AS (SELECT *, CAST(scored_at AS DATE) AS day FROM scored),
s AS (SELECT detector, day, p_attack AS score, count_if(label = 1) AS pos, count_if(label <> 1) AS neg
      FROM dd GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY detector, day ORDER BY score DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos FROM s),
auc AS (SELECT detector, day, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                                   THEN sum(neg * (cum_pos - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
        FROM cum GROUP BY ALL)
SELECT detector, day, count(*) AS rows, count_if(label = 1) AS positives, any_value(auc.auc) AS auc,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM dd JOIN auc USING (detector, day) GROUP BY detector, day"""

SCORE_COVERAGE_CHECK_SQL = """WITH known AS (SELECT DISTINCT flow_id FROM flow_records),
per_flow AS (SELECT DISTINCT detector, flow_id FROM detector_scores),
f AS (SELECT detector, count_if(k.flow_id IS NOT NULL) AS scored_flows, count_if(k.flow_id IS NULL) AS orphan_flows
      FROM per_flow p LEFT JOIN known k USING (flow_id) GROUP BY detector),
per_msg AS (SELECT detector, score_id, count(*) AS copies, max(CASE WHEN p_attack IS NULL THEN 1 ELSE 0 END) AS nul
            FROM detector_scores GROUP BY ALL),
m AS (SELECT detector, count_if(nul = 1) AS null_scores, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows
      FROM per_msg GROUP BY detector)
SELECT detector, (SELECT count(*) FROM known) AS flows, scored_flows,
       (SELECT count(*) FROM known) - scored_flows AS unscored_flows, orphan_flows, null_scores, repeated_rows
FROM f JOIN m USING (detector)"""

CATEGORY_CONFUSION_MATRIX_SQL = f"""WITH {LATEST_SCORES_CTE}
SELECT detector, true_cat, predicted_cat, count(*) AS n FROM latest GROUP BY ALL"""

PER_CLASS_CTE = f"""{LATEST_SCORES_CTE},
classes AS (SELECT detector, true_cat AS c FROM latest UNION SELECT detector, predicted_cat FROM latest),
per AS (SELECT k.detector, k.c AS class_name,
               count_if(l.true_cat = k.c) AS support,
               count_if(l.true_cat = k.c AND l.predicted_cat = k.c) AS tp,
               count_if(l.predicted_cat = k.c AND l.true_cat <> k.c) AS fp,
               count(*) AS N
        FROM classes k JOIN latest l USING (detector) GROUP BY ALL),
m AS (SELECT *, CASE WHEN N - support > 0 THEN fp / (N - support) ELSE 0 END AS fpr,
             CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                     ELSE 0 END AS f1 FROM m)"""

PER_CATEGORY_METRICS_SQL = f"""WITH {PER_CLASS_CTE}
SELECT detector, class_name, support, tp, fp, fpr, recall, precision, f1 FROM f"""

WEIGHTED_CATEGORY_METRICS_SQL = f"""WITH {PER_CLASS_CTE}
SELECT detector, sum(tp) / any_value(N) AS accuracy,
       sum(support / N * fpr) AS weighted_fpr, sum(support / N * recall) AS weighted_recall,
       sum(support / N * precision) AS weighted_precision, sum(support / N * f1) AS weighted_f1
FROM f GROUP BY detector"""

CLASS_INDEX_LINEAR_FIT_SQL = f"""WITH {LATEST_SCORES_CTE},
idx AS (SELECT attack_cat AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, attack_cat) - 1 AS INTEGER) AS i
        FROM clean GROUP BY attack_cat),
xy AS (SELECT l.detector, CAST(p.i AS DOUBLE) AS x, CAST(t.i AS DOUBLE) AS y
       FROM latest l JOIN idx t ON l.true_cat = t.v JOIN idx p ON l.predicted_cat = p.v)
SELECT detector, regr_count(y, x) AS n,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0
            THEN regr_avgy(y, x) - regr_sxy(y, x) / regr_sxx(y, x) * regr_avgx(y, x) END AS intercept
FROM xy GROUP BY detector"""

DETECTOR_CALIBRATION_SQL = f"""WITH {LATEST_SCORES_CTE}
SELECT detector, CAST(least(floor(p_attack * 10), 9) AS INTEGER) AS bin, count(*) AS rows,
       avg(p_attack) AS mean_p_attack, avg(CAST(label AS DOUBLE)) AS attack_rate
FROM scored GROUP BY ALL"""

DETECTOR_DRIFT_BY_SENSOR_SQL = f"""WITH {LATEST_SCORES_CTE},
sensors AS (SELECT flow_id, max(sensor_id) AS sensor_id FROM flow_records GROUP BY flow_id),
w AS (SELECT s.*, x.sensor_id, CAST(date_trunc('week', CAST(s.scored_at AS DATE)) AS DATE) AS week
      FROM scored s JOIN sensors x USING (flow_id)),
c AS (SELECT detector, sensor_id, week, p_attack AS score, count_if(label = 1) AS pos, count_if(label <> 1) AS neg
      FROM w GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY detector, sensor_id, week ORDER BY score DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos FROM c),
auc AS (SELECT detector, sensor_id, week,
               CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN sum(neg * (cum_pos - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
        FROM cum GROUP BY ALL)
SELECT detector, sensor_id, week, count(*) AS rows, any_value(auc.auc) AS auc,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM w JOIN auc USING (detector, sensor_id, week) GROUP BY detector, sensor_id, week"""
