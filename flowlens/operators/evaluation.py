"""Evaluation of scored tables: ROC and PR curves, AUC, accuracy, confusion and class metrics.

All operators take any table with a score or prediction column and a label column,
optionally per group (``keys``), so the same code evaluates logged detector scores
and fresh model output.

Curves need running counts over scores in descending order.  An unpartitioned
window would send every distinct score to one task, so the running sums are
built in three steps: rows are first counted per distinct score (a partial and
final aggregate), the distinct scores are range-partitioned into balanced
ranges and summed within each range, and the small table of range totals
supplies each range's offset.  Equal scores always form one point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark.ml.functions import vector_to_array

from flowlens.operators.counting import top_k, top_k_per_group
from flowlens.operators.joins import attach_small
from flowlens.workspace import materialize


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def score_counts(df: DataFrame, score: str, label: str, keys: Sequence[str] = ()) -> DataFrame:
    """Positive (label 1) and negative rows per group and distinct non-NULL score."""
    return (df.where(F.col(score).isNotNull())
            .groupBy(*keys, F.col(score).cast("double").alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")))


def binned_scores(df: DataFrame, score: str, keys: Sequence[str], bins: int) -> DataFrame:
    """``df`` with each score lowered to the nearest of at most ``bins`` thresholds of its group.

    The thresholds are scores that stand for about equally many rows, from one mergeable sketch per group.  How many
    rows reach a threshold does not change, so a curve over them consists of points of the exact one.
    """
    shares = F.array(*[F.lit(i / bins) for i in range(bins)])
    value = F.col(score).cast("double")
    edges = df.groupBy(*keys).agg(F.array_distinct(F.concat(F.array(F.min(value)), F.percentile_approx(value, shares, 20 * bins))).alias("_edges"))
    lower = F.array_max(F.filter("_edges", lambda edge: edge <= value))
    return attach_small(df, edges, keys).withColumn(score, lower).drop("_edges")


def cumulative_counts(counts: DataFrame, keys: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Add running totals over scores >= each score: cum_pos, cum_neg and point (1, 2, ...).

    ``counts`` holds one row per group and distinct score (see ``score_counts``).
    The distinct scores are range-partitioned by (group, score descending); Spark
    samples them to pick boundaries, so every range holds about as many distinct
    scores however they crowd together.  The ranges are materialised once, running
    sums are taken inside each range, and each range's offset comes from the small
    table of range totals (groups x ranges rows).
    """
    keys = list(keys)
    spark = counts.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(n, *[F.col(k) for k in keys], F.col("score").desc())
    c = materialize(ranged.withColumn("_b", F.spark_partition_id()))
    inner = Window.partitionBy(*keys, "_b").orderBy(F.col("score").desc())
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = (c.withColumn("_cp", F.sum("pos").over(upto))
          .withColumn("_cn", F.sum("neg").over(upto))
          .withColumn("_k", F.row_number().over(inner)))
    totals = c.groupBy(*keys, "_b").agg(
        F.sum("pos").alias("_tp"), F.sum("neg").alias("_tn"), F.count(F.lit(1)).alias("_tk"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_b",
        F.coalesce(F.sum("_tp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_tn").over(before), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_tk").over(before), F.lit(0)).alias("_ok"))
    c = attach_small(c, offsets, keys + ["_b"])
    return c.select(
        *keys, "score", "pos", "neg",
        (F.col("_cp") + F.col("_op")).alias("cum_pos"),
        (F.col("_cn") + F.col("_on")).alias("cum_neg"),
        (F.col("_k") + F.col("_ok")).cast("int").alias("point"))


def _totals(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("m"))


def roc_curve(df: DataFrame, score: str, label: str, keys: Sequence[str] = (), bins: int | None = None) -> DataFrame:
    """ROC points per group: (0, 0), one point per distinct score descending, then (1, 1).

    ``bins`` bounds the points between the two; each is a point of the exact curve.
    """
    keys = list(keys)
    df = binned_scores(df, score, keys, bins) if bins else df
    counts = materialize(score_counts(df, score, label, keys))
    cum = cumulative_counts(counts, keys)
    totals = _totals(counts, keys)
    pts = attach_small(cum, totals, keys)
    mid = pts.select(*keys, "point", F.col("score").alias("threshold"),
                     _ratio(F.col("cum_neg"), F.col("N")).alias("fpr"),
                     _ratio(F.col("cum_pos"), F.col("P")).alias("tpr"))
    none = F.lit(None).cast("double")
    start = totals.select(*keys, F.lit(0).alias("point"), none.alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    end = totals.select(*keys, (F.col("m") + 1).cast("int").alias("point"), none.alias("threshold"),
                        F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))
    return start.unionByName(mid).unionByName(end)


def pr_curve(df: DataFrame, score: str, label: str, keys: Sequence[str] = (), bins: int | None = None) -> DataFrame:
    """Precision-recall points per group; point 0 has recall 0 and the first point's precision.

    ``bins`` bounds the other points; each is a point of the exact curve.
    """
    keys = list(keys)
    df = binned_scores(df, score, keys, bins) if bins else df
    counts = materialize(score_counts(df, score, label, keys))
    cum = cumulative_counts(counts, keys)
    pts = attach_small(cum, _totals(counts, keys), keys)
    mid = pts.select(*keys, "point", F.col("score").alias("threshold"),
                     _ratio(F.col("cum_pos"), F.col("P")).alias("recall"),
                     _ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"))
    start = mid.where(F.col("point") == 1).select(
        *keys, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"), "precision")
    return start.unionByName(mid)


def area_under_roc(df: DataFrame, score: str, label: str, keys: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under the ROC curve per group, with the rows scored.

    Summing the trapezoids in order equals sum over distinct scores of
    neg * (positives above + pos / 2) / (P * N), the probability that a random
    positive outscores a random negative with ties counting one half.  NULL when
    a group lacks either label.
    """
    keys = list(keys)
    counts = materialize(score_counts(df, score, label, keys))
    cum = cumulative_counts(counts, keys)
    agg = cum.groupBy(*keys).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_s"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.col("_s") / (F.col("P").cast("double") * F.col("N").cast("double")))
    return agg.select(*keys, (F.col("P") + F.col("N")).alias("rows"), auc.alias("auc"))


def accuracy(df: DataFrame, prediction: str, label: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rows, accuracy (share with prediction = label) and error = 1 - accuracy."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"))
    return agg.withColumn("error", 1.0 - F.col("accuracy"))


def confusion_counts(df: DataFrame, prediction: str, label: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per group and observed (label, prediction) pair, as ``n``."""
    return df.groupBy(*keys, label, prediction).agg(F.count(F.lit(1)).alias("n"))


def per_class_metrics(df: DataFrame, prediction: str, label: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per group and class seen as label or prediction: support, tp, fp, fpr, recall,
    precision and F1 (one-vs-rest; zero denominators give 0)."""
    keys = list(keys)
    conf = confusion_counts(df, prediction, label, keys)
    zero = F.lit(0).cast("bigint")
    sides = conf.select(*keys, F.explode(F.array(
        F.struct(F.col(label).cast("string").alias("cls"), F.col("n").alias("sup"), zero.alias("pc"),
                 F.when(F.col(label) == F.col(prediction), F.col("n")).otherwise(zero).alias("tp")),
        F.struct(F.col(prediction).cast("string").alias("cls"), zero.alias("sup"), F.col("n").alias("pc"),
                 zero.alias("tp")),
    )).alias("s"))
    per = sides.groupBy(*keys, F.col("s.cls").alias("class_name")).agg(
        F.sum("s.sup").alias("support"), F.sum("s.pc").alias("predicted"), F.sum("s.tp").alias("tp"))
    per = per.withColumn("N", F.sum("support").over(Window.partitionBy(*keys)))
    per = per.withColumn("fp", F.col("predicted") - F.col("tp"))
    precision = _ratio(F.col("tp"), F.col("predicted"))
    recall = _ratio(F.col("tp"), F.col("support"))
    out = per.select(
        *keys, "class_name", "support", "tp", "fp",
        _ratio(F.col("fp"), F.col("N") - F.col("support")).alias("fpr"),
        recall.alias("recall"), precision.alias("precision"), "N")
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def weighted_metrics(df: DataFrame, prediction: str, label: str, keys: Sequence[str] = ()) -> DataFrame:
    """Accuracy and support-weighted FPR, recall, precision and F1 per group."""
    keys = list(keys)
    per = per_class_metrics(df, prediction, label, keys)
    w = F.col("support") / F.col("N")
    return per.groupBy(*keys).agg(
        (F.sum("tp") / F.first("N")).alias("accuracy"),
        F.sum(w * F.col("fpr")).alias("weighted_fpr"),
        F.sum(w * F.col("recall")).alias("weighted_recall"),
        F.sum(w * F.col("precision")).alias("weighted_precision"),
        F.sum(w * F.col("f1")).alias("weighted_f1"))


def top_predictions(scored: DataFrame, prediction: str, cls: float, probability: str, k: int,
                    key: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per group, the ``k`` rows predicted as ``cls`` with the highest probability of
    that class (ties by ``key``), ranked 1..k."""
    rows = scored.where(F.col(prediction) == F.lit(cls)).withColumn(
        "class_probability", vector_to_array(F.col(probability))[int(cls)])
    order = [F.col("class_probability").desc(), F.col(key).asc()]
    if keys:
        return top_k_per_group(rows, keys, k, order)
    return top_k(rows, k, order)
