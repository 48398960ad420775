"""Jobs that watch the traffic itself, without a detector: drift of its features, and clusters of alike flows."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import evaluation, features
from flowlens.plans import training
from flowlens.plans.flows import cleaned
from flowlens.workspace import job_path, materialize

#: Numeric inputs compared over time; the two that are times themselves always move.
COMPARED = [c for c in training.NUMERIC if c not in ("Stime", "Ltime")]
CLUSTERS = 10
#: Columns whose values are counted together.  A task holds the distinct values of all of them in its part of the flows.
COUNTED = 5


def compared_weeks(cells: DataFrame, weeks: list) -> DataFrame:
    """Rows per later week, column and score: in that week (pos) and in all weeks before it (neg).

    ``cells`` has week, column_name and score.  Rows are counted first, so only distinct values are repeated for
    each later week.
    """
    counts = cells.where(F.col("score").isNotNull()).groupBy("week", "column_name", "score").agg(F.count("*").alias("n"))
    later = F.explode(F.filter(F.array(*map(F.lit, weeks[1:])), lambda w: w >= F.col("week")))
    within = F.col("week") == F.col("week_start")
    return counts.withColumn("week_start", later).groupBy("week_start", "column_name", "score").agg(
        F.sum(F.when(within, F.col("n")).otherwise(0)).alias("pos"), F.sum(F.when(within, 0).otherwise(F.col("n"))).alias("neg"))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each detector input's distribution in a week lies from that of all earlier traffic, from 0 to 1.

    For numbers it is the greatest distance between the two distribution functions, for protocol and service half
    the sum of the differences between shares.  NULL where either period has no values.
    """
    day = F.date_from_unix_date(F.floor(F.col("Stime") / 86400).cast("int"))
    flows = cleaned(spark, data_dir).withColumn("week", F.trunc(day, "week").cast("date"))
    weeks = sorted(r[0] for r in flows.select("week").distinct().collect())
    columns = [*training.CATEGORICAL, *COMPARED]
    out = "week_start date, column_name string, n_before bigint, n_week bigint, drift double"
    if len(weeks) < 2:
        return spark.createDataFrame([], out)

    def cells(names: list[str], kind: str) -> DataFrame:
        return flows.select("week", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("score")) for c in names])))

    keys = ["week_start", "column_name"]
    found = []
    for names, kind in ((COMPARED, "double"), (training.CATEGORICAL, "string")):
        parts = [compared_weeks(cells(names[i:i + COUNTED], kind), weeks) for i in range(0, len(names), COUNTED)]
        counts = materialize(reduce(DataFrame.union, parts))
        totals = counts.groupBy(*keys).agg(F.sum("neg").alias("n_before"), F.sum("pos").alias("n_week"))
        if kind == "double":
            curve = evaluation.cumulative_counts(counts, keys).select(*keys, F.col("cum_pos").alias("pos"), F.col("cum_neg").alias("neg"))
            distance = F.max(F.abs(F.try_divide("pos", "n_week") - F.try_divide("neg", "n_before")))
        else:
            curve, distance = counts, F.sum(F.abs(F.try_divide("pos", "n_week") - F.try_divide("neg", "n_before"))) / 2
        found.append(curve.join(F.broadcast(totals), keys).groupBy(*keys, "n_before", "n_week").agg(distance.alias("drift")))
    grid = spark.createDataFrame([(w, c) for w in weeks[1:] for c in columns], "week_start date, column_name string")
    return grid.join(found[0].union(found[1]), keys, "left").na.fill(0, ["n_before", "n_week"])


def flow_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten clusters of alike flows, found without labels, and how many attacks each one holds.

    The 40 numeric columns are scaled to mean 0 and deviation 1.  Every row's cluster and its distance from the
    cluster's centre are written beside.
    """
    rows = features.to_vector(features.assemble_features(cleaned(spark, data_dir), training.NUMERIC))
    path = job_path(spark, data_dir, "flow_clusters")
    out = "cluster int, centre array<double>, rows bigint, attack_rows bigint, mean_distance double, max_distance double"
    if rows.isEmpty():
        return spark.createDataFrame([], out)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True).fit(rows)
    with training.persisted(training.spread(scaler.transform(rows).select("flow_id", "attack_label", "scaled"))) as data:
        model = KMeans(featuresCol="scaled", predictionCol="cluster", k=CLUSTERS, seed=1).fit(data)
        centres = [c.tolist() for c in model.clusterCenters()]
        centre = F.get(F.array(*map(F.lit, centres)), F.col("cluster"))
        gaps = F.zip_with(vector_to_array("scaled"), centre, lambda x, c: (x - c) * (x - c))
        distance = F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap))
        model.transform(data).select("flow_id", "attack_label", "cluster", distance.alias("distance")).write.mode("overwrite").parquet(path)
    sums = spark.read.parquet(path).groupBy("cluster").agg(
        F.count("*").alias("rows"), F.count_if(F.col("attack_label") == "1").alias("attack_rows"),
        F.avg("distance").alias("mean_distance"), F.max("distance").alias("max_distance"))
    return spark.createDataFrame(list(enumerate(centres)), "cluster int, centre array<double>").join(sums, "cluster", "left").na.fill(0, ["rows", "attack_rows"])
