"""Jobs that exchange flows as CSV files: exact export and reload, and profiling without a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import schema
from flowlens.functions import text
from flowlens.operators.projection import rename_positional
from flowlens.plans.flows import raw_flows
from flowlens.sources import csv
from flowlens.workspace import job_path

PLAIN_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def csv_flow_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flow table as CSV files and load it back, every value unchanged.

    Text is escaped on the way, so that each row is one line and large files stay splittable.
    """
    path = job_path(spark, data_dir, "exchange", "flows.csv")
    flows = raw_flows(spark, data_dir).select("flow_id", *schema.EXPORT_COLUMNS)
    csv.write_csv(csv.escape_text(flows), path)
    return csv.unescape_text(csv.read_csv(spark, path, header=True, schema=flows.schema))


def csv_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type of every column of a CSV copy of the flow table, found from its fields, with statistics of the numeric ones.

    Returns position, column_name, inferred_type (int, bigint, double or string), n (fields that are not
    empty), mean, stddev, min and max.
    """
    path = job_path(spark, data_dir, "exchange", "untyped.csv")
    flows = raw_flows(spark, data_dir).select(*schema.EXPORT_COLUMNS)
    blank = {f: F.when(F.col(f) != "", F.col(f)) for f, kind in schema.EXPORT_FIELDS if kind == "string"}
    csv.write_csv(csv.escape_text(flows.withColumns(blank), null=None), path)
    names = [f"c{i}" for i in range(len(flows.columns))]
    fields = rename_positional(csv.read_csv(spark, path, header=True, schema=", ".join(f"{n} string" for n in names)), flows.columns)
    return infer_columns(fields)


def infer_columns(fields: DataFrame) -> DataFrame:
    """The narrowest type that holds all fields of each text column, and statistics of numeric columns."""
    cells = fields.select(F.inline(F.array(*[F.struct(
        F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("v")) for i, c in enumerate(fields.columns, 1)])))
    named = fields.sparkSession.createDataFrame([(i, c, None) for i, c in enumerate(fields.columns, 1)], "position int, column_name string, v string")
    v, whole = F.col("v"), F.col("v").rlike(text.INTEGER_TEXT)
    typed = cells.union(named).select(
        "position", "column_name", v.isNotNull().alias("there"), F.when(v.isNotNull(), whole & v.try_cast("int").isNotNull()).alias("int"),
        F.when(v.isNotNull(), whole & v.try_cast("bigint").isNotNull()).alias("bigint"), v.rlike(PLAIN_NUMBER).alias("number"),
        F.when(v.rlike(PLAIN_NUMBER), v.try_cast("double")).alias("x"))
    found = typed.groupBy("position", "column_name").agg(
        F.count_if("there").alias("n"), F.bool_and("int").alias("int"), F.bool_and("bigint").alias("bigint"), F.bool_and("number").alias("number"),
        F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev"), F.min("x").alias("min"), F.max("x").alias("max"))
    kind = F.when(F.col("int"), "int").when(F.col("bigint"), "bigint").when(F.col("number"), "double").otherwise("string")
    return found.select("position", "column_name", kind.alias("inferred_type"), "n",
                        *(F.when(F.col("number"), F.col(c)).alias(c) for c in ("mean", "stddev", "min", "max")))
