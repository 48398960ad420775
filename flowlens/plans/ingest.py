"""Ingest and data-quality jobs: raw export lines, file audit, schema conformance, label reviews."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens import schema
from flowlens.functions import text
from flowlens.operators import upsert
from flowlens.plans.flows import CLEAN_FLOWS_CTE, deduplicated, raw_flows
from flowlens.sources import export_lines as lines_io
from flowlens.sources.tables import read_table
from flowlens.workspace import job_path


def ingest_lines(lines: DataFrame, path: str) -> None:
    """Parse raw export lines once and write them classified, partitioned by ``kind``.

    The typed table is the ``kind=good`` partition and the quarantine the
    ``kind=bad`` partition (see ``typed_table`` and ``quarantine_table``); headers
    and empty lines are kept in their own partitions for auditing.
    """
    classified = lines_io.classify_lines(lines_io.distinct_lines(lines))
    classified.write.mode("overwrite").partitionBy("kind").parquet(path)


def _ingested(spark: SparkSession, path: str) -> DataFrame:
    """The classified lines at ``path``, with their columns even if there are no lines."""
    columns = lines_io.classify_lines(spark.createDataFrame([], "file_name string, line_no bigint, line string")).schema
    return spark.read.schema(columns).parquet(path)


def typed_table(spark: SparkSession, path: str) -> DataFrame:
    """Typed flow rows of an ingest written by ``ingest_lines``."""
    return lines_io.typed_rows(_ingested(spark, path))


def quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    """Bad lines of an ingest written by ``ingest_lines``, with the reason they failed."""
    return lines_io.quarantined(_ingested(spark, path))


def ingest_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw probe export lines into typed flow rows, writing them and the quarantine."""
    path = job_path(spark, data_dir, "ingest", "lines")
    ingest_lines(read_table(spark, data_dir, "export_lines"), path)
    return typed_table(spark, path)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: copies loaded, header presence, and good, bad and empty line counts."""
    raw = read_table(spark, data_dir, "export_lines")
    per_line = raw.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.max("line").alias("line"))
    kinds = lines_io.classify_lines(per_line).select("file_name", "line_no", "copies", "kind")
    return kinds.groupBy("file_name").agg(
        F.max("copies").cast("int").alias("copies"),
        F.count(F.lit(1)).alias("lines"),
        F.max(F.col("kind") == "header").alias("has_header"),
        F.count_if(F.col("kind") == "good").alias("good_lines"),
        F.count_if(F.col("kind") == "bad").alias("bad_lines"),
        F.count_if(F.col("kind") == "empty").alias("empty_lines"))


def _misfits(c: Column, data_type: T.DataType) -> list[Column]:
    """Whether a cell is present but no whole number, neither 0 nor 1, or no number."""
    if isinstance(data_type, T.StringType):
        whole, binary, number = (F.trim(c).rlike(text.INTEGER_TEXT), F.trim(c).isin("0", "1"), F.trim(c).rlike(text.DECIMAL_TEXT))
    else:
        x = c.cast("double")
        whole = F.lit(True) if isinstance(data_type, T.IntegralType) else ~F.isnan(x) & (x == F.floor(x))
        binary, number = x.isin(0.0, 1.0), F.lit(True)
    return [(c.isNotNull() & ~fits).cast("int") for fits in (whole, binary, number)]


def schema_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each catalogue feature against the flow column at its position.

    One pass counts the cells of every export column, and those that fit no whole number, no binary value
    and no number.  The catalogue is joined by position and picks the count of its declared type.
    """
    counts = ("values", "not_integer", "not_binary", "not_float")
    flows = raw_flows(spark, data_dir)
    fields = list(enumerate(flows.schema.fields[3:], start=1))
    cells = flows.select(F.inline(F.array(*[F.struct(
        F.lit(no).alias("feature_no"), F.lit(f.name).alias("column_name"),
        *(v.alias(n) for n, v in zip(counts, [F.col(f.name).isNotNull().cast("int"), *_misfits(F.col(f.name), f.dataType)], strict=True)))
        for no, f in fields])))
    columns = spark.createDataFrame([(no, f.name, 0, 0, 0, 0) for no, f in fields], cells.schema)
    found = cells.union(columns).groupBy("feature_no", "column_name").agg(*(F.sum(n).alias(n) for n in counts))
    catalog = read_table(spark, data_dir, "feature_catalog").select(
        "feature_no", "name", F.lower(F.trim("declared_type")).alias("declared_type"))
    name, column, declared = F.lower(F.trim("name")), F.lower("column_name"), F.col("declared_type")
    matches = (name == column) | ((name == "label") & (column == "attack_label"))
    misfits = (F.when(declared == "nominal", F.col("values") * 0).when(declared.isin("integer", "timestamp"), F.col("not_integer"))
               .when(declared == "binary", F.col("not_binary")).when(declared == "float", F.col("not_float")))
    return catalog.join(found, "feature_no", "left").select(
        "feature_no", "name", "column_name", "declared_type", F.coalesce(matches, F.lit(False)).alias("name_matches"),
        "values", misfits.alias("misfits"))


LABEL_KEYS = ["flow_id"]
LABEL_ORDER = ["reviewed_at", "review_id"]


def canonical_verdict(c: Column) -> Column:
    """Analyst verdict as a canonical category: white space removed, case ignored,
    'backdoor' read as Backdoors; NULL when it names no category."""
    names = {n.lower(): n for n in schema.CATEGORY_NAMES}
    names.update({k.lower(): v for k, v in schema.CATEGORY_ALIASES.items()})
    lookup = F.create_map(*[F.lit(x) for kv in sorted(names.items()) for x in kv])
    return F.element_at(lookup, F.lower(F.regexp_replace(c, r"\s", "")))


def usable_reviews(reviews: DataFrame) -> DataFrame:
    """Each flow's latest review with a canonical verdict, as label columns."""
    verdicts = reviews.select("flow_id", "reviewed_at", "review_id",
                              canonical_verdict(F.col("attack_cat")).alias("verdict"))
    rows = verdicts.where(F.col("verdict").isNotNull()).select(
        "flow_id", F.col("verdict").alias("attack_cat"),
        F.when(F.col("verdict") == "Normal", "0").otherwise("1").alias("attack_label"), "reviewed_at", "review_id")
    return upsert.latest_per_key(rows, LABEL_KEYS, LABEL_ORDER)


def reviewed_labels(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The label of every flow delivered so far: its latest stored review, or else the capture's.

    Reviews of flows not delivered yet wait in the table.
    """
    flows = deduplicated(spark, data_dir, "attack_cat", "attack_label")
    reviews = upsert.read_latest(spark, path, LABEL_KEYS, LABEL_ORDER)
    if reviews is None:
        return flows.select("*", F.lit("capture").alias("label_source"), F.lit(None).cast("timestamp").alias("reviewed_at"))
    joined = flows.alias("f").join(reviews.alias("r"), "flow_id", "left")
    return joined.select(
        "flow_id", F.coalesce("r.attack_cat", "f.attack_cat").alias("attack_cat"),
        F.coalesce("r.attack_label", "f.attack_label").alias("attack_label"),
        F.when(F.col("r.attack_cat").isNull(), "capture").otherwise("review").alias("label_source"), "r.reviewed_at")


def review_label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each flow's latest usable analyst verdict into the flow labels.

    Only verdicts newer than the stored ones are written, and applying the same reviews again writes
    nothing.
    """
    path = job_path(spark, data_dir, "labels", "verdicts")
    updates = usable_reviews(read_table(spark, data_dir, "label_reviews"))
    upsert.upsert_latest(spark, path, updates, LABEL_KEYS, LABEL_ORDER, str(uuid.uuid4()))
    return reviewed_labels(spark, data_dir, path)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What the ingest and label jobs return, stated over the input tables; tests compare them.


def _field_sql(i: int, name: str, kind: str) -> tuple[str, str]:
    raw = f"f[{i + 1}]"
    if kind == "string":
        value = f"CASE WHEN {raw} <> '' THEN {raw} END"
    elif kind in ("int", "bigint"):
        target = "INTEGER" if kind == "int" else "BIGINT"
        value = f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS {target}) END"
    else:
        value = (f"CASE WHEN regexp_full_match({raw}, '[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?') "
                 f"THEN TRY_CAST({raw} AS FLOAT) END")
    bad = f"({raw} <> '' AND ({value}) IS NULL)"
    return f'{value} AS "{name}"', bad


def _classified_sql(source: str) -> str:
    fields = [_field_sql(i, n, k) for i, (n, k) in enumerate(schema.EXPORT_FIELDS)]
    any_bad = " OR ".join(b for _, b in fields)
    header = ("(line_no = 1 AND lower(trim(regexp_replace(f[1], '^﻿', ''))) = 'srcip')")
    return f"""split AS (SELECT *, string_split(line, ',') AS f FROM {source}),
classified AS (
  SELECT file_name, line_no, line,
    CASE WHEN {header} THEN 'header' WHEN regexp_full_match(line, '\\s*') THEN 'empty'
         WHEN len(f) <> 49 OR {any_bad} THEN 'bad' ELSE 'good' END AS kind,
    {", ".join(v for v, _ in fields)}
  FROM split)"""


INGEST_EXPORT_LINES_SQL = (
    "WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM export_lines),\n"
    + _classified_sql("lines")
    + "\nSELECT file_name, line_no, " + ", ".join(f'"{n}"' for n in schema.EXPORT_COLUMNS)
    + " FROM classified WHERE kind = 'good'")

EXPORT_FILE_AUDIT_SQL = (
    "WITH lines AS (SELECT file_name, line_no, count(*) AS copies, max(line) AS line FROM export_lines GROUP BY ALL),\n"
    + _classified_sql("lines").replace("SELECT file_name, line_no, line,", "SELECT file_name, line_no, line, copies,")
    + """
SELECT file_name, CAST(max(copies) AS INTEGER) AS copies, count(*) AS lines, bool_or(kind = 'header') AS has_header,
       count_if(kind = 'good') AS good_lines, count_if(kind = 'bad') AS bad_lines, count_if(kind = 'empty') AS empty_lines
FROM classified GROUP BY file_name""")

_VERDICTS = ", ".join(f"('{k}', '{v}')" for k, v in sorted(
    {**{n.lower(): n for n in schema.CATEGORY_NAMES},
     **{k.lower(): v for k, v in schema.CATEGORY_ALIASES.items()}}.items()))

REVIEW_LABEL_UPSERT_SQL = f"""WITH {CLEAN_FLOWS_CTE},
d AS (SELECT DISTINCT flow_id, attack_cat, attack_label FROM clean),
canon(k, v) AS (VALUES {_VERDICTS}),
r AS (SELECT r.flow_id, r.reviewed_at, r.review_id, c.v AS verdict
      FROM label_reviews r JOIN canon c ON lower(regexp_replace(r.attack_cat, '\\s', '', 'g')) = c.k
      WHERE r.flow_id IN (SELECT flow_id FROM flow_records)),
w AS (SELECT *, row_number() OVER (PARTITION BY flow_id ORDER BY reviewed_at DESC, review_id DESC) AS rn FROM r)
SELECT d.flow_id, coalesce(w.verdict, d.attack_cat) AS attack_cat,
       CASE WHEN w.verdict IS NULL THEN d.attack_label WHEN w.verdict = 'Normal' THEN '0' ELSE '1' END AS attack_label,
       CASE WHEN w.verdict IS NULL THEN 'capture' ELSE 'review' END AS label_source, w.reviewed_at
FROM d LEFT JOIN (SELECT * FROM w WHERE rn = 1) w USING (flow_id)"""
