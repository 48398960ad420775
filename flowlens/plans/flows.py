"""Flow-table jobs: cleaning, de-duplication, category and traffic counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import schema
from flowlens.operators import cleaning, counting, profiling
from flowlens.sources.tables import read_table
from flowlens.workspace import job_path


def raw_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered flow records as they arrived."""
    return read_table(spark, data_dir, "flow_records")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flow rows, repeats kept (a lazy projection of the raw table)."""
    return cleaning.clean_flows(raw_flows(spark, data_dir))


def deduplicated(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Cleaned flow rows, one per flow_id, with all columns or only flow_id and ``cols``."""
    rows = cleaned(spark, data_dir)
    return cleaning.drop_copies(rows.select("flow_id", *cols) if cols else rows)


def clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and type the flow table and write it; returns the written table."""
    path = job_path(spark, data_dir, "clean_flows")
    cleaned(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedupe_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per flow, repeated deliveries dropped."""
    return deduplicated(spark, data_dir)


def attack_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per cleaned attack category, most frequent first (repeats counted)."""
    counts = counting.value_counts(cleaned(spark, data_dir).select("attack_cat"), "attack_cat")
    return counting.rank_categories(counts, "attack_cat")


def service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per cleaned service, most frequent first."""
    counts = counting.value_counts(cleaned(spark, data_dir).select("service"), "service")
    return counting.rank_categories(counts, "service")


def top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten services with the most flows, ranked 1..10."""
    counts = counting.value_counts(cleaned(spark, data_dir).select("service"), "service")
    top = counting.top_k(counts, 10, [F.col("n").desc(), F.col("service").asc()])
    return top.select(F.col("rank").cast("int"), "service", "n")


def proto_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per (protocol, connection state) pair."""
    return counting.value_counts(cleaned(spark, data_dir).select("proto", "state"), ["proto", "state"])


def label_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows whose binary label contradicts their cleaned attack category."""
    c = cleaned(spark, data_dir)
    bad = (((F.col("attack_label") == "1") & (F.col("attack_cat") == "Normal"))
           | ((F.col("attack_label") == "0") & (F.col("attack_cat") != "Normal")))
    per_flow = c.groupBy("flow_id").agg(
        F.max("attack_cat").alias("attack_cat"),
        F.max("attack_label").alias("attack_label"),
        F.count(F.lit(1)).alias("copies"),
        F.max(bad.cast("int")).alias("bad"),
    )
    return per_flow.where(F.col("bad") == 1).drop("bad")


def _flow_keys(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """One row per distinct flow_id with the raw columns ``cols`` (copies are exact)."""
    return cleaning.drop_copies(raw_flows(spark, data_dir).select("flow_id", *cols))


def top_source_hosts_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 source hosts exchanging the most bytes, with flow and attack counts.

    De-duplication shuffles on flow_id; the per-host totals are then pre-aggregated
    in every task, so a scanner holding a large share of rows is summed map-side.
    """
    flows = _flow_keys(spark, data_dir, "srcip", "sbytes", "dbytes", "attack_label")
    hosts = flows.groupBy("srcip").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum(F.coalesce(F.col("sbytes").cast("bigint"), F.lit(0))
              + F.coalesce(F.col("dbytes").cast("bigint"), F.lit(0))).alias("bytes"),
        F.count_if(F.col("attack_label") == 1).alias("attack_flows"),
    )
    top = counting.top_k(hosts, 20, [F.col("bytes").desc(), F.col("srcip").asc()])
    return top.select(F.col("rank").cast("int"), "srcip", "flows", "bytes", "attack_flows")


def hourly_attack_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flows per hour of start time (UTC) and cleaned attack category."""
    flows = deduplicated(spark, data_dir, "Stime", "attack_cat")
    hour = F.timestamp_seconds(F.col("Stime") - F.pmod(F.col("Stime"), F.lit(3600)))
    return (flows.groupBy(hour.alias("hour"), "attack_cat")
            .agg(F.count(F.lit(1)).alias("flows")))


def attack_counts_by_sensor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe and UTC day of start time: flows, attack flows and late arrivals.

    A flow is late when it reached the collector more than one hour after its
    last packet.
    """
    flows = _flow_keys(spark, data_dir, "sensor_id", "Stime", "Ltime", "ingest_ts", "attack_label")
    day = F.date_from_unix_date(F.floor(F.col("Stime") / 86400).cast("int"))
    late = F.unix_micros(F.col("ingest_ts")) > (F.col("Ltime") + 3600) * 1_000_000
    return flows.groupBy("sensor_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("attack_label") == 1).alias("attack_flows"),
        F.count_if(late).alias("late_flows"),
    )


def null_sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, '-' sentinel and blank cells in every column of the raw flow table."""
    return profiling.missing_value_profile(raw_flows(spark, data_dir))



def port_scan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source host and hour of start time: flows, distinct destination ports and
    hosts, and the attack share; a scanner touches many ports and hosts.

    Flows are de-duplicated first.  The distinct counts are planned as aggregates on
    (host, hour, value), pre-aggregated in every task, so a host holding a large
    share of the rows is spread over its distinct values.
    """
    rows = _flow_keys(spark, data_dir, "srcip", "dstip", "dsport", "Stime", "attack_label")
    hour = F.timestamp_seconds(F.col("Stime") - F.pmod(F.col("Stime"), F.lit(3600)))
    return rows.groupBy("srcip", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_distinct("dsport").alias("distinct_ports"),
        F.count_distinct("dstip").alias("distinct_hosts"),
        F.avg((F.col("attack_label") == 1).cast("double")).alias("attack_share"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant below states in SQL what the job of the same name returns, over the
# input tables registered as views under their names.  Tests compare the jobs with it.


def _clean_column_sql(name: str) -> str:
    if name in schema.TEXT_COLUMNS:
        stripped = f"replace({name}, ' ', '')" if name in ("service", "attack_cat") else name
        filled = f"coalesce(nullif({stripped}, '-'), 'Normal')"
        return (f"CASE {filled} WHEN 'Backdoor' THEN 'Backdoors' ELSE {filled} END" if name == "attack_cat" else filled) + f" AS {name}"
    if name == "ct_ftp_cmd":
        return ("CASE WHEN regexp_full_match(trim(ct_ftp_cmd), '-?[0-9]+') "
                "THEN TRY_CAST(trim(ct_ftp_cmd) AS INTEGER) END AS ct_ftp_cmd")
    if name == "attack_label":
        return "CAST(attack_label AS VARCHAR) AS attack_label"
    return f'"{name}"'


# Cleaned flow rows as a common table expression named ``clean``.
CLEAN_FLOWS_CTE = ("clean AS (SELECT " + ", ".join(_clean_column_sql(c) for c in schema.CLEAN_COLUMNS)
                   + " FROM flow_records)")

CLEAN_FLOWS_SQL = f"WITH {CLEAN_FLOWS_CTE} SELECT * FROM clean"

DEDUPE_FLOWS_SQL = f"WITH {CLEAN_FLOWS_CTE} SELECT DISTINCT * FROM clean"

ATTACK_CATEGORY_COUNTS_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT attack_cat, count(*) AS n FROM clean GROUP BY attack_cat ORDER BY n DESC, attack_cat"""

SERVICE_COUNTS_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT service, count(*) AS n FROM clean GROUP BY service ORDER BY n DESC, service"""

TOP_SERVICES_SQL = f"""WITH {CLEAN_FLOWS_CTE}, c AS (SELECT service, count(*) AS n FROM clean GROUP BY service)
SELECT CAST(row_number() OVER (ORDER BY n DESC, service) AS INTEGER) AS rank, service, n
FROM c ORDER BY n DESC, service LIMIT 10"""

PROTO_STATE_COUNTS_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT proto, state, count(*) AS n FROM clean GROUP BY proto, state"""

LABEL_CONSISTENCY_CHECK_SQL = f"""WITH {CLEAN_FLOWS_CTE}
SELECT flow_id, max(attack_cat) AS attack_cat, max(attack_label) AS attack_label, count(*) AS copies
FROM clean GROUP BY flow_id
HAVING max(CASE WHEN (attack_label = '1' AND attack_cat = 'Normal')
                  OR (attack_label = '0' AND attack_cat <> 'Normal') THEN 1 ELSE 0 END) = 1"""

TOP_SOURCE_HOSTS_BY_BYTES_SQL = """WITH f AS (SELECT DISTINCT flow_id, srcip, sbytes, dbytes, attack_label FROM flow_records),
h AS (SELECT srcip, count(*) AS flows,
             CAST(sum(coalesce(CAST(sbytes AS BIGINT), 0) + coalesce(CAST(dbytes AS BIGINT), 0)) AS BIGINT) AS bytes,
             count_if(attack_label = 1) AS attack_flows
      FROM f GROUP BY srcip)
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, srcip) AS INTEGER) AS rank, srcip, flows, bytes, attack_flows
FROM h ORDER BY bytes DESC, srcip LIMIT 20"""

HOURLY_ATTACK_COUNTS_SQL = f"""WITH {CLEAN_FLOWS_CTE}, d AS (SELECT DISTINCT flow_id, Stime, attack_cat FROM clean)
SELECT to_timestamp(Stime - Stime % 3600) AS hour, attack_cat, count(*) AS flows
FROM d GROUP BY ALL"""

ATTACK_COUNTS_BY_SENSOR_DAY_SQL = """WITH d AS (
  SELECT DISTINCT flow_id, sensor_id, Stime, Ltime, ingest_ts, attack_label FROM flow_records)
SELECT sensor_id, CAST(DATE '1970-01-01' + CAST(floor(Stime / 86400) AS INTEGER) AS DATE) AS day,
       count(*) AS flows, count_if(attack_label = 1) AS attack_flows,
       count_if(epoch_us(ingest_ts) > (Ltime + 3600) * 1000000) AS late_flows
FROM d GROUP BY ALL"""


def _null_sentinel_sql() -> str:
    cols = [("flow_id", "bigint"), ("sensor_id", "int"), ("ingest_ts", "timestamp")] + list(schema.EXPORT_FIELDS)
    parts = []
    for i, (name, kind) in enumerate(cols):
        text_col = kind == "string"
        dashes = f"""count_if("{name}" = '-')""" if text_col else "0"
        blanks = f"""count_if(regexp_full_match("{name}", '\\s*'))""" if text_col else "0"
        parts.append(f"""SELECT {i + 1} AS position, '{name}' AS column_name, count(*) AS rows,
  count(*) - count("{name}") AS nulls, CAST({dashes} AS BIGINT) AS dashes, CAST({blanks} AS BIGINT) AS blanks
FROM flow_records""")
    return "\nUNION ALL\n".join(parts)


NULL_SENTINEL_PROFILE_SQL = _null_sentinel_sql()

PORT_SCAN_SOURCES_SQL = """WITH d AS (SELECT DISTINCT flow_id, srcip, dstip, dsport, Stime, attack_label FROM flow_records)
SELECT srcip, to_timestamp(Stime - Stime % 3600) AS hour, count(*) AS flows,
       count(DISTINCT dsport) AS distinct_ports, count(DISTINCT dstip) AS distinct_hosts,
       avg(CASE WHEN attack_label = 1 THEN 1.0 ELSE 0.0 END) AS attack_share
FROM d GROUP BY ALL"""
