"""Profiling jobs over the cleaned flow table: statistics, shape, correlation, density."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import schema
from flowlens.operators import profiling, projection
from flowlens.plans.flows import CLEAN_FLOWS_CTE, cleaned
from flowlens.sources.tables import read_table
from flowlens.workspace import job_path, materialize

B = list(schema.NUMERIC_MODEL_COLUMNS)


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the five descriptive columns."""
    return profiling.describe_columns(cleaned(spark, data_dir), list(schema.DESCRIPTIVE_COLUMNS))


def column_shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness and excess kurtosis of the numeric model columns, is_ftp_login first."""
    cols = ["is_ftp_login"] + [c for c in B if c != "is_ftp_login"]
    return profiling.shape_moments(cleaned(spark, data_dir), cols)


def ftp_login_command_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency counts of is_ftp_login by ct_ftp_cmd, zero for unseen pairs."""
    return profiling.crosstab(cleaned(spark, data_dir), "is_ftp_login", "ct_ftp_cmd")


def correlation_matrix_d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the five descriptive columns, all ordered pairs."""
    return profiling.correlation_matrix(cleaned(spark, data_dir), list(schema.DESCRIPTIVE_COLUMNS))


def correlation_matrix_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the second column set, all ordered pairs."""
    return profiling.correlation_matrix(cleaned(spark, data_dir), list(schema.SECOND_CORRELATION_COLUMNS))


def correlation_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the 780 pairs of the 40 numeric model columns, one pass."""
    return profiling.correlation_matrix(cleaned(spark, data_dir), B, full=False)


def pair_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance of the source/destination column pairs."""
    return profiling.pair_covariance(cleaned(spark, data_dir), schema.COVARIANCE_PAIRS)


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the source/destination pairs and the TTL pair."""
    return profiling.pair_correlation(cleaned(spark, data_dir), schema.CORRELATION_PAIRS)


def frequent_values_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values in more than 40% of rows of each frequent-item column, exactly counted."""
    return profiling.frequent_items_exact(cleaned(spark, data_dir), list(schema.FREQUENT_ITEM_COLUMNS), 0.4)


def frequent_values_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass candidate frequent values (support 0.4); false positives allowed."""
    return profiling.frequent_items_sketch(cleaned(spark, data_dir), list(schema.FREQUENT_ITEM_COLUMNS), 0.4)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the 40 numeric model columns in one bounded pass."""
    return profiling.approx_quartiles(cleaned(spark, data_dir), B)


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of is_ftp_login."""
    return profiling.box_stats(cleaned(spark, data_dir), "is_ftp_login")


def box_plot_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot summary of source bytes per cleaned attack category."""
    return profiling.box_stats(cleaned(spark, data_dir), "sbytes", by=["attack_cat"])


def kernel_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of is_ftp_login on a 100-point grid."""
    return profiling.kernel_density(cleaned(spark, data_dir), "is_ftp_login")


def kernel_density_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of source bytes per attack category, each on its own grid."""
    return profiling.kernel_density(cleaned(spark, data_dir), "sbytes", by=["attack_cat"])


def chi_square_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of independence of is_ftp_login and ct_ftp_cmd."""
    return profiling.chi_square_test(cleaned(spark, data_dir), "is_ftp_login", "ct_ftp_cmd")


def discovered_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation and range of every numeric column that the five input tables have, whatever these are."""
    found = []
    for table in ("flow_records", "export_lines", "feature_catalog", "detector_scores", "label_reviews"):
        rows = read_table(spark, data_dir, table)
        numeric = projection.select_numeric(rows)
        if not numeric.columns:
            continue
        places = [(f"c{i}", table, rows.columns.index(c) + 1, c) for i, c in enumerate(numeric.columns)]
        stats = profiling.describe_columns(projection.rename_positional(numeric, [p[0] for p in places]), [p[0] for p in places])
        named = spark.createDataFrame(places, "place string, table_name string, position int, column_name string")
        found.append(named.join(stats.withColumnRenamed("column_name", "place"), "place").drop("place"))
    return reduce(DataFrame.union, found)


def flow_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole profiling job: per-column statistics and shape of set B, plus side tables.

    Side outputs written next to the report: both correlation matrices, the
    is_ftp_login by ct_ftp_cmd cross-tabulation, pair covariances and
    correlations, frequent values, and box and density summaries of is_ftp_login.
    All pair statistics (both matrices and the source/destination pairs) come from
    one pass over the union of their pairs, materialised once and then sliced.  The
    cross-tabulation, box and density read the counts per (is_ftp_login, ct_ftp_cmd).
    """
    flows = cleaned(spark, data_dir)
    d, k = list(schema.DESCRIPTIVE_COLUMNS), list(schema.SECOND_CORRELATION_COLUMNS)
    pairs = list(dict.fromkeys(profiling.matrix_pairs(d) + profiling.matrix_pairs(k)
                               + list(schema.COVARIANCE_PAIRS) + list(schema.CORRELATION_PAIRS)))
    stats = materialize(profiling.pair_statistics(flows, pairs))
    logins = materialize(flows.groupBy("is_ftp_login", "ct_ftp_cmd").agg(F.count(F.lit(1)).alias("rows")))
    pair_keys = F.struct(F.col("col_a"), F.col("col_b"))

    def only(wanted) -> DataFrame:
        return stats.where(pair_keys.isin([F.struct(F.lit(a), F.lit(b)) for a, b in wanted]))

    sides = {
        "correlation_matrix_d": profiling.matrix_from_statistics(stats, d),
        "correlation_matrix_k": profiling.matrix_from_statistics(stats, k),
        "pair_covariance": only(schema.COVARIANCE_PAIRS).select("col_a", "col_b", "n", "covariance"),
        "pair_correlation": only(schema.CORRELATION_PAIRS).select("col_a", "col_b", "n", "r"),
        "ftp_login_command_crosstab": profiling.crosstab(logins, "is_ftp_login", "ct_ftp_cmd", weight="rows"),
        "frequent_values": profiling.frequent_items_exact(flows, list(schema.FREQUENT_ITEM_COLUMNS), 0.4),
        "box_plot_stats": profiling.box_stats(logins, "is_ftp_login", weight="rows"),
        "kernel_density_curve": profiling.kernel_density(logins, "is_ftp_login", weight="rows"),
    }
    for name, table in sides.items():
        table.coalesce(1).write.mode("overwrite").parquet(job_path(spark, data_dir, "flow_profile", name))
    path = job_path(spark, data_dir, "flow_profile", "columns")
    profiling.column_profile(flows, B).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What each profiling job returns, stated over the input tables; tests compare them.

def _q(name: str) -> str:
    return f'CAST("{name}" AS DOUBLE)'


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_COLUMNS_SQL = f"WITH {CLEAN_FLOWS_CTE}\n" + _union([
    f"""SELECT '{c}' AS column_name, count("{c}") AS n, avg({_q(c)}) AS mean, stddev_samp({_q(c)}) AS stddev,
  min({_q(c)}) AS min, max({_q(c)}) AS max FROM clean"""
    for c in schema.DESCRIPTIVE_COLUMNS])


def _moments(c: str) -> str:
    x = _q(c)
    return f"""SELECT '{c}' AS column_name, count("{c}") AS n,
  CASE WHEN count("{c}") > 0 AND var_pop({x}) > 0
       THEN avg(power({x} - m.m_{c}, 3)) / power(var_pop({x}), 1.5) END AS skewness,
  CASE WHEN count("{c}") > 0 AND var_pop({x}) > 0
       THEN avg(power({x} - m.m_{c}, 4)) / power(var_pop({x}), 2) - 3 END AS kurtosis
FROM clean, m"""


_SHAPE_COLUMNS = ["is_ftp_login"] + [c for c in B if c != "is_ftp_login"]

COLUMN_SHAPE_MOMENTS_SQL = (
    f"WITH {CLEAN_FLOWS_CTE}, m AS (SELECT "
    + ", ".join(f"avg({_q(c)}) AS m_{c}" for c in _SHAPE_COLUMNS) + " FROM clean)\n"
    + _union([_moments(c) for c in _SHAPE_COLUMNS]))

FTP_LOGIN_COMMAND_CROSSTAB_SQL = f"""WITH {CLEAN_FLOWS_CTE},
a AS (SELECT DISTINCT is_ftp_login FROM clean), b AS (SELECT DISTINCT ct_ftp_cmd FROM clean),
c AS (SELECT is_ftp_login, ct_ftp_cmd, count(*) AS n FROM clean GROUP BY ALL)
SELECT a.is_ftp_login, b.ct_ftp_cmd, coalesce(c.n, 0) AS n
FROM a CROSS JOIN b LEFT JOIN c
  ON a.is_ftp_login IS NOT DISTINCT FROM c.is_ftp_login AND b.ct_ftp_cmd IS NOT DISTINCT FROM c.ct_ftp_cmd"""


def _r(a: str, b: str) -> str:
    if a == b:
        return f"""CASE WHEN count("{a}") >= 2 AND var_samp({_q(a)}) > 0 THEN 1.0 END"""
    x, y = _q(a), _q(b)
    r = f"regr_sxy({y}, {x}) / (sqrt(regr_sxx({y}, {x})) * sqrt(regr_syy({y}, {x})))"
    return (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN greatest(-1.0, least(1.0, {r})) END")


def _matrix_sql(cols, full: bool) -> str:
    pairs = ([(a, b) for a in cols for b in cols] if full
             else [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]])
    return f"WITH {CLEAN_FLOWS_CTE}\n" + _union([
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({_r(a, b)} AS DOUBLE) AS r FROM clean" for a, b in pairs])


CORRELATION_MATRIX_D_SQL = _matrix_sql(list(schema.DESCRIPTIVE_COLUMNS), True)
CORRELATION_MATRIX_K_SQL = _matrix_sql(list(schema.SECOND_CORRELATION_COLUMNS), True)
CORRELATION_MATRIX_WIDE_SQL = _matrix_sql(B, False)

PAIR_COVARIANCE_SQL = f"WITH {CLEAN_FLOWS_CTE}\n" + _union([
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({_q(b)}, {_q(a)}) AS n,
  covar_samp({_q(a)}, {_q(b)}) AS covariance FROM clean"""
    for a, b in schema.COVARIANCE_PAIRS])

PAIR_CORRELATION_SQL = f"WITH {CLEAN_FLOWS_CTE}\n" + _union([
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({_q(b)}, {_q(a)}) AS n,
  CAST({_r(a, b)} AS DOUBLE) AS r FROM clean"""
    for a, b in schema.CORRELATION_PAIRS])

FREQUENT_VALUES_EXACT_SQL = f"WITH {CLEAN_FLOWS_CTE}, t AS (SELECT count(*) AS total FROM clean)\n" + _union([
    f"""SELECT '{c}' AS column_name, {_q(c)} AS item, count(*) AS n, count(*) / any_value(t.total) AS share
FROM clean, t WHERE "{c}" IS NOT NULL GROUP BY {_q(c)} HAVING count(*) > 0.4 * any_value(t.total)"""
    for c in schema.FREQUENT_ITEM_COLUMNS])


def _box_sql(col: str, by: str | None) -> str:
    key = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    join = f"USING ({by})" if by else "ON TRUE"
    return f"""WITH {CLEAN_FLOWS_CTE},
q AS (SELECT {key}count("{col}") AS n, quantile_cont({_q(col)}, 0.25) AS q1,
             quantile_cont({_q(col)}, 0.5) AS median, quantile_cont({_q(col)}, 0.75) AS q3
      FROM clean {group}),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
w AS (SELECT {key}min(CASE WHEN {_q(col)} >= lo THEN {_q(col)} END) AS lower_whisker,
             max(CASE WHEN {_q(col)} <= hi THEN {_q(col)} END) AS upper_whisker,
             count_if({_q(col)} < lo OR {_q(col)} > hi) AS outliers
      FROM clean JOIN f {join} {group})
SELECT {key}n, q1, median, q3, iqr, lower_whisker, upper_whisker,
       CASE WHEN n > 0 THEN coalesce(outliers, 0) END AS outliers
FROM f LEFT JOIN w {join}"""


BOX_PLOT_STATS_SQL = _box_sql("is_ftp_login", None)
BOX_PLOT_STATS_BY_CATEGORY_SQL = _box_sql("sbytes", "attack_cat")


def _density_sql(col: str, by: str | None) -> str:
    key = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    on = f"USING ({by})" if by else "ON TRUE"
    return f"""WITH {CLEAN_FLOWS_CTE},
p AS (SELECT {key}count("{col}") AS n, stddev_samp({_q(col)}) * power(count("{col}"), -0.2) AS h,
             min({_q(col)}) AS lo, max({_q(col)}) AS hi FROM clean {group} HAVING count("{col}") > 0),
g AS (SELECT {key}n, h, CAST(i AS INTEGER) AS point,
             CASE WHEN i = 99 THEN hi ELSE lo + i * (hi - lo) / 99 END AS x
      FROM p, range(100) AS r(i))
SELECT {key}point, x,
       CASE WHEN h > 0 THEN sum(exp(-0.5 * power(({_q(col)} - x) / h, 2))) / (n * h * sqrt(2 * pi())) END AS density
FROM g JOIN clean {on} WHERE "{col}" IS NOT NULL
GROUP BY {key}point, x, n, h"""


KERNEL_DENSITY_CURVE_SQL = _density_sql("is_ftp_login", None)
KERNEL_DENSITY_BY_CATEGORY_SQL = _density_sql("sbytes", "attack_cat")

FLOW_PROFILE_REPORT_SQL = (
    f"WITH {CLEAN_FLOWS_CTE}, m AS (SELECT " + ", ".join(f"avg({_q(c)}) AS m_{c}" for c in B) + " FROM clean)\n"
    + _union([f"""SELECT '{c}' AS column_name, count("{c}") AS n, avg({_q(c)}) AS mean,
  stddev_samp({_q(c)}) AS stddev, min({_q(c)}) AS min, max({_q(c)}) AS max,
  CASE WHEN count("{c}") > 0 AND var_pop({_q(c)}) > 0
       THEN avg(power({_q(c)} - m.m_{c}, 3)) / power(var_pop({_q(c)}), 1.5) END AS skewness,
  CASE WHEN count("{c}") > 0 AND var_pop({_q(c)}) > 0
       THEN avg(power({_q(c)} - m.m_{c}, 4)) / power(var_pop({_q(c)}), 2) - 3 END AS kurtosis
FROM clean, m""" for c in B]))
