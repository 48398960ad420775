"""Descriptive statistics, correlation, frequent values, box plots, densities and tests.

Every operator is one or two aggregate passes over the input with built-in
aggregates; results are small tables (one row per column, pair, group or grid
point).  Nothing collects input rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.operators.evaluation import cumulative_counts
from flowlens.operators.joins import attach_small
from flowlens.workspace import materialize


def _rows(agg: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one output row per struct (an unpivot)."""
    return agg.select(F.inline(F.array(*structs)))


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unpivot ``cols`` into (column_name, x) rows, x as double.

    Statistics of many columns then become a few aggregates grouped by column
    name: every task pre-aggregates its rows into one row per column, so the
    shuffle carries (columns x tasks) rows, and the generated code stays small.
    One NULL per column is added, so that an empty table has statistics too.
    """
    named = df.sparkSession.createDataFrame([(c, None) for c in cols], "column_name string, x double")
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols]))).union(named)


def _in_order(df: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Order a small per-column result as ``names``."""
    order = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    return df.orderBy(F.element_at(order, F.col(key)))


def _d(c: Column) -> Column:
    return c.cast("double")


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL count, mean, sample standard deviation, min and max per column."""
    stats = long_values(df, cols).groupBy("column_name").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    return _in_order(stats, "column_name", cols)


def shape_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Population skewness m3/m2^1.5 and excess kurtosis m4/m2^2 - 3 per column.

    Both are NULL for an empty or constant column.
    """
    stats = long_values(df, cols).groupBy("column_name").agg(
        F.count("x").alias("n"), F.skewness("x").alias("skewness"), F.kurtosis("x").alias("kurtosis"))
    return _in_order(stats, "column_name", cols)


def column_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """describe_columns and shape_moments of every column in one pass."""
    stats = long_values(df, cols).groupBy("column_name").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"), F.max("x").alias("max"),
        F.skewness("x").alias("skewness"), F.kurtosis("x").alias("kurtosis"))
    return _in_order(stats, "column_name", cols)


def _batch_moments(x: np.ndarray) -> np.ndarray:
    """Moments of column i over the rows where columns i and j are both present, for all i and j.

    Returns six k x k matrices: row count, mean, centred sum of squares, centred sum of products with j,
    minimum and maximum.  Columns that are present in the same rows are handled together.
    """
    k = x.shape[1]
    present = ~np.isnan(x)
    out = np.zeros((6, k, k))
    patterns, group = np.unique(present, axis=1, return_inverse=True)
    for g in range(patterns.shape[1]):
        members = np.flatnonzero(group.ravel() == g)
        rows, there = x[patterns[:, g]], present[patterns[:, g]]
        n = there.sum(axis=0)
        mean = np.where(there, rows, 0.0).sum(axis=0) / np.maximum(n, 1)
        off = np.where(there, rows - mean, 0.0)
        per_column = np.stack([n, mean, (off * off).sum(axis=0)])
        out[:3, :, members] = per_column[:, :, None]
        out[3][:, members] = off.T @ off[:, members]
        out[4][:, members] = np.where(there, rows, np.inf).min(axis=0, initial=np.inf)[:, None]
        out[5][:, members] = np.where(there, rows, -np.inf).max(axis=0, initial=-np.inf)[:, None]
    return out


def _merged_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Moments of two sets of rows together, without the cancellation of plain sums."""
    n = a[0] + b[0]
    share = b[0] / np.maximum(n, 1)
    gap = b[1] - a[1]
    return np.stack([n, a[1] + gap * share, a[2] + b[2] + gap * gap * a[0] * share,
                     a[3] + b[3] + gap * gap.T * a[0] * share, np.minimum(a[4], b[4]), np.maximum(a[5], b[5])])


def pair_statistics(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per column pair, over rows where both are present: n, sample covariance and Pearson's r.

    Every task reduces its rows to one row of centred moments per pair, which Spark merges, so that the
    shuffle carries (pairs x tasks) rows whatever the number of columns.  r is NULL for fewer than two
    rows or when either column is constant there; a pair (c, c) gives 1.  NaN counts as missing.
    """
    cols = list(dict.fromkeys(c for pair in pairs for c in pair))
    left, right = [cols.index(a) for a, _ in pairs], [cols.index(b) for _, b in pairs]
    names = [a for a, _ in pairs], [b for _, b in pairs]
    fields = ["n", *(f"{m}_{side}" for side in "xy" for m in ("mean", "squares", "low", "high")), "products"]
    schema = ", ".join(["col_a string", "col_b string", *(f"{f} double" for f in fields)])

    def moments(batches):
        total = np.zeros((6, len(cols), len(cols)))
        total[4], total[5] = np.inf, -np.inf
        for batch in batches:
            total = _merged_moments(total, _batch_moments(batch.to_numpy(dtype="float64")))
        sides = [total[m][i, j] for i, j in ((left, right), (right, left)) for m in (1, 2, 4, 5)]
        values = [total[0][left, right], *sides, total[3][left, right]]
        yield pd.DataFrame(dict(zip(("col_a", "col_b", *fields), (*names, *values), strict=True)))

    nothing = next(moments([]))
    doubles = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    parts = doubles.mapInPandas(moments, schema).union(df.sparkSession.createDataFrame(nothing, schema))
    pair = Window.partitionBy("col_a", "col_b")

    def gap(side: str) -> Column:
        mean = F.try_divide(F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair), F.sum("n").over(pair))
        return F.col(f"mean_{side}") - mean

    sums = parts.withColumns({"gap_x": gap("x"), "gap_y": gap("y")}).groupBy("col_a", "col_b").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum(F.expr("squares_x + n * gap_x * gap_x")).alias("sxx"),
        F.sum(F.expr("squares_y + n * gap_y * gap_y")).alias("syy"),
        F.sum(F.expr("products + n * gap_x * gap_y")).alias("sxy"),
        ((F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))).alias("vary"))
    r = F.try_divide("sxy", F.sqrt("sxx") * F.sqrt("syy"))
    r = F.when(F.col("col_a") == F.col("col_b"), 1.0).when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return sums.select("col_a", "col_b", "n", F.when(F.col("n") >= 2, F.col("sxy") / (F.col("n") - 1)).alias("covariance"),
                       F.when(F.col("vary"), r).alias("r"))


def matrix_pairs(cols: Sequence[str], full: bool = True) -> list[tuple[str, str]]:
    """Pairs a correlation matrix needs: (a, b) with a before b, plus (c, c) when full."""
    upper = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    return upper + ([(c, c) for c in cols] if full else [])


def matrix_from_statistics(stats: DataFrame, cols: Sequence[str], full: bool = True) -> DataFrame:
    """Correlation matrix rows (col_a, col_b, r) from ``pair_statistics`` of its pairs."""
    wanted = matrix_pairs(cols, full)
    keyed = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in wanted])
    upper = stats.where(F.array_contains(keyed, F.struct(F.col("col_a").alias("a"), F.col("col_b").alias("b"))))
    upper = upper.select("col_a", "col_b", "r")
    if not full:
        return upper
    lower = upper.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r")
    return upper.unionByName(lower)


def correlation_matrix(df: DataFrame, cols: Sequence[str], full: bool = True) -> DataFrame:
    """Pearson correlation of column pairs with pairwise NULL deletion, in one pass.

    ``full`` gives every ordered pair with the diagonal; otherwise only pairs with
    ``col_a`` before ``col_b``.  The matrix is computed once per unordered pair and
    mirrored, so it is exactly symmetric, and the diagonal is 1 unless NULL.
    """
    cols = list(cols)
    return matrix_from_statistics(pair_statistics(df, matrix_pairs(cols, full)), cols, full)


def pair_covariance(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Sample covariance of each pair over rows where both are non-NULL."""
    return pair_statistics(df, pairs).select("col_a", "col_b", "n", "covariance")


def pair_correlation(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson r of each pair over rows where both are non-NULL, with that row count."""
    return pair_statistics(df, pairs).select("col_a", "col_b", "n", "r")


def _row_count(weight: str | None) -> Column:
    """How many rows one row stands for: the column ``weight``, or 1."""
    return F.col(weight) if weight else F.lit(1)


def crosstab(df: DataFrame, row: str, col: str, weight: str | None = None) -> DataFrame:
    """Contingency counts of every (row value, column value) pair, NULL a value of its own.

    ``weight`` names a column of row counts when ``df`` is aggregated already.

    Pairs never seen together get 0: the counts are joined to the product of the two lists of distinct
    values, which is as large as the result.
    """
    counts = df.groupBy(F.col(row).alias("_r"), F.col(col).alias("_c")).agg(F.sum(_row_count(weight)).alias("n"))
    pairs = counts.select("_r").distinct().withColumnRenamed("_r", row).crossJoin(
        counts.select("_c").distinct().withColumnRenamed("_c", col))
    seen = F.col(row).eqNullSafe(F.col("_r")) & F.col(col).eqNullSafe(F.col("_c"))
    return pairs.join(counts, seen, "left").select(row, col, F.coalesce("n", F.lit(0)).alias("n"))


def frequent_items_sketch(df: DataFrame, cols: Sequence[str], support: float = 0.4) -> DataFrame:
    """Candidate frequent values per column from one pass of a Misra-Gries sketch.

    Every value in more than ``support`` of the rows is among the candidates; others
    may appear too.  NULL is never a candidate.
    """
    freq = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).stat.freqItems(list(cols), support)
    pairs = freq.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_freqItems").alias("items"))
        for c in cols
    ])).alias("p"))
    return (pairs.select("p.column_name", F.explode("p.items").alias("item"))
            .where(F.col("item").isNotNull()))


def frequent_items_exact(df: DataFrame, cols: Sequence[str], support: float = 0.4) -> DataFrame:
    """Values held by more than ``support`` of all rows, with exact counts and shares.

    Candidates come from the sketch (a bounded handful per column); one more pass
    counts each candidate exactly and drops the false positives.
    """
    cands = [(r["column_name"], r["item"]) for r in frequent_items_sketch(df, cols, support).collect()]
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(F.col(c).cast("double") == F.lit(v)).alias(f"c{i}") for i, (c, v) in enumerate(cands)]
    agg = df.agg(*aggs)
    schema = "column_name string, item double, n bigint, share double"
    if not cands:
        return df.sparkSession.createDataFrame([], schema)
    rows = _rows(agg, [
        F.struct(F.lit(c).alias("column_name"), F.lit(v).cast("double").alias("item"),
                 F.col(f"c{i}").alias("n"), (F.col(f"c{i}") / F.col("total")).alias("share"),
                 F.col("total").alias("total"))
        for i, (c, v) in enumerate(cands)
    ])
    return rows.where(F.col("n") > F.lit(support) * F.col("total")).drop("total")


def approx_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate q1, median and q3 per column in one bounded-memory pass.

    Each quantile is a value of the column whose rank is within n/accuracy of the
    exact rank; every task keeps one bounded sketch per column.
    """
    q = F.percentile_approx("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    stats = long_values(df, cols).groupBy("column_name").agg(F.count("x").alias("n"), q.alias("q"))
    return _in_order(stats.select("column_name", "n", F.col("q")[0].alias("q1"),
                                  F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")),
                     "column_name", cols)


def _grouped(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def exact_quantiles(rows: DataFrame, key: str, probs: Sequence[float], margin: float = 0.0004,
                    accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles q0, q1, ... per group, linearly interpolated at 0-based position p * (n - 1).

    ``rows`` holds non-NULL values ``x``, each standing for ``w`` rows.  A first pass keeps one bounded sketch per
    group, which names a narrow range of values around every quantile: those between the shares p - ``margin`` and
    p + ``margin``.  A second pass keeps the distinct values within these ranges.  Rows outside are counted at the
    nearest edge below them, so ranks stay exact while only a small share of the values is shuffled and put in order.
    Should a range miss its quantile, wider ones are tried.  Groups of up to ``accuracy`` rows are kept whole.
    """
    k, x = len(probs), F.col("x")
    while True:
        shares = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
        sketched = F.percentile_approx(x, F.array(*map(F.lit, shares)), accuracy)
        whole = F.array(*[F.min(x)] * k, *[F.max(x)] * k)
        edges = rows.groupBy(key).agg(F.min(x).alias("_lowest"),
                                      F.when(F.count(x) <= accuracy, whole).otherwise(sketched).alias("_edges"))
        ranges = [(F.col("_edges")[i], F.col("_edges")[i + k]) for i in range(k)]
        place = F.greatest("_lowest", *[F.when(x >= high, high) for _, high in ranges])
        for low, high in ranges:
            place = F.when(x.between(low, high), x).otherwise(place)
        placed = attach_small(rows, edges, [key]).withColumn("_place", place)
        counts = placed.groupBy(key, (-F.col("_place")).alias("score")).agg(
            F.sum("w").alias("pos"), F.sum(F.when(x == F.col("_place"), F.col("w")).otherwise(0)).alias("neg"))
        ranked = cumulative_counts(counts, [key]).withColumn("below", F.col("cum_pos") - F.col("pos"))
        wanted = []
        for i, p in enumerate(probs):
            h = F.lit(float(p)) * (F.col("n") - 1)
            wanted += [F.struct(F.lit(i).alias("q"), F.lit(side).alias("side"), r.alias("r"), (h - F.floor(h)).alias("part"))
                       for side, r in enumerate((F.floor(h), F.ceil(h)))]
        ranks = ranked.groupBy(key).agg(F.sum("pos").alias("n")).select(key, F.inline(F.array(*wanted)))
        picked = (attach_small(ranked, ranks, [key]).where((F.col("below") <= F.col("r")) & (F.col("r") < F.col("cum_pos")))
                  .withColumn("known", F.col("r") < F.col("below") + F.col("neg")))

        def value(i: int) -> Column:
            low, high = (F.max(F.when((F.col("q") == i) & (F.col("side") == side), -F.col("score"))) for side in (0, 1))
            return low + F.max(F.when(F.col("q") == i, F.col("part"))) * (high - low)

        found = materialize(picked.groupBy(key).agg(F.bool_and("known").alias("known"), *[value(i).alias(f"q{i}") for i in range(k)]))
        if found.where("not known").isEmpty():
            return found.drop("known")
        margin = 10 * margin + 1 / accuracy


def box_stats(df: DataFrame, col: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Quartiles (linear interpolation), whiskers and outlier count per group.

    Three passes read the column: two for the exact quartiles (``exact_quantiles``), and one for the whiskers and
    outliers, as conditional min, max and sum with each group's fences attached.  No pass shuffles all values.
    A group without values has its row too, as has an empty table without ``by``.
    ``weight`` names a column of row counts when ``df`` is aggregated already.
    """
    group = F.struct(*by) if by else F.struct(F.lit(0))
    rows = df.select(group.alias("_group"), F.col(col).cast("double").alias("x"), _row_count(weight).alias("w"))
    if not by:
        rows = rows.union(df.sparkSession.range(1).select(group, F.lit(None).cast("double"), F.lit(0)))
    x, w = F.col("x"), F.col("w")
    quart = exact_quantiles(rows.where(x.isNotNull()), "_group", (0.25, 0.5, 0.75), 1.0 if weight else 0.0004).select(
        "_group", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"), (F.col("q2") - F.col("q0")).alias("iqr"))
    low, high = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    stats = attach_small(rows, quart, ["_group"], "left").groupBy("_group", "q1", "median", "q3", "iqr").agg(
        F.sum(F.when(x.isNotNull(), w).otherwise(0)).alias("n"),
        F.min(F.when(x >= low, x)).alias("lower_whisker"), F.max(F.when(x <= high, x)).alias("upper_whisker"),
        F.sum(F.when((x < low) | (x > high), w).otherwise(0)).alias("outliers"))
    return stats.select(*[F.col("_group")[b].alias(b) for b in by], F.col("n").cast("bigint").alias("n"),
                        "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                        F.when(F.col("n") > 0, F.col("outliers").cast("bigint")).alias("outliers"))


def kernel_density(df: DataFrame, col: str, by: Sequence[str] = (), grid: int = 100,
                   bandwidth: float | None = None, weight: str | None = None) -> DataFrame:
    """Gaussian kernel density on ``grid`` evenly spaced points from min to max.

    Bandwidth h = s * n^(-1/5) (Scott's rule, s the sample standard deviation)
    unless ``bandwidth`` fixes it.  Every task adds up the kernels of its own rows, equal values at once, and
    ships one sum per group and grid point.  density is NULL when h is 0 or NULL; empty groups give no rows.
    ``weight`` names a column of row counts when ``df`` is aggregated already.
    """
    data, keys = _grouped(df.select(*by, F.col(col).cast("double").alias("_x"), _row_count(weight).alias("_w")), by)
    data = data.where(F.col("_x").isNotNull())
    mean = F.sum(F.col("_x") * F.col("_w")) / F.sum("_w")
    centres = data.groupBy(*keys).agg(F.sum("_w").alias("_n"), mean.alias("_mean"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    spread = attach_small(data, materialize(centres), keys).groupBy(*keys, "_n", "_lo", "_hi").agg(
        F.sum(F.col("_w") * F.pow(F.col("_x") - F.col("_mean"), 2)).alias("_ss"))
    scott = F.sqrt(F.try_divide("_ss", F.col("_n") - 1)) * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    h = F.when(F.col("_lo") == F.col("_hi"), 0.0).otherwise(scott) if bandwidth is None else F.lit(float(bandwidth))
    params = materialize(spread.select(*keys, "_n", "_lo", "_hi", h.alias("_h")))

    def kernels(batches):
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for group, rows in batch.groupby(keys, sort=False):
                low, high, width = rows[["_lo", "_hi", "_h"]].iloc[0]
                points = np.append(low + np.arange(grid - 1) * ((high - low) / max(1, grid - 1)), high)
                values, place = np.unique(rows["_x"], return_inverse=True)
                counts = np.bincount(place, rows["_w"])
                total = sums.setdefault(group, np.zeros(grid))
                for part in range(0, len(values), 1000):
                    apart = (values[part:part + 1000, None] - points) / width
                    total += counts[part:part + 1000] @ np.exp(-0.5 * apart * apart)
        for group, total in sums.items():
            yield pd.DataFrame({**{k: [v] * grid for k, v in zip(keys, group, strict=True)}, "_point": np.arange(grid), "_k": total})

    found = T.StructType([*(params.schema[k] for k in keys), T.StructField("_point", T.IntegerType()), T.StructField("_k", T.DoubleType())])
    sums = attach_small(data, params.where("_h > 0"), keys).mapInPandas(kernels, found).groupBy(*keys, "_point").agg(F.sum("_k").alias("_k"))
    points = params.withColumn("_point", F.explode(F.sequence(F.lit(0), F.lit(grid - 1)))).join(sums, [*keys, "_point"], "left")
    at = F.when(F.col("_point") == grid - 1, F.col("_hi")).otherwise(
        F.col("_lo") + F.col("_point") * ((F.col("_hi") - F.col("_lo")) / F.lit(grid - 1)))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return points.select(*by, F.col("_point").cast("int").alias("point"), at.alias("x"), F.try_divide("_k", norm).alias("density"))


def linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line y = intercept + slope * x per group.

    slope = cov(x, y) / var(x); both are NULL when var(x) = 0 or fewer than 2 rows.
    """
    xv, yv = _d(F.col(x)), _d(F.col(y))
    agg = df.groupBy(*by).agg(
        F.regr_count(yv, xv).alias("n"), F.regr_sxy(yv, xv).alias("sxy"),
        F.regr_sxx(yv, xv).alias("sxx"), F.regr_avgx(yv, xv).alias("mx"), F.regr_avgy(yv, xv).alias("my"))
    slope = F.when(F.col("n") >= 2, F.try_divide(F.col("sxy"), F.col("sxx")))
    return agg.select(*by, "n", slope.alias("slope"),
                      (F.col("my") - slope * F.col("mx")).alias("intercept"))


def chi2_survival(x: float, dof: int) -> float:
    """Upper tail probability of the chi-square distribution with ``dof`` degrees.

    The regularised upper incomplete gamma Q(dof/2, x/2): a power series below
    a + 1, a continued fraction (modified Lentz) above it.
    """
    if x <= 0:
        return 1.0
    a, z = dof / 2.0, x / 2.0
    log_front = -z + a * math.log(z) - math.lgamma(a)
    if z < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(100_000):
            ap += 1
            term *= z / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = z + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 100_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(log_front) * h


def chi_square_test(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson's chi-square test of independence between two categorical columns.

    Rows with NULL in either column are skipped.  The statistic is computed from
    the observed cells and their margins as N * (sum O^2 / (R * C) - 1), which
    equals sum (O - E)^2 / E over all cells, unseen ones included.  Statistic and
    p-value are NULL when there are no degrees of freedom.
    """
    spark = df.sparkSession
    cells = (df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
             .groupBy(a, b).agg(F.count(F.lit(1)).cast("double").alias("o")))
    cells = (cells.withColumn("r", F.sum("o").over(Window.partitionBy(a)))
                  .withColumn("c", F.sum("o").over(Window.partitionBy(b))))
    row = cells.agg(
        F.sum("o").alias("n"), F.sum(F.col("o") * F.col("o") / (F.col("r") * F.col("c"))).alias("s"),
        F.count_distinct(a).alias("ra"), F.count_distinct(b).alias("cb")).first()
    dof = max(0, ((row["ra"] or 0) - 1) * ((row["cb"] or 0) - 1))
    if dof == 0 or not row["n"]:
        stat = p = None
    else:
        stat = max(0.0, row["n"] * (row["s"] - 1.0))
        p = chi2_survival(stat, dof)
    return spark.createDataFrame([(stat, dof, p)], "statistic double, dof int, p_value double")


def missing_value_profile(df: DataFrame) -> DataFrame:
    """NULL, '-' sentinel and blank (empty or white-space) cells of every column.

    All columns are counted in one row, pre-aggregated in every task, which is then unpivoted.
    """
    counts, out = [F.count("*").alias("rows")], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        dashes = blanks = F.lit(0).cast("bigint")
        counts.append(F.count(c).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            counts += [F.count_if(c == "-").alias(f"d{i}"), F.count_if(c.rlike(r"^\s*$")).alias(f"b{i}")]
            dashes, blanks = F.col(f"d{i}"), F.col(f"b{i}")
        out.append(F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.col("rows"),
                            (F.col("rows") - F.col(f"n{i}")).alias("nulls"), dashes.alias("dashes"), blanks.alias("blanks")))
    return df.agg(*counts).select(F.inline(F.array(*out)))
