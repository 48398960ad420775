"""Feature engineering: frequency indexes, one-hot blocks, assembled vectors, slot maps.

Fitting steps are ``pyspark.ml`` estimators (distributed counting; only the
category lists, bounded by the number of categories, reach the driver).  Applying
a fitted stage is a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler,
                                VectorIndexer, VectorIndexerModel)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.counting import with_position
from flowlens.workspace import materialize


def frequency_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Index 0..k-1 of every value of each column: most rows first, ties by value.

    One unpivoted grouped count over all columns.  The distinct values are numbered in ranges of their order, so a
    column of very many values is not left to one task.
    """
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])))
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    placed = materialize(with_position(counts.withColumn("_fewer", -F.col("rows")), "column_name", "_fewer", "value"))
    first = placed.groupBy("column_name").agg(F.min("position").alias("_first"))
    return placed.join(first, "column_name").select("column_name", "value", "rows", (F.col("position") - F.col("_first")).cast("int").alias("index"))


def string_indexer(cols: Sequence[str], handle_invalid: str = "error") -> StringIndexer:
    """Multi-column indexer by descending frequency, ties alphabetical."""
    return StringIndexer(inputCols=list(cols), outputCols=[f"{c}_idx" for c in cols],
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def one_hot_encoder(cols: Sequence[str], drop_last: bool = True) -> OneHotEncoder:
    """One-hot encoder over the ``<col>_idx`` columns into ``<col>_vec``."""
    return OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols],
                         dropLast=drop_last)


def fill_numeric(cols: Sequence[str], value: float = 0.0) -> SQLTransformer:
    """Stage that adds ``<col>_num``: the column as double with NULL replaced by ``value``."""
    exprs = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), {value!r}D) AS `{c}_num`" for c in cols)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def one_hot_encode(df: DataFrame, cols: Sequence[str]) -> tuple[PipelineModel, DataFrame]:
    """Index by frequency and one-hot encode ``cols``, the last category all zeros.

    Returns the fitted model and ``df`` with ``<col>_vec`` arrays of doubles.  A column of one value
    has empty arrays.
    """
    indexes = string_indexer(cols).fit(df)
    indexed = indexes.transform(df)
    several = [c for c, labels in zip(cols, indexes.labelsArray, strict=True) if len(labels) > 1]
    stages = [indexes, *([one_hot_encoder(several).fit(indexed)] if several else [])]
    out = stages[-1].transform(indexed) if several else indexed
    return PipelineModel(stages), out.withColumns({
        f"{c}_vec": vector_to_array(F.col(f"{c}_vec")) if c in several else F.array().cast("array<double>") for c in cols})


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Concatenate numeric columns, in order, into an array of doubles; NULL becomes 0."""
    return df.withColumn(out, F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols]))


def binary_encoding(categorical: Sequence[str], numeric: Sequence[str]) -> Pipeline:
    """Unfitted encoding of the binary detector's inputs.

    Categories are indexed by train frequency with an extra slot for unseen values;
    the one-hot encoder drops exactly that slot, so a block has one slot per train
    category and an unseen value is all zeros.  Numeric columns follow, NULL as 0.
    """
    return Pipeline(stages=[
        string_indexer(categorical, handle_invalid="keep"),
        one_hot_encoder(categorical),
        fill_numeric(numeric),
        VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + [f"{c}_num" for c in numeric],
                        outputCol="features"),
    ])


def encoding_feature_names(model: PipelineModel, categorical: Sequence[str],
                           numeric: Sequence[str]) -> list[str]:
    """Names of the assembled slots: '<col>=<value>' per category, then numeric names."""
    indexer = model.stages[0]
    names = []
    for col, labels in zip(categorical, indexer.labelsArray):
        names += [f"{col}={v}" for v in labels]
    return names + list(numeric)


def vector_indexer(max_categories: int = 15) -> VectorIndexer:
    """Marks slots with at most ``max_categories`` distinct values as categorical."""
    return VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=max_categories)


def slot_maps(model: VectorIndexerModel, names: Sequence[str]) -> list[tuple[int, str, float, int]]:
    """(slot, feature, value, category) of every categorical slot of a fitted indexer.

    Bounded by slots x max categories; value 0, when present, is category 0.
    """
    rows = []
    for slot, mapping in sorted(model.categoryMaps.items()):
        for value, category in sorted(mapping.items(), key=lambda kv: kv[1]):
            rows.append((int(slot), names[int(slot)], float(value), int(category)))
    return rows


def to_vector(df: DataFrame, col: str = "features") -> DataFrame:
    """Turn an array<double> column into an ML dense vector column of the same name."""
    return df.withColumn(col, array_to_vector(F.col(col)))
