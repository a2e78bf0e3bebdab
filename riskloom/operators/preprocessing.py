"""Model input: which columns feed the model, fitted fill/scale statistics, input vectors.

Fitting is a few grouped passes: exact medians (bounded histogram passes,
see ``quantiles``), one pass for means and population stds after filling,
and one grouped count of all category values. Statistics are one row per
feature. The categories themselves stay a table, one row per value with its
place among the sorted values of its feature; rows are joined to it, so a
feature may have any number of categories.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import session
from riskloom.operators.ordering import with_ordinal
from riskloom.operators.quantiles import dlit, exact_medians, quote
from riskloom.schemas import CATEGORICAL_FEATURE_NAMES

TARGET = "is_fraud"
EXCLUDED_NUMERIC = {"is_fraud", "Class", "row_idx"}
# Unique per row, so it carries no signal and is left out of training.
UNUSED_IN_TRAINING = {"transaction_id"}

#: Largest table of one feature's categories that is broadcast, and what a row takes besides its text.
BROADCAST_BYTES = 64 * 1024 * 1024
ROW_BYTES = 64

_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType)


@dataclass
class FeatureSpec:
    numeric: list[str]
    categorical: list[str]
    target: str = TARGET

    def training(self) -> "FeatureSpec":
        return FeatureSpec(
            [c for c in self.numeric if c not in UNUSED_IN_TRAINING],
            [c for c in self.categorical if c not in UNUSED_IN_TRAINING],
            self.target,
        )


def feature_spec(schema: T.StructType) -> FeatureSpec:
    """Categorical: the known category columns that are present. Numeric: every other
    numeric or boolean column except the labels, row_idx and timestamps."""
    names = [f.name for f in schema.fields]
    categorical = [c for c in names if c in CATEGORICAL_FEATURE_NAMES]
    numeric = [
        f.name
        for f in schema.fields
        if isinstance(f.dataType, _NUMERIC_TYPES) and f.name not in EXCLUDED_NUMERIC and f.name not in categorical
    ]
    return FeatureSpec(numeric, categorical)


def feature_spec_frame(spark: SparkSession, spec: FeatureSpec) -> DataFrame:
    rows = [(n, "numeric", i + 1, n not in UNUSED_IN_TRAINING) for i, n in enumerate(spec.numeric)]
    rows += [(n, "categorical", i + 1, n not in UNUSED_IN_TRAINING) for i, n in enumerate(spec.categorical)]
    return spark.createDataFrame(
        rows, "feature_name string, kind string, position int, used_in_training boolean"
    )


class Categorical(NamedTuple):
    """Fitted statistics of a categorical feature: its most frequent value, and how many values it has, of how many bytes."""

    name: str
    mode: str | None
    size: int
    bytes: int


@dataclass
class Preprocessing:
    """Fitted statistics, in feature order, and the table of categories (see ``category_places``)."""

    numeric: list[tuple[str, float | None, float | None, float]]
    categorical: list[Categorical]
    categories: DataFrame

    def width(self) -> int:
        return len(self.numeric) + sum(c.size for c in self.categorical)


def _as_double(c: str) -> Column:
    return F.col(c).cast("double")


def fit(df: DataFrame, spec: FeatureSpec) -> Preprocessing:
    """Median fill, centre and scale per numeric feature; mode fill and sorted categories
    per categorical feature."""
    numeric = spec.numeric
    prepared = df.select(*[_as_double(c).alias(c) for c in numeric], *[F.col(c).cast("string").alias(c) for c in spec.categorical])
    # The passes below scan the input several times; keep it instead of
    # recomputing its plan (for example the enrichment's windows) per pass.
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_prepared(prepared, spec)
    finally:
        prepared.unpersist()


def _fit_prepared(prepared: DataFrame, spec: FeatureSpec) -> Preprocessing:
    numeric = spec.numeric
    medians = exact_medians(prepared, numeric) if numeric else {}
    moments = []
    for i, c in enumerate(numeric):
        filled = _filled_sql(c, medians[c])
        moments += [f"avg({filled}) AS m_{i}", f"stddev_pop({filled}) AS s_{i}"]
    stats = prepared.selectExpr(*moments).first() if numeric else None
    fitted_numeric = []
    for i, c in enumerate(numeric):
        scale = stats[f"s_{i}"]
        scale = 1.0 if scale is None or scale == 0 else float(scale)
        fitted_numeric.append((c, medians[c], stats[f"m_{i}"], scale))

    counts = _category_counts(prepared, spec.categorical)
    summary = counts.groupBy("feature_name").agg(
        F.min_by("value", F.struct(-F.col("count"), "value")).alias("mode"),
        F.count(F.lit(1)).alias("size"),
        F.sum(F.octet_length("value")).alias("bytes"),
    )
    found = {r["feature_name"]: Categorical(*r) for r in summary.collect()}
    fitted_categorical = [found.get(c, Categorical(c, None, 0, 0)) for c in spec.categorical]
    return Preprocessing(fitted_numeric, fitted_categorical, category_places(counts))


def _category_counts(prepared: DataFrame, columns: list[str]) -> DataFrame:
    """feature_name, value, count of every non-null value, checkpointed."""
    session.checkpoint_root(prepared.sparkSession)
    pairs = [F.struct(F.lit(c).alias("feature_name"), F.col(c).alias("value")) for c in columns]
    if not pairs:
        return prepared.sparkSession.createDataFrame([], "feature_name string, value string, count long")
    counts = prepared.select(F.inline(F.array(*pairs))).where("value is not null").groupBy("feature_name", "value").count()
    # Sorted into ranges, whose number is stored: each range can then be numbered by a task of its own.
    return counts.repartitionByRange("feature_name", "value").withColumn("_range", F.spark_partition_id()).checkpoint()


def category_places(counts: DataFrame) -> DataFrame:
    """feature_name, value and place: from 0, in the order of the feature's values by code point."""
    number = F.col("_range") if "_range" in counts.columns else F.lit(0)
    placed = with_ordinal(counts, number, [F.col("value")], "place", ["feature_name"])
    return placed.select("feature_name", "value", (F.col("place") - 1).cast("int").alias("place"))


def preprocessing_frame(fitted: Preprocessing) -> DataFrame:
    """One row per feature with its statistics; ``categories`` lists a categorical feature's values in order."""
    listed = fitted.categories.groupBy("feature_name").agg(F.sort_array(F.collect_list("value")).alias("categories"))
    categorical = F.col("kind") == "categorical"
    return (
        statistics_frame(fitted)
        .join(listed, "feature_name", "left")
        .select(
            "feature_name", "kind", "fill", "center", "scale", "fill_text",
            F.when(categorical, F.coalesce("categories", F.array().cast("array<string>"))).alias("categories"),
        )
    )


def statistics_frame(fitted: Preprocessing) -> DataFrame:
    """The statistics alone, one row per feature, as saved with a model."""
    rows = [(i, n, "numeric", fill, center, scale, None, None, None) for i, (n, fill, center, scale) in enumerate(fitted.numeric)]
    rows += [(i, c.name, "categorical", None, None, None, c.mode, c.size, c.bytes) for i, c in enumerate(fitted.categorical)]
    return fitted.categories.sparkSession.createDataFrame(
        rows,
        "position int, feature_name string, kind string, fill double, center double, scale double, "
        "fill_text string, size long, bytes long",
    )


def from_statistics(statistics: DataFrame, categories: DataFrame) -> Preprocessing:
    """The fitted preprocessing back from its two saved tables."""
    rows = sorted(statistics.collect(), key=lambda r: r["position"])
    return Preprocessing(
        [(r["feature_name"], r["fill"], r["center"], r["scale"]) for r in rows if r["kind"] == "numeric"],
        [Categorical(r["feature_name"], r["fill_text"], r["size"], r["bytes"]) for r in rows if r["kind"] == "categorical"],
        categories,
    )


def _filled_sql(c: str, fill: float | None) -> str:
    """SQL for a numeric column as double with null and NaN replaced by ``fill``."""
    x = f"CAST({quote(c)} AS DOUBLE)"
    fill_sql = "CAST(NULL AS DOUBLE)" if fill is None else dlit(fill)
    return f"CASE WHEN {x} IS NULL OR isnan({x}) THEN {fill_sql} ELSE {x} END"


def scaled_sql(c: str, fill: float | None, center: float | None, scale: float) -> str:
    """SQL for a numeric column filled, centred and scaled; 0 where fitting saw no value at all."""
    if fill is None or center is None:
        return "0.0D"
    return f"({_filled_sql(c, fill)} - {dlit(center)}) / {dlit(scale)}"


def with_places(df: DataFrame, fitted: Preprocessing, names: list[str]) -> DataFrame:
    """Add, under ``names``, the place of each categorical feature's value among its categories.

    A null takes the mode. A value unseen in fitting gets the place after the last.
    Categories of at most ``BROADCAST_BYTES`` are sent to every executor; more are
    joined by a shuffle.
    """
    for c, name in zip(fitted.categorical, names):
        value, place = f"{name}_value", f"{name}_place"
        known = fitted.categories.where(F.col("feature_name") == c.name).select(F.col("value").alias(value), F.col("place").alias(place))
        if c.bytes + ROW_BYTES * c.size <= BROADCAST_BYTES:
            known = F.broadcast(known)
        own = F.coalesce(F.col(quote(c.name)).cast("string"), F.lit(c.mode).cast("string"))
        df = df.join(known, own == F.col(value), "left")
        df = df.withColumn(name, F.coalesce(F.col(place), F.lit(c.size).cast("int"))).drop(value, place)
    return df


def with_dense_vector(df: DataFrame, fitted: Preprocessing, name: str = "features") -> DataFrame:
    """Add array<double>: scaled numerics, then one one-hot block per categorical feature.

    Null or NaN numerics take the fill value; a null category takes the mode;
    a value unseen in fitting gives an all-zero block.
    """
    places = [f"_at_{i}" for i in range(len(fitted.categorical))]
    blocks = [f"array({', '.join(scaled_sql(*n) for n in fitted.numeric)})"] if fitted.numeric else []
    for c, at in zip(fitted.categorical, places):
        # One element too many for the place of unseen values, then cut off.
        hot = f"concat(array_repeat(0.0D, {at}), array(1.0D), array_repeat(0.0D, {c.size} - {at}))"
        blocks.append(f"slice({hot}, 1, {c.size})")
    vector = F.expr(f"concat({', '.join(blocks)})" if blocks else "CAST(array() AS ARRAY<DOUBLE>)")
    return with_places(df, fitted, places).withColumn(name, vector).drop(*places)
