"""Named tables in a data folder, one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _conform_column(col, source: T.DataType, target: T.DataType):
    """Cast ``col`` to ``target``; structs are rebuilt field by field, by name."""
    if source == target:
        return col
    if isinstance(target, T.StructType) and isinstance(source, T.StructType):
        have = {f.name: f.dataType for f in source.fields}
        fields = []
        for f in target.fields:
            if f.name in have:
                fields.append(_conform_column(col.getField(f.name), have[f.name], f.dataType).alias(f.name))
            else:
                fields.append(F.lit(None).cast(f.dataType).alias(f.name))
        return F.when(col.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*fields))
    return col.cast(target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types; absent columns become null.

    Struct columns keep the target's fields, taken by name from the source.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in have:
            cols.append(_conform_column(F.col(field.name), have[field.name], field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_typed(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read table ``name`` and conform it to ``schema``."""
    return conform(read_table(spark, data_dir, name), schema)
