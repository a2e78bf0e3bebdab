"""The raw labelled card-transaction export.

The export arrives as headed CSV or as Parquet. Either way it is read with a
fixed type per known column, and the job stops early, naming every missing
column, when a column the enrichment needs is absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schemas import RAW_TRANSACTION_SCHEMA, REQUIRED_RAW_COLUMNS


class MissingColumnsError(ValueError):
    """The export lacks columns the enrichment reads."""

    def __init__(self, missing: list[str]):
        self.missing = sorted(missing)
        super().__init__(f"the card export lacks {self.missing}")


def check_required_columns(df: DataFrame, required: list[str] = REQUIRED_RAW_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing)


def type_raw_columns(df: DataFrame) -> DataFrame:
    """Cast the known raw columns to their fixed types; other columns pass through after them."""
    known = {f.name: f.dataType for f in RAW_TRANSACTION_SCHEMA.fields}
    typed = [F.col(c).try_cast(known[c]).alias(c) for c in known if c in df.columns]
    extra = [F.col(c) for c in df.columns if c not in known]
    return df.select(*typed, *extra)


def read_card_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the export at ``path`` (``parquet`` or headed ``csv``) with fixed column types.

    CSV is read as text and cast by header name, so the column order of the
    file does not matter and a missing column is reported, not shifted.
    """
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    check_required_columns(df)
    if "row_idx" not in df.columns:
        raise MissingColumnsError(["row_idx"])
    return type_raw_columns(df)
