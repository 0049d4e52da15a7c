"""Readers for the raw extracts.

The extracts arrive either as Parquet files (one per table, with the
source system's column names and types) or as CSV files with a header
line.  Both are read against the declared schema of
:mod:`kontor.schemas`, so every later step sees the same column names and
types whatever the file format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.schemas import RAW_TABLES, TableSpec
from kontor.sources.csv_records import read_csv


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of raw table ``name`` under ``root``."""
    suffix = {"parquet": "parquet", "csv": "csv"}[fmt]
    return f"{root.rstrip('/')}/{name}.{suffix}"


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in declared order and types.

    Columns are matched by name, case-insensitively as Spark resolves them;
    a type that differs from the declaration is cast with ``try_cast`` so a
    bad value becomes NULL rather than failing the load.
    """
    have = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in spec.schema.fields:
        src = have.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif src.dataType == field.dataType:
            cols.append(F.col(src.name).alias(field.name))
        else:
            cols.append(F.col(src.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract with its declared schema."""
    spec = RAW_TABLES[name]
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        # The declared schema saves inferring it from file footers; Parquet
        # columns still resolve by name, case-insensitively.
        return conform(spark.read.schema(spec.schema).parquet(path), spec)
    return conform(read_csv(spark, path), spec)
