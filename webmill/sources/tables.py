"""Reading the raw input tables.

Each input is one Parquet table per name inside a data folder.  Callers pass
the folder; nothing here names a particular location.  Only the columns a
job needs are selected, so the Parquet scan reads no other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, keeping only ``columns`` if given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
