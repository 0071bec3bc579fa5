"""Parquet sink: write selected columns as a folder, replacing what was there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import work_dir


def write_parquet(df: DataFrame, path: str, columns: list[str] | None = None,
                  partition_by: list[str] | None = None) -> None:
    """Write ``columns`` of ``df`` to ``path``; a rerun overwrites instead of appending."""
    out = df.select(*columns) if columns else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str,
                        columns: list[str] | None = None) -> DataFrame:
    """Write, then return the folder's content as Spark reads it."""
    write_parquet(df, path, columns)
    return spark.read.parquet(path)


def save_as_view(df: DataFrame, name: str) -> None:
    """Save a side result of a job, such as its rejected lines, and make it readable in SQL as ``name``."""
    path = work_dir(df.sparkSession, name)
    write_parquet(df, path)
    df.sparkSession.read.parquet(path).createOrReplaceTempView(name)
