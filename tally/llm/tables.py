"""Reading input tables and pinning intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.session import table_path, work_path


def read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    What was computed is then computed once, survives lost executors, and has
    no lineage behind it.
    """
    spark = df.sparkSession
    path = work_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
