"""Quote-aware CSV over line tables and CSV folders queried through SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import csv_fields
from tally.sources.marks import with_marks


def generated_names(n: int) -> list[str]:
    """Column names a CSV reader gives a file without header: _c0, _c1, ..."""
    return [f"_c{i}" for i in range(n)]


def csv_rows(lines: DataFrame, names: list[str], header_line: str | None = None) -> DataFrame:
    """Parse the values of a line table as quote-aware CSV.

    Blank lines are not rows. With ``header_line`` given, every line exactly
    equal to it is not a row either, wherever it stands. The result keeps
    ``path`` and ``offset`` and adds one string column per name.
    """
    kept = lines.filter(F.col("value") != "")
    if header_line is not None:
        kept = kept.filter(F.col("value") != header_line)
    parsed = kept.select("path", "offset", csv_fields("value", names).alias("_row"))
    return parsed.select("path", "offset", *[F.col("_row")[n].alias(n) for n in names])


def csv_rows_all(lines: DataFrame, n_columns: int) -> DataFrame:
    """Parse every line, header lines included, with generated column names."""
    names = generated_names(n_columns)
    parsed = lines.select("path", "offset", csv_fields("value", names).alias("_row"))
    return parsed.select("path", "offset", *[F.col("_row")[n].alias(n) for n in names])


def register_csv_folder(spark: SparkSession, folder: str, view: str, n_columns: int) -> str:
    """Expose a folder of headerless CSV files to SQL as a temporary view.

    The files are read in place on every query; columns are named ``_c0``
    onward and all are strings. Every line is a row, also a blank one, whose
    columns are null. Quotes are honoured and a doubled quote inside
    quotes is one quote.
    """
    lines = with_marks(spark.read.option("recursiveFileLookup", "true").text(folder))
    (lines.select(csv_fields("value", generated_names(n_columns)).alias("_row")).select("_row.*")
     .createOrReplaceTempView(view))
    return view
