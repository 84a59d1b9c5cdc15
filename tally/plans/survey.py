"""Survey extract jobs: quoted CSV read with generated column names.

Input is the ``survey_lines`` line table: each file starts with a header of
12 quoted names, then one quoted CSV row per area. Quote-aware parsing
removes quotes, keeps commas inside quotes, reads a doubled quote as one
quote and an empty cell as null; ``NA`` stays text.
"""

from __future__ import annotations

import uuid
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.regression import least_squares
from tally.session import work_path
from tally.sources.csv import csv_rows_all, generated_names, register_csv_folder
from tally.sources.headed import body_lines
from tally.sources.lines import load_lines, write_line_files

SURVEY_COLUMNS = 12
SCORE = "Wellbeing.Score"
FACTORS = ["Income..Per.Head.", "Support", "Health..Life.Years.", "Liberty", "Giving", "Trust..Public.Office."]
# Places of the score and the factors among the columns.
_PLACES = {SCORE: 2, **{name: 5 + i for i, name in enumerate(FACTORS)}}
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _survey(spark: SparkSession, tables: str) -> DataFrame:
    return load_lines(spark, tables, "survey_lines")


def scan_survey_csv_sql(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Query the survey files in place through SQL, header lines kept as rows.

    The lines are written out as CSV files (one folder per source file) and a
    temporary view over that folder is queried directly: there is no load
    step, every query reads the files.
    """
    folder = folder or work_path(spark, "survey-csv")
    write_line_files(_survey(spark, tables), folder)
    view = register_csv_folder(spark, folder, f"survey_{uuid.uuid4().hex}", SURVEY_COLUMNS)
    columns = ", ".join(generated_names(SURVEY_COLUMNS))
    return spark.sql(f"SELECT {columns} FROM `{view}`")


def _first_line(lines: DataFrame) -> DataFrame:
    # The smallest (path, offset) via a global aggregate: every task keeps one
    # candidate and only those meet, so nothing is sorted or gathered.
    first = lines.agg(F.min(F.struct("path", "offset", "value")).alias("_first"))
    return first.filter(F.col("_first").isNotNull()).select("_first.*")


def survey_first_row(spark: SparkSession, tables: str) -> DataFrame:
    """The first line of the first file (by path), parsed: the header names."""
    first = csv_rows_all(_first_line(_survey(spark, tables)), SURVEY_COLUMNS)
    return first.select(*generated_names(SURVEY_COLUMNS))


def survey_drop_header_row(spark: SparkSession, tables: str) -> DataFrame:
    """All parsed rows except those equal to the first row, null equal to null.

    The first row is a single row, so the anti join broadcasts it.
    """
    names = generated_names(SURVEY_COLUMNS)
    lines = _survey(spark, tables)
    rows = csv_rows_all(lines, SURVEY_COLUMNS).select(*names)
    first = csv_rows_all(_first_line(lines), SURVEY_COLUMNS).select(
        *[F.col(n).alias(f"_first{n}") for n in names])
    same = None
    for n in names:
        term = F.col(n).eqNullSafe(F.col(f"_first{n}"))
        same = term if same is None else same & term
    return rows.join(F.broadcast(first), same, "left_anti")


def survey_score_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """How strongly each factor goes with the wellbeing score: an ordinary least-squares fit.

    One row per term, with its coefficient and standard error, the number of
    areas used and the share of variance explained. A repeated line of a file
    counts once. An area counts if its score and all factors are numbers.
    Without a unique fit the figures are null.
    """
    lines = body_lines(_survey(spark, tables)).select("path", "value").distinct()
    cells = csv_rows_all(lines.withColumn("offset", F.lit(0)), SURVEY_COLUMNS)
    numbers = cells.select(*[F.when(F.col(f"_c{i}").rlike(_NUMBER), F.col(f"_c{i}").try_cast("double")).alias(f"x{i}")
                             for i in _PLACES.values()]).dropna()
    fit = least_squares(numbers, f"x{_PLACES[SCORE]}", [f"x{_PLACES[name]}" for name in FACTORS])
    rows = [(term, coefficient, error, fit.n, fit.r2)
            for term, coefficient, error in zip(["intercept", *FACTORS], fit.coefficients, fit.errors)]
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE, std_error DOUBLE, n BIGINT, r2 DOUBLE")


def survey_area_groups(spark: SparkSession, tables: str, groups: int = 5, starts: int = 6) -> DataFrame:
    """Areas sorted into groups of similar profiles over the six factors: ``path, offset, area, area_group``.

    Each factor is scaled to mean 0 and deviation 1. Groups are those of the best of
    ``starts`` k-means runs. A repeated line of a file counts once, where it stands
    first. An area counts if all its factors are numbers.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    lines = body_lines(_survey(spark, tables)).groupBy("path", "value").agg(F.min("offset").alias("offset"))
    cells = csv_rows_all(lines, SURVEY_COLUMNS)
    cell = {name: F.col(f"_c{_PLACES[name]}") for name in FACTORS}
    rows = cells.select("path", "offset", F.col("_c0").alias("area"),
                        *[F.when(x.rlike(_NUMBER), x.try_cast("double")).alias(f"x{i}") for i, x in enumerate(cell.values())])
    rows = rows.dropna(subset=[f"x{i}" for i in range(len(FACTORS))])
    scales = rows.agg(*[f(f"x{i}") for i in range(len(FACTORS)) for f in (F.avg, F.stddev_pop)]).first()
    if scales[0] is None:
        return rows.select("path", "offset", "area", F.lit(None).cast("int").alias("area_group"))
    scaled = [(F.col(f"x{i}") - scales[2 * i]) / scales[2 * i + 1] if scales[2 * i + 1] else F.lit(0.0)
              for i in range(len(FACTORS))]
    points = rows.select("path", "offset", "area", array_to_vector(F.array(*scaled)).alias("features"))
    with ThreadPool(starts) as pool:  # the runs' small jobs share the cluster
        models = pool.map(inheritable_thread_target(spark)(lambda seed: KMeans(k=groups, seed=seed).fit(points)), range(starts))
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(points).select("path", "offset", "area", (F.col("prediction") + 1).alias("area_group"))
