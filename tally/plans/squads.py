"""Roster files as typed rows, and squad figures per season.

Lines are read as quote-aware CSV with the 17 columns of a roster export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.text import csv_fields
from tally.operators.records import PLAYER_COLUMNS, PLAYER_HEADER
from tally.operators.regression import held_out_estimate
from tally.session import work_path
from tally.sources.lines import load_lines

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NUMBER_TYPES = {
    "age": "int", "position_cat": "int", "market_value": "double", "page_views": "bigint", "fpl_value": "double",
    "fpl_sel": "double", "fpl_points": "int", "region": "int", "new_foreign": "int", "age_cat": "int", "club_id": "int",
    "big_club": "int", "new_signing": "int",
}
PLAYER_SCHEMA = "path STRING, offset BIGINT, " + ", ".join(
    f"{name} {NUMBER_TYPES.get(name, 'string')}" for name in PLAYER_COLUMNS)

VALUE_FACTORS = ["age", "page_views", "fpl_value", "fpl_sel", "fpl_points"]
FOLDS = 10

# Follows each line when it is parsed: the column it lands in tells how many fields the line has.
_END = "\u0001end of line\u0001"


def parsed_players(lines: DataFrame) -> DataFrame:
    """Add ``fields``, the texts of the 17 columns, and ``short``, true for a line with fewer fields.

    Fields after the 17th are ignored.
    """
    # A generated column is parsed once a line; a plain one is parsed again for each of its fields in a filter.
    parsed = lines.select("*", F.explode(F.array(
        csv_fields(F.concat("value", F.lit(f",{_END}")), PLAYER_COLUMNS))).alias("fields"))
    return parsed.withColumn("short", F.concat_ws(",", *[F.col("fields")[x] for x in PLAYER_COLUMNS]).contains(_END))


def _number(text: Column, kind: str) -> Column:
    """``text`` as a number; null if it is not a plain decimal number of that type."""
    return F.when(text.rlike(DECIMAL if kind == "double" else INTEGER), text.try_cast(kind))


def typed_players(lines: DataFrame) -> DataFrame:
    """Each line's ``status`` (``skipped``, ``rejected`` or ``imported``) and typed fields.

    Blank lines and header lines are skipped. A line is rejected if it has fewer
    than 17 fields or text in a number column that is no plain number of its
    type; a share may end in ``%``. An empty field is null and rejects nothing.
    """
    parsed, typed, unreadable = parsed_players(lines), [], F.lit(False)
    for name in PLAYER_COLUMNS:
        text = F.col("fields")[name]
        if name in NUMBER_TYPES:
            number = _number(F.regexp_replace(text, "%$", "") if name == "fpl_sel" else text, NUMBER_TYPES[name])
            unreadable = unreadable | (text.isNotNull() & number.isNull())
            text = number
        typed.append(text.alias(name))
    status = (F.when(F.col("value").isin("", PLAYER_HEADER), "skipped")
              .when(F.col("short") | unreadable, "rejected").otherwise("imported"))
    return parsed.select(status.alias("status"), "path", "offset", "value", *typed)


def run_player_table_import(spark: SparkSession, tables: str, out: str) -> dict[str, int]:
    """Write the typed table and the rejected lines, replacing earlier output; return the line counts.

    One pass writes ``out/status=imported`` and ``out/status=rejected``; read them
    with :func:`read_imported` and :func:`read_rejected`. The counts ``skipped``,
    ``rejected`` and ``imported`` add up to the lines read.
    """
    counts = Observation("player import")
    lines = typed_players(load_lines(spark, tables, "player_lines")).observe(
        counts, *[F.count_if(F.col("status") == x).alias(x) for x in ("skipped", "rejected", "imported")])
    imported = F.col("status") == "imported"
    kept = [F.when(~imported, F.col("value")).alias("value"), *[F.when(imported, F.col(x)).alias(x) for x in PLAYER_COLUMNS]]
    (lines.filter("status <> 'skipped'").select("status", "path", "offset", *kept)
     .write.mode("overwrite").partitionBy("status").parquet(out))
    return {name: int(n) for name, n in counts.get.items()}


def _written(spark: SparkSession, out: str, status: str) -> DataFrame:
    return spark.read.schema(f"{PLAYER_SCHEMA}, value STRING, status STRING").parquet(out).filter(F.col("status") == status)


def read_imported(spark: SparkSession, out: str) -> DataFrame:
    """The typed table written by :func:`run_player_table_import`."""
    return _written(spark, out, "imported").drop("value", "status")


def read_rejected(spark: SparkSession, out: str) -> DataFrame:
    """``path, offset, value`` of the lines set apart by :func:`run_player_table_import`."""
    return _written(spark, out, "rejected").select("path", "offset", "value")


def player_table_import(spark: SparkSession, tables: str) -> DataFrame:
    """All usable roster lines as one typed table."""
    out = work_path(spark, "player-import")
    run_player_table_import(spark, tables, out)
    return read_imported(spark, out)


def club_season_report(spark: SparkSession, tables: str) -> DataFrame:
    """Squad size, average age and market value per club and season, ranked by value.

    The season stands in the file's path; other files are left out. Equal lines
    of a season count once, so a record repeated in several files is one player.
    Ages and values that are no numbers are ignored. ``value_change`` is null
    where the club has no squad in the season before.
    """
    season = F.regexp_extract("path", r"season=(\d{4})", 1)
    lines = (load_lines(spark, tables, "player_lines").filter(~F.col("value").isin("", PLAYER_HEADER))
             .select(season.alias("season"), "value").filter("season <> ''").distinct())
    fields = parsed_players(lines).filter("not short").select(F.col("season").cast("int").alias("season"), "fields.*")
    value = F.when(F.col("market_value").rlike(DECIMAL), F.col("market_value").try_cast("decimal(20,2)"))
    squads = (fields.filter("club is not null").groupBy("season", "club")
              .agg(F.count(F.lit(1)).alias("players"), F.avg(_number(F.col("age"), "int")).alias("average_age"),
                   F.coalesce(F.sum(value), F.lit(0)).cast("decimal(20,2)").alias("squad_value")))
    by_value = Window.partitionBy("season").orderBy(F.desc("squad_value"))
    season_before = Window.partitionBy("club").orderBy("season").rangeBetween(-1, -1)
    change = F.col("squad_value") - F.first("squad_value").over(season_before)
    return squads.select("*", F.rank().over(by_value).alias("value_rank"),
                         change.cast("decimal(20,2)").alias("value_change"))


def player_squad_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Who joined and who left each club since the season before: ``season, club, name, change``.

    ``season`` is the later one and ``change`` is ``joined`` or ``left``. The season
    stands in the file's path; other files, and lines without a name or a club,
    are left out. A club without a squad in the season before gives no rows.
    """
    season = F.regexp_extract("path", r"season=(\d{4})", 1)
    lines = (load_lines(spark, tables, "player_lines").filter(~F.col("value").isin("", PLAYER_HEADER))
             .select(season.alias("season"), "value").filter("season <> ''"))
    squads = (parsed_players(lines).filter("not short and fields.name <> '' and fields.club <> ''")
              .select(F.col("season").cast("int").alias("season"), "fields.club", "fields.name"))
    # Each name stands in its own season and, as an earlier one, in the next.
    sides = F.array(F.struct(F.col("season"), F.lit(True).alias("later")),
                    F.struct((F.col("season") + 1).alias("season"), F.lit(False).alias("later")))
    names = (squads.select("club", "name", F.explode(sides).alias("side")).select("side.*", "club", "name")
             .groupBy("season", "club", "name")
             .agg(F.bool_or("later").alias("now"), F.bool_or(~F.col("later")).alias("before")))
    both = (names.groupBy("season", "club").agg(F.bool_or("now").alias("now"), F.bool_or("before").alias("before"))
            .filter("now and before").select("season", "club"))
    return (names.filter("now <> before").join(both, ["season", "club"], "left_semi")
            .select("season", "club", "name", F.when(F.col("now"), "joined").otherwise("left").alias("change")))


def player_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """One row per roster column: gaps, distinct values, number range and commonest value.

    Blank lines and header lines are left out; short lines have gaps at their
    end. ``numbers`` counts plain decimal numbers, and ``top_value`` is the
    commonest text, the first in byte order among equals. Values are counted
    before columns are summed up, so a common value is one row by then.
    """
    lines = load_lines(spark, tables, "player_lines").filter(~F.col("value").isin("", PLAYER_HEADER))
    fields = lines.select(F.explode(F.array(csv_fields("value", PLAYER_COLUMNS))).alias("fields"))
    cells = F.array(*[F.struct(F.lit(i).alias("place"), F.nullif(F.col("fields")[name], F.lit("")).alias("value"))
                      for i, name in enumerate(PLAYER_COLUMNS)])
    counts = (fields.select(F.explode(cells).alias("cell")).select("cell.*")
              .groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")))
    number = F.when(F.col("value").rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), F.col("value").cast("double"))
    filled, none = F.col("value").isNotNull(), F.lit(0).cast("bigint")
    top = F.min(F.when(filled, F.struct((-F.col("n")).alias("less"), "value")))
    found = counts.groupBy("place").agg(
        F.sum(F.when(filled, F.col("n"))).alias("filled"), F.sum(F.when(~filled, F.col("n"))).alias("missing"),
        F.count("value").alias("distinct_values"), F.sum(F.when(number.isNotNull(), F.col("n"))).alias("numbers"),
        F.min(number).alias("min_number"), F.max(number).alias("max_number"), top.alias("top"))
    columns = spark.createDataFrame(list(enumerate(PLAYER_COLUMNS)), "place int, column_name string")
    count = {name: F.coalesce(name, none).alias(name) for name in ("filled", "missing", "distinct_values", "numbers")}
    return columns.join(found, "place", "left").select(
        "column_name", *count.values(), "min_number", "max_number", F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.less"), none).alias("top_count"))


def player_value_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """What each player's other figures say the market value is: ``path, offset, name, market_value, estimate``.

    The logarithm of the value is fitted on age, page views and the three league
    game figures. Names are dealt into ten folds, and a fold's estimates are learned
    from the other nine, so no player's own value counts. Lines without a value above
    0 are left out; a missing figure leaves none out. Estimates stay within the values
    they are learned from; they are 1 where no other name is there to learn from.
    """
    lines = load_lines(spark, tables, "player_lines").filter(~F.col("value").isin("", PLAYER_HEADER))
    fields = parsed_players(lines).filter("not short").select("path", "offset", "fields.*")
    share = F.regexp_replace("fpl_sel", "%$", "")
    figures = {name: _number(share if name == "fpl_sel" else F.col(name), "double") for name in VALUE_FACTORS}
    rows = fields.select(
        "path", "offset", "name", _number(F.col("market_value"), "double").alias("market_value"),
        F.pmod(F.xxhash64(F.coalesce("name", F.lit(""))), F.lit(FOLDS)).cast("int").alias("fold"),
        *[F.coalesce(figure, F.lit(0.0)).alias(name) for name, figure in figures.items()],
        *[figure.isNull().cast("double").alias(f"no_{name}") for name, figure in figures.items()],
    ).filter("market_value > 0 and market_value < double('Infinity')").withColumn("log_value", F.log("market_value"))
    factors = [*VALUE_FACTORS, *[f"no_{name}" for name in VALUE_FACTORS]]
    estimate = F.exp(held_out_estimate(rows, "log_value", factors, "fold", FOLDS))
    return rows.select("path", "offset", "name", "market_value", estimate.alias("estimate"))
