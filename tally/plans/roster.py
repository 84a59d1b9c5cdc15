"""Roster jobs: players, their nationalities and the title holders lookup.

Inputs are two line tables: ``player_lines`` (roster exports, comma-separated
with no quoting rules, 17 columns) and ``title_lines`` (a headerless
``country,wins`` file). Every job here is a function of a session and the
folder holding those tables; the ``run_*`` functions also write the result the
way a batch job does.

Scale notes. The roster grows without bound and one nationality can hold a
large share of all records; the titles file is small and does not grow.
Player records are therefore always counted per nationality (a partial
aggregate that collapses a hot nationality inside each task) before they meet
the lookup, or they meet the lookup through a join whose small side Spark
broadcasts after checking its size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import before_first, raw_field, raw_field_count
from tally.operators.joins import (
    count_by,
    dimension_counts,
    join_counts_inner,
    lookup_with_default,
    tagged_union,
)
from tally.operators.ordering import desc_as_text, top_k, with_position_within
from tally.operators.records import (
    MIN_RECORD_FIELDS,
    PLAYER_COLUMNS,
    PLAYER_HEADER,
    drop_header_lines,
    line_quality_counts,
    player_records,
    quarantine_status,
    raw_field_histogram,
)
from tally.session import work_path
from tally.sinks.text import (
    read_pairs,
    read_text_lines,
    tuple_line,
    write_lines,
    write_pairs,
    write_tsv,
)
from tally.sources.csv import csv_rows
from tally.sources.lines import load_lines
from tally.sources.lookup import latest_per_key, parse_count_lines


def _players(spark: SparkSession, tables: str) -> DataFrame:
    return load_lines(spark, tables, "player_lines")


def _titles(spark: SparkSession, tables: str) -> DataFrame:
    return load_lines(spark, tables, "title_lines")


def title_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """The lookup as ``country, wins``: the last line of a country wins."""
    return latest_per_key(parse_count_lines(_titles(spark, tables)))


def nationality_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Player records per raw nationality: ``nationality, n``."""
    return count_by(player_records(_players(spark, tables)), ["nationality"])


# -- record-level views -------------------------------------------------------

def drop_player_header_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Roster lines without the header line, wherever it stands."""
    return drop_header_lines(_players(spark, tables))


def player_field_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Name, club and nationality of every record, picked by raw position."""
    return player_records(_players(spark, tables), ("name", "club", "nationality")).select(
        "path", "offset", "name", "club", "nationality")


def player_short_record_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-header line marked ``ok`` or ``short`` with its raw field count."""
    return quarantine_status(_players(spark, tables))


def run_short_record_quarantine(spark: SparkSession, tables: str, out: str,
                                strict: bool = False) -> int:
    """Write short lines to ``out/short`` and usable ones to ``out/ok``.

    Returns the number of short lines. In strict mode a short line fails the
    job before anything is written.
    """
    status = quarantine_status(_players(spark, tables), keep_value=True)
    if strict:
        bad = status.filter(F.col("status") == "short").limit(1).count()
        if bad:
            raise ValueError("roster holds lines with fewer than "
                             f"{MIN_RECORD_FIELDS} fields")
    observation = Observation("quarantine")
    observed = status.observe(observation, F.count_if(F.col("status") == "short").alias("short"))
    (observed.select("status", "path", "offset", "value")
     .write.mode("overwrite").partitionBy("status").parquet(out))
    return int(observation.get["short"])


def player_raw_field_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of roster lines per raw field count."""
    return raw_field_histogram(_players(spark, tables))


def player_line_quality_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per roster file: header, blank, short, usable and repeated line counts."""
    return line_quality_counts(_players(spark, tables))


def player_line_quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The line-quality counts summed over all roster files: one row per import.

    ``files`` is the number of roster files; the other columns add up the
    per-file counts, so header + blank + short + records = lines.
    """
    per_file = line_quality_counts(_players(spark, tables))
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
              for c in ["lines", "header_lines", "blank_lines", "short_lines", "records",
                        "repeated_records"]]
    return per_file.agg(F.count(F.lit(1)).alias("files"), *totals)


def players_per_nationality(spark: SparkSession, tables: str) -> DataFrame:
    """Player records per nationality exactly as written."""
    return nationality_counts(spark, tables)


def nationality_top_k(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` nationalities with most records, ranked from 1."""
    ranked = top_k(nationality_counts(spark, tables),
                   [F.col("n").desc(), F.col("nationality").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "nationality", "n")


def nationality_spelling_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Nationalities that miss the lookup by case or outer spaces only: ``nationality, country, n``.

    ``n`` is the number of player records that lose their titles that way. A
    nationality that is close to several countries gives a row for each.
    """
    def loose(name: str):
        return F.trim(F.lower(name))

    countries = _titles(spark, tables).select(before_first("value", ",").alias("country")).distinct()
    missed = nationality_counts(spark, tables).join(
        countries, F.col("nationality") == F.col("country"), "left_anti").filter(loose("nationality") != "")
    return missed.join(countries, loose("nationality") == loose("country")).select("nationality", "country", "n")


def players_with_title_count(spark: SparkSession, tables: str) -> DataFrame:
    """Every record with its nationality's title count, 0 when not listed."""
    records = player_records(_players(spark, tables))
    joined = lookup_with_default(records, title_lookup(spark, tables),
                                 "nationality", "country", "wins", 0)
    return joined.select("path", "offset", "nationality", F.col("wins").cast("int"))


# -- the title-count histogram ------------------------------------------------

def _histogram(counts: DataFrame, lookup: DataFrame | None) -> DataFrame:
    with_wins = lookup_with_default(counts, lookup, "nationality", "country", "wins", 0)
    return (with_wins.groupBy(F.col("wins").cast("string").alias("wins"))
            .agg(F.sum("n").cast("bigint").alias("n"))
            .orderBy(desc_as_text("wins")))


def players_by_titles_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Records per title count of their nationality, 0 for unlisted ones.

    Rows are ordered by the count's text, descending, so 9 precedes 13.
    """
    return _histogram(nationality_counts(spark, tables), title_lookup(spark, tables))


def players_by_titles_no_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """The histogram with no lookup given: every record lands in bucket 0."""
    return _histogram(nationality_counts(spark, tables), None)


def run_titles_histogram(spark: SparkSession, tables: str, out: str,
                         use_lookup: bool = True) -> dict:
    """Write ``wins<TAB>n`` lines to ``out`` and return the job's counters.

    The counters (header lines, short records, records, lookup hits) are
    gathered while the histogram is computed, in the same pass over the data.
    """
    lookup = title_lookup(spark, tables) if use_lookup else None
    observation = Observation("roster_counters")
    counted = _counts_per_nationality(_players(spark, tables), lookup).observe(observation, *_counter_totals())
    counts = counted.filter("records > 0").select("nationality", F.col("records").alias("n"))
    write_tsv(_histogram(counts, lookup), ["wins", "n"], out)
    return {k: int(v) for k, v in observation.get.items()}


# -- joins of records and titles ---------------------------------------------

def _title_rows(spark: SparkSession, tables: str) -> DataFrame:
    return parse_count_lines(_titles(spark, tables))


def champion_country_report(spark: SparkSession, tables: str) -> DataFrame:
    """One labelled report line per titles line with its player count.

    ``line`` is ``country<TAB>wins: w<TAB>players: n`` with the country and wins
    exactly as written.
    """
    titles = _title_rows(spark, tables).select("path", "offset", "country",
                                               F.col("wins_text").alias("wins"))
    report = dimension_counts(titles, nationality_counts(spark, tables),
                              "country", "nationality", "n")
    line = F.format_string("%s\twins: %s\tplayers: %d", F.col("country"),
                           F.coalesce(F.col("wins"), F.lit("")), F.col("n"))
    return (report.orderBy("country", "offset")
            .select("country", "wins", F.col("n").alias("players"), line.alias("line")))


def run_champion_country_report(spark: SparkSession, tables: str, out: str) -> None:
    """Write the report lines to ``out`` in order, replacing earlier output."""
    write_lines(champion_country_report(spark, tables), "line", out)


def title_country_player_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Every titles line with its player count, 0 when none."""
    titles = _title_rows(spark, tables).select("country", "wins")
    return dimension_counts(titles, nationality_counts(spark, tables),
                            "country", "nationality", "n").select("country", "wins", "n")


def title_country_counts_inner(spark: SparkSession, tables: str) -> DataFrame:
    """Titles lines whose country has records, with the record count."""
    titles = _title_rows(spark, tables).select("country", "wins")
    return join_counts_inner(titles, nationality_counts(spark, tables),
                             "country", "nationality", "n").select("country", "wins", "n")


def players_per_title_count(spark: SparkSession, tables: str) -> DataFrame:
    """Players per title count, listed countries only, most titles first."""
    joined = title_country_counts_inner(spark, tables)
    return (joined.groupBy("wins").agg(F.sum("n").cast("bigint").alias("n"))
            .orderBy(F.col("wins").desc()))


def run_players_per_title_count(spark: SparkSession, tables: str, out: str) -> None:
    """Write ``(wins,n)`` lines in order, replacing earlier output."""
    df = players_per_title_count(spark, tables)
    write_lines(df, tuple_line("wins", "n"), out)


def union_tagged_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Titles lines (tag 0) and player records (tag 1) as key/tag/value rows."""
    titles = _title_rows(spark, tables).select(F.col("country").alias("key"),
                                               F.col("wins_text").alias("value"))
    players = player_records(_players(spark, tables)).select(
        F.col("nationality").alias("key"), F.lit("1").alias("value"))
    return tagged_union({"0": titles, "1": players})


def title_rows_first_per_country(spark: SparkSession, tables: str) -> DataFrame:
    """Tagged rows grouped by country, title rows first, numbered from 1.

    A country's rows are numbered without gathering them in one task, so a
    nationality with a large share of the records is handled by many tasks.
    """
    titles = _title_rows(spark, tables).select(
        F.col("country").alias("key"), F.lit("0").alias("tag"),
        F.col("wins_text").alias("value"), "path", "offset")
    players = player_records(_players(spark, tables)).select(
        F.col("nationality").alias("key"), F.lit("1").alias("tag"),
        F.lit("1").alias("value"), "path", "offset")
    rows = titles.unionByName(players)
    order = [F.col("tag").asc(),
             F.when(F.col("tag") == "0", F.col("offset")).asc(),
             F.col("path").asc(), F.col("offset").asc()]
    numbered = with_position_within(rows, ["key"], order)
    return numbered.select("key", F.col("position").cast("int"), "tag", "value", "path", "offset")


# -- counters -----------------------------------------------------------------

COUNTERS = ["header_lines", "short_records", "records", "lookup_hits"]


def _counts_per_nationality(lines: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """The job's counters per nationality; lines that are no record have none.

    Lines are counted first, so the lookup meets one row per nationality.
    """
    flagged = lines.select((F.col("value") == PLAYER_HEADER).alias("_header"),
                           (raw_field_count("value") >= MIN_RECORD_FIELDS).alias("_long"),
                           raw_field("value", 12).alias("_field12"))
    record = ~F.col("_header") & F.col("_long")
    counts = flagged.groupBy(F.when(record, F.col("_field12")).alias("nationality")).agg(
        F.count_if(F.col("_header")).alias("header_lines"),
        F.count_if(~F.col("_header") & ~F.col("_long")).alias("short_records"),
        F.count_if(record).alias("records"))
    if lookup is None:
        return counts.withColumn("lookup_hits", F.lit(0))
    countries = lookup.select(F.col("country").alias("_country")).distinct()
    joined = counts.join(countries, F.col("nationality") == F.col("_country"), "left")
    return joined.withColumn("lookup_hits", F.when(F.col("_country").isNotNull(), F.col("records"))
                             .otherwise(0)).drop("_country")


def _counter_totals():
    return [F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in COUNTERS]


def player_lookup_counters(spark: SparkSession, tables: str) -> DataFrame:
    """The histogram job's counters as ``counter, value`` rows."""
    counts = _counts_per_nationality(_players(spark, tables), title_lookup(spark, tables))
    return counts.agg(*_counter_totals()).unpivot([], COUNTERS, "counter", "value")


# -- quote-aware CSV reads ----------------------------------------------------

def player_csv_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Roster lines read as quote-aware CSV with the 17-name header."""
    return csv_rows(_players(spark, tables), PLAYER_COLUMNS, header_line=PLAYER_HEADER)


def title_csv_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The titles file read through SQL as headerless CSV, renamed by position.

    The SQL parses each line with generated column names (``_c0``, ``_c1``);
    the columns are then renamed to country and wins, both text as written.
    """
    view = f"title_lines_{uuid.uuid4().hex}"
    _titles(spark, tables).createOrReplaceTempView(view)
    generated = spark.sql(
        "SELECT r.* FROM (SELECT from_csv(value, '_c0 STRING, _c1 STRING', "
        f"map('escape', '\"')) AS r FROM `{view}`)")
    return generated.toDF("country", "wins")


def title_lookup_renamed(spark: SparkSession, tables: str) -> DataFrame:
    """Every titles line as ``country, wins`` text, read through SQL."""
    return title_csv_rows(spark, tables)


def scan_title_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """The lookup as a table: one row per country, from its last line."""
    return title_lookup(spark, tables)


def players_per_nationality_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per CSV nationality (null is one group), most players first."""
    counts = count_by(player_csv_rows(spark, tables), ["nationality"])
    return counts.orderBy(F.col("n").desc(), F.col("nationality").asc_nulls_last())


def players_join_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Inner join of CSV player rows with CSV titles rows on nationality."""
    players = player_csv_rows(spark, tables).select("path", "offset", "name", "nationality")
    titles = title_csv_rows(spark, tables)
    joined = players.join(titles, players["nationality"] == titles["country"], "inner")
    return joined.select("path", "offset", "name", "nationality", "country", "wins")


def ranked_title_counts(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Joined CSV player rows per wins text, largest count first, first ``k``.

    Players are counted per nationality before the join, so the join holds
    one row per nationality; a repeated country still multiplies its count.
    """
    counts = count_by(player_csv_rows(spark, tables), ["nationality"])
    titles = title_csv_rows(spark, tables)
    joined = titles.join(counts, titles["country"] == counts["nationality"], "inner")
    per_wins = joined.groupBy("wins").agg(F.sum("n").cast("bigint").alias("n"))
    return top_k(per_wins, [F.col("n").desc(), F.col("wins").asc()], k, rank_col=None)


def show_ranked_title_counts(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Print the ranked counts (first ``k`` rows, cells cut at 20 characters)."""
    ranked = ranked_title_counts(spark, tables, k)
    ranked.show(k)
    return ranked


# -- histogram round trips through files --------------------------------------

def write_compressed_histogram(spark: SparkSession, tables: str,
                               out: str | None = None) -> DataFrame:
    """Write the histogram as Snappy-compressed ``wins<TAB>n`` text and read it back."""
    out = out or work_path(spark, "compressed-histogram")
    write_tsv(players_by_titles_histogram(spark, tables), ["wins", "n"], out,
              compression="snappy")
    return read_text_lines(spark, out)


def write_block_compressed_histogram(spark: SparkSession, tables: str,
                                     out: str | None = None) -> DataFrame:
    """Write the histogram as block-compressed key/value files and read the pairs back."""
    out = out or work_path(spark, "block-compressed-histogram")
    write_pairs(players_by_titles_histogram(spark, tables), "wins", "n", out)
    return read_pairs(spark, out).select(F.col("key").alias("wins"),
                                         F.col("value").cast("bigint").alias("n"))

