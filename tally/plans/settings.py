"""Settings of the corpus's configuration files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.settings import CHUNK_BYTES, setting_texts
from tally.sources.lines import load_lines

ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}  # the ampersand comes last


def element_text(text: str, name: str) -> Column:
    """Text of the first such element, without white space at its ends; null if there is none."""
    pattern = rf"(?s)<{name}>\s*(.*?)\s*</{name}>"
    found = F.when(F.col(text).rlike(pattern), F.regexp_extract(text, pattern, 1))
    for entity, character in ENTITIES.items():
        found = F.replace(found, F.lit(entity), F.lit(character))
    return found


def with_conflicts(placed: DataFrame, settings: DataFrame) -> DataFrame:
    """Add ``conflict``: does another of the ``settings`` files give one of this name another value?

    Once several files and several values share a name, every setting of it meets
    another value in another file, save in one case: a file alone has several values,
    and all other files have the same one. In that file, this value is undisputed.
    So one small row a name tells for all its settings, in however many files it stands.
    """
    of_file = settings.groupBy("name", "path").agg(F.min("value").alias("least"), F.max("value").alias("most"))
    mixed = F.when(F.col("least") != F.col("most"), F.col("path"))
    single = F.when(F.col("least") == F.col("most"), F.col("least"))
    disputed = (of_file.groupBy("name")
                .agg(F.count(F.lit(1)).alias("_files"), F.min(mixed).alias("_mixed"), F.max(mixed).alias("_mixed_last"),
                     F.min(single).alias("_single"), F.max(single).alias("_single_last"))
                .filter("_files > 1 and (_mixed is not null or _single != _single_last)"))
    return placed.join(disputed, "name", "left").withColumn("conflict", F.expr(
        "_files is not null and not coalesce(path = _mixed and path = _mixed_last"
        " and value = _single and value = _single_last, false)"))


def config_settings(spark: SparkSession, tables: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Every setting with its file, place, name and value, and whether files disagree on it.

    A setting without a name is none, and a missing value is empty text.
    """
    found = setting_texts(load_lines(spark, tables, "corpus_lines"), chunk_bytes)
    named = found.select("path", "chunk", "number", element_text("text", "name").alias("name"),
                         F.coalesce(element_text("text", "value"), F.lit("")).alias("value")).filter(
        # Said here, not left to the joins, so that all uses of the settings share one shuffle.
        "name is not null and path is not null and chunk is not null")
    # A setting's place is its place in the chunk plus the settings of the chunks before.
    before = Window.partitionBy("path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (named.groupBy("path", "chunk").agg(F.count(F.lit(1)).alias("n"))
              .select("path", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    inside = F.row_number().over(Window.partitionBy("path", "chunk").orderBy("number")) - 1
    placed = named.withColumn("inside", inside).join(chunks, ["path", "chunk"]).withColumn(
        "position", (F.col("before") + F.col("inside")).cast("int"))
    return with_conflicts(placed, named).select("path", "position", "name", "value", "conflict")
