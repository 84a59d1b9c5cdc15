"""Corpus jobs: tokens, word counts, regex matches and line lengths.

Input is the ``corpus_lines`` line table (configuration files and prose
notes). Tokens are maximal runs of characters other than space, tab, line
feed, carriage return and form feed, with case and punctuation kept.

Scale notes. Counting explodes each line and aggregates by token; the partial
aggregate inside each task collapses frequent tokens before the shuffle, so
the shuffle carries at most one row per distinct token per task. Results that
need a global order are sorted once, at the end, with a range partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.text import regex_matches, tokens, utf16_length
from tally.operators.aggregate import (
    match_counts,
    match_rows,
    token_rows,
    total_length,
    word_counts,
)
from tally.operators.ordering import length_then_key, top_k, with_global_position
from tally.session import work_path
from tally.sinks.text import (
    read_routed,
    read_text_lines,
    split_last_tab,
    write_routed,
    write_tsv,
)
from tally.sources.lines import load_lines, read_line_files, scan_text, write_line_files

# Pattern of the grep job: every occurrence of the letters "prop".
GREP_PATTERN = "prop"
# An opening or closing XML tag made of lower-case ASCII letters.
TAG_PATTERN = "</?[a-z]+>"


def _corpus(spark: SparkSession, tables: str) -> DataFrame:
    return load_lines(spark, tables, "corpus_lines")


def scan_corpus_text(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write the corpus as text files, one folder per path, and read it back.

    Returns ``path, value``: the same multiset of lines, markup, tabs and very
    long lines kept exactly.
    """
    folder = folder or work_path(spark, "corpus-text")
    write_line_files(_corpus(spark, tables), folder)
    return read_line_files(spark, folder)


def corpus_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """One row per token occurrence with its 0-based position in the line."""
    return token_rows(_corpus(spark, tables))


def corpus_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every token, ordered by the token's UTF-8 bytes."""
    return word_counts(_corpus(spark, tables)).orderBy("word")


def run_corpus_word_count(spark: SparkSession, tables: str, out: str) -> None:
    """Write ``word<TAB>n`` lines in byte order of word, replacing earlier output."""
    write_tsv(corpus_word_count(spark, tables), ["word", "n"], out)


def corpus_file_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every token per file: ``path, word, n``.

    Shows which files carry a token; the per-file counts of a word sum to its
    corpus-wide count.
    """
    words = _corpus(spark, tables).select("path", F.explode(tokens("value")).alias("word"))
    return words.groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))


def corpus_grep_count(spark: SparkSession, tables: str, pattern: str = GREP_PATTERN) -> DataFrame:
    """Matches of ``pattern`` counted per matched string, largest count first."""
    return match_counts(_corpus(spark, tables), pattern).orderBy(F.col("n").desc(), "hit")


def run_corpus_grep_count(spark: SparkSession, tables: str, out: str,
                          pattern: str = GREP_PATTERN) -> None:
    """Write ``n<TAB>hit`` lines, count first, replacing earlier output."""
    write_tsv(corpus_grep_count(spark, tables, pattern), ["n", "hit"], out)


def corpus_regex_matches(spark: SparkSession, tables: str, pattern: str = TAG_PATTERN) -> DataFrame:
    """Every match of ``pattern`` with its 0-based index within its line."""
    return match_rows(_corpus(spark, tables), pattern)


def corpus_tag_counts(spark: SparkSession, tables: str, pattern: str = TAG_PATTERN) -> DataFrame:
    """Occurrences of each XML tag, most frequent first."""
    return match_counts(_corpus(spark, tables), pattern).orderBy(F.col("n").desc(), "hit")


def corpus_total_length(spark: SparkSession, tables: str) -> DataFrame:
    """Total UTF-16 length of all lines, line breaks excluded."""
    return total_length(_corpus(spark, tables))


def corpus_line_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """UTF-16 length of every line."""
    return _corpus(spark, tables).select("path", "offset", utf16_length("value").alias("length"))


def text_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`corpus_word_count` over the text files of a folder, or one file."""
    return word_counts(scan_text(spark, folder)).orderBy("word")


def text_grep_count(spark: SparkSession, folder: str, pattern: str = GREP_PATTERN) -> DataFrame:
    """:func:`corpus_grep_count` over the text files of a folder, or one file."""
    return match_counts(scan_text(spark, folder), pattern).orderBy(F.col("n").desc(), "hit")


def text_total_length(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`corpus_total_length` over the text files of a folder, or one file."""
    return total_length(scan_text(spark, folder))


def top_tokens(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, ranked from 1; ties in byte order."""
    ranked = top_k(word_counts(_corpus(spark, tables)),
                   [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def words_by_length_then_key(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts ordered by UTF-16 length, then bytes, numbered from 1.

    The numbering is exact over all distinct words without gathering them in
    one task.
    """
    counts = word_counts(_corpus(spark, tables))
    numbered = with_global_position(counts, length_then_key("word", utf16_length("word")))
    return numbered.select("position", "word", "n")


def write_tsv_lines(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write word counts as ``word<TAB>n`` lines and read the lines back."""
    out = out or work_path(spark, "word-count-lines")
    run_corpus_word_count(spark, tables, out)
    return read_text_lines(spark, out)


def rerun_overwrite_output(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Run the word count twice into one folder; it then holds one run's lines."""
    out = out or work_path(spark, "word-count-rerun")
    run_corpus_word_count(spark, tables, out)
    run_corpus_word_count(spark, tables, out)
    return read_text_lines(spark, out)


def _route(spark: SparkSession, tables: str, bucket, out: str | None, label: str) -> DataFrame:
    out = out or work_path(spark, label)
    routed = word_counts(_corpus(spark, tables)).withColumn("bucket", bucket)
    write_routed(routed, "bucket", ["word", "n"], out)
    back = read_routed(spark, out)
    word, n = split_last_tab("line")
    return back.select(word.alias("word"), n.cast("bigint").alias("n"),
                       F.col("bucket").cast("int").alias("bucket"))


def route_words_by_initial(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Word counts split into two folders: initial a-k in either case (0), others (1)."""
    bucket = F.when(F.col("word").rlike("^[a-kA-K]"), 0).otherwise(1)
    return _route(spark, tables, bucket, out, "words-by-initial")


def route_words_by_length(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Word counts split into two folders: under six UTF-16 units (0), others (1)."""
    bucket = F.when(utf16_length("word") < 6, 0).otherwise(1)
    return _route(spark, tables, bucket, out, "words-by-length")


def corpus_file_keywords(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` words that best set each file apart: frequent in it, and in few other files.

    Words are runs of letters in lower case, outside markup. A word's score is its
    count in the file times the logarithm of how rare files with it are; a word
    of every file scores 0 and is left out.
    """
    lines = _corpus(spark, tables)
    plain = F.regexp_replace("value", "<[^>]*>", "")
    words = lines.select("path", F.explode(regex_matches(plain, r"\p{L}+")).alias("word"))
    counts = words.groupBy("path", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    # Asking for n, which is never 0, keeps both uses of the counts alike: they share one scan and shuffle.
    held = counts.groupBy("word").agg(F.count_if(F.col("n") > 0).alias("files"))
    total = lines.agg(F.count_distinct("path").alias("total"))  # one row
    scored = counts.join(held, "word").join(F.broadcast(total)).withColumn(
        "score", F.round(F.col("n") * F.ln(F.col("total") / F.col("files")), 6)).filter("score > 0")
    best_first = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select("path", "rank", "word", "n", "score"))
