"""The operators applied to a folder of tables, one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import archives, bag_search, credentials, decontaminate, html_text, id_files, packing, quality, segment_search
from tally.llm import language_model as language_model_operator
from tally.llm import shingle_join as shingle_join_operator
from tally.llm.tables import read
from tally.llm.token_ids import default_tokenizer_file


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents."""
    return credentials.secret_report(read(spark, tables_dir, "documents", "doc_id", "text"))


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens."""
    return packing.packing_report(read(spark, tables_dir, "documents", "doc_id", "text"), default_tokenizer_file())


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back."""
    return archives.archive_report(read(spark, tables_dir, "pages", "page_id", "url", "html"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict for all documents."""
    return quality.quality_report(read(spark, tables_dir, "documents", "doc_id", "text", "lang", "source"))


def page_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return html_text.page_texts(read(spark, tables_dir, "pages", "page_id", "url", "html"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return decontaminate.contamination_report(
        read(spark, tables_dir, "documents", "doc_id", "text"),
        read(spark, tables_dir, "benchmark", "item_id", "text"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids written to files and read back."""
    return id_files.id_file_report(read(spark, tables_dir, "documents", "doc_id", "text"), default_tokenizer_file())


def shingle_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    found = shingle_join_operator.near_duplicates(read(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_shingles", "component_id")


def language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; every seventh, by a checksum of its id, is held out."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return language_model_operator.document_scores(docs.withColumn("held_out", checksum % 7 == 2))


def lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty best documents for every benchmark item."""
    return bag_search.search(read(spark, tables_dir, "documents", "doc_id", "text"),
                             read(spark, tables_dir, "benchmark", "item_id", "text"))


def vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best vectors for every fiftieth one."""
    rows = read(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return segment_search.search(rows.filter("vec_id % 50 = 0"), rows)
