"""Quality rules: fixed limits, then outliers among texts of the same kind.

Fixed limits reject texts that are too short or repeat themselves. Other junk is
judged against the texts of the same language and source. Three statistics of
each text, put on scales where ordinary texts scatter evenly, are compared with
the centre and covariance of the three quarters of the group that lie closest
together (the minimum-covariance-determinant estimate), so the junk in a group
does not shift its own yardstick. Texts far from the centre are rejected.

The closest part is found by repeated passes: distances from the current centre
are summed up in bins, and the next estimate comes from the nearest bins that
hold three quarters of the rows. A pass shuffles a few hundred rows per group,
however large the group is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.tables import stored

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

GROUP = ("lang", "source")
VECTOR = ("word_length", "symbols", "stutter")
CORE = 0.75  # share of a group that its estimate rests on
CORE_SCALE = 1.61  # makes the covariance of that share equal that of three normal variables
# Standard deviation that each statistic always has. Most texts hold no symbol at all, which says
# nothing of how many an ordinary text may hold: a price in every tenth word is no junk.
NOISE = (0.1, 0.25, 0.1)
MAX_DISTANCE = 35.0  # squared; one in ten million normal vectors lies beyond
PASSES = 4
BINS_PER_DOUBLING = 8
_SUMS = ("n", "x0", "x1", "x2", "x00", "x01", "x02", "x11", "x12", "x22")

STATISTICS = pa.struct([*((name, pa.int64()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    *((name, pa.float64()) for name in VECTOR)])
STATISTICS_SQL = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
                  "n_repeat_words:bigint,word_length:double,symbols:double,stutter:double>")


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that stand in the text at least twice."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.uint64)
    base = np.uint64(len(number))
    if len(number) ** WINDOW < 2 ** 64:
        keys = np.zeros(n, np.uint64)
        for k in range(WINDOW):
            keys = keys * base + ids[k:n + k]
    else:
        keys = ids
        for k in range(1, WINDOW):
            keys = np.unique(keys[:len(keys) - 1] * base + ids[k:], return_inverse=True)[1].astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    cover = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + WINDOW, -1)
    return int((np.cumsum(cover) > 0).sum())


def statistics(text: str | None) -> dict:
    """Counts of a whole text and its vector of statistics; a null text is empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n, symbols = len(words), len(data) - len(data.translate(None, SYMBOLS))
    letters = len(text) - sum(map(data.count, (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")))
    stutter = sum(map(bytes.__eq__, words, words[1:]))
    return {
        "n_words": n, "word_chars": letters, "n_symbols": symbols, "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        # Added words of ordinary length keep short texts from scattering more than long ones.
        "word_length": float(np.log((letters + 300) / (n + 50))),
        "symbols": float(np.log(0.05 + symbols / (n + 20))),
        "stutter": float(np.log(0.05 + stutter / (n + 20)))}


def text_statistics(text: Column) -> Column:
    """The statistics of a text column as a struct."""

    @F.arrow_udf(STATISTICS_SQL)
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([statistics(text) for text in texts.to_pylist()], STATISTICS)

    return measured.asNondeterministic()(text)


def base_failed(found: str) -> Column:
    """Whether the statistics in column ``found`` break a fixed limit."""
    words, repeated = F.col(f"{found}.n_words"), F.col(f"{found}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def distance(found: str, model: str) -> Column:
    """Squared distance of column ``found`` from the centre in column ``model``."""
    off = [f"({found}.{name} - {model}.centre[{i}])" for i, name in enumerate(VECTOR)]
    return F.expr(" + ".join(f"{off[i]} * {off[j]} * {model}.inverse[{3 * i + j}]"
                             for i in range(3) for j in range(3)))


def with_model(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Join each row with its group's model as column ``model``; null groups match."""
    models = models.select(F.struct(*GROUP).alias("of"), F.struct("centre", "inverse").alias("model"))
    same = [rows[name].eqNullSafe(F.col(f"of.{name}")) for name in GROUP]
    return rows.join(models, same[0] & same[1], "left").drop("of")


def _core_estimate(bins: DataFrame) -> DataFrame:
    """Centre and inverse covariance of the nearest bins that hold the core of each group."""
    group = Window.partitionBy(*GROUP)
    sums = (bins.withColumn("before", F.sum("n").over(group.orderBy("bin")) - F.col("n"))
            .withColumn("total", F.sum("n").over(group)).filter(F.col("before") < CORE * F.col("total"))
            .groupBy(*GROUP).agg(*(F.sum(name).alias(name) for name in _SUMS)))
    spread = {f"s{i}{j}": F.expr(f"{CORE_SCALE} * (x{i}{j} / n - x{i} * x{j} / n / n)"
                                 + (f" + {NOISE[i] ** 2}" if i == j else ""))
              for i in range(3) for j in range(i, 3)}

    def cofactor(i: int, j: int) -> str:
        def at(row: int, column: int) -> str:
            return "s{}{}".format(*sorted((row % 3, column % 3)))
        return f"({at(i + 1, j + 1)} * {at(i + 2, j + 2)} - {at(i + 1, j + 2)} * {at(i + 2, j + 1)})"

    determinant = " + ".join(f"s0{j} * {cofactor(0, j)}" for j in range(3))
    inverse = ", ".join(f"{cofactor(i, j)} / determinant" for i in range(3) for j in range(3))
    return sums.withColumns(spread).withColumn("determinant", F.expr(determinant)).select(
        *GROUP, F.expr("array(x0 / n, x1 / n, x2 / n)").alias("centre"), F.expr(f"array({inverse})").alias("inverse"))


def group_models(rows: DataFrame) -> DataFrame:
    """``lang, source, centre, inverse`` from rows of ``lang, source, found``.

    Every row that passes the fixed limits counts. Starts from the medians.
    """
    rows = rows.filter(~base_failed("found"))
    x = [F.col(f"found.{name}") for name in VECTOR]
    flat = [1 / NOISE[i] ** 2 if i == j else 0.0 for i in range(3) for j in range(3)]
    models = stored(rows.groupBy(*GROUP).agg(
        F.array(*(F.percentile_approx(v, 0.5) for v in x)).alias("centre"),
        F.array(*map(F.lit, flat)).alias("inverse")), "quality-start")
    sums = [F.count("*").alias("n"), *(F.sum(x[i]).alias(f"x{i}") for i in range(3)),
            *(F.sum(x[i] * x[j]).alias(f"x{i}{j}") for i in range(3) for j in range(i, 3))]
    for _ in range(PASSES):
        near = F.floor(BINS_PER_DOUBLING * F.log2(distance("found", "model") + 0.001))
        bins = with_model(rows, models).groupBy(*GROUP, near.alias("bin")).agg(*sums)
        models = stored(_core_estimate(bins), "quality-model")
    return models


def is_kept(found: str, model: str) -> Column:
    """Passes the fixed limits and lies near its group's centre, if the group has one."""
    return ~base_failed(found) & F.coalesce(distance(found, model) <= MAX_DISTANCE, F.lit(True))


def quality_report(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for each row of ``doc_id, text, lang, source``.

    Null and empty texts have no words and fail. Rows without a language or
    source form groups of their own. Repeated rows each count.
    """
    rows = stored(docs.select("doc_id", *GROUP, text_statistics(F.col("text")).alias("found")), "quality-statistics")
    counts = [f"found.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return with_model(rows, group_models(rows)).select(
        "doc_id", *counts, base_failed("found").alias("base_failed"), is_kept("found", "model").alias("kept"))


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows that pass, with all their columns."""
    measured = text_statistics(F.col("text")).alias("found")
    models = group_models(stored(docs.select(*GROUP, measured), "quality-statistics"))
    rows = docs.select(F.struct("*").alias("row"), *GROUP, measured)
    return with_model(rows, models).filter(is_kept("found", "model")).select("row.*")
