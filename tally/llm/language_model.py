"""Log-likelihood of whole documents under a recurrent language model.

Word counts cover all training texts. The most frequent words are tokens of the
model, the more of them the more words the texts hold; the rest share one token,
and a word's probability within it follows from its count. The model is trained in
rounds, each on a part of the texts: every task trains a copy on its share, and
the copies are averaged, by the number of their tokens, before the next round.
Counts of words too rare for a bounded table reach the documents by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm import gated_network as network
from tally.llm.tables import stored

END = ""  # ends every text; no word is empty
WORDS_PER_ROOT = 2  # words with a token of their own, per square root of the number of all words
LEAST_MODEL_WORDS = 1024
ROUNDS = 3
TABLE_WORDS = 250_000  # whose counts every task holds
HIDDEN = 16
PART = 1 << 16  # weights that are averaged together
TOKENS_AT_ONCE = 4_000_000
TEXTS_AT_ONCE = 1000  # whose words are split together


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def words_of(texts: pa.Array) -> pa.ListArray:
    """Each text's words between ASCII white space, A-Z lower-cased, then the end mark."""
    # A space at the end of a text is followed by an empty word: the end mark.
    spaced = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts, "")), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(spaced))


def word_counts(texts: DataFrame, held: int = 1_000_000) -> DataFrame:
    """``word, n`` over a column of texts; tasks add up words before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for piece in _pieces(batches):
            words, n = words_of(piece.column(0)).flatten().value_counts().flatten()
            found.append(pa.RecordBatch.from_arrays([words, n], ["word", "n"]))
            size += len(words)
            if size > held:
                found = _added_up(found)
                size = sum(map(len, found))
                if size > held // 2:
                    yield from found
                    found, size = [], 0
        if found:
            yield from _added_up(found)

    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _added_up(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """One row for each word of ``word, n``."""
    found = pa.Table.from_batches(counts).group_by("word", use_threads=False).aggregate([("n", "sum")])
    return found.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches()


def most_frequent(counts: DataFrame, most: int = TABLE_WORDS) -> list[tuple[str, int]]:
    """The end mark, then the words that are counted most, up to about ``most``.

    Words are first counted by size, so that only those of the table leave their tasks.
    """
    size = F.floor(16 * F.log2("n")).cast("int")
    sizes = counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    least, words = 0, 0
    for row in sizes:
        words += row["count"]
        if words > most:
            least = row["size"] + 1
            break
    found = [tuple(row) for row in counts.filter((size >= least) | (F.col("word") == END)).collect()]
    return sorted(found, key=lambda x: (x[0] != END, -x[1], x[0])) or [(END, 0)]


def _model_counts(table: list[tuple[str, int]], total: int, model_words: int) -> np.ndarray:
    """Counts of the model's tokens: the end, the frequent words, all other words together."""
    own = np.array([n for _, n in table[:model_words]], np.float64)
    return np.append(own, max(0.0, total - own.sum()))


def _places(words: pa.ListArray, table: pa.Array) -> np.ndarray:
    """Each word's place in the table, -1 for none."""
    return pc.index_in(words.flatten(), value_set=table.cast(words.type.value_type)).fill_null(-1).to_numpy()


def _tokens(places: np.ndarray, model_words: int) -> np.ndarray:
    """The model's tokens for words at these places of the table."""
    return np.where((places < 0) | (places >= model_words), model_words, places)


def _averaged(copies: DataFrame) -> DataFrame:
    """``part, group, weights, tokens``: the average weights of each part and group."""

    def average(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tokens = 0.0, 0
        for batch in batches:
            for row in batch.to_pylist():
                total = total + row["tokens"] * np.frombuffer(row["weights"], np.float32).astype(np.float64)
                tokens += row["tokens"]
        yield pa.RecordBatch.from_pydict({"part": [key[0].as_py()], "group": [key[1].as_py()], "tokens": [tokens],
                                          "weights": [(total / tokens).astype(np.float32).tobytes()]})

    return copies.groupBy("part", "group").applyInArrow(average, "part bigint, group bigint, tokens bigint, weights binary")


def trained_weights(texts: DataFrame, table: list[tuple[str, int]], total: int, model_words: int,
                    rounds: int = ROUNDS) -> dict[str, np.ndarray]:
    """Weights trained in rounds; in each, tasks train copies on their shares of a part of ``texts``."""
    words = texts.sparkSession.sparkContext.broadcast(pa.array([word for word, _ in table[:model_words]]))
    weights = network.new_weights(_model_counts(table, total, model_words), HIDDEN)
    groups = math.isqrt(texts.rdd.getNumPartitions()) + 1
    for turn in range(rounds):
        weights = _trained_once(texts.filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn), words, weights, groups)
    return weights


def _trained_once(texts: DataFrame, words, start: dict[str, np.ndarray], groups: int) -> dict[str, np.ndarray]:
    """The average of the copies that tasks train; they meet in groups first."""
    shared = texts.sparkSession.sparkContext.broadcast(start)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = {name: value.copy() for name, value in shared.value.items()}
        optimizer, waiting, size, seen = network.Adam(weights), [], 0, 0
        for piece in _pieces(batches):
            found = words_of(piece.column(0))
            tokens = _tokens(_places(found, words.value), len(words.value))
            waiting += np.split(tokens, np.cumsum(pc.list_value_length(found))[:-1])
            size += len(tokens)
            if size >= TOKENS_AT_ONCE:
                seen += network.train(weights, waiting, optimizer)
                waiting, size = [], 0
        if waiting:
            seen += network.train(weights, waiting, optimizer)
        if seen:
            flat = np.concatenate([value.ravel() for value in weights.values()])
            parts = range(0, len(flat), PART)
            yield pa.RecordBatch.from_pydict({
                "part": list(parts), "group": [TaskContext.get().partitionId() % groups] * len(parts),
                "tokens": [seen] * len(parts), "weights": [flat[i:i + PART].tobytes() for i in parts]})

    copies = texts.mapInArrow(learn, "part bigint, group bigint, tokens bigint, weights binary")
    parts = _averaged(_averaged(copies).withColumn("group", F.lit(0).cast("long"))).orderBy("part").collect()
    if not parts:
        return start
    flat, at, found = np.frombuffer(b"".join(row["weights"] for row in parts), np.float32), 0, {}
    for name, value in start.items():
        found[name] = flat[at:at + value.size].reshape(value.shape)
        at += value.size
    return found


def _scored(docs: DataFrame, weights, table: list[tuple[str, int]], most_words: int) -> DataFrame:
    """Per row: sums over words in the table, the model's score, and the words not in the table."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (pa.array([word for word, _ in table]), np.log10(np.array([n for _, n in table], np.float64) + 1)))
    model_words = min(most_words, len(table))
    schema = ("row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, n_other bigint, "
              "log_counts double, log_other double, rare array<string>, log_tokens double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, log_count = shared.value
        row, rows, tokens, size = TaskContext.get().partitionId() << 33, [], [], 0

        def flush():
            scores = pa.array(network.log_likelihoods(weights, tokens) / math.log(10))
            yield from pa.Table.from_batches(rows).append_column("log_tokens", scores).to_batches()
            rows.clear()
            tokens.clear()

        for piece in _pieces(batches):
            found = words_of(piece.column("text"))
            places, sizes = _places(found, words), pc.list_value_length(found).to_numpy()
            ids, ends = _tokens(places, model_words), np.cumsum(sizes)
            logs = np.where(places < 0, 0, log_count[places])

            def per_text(values, kind=np.int64, starts=ends - sizes):
                return np.add.reduceat(values, starts, dtype=kind)

            rare = places < 0
            rows.append(pa.RecordBatch.from_pydict({
                "row": np.arange(row, row + len(sizes)), "doc_id": piece.column("doc_id"),
                "held_out": piece.column("held_out"), "n_tokens": sizes.astype(np.int64), "n_known": per_text(logs > 0),
                "n_other": per_text(ids == model_words), "log_counts": per_text(logs, np.float64),
                "log_other": per_text(np.where(places < model_words, 0, logs), np.float64),
                "rare": pa.ListArray.from_arrays(np.append(0, np.cumsum(per_text(rare))).astype(np.int32),
                                                 found.flatten().filter(pa.array(rare)))}))
            tokens += np.split(ids, ends[:-1])
            row, size = row + len(sizes), size + len(ids)
            if size >= TOKENS_AT_ONCE:
                yield from flush()
                size = 0
        if rows:
            yield from flush()

    return stored(docs.select("doc_id", "held_out", "text").mapInArrow(score, schema), "scored-documents")


def document_scores(docs: DataFrame) -> DataFrame:
    """Log10 probability of each row of ``doc_id, text, held_out``.

    Learns from the rows that are not held out. ``base_score`` is that of the
    word counts alone, with one added to each count and one unseen word.
    A null or empty text is only its end mark. Without training rows every word
    is unseen.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", "held_out")
    training = docs.filter(~F.col("held_out")).select("text")
    counts = stored(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    table = most_frequent(counts)
    model_words = min(len(table), max(LEAST_MODEL_WORDS, WORDS_PER_ROOT * math.isqrt(distinct)))
    weights = trained_weights(training, table, total, model_words)

    rows = _scored(docs, weights, table, model_words)
    rare = counts if distinct > len(table) else counts.limit(0)
    found = (rows.select("row", F.explode("rare").alias("word")).join(rare, "word")
             .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    others = total - sum(n for _, n in table[:model_words]) + max(0, distinct - model_words) + 1
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return rows.drop("rare").join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + rare_logs - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("log_tokens") + F.col("log_other") + rare_logs - F.col("n_other") * math.log10(others)).alias("score"))
