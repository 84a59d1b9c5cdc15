"""Every report column with one right value against a plain version that shares no code with the library."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tally.llm import archives, credentials, decontaminate, id_files, language_model, packing
from tally.llm.token_ids import default_tokenizer_file

DOCS = "doc_id bigint, text string"
KINDS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]+)"), 24),
}


def _texts() -> list[str | None]:
    """Made-up texts: null, empty, white space, repeats, and invented credentials among words."""
    chance = random.Random(4)
    secrets = ["password = 'hunter22'", "API_KEY:abc", 'token": "x.y-z_1234"', "AKIA" + "Q7" * 8, "AKIA" + "Z" * 30, "0af3" * 6,
               "secret=" + "ab12" * 8, "é" * 3, "passwd=short", "deadbeef"]
    words = [f"w{i}" for i in range(60)]
    return [None, "", " \n\t ", "same text", "same text", *(
        " ".join(chance.choice(secrets) if chance.random() < 0.05 else chance.choice(words) for _ in range(chance.randrange(1, 400)))
        for _ in range(40))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(_texts())), DOCS)


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_secret_columns(docs):
    found = {r.doc_id: r for r in credentials.secret_report(docs).collect()}
    for doc_id, text in enumerate(_texts()):
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}")
                 for order, (kind, (pattern, least)) in enumerate(KINDS.items())
                 for m in pattern.finditer(text or "") if len(m.group(1)) >= least]
        names, row = [name for *_, name in sorted(spans)], found.pop(doc_id)
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(x.startswith(kind) for x in names) for kind in KINDS]
        assert row.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert set(names) <= set(row.spans.split(","))
    assert not found


def test_token_columns(docs):
    tokenizer, start = Tokenizer.from_file(default_tokenizer_file()), 0
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in _texts()]
    pieces = packing.packing_report(docs, default_tokenizer_file()).orderBy("doc_id", "start").collect()
    ends = Counter()
    for r in pieces:
        whole = [*ids[r.doc_id], 0]
        assert (r.start, r.doc_tokens) == (ends[r.doc_id], len(whole))
        assert r.ids_crc32 == _crc(whole[r.start:r.start + r.length])
        ends[r.doc_id] += r.length
    assert ends == {i: len(x) + 1 for i, x in enumerate(ids)}
    for r, own in zip(id_files.id_file_report(docs, default_tokenizer_file()).orderBy("doc_id").collect(), ids, strict=True):
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(own) + 1, _crc([*own, 2]))
        start += r.n_tokens


def test_archive_columns(spark):
    pages = [(i, f"http://a/{i}", text and text * (i % 3)) for i, text in enumerate(_texts() + _texts())]
    last = {html: i for i, _, html in pages if len((html or "").encode()) >= 1000}
    found = archives.archive_report(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    assert sorted(tuple(r)[:5] for r in found.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.coalesce("refers_to", F.lit(-1))).collect()) == [
        (i, len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest(),
         *(("response", -1) if last.get(html, i) == i else ("revisit", last[html]))) for i, _, html in pages]


def test_contamination_columns(spark, docs):
    texts = _texts()
    items = [(20, " ".join(texts[10].split()[:14])), (3, "W1 w2"), (100, "never seen anywhere"), (4, ""), (5, None)]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))

    windows = {i: {tuple(w[k:k + 10]) for k in range(max(1, len(w) - 9))} for i, text in items if (w := words(text))}
    for r in decontaminate.contamination_report(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect():
        own, hit, seen = words(texts[r.doc_id]), set(), set()
        for item, parts in windows.items():
            for part in parts:
                for k in range(len(own) - len(part) + 1):
                    if tuple(own[k:k + len(part)]) == part:
                        hit.update(range(k, k + len(part)))
                        seen.add(str(item))
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(own), len(hit), len(seen), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest()


def test_word_count_columns(docs):
    tokens = [[*(text or "").lower().split(), ""] for text in _texts()]
    counts = Counter(word for i, own in enumerate(tokens) if i % 7 != 2 for word in own)
    for r in language_model.document_scores(docs.withColumn("held_out", F.col("doc_id") % 7 == 2)).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), counts.total())
        assert r.base_score == pytest.approx(
            sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own), rel=1e-9)


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_packs_what_the_stages_keep(spark, scratch, empty):
    chance = random.Random(5)
    plain = [" ".join(f"w{chance.randrange(3000)}" for _ in range(120)) for _ in range(30)]
    item = " ".join(f"b{i}" for i in range(15))
    # Made up for the test: two plain texts, a copy, a benchmark passage, a text of one word, an invented password.
    texts = [*plain, plain[0], f"{plain[1][:200]} {item}", "no " * 300, f"{plain[2][::-1]} password=hunter2222"]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rows = [] if empty else [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)]
    for name, table in {"documents": spark.createDataFrame(rows, schema),
                        "benchmark": spark.createDataFrame([(1, item)], "item_id bigint, text string")}.items():
        table.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    tokenizer, found = Tokenizer.from_file(default_tokenizer_file()), {}
    for r in corpus_pipeline.run(spark, scratch).orderBy("doc_id", "start").collect():
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4")[:r.length].tolist())
    if empty:
        assert not found
        return
    assert len({0, 30} & set(found)) == 1 and set(found) == ({*range(34)} - {31, 32} - ({0, 30} - set(found)))
    assert all(tokenizer.decode(found[i][:-1]) == texts[i] for i in range(1, 30))
    assert "hunter2222" not in tokenizer.decode(found[33])
