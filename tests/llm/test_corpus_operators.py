"""Operators on text corpora against brute force, exact round trips and odd rows."""

from __future__ import annotations

import base64
import json
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm import archives, credentials, decontaminate, gated_network, html_text, id_files, language_model
from tally.llm import licenses, packing, quality, shingle_join
from tally.llm.token_ids import TextEncoder, default_tokenizer_file

DOCS = "doc_id bigint, text string"
# Made-up texts for the tests: null, empty, blank, repeated rows, rare white space, a very long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "a b  c  d e"), (4, "a b  c  d e"), (None, "no id here"),
       (5, "word " * 30_000)]


def _texts(count: int, words: int, seed: int = 1) -> list[str]:
    chance = random.Random(seed)
    return [" ".join(f"w{chance.randrange(5000)}" for _ in range(words)) for _ in range(count)]


def _key(kind: int = 2) -> bytes:
    """A made-up private key: nine numbers in a sequence."""
    body = b"".join(bytes([kind, 8]) + bytes(range(8)) for _ in range(8))
    body = b"\x02\x01\x00" + body
    return b"\x30" + bytes([len(body)]) + body


def test_secrets_need_the_structure_they_claim():
    signed = ".".join(base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
                      for x in ({"alg": "HS256"}, {"sub": "made up"})) + ".c2ln"
    key = base64.b64encode(_key()).decode()
    damaged = base64.b64encode(_key()[:-1] + b"xx").decode()
    assert credentials.secrets_in(f"é {signed}") == [("signed", 2, 2 + len(signed))]
    assert credentials.secrets_in(key) == [("key", 0, len(key))]
    assert credentials.secrets_in(damaged) == []
    assert [x[0] for x in credentials.secrets_in(_key().hex())] == ["hex", "key"]
    assert credentials.secrets_in("Token = 'abc12' PASSWORD:abc123 AKIA" + "A" * 15) == [("assign", 16, 31)]
    assert credentials.redact("a password=abcdef b") == "a [SECRET] b"


def _field(tag: int, *parts: bytes) -> bytes:
    """A tagged field with its length in two bytes."""
    body = b"".join(parts)
    return bytes([tag, 0x82]) + len(body).to_bytes(2, "big") + body


def _lines(text: str, width: int = 64) -> list[str]:
    return [text[i:i + width] for i in range(0, len(text), width)]


def test_keys_are_found_however_they_are_written():
    # All keys here are made up for the test: right structure, meaningless numbers.
    number = _field(2, bytes(range(1, 100)))
    rsa, dsa = (_field(0x30, b"\x02\x01\x00", *[number] * n) for n in (8, 5))
    by_password = _field(0x30, _field(0x30, b"\x06\x09" + bytes.fromhex("2a864886f70d01050d"), _field(0x30)), _field(4, bytes(96)))
    digest = _field(0x30, _field(0x30, b"\x06\x09" + bytes.fromhex("608648016503040201")), _field(4, bytes(96)))
    strings = [len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"", b"p" * 51, b"s" * 136)]
    newer = b"openssh-key-v1\0" + b"".join([*strings[:3], b"\0\0\0\1", *strings[3:]])
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    cipher = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC," + "0A" * 16, ""]
    rsa_lines = _lines(base64.b64encode(rsa).decode())
    written = ["\\n".join([begin, *rsa_lines, end]), "\n".join([begin, *cipher, *_lines(base64.b64encode(bytes(608)).decode()), end]),
               "\r\n".join(rsa_lines), "\\n".join(rsa_lines), rsa.hex().upper(), "\n".join(_lines(rsa.hex().upper(), 60))]
    for key in (rsa, dsa, by_password, newer):
        text = base64.b64encode(key).decode()
        written += [text, "\n".join(_lines(text)), "\n".join([begin, *_lines(text), end])]
    for text in written:
        around = f"made up: {text}\nand more words"
        assert [x for x in credentials.secrets_in(around) if x[0] == "key"] == [("key", 9, 9 + len(text))], text
        assert credentials.redact(around) == "made up: [SECRET]\nand more words"
    for text in (base64.b64encode(digest).decode(), "\n".join(rsa_lines[:-1]), "\n".join([begin, *rsa_lines[1:], end])):
        assert credentials.secrets_in(text) == []


def test_encoder_gives_the_tokenizers_ids():
    encoder, tokenizer = TextEncoder(default_tokenizer_file()), Tokenizer.from_file(default_tokenizer_file())
    marked = ["one <|endoftext|> two", "é<|endoftext|>b  <|endoftext|>\n<|endoftext|><|endoftext|>", "a\u00a0<|endoftext|>"]
    for text in [*marked, "it's  a\n\n b", "x  y", "déjà-vu 12a3 ,,", " lead", "trail \t ", "a\n\nÉté\tb\rœuvre é́", *_texts(3, 50)]:
        whole = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole


def test_packing_keeps_every_id_and_pads_nothing(spark):
    rows = [*ODD, *((100 + i, text) for i, text in enumerate(_texts(40, 300)))]
    pieces = packing.packed_pieces(spark.createDataFrame(rows, DOCS), default_tokenizer_file(), 256).collect()
    encoder, found, sequences = TextEncoder(default_tokenizer_file()), {}, {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
        found.setdefault(piece.doc_id, {}).setdefault(piece.start, bytes(piece.ids))
    assert all(size == 256 or size & (size - 1) == 0 for size in sequences.values())
    for doc_id, text in rows:
        if doc_id != 4:  # stands twice, maybe cut differently
            assert b"".join(found[doc_id][k] for k in sorted(found[doc_id])) == encoder.encode(text) + bytes(4)


def test_closest_lengths_match_brute_force():
    chance = random.Random(3)
    for _ in range(50):
        pool = [chance.randint(1, 30) for _ in range(8)]
        waiting = {n: [n] * pool.count(n) for n in pool}
        room = chance.randint(1, 90)
        sums = {0}
        for n in pool:
            sums |= {s + n for s in sums}
        chosen = packing.closest_lengths(sorted(waiting), waiting, room)
        assert all(count <= len(waiting[n]) for n, count in chosen.items())
        assert sum(n * count for n, count in chosen.items()) == max(s for s in sums if s <= room)


def test_id_files_give_back_every_token(spark, tmp_path):
    ids = np.random.default_rng(0).integers(0, 70_000, 3000).astype("<u4")
    file = id_files.IdFile(b"".join(id_files.file_parts([7, None], [ids[:1000].tobytes(), ids[1000:].tobytes()])))
    assert [file.token(i) for i in range(0, 3000, 37)] == ids[::37].tolist()
    assert (file.ids(511, 2049) == ids[511:2049]).all() and file.keys == [7, None]
    files = id_files.write_id_files(spark.createDataFrame(ODD, DOCS), str(tmp_path), default_tokenizer_file(), 2, 1000)
    found = sorted(id_files.read_documents(files).collect(), key=lambda r: r.start)
    encoder, end = TextEncoder(default_tokenizer_file()), (2).to_bytes(4, "little")
    assert [bytes(r.ids) for r in found] == [
        encoder.encode(text) + end for _, text in sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0))]
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) // 4 for r in found)])[:-1].tolist()


def test_archives_store_equal_pages_once(spark):
    long = "<p>é</p>" * 200
    pages = spark.createDataFrame([(1, "u", long), (2, "u\r\nx", long), (3, None, long), (4, "u", None), (5, "u", None), (6, "u", "é")],
                                  "page_id bigint, url string, html string")
    found = {r.page_id: r for r in archives.archive_report(pages).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None),
        6: ("response", None)}
    assert found[1].payload_bytes == len(long.encode()) and found[6].payload_bytes == 2
    assert found[1].payload_digest == found[3].payload_digest


def test_texts_with_prices_are_ordinary(spark):
    texts = _texts(200, 200, 8)
    priced = [" ".join(f"${i}" if i % 10 == 0 else w for i, w in enumerate(text.split())) for text in texts[:4]]
    rows = [(i, text, "en", "shop") for i, text in enumerate(priced + texts)]
    found = quality.quality_report(spark.createDataFrame(rows, f"{DOCS}, lang string, source string")).collect()
    assert all(r.kept for r in found)


def test_false_key_starts_take_time_in_proportion():
    # Made up for the test: beginnings of keys whose length fields point far ahead.
    for start in (b"\x30\x83\x01\x00\x00\x02\x01\x00\x30\x82\x20\x00", b"\x30\x82\x70\x00\x02\x01\x00\x04\x82\x6f\xf9"):
        encoded, times = base64.b64encode(start + bytes(7)).decode().rstrip("="), []
        for copies in (1000, 8000):
            for text in (f"{encoded}\n" * copies, start.hex() + " " + f"{start.hex()}\n" * copies):
                started = time.perf_counter()
                assert not [x for x in credentials.secrets_in(text) if x[0] == "key"]
                times.append(time.perf_counter() - started)
        assert max(times) < 2


def test_quality_rejects_junk_among_its_like(spark):
    clean = [(i, text, "en", None) for i, text in enumerate(_texts(60, 80))]
    junk = [(100 + i, " ".join(w + "###" for w in text.split()), "en", None) for i, text in enumerate(_texts(15, 80, 2))]
    short = [(200, None, None, "s"), (201, "few words", "en", None), (202, "a b c d e f g h " * 9, "en", None)]
    docs = spark.createDataFrame([*clean, *junk, *short], "doc_id bigint, text string, lang string, source string")
    assert {r.doc_id for r in quality.quality_report(docs).collect() if r.kept} == set(range(60))
    extra = docs.withColumns({"found": F.lit(1), "model": F.lit(2)})
    kept = quality.kept_documents(extra)
    assert kept.columns == extra.columns and kept.count() == 60


def test_repeated_words_match_brute_force():
    chance = random.Random(5)
    for _ in range(100):
        words = [b"%d" % chance.randrange(3) for _ in range(chance.randrange(40))]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality.repeated_words(words) == len(inside)


def test_page_text_is_the_article_or_what_the_site_does_not_repeat(spark):
    page = ("<nav>menu</nav><header>site</header><article><header><h1>T &amp; U</h1></header><p>one<br>two<p> three "
            "<b>x</b></p><div class='comments'>no</div></article><script>'</p>'</script><footer>end")
    assert html_text.main_text(page) == "T & U\none two\nthree x"
    rows = [(i, "http://h/x", f"<div class=top>Same words</div><div class=body><p>Text {i}</p></div>") for i in range(6)]
    rows += [(10, None, None), (11, "http://h/x", "")]
    found = {r.page_id: r.text for r in html_text.page_texts(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {**{i: f"Text {i}" for i in range(6)}, 10: "", 11: ""}


@pytest.mark.parametrize("per_block", [500_000, 5])
def test_benchmark_hits_match_brute_force(spark, per_block):
    chance = random.Random(7)
    items = [(str(i), " ".join(chance.choice("abcd") for _ in range(n))) for i, n in enumerate((12, 15, 3, 10, 0))]
    docs = [(i, " ".join(chance.choice("abcd") for _ in range(60)) + ", " + items[i % 4][1].upper()) for i in range(12)]
    docs += [(50, None), (51, "")]
    found = decontaminate.contamination_report(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame([*items, (None, None)], "item_id string, text string"), per_block)
    for row in found.collect():
        words, hit, owners = decontaminate.words_of(dict(docs)[row.doc_id]), set(), set()
        for item, text in items:
            own = decontaminate.words_of(text)
            n = min(10, len(own))
            for a in range(len(own) - n + 1 if own else 0):
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == own[a:a + n]:
                        hit.update(range(b, b + n))
                        owners.add(item)
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(owners))


@pytest.mark.parametrize("per_slice, per_bucket, common", [(7, 4_000_000, 100_000), (3, 300, 0), (2, 1000, 9)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, per_slice, per_bucket, common):
    monkeypatch.setattr(shingle_join, "SETS_PER_SLICE", per_slice)  # so that a block is cut into slices
    monkeypatch.setattr(shingle_join, "SHINGLES_PER_BUCKET", per_bucket)
    monkeypatch.setattr(shingle_join, "MOST_COMMON", common)
    chance, docs = random.Random(11), list(ODD)
    for group, text in enumerate(_texts(4, 120)):
        for copy in range(12):
            words = text.split()
            for _ in range(chance.randrange(5)):
                words[chance.randrange(len(words))] = "changed"
            docs.append((100 * (group + 1) + copy, " ".join(words)))
    sets = [set(shingle_join.shingles(text).tolist()) for _, text in docs]
    group = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((d for (d, _), x in zip(docs, group) if x == g and d is not None), default=None) for g in group}
    table = spark.createDataFrame(docs, DOCS)
    found = shingle_join.near_duplicates(table).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == sorted(
        (str(d), len(s), str(least[g])) for (d, _), s, g in zip(docs, sets, group))
    kept = shingle_join.one_per_group(table).collect()
    assert sorted(str(r.doc_id) for r in kept) == sorted(map(str, {*least.values()}))


def test_an_encoder_holds_few_pieces_and_gives_the_same_ids():
    texts = _texts(200, 50, 9)
    whole = Tokenizer.from_file(default_tokenizer_file())
    encoder, held = TextEncoder(default_tokenizer_file(), cache_size=400), 0
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        held = max(held, len(encoder._known) + len(encoder._older))
    assert held <= 400 + 2 * 50
    assert TextEncoder(default_tokenizer_file())._cache_size <= 400_000  # a worker of every core holds one


def test_copies_in_every_task_get_buckets_of_their_own(spark):
    texts = _texts(3, 120)
    docs = spark.createDataFrame([(i, texts[i % 3]) for i in range(48)], DOCS).repartitionByRange(4, "doc_id")
    _, _, size = shingle_join.document_classes(docs)
    assert size == 4 * sum(len(shingle_join.shingles(text)) for text in texts)


def test_overlaps_of_a_block_and_the_sets_left_out(monkeypatch):
    chance = np.random.default_rng(3)
    base = np.arange(100)
    # Near copies share most of the base, the second half too little to link; a few shingles stand in few sets.
    sets = [np.concatenate([chance.choice(base, 95 if i < 100 else 60, replace=False), 1000 + chance.choice(400, 5, replace=False)])
            for i in range(200)]
    lengths, shingles = np.array([len(x) for x in sets]), np.concatenate(sets)
    overlaps = shingle_join.Overlaps(shingles, lengths)
    for i in (0, 7, 150):
        assert overlaps.of(i, np.arange(200)).tolist()[:i] == [len({*sets[i]} & {*x}) for x in sets[:i]]
        assert overlaps.of(i, np.arange(i + 1, 200)).tolist() == [len({*sets[i]} & {*x}) for x in sets[i + 1:]]

    counted, count = [], shingle_join.Overlaps.of
    monkeypatch.setattr(shingle_join.Overlaps, "of", lambda self, i, others: counted.append((i, len(others))) or count(self, i, others))
    sizes = np.where(np.arange(200) < 100, lengths, 100)
    a, b = shingle_join.linked_sets(np.arange(200), sizes, shingles, lengths, np.arange(200))
    assert sorted(a.tolist()) == list(range(1, 100)) and {*b.tolist()} == {0}
    assert counted == [(0, 99)]  # the rest is joined by then, or has too many shingles of its own


def test_groups_without_ids_keep_one_row_too(spark):
    first, second, third = _texts(3, 120, 4)
    rows = [(None, first), (None, first), (None, first + " more"), (7, second), (None, second), (None, second + " more"),
            (None, third), (None, ""), (None, "")]
    kept = [(r.doc_id, r.text) for r in shingle_join.one_per_group(spark.createDataFrame(rows, DOCS)).collect()]
    assert len(kept) == 5 and sum(text.startswith(first) for _, text in kept) == 1
    assert {(7, second), (None, third), (None, "")} <= {*kept} and kept.count((None, "")) == 2


def test_gradients_match_differences():
    random_ = np.random.default_rng(1)
    weights = gated_network.new_weights(random_.integers(1, 50, 70).astype(float), 5)
    weights = {k: (v + random_.normal(0, 0.1, v.shape)).astype(np.float64) for k, v in weights.items()}
    texts = [random_.integers(0, 70, n) for n in (7, 3, 9)]
    window = next(gated_network.windows(*gated_network.lanes(texts, 2), 50))[:4]
    state = np.zeros((window[0].shape[1], 5))
    gradient = gated_network.window_gradient(weights, *window, state)[0]
    for name, value in weights.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), value.shape)
        scores = []
        for step in (1e-4, -2e-4):
            value[at] += step
            scores.append(gated_network.window_gradient(weights, *window, state)[1])
        value[at] += 1e-4
        assert gradient[name][at] == pytest.approx((scores[1] - scores[0]) / 2e-4, rel=1e-3)


def test_words_are_split_and_counted_many_texts_at_once(spark):
    texts = [None, "", " \t", "A\x0bb  É\x1cc\r\n", "b\x85\xa0 a", *(f"w{i % 7} b" for i in range(2 * language_model.TEXTS_AT_ONCE))]
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")), ""] for text in texts]
    assert language_model.words_of(pa.array(texts)).to_pylist() == split
    rows = spark.createDataFrame([(x,) for x in texts], "text string").coalesce(1)
    for held in (4, 1_000_000):
        found = language_model.word_counts(rows, held).collect()
        assert {r.word: r.n for r in found} == Counter(word for words in split for word in words)


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    chance = random.Random(2)  # every text keeps to one of two vocabularies
    texts = [" ".join(f"{'ab'[i % 2]}{chance.randrange(40)}" for _ in range(200)) for i in range(300)]
    docs = spark.createDataFrame([(i, text, i % 7 == 2) for i, text in enumerate(texts)], f"{DOCS}, held_out boolean")
    found = language_model.document_scores(docs).collect()
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.n_tokens == 201 and r.train_tokens == 201 * (300 - len(held)) for r in found)
    none = language_model.document_scores(spark.createDataFrame([(1, None, True)], f"{DOCS}, held_out boolean")).first()
    assert (none.n_tokens, none.n_known, none.train_tokens) == (1, 0, 0)


def test_licenses_come_from_the_file_or_the_nearest_directory(spark):
    files = [("r/LICENSE", "Released under the MIT License."), ("r/a/b.txt", "text"), ("r/a/c.txt", None),
             ("r/d/COPYING", "Licensed under the Apache License, Version 2.0."), ("r/d/e/f.txt", "x"),
             ("r/d/g.txt", "words\nLicensed under CC BY-NC 4.0."), ("s/h.txt", "a licence is named here but none is granted")]
    found = {r.path: (r.license, r.basis, r.inherited_from) for r in licenses.file_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "r/LICENSE": ("MIT", "own", None), "r/a/b.txt": ("MIT", "inherited", "r"), "r/a/c.txt": ("MIT", "inherited", "r"),
        "r/d/COPYING": ("Apache-2.0", "own", None), "r/d/e/f.txt": ("Apache-2.0", "inherited", "r/d"),
        "r/d/g.txt": ("CC-BY-NC-4.0", "own", None), "s/h.txt": (None, None, None)}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], f"{DOCS}, lang string, source string")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    tokenizer = default_tokenizer_file()
    for found in (credentials.secret_report(docs), packing.packing_report(docs, tokenizer), archives.archive_report(pages),
                  quality.quality_report(docs), html_text.page_texts(pages), id_files.id_file_report(docs, tokenizer),
                  decontaminate.contamination_report(docs, benchmark), shingle_join.near_duplicates(docs),
                  language_model.document_scores(docs.withColumn("held_out", F.lit(False)))):
        assert found.count() == 0
