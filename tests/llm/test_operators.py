"""Each operator on odd rows, on no rows, and against a plain version of itself."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import BASE, ODD_ROWS, sentence
from workpulse.llm import (
    host_rules, language_model, license_scan, near_duplicates, packing, personal_data, piece_codec, quality_classifier,
    queries, subwords, token_store, vector_search)
from workpulse.session import scratch_path


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name: str, text: str | None, end: int) -> np.ndarray:
    whole = Tokenizer.from_file(tokenizer(name))
    return np.array([*whole.encode(text or "", add_special_tokens=False).ids, end], dtype="<u4")


def test_token_store_gives_back_all_ids(spark, odd_docs, no_docs):
    found = token_store.token_digests(odd_docs, scratch_path(spark, "test-store"), tokenizer("byte_bpe_50k.json"), 2).collect()
    expected = Counter((i, len(ids := plain_ids("byte_bpe_50k.json", t, 2)), zlib.crc32(ids.tobytes())) for i, t in ODD_ROWS)
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found) == expected
    ordered = sorted(found, key=lambda r: r["start"])
    assert [r["start"] for r in ordered] == [0, *np.cumsum([r["n_tokens"] for r in ordered])[:-1]]
    assert token_store.token_digests(no_docs, scratch_path(spark, "test-store"), tokenizer("byte_bpe_50k.json"), 2).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_are_cut_where_the_tokenizer_does(name):
    """Made-up texts of letters, marks and all kinds of white space."""
    draw = random.Random(5)
    parts = ["a", "B", " ", "\n", "\n\n", "\t", "\r\n", "\xa0", "\x1c", "É", "é", "\u0301", "İ", "Σ", "µ", "ß", "'s", ".", ",", "1", "日"]
    texts = [*parts, *("".join(draw.choices(parts, k=draw.randint(2, 20))) for _ in range(3000))]
    found = subwords.encoder(tokenizer(name)).encode(texts)
    expected = Tokenizer.from_file(tokenizer(name)).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [one.ids for one in expected]
    if name.startswith("word"):
        # A line end parts words that are remembered each.
        assert not any("\n" in word for word in subwords.encoder(tokenizer(name)).known)


def test_words_are_encoded_once(monkeypatch):
    """Words after a line end are remembered apart from those before it, and words in use outlast a full memory."""
    monkeypatch.setattr(subwords, "MOST_CACHED", 40)
    encoder, learned = subwords.WordEncoder(tokenizer("byte_bpe_50k.json")), []
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda words, *lead: learned.extend(words) or ids(words, *lead))
    encoder.encode(["so it went.\nThen it went on", "and it went.\nThen no more", "all went.\nThen"])
    assert learned.count("\nThen") == 1 and not any("\n" in word[1:] for word in learned)
    for number in range(60):
        encoder.encode([f"so it went {'abcdefgh'[number % 8]}{'klmnopqr'[number // 8]}x"])
    assert learned.count("went") == 1 and len(encoder.known) + len(encoder.older) <= 50


def test_perfect_hash_is_minimal_and_turns_strangers_away():
    keys = np.random.default_rng(0).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    sizes, bits, slot = token_store.perfect_hash(*keys)
    assert sorted(slot) == list(range(5000))
    assert (token_store.slots(sizes, bits, *keys) == slot).all()


def test_packing_places_every_id_once(odd_docs, no_docs):
    rows = packing.packed_documents(odd_docs, tokenizer("word_bpe_49k.json"), 1).collect()
    assert sum(r["length"] for r in rows) == sum(len(plain_ids("word_bpe_49k.json", t, 1)) for _, t in ODD_ROWS)
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]]
        assert sum(n for _, n in pieces) <= 2048
    texts = Counter((i, plain_ids("word_bpe_49k.json", t, 1).tobytes()) for i, t in ODD_ROWS)
    whole = Counter((r["doc_id"], bytes(r["ids"])) for r in rows if r["length"] == r["doc_tokens"])
    assert whole == Counter({key: n for key, n in texts.items() if len(key[1]) <= 4 * 2048})
    long = b"".join(bytes(r["ids"]) for r in sorted((r for r in rows if r["doc_id"] == 10), key=lambda r: r["start"]))
    assert (10, long) in texts
    assert packing.packed_documents(no_docs, tokenizer("word_bpe_49k.json"), 1).count() == 0


def test_near_copies_are_grouped_as_by_brute_force(odd_docs, no_docs):
    sets = {}
    for i, text in ODD_ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if i is not None:
            sets[i] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    group = {i: min([i, *(j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))]) for i in sets}
    rows = near_duplicates.group(odd_docs, 2).collect()
    assert len(rows) == len(ODD_ROWS)
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == group
    kept = near_duplicates.keep_first(odd_docs, 2)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(group.values()))
    assert near_duplicates.group(no_docs, 2).count() == 0


def test_rules_count_as_plain_python_does(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in host_rules.judge(odd_docs).collect()}
    for i, text in ODD_ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        counts = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for at in range(len(words) - 2) if counts[tuple(words[at:at + 3])] > 1 for k in (at, at + 1, at + 2)}
        if i is not None:
            assert (rows[i]["n_words"], rows[i]["n_repeat_words"], rows[i]["word_chars"]) == (len(words), len(repeated), sum(map(len, words)))
    assert host_rules.keep(odd_docs).columns == odd_docs.columns
    assert host_rules.judge(no_docs).count() == 0


def test_personal_data_is_found_and_replaced(spark, odd_docs, no_docs):
    # Made-up addresses and numbers.
    text = "Write to jo.do@mail.example.com, 10.0.0.255 or +1 (578) 555-6437 4918187128635271 now"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "nothing here")], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_spans(docs).collect()}
    assert [text[s["start"]:s["end"]] for s in found[1]][:2] == ["jo.do@mail.example.com", "10.0.0.255"]
    assert found[2] == found[3] == []
    cleaned = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert "example.com" not in cleaned[1] and cleaned[2] is None and cleaned[3] == "nothing here"
    assert personal_data.find_spans(odd_docs).count() == len(ODD_ROWS) and personal_data.find_spans(no_docs).count() == 0


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    """Made-up addresses and numbers, a different number of each kind in every text."""
    card, mail, ip, phone = "4111 1111 1111 1111", "ann@example.org", "10.0.0.7", "+49 (30) 1234567"
    texts = {1: f"{mail}; {card}", 2: f"{ip}, {ip}, {ip}", 3: f"{card} / {card} / {phone}", 4: f"{mail} {mail}", 5: "none", 6: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.personal_spans(spark, str(tmp_path)).collect()}
    for doc_id, text in texts.items():
        spans = [(name, m.start(), m.end()) for name, part in zip(personal_data.KINDS, (mail, ip, card, phone))
                 for m in re.finditer(re.escape(part), text or "")]
        row = found[doc_id]
        assert [row[f"n_{name}"] for name in personal_data.KINDS] == [sum(s[0] == name for s in spans) for name in personal_data.KINDS]
        assert row["base_sha256"] == hashlib.sha256(",".join(f"{n}:{a}:{b}" for n, a, b in spans).encode()).hexdigest()


def test_piece_ids_are_those_of_the_library(spark, odd_docs, medium):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    more = ["internationalization, tokenization", "  ▁▁ a▁b ", "<s> </s> <0x41>", "aaaaab" * 40, "日本語のテキスト" * 300, "x" * 3000, "\0\t\r\n"]
    texts = odd_docs.select("text").unionByName(spark.createDataFrame([(text,) for text in more], "text string")) \
        .unionByName(spark.read.parquet(f"{medium}/documents.parquet").select("text"))
    for row in piece_codec.decode(piece_codec.encode(texts, model), model).collect():
        if row["text"] is None:
            assert row["ids"] is None and row["decoded"] is None
        else:
            assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(row["text"])
            assert row["decoded"] == row["text"].replace("▁", " ")


def test_round_trips_describe_the_ids(odd_docs, no_docs):
    from hashlib import sha256

    from sentencepiece import SentencePieceProcessor

    model = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    found = Counter(map(tuple, piece_codec.round_trips(odd_docs.select("doc_id", "text"), model).collect()))
    expected = Counter()
    for i, text in ODD_ROWS:
        ids = library.encode(text or "")
        digest = sha256(" ".join(map(str, ids)).encode()).hexdigest()
        expected[(i, None, None, None) if text is None else (i, len(ids), digest, text.replace("▁", " "))] += 1
    assert found == expected
    assert piece_codec.round_trips(no_docs.select("doc_id", "text"), model).count() == 0


def test_long_text_without_spaces_is_cut_where_no_piece_crosses():
    import time

    codec = piece_codec.loaded(piece_codec.PieceCodec, tokenizer("piece_bpe_32k.model"))
    begin = time.monotonic()
    assert len(codec.encode(["日本語" * 110_000])[0]) >= 4 * 330_000
    assert time.monotonic() - begin < 10


def test_classifier_learns_marks_of_bad_text(spark, odd_docs, no_docs):
    rows = [(i, sentence(i, 80).replace(" ", "%%% " if i % 2 else " "), (i + 1) % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality_classifier.train(docs, docs.where("doc_id < 150").select("doc_id", "quality"))
    scored = quality_classifier.score(docs.where("doc_id >= 150"), weights).collect()
    assert all((r["score"] > 0.5) == bool(r["quality"]) for r in scored)
    assert quality_classifier.score(odd_docs, weights, into="good").where("good BETWEEN 0 AND 1").count() == len(ODD_ROWS)
    assert not quality_classifier.train(no_docs, docs.select("doc_id", "quality")).any()


def test_search_finds_neighbours_and_skips_vectors_without_direction(spark, odd_docs):
    draw = np.random.default_rng(0).normal(size=(600, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(draw)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [float("inf")] * 16)]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).collect()
    unit = draw / np.linalg.norm(draw, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 20):
        score = unit @ unit[query]
        score[query] = -2
        hits += len({r["vec_id"] for r in found if r["query_id"] == query} & set(np.argsort(-score)[:5].tolist()))
    assert len(found) == 150 and hits >= 135


def test_search_sends_a_query_once_to_each_shelf(spark, odd_docs, monkeypatch):
    """Equal vectors fill a cell beyond one shelf; ties go to smaller ids, and vectors do not travel to every cell."""
    monkeypatch.setattr(vector_search, "SHELF_VECTORS", 300)
    draw = np.random.default_rng(1).normal(size=(2000, 8))
    draw[500:1400] = draw[500]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(draw)]
    sent, compare = spark.sparkContext.accumulator(0), vector_search.compare_shelf

    def counted(queries, entries, count):
        sent.add(len(queries))
        return compare(queries, entries, count)

    monkeypatch.setattr(vector_search, "compare_shelf", counted)
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, 5).collect()
    assert 0 < sent.value <= 20 * (2000 // 300 + 1)
    by_query = {}
    for row in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(row["query_id"], []).append(row["vec_id"])
    assert len(found) == 100 and by_query[500] == [501, 502, 503, 504, 505] and by_query[900] == [500, 501, 502, 503, 504]


def test_language_model_scores(odd_docs, no_docs):
    asked = F.coalesce(F.col("doc_id") == 4, F.lit(False))
    rows = language_model.score(odd_docs, asked, tokenizer("word_bpe_49k.json"), 49_408, 1).collect()
    assert len(rows) == len(ODD_ROWS) and all(r["score"] < 0 and r["base_score"] < 0 for r in rows)
    counts = Counter(w for i, t in ODD_ROWS if i != 4 for w in [*re.findall(r"[^\x20\x09-\x0D]+", (t or "")), None])
    by_id = {r["doc_id"]: r for r in rows}
    total = sum(counts.values())
    for i, text in ODD_ROWS:
        if i in (4, 8, 13):
            words = [*re.findall(r"[^\x20\x09-\x0D]+", text), None]
            base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
            assert by_id[i]["base_score"] == pytest.approx(base) and by_id[i]["n_known"] == sum(w in counts for w in words)
    assert language_model.score(no_docs, asked, tokenizer("word_bpe_49k.json"), 49_408, 1).count() == 0


def test_counting_words_needs_little_memory():
    texts = pa.array([f"word{number} and more of the same " * 1000 for number in range(1000)])
    language_model.distinct_tokens(texts[:10])
    tracemalloc.start()
    kinds, n = language_model.distinct_tokens(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(kinds) == 1006 and n.sum() == 1000 * (6 * 1000 + 1)
    assert most < 8 * texts.nbytes


def test_probabilities_of_the_next_id_add_up_to_one(odd_docs):
    docs = odd_docs.select("doc_id", F.lit(1).cast("long").alias("same"), "text", F.lit(True).alias("learn"))
    model = language_model.train(language_model.encode(docs, tokenizer("word_bpe_49k.json"), 1), 49_408)
    first = plain_ids("word_bpe_49k.json", BASE, 1)[:1].astype("<u2")
    opening = 10 ** model.score([first])[0]
    following = model.score([np.append(first, after).astype("<u2") for after in range(49_408)])
    assert (10 ** following).sum() == pytest.approx(opening, rel=1e-4)


def test_attention_learns_from_every_window(odd_docs, monkeypatch):
    seen, averaged = [], language_model.averaged

    def noted(parts):
        mean, count = averaged(parts)
        seen.append(count)
        return mean, count

    monkeypatch.setattr(language_model, "averaged", noted)
    docs = odd_docs.select("doc_id", F.lit(1).cast("long").alias("same"), "text", F.lit(True).alias("learn"))
    encoded = language_model.encode(docs, tokenizer("word_bpe_49k.json"), 1)
    language_model.train(encoded, 49_408)
    lengths = [len(r["ids"]) // 2 for r in encoded.collect()]
    assert seen == [sum(len(language_model.windows(np.zeros(n, dtype=np.int64))[0]) for n in lengths)] * language_model.ROUNDS


def test_rare_pairs_count_like_frequent_ones(odd_docs):
    """Each id, whatever stands before it, gets what attention over the ids before it says."""
    docs = odd_docs.select("doc_id", F.lit(1).cast("long").alias("same"), "text", F.lit(True).alias("learn"))
    model = language_model.train(language_model.encode(docs, tokenizer("word_bpe_49k.json"), 1), 49_408)
    weights = {name: table.astype(np.float64) for name, table in model.weights.items()}

    def plain(ids: np.ndarray) -> float:
        total, inputs = 0.0, [49_408, *map(int, ids)]
        for at, one in enumerate(ids):
            first = at // language_model.NEW * language_model.NEW - language_model.CONTEXT
            x = weights["ids"][[inputs[max(place, 0)] for place in range(first, at + 1)]]
            seen = np.exp(x @ (x[-1] @ weights["query"]) + weights["apart"][np.arange(len(x))[::-1]])
            hidden = np.tanh(np.concatenate([seen @ x / seen.sum(), x[-1]]) @ weights["state"])
            choice = np.exp(hidden @ weights["choice"])
            total += np.log10(choice @ weights["kinds"][one] / choice.sum())
        return total

    texts = [plain_ids("word_bpe_49k.json", text, 1) for text in (BASE, "again " * 200, sentence(99, 50), "")]
    assert model.score(texts) == pytest.approx([plain(ids) for ids in texts], rel=1e-5)


def test_attention_predicts_rare_ids_from_earlier_ones(spark, odd_docs):
    """Made-up texts that keep to one of two sets of rare words; the word before each, always the same, tells nothing."""
    vocabulary = Tokenizer.from_file(tokenizer("word_bpe_49k.json")).get_vocab()
    rare = sorted(word[:-4] for word in vocabulary if re.fullmatch("[a-z]{6}</w>", word))[:200]
    draw, sets = random.Random(7), (rare[::2], rare[1::2])
    texts = [" ".join(f"the {draw.choice(sets[i % 2])}" for _ in range(60)) for i in range(500)]
    docs = spark.createDataFrame([(i, 1, text, True) for i, text in enumerate(texts)], "doc_id long, same long, text string, learn boolean")
    model = language_model.train(language_model.encode(docs, tokenizer("word_bpe_49k.json"), 1), 49_408)
    the, *known = (np.array([vocabulary[f"{word}</w>"] for word in part], dtype="<u2") for part in (["the"], *sets))
    for own, other in (known, known[::-1]):
        opening = [one for word in own[:6] for one in (the[0], word)]
        scores = [model.score([np.array([*opening, the[0], word], dtype="<u2") for word in part[6:]]).mean() for part in (own, other)]
        assert scores[0] > scores[1] + 0.5


def test_near_copies_of_one_text_are_grouped_as_by_brute_force(spark):
    """Made-up texts that share from a third to nearly all of their words with one text."""
    plain = BASE.split()[:120]
    texts = {i: " ".join(f"w{i}x{at}" if at % 40 < i % 12 else word for at, word in enumerate(plain)) for i in range(60)}
    sets = {i: set(zip(text.split(), text.split()[1:])) for i, text in texts.items()}
    component = {i: i for i in sets}
    for _ in sets:
        component = {i: min(component[j] for j in sets if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])) for i in sets}
    found = near_duplicates.group(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == component
    assert 1 < len(set(component.values())) < len(component)


def test_repeated_rows_list_as_many_rare_shingles(spark, monkeypatch):
    """Made-up texts that share from a third to nearly all of their words with one text."""
    plain = BASE.split()[:120]
    rows = [(i, " ".join(f"w{i}x{at}" if at % 40 < i % 12 else word for at, word in enumerate(plain))) for i in range(60)]
    listed, rarest = [], near_duplicates.rarest

    def noted(held):
        found = rarest(held)
        listed[-1] |= {(r["id"], r["key"]) for r in found.select("id", "key").collect()}
        return found

    monkeypatch.setattr(near_duplicates, "rarest", noted)
    groups = []
    for copies in (1, 3):
        listed.append(set())
        found = near_duplicates.group(spark.createDataFrame(rows * copies, "doc_id long, text string"), 2).collect()
        groups.append({r["doc_id"]: r["component_id"] for r in found})
    assert groups[0] == groups[1]
    assert listed[0] and listed[0] == listed[1]


def test_licences_are_read_and_inherited(spark, odd_docs):
    rows = [("a/LICENSE", "x\nReleased under the MIT License."), ("a/b/c.txt", "text"), ("a/d.txt", "Licensed under the Apache License, Version 2.0."),
            ("e/f.txt", "text"), (None, None), ("a/b/c.txt", "text")]
    found = license_scan.licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert Counter((r["path"], r["licence"]) for r in found) == Counter(
        {("a/LICENSE", "MIT"): 1, ("a/b/c.txt", "MIT"): 2, ("a/d.txt", "Apache-2.0"): 1, ("e/f.txt", None): 1, (None, None): 1})


def test_licence_texts_headers_and_tags_are_read(spark):
    # Made-up files under real licences.
    permission = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
        copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
        is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included
        in all copies or substantial portions of the Software."""
    warranty = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF
        OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    rows = [
        ("a/LICENSE", f"MIT License\n\nCopyright (c) 2020 Jo Do\n\n{permission}\n\n{warranty}\n", "MIT"),
        ("a/b/c.py", "print(1)", "MIT"),
        ("a/d.c", "/* SPDX-License-Identifier: GPL-2.0-or-later */\nint x;", "GPL-2.0"),
        ("a/e.rs", "// SPDX-License-Identifier: MIT OR Apache-2.0\n", "MIT OR Apache-2.0"),
        ("a/f.js", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed"
                   " with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\nlet x", "MPL-2.0"),
        ("g/LICENSE", "We love every licence in the world.", None)]
    found = license_scan.licences(spark.createDataFrame([row[:2] for row in rows], "path string, text string")).collect()
    assert {r["path"]: r["licence"] for r in found} == {path: licence for path, _, licence in rows}
