"""Operators on single documents, on small made-up rows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loyalspark.llm import byte_bpe, licenses, personal_data, quality, transcripts, urls

# Made-up texts: missing, empty, blank, tied and repeated words, a very long one, several scripts.
TEXTS = [None, "", " \n\t ", "one", "a b c a b c d", "x\nx\n\nx y\n#$%", "word " * 30_000, "école 日本語 🙂 don't  stop",
         "a b c d e f g h i j " * 9, "A B a b A B a b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[4:5] + [(None, "no id", "extra")], "doc_id long, text string, score string")


def test_text_counts_match_brute_force(docs):
    for r in quality.with_text_counts(docs).where("doc_id is not null").collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        inside = {j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(inside))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))


def test_quality_keeps_what_resembles_trusted_documents(spark):
    # Made-up corpus: ordinary sentences, and lists of codes. Half of the good ones are labelled.
    rng = np.random.default_rng(5)
    good, junk = ([" ".join(f"{w}{x}" for x in rng.integers(0, 12, 80)) for _ in range(40)] for w in ("word", "&&code"))
    docs = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)] + [(45, 0, 0), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.judge(docs, labels).where("kept").collect()}
    assert kept == set(range(40))
    assert quality.judge(docs, labels.limit(0)).where("kept").count() == 80
    assert quality.judge(docs.limit(0), labels).count() == 0


def judged(spark, texts, trusted):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in trusted], "doc_id long, quality int, toxic int")
    return {r.doc_id for r in quality.judge(docs, labels).where("kept").collect()}


def test_quality_tells_documents_apart_in_a_large_vocabulary(spark):
    # Made-up texts: a million words that occur once, and a few documents that share the same codes.
    clean = [" ".join(f"d{i}w{j}" for j in range(2000)) for i in range(500)]
    assert judged(spark, clean + [" ".join(f"&&{j}" for j in range(100))] * 5, range(250)) == set(range(500))


def test_quality_keeps_clean_documents_unlike_the_trusted_ones(spark):
    # Made-up texts: one vocabulary for most documents, another for a single one.
    rng = np.random.default_rng(6)
    usual = [" ".join(f"word{x}" for x in rng.integers(0, 12, 80)) for _ in range(40)]
    assert judged(spark, usual + [" ".join(f"mot{x}" for x in range(80))], range(20)) == set(range(41))


def test_quality_drops_good_prose_with_insults(spark):
    # Made-up texts: ordinary sentences, some with a made-up insult among a hundred other words.
    rng = np.random.default_rng(7)
    texts = [" ".join(f"word{x}" for x in rng.integers(0, 50, 98)) for _ in range(100)]
    assert judged(spark, [t + " insult insult" * (i >= 50) for i, t in enumerate(texts)], range(40)) == set(range(50))


def test_encoding_round_trip(docs):
    # A vocabulary of single bytes and a few made-up merges.
    ranks = {bytes([b]): b for b in range(256)} | {b" a": 256, b"or": 257, b"ord": 258}
    tokenizer = byte_bpe.tokenizer_from_ranks(ranks)
    tokens = byte_bpe.encode(docs.where("doc_id is not null"), tokenizer)
    texts = {r.doc_id: r.text for r in byte_bpe.decode(tokens, tokenizer).collect()}
    assert texts == {i: t or "" for i, t in enumerate(TEXTS)}
    word = tokens.where("doc_id = 3").first()
    assert (word.ids, word.starts) == ([111, 110, 101], [0, 1, 2])
    for r in byte_bpe.round_trip(docs, tokenizer).where("doc_id is not null").collect():
        assert r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()


def test_cut_characters_decode_to_replacements(spark):
    tokenizer = byte_bpe.tokenizer_from_ranks({bytes([b]): b for b in range(256)})
    cut = spark.createDataFrame([(1, [0xC3]), (2, None)], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in byte_bpe.decode(cut, tokenizer).collect()} == {1: "�", 2: ""}


def test_licence_notices(spark):
    texts = ["Intro\nReleased under the MIT license\nmore words here", "License to park anywhere", None, "",
             "Text\n\nLicensed under the Apache\nLicense, Version 2.0.\n\nEnd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()} == {(0, "MIT"), (4, "Apache-2.0")}
    assert licenses.find_licenses(docs, []).count() == 0
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_licence_notices_within_longer_lines(spark):
    # Made-up lines.
    long = ("The quick fox ran home. Released under the MIT License. Then it slept until the next morning came, and "
            "This work is licensed under the GNU General Public License, version 2. That was all there is to say.")
    docs = spark.createDataFrame([(1, "All rights reserved."), (2, long), (3, "Copyright 2020 Someone. All rights reserved."),
                                  (4, "All the rights were given to them under the old law of the land.")], "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()) == [
        (1, "All-rights-reserved"), (2, "GPL-2.0"), (2, "MIT"), (3, "All-rights-reserved")]


def test_personal_data_patterns():
    # Made-up addresses and numbers.
    text = "a@b@c.org 1.2.3.400 1.2.3.4.5 4111 1111-1111 1111 4111111111111112 +1 (555) 010-9999 +12"
    found = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.pattern_spans(text)]
    assert found == [("email", "b@c.org"), ("ip", "1.2.3.4"), ("phone", "+1 (555) 010-9999")] or (
        "card", "4111 1111-1111 1111") in found
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for t in (text, "@a.b@c.d x@y.z@w.v", "a@b", "p@q.r-s.t. u"):
        assert [(a, b) for a, k, b in personal_data.pattern_spans(t) if k == 0] == [m.span() for m in email.finditer(t)]


def test_field_on_held_out_examples():
    field, right, total = personal_data.default_field(), 0, 0
    for row in personal_data.labelled_words(copies=3, seed=11):
        groups = [w for w, _ in personal_data._candidate_groups(" ".join(w for w, _ in row))]
        got = [x for g in field.decode(groups) for x in g]
        want = [personal_data.LABELS.index(label) for w, label in row if personal_data.is_candidate(w)]
        right, total = right + sum(a == b for a, b in zip(got, want)), total + len(want)
    assert right >= 0.97 * total


def test_masking_keeps_rows_and_columns(docs):
    out = personal_data.mask_personal_data(docs.withColumn("text", F.concat("text", F.lit(" me@example.org"))))
    assert out.columns == docs.columns and out.count() == docs.count()
    assert {r.text[-7:] for r in out.collect() if r.text} == {"<email>"}


def test_url_rules_and_list(spark):
    # Made-up addresses.
    pages = spark.createDataFrame([(1, "http://WWW.Bad.com/x/?utm_source=q", "k"), (2, "http://bad.com/x#top", "k"),
                                   (3, "http://ok.com/x", "k"), (4, None, "k"), (5, "bad.com/x", "k"), (6, "http://a.net/x", "k"),
                                   (7, "http://a.net", "k"), (3, "http://ok.com/x", "k")], "page_id long, url string, host string")
    listed = spark.createDataFrame([("https://bad.com/x",), (None,), ("",)], "url string")
    out = urls.judge_urls(pages, listed, [("block", "net", "/")])
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()} == {
        1: ("www.bad.com", "/x/", None, "block"), 2: ("bad.com", "/x", None, "block"), 3: ("ok.com", "/x", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("a.net", "/x", "net/", "block"),
        7: ("a.net", "", None, "allow")}
    assert out.count() == 8
    assert urls.judge_urls(pages, listed.limit(0), []).where("verdict = 'block'").count() == 0


def test_long_transcripts_decode_as_whole_ones(spark, monkeypatch):
    # A made-up chat in which every fifth turn lacks its marker.
    rows = [(1, i, ("User: " if i % 2 == 0 else "Assistant: ") * (i % 5 != 0) + f"word {i}\nmore\n", "extra") for i in range(300)]
    chat = spark.createDataFrame(rows + rows[:1] + [(None, None, None, "extra")], "conv_id long, part long, text string, role string")
    blocks = sorted(map(tuple, transcripts.recover_turns(chat).select("part", "role", "text").collect()))
    monkeypatch.setattr(transcripts, "BLOCK_PARTS", 1000)
    assert blocks == sorted(map(tuple, transcripts.recover_turns(chat).select("part", "role", "text").collect()))
    assert [r for _, r, _ in blocks] == ["user", "assistant"] * 150


def test_a_turn_over_many_blocks_has_one_speaker(spark):
    # Made-up chats: one message over many parts, with and without blank lines between them, under a missing and a given id.
    for end in ("", "\n"):
        rows = [(c, i, ("User: " if i == 0 else "") + f"word {i}{end}") for i in range(701) for c in (None, 8)]
        rows += [(c, 701, "Assistant: done") for c in (None, 8)]
        chat = spark.createDataFrame(rows, "conv_id long, part long, text string")
        model = transcripts.RoleModel()
        lines = transcripts._lines([t for c, _, t in rows if c == 8])[0]
        whole = [transcripts.STATES[s][0] for s in model.decode(lines, None, None, True)]
        for conv in (None, 8):
            turns = transcripts.recover_turns(chat).where(F.col("conv_id").eqNullSafe(F.lit(conv).cast("long"))).collect()
            said = {w: t.role for t in turns for w in t.text.split("\n")}
            assert all(said[transcripts.MARKER.sub("", x, count=1)] == r for x, r in zip(lines, whole) if x.strip())
        if not end:
            assert whole == ["user"] * 701 + ["assistant"]


def test_different_messages_of_one_part_all_stay(spark):
    # Made-up chat: repeats, missing numbers, and one part with far more texts than a block holds.
    rows = [(1, 0, "User: a"), (1, 0, "User: b"), (1, 0, "User: b"), (1, None, "User: c"), (1, None, "User: d"),
            (None, 3, "User: e"), (None, 3, "User: f"), (2, 4, "User: before"), (2, 6, "User: after")]
    rows += [(2, 5, f"User: m{i}") for i in range(500)]
    turns = transcripts.recover_turns(spark.createDataFrame(rows, "conv_id long, part long, text string"))
    got = [(r.conv_id, r.part, r.text) for r in turns.orderBy("conv_id", "part", "piece", "turn").collect()]
    assert got[:6] == [(None, 3, "e"), (None, 3, "f"), (1, None, "c"), (1, None, "d"), (1, 0, "a"), (1, 0, "b")]
    assert (got[6], got[-1]) == ((2, 4, "before"), (2, 6, "after"))
    assert sorted(t for _, _, t in got[7:-1]) == sorted(f"m{i}" for i in range(500))
    assert turns.agg(F.max("piece")).first()[0] == 7


def test_personal_data_report_counts_and_digests(spark, tmp_path):
    # Made-up personal data.
    text = "Write to me@example.org or a.b@example.net from 10.0.0.7 now"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in personal_data.personal_data_report(spark, str(tmp_path)).collect()}
    spans = ",".join(f"{k}:{text.index(x)}:{text.index(x) + len(x)}" for k, x in (
        ("email", "me@example.org"), ("email", "a.b@example.net"), ("ip", "10.0.0.7")))
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone, got[1].spans) == (2, 1, 0, 0, spans)
    assert got[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert got[2].base_sha256 == hashlib.sha256(b"").hexdigest() and got[2].spans == ""
